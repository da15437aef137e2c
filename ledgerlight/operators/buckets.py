"""Bucket aggregations: top terms, nested buckets, pagination and time histograms.

All operators share three options:

``once``
    The deduplication key column. Rows with the same value are duplicates and are counted once.
``counts``
    Named conditions, each counted within every bucket.
``metrics``
    Named aggregate expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from types import MappingProxyType
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    grouping_id,
    isnotnull,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    timestamp_micros,
    try_divide,
    when,
)
from pyspark.sql.types import ArrayType, IntegralType

from ledgerlight.functions.measures import sum_or_zero
from ledgerlight.functions.periods import MICROSECOND, Period, bucket_start
from ledgerlight.operators.ordering import (
    with_global_row_number,
    top_per_group,
    top_rows,
)

NamedColumns = Mapping[str, Column]
MinMaxSpecs = Mapping[str, tuple[Callable[[str], Column], str]]

NONE: Mapping[str, Any] = MappingProxyType({})

_BUCKETS_PER_CHUNK = 4096


def buckets(
    df: DataFrame,
    by: Sequence[str] = (),
    *,
    once: str | None = None,
    total: str = "doc_count",
    counts: NamedColumns = NONE,
    metrics: NamedColumns = NONE,
    extremes: MinMaxSpecs = NONE,
) -> DataFrame:
    """Aggregate to one row per combination of the ``by`` columns, or one row if ``by`` is empty.

    ``total`` names the record count column. ``extremes`` are pairs of ``F.min`` or ``F.max``
    and a column name; they need no deduplication, which makes them cheaper than ``metrics``.
    """
    if (
        once is not None
        and not metrics
        and isinstance(df.schema[once].dataType, IntegralType)
    ):
        return _count_distinct_ids(df, by, once, total, counts, extremes)
    flagged = df.withColumns(
        {f"_is_{name}": condition for name, condition in counts.items()}
    )
    if once is not None:
        # Including string columns in the deduplication key keeps this a hash aggregation.
        flagged = flagged.dropDuplicates(list(dict.fromkeys([once, *by])))
    return flagged.groupBy(*by).agg(
        count("*").alias(total),
        *(count_if(f"_is_{name}").alias(name) for name in counts),
        *(metric.alias(name) for name, metric in metrics.items()),
        *(agg_func(field).alias(name) for name, (agg_func, field) in extremes.items()),
    )


def top_terms(
    df: DataFrame,
    field: str,
    size: int = 10,
    *,
    total: str = "doc_count",
    **options: Any,
) -> DataFrame:
    """Return the most frequent values of a field, with exact counts and their ``position``.

    Nulls are excluded, and ties are broken by ascending value. For an array field, a record is
    counted once per distinct element.
    """
    name = field.rpartition(".")[2]
    is_array = isinstance(df.select(field).schema[0].dataType, ArrayType)
    values = df.withColumn(
        name, explode(array_distinct(field)) if is_array else col(field)
    )
    term_counts = buckets(filter_not_null(values, name), [name], total=total, **options)
    return top_rows(term_counts, [desc(total), name], size)


def top_terms_per_bucket(
    df: DataFrame, parent: str, field: str, size: int = 10, *, once: str | None = None
) -> DataFrame:
    """Return the most frequent values of a field for each value of ``parent``.

    ``parent_count`` counts all the parent's records, even if their value is null or not in the
    top ``size``.
    """
    counts = buckets(filter_not_null(df, parent), [parent, field], once=once)
    totals = counts.groupBy(parent).agg(F.sum("doc_count").alias("parent_count"))
    # Nulls are ranked last and dropped afterwards, so that both branches share one scan.
    order = [col(field).isNull(), desc("doc_count"), field]
    return filter_not_null(top_per_group(counts, [parent], order, size), field).join(
        totals, parent
    )


def nested_buckets(
    df: DataFrame, levels: Sequence[str], field: str, *, once: str | None = None
) -> DataFrame:
    """Roll up the count, sum, mean and maximum of a field at each level of a bucket hierarchy.

    A row with a null key is excluded at that level and below, but still counts in parent levels.
    """
    partial_aggs = {"_count": count(field), "_sum": F.sum(field), "_max": F.max(field)}
    leaves = buckets(
        filter_not_null(df, levels[0]), levels, once=once, metrics=partial_aggs
    )
    depths = range(1, len(levels) + 1)
    rollup = leaves.groupingSets(
        [list(levels[:depth]) for depth in depths], *levels
    ).agg(
        (len(levels) - bit_count(grouping_id())).alias("depth"),
        F.sum("doc_count").alias("doc_count"),
        F.sum("_count").alias(f"{field}_count"),
        sum_or_zero("_sum")
        .cast(leaves.schema["_sum"].dataType)
        .alias(f"total_{field}"),
        try_divide(F.sum("_sum").cast("double"), F.sum("_count")).alias(f"avg_{field}"),
        F.max("_max").alias(f"max_{field}"),
    )
    n_non_null_levels = sum(col(level).isNotNull().cast("int") for level in levels)
    return rollup.filter(col("depth") == n_non_null_levels).select(
        "depth", *(name for name in rollup.columns if name != "depth")
    )


def paged_buckets(
    df: DataFrame,
    by: Sequence[str],
    page_size: int,
    after: Sequence[Any] | None = None,
    **options: Any,
) -> DataFrame:
    """Paginate all buckets in key order, adding ``page`` and the ``position`` within that page.

    ``after`` is an exclusive cursor holding the last key read. Page numbers restart from 1.
    """
    if page_size < 1:
        raise ValueError("A page holds at least one bucket.")
    rows = filter_not_null(df, *by)
    if after is not None:
        cursor = struct(
            *(lit(value).alias(key) for key, value in zip(by, after, strict=True))
        )
        # Only the simple predicate on the first key is pushed down to the file scan.
        rows = rows.filter((col(by[0]) >= after[0]) & (struct(*by) > cursor))
    bucket_counts = buckets(rows, by, **options)
    return with_global_row_number(bucket_counts, by, "_number").select(
        *by,
        expr(f"(_number - 1) DIV {page_size} + 1").alias("page"),
        expr(f"(_number - 1) % {page_size} + 1").alias("position"),
        *bucket_counts.columns[len(by) :],
    )


def time_histogram(
    df: DataFrame,
    width: timedelta,
    by: Sequence[str] = (),
    ts: str = "ts",
    **options: Any,
) -> DataFrame:
    """Aggregate into non-empty, clock-aligned time buckets. ``bucket`` holds the start time."""
    bucketed = filter_not_null(df, ts).withColumn("bucket", bucket_start(ts, width))
    return buckets(bucketed, ["bucket", *by], **options)


def fill_empty_buckets(
    histogram: DataFrame,
    width: timedelta,
    period: Period | None = None,
    by: Sequence[str] = (),
    zeros: Sequence[str] = ("doc_count",),
) -> DataFrame:
    """Gap-fill a histogram so that each group has exactly the buckets in ``period``.

    Without a period, each group is filled from its first bucket to its last. In added buckets, the
    ``zeros`` columns are 0 and other metrics are null.
    """
    width_micros = width // MICROSECOND
    if period is None:
        bucket_number = expr(f"unix_micros(bucket) DIV {width_micros}")
        ranges = histogram.groupBy(*by).agg(
            F.min(bucket_number).alias("_first"), F.max(bucket_number).alias("_last")
        )
    else:
        bucket_range = period.bucket_numbers(width)
        one_row = histogram.sparkSession.range(1, numPartitions=1)
        ranges = (histogram.select(*by).distinct() if by else one_row).withColumns(
            {"_first": lit(bucket_range.start), "_last": lit(bucket_range.stop - 1)}
        )
    # Explode in two stages so that no single row holds all the buckets of a long period.
    chunk_starts = sequence("_first", "_last", lit(_BUCKETS_PER_CHUNK))
    chunk_buckets = sequence(
        "_from", least(col("_from") + _BUCKETS_PER_CHUNK - 1, "_last")
    )
    time_spine = (
        ranges.filter("_first <= _last")
        .withColumn("_from", explode(chunk_starts))
        .withColumn("_number", explode(chunk_buckets))
        .withColumn(
            "bucket", timestamp_micros(col("_number").cast("bigint") * width_micros)
        )
    )
    # A struct key makes the join null-safe, so groups with null keys keep their counts.
    join_key = struct(*by, "bucket").alias("_key")
    bucket_counts = histogram.select(join_key, *histogram.drop(*by, "bucket").columns)
    filled = time_spine.select(join_key).join(bucket_counts, "_key", "left")
    return filled.select("_key.*", *bucket_counts.columns[1:]).fillna(0, list(zeros))


def filter_not_null(df: DataFrame, *fields: str) -> DataFrame:
    """Drop rows with a null in any of ``fields``. Unlike ``dropna``, this supports pushdown."""
    for field in fields:
        df = df.filter(isnotnull(field))
    return df


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Drop duplicate copies of each key's row. Grouping by all non-map columns avoids a sort."""
    groupable = [
        field.name for field in df.schema if "map<" not in field.dataType.simpleString()
    ]
    return df.dropDuplicates(list(dict.fromkeys([key, *groupable])))


def _count_distinct_ids(
    df: DataFrame,
    by: Sequence[str],
    once: str,
    total: str,
    counts: NamedColumns,
    extremes: MinMaxSpecs,
) -> DataFrame:
    """Count distinct ids exactly, using one bitmap per 64 consecutive ids.

    Ids tend to arrive in order, so this shuffles up to 64 times fewer rows than a distinct.
    """
    id_col = col(once).cast("bigint")
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), id_col.bitwiseAND(63).cast("int")
    )
    bitmaps = df.groupBy(*by, shiftright(id_col, 6)).agg(
        bit_or(bit).alias(total),
        *(
            bit_or(when(condition, bit)).alias(name)
            for name, condition in counts.items()
        ),
        *(agg_func(field).alias(name) for name, (agg_func, field) in extremes.items()),
    )
    return bitmaps.groupBy(*by).agg(
        *(sum_or_zero(bit_count(name)).alias(name) for name in [total, *counts]),
        *(agg_func(name).alias(name) for name, (agg_func, _) in extremes.items()),
    )
