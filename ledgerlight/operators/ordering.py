"""Sorting, row numbering, top-k and running totals that avoid single-task bottlenecks.

Every ``order`` should end in a unique key; otherwise tie-breaking is nondeterministic.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    desc,
    desc_nulls_last,
    expr,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from ledgerlight.functions.columns import ColumnOrName
from ledgerlight.operators.skew import (
    estimate_heavy_keys,
    rows_per_task,
    split_by_heavy_keys,
)
from ledgerlight.runtime import create_local_df, written

# Up to this threshold, Spark applies the per-group limit before the shuffle automatically.
_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_SALT_BUCKETS = 1024
_SLICES_PER_TASK = 4


def parse_sort_order(*fields: str) -> list[Column]:
    """Parse field names into nulls-last sort expressions. A leading ``-`` means descending."""
    return [
        desc_nulls_last(field[1:]) if field.startswith("-") else asc_nulls_last(field)
        for field in fields
    ]


def top_rows(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    size: int,
    position_col: str = "position",
) -> DataFrame:
    """Return the top ``size`` rows, numbered from 1. Each task emits only its local top rows."""
    row_number = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return df.orderBy(*order).limit(size).select(row_number.alias(position_col), "*")


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    size: int,
    position_col: str = "position",
) -> DataFrame:
    """Return the top ``size`` rows of each group, numbered from 1.

    The task that ranks a group receives only each partition's top rows, regardless of group size.
    """
    if size >= int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        salt = pmod(xxhash64(to_json(struct("*"))), _SALT_BUCKETS)
        df = _limit_by_row_number(df, [*by, salt], order, size, position_col).drop(
            position_col
        )
    top_df = _limit_by_row_number(df, by, order, size, position_col)
    return top_df.withColumn(position_col, col(position_col).cast("bigint"))


def latest_versions(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key_cols``, keeping the row with the highest ``version_cols`` values."""
    return top_per_group(
        df, key_cols, [desc(name) for name in version_cols], 1, "_age"
    ).drop("_age")


def with_global_row_number(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    position_col: str = "position",
    path: str | None = None,
) -> DataFrame:
    """Add a global row number in the given order, starting from 1.

    Rows are sorted in parallel and written to order-preserving files at ``path`` or in the shared
    directory. The row number is derived from the row's index in its file and the row counts of the
    preceding files, so it is stable across task retries.
    """
    materialized_df = written(df.orderBy(*order), path).select(
        col("_metadata.file_name").alias("_file"),
        col("_metadata.row_index").alias("_row"),
        "*",
    )
    row_counts = dict(materialized_df.groupBy("_file").count().collect())
    files = sorted(
        row_counts,
        key=lambda name: [int(number) for number in re.findall(r"\d+", name)],
    )
    offsets = accumulate((row_counts[name] for name in files), initial=1)
    offsets_df = create_local_df(
        df.sparkSession, zip(files, offsets), "_file string, _first bigint"
    )
    return (
        materialized_df.join(broadcast(offsets_df), "_file")
        .select((col("_first") + col("_row")).alias(position_col), "*")
        .drop("_file", "_row", "_first")
    )


def with_range_slices(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Add a global row number (``place``) and a zero-based row range index (``slice``).

    Each slice is small enough to process in memory, regardless of key skew.
    """
    slice_size = max(2, rows_per_task(df.sparkSession) // _SLICES_PER_TASK)
    return with_global_row_number(df, order, "place").withColumn(
        "slice", expr(f"(place - 1) DIV {slice_size}")
    )


def with_running_total(
    df: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName], value: Column
) -> DataFrame:
    """Sum a non-null ``value`` over the distinct rows of each group.

    ``so_far`` is the sum up to and including the row, and ``in_all`` that of its whole group.
    Ordinary groups take one shuffle and one window. Heavy ones are sorted in parallel and cut
    into slices, each of which starts from the sum of the slices before it.
    """
    heavy_keys = estimate_heavy_keys(df, by)
    regular_df, skewed_df = (
        split_by_heavy_keys(df, by, heavy_keys) if heavy_keys else (df, None)
    )
    regular_totals_df = (
        regular_df.repartition(*by).distinct().withColumns(_sums(value, by, order))
    )
    if skewed_df is None:
        return regular_totals_df

    # A struct join key compares its fields null-safely, so groups with null keys are preserved.
    slice_id = expr(f"_place DIV {rows_per_task(df.sparkSession)}").alias("_number")
    sliced_df = with_global_row_number(
        skewed_df.distinct(), [*by, *order], "_place"
    ).withColumn("_slice", struct(*by, slice_id))
    offsets_df = (
        sliced_df.groupBy(*by, "_slice._number")
        .agg(F.sum(value).alias("_sum"))
        .withColumns(
            {"_slice": struct(*by, "_number"), **_sums(col("_sum"), by, ["_number"])}
        )
        .selectExpr("_slice", "so_far - _sum AS _carried", "in_all")
    )
    running_total = col("_carried") + _sums(value, ["_slice"], ["_place"])["so_far"]
    return regular_totals_df.unionByName(
        sliced_df.join(offsets_df, "_slice").select(
            *df.columns, running_total.alias("so_far"), "in_all"
        )
    )


def _limit_by_row_number(
    df: DataFrame,
    by: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    size: int,
    position_col: str,
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(position_col, row_number).filter(col(position_col) <= size)


def _sums(
    value: Column, by: Sequence[str], order: Sequence[ColumnOrName]
) -> dict[str, Column]:
    group_window = Window.partitionBy(*by).orderBy(*order)
    frame_ends = {"so_far": Window.currentRow, "in_all": Window.unboundedFollowing}
    return {
        name: F.sum(value).over(
            group_window.rowsBetween(Window.unboundedPreceding, end)
        )
        for name, end in frame_ends.items()
    }
