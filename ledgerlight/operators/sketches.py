"""Estimates from mergeable sketches: one pass, fixed memory, and only sketches are shuffled."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from ledgerlight.functions.columns import quoted
from ledgerlight.operators.buckets import filter_not_null, top_terms
from ledgerlight.operators.ordering import top_rows
from ledgerlight.runtime import create_local_df

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14

# A frequent-items sketch with m counters has an error of at most 3.5 / m times the row count.
_FREQUENT_ITEMS_ERROR = 3.5


def estimate_distinct(
    df: DataFrame, field: str, by: Sequence[str] = (), also_over: str | None = None
) -> DataFrame:
    """Return the exact ``row_count`` and an ``estimate`` of a field's distinct count per group.

    ``also_over`` names one of the ``by`` columns to roll up. This adds subtotal rows in which that
    column is null, computed by merging sketches rather than rescanning the data.
    """
    hashed = when(isnotnull(field), xxhash64(field))
    sketches = df.groupBy(*by).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(hashed, _REGISTER_BITS).alias("_sketch"),
    )
    if also_over is not None:
        subtotal_keys = [name for name in by if name != also_over]
        sketches = sketches.groupingSets([list(by), subtotal_keys], *by).agg(
            F.sum("row_count").alias("row_count"),
            hll_union_agg("_sketch").alias("_sketch"),
        )
    return sketches.select(
        *by, "row_count", hll_sketch_estimate("_sketch").alias("estimate")
    )


def estimate_percentiles(
    df: DataFrame,
    by: Sequence[str],
    field: str,
    fractions: Mapping[str, float],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Return a field's approximate percentiles and exact ``count`` and ``max`` per group.

    The rank of an estimate is off by at most ``rank_error`` times the count.
    """
    estimates = percentile_approx(field, list(fractions.values()), int(1 / rank_error))
    return (
        filter_not_null(df, field)
        .groupBy(*by)
        .agg(
            count("*").alias("count"),
            *(
                estimates[i].cast("double").alias(name)
                for i, name in enumerate(fractions)
            ),
            F.max(field).alias("max"),
        )
    )


def estimate_top_terms(
    df: DataFrame, field: str, size: int = 20, counters: int = 12_000
) -> DataFrame:
    """Return a column's most frequent values, with ``doc_count`` accurate to ``error_bound``.

    The sketch only reports values whose frequency exceeds its error. If it returns fewer than
    ``size`` values, this falls back to exact counts with an error bound of 0.
    """
    non_null_df = filter_not_null(df, field)
    sketch = expr(f"approx_top_k({quoted(field)}, {size}, {counters})")
    total, frequent_items = non_null_df.agg(count("*"), sketch).first()
    if len(frequent_items) < size:
        top = top_terms(non_null_df, field, size)
        error_bound = 0
    else:
        schema = f"{quoted(field)} {df.schema[field].dataType.simpleString()}, doc_count bigint"
        estimates = create_local_df(df.sparkSession, frequent_items, schema)
        top = top_rows(estimates, [desc("doc_count"), field], size)
        error_bound = int(total * _FREQUENT_ITEMS_ERROR / counters)
    return top.withColumns(
        {
            "error_bound": lit(error_bound).cast("bigint"),
            "total": lit(total).cast("bigint"),
        }
    )
