"""Exact percentiles for groups of any size.

Spark's built-in exact ``percentile`` holds all distinct values of a group in one task's memory.
This module first counts each group's values in narrow bands (histogram bins), then sorts only the
few bands that contain a target rank.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, log1p, signum, struct, when

from ledgerlight.functions.predicates import any_of
from ledgerlight.operators.buckets import filter_not_null

# Each band spans about 0.1% of its value, so roughly 21,000 bands cover 0 to one billion.
_BANDS_PER_LOG_UNIT = 1000


def exact_percentiles(
    df: DataFrame, by: Sequence[str], field: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Compute the ``count``, ``mean``, ``max`` and named percentiles of ``field`` per group.

    Percentiles are linearly interpolated at the zero-based rank ``fraction * (count - 1)``. Nulls
    are ignored, and groups with only null values are omitted.
    """
    if not fractions or not all(0 <= fraction <= 1 for fraction in fractions.values()):
        raise ValueError("Give one or more percentiles, as fractions from 0 to 1.")
    value = col("_value")
    band = signum(value) * floor(log1p(F.abs(value)) * _BANDS_PER_LOG_UNIT)
    # A struct join key is never null and compares its fields null-safely, preserving null groups.
    value_counts_df = (
        filter_not_null(df, field)
        .groupBy(*by, col(field).cast("double").alias("_value"))
        .agg(count("*").alias("_rows"))
        .select(struct(*by, band.alias("_band")).alias("_key"), "_value", "_rows")
    )
    ranks = {
        name: (col("count") - 1) * float(fraction)
        for name, fraction in fractions.items()
    }
    band_window = Window.partitionBy("_key").orderBy("_value")
    candidates_df = value_counts_df.join(
        _find_bands_for_ranks(value_counts_df, by, list(ranks.values())), "_key"
    ).withColumn("_through", col("_before") + F.sum("_rows").over(band_window))
    summary_df = candidates_df.groupBy(
        *(col("_key")[name].alias(name) for name in by)
    ).agg(
        F.max("count").alias("count"),
        F.max("mean").alias("mean"),
        *(_interpolate_at_rank(rank).alias(name) for name, rank in ranks.items()),
        F.max("max").alias("max"),
    )
    return filter_not_null(summary_df, "count")


def _find_bands_for_ranks(
    value_counts_df: DataFrame, by: Sequence[str], ranks: Sequence[Column]
) -> DataFrame:
    """Return the bands that bracket the target ranks, with their row offsets and group totals."""
    bands_df = value_counts_df.groupBy("_key").agg(
        F.sum("_rows").alias("_size"),
        F.sum(col("_rows") * col("_value")).alias("_sum"),
        F.max("_value").alias("_max"),
    )
    running_window = Window.partitionBy(*by).orderBy("_band")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    band_stats_df = bands_df.select("*", "_key.*").select(
        "_key",
        "_size",
        (F.sum("_size").over(running_window) - col("_size")).alias("_before"),
        F.sum("_size").over(group_window).alias("count"),
        (F.sum("_sum").over(group_window) / F.sum("_size").over(group_window)).alias(
            "mean"
        ),
        F.max("_max").over(group_window).alias("max"),
    )
    start = col("_before")
    stop = col("_before") + col("_size")
    return band_stats_df.filter(
        any_of((rank > start - 1) & (rank < stop) for rank in ranks)
    )


def _interpolate_at_rank(rank: Column) -> Column:
    lower = F.min(when(col("_through") > floor(rank), col("_value")))
    upper = F.min(when(col("_through") > ceil(rank), col("_value")))
    return lower + (upper - lower) * F.max(rank - floor(rank))
