"""Onset detection and trend classification for time series.

The input is a histogram with a ``bucket`` column, never raw rows, so a window holds no more rows
than there are time buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    stddev_samp,
    when,
)


def detect_onset(
    histogram: DataFrame,
    metric: str,
    by: Sequence[str] = (),
    lookback: int = 12,
    deviations: float = 3.0,
    min_ratio: float = 2.0,
) -> DataFrame:
    """Find the first bucket of each series that exceeds its rolling threshold.

    A bucket's ``threshold`` is the mean of the previous ``lookback`` values plus ``deviations``
    sample standard deviations, and at least ``min_ratio`` times that mean. It is null without a
    full lookback window, since a few low values would cause false positives. The breach is
    ``ongoing`` if the latest value still exceeds the threshold at onset.
    """
    value = col(metric)
    lookback_window = (
        Window.partitionBy(*by).orderBy("bucket").rowsBetween(-lookback, -1)
    )
    mean = avg(value).over(lookback_window)
    stddev = stddev_samp(value).over(lookback_window)
    threshold = greatest(mean + deviations * stddev, min_ratio * mean)
    with_threshold = histogram.withColumn(
        "threshold", when(count(value).over(lookback_window) == lookback, threshold)
    )
    breach_time = when(value > col("threshold"), col("bucket"))
    onset_threshold = min_by("threshold", breach_time)
    return with_threshold.groupBy(*by).agg(
        count("*").alias("buckets"),
        F.min(breach_time).alias("onset"),
        min_by(value, breach_time).alias("onset_value"),
        onset_threshold.alias("threshold"),
        (max_by(value, "bucket") > onset_threshold).eqNullSafe(True).alias("ongoing"),
    )


def classify_trend(
    histogram: DataFrame, metric: str, by: Sequence[str] = ()
) -> DataFrame:
    """Classify the ``trend`` of each series from its ``variation``, the sum of absolute changes.

    The trend is ``flat`` if the variation is zero, ``step`` if a single change accounts for at
    least half of it, ``gradual`` if the net change does, and ``oscillating`` otherwise.
    """
    previous = lag(metric).over(Window.partitionBy(*by).orderBy("bucket"))
    series_stats = (
        histogram.withColumn(
            "_change", coalesce(F.abs(col(metric) - previous), lit(0.0))
        )
        .groupBy(*by)
        .agg(
            count("*").alias("buckets"),
            min_by(metric, "bucket").alias("first"),
            max_by(metric, "bucket").alias("last"),
            coalesce(F.sum("_change"), lit(0.0)).alias("variation"),
            F.max("_change").alias("largest_change"),
        )
    )
    half_variation = col("variation") / 2
    return series_stats.withColumn(
        "trend",
        when(half_variation == 0, "flat")
        .when(col("largest_change") >= half_variation, "step")
        .when(F.abs(col("last") - col("first")) >= half_variation, "gradual")
        .otherwise("oscillating"),
    )
