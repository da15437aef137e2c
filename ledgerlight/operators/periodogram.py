"""Spectral analysis to distinguish periodic signals from noise and trend."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    regr_intercept,
    regr_slope,
    struct,
    transform,
    when,
)

from ledgerlight.functions.periods import MICROSECOND, Period
from ledgerlight.operators.buckets import filter_not_null

# Rounding tolerance for treating a residual sum of squares as zero, or two powers as equal.
_EPSILON = 1e-9


def periodogram(
    histogram: DataFrame,
    metric: str,
    width: timedelta,
    period: Period,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the ``power`` spectrum and number of ``buckets`` for each series.

    ``power[k]`` is the power at k cycles per period. Each series is first detrended with a linear
    least-squares fit, so drift contributes no power. Missing buckets and nulls are excluded rather
    than treated as zero. Power is normalised so that noise averages 1, and is null for a series
    that the trend fully explains.
    """
    bucket_range = period.bucket_numbers(width)

    @arrow_udf("array<double>")
    def compute_spectra(bucket_indices: pa.Array, residuals: pa.Array) -> pa.Array:
        series = (
            (t.values.to_numpy(), r.values.to_numpy())
            for t, r in zip(bucket_indices, residuals)
        )
        return pa.array(
            [_compute_power_spectrum(t, r, len(bucket_range)) for t, r in series],
            pa.list_(pa.float64()),
        )

    t = col("_t")
    series_window = Window.partitionBy(*by)
    slope, intercept = (
        fit(metric, t).over(series_window) for fit in (regr_slope, regr_intercept)
    )
    residual = coalesce(col(metric) - intercept - slope * t, lit(0.0))
    return (
        filter_not_null(histogram, metric)
        .withColumn(
            "_t",
            expr(f"unix_micros(bucket) DIV {width // MICROSECOND}")
            - bucket_range.start,
        )
        .filter(t.between(0, len(bucket_range) - 1))
        .withColumn("_residual", residual)
        .groupBy(*by)
        .agg(
            count("*").alias("buckets"),
            collect_list(struct(t, "_residual")).alias("_all"),
        )
        .select(
            *by, "buckets", compute_spectra("_all._t", "_all._residual").alias("power")
        )
    )


def find_cycles(
    histogram: DataFrame,
    metric: str,
    width: timedelta,
    period: Period,
    by: Sequence[str] = (),
    min_cycles: int = 3,
    false_alarm_rate: float = 0.01,
    min_explained_variance: float = 0.25,
) -> DataFrame:
    """Detect periodicity per series: ``peak_power``, ``is_periodic`` and, if so, ``cycle_buckets``.

    Tests frequencies from ``min_cycles`` per period to just below the Nyquist frequency. A peak is
    significant if the probability of noise reaching it at any tested frequency is below
    ``false_alarm_rate``. Large samples make even weak signals significant, so the peak must also
    explain more than the fraction ``min_explained_variance`` of the detrended variance. Ties go to
    the longest cycle.
    """
    n_buckets = len(period.bucket_numbers(width))
    if not (frequencies := range(min_cycles, (n_buckets + 1) // 2)):
        raise ValueError("The period has too few buckets to show that many cycles.")
    peak = col("peak_power")
    is_significant = peak > math.log(len(frequencies) / false_alarm_rate)
    is_strong = peak > col("buckets") * min_explained_variance / 2
    is_peak = transform("power", lambda power: power >= peak - _EPSILON)
    peak_frequency = array_position(is_peak, True) + frequencies.start - 1
    return (
        periodogram(histogram, metric, width, period, by)
        .withColumn("power", F.slice("power", frequencies.start + 1, len(frequencies)))
        .withColumn("peak_power", array_max("power"))
        .withColumn("is_periodic", (is_significant & is_strong).eqNullSafe(True))
        .withColumn(
            "cycle_buckets", when(col("is_periodic"), n_buckets / peak_frequency)
        )
        .drop("power")
    )


def _compute_power_spectrum(
    bucket_indices: np.ndarray, residuals: np.ndarray, size: int
) -> np.ndarray | None:
    if (sum_of_squares := residuals @ residuals) < _EPSILON:
        return None
    return (
        np.abs(np.fft.rfft(np.bincount(bucket_indices, residuals, size))) ** 2
        / sum_of_squares
    )
