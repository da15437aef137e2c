"""Change point segmentation of time series, and incident detection from the segments.

The input is a histogram with a ``bucket`` column, so series length is bounded by the bucket count.
Series are shuffled once; all windows here are within a series and reuse that partitioning.

A metric has one of three scales, which determines its noise model:

``linear``
    Constant noise at every level.
``log``
    Noise that grows with the level, as is typical of latency.
``percent``
    The percentage of a bucket's records that match a condition. Noise is binomial, so two
    consecutive failures in a small sample are not treated as an outage.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    avg,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    cume_dist,
    desc,
    expr,
    greatest,
    inline,
    lag,
    lead,
    lit,
    log1p,
    row_number,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from ledgerlight.operators.buckets import filter_not_null

SCALES: dict[str, Callable[[Column], Column]] = {
    "linear": lambda value: value,
    "log": lambda value: log1p(greatest(value, lit(0.0))),
    "percent": lambda value: value / 100,
}

CostFunction = Callable[[np.ndarray, int], np.ndarray]

# The incident baseline is the segment level at this quantile of a series' buckets.
_BASELINE_SHARE = 0.1

# A ramp must fit better than a step by this many standard errors.
_RAMP_SIGNIFICANCE = 3

_EPSILON = 1e-9


def find_change_points(
    cost: CostFunction, size: int, penalty: float, min_length: int = 1
) -> list[int]:
    """Return the change points in ``range(size)`` that minimise cost plus a per-segment penalty.

    Uses PELT (Killick et al.). Splitting a segment must never increase ``cost(starts, stop)``, so
    a candidate start that trails the best by more than one penalty can safely be pruned.
    """
    min_cost = np.full(size + 1, np.inf)
    last_change = np.zeros(size + 1, int)
    min_cost[0], starts, pruned_at = 0, np.zeros(0, int), np.full(size + 1, size)
    for stop in range(min_length, size + 1):
        starts = np.append(
            starts[pruned_at[starts] > stop - min_length], stop - min_length
        )
        totals = min_cost[starts] + cost(starts, stop)
        min_cost[stop], last_change[stop] = (
            totals.min() + penalty,
            starts[totals.argmin()],
        )
        np.minimum.at(pruned_at, starts[totals > min_cost[stop]], stop)
    change_points = [size]
    while change_point := int(last_change[change_points[-1]]):
        change_points.append(change_point)
    return change_points[:0:-1]


def segment(
    histogram: DataFrame,
    metric: str,
    by: Sequence[str] = (),
    weight: str | None = None,
    scale: str = "linear",
    penalty: float = 3.0,
    min_buckets: int = 2,
) -> DataFrame:
    """Return each non-null point's ``bucket``, ``value``, ``weight`` and 1-based ``segment``.

    A change point must reduce the deviance by ``penalty`` times the log of the series length.
    ``weight`` is the record count for each value. Noise is estimated from first differences, then
    re-estimated excluding the detected changes, so a large incident does not mask a small one.
    """
    if scale not in SCALES:
        raise ValueError(f"Unknown scale {scale!r}; use one of {', '.join(SCALES)}.")

    @arrow_udf("array<int>")
    def label_series(values: pa.Array, weights: pa.Array) -> pa.Array:
        series = (
            (y.values.to_numpy(), w.values.to_numpy()) for y, w in zip(values, weights)
        )
        labels = [
            _label_segments(y, w, scale == "percent", penalty, min_buckets)
            for y, w in series
        ]
        return pa.array(labels, pa.list_(pa.int32()))

    value = col(metric).cast("double")
    point = struct(
        "bucket",
        value.alias("value"),
        (lit(1) if weight is None else col(weight)).cast("double").alias("weight"),
        SCALES[scale](value).alias("scaled"),
    )
    return (
        filter_not_null(histogram, metric)
        .groupBy(*by)
        .agg(sort_array(collect_list(point)).alias("point"))
        .withColumn(
            "segment", label_series.asNondeterministic()("point.scaled", "point.weight")
        )
        .select(*by, inline(arrays_zip("point", "segment")))
        .select(*by, "point.bucket", "point.value", "point.weight", "segment")
    )


def summarise_segments(
    histogram: DataFrame, metric: str, by: Sequence[str] = (), **options
) -> DataFrame:
    """Return each :func:`segment`'s range, mean ``level`` and ``change`` from the previous one."""
    previous_level = lag("level").over(Window.partitionBy(*by).orderBy("segment"))
    return (
        segment(histogram, metric, by, **options)
        .groupBy(*by, "segment")
        .agg(
            F.min("bucket").alias("first_bucket"),
            F.max("bucket").alias("last_bucket"),
            count("*").alias("buckets"),
            expr("sum(weight * value) / sum(weight)").alias("level"),
        )
        .withColumn("change", col("level") - previous_level)
    )


def find_incidents(
    histogram: DataFrame,
    metric: str,
    by: Sequence[str] = (),
    weight: str | None = None,
    scale: str = "linear",
    significance: float = 4.0,
    min_rise: float = 0.25,
) -> DataFrame:
    """Return each period in which a series was above its baseline, numbered by ``incident``.

    Adjacent segments form one incident if each exceeds the baseline by ``significance`` standard
    errors and by the fraction ``min_rise``. The incident must also be significant relative to its
    own variance, which excludes single spikes. An elevated period at the start of a series counts
    only if the series is mostly at baseline; otherwise the change is a drop rather than a rise.

    ``trend`` is ``step``, or ``gradual`` if a ramp fits better, in which case the ramp also sets
    ``onset``. ``after`` is the mean within the incident and ``before`` the mean outside all
    incidents. ``ended`` is the first bucket back at baseline, or null while ``ongoing``. A series
    with no incidents returns one row, with a trend of ``flat`` or ``oscillating``.
    """
    points = segment(histogram, metric, by, weight, scale)
    flagged = _flag_elevated_segments(
        points, by, SCALES[scale](col("value")), significance, min_rise
    )
    series_window = Window.partitionBy(*by)
    episode_window = series_window.orderBy("episode")
    std_error = sqrt(try_divide(greatest("noise", "scatter"), "weight"))
    is_incident = (col("excess") > significance * std_error) & ~col("has_fallen")
    episodes = (
        _summarise_episodes(flagged, by)
        .withColumn("ended", lead("first_bucket").over(episode_window))
        .withColumn("counts", is_incident.eqNullSafe(True))
        .withColumn("incident", count_if("counts").over(episode_window).cast("int"))
        .withColumn("is_calm", ~bool_or("counts").over(series_window))
        .filter("counts OR (is_calm AND episode = 0)")
    )
    return episodes.selectExpr(
        *by,
        "if(counts, incident, NULL) AS incident",
        "if(counts, shape.onset, NULL) AS onset",
        "if(counts, normal, NULL) AS before",
        "if(counts, shape.mean, NULL) AS after",
        "counts AND ended IS NULL AS ongoing",
        "if(counts, shape.trend, if(is_flat, 'flat', 'oscillating')) AS trend",
        "if(counts, ended, NULL) AS ended",
    )


def _label_segments(
    values: np.ndarray,
    weights: np.ndarray,
    is_proportion: bool,
    penalty: float,
    min_length: int,
) -> np.ndarray:
    size, splits = len(values), []
    squared_diffs = np.diff(values) ** 2 / (1 / weights[1:] + 1 / weights[:-1])
    while squared_diffs.any():
        variance = np.delete(squared_diffs, np.array(splits, int) - 1).sum() / max(
            size - 1 - len(splits), 1
        )
        cost = _build_deviance_cost(
            values,
            weights,
            max(variance, _EPSILON * squared_diffs.sum()),
            is_proportion,
        )
        previous_splits = splits
        splits = find_change_points(cost, size, penalty * np.log(size), min_length)
        if len(splits) <= len(previous_splits):
            break
    return 1 + np.searchsorted(splits, np.arange(size), "right")


def _build_deviance_cost(
    values: np.ndarray, weights: np.ndarray, variance: float, is_proportion: bool
) -> CostFunction:
    """Build the cost function for a constant-level segment, omitting split-independent terms."""
    mean = np.average(values, weights=weights)
    components = [values, 1 - values] if is_proportion else [values - mean]
    prefix_sums = np.pad(
        np.cumsum([weights, *(weights * components)], axis=1), [(0, 0), (1, 0)]
    )

    def gaussian_cost(starts: np.ndarray, stop: int) -> np.ndarray:
        weight, total = prefix_sums[:, [stop]] - prefix_sums[:, starts]
        return -(total**2) / (weight * variance)

    def binomial_cost(starts: np.ndarray, stop: int) -> np.ndarray:
        weight, *counts = prefix_sums[:, [stop]] - prefix_sums[:, starts]
        log_likelihood = sum(n * np.log(np.maximum(n / weight, 1e-300)) for n in counts)
        # Correct for overdispersion, which becomes noticeable at high record counts.
        return -2 * log_likelihood / max(1, variance / (mean * (1 - mean)))

    return binomial_cost if is_proportion else gaussian_cost


def _weighted_mean(value: Column, window: WindowSpec) -> Column:
    weight = when(value.isNotNull(), col("weight"))
    return try_divide(F.sum(weight * value).over(window), F.sum(weight).over(window))


def _flag_elevated_segments(
    points: DataFrame,
    by: Sequence[str],
    scaled: Column,
    significance: float,
    min_rise: float,
) -> DataFrame:
    """Flag points whose segment is significantly above the baseline segment."""
    series_window = Window.partitionBy(*by)
    segment_window = Window.partitionBy(*by, "segment")
    segment_stats = struct(
        _weighted_mean(scaled, segment_window).alias("level"),
        _weighted_mean(col("value"), segment_window).alias("mean"),
        F.sum("weight").over(segment_window).alias("weight"),
    )
    is_baseline_candidate = (
        cume_dist().over(series_window.orderBy("own")) >= _BASELINE_SHARE
    )
    degrees_of_freedom = count("*").over(series_window) - F.max("segment").over(
        series_window
    )
    std_error = expr("sqrt(noise / own.weight + noise / calm.weight)")
    margin = (min_rise + _EPSILON) * F.abs("calm.mean")
    return (
        points.withColumn("own", segment_stats)
        .withColumn("residual", col("weight") * (scaled - col("own.level")) ** 2)
        .withColumn("usual", when(is_baseline_candidate, col("own")))
        .withColumn("calm", F.min("usual").over(series_window))
        .withColumn(
            "noise",
            try_divide(F.sum("residual").over(series_window), degrees_of_freedom),
        )
        .withColumn("excess", expr("own.level - calm.level"))
        .withColumn("raised", expr("own.mean - calm.mean") > margin)
        .withColumn(
            "raised", col("raised") & (col("excess") > significance * std_error)
        )
    )


def _summarise_episodes(flagged: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per episode: an elevated period and the baseline period before it.

    Fits both a step and a linear ramp from every point to the end of the episode.
    """
    is_elevated = col("raised")
    series_window = Window.partitionBy(*by)
    time_window = series_window.orderBy("bucket")
    reverse_window = Window.partitionBy(*by, "episode").orderBy(desc("bucket"))
    terms = {
        "w": "1",
        "y": "rise",
        "t": "ahead",
        "tt": "ahead * ahead",
        "ty": "ahead * rise",
    }
    suffix_sums = (
        F.sum(expr(f"weight * {term}")).over(reverse_window).alias(n)
        for n, term in terms.items()
    )
    ramp_explained = """pow(greatest((ahead + 1) * rest.y - rest.ty, 0), 2)
        / (pow(ahead + 1, 2) * rest.w - 2 * (ahead + 1) * rest.t + rest.tt)"""

    def build_fit(trend: str, explained: str) -> str:
        fields = f"{explained} AS explained, bucket AS onset, normal + rest.y / rest.w AS mean"
        return f"struct({fields}, '{trend}' AS trend)"

    def filter_elevated(aggregate: str) -> str:
        return f"{aggregate} FILTER (WHERE raised)"

    agg_exprs = {
        "first_bucket": "min(bucket)",
        "buckets": "count_if(raised)",
        "weight": filter_elevated("sum(weight)"),
        "excess": f"{filter_elevated('sum(weight * excess)')} / {filter_elevated('sum(weight)')}",
        "scatter": f"try_divide({filter_elevated('sum(residual)')}, count_if(raised) - 1)",
        "squares": filter_elevated("sum(weight * rise * rise)"),
        "has_fallen": "bool_and(raised) AND max(raised_share) >= 0.5",
        "step": filter_elevated(
            f"min_by({build_fit('step', 'rest.y * rest.y / rest.w')}, bucket)"
        ),
        "ramp": f"max({build_fit('gradual', ramp_explained)})",
    }
    gain = expr("ramp.explained - step.explained")
    residual = expr("squares - ramp.explained")
    ramp_threshold = (
        greatest(residual, _EPSILON * col("squares")) * _RAMP_SIGNIFICANCE**2
    )
    return (
        flagged.withColumns(
            {
                "normal": _weighted_mean(
                    when(~is_elevated, col("value")), series_window
                ),
                "is_flat": F.min("value").over(series_window)
                == F.max("value").over(series_window),
                "raised_share": avg(is_elevated.cast("int")).over(series_window),
                "recovers": lag(is_elevated).over(time_window) & ~is_elevated,
            }
        )
        .withColumn("episode", count_if("recovers").over(time_window))
        .withColumns(
            {"rise": expr("value - normal"), "ahead": row_number().over(reverse_window)}
        )
        .withColumn("rest", struct(*suffix_sums))
        .groupBy(*by, "episode", "normal", "noise", "is_flat")
        .agg(*(expr(agg_expr).alias(name) for name, agg_expr in agg_exprs.items()))
        .withColumn("is_ramp", gain * col("buckets") > ramp_threshold)
        .withColumn("shape", expr("if(is_ramp, ramp, step)"))
    )
