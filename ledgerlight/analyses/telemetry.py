"""Slowdown detection and impact analysis.

Spans and log entries are not deduplicated by default: for rates and latencies, a few duplicates
do not justify shuffling the largest tables by id.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, lit, log1p, try_divide, when

from ledgerlight.analyses.customers import get_latest_segments
from ledgerlight.analyses.failures import NARROW_BUCKET_WIDTH, is_failure
from ledgerlight.analyses.terms import SLOW_MS
from ledgerlight.functions.measures import percent, sum_or_zero
from ledgerlight.functions.periods import ALL_TIME, MINUTE, Period
from ledgerlight.functions.predicates import one_of
from ledgerlight.operators.buckets import (
    buckets,
    fill_empty_buckets,
    filter_not_null,
    time_histogram,
)
from ledgerlight.operators.lags import cross_correlation
from ledgerlight.operators.ordering import (
    with_global_row_number,
    top_per_group,
    parse_sort_order,
)
from ledgerlight.operators.percentiles import exact_percentiles
from ledgerlight.operators.periodogram import find_cycles
from ledgerlight.operators.segmentation import find_incidents
from ledgerlight.operators.skew import lookup_join
from ledgerlight.runtime import written


def is_slow(slow_ms: int = SLOW_MS) -> Column:
    """Return true for spans that took at least ``slow_ms``."""
    return col("duration_ms") >= slow_ms


def is_degraded(slow_ms: int = SLOW_MS) -> Column:
    """Return true for spans that were slow or ended in an error."""
    return is_slow(slow_ms) | col("is_error")


def compute_latency_series(
    spans: DataFrame,
    group_key: str,
    width: timedelta,
    period: Period = ALL_TIME,
    once: str | None = None,
) -> DataFrame:
    """Compute ``calls`` and ``avg_ms`` per non-empty time bucket, ignoring null durations."""
    timed_spans = filter_not_null(
        spans.filter(period.covers()), group_key, "duration_ms"
    )
    metrics = {"avg_ms": avg("duration_ms")}
    return time_histogram(
        timed_spans, width, [group_key], once=once, total="calls", metrics=metrics
    )


def build_latency_rollup(
    spans: DataFrame, period: Period, slow_ms: int = SLOW_MS
) -> DataFrame:
    """Aggregate spans by minute, service and dependency, for a period and the preceding one.

    ``phase`` is ``current`` or ``baseline``. Most slowdown analyses re-aggregate this rollup.
    """
    duration = col("duration_ms")
    return time_histogram(
        _with_phase(spans, period),
        MINUTE,
        ["service", "dependency", "phase"],
        total="spans",
        counts={"errors": col("is_error"), "slow_spans": is_slow(slow_ms)},
        metrics={
            "calls": count(duration),
            "total_ms": F.sum(duration.cast("double")),
            "slow_ms": F.sum(when(is_slow(slow_ms), duration)),
        },
    )


def compute_latency_by_minute(rollup: DataFrame) -> DataFrame:
    """Compute timed ``calls`` and ``avg_ms`` per service and minute, omitting empty minutes."""
    return (
        rollup.filter(col("calls") > 0)
        .groupBy("bucket", "service")
        .agg(
            F.sum("calls").alias("calls"),
            (F.sum("total_ms") / F.sum("calls")).alias("avg_ms"),
        )
    )


def detect_service_slowdowns(rollup: DataFrame) -> DataFrame:
    """Detect latency increases per service, with the start, shape and end of each."""
    return slowdowns(compute_latency_by_minute(rollup), "service")


def slowdowns(latency: DataFrame, group_key: str) -> DataFrame:
    """Detect latency increases per group in the output of :func:`compute_latency_series`."""
    incidents = find_incidents(
        latency, "avg_ms", [group_key], weight="calls", scale="log"
    )
    return incidents.withColumnsRenamed({"before": "before_ms", "after": "after_ms"})


def detect_latency_cycles(
    spans: DataFrame, period: Period, group_key: str = "dependency"
) -> DataFrame:
    """Detect periodic latency per group and its cycle length in minutes, deduplicating spans.

    Latency is log-transformed so that a few outliers do not mask the periodicity.
    """
    timed_spans = spans.filter(col("duration_ms") >= 0)
    latency = compute_latency_series(
        timed_spans, group_key, MINUTE, period, once="span_id"
    )
    cycles = find_cycles(
        latency.withColumn("log", log1p("avg_ms")), "log", MINUTE, period, [group_key]
    )
    return cycles.withColumnsRenamed(
        {"buckets": "minutes", "cycle_buckets": "period_minutes"}
    )


def correlate_sources(
    spans: DataFrame,
    logs: DataFrame,
    payments: DataFrame,
    width: timedelta = NARROW_BUCKET_WIDTH,
    slow_ms: int = SLOW_MS,
) -> DataFrame:
    """Count slow spans, log errors and warnings, and failed payments per time bucket."""
    slow_counts = spans.filter(is_slow(slow_ms)).selectExpr("ts", "1L AS slow_spans")
    return timeline(slow_counts, logs, payments, width)


def timeline(
    slow_counts: DataFrame,
    logs: DataFrame | None,
    payments: DataFrame | None,
    width: timedelta = NARROW_BUCKET_WIDTH,
) -> DataFrame:
    """Build the :func:`correlate_sources` timeline from ``slow_spans`` counts by ``ts``.

    The columns of a missing source are null.
    """
    levels = {"log_errors": "ERROR", "log_warnings": "WARN"}
    span_metrics = {"slow_spans": F.sum("slow_spans")}
    counts = time_histogram(
        slow_counts.filter(col("slow_spans") > 0), width, metrics=span_metrics
    )
    if logs is not None:
        log_counts = time_histogram(
            logs.filter(one_of("log_level", *levels.values())),
            width,
            counts={name: one_of("log_level", level) for name, level in levels.items()},
        )
        counts = counts.unionByName(log_counts, allowMissingColumns=True)
    if payments is not None:
        failure_counts = time_histogram(
            payments.filter(is_failure()),
            width,
            once="payment_id",
            total="failed_payments",
        )
        counts = counts.unionByName(failure_counts, allowMissingColumns=True)
    null_count = lit(None).cast("bigint")
    signals = (
        (sum_or_zero(name) if name in counts.columns else null_count).alias(name)
        for name in ["slow_spans", *levels, "failed_payments"]
    )
    return counts.groupBy("bucket").agg(*signals)


def compute_lead_lag(
    spans: DataFrame,
    logs: DataFrame,
    payments: DataFrame,
    period: Period,
    max_lag_minutes: int = 30,
) -> DataFrame:
    """Cross-correlate the :func:`correlate_sources` signals to find their lead or lag in minutes."""
    sources_in_period = (
        source.filter(period.covers()) for source in (spans, logs, payments)
    )
    counts = correlate_sources(*sources_in_period, width=MINUTE)
    signals = counts.drop("bucket").columns
    minute_counts = written(fill_empty_buckets(counts, MINUTE, period, zeros=signals))
    correlations = cross_correlation(minute_counts, signals, MINUTE, max_lag_minutes)
    return correlations.withColumnRenamed("lag", "lag_minutes")


def rank_bottlenecks(
    spans: DataFrame, period: Period, slow_ms: int = SLOW_MS
) -> DataFrame:
    """Rank dependencies by the time spent in slow calls to them. Ties share a ``position``."""
    dependency_stats = buckets(
        filter_not_null(spans.filter(period.covers()), "dependency"),
        ["dependency"],
        total="calls",
        counts={"slow_calls": is_slow(slow_ms)},
        metrics={
            "slow_ms": sum_or_zero(when(is_slow(slow_ms), col("duration_ms"))),
            "max_ms": F.max("duration_ms"),
        },
    )
    numbered = with_global_row_number(
        dependency_stats, parse_sort_order("-slow_ms", "dependency")
    )
    min_positions = numbered.groupBy("slow_ms").agg(F.min("position").alias("position"))
    ranked = lookup_join(
        numbered.drop("position"), min_positions, ["slow_ms"], salt_by=["dependency"]
    )
    return ranked.select("dependency", "position", *dependency_stats.columns[1:])


def compute_segment_impact(
    spans: DataFrame, profiles: DataFrame, period: Period, slow_ms: int = SLOW_MS
) -> DataFrame:
    """Compute the percentage of active users with a slow or failed call per customer segment."""
    activity = spans.filter(period.covers()).withColumn(
        "affected", is_degraded(slow_ms)
    )
    return aggregate_impact_by_segment(activity, get_latest_segments(profiles))


def aggregate_impact_by_segment(
    activity: DataFrame, segments: DataFrame | None
) -> DataFrame:
    """Compute the percentage of affected users per segment from ``user_id`` and ``affected``."""
    users = _aggregate_user_activity(activity)
    if segments is None:
        return _compute_affected_pct(
            users.withColumn("segment", lit("unknown")), "segment"
        )
    users = users.join(segments, "user_id", "left").fillna({"segment": "unknown"})
    return _compute_affected_pct(users, "segment")


def aggregate_impact_by_service(activity: DataFrame) -> DataFrame:
    """Compute the percentage of active users who were ``affected`` in each service."""
    return _compute_affected_pct(
        _aggregate_user_activity(activity, "service"), "service"
    )


def compare_to_baseline(
    spans: DataFrame, period: Period, rollup: DataFrame | None = None
) -> DataFrame:
    """Compare each service's latency, throughput and error rate with the preceding period.

    Pass a materialized :func:`build_latency_rollup` result to save a scan of the spans.
    """
    group_keys = ["service", "phase"]
    rollup = build_latency_rollup(spans, period) if rollup is None else rollup
    latency = exact_percentiles(
        _with_phase(spans, period), group_keys, "duration_ms", {"p95_ms": 0.95}
    )
    traffic = rollup.groupBy(group_keys).agg(
        F.sum("spans").alias("spans"), F.sum("errors").alias("errors")
    )
    metrics = {
        "avg_ms": col("mean"),
        "p95_ms": col("p95_ms"),
        "per_minute": col("spans") / (period.length / MINUTE),
        "error_pct": percent("errors", "spans"),
    }
    ratios = {"latency": "avg_ms", "throughput": "per_minute", "error": "error_pct"}
    return (
        latency.unionByName(traffic, allowMissingColumns=True)
        .groupBy("service")
        .agg(
            *(
                F.max(when(one_of("phase", phase), metric)).alias(f"{phase}_{name}")
                for name, metric in metrics.items()
                for phase in ("baseline", "current")
            )
        )
        .fillna(0.0, ["baseline_per_minute", "current_per_minute"])
        .withColumns(
            {
                f"{ratio}_ratio": try_divide(f"current_{name}", f"baseline_{name}")
                for ratio, name in ratios.items()
            }
        )
    )


def summarize_slowdown(
    spans: DataFrame, rollup: DataFrame, logs: DataFrame | None, period: Period
) -> DataFrame:
    """Return the baseline comparison with each service's likely ``bottleneck`` and ``log_errors``.

    Without logs, ``log_errors`` is null (unknown) rather than zero.
    """
    slow_totals = (
        filter_not_null(
            rollup.filter(one_of("phase", "current")), "dependency", "slow_ms"
        )
        .groupBy("service", "dependency")
        .agg(F.sum("slow_ms").alias("slow_ms"))
    )
    bottlenecks = top_per_group(
        slow_totals, ["service"], parse_sort_order("-slow_ms", "dependency"), 1
    )
    summary = compare_to_baseline(spans, period, rollup).join(
        bottlenecks.select("service", col("dependency").alias("bottleneck")),
        "service",
        "left",
    )
    if logs is None:
        return summary.withColumn("log_errors", lit(None).cast("bigint"))
    errors = logs.filter(period.covers() & one_of("log_level", "ERROR"))
    error_counts = buckets(errors, ["service"], total="log_errors")
    return summary.join(error_counts, "service", "left").fillna({"log_errors": 0})


def _with_phase(spans: DataFrame, period: Period) -> DataFrame:
    baseline = period.preceding()
    spans_in_range = spans.filter(
        Period(baseline.start, period.end, period.include_end).covers()
    )
    return spans_in_range.withColumn(
        "phase", when(baseline.covers(), "baseline").otherwise("current")
    )


def _aggregate_user_activity(activity: DataFrame, *group_keys: str) -> DataFrame:
    by_user = filter_not_null(activity, "user_id").groupBy(*group_keys, "user_id")
    return by_user.agg(bool_or("affected").alias("affected"))


def _compute_affected_pct(users: DataFrame, group_key: str) -> DataFrame:
    counts = {"affected_users": col("affected")}
    return buckets(users, [group_key], total="active_users", counts=counts).withColumn(
        "affected_pct", percent("affected_users", "active_users")
    )
