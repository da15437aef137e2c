"""Reports on spans and application logs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.analyses import error_messages, telemetry, traces
from ledgerlight.functions.periods import DAY, HOUR, MINUTE, Period
from ledgerlight.jobs.critical_paths import analyze_critical_paths
from ledgerlight.jobs.outages import trace_outages
from ledgerlight.operators import segmentation, series
from ledgerlight.plans.defaults import AS_OF
from ledgerlight.runtime import make_temp_path
from ledgerlight.sources.tables import read_table

INCIDENT_WINDOW = 6 * HOUR


def correlate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count slow spans, log errors, warnings and failed payments per five-minute bucket."""
    logs = _logs(spark, data_dir)
    payments = read_table(spark, data_dir, "payments")
    return telemetry.correlate_sources(_spans(spark, data_dir), logs, payments)


def signal_lead_lag(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compute the last day's lead/lag of slow spans, log errors, warnings and failed payments."""
    logs = _logs(spark, data_dir)
    payments = read_table(spark, data_dir, "payments")
    return telemetry.compute_lead_lag(
        _spans(spark, data_dir), logs, payments, Period.last(DAY, now)
    )


def detect_incidents(spark: SparkSession, data_dir: str, minutes: int = 5) -> DataFrame:
    """Detect all historical slowdowns per dependency, with their baseline, shape and end time."""
    latency = telemetry.compute_latency_series(
        _spans(spark, data_dir), "dependency", minutes * MINUTE
    )
    return telemetry.slowdowns(latency, "dependency")


def incident_origins(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    minutes: int = 5,
    slack_minutes: int = 30,
) -> DataFrame:
    """Return each slowdown's candidate and most likely root causes, and write an outage list."""
    spans = _spans(spark, data_dir)
    out_dir = out_dir or make_temp_path(spark, "outages")
    return trace_outages(spans, out_dir, minutes * MINUTE, slack_minutes * MINUTE)[
        "origins"
    ]


def latency_levels(spark: SparkSession, data_dir: str, minutes: int = 5) -> DataFrame:
    """Segment each service's latency into stable levels, whose shifts suggest deployments."""
    latency = telemetry.compute_latency_series(
        _spans(spark, data_dir), "service", minutes * MINUTE
    )
    levels = segmentation.summarise_segments(
        latency, "avg_ms", ["service"], weight="calls", scale="log"
    )
    return levels.withColumnsRenamed({"level": "avg_ms", "change": "change_ms"})


def latency_cycles(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Find dependencies with periodic latency in the last two days, and their cycle lengths."""
    return telemetry.detect_latency_cycles(
        _spans(spark, data_dir), Period.last(2 * DAY, now)
    )


def detect_onset(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Detect each dependency's slowdown onset in the last six hours, and whether it is ongoing."""
    period = Period.last(INCIDENT_WINDOW, now)
    latency = telemetry.compute_latency_series(
        _spans(spark, data_dir), "dependency", 5 * MINUTE, period
    )
    return series.detect_onset(latency, "avg_ms", ["dependency"]).withColumnsRenamed(
        {"onset_value": "onset_ms", "threshold": "threshold_ms"}
    )


def classify_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each dependency's latency trend using four-hour buckets."""
    latency = telemetry.compute_latency_series(
        _spans(spark, data_dir), "dependency", 4 * HOUR
    )
    return series.classify_trend(latency, "avg_ms", ["dependency"]).withColumnsRenamed(
        {
            name: f"{name}_ms"
            for name in ("first", "last", "variation", "largest_change")
        }
    )


def latency_incidents(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Detect each service's slowdowns in the last twelve hours, with their start, shape and end."""
    rollup = telemetry.build_latency_rollup(
        _spans(spark, data_dir), Period.last(INCIDENT_WINDOW, now)
    )
    return telemetry.detect_service_slowdowns(rollup)


def baseline_comparison(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compare each service's last day with the previous day to control for daily seasonality."""
    return telemetry.compare_to_baseline(
        _spans(spark, data_dir), Period.last(24 * HOUR, now)
    )


def bottleneck_ranking(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Rank dependencies by time spent in slow calls during the last six hours."""
    return telemetry.rank_bottlenecks(
        _spans(spark, data_dir), Period.last(INCIDENT_WINDOW, now)
    )


def segment_impact(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Report the customer segments affected by slow or failed calls in the last six hours."""
    spans = _spans(spark, data_dir)
    profiles = read_table(spark, data_dir, "customer_profiles")
    return telemetry.compute_segment_impact(
        spans, profiles, Period.last(INCIDENT_WINDOW, now)
    )


def payment_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each traced payment's record, log entries and spans into one timeline."""
    payments = read_table(spark, data_dir, "payments")
    return traces.build_payment_journeys(
        payments, _logs(spark, data_dir), _spans(spark, data_dir)
    )


def trace_call_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each span's position in its trace's call tree."""
    return traces.build_call_trees(_spans(spark, data_dir))


def latency_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute latency and errors to the originating service and dependency, not to callers."""
    return traces.attribute_latency(_spans(spark, data_dir))


def trace_critical_paths(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each trace's critical-path spans, and write them with a dependency ranking."""
    out_dir = out_dir or make_temp_path(spark, "critical-paths")
    return analyze_critical_paths(_spans(spark, data_dir), out_dir)["spans"]


def service_dependency_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each service's direct and transitive dependencies."""
    return traces.build_dependency_map(_spans(spark, data_dir))


def error_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize logged errors by message pattern."""
    return error_messages.summarize_error_patterns(_logs(spark, data_dir))


def error_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster log and payment error messages by likely cause."""
    payments = read_table(spark, data_dir, "payments")
    return error_messages.cluster_errors(_logs(spark, data_dir), payments)


def _spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "apm_spans")


def _logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_logs")
