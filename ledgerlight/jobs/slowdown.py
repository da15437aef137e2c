"""Investigate a slowdown and assess its impact.

Spans are scanned three times in total: for the per-minute rollup, for the entities in each trace,
and for percentiles. All other findings are derived from those results.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerlight.analyses import impact, telemetry
from ledgerlight.analyses.customers import get_latest_segments
from ledgerlight.errors import SourceUnavailableError
from ledgerlight.functions.periods import HOUR, Duration, Period
from ledgerlight.jobs.findings import Findings, write_findings
from ledgerlight.operators.ordering import latest_versions
from ledgerlight.runtime import create_local_df, run_concurrently, written
from ledgerlight.sources.tables import read_table

OPTIONAL_SOURCES = ("app_logs", "payments", "customer_profiles")

Steps = dict[str, Callable[[], DataFrame]]


def assess_slowdown_impact(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    now: datetime,
    time_range: Duration = 6 * HOUR,
    service: str | None = None,
) -> Findings:
    """Assess the impact of slow calls in the last ``time_range``; return the findings by name.

    ``dependencies`` follows each slow dependency through its traces. ``timeline`` aligns slow
    spans, log errors and failed payments, and ``segments`` gives the share of affected users.
    ``sources`` reports table availability: spans are required, the other tables are optional.
    """
    context = _SlowdownContext(spark, data_dir, Period.last(time_range, now), service)
    return write_findings(spark, out_dir, context.reach())


def investigate_slowdown(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    now: datetime,
    time_range: Duration = 6 * HOUR,
    service: str | None = None,
) -> Findings:
    """Compare the last ``time_range`` with the preceding period; return the findings by name.

    ``summary`` has one row per service. ``trend`` is the latency per minute, and ``course`` lists
    each latency incident with its onset, shape and end. ``users`` counts affected users, and
    ``impact`` combines the latest incident, severity, scope and likely cause. The findings of
    :func:`assess_slowdown_impact` are included.
    """
    context = _SlowdownContext(spark, data_dir, Period.last(time_range, now), service)

    def diagnose() -> Findings:
        findings = write_findings(spark, out_dir, context.diagnosis())
        return findings | write_findings(
            spark, out_dir, {"impact": lambda: _summarize_impact(findings)}
        )

    diagnosis_findings, impact_findings = run_concurrently(
        spark, diagnose, lambda: write_findings(spark, out_dir, context.reach())
    )
    return diagnosis_findings | impact_findings


class _SlowdownContext:
    """Source tables and materialized intermediate tables shared by one period's findings."""

    def __init__(
        self, spark: SparkSession, data_dir: str, period: Period, service: str | None
    ) -> None:
        self.spark, self.period = spark, period
        self.in_scope: Column = (
            lit(True) if service is None else col("service") == service
        )
        all_spans = read_table(spark, data_dir, "apm_spans")
        self.spans = all_spans.filter(self.in_scope)
        self.sources = {
            name: _read_optional_table(spark, data_dir, name)
            for name in OPTIONAL_SOURCES
        }
        logs, _, profiles = self.sources.values()
        self.logs = (
            None if logs is None else logs.filter(self.in_scope & self.period.covers())
        )
        self.cells, self.contacts, self.segments = run_concurrently(
            spark,
            lambda: written(telemetry.build_latency_rollup(self.spans, self.period)),
            lambda: written(
                impact.collect_trace_entities(all_spans, self.period, service)
            ),
            lambda: (
                None if profiles is None else written(get_latest_segments(profiles))
            ),
        )

    def diagnosis(self) -> Steps:
        spans, rollup = self.spans, self.cells
        return {
            "summary": lambda: telemetry.summarize_slowdown(
                spans, rollup, self.logs, self.period
            ),
            "trend": lambda: telemetry.compute_latency_by_minute(
                rollup.filter("phase = 'current'")
            ),
            "course": lambda: telemetry.detect_service_slowdowns(rollup),
            "users": lambda: telemetry.aggregate_impact_by_service(
                self.contacts.filter(self.in_scope)
            ),
        }

    def reach(self) -> Steps:
        logs, payments, _ = self.sources.values()
        recent_payments = (
            None if payments is None else payments.filter(self.period.covers())
        )
        slow_counts = self.cells.filter("phase = 'current'").selectExpr(
            "bucket AS ts", "slow_spans"
        )
        scoped_entities = self.contacts.filter(self.in_scope)
        availability = [
            ("apm_spans", True),
            *((name, df is not None) for name, df in self.sources.items()),
        ]
        return {
            "dependencies": lambda: impact.compute_dependency_impact(
                self.contacts, payments, self.segments, logs
            ),
            "timeline": lambda: telemetry.timeline(
                slow_counts, self.logs, recent_payments
            ),
            "segments": lambda: telemetry.aggregate_impact_by_segment(
                scoped_entities, self.segments
            ),
            "sources": lambda: create_local_df(
                self.spark, availability, "source string, available boolean"
            ),
        }


def _read_optional_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    try:
        return read_table(spark, data_dir, name)
    except SourceUnavailableError:
        return None


def _summarize_impact(findings: Findings) -> DataFrame:
    latest = latest_versions(findings["course"], ["service"], ["incident"])
    incident_timing = latest.select("service", "onset", "ongoing", "trend")
    severity_cols = ["latency_ratio", "throughput_ratio", "error_ratio"]
    return (
        findings["summary"]
        .select("service", *severity_cols, "bottleneck", "log_errors")
        .join(incident_timing, "service", "left")
        .join(findings["users"], "service", "left")
    )
