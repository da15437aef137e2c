"""Audit access to sensitive data and produce the evidence required by compliance assessors."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, struct

from ledgerlight import __version__
from ledgerlight.analyses import audit_trail, witnesses
from ledgerlight.functions.measures import sum_or_zero
from ledgerlight.functions.periods import HOUR, SECOND, Period
from ledgerlight.jobs.cross_check import UNCORROBORATED_FILTER, load_evidence_sources
from ledgerlight.jobs.findings import Findings, write_findings
from ledgerlight.operators.buckets import buckets, time_histogram
from ledgerlight.operators.fields import require_fields
from ledgerlight.redaction.records import redact_records
from ledgerlight.runtime import create_local_df, run_concurrently, written

EVENT_FIELDS = ("event_id", "ts", "action", "resource", *audit_trail.REQUIRED_FIELDS)

_MANIFEST_SCHEMA = """
    events_path string, logs_path string, scope string, period_start string, period_end string,
    include_end boolean, expected_events bigint, tolerance_seconds double, version string,
    spans_path string"""


def run_audit(
    spark: SparkSession,
    events_path: str,
    logs_path: str | None,
    scope: str,
    period: Period,
    out_dir: str,
    expected_events: int | None = None,
    tolerance: timedelta = audit_trail.CLOCK_TOLERANCE,
    spans_path: str | None = None,
) -> Findings:
    """Audit the events matching the SQL predicate ``scope`` and return the findings by name.

    ``summary`` has one row per action plus a total row. ``gaps`` lists hours with no events,
    ``dips`` lists hours with abnormally low volume, and ``completeness`` compares actual and
    expected volume. ``evidence`` contains every in-scope event, redacted. Of these,
    ``uncorroborated`` has those not confirmed by logs, and ``unwitnessed`` those confirmed by
    neither logs nor traces. Both sources are optional; ``sources`` reports their coverage.
    ``anomalies`` lists days when a user's in-scope activity far exceeded their previous peak, and
    ``manifest`` records the parameters for :func:`rerun_audit`. Intermediate outputs never contain
    a complete unredacted event.
    """
    start, end = period.bounds()
    events_df = spark.read.parquet(events_path)
    require_fields(events_df, EVENT_FIELDS, "audit")
    sources = load_evidence_sources(spark, logs_path, spans_path)

    def materialize_evidence() -> DataFrame:
        # Keep users and actions distinct in the summary even if their masked values collide.
        group_keys = struct("action", sha2("user_id", 256).alias("user_id"))
        extra_columns = {
            "corroborated": col("log_state") == "confirmed",
            "_exact": group_keys,
        }
        verdicts_df = witnesses.with_verdicts(
            events_df.filter(scope), sources, period, tolerance
        )
        return written(
            redact_records(verdicts_df.withColumns(extra_columns), events_df.columns)
        )

    hourly_df, activity_df, in_scope_df = run_concurrently(
        spark,
        lambda: written(
            time_histogram(events_df.filter(period.covers()), HOUR, once="event_id")
        ),
        lambda: written(audit_trail.aggregate_daily_activity(events_df.filter(scope))),
        materialize_evidence,
    )
    evidence_df = in_scope_df.drop("_exact")
    is_uncorroborated = ~col("corroborated")
    gaps_df = audit_trail.find_empty_buckets(hourly_df, period)

    def build_summary() -> DataFrame:
        count_conditions = {
            **audit_trail.build_null_checks(),
            "uncorroborated": is_uncorroborated,
        }
        keyed_df = in_scope_df.drop("action", "user_id").select("*", "_exact.*")
        return audit_trail.summarize_actions(keyed_df, count_conditions).withColumns(
            {
                "period_events": hourly_df.agg(sum_or_zero("doc_count")).scalar(),
                "gap_hours": buckets(gaps_df).scalar(),
            }
        )

    def find_anomalies() -> DataFrame:
        in_period = col("day").between(start.date(), end.date())
        return redact_records(
            audit_trail.detect_activity_spikes(activity_df).filter(in_period)
        )

    bounds = (start.isoformat(), end.isoformat(), period.include_end)
    settings = (expected_events, tolerance / SECOND, __version__, spans_path)
    manifest_df = create_local_df(
        spark, [(events_path, logs_path, scope, *bounds, *settings)], _MANIFEST_SCHEMA
    )
    return write_findings(
        spark,
        out_dir,
        {
            "summary": build_summary,
            "gaps": lambda: gaps_df,
            "dips": lambda: audit_trail.detect_volume_dips(hourly_df, period).filter(
                "is_dip"
            ),
            "completeness": lambda: audit_trail.completeness(
                evidence_df, expected=expected_events
            ),
            "evidence": lambda: evidence_df,
            "uncorroborated": lambda: evidence_df.filter(is_uncorroborated),
            "unwitnessed": lambda: evidence_df.filter(UNCORROBORATED_FILTER),
            "sources": lambda: witnesses.summarize_source_coverage(spark, sources),
            "anomalies": find_anomalies,
            "manifest": lambda: manifest_df,
        },
    )


def rerun_audit(spark: SparkSession, previous_run_dir: str, out_dir: str) -> Findings:
    """Rerun a previous audit with the sources, scope and period recorded in its manifest."""
    manifest = (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(f"{previous_run_dir}/manifest")
        .first()
    )
    return run_audit(
        spark,
        manifest.events_path,
        manifest.logs_path,
        manifest.scope,
        Period(manifest.period_start, manifest.period_end, manifest.include_end),
        out_dir,
        manifest.expected_events,
        manifest.tolerance_seconds * SECOND,
        manifest.spans_path,
    )
