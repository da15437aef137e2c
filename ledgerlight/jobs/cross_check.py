"""Cross-check an audit trail against the available logs and traces."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgerlight.analyses import witnesses
from ledgerlight.analyses.audit_trail import CLOCK_TOLERANCE
from ledgerlight.functions.periods import Period
from ledgerlight.jobs.findings import Findings, write_findings
from ledgerlight.operators.fields import require_fields
from ledgerlight.redaction.records import redact_records
from ledgerlight.runtime import written

EVENT_FIELDS = ("event_id", "user_id", "action", "ts")
LOG_FIELDS = ("log_id", "ts", "user_id", "action")
SPAN_FIELDS = ("span_id", "ts", "user_id", "duration_ms")

UNCORROBORATED_FILTER = "verdict != 'corroborated'"


def cross_check(
    spark: SparkSession,
    events_path: str,
    scope: str,
    period: Period,
    out_dir: str,
    logs_path: str | None = None,
    spans_path: str | None = None,
    tolerance: timedelta = CLOCK_TOLERANCE,
) -> Findings:
    """Cross-check the events matching the SQL predicate ``scope`` and return the findings by name.

    ``unwitnessed`` contains the redacted events that no source corroborates, and ``sources``
    reports each source's time coverage. ``verdicts`` has one row per event. It is not redacted, so
    it stays in the shared directory and is not written to ``out_dir``.
    """
    events_df = spark.read.parquet(events_path)
    require_fields(events_df, EVENT_FIELDS, "audit")
    sources = load_evidence_sources(spark, logs_path, spans_path)
    in_scope_df = events_df.filter(scope).select(*EVENT_FIELDS)
    verdicts_df = written(
        witnesses.with_verdicts(in_scope_df, sources, period, tolerance)
    )
    steps = {
        "unwitnessed": lambda: redact_records(
            verdicts_df.filter(UNCORROBORATED_FILTER)
        ),
        "sources": lambda: witnesses.summarize_source_coverage(spark, sources),
    }
    return {"verdicts": verdicts_df, **write_findings(spark, out_dir, steps)}


def load_evidence_sources(
    spark: SparkSession, logs_path: str | None, spans_path: str | None
) -> list[witnesses.EvidenceSource]:
    """Load the log and trace sources. A source with no path or no files is unavailable."""

    def read_source(
        path: str | None, fields: Sequence[str], source_name: str
    ) -> DataFrame | None:
        if path is None:
            return None
        try:
            df = spark.read.parquet(path)
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise
        require_fields(df, fields, source_name)
        return df

    logs_df = read_source(logs_path, LOG_FIELDS, "log")
    spans_df = read_source(spans_path, SPAN_FIELDS, "span")
    return witnesses.build_evidence_sources(spark, logs_df, spans_df)
