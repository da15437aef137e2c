"""End-to-end investigations. Each writes its findings and returns a summary."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.functions.periods import DAY, HOUR, Period
from ledgerlight.jobs.compliance_audit import run_audit
from ledgerlight.jobs.cross_check import cross_check
from ledgerlight.jobs.failed_payments import investigate_failed_payments
from ledgerlight.jobs.slowdown import assess_slowdown_impact, investigate_slowdown
from ledgerlight.plans.defaults import AS_OF
from ledgerlight.runtime import make_temp_path
from ledgerlight.sources.tables import read_table, get_table_path

CARDHOLDER_DATA_FILTER = "startswith(resource, 'cardholder')"


def failed_payment_investigation(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    hours: int = 24,
    out_dir: str | None = None,
) -> DataFrame:
    """Summarize the volume, common pattern and timeline of recent failures per payment type."""
    payments = read_table(spark, data_dir, "payments", as_stored=True)
    out_dir = out_dir or make_temp_path(spark, "failed-payments")
    return investigate_failed_payments(payments, out_dir, now, hours * HOUR)["summary"]


def compliance_audit(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    days: int = 30,
    scope: str = CARDHOLDER_DATA_FILTER,
    out_dir: str | None = None,
) -> DataFrame:
    """Audit recent cardholder data access events for completeness and consistency with the logs."""
    findings = run_audit(
        spark,
        get_table_path(data_dir, "audit_events"),
        get_table_path(data_dir, "app_logs"),
        scope,
        Period.last(days * DAY, now),
        out_dir or make_temp_path(spark, "compliance-audit"),
        spans_path=get_table_path(data_dir, "apm_spans"),
    )
    return findings["summary"]


def corroborate_access(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    days: int = 30,
    scope: str = CARDHOLDER_DATA_FILTER,
    out_dir: str | None = None,
) -> DataFrame:
    """Check whether logs or traces confirm each recent access to cardholder data."""
    findings = cross_check(
        spark,
        get_table_path(data_dir, "audit_events"),
        scope,
        Period.last(days * DAY, now),
        out_dir or make_temp_path(spark, "cross-check"),
        logs_path=get_table_path(data_dir, "app_logs"),
        spans_path=get_table_path(data_dir, "apm_spans"),
    )
    return findings["verdicts"]


def performance_investigation(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    hours: int = 6,
    service: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Compare each service's current and previous time windows and find its likely bottleneck."""
    out_dir = out_dir or make_temp_path(spark, "slowdown")
    return investigate_slowdown(spark, data_dir, out_dir, now, hours * HOUR, service)[
        "summary"
    ]


def slowdown_impact(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    hours: int = 6,
    service: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Report the services, payment types and customer segments affected by each slow dependency."""
    out_dir = out_dir or make_temp_path(spark, "slowdown-impact")
    return assess_slowdown_impact(spark, data_dir, out_dir, now, hours * HOUR, service)[
        "dependencies"
    ]
