"""Reports for auditors, data protection officers and anti-money laundering (AML) analysts."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.analyses import aml, audit_trail, customers, data_protection, layering
from ledgerlight.analyses.data_protection import FREE_TEXT_FIELDS, PII_TABLES
from ledgerlight.functions.periods import DAY, HOUR, YEAR, Period
from ledgerlight.operators.buckets import time_histogram
from ledgerlight.operators.ordering import with_global_row_number, parse_sort_order
from ledgerlight.plans.defaults import AS_OF
from ledgerlight.runtime import make_temp_path
from ledgerlight.sources.tables import read_table


def user_access_trail(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    user: str = "USR-000000001",
) -> DataFrame:
    """Return a user's first 100 audit events, starting 90 days before ``now``."""
    return audit_trail.get_access_trail(
        _read_audit_events(spark, data_dir), user, Period(now - 90 * DAY)
    )


def top_access_users(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the top 20 users by event count, starting 24 hours before ``now``."""
    return audit_trail.get_most_active_users(
        _read_audit_events(spark, data_dir), Period(now - DAY)
    )


def access_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a user's event count was at least three times their previous peak."""
    return audit_trail.detect_activity_spikes(
        audit_trail.aggregate_daily_activity(_read_audit_events(spark, data_dir))
    )


def access_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events on gaps of over 30 minutes, ignoring recorded session IDs."""
    return audit_trail.sessionize_events(_read_audit_events(spark, data_dir))


def audit_gaps(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Find hours with no audit events in the last 30 days."""
    return audit_trail.find_coverage_gaps(
        _read_audit_events(spark, data_dir), Period.last(30 * DAY, now)
    )


def audit_volume_dips(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compare hourly volume in the last 30 days with the baseline for that day and time of day."""
    period = Period.last(30 * DAY, now)
    hourly_counts = time_histogram(
        _read_audit_events(spark, data_dir).filter(period.covers()),
        HOUR,
        once="event_id",
    )
    return audit_trail.detect_volume_dips(hourly_counts, period)


def audit_completeness(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Report the event count, time range and missing values for the last 90 days."""
    events = _read_audit_events(spark, data_dir).filter(
        Period.last(90 * DAY, now).covers()
    )
    return audit_trail.completeness(events)


def audit_summary(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Count events and distinct users in the last 90 days, per action and overall."""
    events = _read_audit_events(spark, data_dir).filter(
        Period.last(90 * DAY, now).covers()
    )
    return audit_trail.summarize_actions(events)


def sorted_audit_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the full audit trail sorted by user, newest first, and return it with row numbers."""
    sorted_events = with_global_row_number(
        _read_audit_events(spark, data_dir).distinct(),
        parse_sort_order("user_id", "-ts", "event_id"),
        path=out_dir or make_temp_path(spark, "audit-export"),
    )
    return sorted_events.select(
        "position", "event_id", "user_id", "ts", "action", "resource"
    )


def reconcile_sources(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Find discrepancies between the audit trail and application logs in the last 30 days."""
    logs = read_table(spark, data_dir, "app_logs")
    return audit_trail.reconcile(
        _read_audit_events(spark, data_dir), logs, Period.last(30 * DAY, now)
    )


def pair_audit_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match audit events to logged actions one-to-one, keeping unmatched rows from both sides."""
    logs = read_table(spark, data_dir, "app_logs")
    return audit_trail.pair_with_logs(_read_audit_events(spark, data_dir), logs)


def aml_layering(
    spark: SparkSession, data_dir: str, hours: int = 72, min_pct: int = 90
) -> DataFrame:
    """Find accounts linked by rapid transfers through intermediaries, and where the funds split."""
    return layering.detect_layering(
        read_table(spark, data_dir, "payments"), hours * HOUR, min_pct
    )


def aml_split_sums(
    spark: SparkSession,
    data_dir: str,
    hours: int = 72,
    min_pct: int = 90,
    min_parties: int = 3,
) -> DataFrame:
    """Detect funds that an account rapidly split (fan-out) or pooled and forwarded (fan-in)."""
    payments = read_table(spark, data_dir, "payments")
    return layering.detect_fan_in_out(payments, hours * HOUR, min_pct, min_parties)


def aml_structuring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that sent several payments just below the reporting threshold in one week."""
    return aml.detect_structuring(read_table(spark, data_dir, "payments"))


def aml_frequency_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose daily outgoing payment count far exceeds that of other accounts."""
    return aml.detect_frequency_outliers(read_table(spark, data_dir, "payments"))


def subject_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export and return the records for all data subject access requests."""
    requests = read_table(spark, data_dir, "privacy_requests")
    records = data_protection.subject_records(
        requests, _read_tables(spark, data_dir, PII_TABLES)
    )
    return data_protection.write_subject_export(
        records, out_dir or make_temp_path(spark, "subjects")
    )


def verify_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report residual data per table for subjects whose erasure was marked as completed."""
    requests = read_table(spark, data_dir, "privacy_requests")
    return data_protection.verify_erasure(
        requests, _read_tables(spark, data_dir, PII_TABLES)
    )


def subject_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer identifiers leaked into memos, logs and notes, per customer and record."""
    profiles = read_table(spark, data_dir, "customer_profiles")
    return data_protection.find_pii_exposure(
        profiles, _read_tables(spark, data_dir, FREE_TEXT_FIELDS)
    )


def verify_consent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each consent withdrawal was applied to the customer's profile and not reverted."""
    requests = read_table(spark, data_dir, "privacy_requests")
    profiles = read_table(spark, data_dir, "customer_profiles")
    return data_protection.verify_consent(requests, profiles)


def profile_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the masked history of each customer's main profile fields, with validity intervals."""
    return customers.build_profile_history(
        read_table(spark, data_dir, "customer_profiles")
    )


def overdue_privacy_requests(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Find data subject requests that were not answered within 30 days."""
    return data_protection.find_overdue_requests(
        read_table(spark, data_dir, "privacy_requests"), now
    )


def retention_check(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    years: int = 1,
    audit_days: int = 90,
) -> DataFrame:
    """Check record ages against the retention period, and verify coverage of the audit period."""
    tables = _read_tables(spark, data_dir, ["payments", "audit_events", "app_logs"])
    audit_period = Period.last(audit_days * DAY, now)
    return data_protection.check_retention(tables, years * YEAR, audit_period, now)


def _read_audit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "audit_events")


def _read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name, as_stored=True) for name in names}
