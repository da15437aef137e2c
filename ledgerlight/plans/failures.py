"""Reports on failed payments."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.analyses import failures
from ledgerlight.functions.periods import DAY, Period
from ledgerlight.plans.defaults import AS_OF
from ledgerlight.sources.tables import read_table


def failure_rate_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the decline rate for each payment type."""
    return failures.compute_failure_rate_by_type(_read_payments(spark, data_dir))


def error_rate_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly payment error rate, including all kinds of failure."""
    return failures.compute_error_rate_over_time(_read_payments(spark, data_dir))


def top_errors_with_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent error codes, each with its three latest messages."""
    return failures.get_top_errors_with_samples(_read_payments(spark, data_dir))


def failure_overview(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Summarize failures in the last 24 hours by status and by hour."""
    return failures.failure_overview(
        _read_payments(spark, data_dir), Period.last(DAY, now)
    )


def failure_concentration(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Find the top error codes, types, currencies and corridors among the last day's failures."""
    return failures.failure_concentration(
        _read_payments(spark, data_dir), Period.last(DAY, now)
    )


def failure_rate_incidents(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Report the start, shape and end of the last day's failure rate incidents per payment type."""
    return failures.failure_course(
        _read_payments(spark, data_dir), Period.last(DAY, now)
    )


def incident_causes(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Identify the payment segment affected by each failure rate incident in the last 24 hours."""
    return failures.find_incident_causes(
        _read_payments(spark, data_dir), Period.last(DAY, now)
    )


def failure_signatures(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Find attribute combinations that distinguish failures from successes in the last 24 hours."""
    return failures.find_failure_signatures(
        _read_payments(spark, data_dir), Period.last(DAY, now)
    )


def compare_outcomes(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compare failures and successes in the last 24 hours by payment type and processing time."""
    return failures.compare_outcomes(
        _read_payments(spark, data_dir), Period.last(DAY, now)
    )


def failure_only_fields(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Identify fields populated in failed payments but not successful ones in the last 24 hours."""
    payments = read_table(spark, data_dir, "payments", as_stored=True)
    return failures.count_field_presence_by_outcome(payments, Period.last(DAY, now))


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payments")
