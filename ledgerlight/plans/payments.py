"""Reports on payments and on the customers who make them.

Open-ended lookback windows also include payments dated after ``now``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.analyses import customers, payments
from ledgerlight.functions.periods import DAY, Period
from ledgerlight.plans.defaults import AS_OF
from ledgerlight.sources.tables import read_table


def failed_transactions(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    payment_type: str = "SWIFT",
) -> DataFrame:
    """Return failed payments of the given type from the last 24 hours."""
    return payments.failed_payments(
        _read_payments(spark, data_dir), payment_type, Period(now - DAY)
    )


def high_value_transactions(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return high-value payments from the last 7 days, largest first."""
    return payments.get_high_value_payments(
        _read_payments(spark, data_dir), Period(now - 7 * DAY)
    )


def party_transactions(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    account: str = "ACCT-0000000010",
) -> DataFrame:
    """Return all payments sent or received by an account in the last 30 days."""
    return payments.get_account_payments(
        _read_payments(spark, data_dir), account, Period(now - 30 * DAY)
    )


def validate_bank_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether payee IBANs and BICs are well formed."""
    return payments.bank_id_checks(_read_payments(spark, data_dir))


def volume_by_currency(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compute payment volume for the top 20 currencies in the last 24 hours."""
    return payments.compute_volume_by_currency(
        _read_payments(spark, data_dir), Period(now - DAY)
    )


def hourly_volume(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compute payment volume by hour and currency for the last 24 hours."""
    return payments.compute_volume_over_time(
        _read_payments(spark, data_dir), Period(now - DAY)
    )


def volume_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment volume by status and currency, flagging in-flight statuses."""
    return payments.compute_volume_by_status(_read_payments(spark, data_dir))


def throughput(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Compute hourly throughput by payment type for the 30 days before ``now``."""
    period = Period(now - 30 * DAY, now, include_end=False)
    return payments.throughput(_read_payments(spark, data_dir), period)


def processing_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, exact percentiles and maximum of processing time per payment type."""
    return payments.compute_processing_latency(_read_payments(spark, data_dir))


def settlement_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completion-to-settlement time of SWIFT and SEPA payments by day."""
    return payments.compute_settlement_time(_read_payments(spark, data_dir))


def liquidity_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily cash flows and the running net position of each account."""
    return payments.compute_daily_liquidity(_read_payments(spark, data_dir))


def onboarding_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly funnel from application to first completed payment."""
    profiles = read_table(spark, data_dir, "customer_profiles")
    return customers.onboarding_funnel(profiles, _read_payments(spark, data_dir))


def unverified_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who completed payments while their identity was not verified."""
    profiles = read_table(spark, data_dir, "customer_profiles")
    return customers.summarize_unverified_payments(
        profiles, _read_payments(spark, data_dir)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention by weekly cohort, based on payment activity."""
    return customers.compute_cohort_retention(_read_payments(spark, data_dir))


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payments")
