"""Customer onboarding and retention analyses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    isnull,
    sort_array,
)

from ledgerlight.analyses.terms import COMPLETED_STATUS
from ledgerlight.functions.masks import masked_text
from ledgerlight.functions.measures import money_sum, percent
from ledgerlight.functions.periods import utc_date
from ledgerlight.functions.predicates import one_of
from ledgerlight.operators.buckets import buckets, filter_not_null
from ledgerlight.operators.history import change_history
from ledgerlight.operators.ordering import latest_versions
from ledgerlight.operators.skew import lookup_join

# Sort columns that determine the latest version of a profile.
PROFILE_VERSION_COLUMNS = ("updated_at", "profile_id")

# Fields whose changes are tracked for auditing.
TRACKED_FIELDS = (
    "segment",
    "marketing_consent",
    "ssn",
    "kyc.status",
    "contact.phone",
    "contact.address.country",
)


def get_latest_profiles(profiles: DataFrame) -> DataFrame:
    """Return the latest version of each customer's profile."""
    return latest_versions(profiles, ["user_id"], PROFILE_VERSION_COLUMNS)


def get_latest_segments(profiles: DataFrame) -> DataFrame:
    """Return the segment from each customer's latest profile."""
    return get_latest_profiles(profiles).select("user_id", "segment")


def onboarding_funnel(profiles: DataFrame, payments: DataFrame) -> DataFrame:
    """Count the customers who reached each onboarding stage in order, by application month."""
    applicants = filter_not_null(
        get_latest_profiles(profiles).select("user_id", "kyc.*"), "started_at"
    )
    last_payments = (
        _filter_completed_payments(payments)
        .groupBy("user_id")
        .agg(F.max("ts").alias("paid_at"))
    )
    is_documented = col("documents_at") >= col("started_at")
    is_verified = is_documented & (col("verified_at") >= col("documents_at"))
    is_paying = is_verified & (col("paid_at") >= col("verified_at"))
    return (
        applicants.join(last_payments, "user_id", "left")
        .groupBy(utc_date("started_at", "month").alias("start_month"))
        .agg(
            count("*").alias("started"),
            count_if(is_documented).alias("documented"),
            count_if(is_verified).alias("verified"),
            count_if(is_paying).alias("paying"),
        )
    )


def summarize_unverified_payments(
    profiles: DataFrame, payments: DataFrame
) -> DataFrame:
    """Aggregate payments completed before or without KYC verification, by customer and currency.

    Payments with a null currency form their own group. A payment with a null timestamp counts only
    if the customer was never verified, since it cannot be shown to predate verification.
    """
    kyc_checks = get_latest_profiles(profiles).selectExpr(
        "user_id", "kyc.status AS kyc_status", "kyc.verified_at"
    )
    completed_payments = filter_not_null(
        payments.filter(one_of("status", COMPLETED_STATUS)), "user_id"
    )
    unverified_payments = lookup_join(
        completed_payments, kyc_checks, ["user_id"], "left", salt_by=["payment_id"]
    ).filter(isnull("verified_at") | (col("ts") < col("verified_at")))
    return buckets(
        unverified_payments,
        ["user_id", "kyc_status", "currency"],
        once="payment_id",
        total="tx_count",
        metrics={"total_amount": money_sum("amount"), "last_ts": F.max("ts")},
    )


def compute_cohort_retention(payments: DataFrame) -> DataFrame:
    """Compute weekly retention of paying customers, with cohorts based on first payment week."""
    active_weeks = sort_array(collect_set(utc_date("ts", "week")))
    cohort_activity = (
        _filter_completed_payments(payments)
        .groupBy("user_id")
        .agg(active_weeks.alias("weeks"))
        .selectExpr("weeks[0] AS cohort_week", "explode(weeks) AS week")
        .groupBy(
            "cohort_week", expr("int(datediff(week, cohort_week) DIV 7) AS week_offset")
        )
        .agg(count("*").alias("active_users"))
    )
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return cohort_activity.select(
        "cohort_week",
        "week_offset",
        cohort_size.alias("cohort_size"),
        "active_users",
        percent("active_users", cohort_size).alias("retention_pct"),
    )


def _filter_completed_payments(payments: DataFrame) -> DataFrame:
    return filter_not_null(
        payments.filter(one_of("status", COMPLETED_STATUS)), "user_id", "ts"
    )


def build_profile_history(
    profiles: DataFrame, fields: Sequence[str] = TRACKED_FIELDS
) -> DataFrame:
    """Build the change history of each profile field, with a validity interval per value.

    Changes are detected before masking, so a change is still reported when the old and new values
    have the same masked form.
    """
    history = change_history(profiles, "user_id", "updated_at", "profile_id", fields)
    return history.withColumns(
        {name: masked_text(name) for name in ("value", "previous_value")}
    )
