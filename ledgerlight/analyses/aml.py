"""Anti-money laundering (AML) checks over all payment attempts, regardless of status."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    sqrt,
    try_divide,
    try_multiply,
)

from ledgerlight.analyses.terms import REPORTING_THRESHOLD
from ledgerlight.functions.measures import money_sum
from ledgerlight.functions.periods import utc_date
from ledgerlight.functions.predicates import in_range
from ledgerlight.operators.buckets import buckets, filter_not_null


def is_just_below_threshold(
    threshold: int = REPORTING_THRESHOLD, margin_pct: int = 10
) -> Column:
    """Return a predicate for amounts below ``threshold`` by at most ``margin_pct`` percent."""
    return in_range(
        "amount", gte=Decimal(threshold) * (100 - margin_pct) / 100, lt=threshold
    )


def detect_structuring(
    payments: DataFrame,
    threshold: int = REPORTING_THRESHOLD,
    margin_pct: int = 10,
    min_count: int = 2,
    unit: str = "week",
) -> DataFrame:
    """Find accounts that send multiple payments just below the threshold in one calendar unit."""
    near_threshold = filter_not_null(
        payments.filter(is_just_below_threshold(threshold, margin_pct)),
        "sender_id",
        "currency",
        "ts",
    )
    return buckets(
        near_threshold.withColumn(f"{unit}_start", utc_date("ts", unit)),
        ["sender_id", "currency", f"{unit}_start"],
        once="payment_id",
        total="tx_count",
        metrics={"total_amount": money_sum("amount")},
        extremes={"first_ts": (F.min, "ts"), "last_ts": (F.max, "ts")},
    ).filter(col("tx_count") >= min_count)


def detect_frequency_outliers(payments: DataFrame, z_threshold: float = 3) -> DataFrame:
    """Find accounts whose payment count has a z-score above ``z_threshold`` for that day."""
    dated_payments = filter_not_null(payments, "sender_id", "ts").withColumn(
        "day", utc_date("ts")
    )
    daily_counts = buckets(
        dated_payments, ["day", "sender_id"], once="payment_id", total="tx_count"
    )
    count = col("tx_count").cast("decimal(18,0)")
    daily_stats = daily_counts.groupBy("day").agg(
        F.count("*").alias("active_accounts"),
        F.sum(count).alias("total"),
        (F.count("*") * F.sum(count * count) - F.sum(count) * F.sum(count)).alias(
            "scatter"
        ),
    )
    num_accounts = col("active_accounts")
    total = col("total")
    scatter = col("scatter")
    mean = total.cast("double") / num_accounts
    stddev = sqrt(try_divide(scatter.cast("double") / num_accounts, num_accounts - 1))

    # Counts often fall exactly on the threshold, where floating-point error could flip the result.
    # Compare with exact integer arithmetic, falling back to doubles beyond 38 digits.
    z_squared = Fraction(str(z_threshold)) ** 2
    scaled_diff = num_accounts * count - total
    is_outlier_exact = try_multiply(
        scaled_diff, scaled_diff * (num_accounts - 1) * z_squared.denominator
    ) > try_multiply(scatter, num_accounts * z_squared.numerator)
    is_outlier = coalesce(
        is_outlier_exact, col("tx_count") > mean + z_threshold * stddev
    )
    # The daily statistics have one row per day, so they are small enough to broadcast.
    return (
        daily_counts.join(broadcast(daily_stats), "day")
        .filter((col("tx_count") > mean) & is_outlier)
        .select(
            "day",
            "sender_id",
            "tx_count",
            "active_accounts",
            mean.alias("day_mean"),
            stddev.alias("day_stddev"),
        )
    )
