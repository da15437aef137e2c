"""Payment queries and metrics for volume, latency and liquidity.

Amounts are never summed across currencies.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, isnotnull, when

from ledgerlight.analyses.terms import (
    BOOKED_STATUSES,
    HIGH_VALUE_THRESHOLD,
    IN_FLIGHT_STATUSES,
    LATENCY_PERCENTILES,
    SETTLING_TYPES,
)
from ledgerlight.functions.bank_ids import is_bic, is_iban
from ledgerlight.functions.measures import MONEY_TOTAL_TYPE, money_mean, money_sum
from ledgerlight.functions.periods import (
    ALL_TIME,
    HOUR,
    MILLISECOND,
    MINUTE,
    Period,
    elapsed_time,
    utc_date,
)
from ledgerlight.functions.predicates import one_of
from ledgerlight.operators.buckets import (
    buckets,
    fill_empty_buckets,
    filter_not_null,
    time_histogram,
    top_terms,
)
from ledgerlight.operators.ordering import with_global_row_number, parse_sort_order
from ledgerlight.operators.percentiles import exact_percentiles


def failed_payments(
    payments: DataFrame, payment_type: str, period: Period
) -> DataFrame:
    """Return payments of the given type that failed for technical reasons, excluding rejections."""
    condition = (
        one_of("status", "failed")
        & one_of("payment_type", payment_type)
        & period.covers()
    )
    fields = ["payment_id", "ts", "amount", "currency", "error_code"]
    return payments.filter(condition).select(fields).distinct()


def get_high_value_payments(
    payments: DataFrame, period: Period, threshold: int = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Return payments at or above ``threshold`` in any currency, ranked by descending amount."""
    high_value_payments = payments.filter(
        (col("amount") >= threshold) & period.covers()
    ).select("payment_id", "ts", "amount", "currency", "sender_id", "receiver_id")
    return with_global_row_number(
        high_value_payments.distinct(), parse_sort_order("-amount", "payment_id")
    )


def get_account_payments(
    payments: DataFrame, account: str, period: Period
) -> DataFrame:
    """Return an account's payments, with ``direction`` set to sent, received or both."""
    is_sender = one_of("sender_id", account)
    is_receiver = one_of("receiver_id", account)
    direction = (
        when(is_sender & is_receiver, "both")
        .when(is_sender, "sent")
        .otherwise("received")
    )
    return (
        payments.filter((is_sender | is_receiver) & period.covers())
        .withColumn("direction", direction)
        .select(
            "payment_id",
            "ts",
            "direction",
            "sender_id",
            "receiver_id",
            "amount",
            "currency",
        )
        .distinct()
    )


def bank_id_checks(payments: DataFrame) -> DataFrame:
    """Check that the IBAN and BIC are well formed, for each row that has at least one of them."""
    return payments.filter(
        isnotnull("iban") | isnotnull("beneficiary_bank_bic")
    ).select(
        "payment_id",
        is_iban("iban").alias("iban_valid"),
        is_bic("beneficiary_bank_bic").alias("bic_valid"),
    )


def compute_volume_by_currency(
    payments: DataFrame, period: Period, size: int = 20
) -> DataFrame:
    """Compute the count, total and mean amount for the currencies with the most payments."""
    amount_aggs = {
        "total_amount": money_sum("amount"),
        "avg_amount": money_mean("amount"),
    }
    period_payments = payments.filter(period.covers())
    top_currencies = top_terms(
        period_payments,
        "currency",
        size,
        once="payment_id",
        total="tx_count",
        metrics=amount_aggs,
    )
    return top_currencies.drop("position")


def compute_volume_over_time(
    payments: DataFrame,
    period: Period,
    width: timedelta = HOUR,
    by: Sequence[str] = ("currency",),
) -> DataFrame:
    """Compute the payment count and total amount per time bucket.

    Omit ``currency`` from ``by`` only if the data has a single currency.
    """
    return time_histogram(
        filter_not_null(payments.filter(period.covers()), *by),
        width,
        by,
        once="payment_id",
        total="tx_count",
        metrics={"total_amount": money_sum("amount")},
    )


def compute_volume_by_status(
    payments: DataFrame, period: Period = ALL_TIME
) -> DataFrame:
    """Count and sum payments per status and currency. ``in_flight`` flags non-final statuses."""
    volume = buckets(
        filter_not_null(payments.filter(period.covers()), "status", "currency"),
        ["status", "currency"],
        once="payment_id",
        total="tx_count",
        metrics={"total_amount": money_sum("amount")},
    )
    in_flight = one_of("status", *IN_FLIGHT_STATUSES).alias("in_flight")
    return volume.select("status", "currency", in_flight, "tx_count", "total_amount")


def throughput(
    payments: DataFrame,
    period: Period,
    width: timedelta = HOUR,
    by: Sequence[str] = ("payment_type",),
) -> DataFrame:
    """Count payments per time bucket and per minute, zero-filling empty buckets in the period."""
    period_payments = filter_not_null(payments.filter(period.covers()), *by)
    bucket_counts = time_histogram(
        period_payments, width, by, once="payment_id", total="tx_count"
    )
    return fill_empty_buckets(
        bucket_counts, width, period, by, zeros=["tx_count"]
    ).withColumn("per_minute", col("tx_count") / (width / MINUTE))


def compute_processing_latency(
    payments: DataFrame,
    period: Period = ALL_TIME,
    by: Sequence[str] = ("payment_type",),
) -> DataFrame:
    """Compute the mean, exact percentiles and maximum of the processing time.

    Missing processing times are derived from the timestamps. Negative values are caused by clock
    skew and are excluded.
    """
    latency = coalesce(
        "processing_time_ms", elapsed_time("initiated_at", "completed_at", MILLISECOND)
    )
    valid_latencies = (
        filter_not_null(payments.filter(period.covers()), *by)
        .select("payment_id", *by, latency.alias("latency"))
        .filter(col("latency") >= 0)
        .distinct()
    )
    return exact_percentiles(
        valid_latencies, by, "latency", LATENCY_PERCENTILES
    ).withColumnsRenamed({"count": "measured", "mean": "avg_ms", "max": "max_ms"})


def compute_settlement_time(
    payments: DataFrame, payment_types: Sequence[str] = SETTLING_TYPES
) -> DataFrame:
    """Compute the settlement delay in seconds per payment type and completion date.

    Payments that are unsettled, or settled before they completed, are counted separately.
    """
    completed = filter_not_null(
        payments.filter(one_of("payment_type", *payment_types)), "completed_at"
    ).withColumns(
        {
            "day": utc_date("completed_at"),
            "wait": elapsed_time("completed_at", "settled_at"),
        }
    )
    delay = col("wait")
    valid_delay = when(delay >= 0, delay)
    return buckets(
        completed,
        ["payment_type", "day"],
        once="payment_id",
        counts={
            "settled": delay >= 0,
            "unsettled": delay.isNull(),
            "out_of_order": delay < 0,
        },
        metrics={"avg_seconds": avg(valid_delay), "max_seconds": F.max(valid_delay)},
    ).drop("doc_count")


def compute_daily_liquidity(payments: DataFrame) -> DataFrame:
    """Compute the daily inflow, outflow and running net position per account and currency."""
    booked = filter_not_null(
        payments.filter(one_of("status", *BOOKED_STATUSES)), "ts", "currency", "amount"
    ).select(
        "payment_id",
        "sender_id",
        "receiver_id",
        "currency",
        "amount",
        utc_date("ts").alias("day"),
    )
    legs = booked.distinct().selectExpr(
        "currency",
        "day",
        "stack(2, receiver_id, amount, NULL, sender_id, NULL, amount) AS (account_id, got, paid)",
    )
    daily_flows = (
        filter_not_null(legs, "account_id")
        .groupBy("account_id", "currency", "day")
        .agg(money_sum("got").alias("inflow"), money_sum("paid").alias("outflow"))
        .withColumn("net_flow", (col("inflow") - col("outflow")).cast(MONEY_TOTAL_TYPE))
    )
    # Busy accounts cannot skew this window: each partition has at most one row per day.
    cumulative_window = Window.partitionBy("account_id", "currency").orderBy("day")
    return daily_flows.withColumn(
        "net_position", F.sum("net_flow").over(cumulative_window).cast(MONEY_TOTAL_TYPE)
    )
