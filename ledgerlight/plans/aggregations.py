"""Reports for each type of aggregation, both exact and approximate."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, isnull, when

from ledgerlight.analyses.failures import is_declined
from ledgerlight.analyses.terms import LATENCY_PERCENTILES
from ledgerlight.functions.measures import money_sum
from ledgerlight.functions.periods import DAY, HOUR, Period, utc_date
from ledgerlight.functions.predicates import one_of
from ledgerlight.operators import buckets, sketches
from ledgerlight.operators.buckets import filter_not_null
from ledgerlight.operators.ordering import top_per_group, parse_sort_order
from ledgerlight.operators.percentiles import exact_percentiles
from ledgerlight.plans.defaults import AS_OF
from ledgerlight.sources.tables import read_table


def count_matches(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the exact number of errors logged in the last seven days."""
    is_recent_error = one_of("log_level", "ERROR") & Period.last(7 * DAY, now).covers()
    errors = read_table(spark, data_dir, "app_logs").filter(is_recent_error)
    return buckets.buckets(errors, once="log_id", total="total")


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent payment tags with their declined payment counts."""
    payments = read_table(spark, data_dir, "payments")
    top_tags = buckets.top_terms(
        payments, "tags", once="payment_id", counts={"failures": is_declined()}
    )
    return top_tags.withColumnRenamed("tags", "tag")


def top_terms_per_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent payees for each sender."""
    payments = read_table(spark, data_dir, "payments")
    payees = buckets.top_terms_per_bucket(
        payments, "sender_id", "receiver_id", once="payment_id"
    )
    return payees.selectExpr(
        "sender_id",
        "receiver_id",
        "position",
        "doc_count",
        "parent_count AS sender_count",
    )


def top_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three latest denied access events for each resource."""
    denied = read_table(spark, data_dir, "audit_events").filter(
        one_of("outcome", "denied")
    )
    events = (
        filter_not_null(denied, "resource")
        .select("resource", "event_id", "ts", "user_id")
        .distinct()
    )
    return top_per_group(events, ["resource"], parse_sort_order("-ts", "event_id"), 3)


def metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, sum, mean and maximum of span durations per service, ignoring nulls."""
    agg_funcs = {"timed": count, "total_ms": F.sum, "avg_ms": avg, "max_ms": F.max}
    return buckets.buckets(
        read_table(spark, data_dir, "apm_spans"),
        ["service"],
        once="span_id",
        metrics={name: agg_func("duration_ms") for name, agg_func in agg_funcs.items()},
    )


def conditional_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and declined payment counts and amounts per currency."""
    payments = filter_not_null(read_table(spark, data_dir, "payments"), "currency")
    declined = col("is_declined")
    return buckets.buckets(
        payments.withColumn("is_declined", is_declined()),
        ["currency"],
        once="payment_id",
        counts={"declined": declined},
        metrics={
            "total_amount": money_sum("amount"),
            "declined_amount": money_sum(when(declined, col("amount"))),
        },
    )


def distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct users who accessed each resource."""
    events = filter_not_null(read_table(spark, data_dir, "audit_events"), "resource")
    metrics = {"users": count_distinct("user_id")}
    return buckets.buckets(events, ["resource"], total="row_count", metrics=metrics)


def percentile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact latency percentiles per dependency, without deduplicating spans."""
    calls = filter_not_null(read_table(spark, data_dir, "apm_spans"), "dependency")
    summary = exact_percentiles(
        calls, ["dependency"], "duration_ms", LATENCY_PERCENTILES
    )
    return summary.withColumnsRenamed(
        {"count": "calls", "mean": "avg_ms", "max": "max_ms"}
    )


def time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log entries per hour and log level."""
    logs = filter_not_null(read_table(spark, data_dir, "app_logs"), "log_level")
    return buckets.time_histogram(logs, HOUR, ["log_level"], once="log_id")


def time_histogram_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts per hour from the first alert to the last, filling empty hours with zero."""
    alerts = read_table(spark, data_dir, "alert_events")
    hourly = buckets.time_histogram(alerts, HOUR, ts="fired_at", once="alert_id")
    return buckets.fill_empty_buckets(hourly, HOUR)


def nested_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate amounts hierarchically by currency, payment type and status."""
    payments = read_table(spark, data_dir, "payments")
    levels = ["currency", "payment_type", "status"]
    return buckets.nested_buckets(payments, levels, "amount", once="payment_id")


def paged_buckets(
    spark: SparkSession, data_dir: str, page_size: int = 1000, after: str | None = None
) -> DataFrame:
    """Return the total amount sent per account and currency, using keyset pagination.

    ``after`` is the last key of the previous page, formatted as ``ACCOUNT,CURRENCY``.
    """
    return buckets.paged_buckets(
        read_table(spark, data_dir, "payments"),
        ["sender_id", "currency"],
        page_size,
        None if after is None else after.rsplit(",", 1),
        once="payment_id",
        metrics={"total_amount": money_sum("amount")},
    )


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct user count for each resource, per day and overall."""
    events = filter_not_null(
        read_table(spark, data_dir, "audit_events"), "resource", "ts"
    )
    user_counts = sketches.estimate_distinct(
        events.withColumn("day", utc_date("ts")),
        "user_id",
        ["resource", "day"],
        also_over="day",
    )
    period = when(isnull("day"), "all").otherwise("day").alias("period")
    estimate = col("estimate").alias("approx_users")
    return user_counts.select("resource", period, "day", "row_count", estimate)


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latency of each service."""
    spans = read_table(spark, data_dir, "apm_spans")
    summary = sketches.estimate_percentiles(
        spans, ["service"], "duration_ms", LATENCY_PERCENTILES
    )
    return summary.withColumnsRenamed({"count": "spans", "max": "max_ms"})


def approx_top_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the twenty most frequent payees, with an error bound on their counts."""
    return sketches.estimate_top_terms(
        read_table(spark, data_dir, "payments"), "receiver_id"
    )
