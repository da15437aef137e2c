"""Payment failure rates and common failure patterns.

Duplicate payments are counted once. Pass ``once=None`` if the table is known to have no duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    grouping_id,
    isnotnull,
    isnull,
    lit,
    max_by,
    sequence,
    struct,
    try_divide,
    when,
)

from ledgerlight.analyses.terms import (
    COMPLETED_STATUS,
    DECLINED_STATUSES,
    FAILURE_STATUSES,
)
from ledgerlight.functions.masks import masked_text
from ledgerlight.functions.measures import percent
from ledgerlight.functions.periods import ALL_TIME, HOUR, MINUTE, Period, bucket_start
from ledgerlight.functions.predicates import one_of
from ledgerlight.operators.buckets import (
    buckets,
    filter_not_null,
    time_histogram,
    top_terms,
)
from ledgerlight.operators.fields import field_presence
from ledgerlight.operators.itemsets import find_contrast_sets
from ledgerlight.operators.localisation import localise_incidents
from ledgerlight.operators.ordering import top_per_group, parse_sort_order
from ledgerlight.operators.segmentation import find_incidents
from ledgerlight.operators.skew import is_broadcastable, lookup_join
from ledgerlight.runtime import written

DIMENSIONS = ("error_code", "payment_type", "currency", "corridor")

# Attributes that payments can share regardless of their outcome.
SIGNATURE_FIELDS = (
    "payment_type",
    "currency",
    "sender_country",
    "receiver_country",
    "sender_id",
    "receiver_id",
    "card.card_type",
    "sepa.sepa_type",
)

# Narrow enough to correlate the start of an incident with a deployment.
NARROW_BUCKET_WIDTH = 5 * MINUTE


def is_failure() -> Column:
    """Return whether the payment failed, was rejected or ended in an error."""
    return one_of("status", *FAILURE_STATUSES)


def is_declined() -> Column:
    """Return whether the payment failed or was rejected."""
    return one_of("status", *DECLINED_STATUSES)


def corridor() -> Column:
    """Return the sender and receiver countries, e.g. ``NL->DE``, or null if either is null."""
    return concat("sender_country", lit("->"), "receiver_country")


def compute_failure_rate_by_type(
    payments: DataFrame, period: Period = ALL_TIME, size: int = 10
) -> DataFrame:
    """Compute the decline rate for each of the most frequent payment types.

    Rates are reported per type because a combined rate would be misleading.
    """
    type_counts = top_terms(
        payments.filter(period.covers()),
        "payment_type",
        size,
        once="payment_id",
        total="total",
        counts={"failures": is_declined()},
    )
    return type_counts.drop("position").withColumn(
        "failure_rate_pct", percent("failures", "total")
    )


def compute_error_rate_over_time(
    payments: DataFrame,
    period: Period = ALL_TIME,
    width: timedelta = HOUR,
    by: Sequence[str] = (),
    once: str | None = "payment_id",
) -> DataFrame:
    """Compute the failure rate for each non-empty time bucket."""
    bucket_counts = time_histogram(
        payments.filter(period.covers()),
        width,
        by,
        once=once,
        total="total",
        counts={"errors": is_failure()},
    )
    return bucket_counts.withColumn("error_rate_pct", percent("errors", "total"))


def get_top_errors_with_samples(
    payments: DataFrame,
    period: Period = ALL_TIME,
    size: int = 10,
    samples_per_code: int = 3,
) -> DataFrame:
    """Return the top error codes of declined payments, each with its latest messages (masked)."""
    fields = ["payment_id", "ts", "payment_type", "error_message"]
    declined = filter_not_null(
        payments.filter(is_declined() & period.covers()), "error_code"
    )
    records = declined.select("error_code", *fields).distinct()
    top_codes = top_terms(records, "error_code", size, total="failures")
    latest_samples = top_per_group(
        records,
        ["error_code"],
        parse_sort_order("-ts", "payment_id"),
        samples_per_code,
        "sample_no",
    )
    return (
        latest_samples.join(broadcast(top_codes), "error_code")
        .select(
            "error_code", col("sample_no").cast("int"), "position", "failures", *fields
        )
        .withColumn("error_message", masked_text("error_message"))
    )


def failure_overview(
    payments: DataFrame,
    period: Period,
    width: timedelta = HOUR,
    once: str | None = "payment_id",
) -> DataFrame:
    """Count failures by status and by time in one pass. ``dimension`` labels the grouping set."""
    failures = payments.filter(is_failure() & period.covers())
    time_label = "hour" if width == HOUR else "time"
    return (
        time_histogram(failures, width, ["status"], once=once)
        .groupingSets([["status"], ["bucket"]], "status", "bucket")
        .agg(F.sum("doc_count").alias("failures"))
        .select(
            when(isnull("bucket"), "status").otherwise(time_label).alias("dimension"),
            "*",
        )
    )


def failure_concentration(
    payments: DataFrame, period: Period, size: int = 10, once: str | None = "payment_id"
) -> DataFrame:
    """Return the top values for each of the ``DIMENSIONS``, with their share of all failures."""
    failures = payments.filter(is_failure() & period.covers()).withColumn(
        "corridor", corridor()
    )
    combinations = buckets(failures, DIMENSIONS, once=once)
    value_counts = (
        filter_not_null(
            combinations.unpivot("doc_count", list(DIMENSIONS), "dimension", "value"),
            "value",
        )
        .groupBy("dimension", "value")
        .agg(F.sum("doc_count").alias("failures"))
    )
    share = percent("failures", combinations.agg(F.sum("doc_count")).scalar())
    return top_per_group(
        value_counts, ["dimension"], parse_sort_order("-failures", "value"), size
    ).select("dimension", "value", "position", "failures", share.alias("share_pct"))


def compare_outcomes(
    payments: DataFrame, period: Period, once: str | None = "payment_id"
) -> DataFrame:
    """Compare failures and successes by payment type distribution and mean processing time."""
    outcome = when(is_failure(), "failure").otherwise("success")
    finished_payments = payments.filter(
        one_of("status", COMPLETED_STATUS, *FAILURE_STATUSES) & period.covers()
    )
    type_stats = buckets(
        filter_not_null(finished_payments, "payment_type").withColumn(
            "outcome", outcome
        ),
        ["outcome", "payment_type"],
        once=once,
        total="tx_count",
        metrics=_build_processing_time_aggs(),
    )
    outcome_totals = {
        name: F.sum(name).over(Window.partitionBy("outcome"))
        for name in ("tx_count", "time_ms", "timed")
    }
    return type_stats.select(
        "outcome",
        "payment_type",
        "tx_count",
        percent("tx_count", outcome_totals["tx_count"]).alias("share_pct"),
        try_divide("time_ms", "timed").alias("avg_ms"),
        try_divide(outcome_totals["time_ms"], outcome_totals["timed"]).alias(
            "outcome_avg_ms"
        ),
    )


def count_field_presence_by_outcome(payments: DataFrame, period: Period) -> DataFrame:
    """Count the failed and successful payments in which each source field is present."""
    groups = {
        "in_failures": is_failure(),
        "in_successes": one_of("status", COMPLETED_STATUS),
    }
    return field_presence(
        payments.filter(period.covers()), groups, "payment_id"
    ).withColumn("failure_only", (col("in_failures") > 0) & (col("in_successes") == 0))


def failure_course(
    payments: DataFrame, period: Period, once: str | None = "payment_id"
) -> DataFrame:
    """Detect failure rate increases per payment type and classify them as sudden or gradual.

    Uses the rate rather than the count, which also rises with daily seasonality in payment volume.
    """
    group_cols = ["payment_type"]
    rates = compute_error_rate_over_time(
        filter_not_null(payments, *group_cols),
        period,
        NARROW_BUCKET_WIDTH,
        group_cols,
        once,
    )
    incidents = find_incidents(
        rates, "error_rate_pct", group_cols, weight="total", scale="percent"
    )
    return incidents.withColumnsRenamed({"before": "before_pct", "after": "after_pct"})


def find_incident_causes(
    payments: DataFrame,
    period: Period,
    fields: Sequence[str] = SIGNATURE_FIELDS[1:],
    once: str | None = "payment_id",
) -> DataFrame:
    """Find the combination of field values affected by each incident from :func:`failure_course`.

    Outages on the same day may have different causes, which a daily aggregate would obscure. Each
    incident is therefore compared with the baseline for its payment type; see
    :func:`localise_incidents`. No field is constrained if the entire payment type was affected.
    """
    incident_keys = ["payment_type", "incident"]
    detected_incidents = filter_not_null(
        failure_course(payments, period, once), "incident"
    )
    incidents = written(detected_incidents.select(*incident_keys, "onset", "ended"))
    width = lit(NARROW_BUCKET_WIDTH)
    last_bucket = coalesce(col("ended") - width, lit(period.bounds()[1]))
    incident_buckets = incidents.select(
        *incident_keys, explode(sequence("onset", last_bucket, width)).alias("bucket")
    )

    leaf_names = [field.rpartition(".")[2] for field in fields]
    flattened_payments = (
        filter_not_null(payments.filter(period.covers()), "payment_type")
        .withColumns({name: col(field) for name, field in zip(leaf_names, fields)})
        .withColumn("bucket", bucket_start("ts", NARROW_BUCKET_WIDTH))
    )
    tagged_payments = lookup_join(
        flattened_payments,
        incident_buckets,
        ["payment_type", "bucket"],
        "left",
        salt_by=leaf_names,
        broadcast=is_broadcastable(incident_buckets),
    )
    counts = {"cases": is_failure()}
    combination_counts = buckets(
        tagged_payments,
        [*incident_keys, *leaf_names],
        once=once,
        total="records",
        counts=counts,
    )
    return incidents.join(
        localise_incidents(combination_counts, "payment_type", leaf_names),
        incident_keys,
    ).withColumnsRenamed(
        {"records": "payments", "cases": "failures", "expected": "expected_failures"}
    )


def find_failure_signatures(
    payments: DataFrame,
    period: Period,
    fields: Sequence[str] = SIGNATURE_FIELDS,
    once: str | None = "payment_id",
) -> DataFrame:
    """Find combinations of field values with a higher failure rate than any of their subsets.

    Failures are compared with completed payments; see :func:`find_contrast_sets` for thresholds.
    """
    leaf_names = [field.rpartition(".")[2] for field in fields]
    finished_payments = payments.filter(
        period.covers() & one_of("status", *FAILURE_STATUSES, COMPLETED_STATUS)
    )
    flattened_payments = finished_payments.withColumns(
        {name: col(field) for name, field in zip(leaf_names, fields)}
    )
    return find_contrast_sets(
        flattened_payments, leaf_names, is_failure(), once=once
    ).withColumnsRenamed(
        {"cases": "failures", "others": "successes", "rate_pct": "failure_rate_pct"}
    )


def failure_summary(
    payments: DataFrame, period: Period, once: str | None = "payment_id"
) -> DataFrame:
    """Summarize volume, top failure attributes, timeline and processing time per failing type."""
    _, period_end = period.bounds()
    facets = {
        "error_code": col("error_code"),
        "currency": col("currency"),
        "corridor": corridor(),
        "bucket": bucket_start("ts", NARROW_BUCKET_WIDTH),
    }
    # Null out the facets of non-failures so that they aggregate to a few rows per type.
    partial_aggregates = buckets(
        filter_not_null(payments.filter(period.covers()), "payment_type").withColumns(
            {name: when(is_failure(), value) for name, value in facets.items()}
        ),
        ["payment_type", "status", *facets],
        once=once,
        metrics={
            **_build_processing_time_aggs(),
            "first_ts": F.min("ts"),
            "last_ts": F.max("ts"),
        },
    )

    def value_if_failure(name: str) -> Column:
        return when(is_failure(), col(name))

    def mean_ms(condition: Column) -> Column:
        sums = [F.sum(when(condition, col(name))) for name in ("time_ms", "timed")]
        return try_divide(*sums)

    metrics = {
        "total": F.sum("doc_count"),
        "failures": F.sum(value_if_failure("doc_count")),
        "first_failure_at": F.min(value_if_failure("first_ts")),
        "last_failure_at": F.max(value_if_failure("last_ts")),
        "failed_avg_ms": mean_ms(is_failure()),
        "completed_avg_ms": mean_ms(one_of("status", COMPLETED_STATUS)),
    }
    grouping_sets = [["payment_type"], *(["payment_type", name] for name in facets)]
    facet_stats = partial_aggregates.groupingSets(
        grouping_sets, "payment_type", *facets
    ).agg(
        grouping_id().alias("breadth"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )

    def most_frequent_value(facet: str) -> Column:
        return F.min(when(isnotnull(facet), struct(-col("failures"), facet)))[facet]

    summary = facet_stats.groupBy("payment_type").agg(
        max_by(struct(*metrics), "breadth").alias("all"),
        *(most_frequent_value(facet).alias(facet) for facet in facets),
    )
    return summary.filter(col("all.failures") > 0).select(
        "payment_type",
        "all.total",
        "all.failures",
        percent("all.failures", "all.total").alias("failure_rate_pct"),
        col("error_code").alias("top_error_code"),
        col("currency").alias("top_currency"),
        col("corridor").alias("top_corridor"),
        "all.first_failure_at",
        "all.last_failure_at",
        col("bucket").alias("peak_bucket"),
        (col("all.last_failure_at") >= period_end - NARROW_BUCKET_WIDTH).alias(
            "ongoing"
        ),
        "all.failed_avg_ms",
        "all.completed_avg_ms",
    )


def _build_processing_time_aggs() -> dict[str, Column]:
    """Build the sum and count of processing times, so the mean can be rolled up later."""
    time_ms = col("processing_time_ms").cast("double")
    return {"time_ms": F.sum(time_ms), "timed": count(time_ms)}
