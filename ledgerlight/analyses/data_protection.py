"""Data subject rights and retention checks. Input tables are keyed by their names in ``TABLES``."""

from __future__ import annotations

import warnings
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    sha2,
    struct,
    to_json,
    when,
)

from ledgerlight.functions.masks import identifiers_sql
from ledgerlight.functions.periods import (
    DAY,
    MONTH,
    Duration,
    Period,
    elapsed_time,
    utc,
)
from ledgerlight.functions.predicates import all_of, in_range, one_of
from ledgerlight.operators.buckets import buckets, filter_not_null
from ledgerlight.operators.fields import require_fields
from ledgerlight.operators.ordering import with_running_total, parse_sort_order
from ledgerlight.operators.skew import is_broadcastable, lookup_join
from ledgerlight.operators.unions import union_all
from ledgerlight.runtime import run_concurrently, repartition_if_needed, written
from ledgerlight.sources.tables import TABLES

# Tables that contain personal data.
PII_TABLES = (
    "payments",
    "audit_events",
    "app_logs",
    "apm_spans",
    "customer_profiles",
    "case_notes",
)

# Free-text fields in those tables, which should not contain PII.
FREE_TEXT_FIELDS = {
    "payments": ("memo", "error_message"),
    "app_logs": ("message", "context"),
    "case_notes": ("body",),
}

_EXPORT_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}


class RetentionWarning(UserWarning):
    """The audit period starts before the retention window, so records may have been deleted."""


def subject_records(requests: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return all of the data subject's records for each access request, as full, unmasked JSON."""
    access_requests = requests.filter(one_of("kind", "access")).select(
        "request_id", "user_id"
    )
    return union_all(
        records.select(
            "request_id",
            "user_id",
            lit(name).alias("source_table"),
            col(TABLES[name].key).alias("record_id"),
            col(TABLES[name].time).alias("record_ts"),
            to_json(struct(*tables[name].columns), _EXPORT_JSON_OPTIONS).alias(
                "record_json"
            ),
        )
        for name, records in _join_to_subjects(access_requests, tables).items()
    ).distinct()


def write_subject_export(records: DataFrame, path: str) -> DataFrame:
    """Write the output of :func:`subject_records` sorted by request, and return the written table.

    Sorting lets readers skip files using their statistics, without a directory per request.
    """
    return written(records.orderBy("request_id", "source_table", "record_id"), path)


def read_subject_export(spark: SparkSession, path: str, request_id: int) -> DataFrame:
    """Read the exported records for one access request."""
    return spark.read.parquet(path).filter(col("request_id") == request_id)


def verify_erasure(requests: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """For each closed erasure request and each table, count the records that remain."""
    closed_requests = filter_not_null(
        requests.filter(one_of("kind", "erasure")), "closed_at"
    )
    remaining_records = union_all(
        records.select(
            "user_id", lit(name).alias("table"), col(TABLES[name].key).alias("id")
        )
        for name, records in _join_to_subjects(
            closed_requests.select("user_id").distinct(), tables
        ).items()
    )
    table_conditions = {name: one_of("table", name) for name in tables}
    remaining_counts = buckets(
        remaining_records, ["user_id"], once="id", counts=table_conditions
    )
    return (
        lookup_join(
            closed_requests,
            remaining_counts,
            ["user_id"],
            "left",
            salt_by=["request_id"],
        )
        .fillna(0, list(tables))
        .withColumn("fully_erased", all_of(col(name) == 0 for name in tables))
        .unpivot(
            ["request_id", "user_id", "fully_erased"],
            [*tables],
            "source_table",
            "remaining",
        )
        .select("request_id", "user_id", "source_table", "remaining", "fully_erased")
    )


def find_pii_exposure(
    profiles: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Find records exposing customer emails, phones, cards, IBANs or SSNs in ``FREE_TEXT_FIELDS``.

    Identifiers from every profile version are attributed to the customer, and a shared identifier
    counts for each owner. ``linked`` is true if the record has that customer's ``user_id``; a
    search by ``user_id`` would miss the other records. Identifiers are only persisted as hashes.
    """

    def extract_identifiers(df: DataFrame, texts_sql: str) -> DataFrame:
        matches = expr(
            f"flatten(transform({texts_sql}, _text -> {identifiers_sql('_text')}))"
        )
        return df.select("*", posexplode(matches).alias("place", "found")).withColumns(
            {"category": col("found.category"), "digest": sha2("found.identifier", 256)}
        )

    array_fields = ("contact.emails", "accounts.iban", "accounts.card_number")
    profile_pii_sql = " || ".join(
        [
            "array(ssn, contact.phone)",
            *(f"nvl({name}, array())" for name in array_fields),
        ]
    )
    records = union_all(
        df.select(
            lit(name).alias("source_table"),
            col(TABLES[name].key).alias("record_id"),
            col("user_id").alias("filed_under"),
            array(*FREE_TEXT_FIELDS[name]).alias("texts"),
        )
        for name, df in tables.items()
    )
    profile_identifiers = extract_identifiers(
        repartition_if_needed(profiles), profile_pii_sql
    ).select("user_id", "category", "digest")
    text_identifiers = extract_identifiers(
        repartition_if_needed(records), "texts"
    ).drop("texts", "found")
    owners, mentions = run_concurrently(
        profiles.sparkSession,
        lambda: written(profile_identifiers.distinct()),
        lambda: written(text_identifiers.distinct()),
    )
    is_linked = col("filed_under").eqNullSafe(col("user_id"))
    return (
        mentions.join(owners, ["category", "digest"])
        .groupBy("user_id", "source_table", "record_id", "category")
        .agg(count("*").alias("mentions"), bool_or(is_linked).alias("linked"))
    )


def verify_consent(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Check that each consent withdrawal was applied by its close time and not later reverted.

    The ``verdict`` is ``no_profile``, ``open``, ``not_applied``, ``reinstated`` or ``honoured``.
    Profile versions and requests are unioned into one timeline per user. A running count of
    versions identifies the one in effect, avoiding a many-to-many join of requests and versions.
    """
    consent = F.max(struct("profile_id", "marketing_consent"))["marketing_consent"]
    versions = profiles.groupBy("user_id", col("updated_at").alias("at")).agg(
        consent.alias("consent")
    )
    request_events = requests.filter(one_of("kind", "consent_withdrawal")).selectExpr(
        "request_id",
        "user_id",
        "stack(3, 'request', requested_at, 'close', closed_at, 'latest', NULL) AS (moment, at)",
    )
    is_version = isnull("moment")
    timeline = written(
        with_running_total(
            versions.unionByName(request_events, allowMissingColumns=True),
            ["user_id"],
            [*parse_sort_order("at"), "moment", "request_id"],
            is_version.cast("int"),
        )
    )
    numbered_versions = timeline.filter(is_version).select(
        "user_id", "so_far", "consent"
    )
    last_opt_in = (
        numbered_versions.filter("consent")
        .groupBy("user_id")
        .agg(F.max("so_far").alias("last_yes"))
    )
    versioned_requests = timeline.filter(~is_version).drop("consent")
    effective_consent = versioned_requests.join(
        numbered_versions, ["user_id", "so_far"], "left"
    )

    def get_value_at(moment: str, col_name: str) -> Column:
        matches_moment = one_of("moment", moment) & (
            isnotnull("at") | one_of("moment", "latest")
        )
        return F.max(when(matches_moment, col(col_name)))

    verdict = (
        when(get_value_at("latest", "so_far") == 0, "no_profile")
        .when(get_value_at("close", "at").isNull(), "open")
        .when(get_value_at("close", "consent"), "not_applied")
        .when(F.max("last_yes") > get_value_at("close", "so_far"), "reinstated")
    )
    return (
        lookup_join(
            effective_consent, last_opt_in, ["user_id"], "left", salt_by=["request_id"]
        )
        .groupBy("request_id", "user_id")
        .agg(
            get_value_at("request", "consent").alias("consent_at_request"),
            get_value_at("close", "consent").alias("consent_at_close"),
            get_value_at("latest", "consent").alias("consent_latest"),
            verdict.otherwise("honoured").alias("verdict"),
        )
    )


def find_overdue_requests(
    requests: DataFrame, now: datetime, deadline_days: int = 30
) -> DataFrame:
    """Find requests that were closed after their deadline or are still open past it."""
    days_open = elapsed_time("requested_at", least("closed_at", lit(utc(now))), DAY)
    still_open = ~in_range("closed_at", lte=utc(now)).eqNullSafe(True)
    return requests.filter(days_open > deadline_days).select(
        "request_id",
        "user_id",
        "kind",
        "requested_at",
        still_open.alias("still_open"),
        (days_open - deadline_days).alias("days_late"),
    )


def check_retention(
    tables: Mapping[str, DataFrame],
    retention: Duration,
    audit_period: Period,
    now: datetime,
    hot_retention: Duration = 3 * MONTH,
) -> DataFrame:
    """Count each table's records by age and check that its history covers the audit period.

    Records are ``recent`` during ``hot_retention``, when they must be readily available, then
    ``archived`` until ``retention`` expires. Emits a :class:`RetentionWarning` if the audit period
    starts before the retention window.
    """
    now = utc(now)
    retention_cutoff = now - retention
    archive_cutoff = max(now - hot_retention, retention_cutoff)
    audit_start, _ = audit_period.bounds()
    if audit_start < retention_cutoff:
        message = f"The audit starts at {audit_start}, but records are kept only from {retention_cutoff}."
        warnings.warn(message, RetentionWarning, stacklevel=2)
    age_conditions = {
        "past_retention": in_range("ts", lt=retention_cutoff),
        "archived": in_range("ts", gte=retention_cutoff, lt=archive_cutoff),
        "recent": in_range("ts", gte=archive_cutoff, lte=now),
        "future_dated": in_range("ts", gt=now),
        "undated": isnull("ts"),
    }
    age_counts = union_all(
        buckets(
            table.select(
                col(TABLES[name].key).alias("id"), col(TABLES[name].time).alias("ts")
            ),
            once="id",
            total="total",
            counts=age_conditions,
            extremes={"oldest_ts": (F.min, "ts")},
        ).select(lit(name).alias("source_table"), "*")
        for name, table in tables.items()
    )
    covers_audit_period = in_range("oldest_ts", lte=audit_start).eqNullSafe(True)
    return age_counts.withColumn("covers_audit_period", covers_audit_period)


def _join_to_subjects(
    subjects: DataFrame, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Join each table to ``subjects``, which is broadcast when small enough to avoid a shuffle.

    Fails if a table lacks ``user_id`` or its key column, since it would otherwise appear empty.
    """
    for name, df in tables.items():
        require_fields(df, ["user_id", TABLES[name].key], name)
    can_broadcast = is_broadcastable(subjects)
    return {
        name: lookup_join(
            df,
            subjects,
            ["user_id"],
            salt_by=[TABLES[name].key],
            broadcast=can_broadcast,
        )
        for name, df in tables.items()
    }
