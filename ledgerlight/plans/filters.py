"""Searches for each filter type. Rows are not deduplicated unless the search counts or sorts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from ledgerlight.analyses.terms import REPORTING_THRESHOLD, SLOW_MS
from ledgerlight.functions.masks import masked_text
from ledgerlight.functions.periods import HOUR, Period, utc
from ledgerlight.functions.predicates import (
    all_of,
    at_least,
    count_true,
    in_range,
    lists_any,
    matches_phrase,
    matches_regex,
    matches_wildcard,
    matches_words,
    one_of,
    build_token_conditions,
)
from ledgerlight.operators.buckets import buckets
from ledgerlight.operators.fields import with_fields_present
from ledgerlight.operators.ordering import parse_sort_order
from ledgerlight.operators.paging import first_page
from ledgerlight.operators.relevance import search_top_matches
from ledgerlight.plans.defaults import AS_OF
from ledgerlight.sources.tables import read_table

# Common date-math expressions, mapped to (calendar unit, number of units to look back).
CALENDAR_RANGES = {
    "now/d": ("day", 0),
    "now-1d/d": ("day", 1),
    "now/w": ("week", 0),
    "now-1M/M": ("month", 1),
    "now/y": ("year", 0),
}

_MIDWEEK_AS_OF = utc("2024-01-25T15:45")


def select_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the KYC status and country of each profile version."""
    return read_table(spark, data_dir, "customer_profiles").select(
        "profile_id", "user_id", "kyc.status", "contact.address.country"
    )


def select_present_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select card details for payments that have both a terminal ID and tags."""
    payments = read_table(spark, data_dir, "payments")
    return with_fields_present(payments, "card.terminal_id", "tags").select(
        "payment_id",
        "amount",
        "card.card_type",
        "card.merchant_category_code",
        "card.terminal_id",
    )


def filter_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profile versions that contain a card number."""
    profiles = read_table(spark, data_dir, "customer_profiles")
    cardholders = with_fields_present(profiles, "accounts.card_number")
    return cardholders.select("profile_id", "user_id", "updated_at")


def filter_term(
    spark: SparkSession, data_dir: str, outcome: str = "denied"
) -> DataFrame:
    """Return audit events with the given outcome."""
    events = read_table(spark, data_dir, "audit_events").filter(
        one_of("outcome", outcome)
    )
    return events.select("event_id", "ts", "user_id", "action", "resource")


def filter_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments that were reversed, returned or cancelled."""
    status_filter = one_of("status", "reversed", "returned", "cancelled")
    payments = read_table(spark, data_dir, "payments").filter(status_filter)
    return payments.select("payment_id", "ts", "status", "amount", "currency")


def filter_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spans with a duration of at least ``SLOW_MS`` but under 10 seconds."""
    duration_filter = in_range("duration_ms", gte=SLOW_MS, lt=10_000)
    spans = read_table(spark, data_dir, "apm_spans").filter(duration_filter)
    return spans.select("span_id", "ts", "service", "dependency", "duration_ms")


def filter_recent(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return alerts that fired in the last 12 hours."""
    alerts = read_table(spark, data_dir, "alert_events")
    return alerts.filter(Period.last(12 * HOUR, now).covers("fired_at"))


def filter_since_boundary(
    spark: SparkSession, data_dir: str, now: datetime = _MIDWEEK_AS_OF
) -> DataFrame:
    """Count payments since the start of today, yesterday, this week, last month and this year."""
    periods = [
        Period.since_start_of(unit, now, offset)
        for unit, offset in CALENDAR_RANGES.values()
    ]
    scan_period = Period(min(period.start for period in periods), now)
    range_counts = buckets(
        read_table(spark, data_dir, "payments").filter(scan_period.covers()),
        once="payment_id",
        counts={f"range{i}": period.covers() for i, period in enumerate(periods)},
    )
    range_structs = [
        struct(
            lit(expression).alias("expression"),
            lit(period.start).alias("range_start"),
            col(f"range{i}").alias("doc_count"),
        )
        for i, (expression, period) in enumerate(zip(CALENDAR_RANGES, periods))
    ]
    return range_counts.select(inline(array(*range_structs)))


def filter_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audit events for successful exports of cardholder data."""
    conditions = [
        one_of("action", "export"),
        one_of("outcome", "success"),
        matches_wildcard("resource", "cardholder*"),
    ]
    events = read_table(spark, data_dir, "audit_events").filter(all_of(conditions))
    return events.select("event_id", "ts", "user_id", "resource")


def filter_with_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flagged mid-size payments in major currencies, except known domestic or test ones."""
    condition = all_of(
        [
            one_of("currency", "EUR", "USD", "GBP"),
            lists_any("tags", "manual_review", "high_risk"),
            in_range("amount", gt=100, lte=50_000),
        ],
        exclude=[one_of("receiver_country", "NL"), lists_any("tags", "test")],
    )
    payments = read_table(spark, data_dir, "payments").filter(condition)
    return payments.select("payment_id", "currency", "amount", "receiver_country")


def filter_at_least(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments that match at least two of four risk indicators."""
    risk_indicators = [
        in_range("amount", gte=REPORTING_THRESHOLD),
        one_of("payment_type", "SWIFT"),
        lists_any("tags", "high_risk"),
        one_of("status", "rejected"),
    ]
    payments = read_table(spark, data_dir, "payments").filter(
        at_least(2, risk_indicators)
    )
    return payments.select("payment_id", count_true(risk_indicators).alias("matched"))


def filter_match(
    spark: SparkSession, data_dir: str, text: str = "Pool TIMEOUT"
) -> DataFrame:
    """Return log entries that match any token in ``text``, flagging those that match all."""
    token_conditions = build_token_conditions("message", text)
    return (
        read_table(spark, data_dir, "app_logs")
        .filter(matches_words("message", text))
        .select("log_id", count_true(token_conditions).alias("matched_tokens"))
        .withColumn("matches_all", col("matched_tokens") == len(token_conditions))
    )


def relevance_search(
    spark: SparkSession,
    data_dir: str,
    searches: str = "password access key;Refund blocked transfer;Rückruf café",
) -> DataFrame:
    """Return the 100 most relevant case notes, masked, for each semicolon-separated query."""
    notes = read_table(spark, data_dir, "case_notes")
    top_matches = search_top_matches(notes, "note_id", "body", searches.split(";"))
    masked_body = masked_text("body").alias("body")
    return top_matches.select(
        "search_text", "position", "note_id", "score", masked_body, "total"
    )


def filter_phrase(
    spark: SparkSession, data_dir: str, phrase: str = "timed out"
) -> DataFrame:
    """Return payments whose error message contains the given phrase."""
    payments = read_table(spark, data_dir, "payments")
    matches = payments.filter(matches_phrase("error_message", phrase))
    return matches.select("payment_id", "ts", "error_code")


def filter_pattern(
    spark: SparkSession,
    data_dir: str,
    wildcard: str = "*holder-vault.??",
    regex: str = "admin-[a-z]+",
) -> DataFrame:
    """Return audit events whose resource matches the wildcard or the regular expression."""
    events = read_table(spark, data_dir, "audit_events").select(
        "event_id",
        "resource",
        matches_wildcard("resource", wildcard).alias("by_wildcard"),
        matches_regex("resource", regex).alias("by_regex"),
    )
    return events.filter("by_wildcard OR by_regex")


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct alerts sorted by recovery time descending, with open alerts last."""
    alerts = read_table(spark, data_dir, "alert_events").distinct()
    return alerts.orderBy(parse_sort_order("-recovered_at", "alert_id"))


def limit_capped(spark: SparkSession, data_dir: str, size: int = 1000) -> DataFrame:
    """Return the slowest spans, with ``size`` capped at the maximum page size."""
    spans = read_table(spark, data_dir, "apm_spans").select(
        "span_id", "service", "duration_ms"
    )
    return first_page(spans, ["span_id"], ["-duration_ms"], size)
