"""Test analyses on small synthetic tables against hand-calculated results.

Input records are duplicated wherever the analysis is expected to deduplicate them.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from ledgerlight.analyses import (
    alerts,
    aml,
    audit_trail,
    customers,
    data_protection,
    error_messages,
    failures,
    payments,
    telemetry,
    traces,
)
from ledgerlight.errors import MissingFieldsError
from ledgerlight.functions.periods import (
    DAY,
    HOUR,
    MICROSECOND,
    MILLISECOND,
    MINUTE,
    SECOND,
    Period,
    utc,
)
from ledgerlight.operators.relevance import search_top_matches
from ledgerlight.plans import compliance
from ledgerlight.sources.tables import TABLES, get_table_path
from tests import brute_force
from tests.support import make_arrow_table, assert_rows, read_stored_records, table

MONDAY = utc("2024-05-06")
TODAY = Period(MONDAY, MONDAY + DAY)


@pytest.fixture
def given(spark):
    """Return a factory that builds a DataFrame from tuples. Keys default to the 0-based index."""

    def create_df(table_name, fields, *rows, copies=None):
        key_column = TABLES[table_name].key
        columns = fields.split()
        records = [
            {key_column: i} | dict(zip(columns, row)) for i, row in enumerate(rows)
        ]
        return table(
            spark, table_name, records * (copies or 1 + TABLES[table_name].redelivered)
        )

    return create_df


def test_detect_activity_spikes(given):
    counts_by_user = {
        "newcomer": {0: 9},
        "once busy": {-400: 4, -1: 1, 0: 11},
        "tripled": {-2: 2, -1: 1, 0: 6, 1: 17},
        None: {-1: 1, 0: 9},
    }
    events = [
        (user, MONDAY + day * DAY, "denied")
        for user, daily_counts in counts_by_user.items()
        for day, count in daily_counts.items()
        for _ in range(count)
    ]
    daily_df = audit_trail.aggregate_daily_activity(
        given("audit_events", "user_id ts outcome", *events)
    )
    assert_rows(
        audit_trail.detect_activity_spikes(daily_df),
        [("tripled", MONDAY.date(), 6, 6, 0, 2)],
    )


def test_sessionize_events(given):
    events_df = given(
        "audit_events",
        "user_id ts action source_ip outcome",
        ("u", MONDAY - 10 * MINUTE, None, "a"),
        ("u", MONDAY + 20 * MINUTE, "read", "a", "denied"),
        ("u", MONDAY + 20 * MINUTE, "logout", "b"),
        ("u", MONDAY + 50 * MINUTE + MICROSECOND, "login"),
        ("u", None),
    )
    assert_rows(
        audit_trail.sessionize_events(events_df).drop(
            "user_id", "started_at", "ended_at"
        ),
        [(1, 3, 1, None, "logout", 0, 2, 0), (2, 1, 0, "login", "login", 0, 0, 0)],
    )


def test_most_active_users_coverage_gaps_and_reconciliation(given):
    events_df = given(
        "audit_events",
        "user_id action ts",
        ("b", "read", MONDAY),
        ("a", "read", MONDAY),
        (None, "read", MONDAY + 2 * HOUR),
    )
    logs_df = given(
        "app_logs",
        "user_id action ts",
        ("b", "read", MONDAY - 5 * SECOND),
        ("a", "read", MONDAY + 6 * SECOND),
    )
    assert_rows(
        audit_trail.get_most_active_users(events_df, TODAY), [(1, "a", 1), (2, "b", 1)]
    )
    gaps_df = audit_trail.find_coverage_gaps(
        events_df, Period(MONDAY, MONDAY + 3 * HOUR)
    )
    assert_rows(gaps_df, [(MONDAY + HOUR, MONDAY + 2 * HOUR)])
    unmatched_df = audit_trail.reconcile(events_df, logs_df, TODAY).select(
        "side", "record_id"
    )
    assert_rows(unmatched_df, [("audit_only", 1), ("log_only", 1)])


def test_unverified_payments(given):
    profiles_df = given(
        "customer_profiles",
        "user_id updated_at kyc",
        ("late", MONDAY, {"status": "pending"}),
        ("late", MONDAY, {"status": "ok", "verified_at": MONDAY}),
        ("never", MONDAY, {"status": "refused"}),
    )
    payments_df = given(
        "payments",
        "user_id status currency amount ts",
        ("late", "completed", "EUR", Decimal(1), MONDAY - SECOND),
        ("late", "completed", "EUR", Decimal(2), MONDAY),
        ("late", "completed", "EUR", Decimal(4), None),
        ("never", "completed", None, Decimal(8), MONDAY),
        ("never", "completed", None, Decimal(16), None),
        ("never", "failed", "EUR", Decimal(32), MONDAY),
        ("unknown", "completed", "USD", None, None),
    )
    assert_rows(
        customers.summarize_unverified_payments(profiles_df, payments_df),
        [
            ("late", "ok", "EUR", 1, 1, MONDAY - SECOND),
            ("never", "refused", None, 2, 24, MONDAY),
            ("unknown", None, "USD", 1, 0, None),
        ],
    )


def test_onboarding_funnel(given):
    def make_kyc(*day_offsets):
        fields = ("started_at", "documents_at", "verified_at")
        return {
            field: MONDAY + day * DAY
            for field, day in zip(fields, day_offsets)
            if day is not None
        }

    kyc_records = [
        make_kyc(0, 0, 0),
        make_kyc(0, 1, 2),
        make_kyc(0, 2, 1),
        make_kyc(0, None, 1),
        make_kyc(None, 1),
        None,
    ]
    profiles_df = given(
        "customer_profiles",
        "user_id updated_at kyc",
        *zip("abcdef", [MONDAY] * 6, kyc_records),
    )
    payments_df = given(
        "payments",
        "user_id status ts",
        *((user, "completed", MONDAY) for user in "abd"),
    )
    assert_rows(
        customers.onboarding_funnel(profiles_df, payments_df),
        [(date(2024, 5, 1), 4, 3, 2, 1)],
    )


def test_cohort_retention(given):
    activity = [
        ("a", MONDAY),
        ("a", MONDAY + 14 * DAY),
        ("b", MONDAY + 7 * DAY - MICROSECOND),
    ]
    activity += [("b", None), (None, MONDAY)]
    payments_df = given(
        "payments", "user_id ts status", *((*row, "completed") for row in activity)
    )
    assert_rows(
        customers.compute_cohort_retention(payments_df),
        [(MONDAY.date(), 0, 2, 2, 100.0), (MONDAY.date(), 2, 2, 1, 50.0)],
    )


def test_liquidity(given):
    payments_df = given(
        "payments",
        "status currency sender_id receiver_id amount ts",
        ("completed", "EUR", "A", "B", Decimal(10), MONDAY - MICROSECOND),
        ("completed", "EUR", None, "A", Decimal(3), MONDAY),
        ("completed", "EUR", "A", "A", Decimal(1), MONDAY),
        ("failed", "EUR", "A", "B", Decimal(99), MONDAY),
        ("completed", None, "A", "B", Decimal(99), MONDAY),
    )
    sunday = date(2024, 5, 5)
    monday = date(2024, 5, 6)
    assert_rows(
        payments.compute_daily_liquidity(payments_df).drop("currency"),
        [
            ("A", sunday, 0, 10, -10, -10),
            ("A", monday, 4, 1, 3, -7),
            ("B", sunday, 10, 0, 10, 10),
        ],
    )


def test_settlement_time(given):
    settlement_times = [MONDAY, MONDAY + 30 * SECOND, MONDAY - SECOND, None]
    payments_df = given(
        "payments",
        "payment_type completed_at settled_at",
        *(("SEPA", MONDAY, settled_at) for settled_at in settlement_times),
        ("SEPA", None, MONDAY),
        ("CARD", MONDAY, MONDAY),
    )
    assert_rows(
        payments.compute_settlement_time(payments_df),
        [("SEPA", MONDAY.date(), 2, 1, 1, 15.0, 30.0)],
    )


def test_volumes_rates_and_structuring(given):
    payments_df = given(
        "payments",
        "currency payment_type status amount ts sender_id processing_time_ms",
        ("EUR", "SEPA", "failed", Decimal(9000), MONDAY, "A", 30),
        ("EUR", "SEPA", "error", Decimal("9999.99"), MONDAY + DAY, "A", None),
        ("EUR", "SEPA", "completed", Decimal(10000), MONDAY + HOUR, "A", 10),
        ("USD", "SEPA", "pending", None, MONDAY + HOUR, "A", 20),
        ("EUR", None, "failed", Decimal("8999.99"), MONDAY + DAY + MICROSECOND, "A"),
    )
    assert_rows(
        payments.compute_volume_by_currency(payments_df, TODAY).drop("avg_amount"),
        [("EUR", 3, Decimal("28999.99")), ("USD", 1, 0)],
    )
    assert_rows(
        payments.compute_volume_by_status(payments_df).filter("in_flight"),
        [("pending", "USD", True, 1, 0)],
    )
    latency_df = payments.compute_processing_latency(payments_df).select(
        "measured", "avg_ms", "p95_ms"
    )
    assert_rows(latency_df, [(3, 20.0, 29.0)])
    assert_rows(
        failures.compute_failure_rate_by_type(payments_df), [("SEPA", 4, 1, 25.0)]
    )
    assert_rows(
        failures.compute_error_rate_over_time(payments_df, TODAY),
        [
            (MONDAY, 1, 1, 100.0),
            (MONDAY + HOUR, 2, 0, 0.0),
            (MONDAY + DAY, 1, 1, 100.0),
        ],
    )
    assert_rows(
        failures.compare_outcomes(payments_df, TODAY).select(
            "outcome", "tx_count", "avg_ms"
        ),
        [("failure", 2, 30.0), ("success", 1, 10.0)],
    )
    structuring_df = aml.detect_structuring(payments_df).select(
        "week_start", "tx_count", "total_amount"
    )
    assert_rows(structuring_df, [(MONDAY.date(), 2, Decimal("18999.99"))])


def test_failure_patterns_and_throughput(given):
    payments_df = given(
        "payments",
        "status error_code ts payment_type currency sender_country receiver_country amount",
        ("failed", "E2", MONDAY, "SEPA", "EUR", "NL", "DE", Decimal(1)),
        ("rejected", "E1", MONDAY, "SEPA", "EUR", "NL", None, Decimal(2)),
        ("error", "E1", MONDAY + 2 * HOUR, "SEPA"),
        ("failed", None, MONDAY + HOUR - MICROSECOND),
        ("failed", "E3", None),
    )
    samples_df = failures.get_top_errors_with_samples(payments_df, TODAY, size=1)
    assert_rows(
        samples_df.select("error_code", "failures", "payment_id"), [("E1", 1, 1)]
    )
    assert_rows(
        failures.failure_overview(payments_df, TODAY).filter("failures > 1"),
        [("status", "failed", None, 2), ("hour", None, MONDAY, 3)],
    )
    assert_rows(
        failures.failure_concentration(payments_df, TODAY, size=1).select(
            "value", "share_pct"
        ),
        [("E1", 50.0), ("SEPA", 75.0), ("EUR", 50.0), ("NL->DE", 25.0)],
    )
    assert_rows(
        payments.compute_volume_over_time(payments_df, TODAY), [(MONDAY, "EUR", 2, 3)]
    )
    hourly_df = payments.throughput(payments_df, Period(MONDAY, MONDAY + 3 * HOUR))
    assert_rows(
        hourly_df.select("bucket", "tx_count"),
        [
            (MONDAY, 2),
            (MONDAY + HOUR, 0),
            (MONDAY + 2 * HOUR, 1),
        ],
    )


def test_access_trail_summary_completeness_and_retention(given):
    events_df = given(
        "audit_events",
        "user_id action ts session_id",
        ("u", "read", MONDAY, ""),
        ("u", "read", MONDAY, None),
        (None, None, MONDAY - 10 * DAY, "s"),
        ("v", "read", None, "s"),
    )
    trail_df = audit_trail.get_access_trail(events_df, "u", TODAY, size=1)
    assert_rows(trail_df.select("event_id", "total"), [(0, 2)])
    assert_rows(
        audit_trail.summarize_actions(events_df).drop("first_event", "last_event"),
        [(False, "read", 3, 2), (False, None, 1, 0), (True, None, 4, 2)],
    )
    assert_rows(
        audit_trail.completeness(events_df, ["user_id", "session_id"], expected=3),
        [(4, 1, 1, MONDAY - 10 * DAY, MONDAY, 3, 0)],
    )
    retention_df = data_protection.check_retention(
        {"audit_events": events_df}, 10 * DAY, TODAY, MONDAY, DAY
    )
    assert_rows(
        retention_df, [("audit_events", 4, 0, 1, 2, 0, 1, MONDAY - 10 * DAY, True)]
    )


def test_baseline_timeline_dependencies_and_error_patterns(given):
    spans_df = given(
        "apm_spans",
        "trace_id parent_span_id service dependency ts duration_ms is_error",
        (1, None, "gate", None, MONDAY - MINUTE, 500),
        (1, 0, "gate", None, MONDAY, 1000, True),
        (1, 0, "gate", None, MONDAY + MINUTE, None),
        (1, 2, "store", "db", MONDAY - MINUTE - MICROSECOND, 999),
        copies=1,
    )
    comparison_df = telemetry.compare_to_baseline(
        spans_df, Period(MONDAY, MONDAY + MINUTE)
    )
    assert_rows(
        comparison_df, [("gate", 500, 1000, 500, 1000, 1, 2, 0, 50, 2, 2, None)]
    )
    assert_rows(
        traces.build_dependency_map(spans_df.union(spans_df)),
        [("gate", "store", 1, 1), ("store", "db", 1, 1), ("gate", "db", 2, 0)],
    )
    logs_df = given(
        "app_logs",
        "log_level ts service message",
        ("ERROR", MONDAY, "gate", "Row 7  lost\nat once"),
        ("ERROR", None, "store", "row 81 LOST"),
        ("WARN", MONDAY + 5 * MINUTE, "gate", "Row 9 lost"),
    )
    assert_rows(
        error_messages.summarize_error_patterns(logs_df),
        [("row <*> lost", 4, 2, MONDAY, MONDAY)],
    )
    assert_rows(
        telemetry.correlate_sources(
            spans_df, logs_df, given("payments", "status ts", ("error", MONDAY))
        ),
        [(MONDAY, 1, 2, 0, 1), (MONDAY + 5 * MINUTE, 0, 0, 2, 0)],
    )


def test_bottlenecks_and_segment_impact(given):
    spans_df = given(
        "apm_spans",
        "dependency duration_ms ts user_id is_error",
        ("ledger", 1000, MONDAY, "a"),
        ("ledger", 1000, MONDAY + DAY, "a"),
        ("rates", 2000, MONDAY, None),
        ("cache", 999, MONDAY, "b"),
        ("cache", None, MONDAY, "stranger", True),
        ("cache", 9000, MONDAY - MICROSECOND, "b"),
        copies=1,
    )
    assert_rows(
        telemetry.rank_bottlenecks(spans_df, TODAY),
        [
            ("ledger", 1, 2, 2, 2000, 1000),
            ("rates", 1, 1, 1, 2000, 2000),
            ("cache", 3, 2, 0, 0, 999),
        ],
    )
    versions = [("a", MONDAY, "old"), ("a", MONDAY, "retail"), ("b", MONDAY, "retail")]
    profiles_df = given("customer_profiles", "user_id updated_at segment", *versions)
    assert_rows(
        telemetry.compute_segment_impact(spans_df.union(spans_df), profiles_df, TODAY),
        [("retail", 2, 1, 50.0), ("unknown", 1, 1, 100.0)],
    )


def test_payment_journey(given, either_path):
    payments_df = given(
        "payments", "ts status", (MONDAY, "failed"), (MONDAY, "completed")
    )
    logs_df = given(
        "app_logs", "payment_id ts log_level", (0, None), (0, MONDAY, "ERROR"), (None,)
    )
    spans_df = given("apm_spans", "payment_id ts", (0, MONDAY - SECOND), (7, MONDAY))
    assert_rows(
        traces.build_payment_journeys(payments_df, logs_df, spans_df).drop(
            "ts", "service"
        ),
        [
            (0, 1, "span", 0, False),
            (0, 2, "payment", 0, True),
            (0, 3, "log", 1, True),
            (0, 4, "log", 0, False),
            (7, 1, "span", 1, False),
        ],
    )


def test_latency_attribution(given, either_path):
    def make_ts(offset_ms):
        return MONDAY + offset_ms * MILLISECOND

    spans_df = given(
        "apm_spans",
        "trace_id parent_span_id service ts duration_ms is_error",
        (1, 0, "gate", make_ts(0), 100, True),
        (1, 0, "db", make_ts(-5), 15, True),
        (1, 0, "db", make_ts(50.9), 20),
        (1, 0, "db", make_ts(60), 70),
        (1, 0, "db", make_ts(20), -3),
        (2, 0, "other", make_ts(20), 10, True),
    )
    assert_rows(
        traces.attribute_latency(spans_df).drop("dependency"),
        [
            ("gate", 1, 100, 40, 1, 0),
            ("db", 4, 105, 105, 1, 1),
            ("other", 1, 10, 10, 1, 1),
        ],
    )


def test_alert_false_positives(given):
    alerts_df = given(
        "alert_events",
        "rule_id fired_at recovered_at verdict",
        ("r", MONDAY, MONDAY, "confirmed"),
        ("r", MONDAY, MONDAY + MINUTE, "false_positive"),
        ("r", MONDAY, MONDAY - HOUR, "Confirmed"),
        ("gone", MONDAY),
    )
    rules_df = given(
        "alert_rules", "rule_id name", ("r", "Errors"), ("quiet", "Never fired")
    )
    assert_rows(
        alerts.false_positives(alerts_df, rules_df).drop("rule_type_id"),
        [
            ("r", "Errors", 3, 0, 1, 1, 50.0, 30.0),
            ("gone", None, 1, 1, 0, 0, None, None),
        ],
    )


def test_relevance_ranking(given):
    bodies = ["Key, KEY!", "key lock", "key lock", "a b c d e f", "", None]
    top_matches_df = search_top_matches(
        given("case_notes", "body", *zip(bodies)), "note_id", "body", ["key", "?"], 2
    )
    assert_rows(
        top_matches_df.selectExpr("position", "note_id", "round(score, 4)", "total"),
        [(1, 0, 0.2460, 3), (2, 1, 0.1877, 3)],
    )


def test_overdue_requests(given):
    requested_at = MONDAY - 32 * DAY
    close_times = [
        requested_at + 30 * DAY,
        requested_at + 30 * DAY + 12 * HOUR,
        None,
        MONDAY + DAY,
    ]
    requests_df = given(
        "privacy_requests",
        "requested_at closed_at",
        *zip([requested_at] * 4, close_times),
    )
    overdue_df = data_protection.find_overdue_requests(requests_df, MONDAY)
    assert_rows(
        overdue_df.select("request_id", "still_open", "days_late"),
        [(1, False, 0.5), (2, True, 2.0), (3, True, 2.0)],
    )


def test_verify_consent(given, either_path):
    histories = {
        "kept": [(-1, True), (1, True), (1, False), (2, None)],
        "ignored": [(0, True)],
        "back": [(1, False), (2, True), (3, False)],
    }
    versions = [
        (user, MONDAY + day * DAY, consent)
        for user, history in histories.items()
        for day, consent in history
    ]
    requests_df = given(
        "privacy_requests",
        "user_id kind requested_at closed_at",
        *(
            (user, "consent_withdrawal", MONDAY, MONDAY + DAY)
            for user in [*histories, "nobody"]
        ),
        ("ignored", "consent_withdrawal", MONDAY),
        ("kept", "erasure", MONDAY),
    )
    profiles_df = given(
        "customer_profiles", "user_id updated_at marketing_consent", *versions
    )
    assert_rows(
        data_protection.verify_consent(requests_df, profiles_df).drop("request_id"),
        [
            ("kept", True, False, None, "honoured"),
            ("ignored", True, True, True, "not_applied"),
            ("back", None, False, False, "reinstated"),
            ("nobody", None, None, None, "no_profile"),
            ("ignored", True, None, True, "open"),
        ],
    )


def test_verify_erasure(given):
    requests_df = given(
        "privacy_requests",
        "user_id kind closed_at",
        ("left", "erasure", MONDAY),
        ("gone", "erasure", MONDAY),
        ("left", "erasure", None),
        ("left", "access", MONDAY),
    )
    tables = {
        "payments": given(
            "payments", "user_id", ("left",), ("left",), ("Gone",), (None,)
        )
    }
    assert_rows(
        data_protection.verify_erasure(requests_df, tables),
        [(0, "left", "payments", 2, False), (1, "gone", "payments", 0, True)],
    )


@pytest.mark.parametrize(
    "report", [compliance.verify_erasure, compliance.subject_records]
)
def test_missing_user_id_column_raises_error(spark, tmp_path, report):
    for table_name in TABLES:
        renames = {"user_id": "customer"} if table_name == "payments" else {}
        pq.write_table(
            make_arrow_table(table_name, []).rename_columns(renames),
            get_table_path(tmp_path, table_name),
        )
    with pytest.raises(MissingFieldsError, match="payments.*user_id"):
        report(spark, str(tmp_path))


def test_subject_exposure_matches_python_reference(spark, export):
    def extract_identifiers(texts):
        pii_categories, values = [], []
        for text in texts:
            brute_force.mask(text, pii_categories, values)
        for category, value in zip(pii_categories, values):
            digits = re.sub("[^0-9]", "", value)
            normalized = {
                "email": value.lower(),
                "phone": digits,
                "credit_card": digits,
            }
            yield category, normalized.get(category, value)

    owners = defaultdict(set)
    mention_counts = Counter()
    for profile in read_stored_records(export, "customer_profiles"):
        contact, accounts = profile["contact"] or {}, filter(
            None, profile["accounts"] or []
        )
        pii_values = [
            account[field] for account in accounts for field in ("iban", "card_number")
        ]
        pii_values += [
            profile["ssn"],
            contact.get("phone"),
            *(contact.get("emails") or []),
        ]
        for identifier in extract_identifiers(pii_values):
            owners[identifier].add(profile["user_id"])
    for table_name, fields in data_protection.FREE_TEXT_FIELDS.items():
        for key, record in {
            row[TABLES[table_name].key]: row
            for row in read_stored_records(export, table_name)
        }.items():
            for identifier in extract_identifiers(record[field] for field in fields):
                for owner in owners[identifier]:
                    mention_counts[
                        owner,
                        table_name,
                        key,
                        identifier[0],
                        owner == record["user_id"],
                    ] += 1
    expected = [
        (*key, count, is_linked) for (*key, is_linked), count in mention_counts.items()
    ]
    assert_rows(compliance.subject_exposure(spark, export), expected)
