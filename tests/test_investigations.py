"""Test the three investigations and the compliance jobs, beyond the summaries verified in SQL."""

from __future__ import annotations

import json
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from ledgerlight.analyses import aml, data_protection
from ledgerlight.errors import MissingFieldsError
from ledgerlight.functions.periods import (
    DAY,
    HOUR,
    MINUTE,
    MONTH,
    SECOND,
    YEAR,
    Period,
    utc,
)
from ledgerlight.jobs.compliance_audit import rerun_audit, run_audit
from ledgerlight.jobs.failed_payments import investigate_failed_payments
from ledgerlight.jobs.slowdown import investigate_slowdown
from ledgerlight.plans import compliance
from ledgerlight.sources.tables import get_table_path
from tests.support import assert_rows, collect_rows, setting, table, write_export

NOW = utc("2024-05-02")


def test_investigation_diagnoses_injected_failure_surge(spark, tmp_path):
    failure = {
        "status": "failed",
        "error_code": "E1",
        "memo": "ada@b.test",
    }  # Synthetic email address
    events = [(minute, {"status": "completed"}) for minute in range(1, 1440, 10)]
    events += [(600, failure), *((minute, failure) for minute in range(1, 241))]
    records = [
        {"payment_id": i, "ts": NOW - minute * MINUTE, "payment_type": "SEPA", **fields}
        for i, (minute, fields) in enumerate(events)
    ]
    payments = table(spark, "payments", records * 2)
    findings = investigate_failed_payments(payments, str(tmp_path), NOW)

    assert {folder.name for folder in tmp_path.iterdir()} == findings.keys()
    assert collect_rows(
        findings["summary"].select("failures", "top_error_code", "top_currency")
    ) == [(241, "E1", None)]
    trend_df = findings["course"].select("onset", "ongoing", "trend")
    assert collect_rows(trend_df) == [(NOW - 4 * HOUR, True, "step")]
    assert collect_rows(findings["samples"].select("memo")) == [("a***@b.test",)] * 10
    failure_only_df = findings["fields"].filter("failure_only").select("field")
    assert_rows(failure_only_df, zip(["error_code", "memo"]))


def test_rejects_source_missing_required_fields(spark, tmp_path):
    payments = table(spark, "payments", []).drop("error_code")
    with pytest.raises(MissingFieldsError, match="error_code"):
        investigate_failed_payments(payments, str(tmp_path), NOW)


@pytest.fixture
def audit_sources(tmp_path):
    def make_event(event_id, hours_ago, **overrides):
        defaults = {"user_id": "u", "action": "read", "resource": "cardholder-vault"}
        return {
            "event_id": event_id,
            "ts": NOW - hours_ago * HOUR,
            **defaults,
            **overrides,
        }

    events = [
        *[make_event(1, 4)] * 2,
        make_event(2, 3, user_id="ada@b.test"),  # Synthetic email address
        make_event(3, 3, action=None),
        make_event(4, 1, resource="wiki"),
        make_event(5, 9),
    ]
    logs = [
        {
            "log_id": 1,
            "ts": NOW - 4 * HOUR - 5 * SECOND,
            "user_id": "u",
            "action": "read",
        }
    ]
    export = write_export(tmp_path, audit_events=events, app_logs=logs)
    return get_table_path(export, "audit_events"), get_table_path(export, "app_logs")


def test_audit_records_evidence_and_is_reproducible(spark, audit_sources, tmp_path):
    scope = "resource LIKE 'cardholder%'"
    period = Period.last(4 * HOUR, NOW)
    findings = run_audit(
        spark, *audit_sources, scope, period, str(tmp_path / "a"), expected_events=5
    )
    assert_rows(
        findings["evidence"].select("event_id", "user_id", "corroborated"),
        [(1, "u", True), (2, "a***@b.test", False), (3, "u", False)],
    )
    assert_rows(findings["uncorroborated"].select("event_id"), zip([2, 3]))
    assert collect_rows(findings["gaps"]) == [(NOW - 2 * HOUR, NOW - HOUR)]
    assert collect_rows(findings["completeness"].select("events", "shortfall")) == [
        (3, 2)
    ]
    assert_rows(
        findings["summary"].select(
            "is_total", "action", "events", "period_events", "gap_hours"
        ),
        [(False, "read", 2, 4, 1), (False, None, 1, 4, 1), (True, None, 3, 4, 1)],
    )
    rerun_findings = rerun_audit(spark, str(tmp_path / "a"), str(tmp_path / "b"))
    for name, finding in findings.items():
        assert_rows(rerun_findings[name], collect_rows(finding))


def test_audit_of_empty_period_returns_total_row(spark, audit_sources, tmp_path):
    period = Period.last(DAY, NOW - YEAR)
    summary = run_audit(spark, *audit_sources, "true", period, str(tmp_path / "a"))[
        "summary"
    ]
    assert collect_rows(summary) == [
        (True, None, 0, 0, None, None, 0, 0, 0, 0, 0, 0, 24)
    ]


def test_detects_injected_slowdown_without_logs(spark, tmp_path):
    spans = [
        {
            "span_id": minute,
            "trace_id": minute,
            "ts": NOW - minute * MINUTE,
            "service": service,
            "dependency": "ledger",
            "duration_ms": 2000 if minute <= 120 else 100,
            "user_id": f"u{minute}",
        }
        for minute in range(1, 721)
        for service in ("cards", "loans")
    ]
    export = write_export(tmp_path, apm_spans=spans)
    findings = investigate_slowdown(
        spark, export, str(tmp_path / "out"), NOW, service="cards"
    )
    assert_rows(findings["sources"].filter("available"), [("apm_spans", True)])
    assert_rows(findings["timeline"].drop("bucket"), [(5, None, None, None)] * 24)
    assert_rows(findings["segments"], [("unknown", 360, 120, 100 / 3)])
    assert_rows(
        findings["dependencies"],
        [
            ("ledger", "service", name, 360, 120, 100 / 3, 0, None)
            for name in ("cards", "loans")
        ],
    )
    assert findings["trend"].count() == 360
    trend = (NOW - 2 * HOUR, True, "step")
    severity = (22 / 3, 1.0, None)
    user_impact = (360, 120, 100 / 3)
    assert_rows(
        findings["impact"], [("cards", *severity, "ledger", None, *trend, *user_impact)]
    )


def test_sorted_export_preserves_order_across_files(spark, tiny_export, tmp_path):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        result = compliance.sorted_audit_export(
            spark, tiny_export, str(tmp_path / "trail")
        )
    files = [
        pq.read_table(file) for file in sorted((tmp_path / "trail").glob("*.parquet"))
    ]
    assert len(files) > 1 and "source_ip" in files[0].column_names
    written_ids = [
        event_id for file in files for event_id in file["event_id"].to_pylist()
    ]
    assert written_ids == [row[1] for row in sorted(collect_rows(result))]


def test_each_access_request_exports_complete_unmasked_records(spark, tmp_path):
    user_kinds = [
        ("u", "access"),
        ("u", "access"),
        ("u", "erasure"),
        ("nobody", "access"),
    ]
    requests = [
        {"request_id": i, "user_id": user_id, "kind": kind}
        for i, (user_id, kind) in enumerate(user_kinds)
    ]
    payment = {"payment_id": 7, "user_id": "u", "ts": NOW, "amount": Decimal("1.50")}
    payment["card"] = {"pan": "4242424242424242"}  # Synthetic card number
    records = data_protection.subject_records(
        table(spark, "privacy_requests", requests),
        {"payments": table(spark, "payments", [payment, payment, {"payment_id": 8}])},
    )
    path = str(tmp_path / "answers")
    exported_df = data_protection.write_subject_export(records, path)
    assert_rows(exported_df.select("request_id"), zip([0, 1]))
    (exported_row,) = data_protection.read_subject_export(spark, path, 1).collect()
    record = json.loads(exported_row.record_json)
    assert (record["card"]["pan"], record["amount"], record["memo"]) == (
        "4242" * 4,
        1.5,
        None,
    )
    assert utc(record["ts"]) == NOW and "request_id" not in record


def test_warns_when_audit_period_exceeds_retention(spark):
    tables = {"app_logs": table(spark, "app_logs", [])}
    with pytest.warns(data_protection.RetentionWarning):
        report = data_protection.check_retention(
            tables, MONTH, Period.last(90 * DAY, NOW), NOW
        )
    assert collect_rows(report) == [("app_logs", 0, 0, 0, 0, 0, 0, None, False)]


def test_count_equal_to_threshold_is_not_an_outlier(spark):
    # The first day's counts have mean 2 and standard deviation 1, so 5 is exactly the threshold.
    daily_counts = [[1, 1, 1, *[2] * 9, 5], [*[1] * 11, 2], [9], [3, 3]]
    records = [
        {"sender_id": f"a{account}", "ts": NOW + day * DAY}
        for day, counts in enumerate(daily_counts)
        for account, count in enumerate(counts)
        for _ in range(count)
    ]
    payments = table(
        spark, "payments", [{"payment_id": i, **row} for i, row in enumerate(records)]
    )
    outliers = aml.detect_frequency_outliers(payments).select("day", "sender_id")
    assert collect_rows(outliers) == [((NOW + DAY).date(), "a11")]
