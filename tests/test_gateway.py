"""Tests for the data access gateway and its audit log. All personal data is synthetic."""

from __future__ import annotations

import json
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ledgerlight.errors import (
    MissingFieldsError,
    RequestRejectedError,
    SourceUnavailableError,
)
from ledgerlight.functions.periods import DAY, HOUR, utc
from ledgerlight.jobs.gateway import Gateway
from ledgerlight.jobs.requests import (
    Aggregation,
    exists,
    phrase,
    term,
    wildcard,
    within,
)
from ledgerlight.plans.gateway import write_audit_log
from ledgerlight.sources.audit_log import read_audit_log
from ledgerlight.sources.daily_slices import write_daily_partitions
from ledgerlight.sources.index_store import write_indices
from ledgerlight.sources.layouts import DailyPartitionedLayout, IndexPartitionedLayout
from ledgerlight.sources.tables import read_table
from tests import brute_force
from tests.support import assert_rows, collect_rows, read_stored_records, write_export

NOW = utc("2024-05-02T12:00")


@pytest.fixture
def gateway(spark, tmp_path):
    def make_payment(payment_id, age, memo):
        return {
            "payment_id": payment_id,
            "ts": NOW - age,
            "ingested_at": NOW - age,
            "memo": memo,
        }

    export = write_export(
        tmp_path,
        payments=[
            *[make_payment(1, HOUR, "ada@b.test")] * 2,
            make_payment(2, 2 * HOUR, "abe@b.test"),
            make_payment(3, DAY, "900-11-2222"),
            make_payment(4, -HOUR, None),
        ],
        app_logs=[
            {"log_id": 1, "index_name": "logs-app", "ts": NOW},
            {"log_id": 2, "index_name": ".logs-internal", "ts": NOW},
        ],
    )
    return Gateway(
        spark, export, str(tmp_path / "audit"), allow=["logs-*", "transactions-*"]
    )


def entries(gateway, *fields):
    log = read_audit_log(gateway.spark, gateway.audit_path)
    return collect_rows(log.orderBy("timestamp").select(*fields))


def test_search_matches_raw_values_and_returns_masked_ones(gateway):
    memo_filter = term("memo", "ada@b.test", "900-11-2222")
    hits = gateway.search(
        "transactions-*", memo_filter, time_range=DAY, now=NOW, fields=["memo"]
    )
    assert_rows(
        hits, [(1, "a***@b.test", 2, 1, ["email"]), (2, "***-**-****", 2, 1, ["ssn"])]
    )
    (entry,) = read_audit_log(gateway.spark, gateway.audit_path).collect()
    assert (entry.status, entry.redaction_count) == ("success", 2)
    assert entry.redacted_types == ["email", "ssn"] and entry.output_size_bytes > 0
    assert (
        "a***@b.test" in entry.input_parameters and "ada@" not in entry.input_parameters
    )


def test_index_patterns_select_by_date_and_prefix(gateway):
    def search_index(index, **options):
        hits = replace(gateway, **options).search(index, fields=["payment_id"])
        return [row[1:3] for row in sorted(collect_rows(hits))]

    assert search_index("transactions-2024.05.01") == [(3, 1)]
    assert (
        len(search_index("transactions-2024.0*"))
        == len(search_index("transactions-2024.05.*"))
        == 4
    )
    assert search_index("transactions-2024.13.*,transactions-2023*") == []
    assert search_index("logs-*,transactions-*.02", cap=3) == [
        (4, 4),
        (None, 4),
        (1, 4),
    ]
    with pytest.raises(SourceUnavailableError):
        search_index("ledgers-*", allow=())


def test_buckets_with_identical_masked_keys_are_not_merged(gateway):
    buckets = gateway.aggregate(
        "transactions-*", "memo", time_range=3 * HOUR, now=NOW + HOUR
    )
    assert_rows(
        buckets.select("memo", "doc_count", "total"), [("a***@b.test", 1, 3)] * 2
    )
    assert entries(gateway, "redaction_count", "redacted_types") == [(2, ["email"])]


def test_analyze_runs_named_aggregations(gateway):
    daily = gateway.analyze(
        "transactions-*",
        "time_histogram",
        term("payment_id", 3),
        width=DAY,
        field="memo",
    )
    assert collect_rows(daily) == [
        (1, utc("2024-05-01"), "***-**-****", 1, 1, 1, ["ssn"])
    ]
    assert "time_histogram" in entries(gateway, "input_parameters")[0][0]
    metrics = {"last": ("max", "memo.keyword"), "mean": ("avg", "payment_id")}
    summary = gateway.analyze("transactions-*", "summary", metrics=metrics)
    assert collect_rows(summary) == [(1, 4, "a***@b.test", 2.5, 4, 1, ["email"])]


def test_supports_compound_filters_and_keyword_subfields(gateway):
    def search_ids(where):
        hits = gateway.search(
            "transactions-*", where, order=["-memo.keyword"], fields=["payment_id"]
        )
        return [row[1] for row in sorted(collect_rows(hits))]

    assert search_ids(
        wildcard("memo.keyword", "a*") | ~exists("memo") | term("memo", 5)
    ) == [1, 2, 4]
    assert search_ids(~phrase("memo", "ADA b") & within("ts", gt=NOW - DAY)) == [2, 4]
    assert collect_rows(
        gateway.aggregate("transactions-*", "memo.keyword", size=1).select("memo")
    ) == [("***-**-****",)]


def test_partitioned_layouts_prune_unneeded_partitions(gateway, tmp_path):
    spark, export = gateway.spark, gateway.data_dir
    write_daily_partitions(
        read_table(spark, export, "payments"), str(tmp_path / "days")
    )
    write_indices(read_table(spark, export, "app_logs"), str(tmp_path / "indices"))
    pruned_files = [
        *tmp_path.glob("days/*05-01/*.parquet"),
        *tmp_path.glob("indices/*internal/*.parquet"),
    ]
    for file in pruned_files:
        file.write_text("deliberately corrupted for this test")

    layout = DailyPartitionedLayout("transactions-", "payment_id")
    response = replace(gateway, data_dir=str(tmp_path / "days"), layout=layout).search(
        "transactions-*",
        size=1,
        time_range=3 * HOUR,
        now=NOW,
        aggregations={"ids": Aggregation("top_terms", "payment_id")},
    )
    assert_rows(
        response.select("part", "position", "memo", "value", "total"),
        [
            ("hit", 1, "a***@b.test", None, 2),
            ("ids", 1, None, "1", 2),
            ("ids", 2, None, "2", 2),
        ],
    )
    logs_gateway = replace(
        gateway,
        data_dir=str(tmp_path / "indices"),
        layout=IndexPartitionedLayout("log_id"),
    )
    assert collect_rows(logs_gateway.search("logs-*").select("source_index")) == [
        ("logs-app",)
    ]
    assert len(pruned_files) == len(entries(gateway, "status")) == 2


def test_rejected_and_failed_calls_are_audited(gateway):
    calls = [
        (RequestRejectedError, lambda: gateway.search("../etc")),
        (RequestRejectedError, lambda: gateway.search("logs-*,customers-*")),
        (
            RequestRejectedError,
            lambda: gateway.search("logs-*", term("message", "_DELETE all")),
        ),
        (RequestRejectedError, lambda: gateway.aggregate("logs-*", "description")),
        (RequestRejectedError, lambda: gateway.discover("logs *")),
        (RequestRejectedError, lambda: gateway.cluster_health("nodes")),
        (SourceUnavailableError, gateway.alert_status),
        (
            MissingFieldsError,
            lambda: gateway.search("logs-*", term("mesage", "ada@b.test")),
        ),
    ]
    for error, call in calls:
        with pytest.raises(error):
            call()
    audit_entries = entries(gateway, "status", "error_message")
    assert len(audit_entries) == len(calls)
    assert all(
        status == "error" and reason and "ada@" not in reason
        for status, reason in audit_entries
    )


def test_rejects_code_injection_unauthorized_reads_and_over_limit_requests(gateway):
    search, analyze = (
        partial(call, "transactions-*") for call in (gateway.search, gateway.analyze)
    )
    subquery = expr(
        f"(SELECT max(log_id) FROM parquet.`{gateway.data_dir}/app_logs.parquet`)"
    )
    calls = [
        lambda: analyze("summary", metrics={"name": F.max(subquery)}),
        lambda: analyze(
            "summary", metrics={"pan": ("max", "try_cast(card.pan AS bigint)")}
        ),
        lambda: analyze("summary", metrics={"pan": ("sum", "card.pan")}),
        lambda: analyze("summary", counts={"n": subquery > 0}),
        lambda: search(expr("reflect('java.lang.System', 'getenv') != ''")),
        lambda: search(term("payment_id", subquery)),
        lambda: search(fields=[expr("base64(memo)")]),
        lambda: analyze(lambda df: df),
        lambda: analyze(partial(max)),
        lambda: analyze("top_terms", field="memo", size=1001),
    ]
    for call in calls:
        with pytest.raises(RequestRejectedError):
            call()
    assert entries(gateway, "status") == [("error",)] * len(calls)


def test_corrupt_alert_rules_raise_source_unavailable(gateway):
    Path(gateway.data_dir, "alert_rules.parquet").write_text(
        "deliberately corrupted for this test"
    )
    with pytest.raises(SourceUnavailableError, match="alert_rules"):
        gateway.alert_status()
    assert entries(gateway, "tool_called", "status") == [("alert_status", "error")]


def test_masking_and_auditing_can_be_disabled(gateway):
    raw_gateway = replace(gateway, redact=False, audit=False)
    assert raw_gateway.search("transactions-2024.05.01").first().memo == "900-11-2222"
    assert not Path(gateway.audit_path).exists()


def test_audit_log_appends_entries_and_masks_inputs_before_truncation(spark, tmp_path):
    base_call = {
        "ts": NOW,
        "tool": "search",
        "execution_time_ms": 3,
        "error_message": "",
    }
    input_with_pan_at_limit = "🙂" * 490 + " 4242424242424242"
    calls = [
        {
            **base_call,
            "call_id": 1,
            "arguments": input_with_pan_at_limit,
            "response": '["a@b.test"]',
        },
        {**base_call, "call_id": 2, "arguments": "x" * 500},
    ]
    export = write_export(tmp_path, tool_calls=calls)
    log_dir = tmp_path / "log"
    write_audit_log(spark, export, str(log_dir))
    lines = [
        line
        for file in log_dir.rglob("*.json")
        for line in file.read_bytes().splitlines()
    ]
    success, failure = sorted(
        map(json.loads, lines), key=lambda entry: entry["call_id"]
    )
    assert success["input_parameters"] == "🙂" * 490 + " *********...[truncated]"
    assert success["redacted_types"] == ["email"] and "error_message" not in success
    assert success["output_size_bytes"] == len('["a***@b.test"]')
    assert (failure["input_parameters"], failure["error_message"]) == (
        "x" * 500,
        "Unknown error",
    )
    assert write_audit_log(spark, export, str(log_dir)).count() == 4


def test_audit_entries_match_reference_for_all_tool_calls(spark, export):
    expected = []
    for call in read_stored_records(export, "tool_calls"):
        redacted_types = []
        response = call["response"]
        masked_args = brute_force.mask(call["arguments"])
        brute_force.mask_all(
            brute_force.json_or_none(response) or response, redacted_types
        )
        reason = brute_force.mask(call["error_message"]) or "Unknown error"
        expected.append(
            (
                call["call_id"],
                call["ts"].isoformat(timespec="milliseconds").replace("+00:00", "Z"),
                call["tool"],
                masked_args[:500] + "...[truncated]" * (len(masked_args) > 500),
                *brute_force.totals(redacted_types),
                call["execution_time_ms"],
                *(("error", reason) if response is None else ("success", None)),
            )
        )
    log = write_audit_log(spark, export)
    assert_rows(
        log.filter("output_size_bytes >= 0").drop("output_size_bytes"), expected
    )
