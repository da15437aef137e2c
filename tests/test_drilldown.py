"""Tests for the gateway's nested aggregations and ranked search. All personal data is synthetic."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial

import pytest

from ledgerlight.analyses.terms import DECLINED_STATUSES, FAILURE_STATUSES
from ledgerlight.errors import RequestRejectedError
from ledgerlight.functions.periods import DAY, HOUR, MINUTE, SECOND, utc
from ledgerlight.jobs.gateway import Gateway
from ledgerlight.jobs.requests import (
    Aggregation,
    Samples,
    exists,
    phrase,
    term,
    within,
    words,
)
from ledgerlight.plans.defaults import AS_OF
from ledgerlight.sources.audit_log import read_audit_log
from tests import brute_force
from tests.support import assert_rows, collect_rows, run_sql, write_export

NOW = utc("2024-05-02T12:00")


@pytest.fixture
def gateway(spark, tmp_path):
    fields = ("status", "memo", "tags", "processing_time_ms", "error_message")
    payments = [
        (0, "failed", "ada@b.test", ["x", "x", None], 10, "limit, limit: ada@b.test"),
        (0, "failed", "abe@b.test", ["x", "y"], 30, "over the daily limit again"),
        (2, "completed", "ada@b.test", ["x"], None, "no funds"),
        (2, "pending", None, [], 70, None),
    ]
    records = [
        {"payment_id": payment_id, "ts": NOW - age_hours * HOUR, "ingested_at": NOW}
        | dict(zip(fields, values))
        for payment_id, (age_hours, *values) in enumerate(payments)
    ]
    return Gateway(
        spark, write_export(tmp_path, payments=records * 2), str(tmp_path / "audit")
    )


def read_audit_statuses(gateway):
    return [
        row.status
        for row in read_audit_log(gateway.spark, gateway.audit_path).collect()
    ]


def test_nested_aggregations_compute_metrics_and_mask_every_level(gateway):
    by_hour = Aggregation(
        "time_histogram", width=HOUR, empty=True, metrics={"n": ("count", "memo")}
    )
    by_memo = Aggregation(
        "top_terms", "memo", counts={"timed": exists("processing_time_ms")}
    )
    response = gateway.analyze(
        "transactions-*",
        "conditions",
        conditions={"tagged": term("tags", "x"), "none": term("status", "lost")},
        percentiles={"median": ("processing_time_ms", 0.5)},
        samples=Samples(["memo"], size=2, order=["memo.keyword"]),
        inner={"memo": replace(by_memo, inner={"hour": by_hour})},
    )
    tagged = (1, "tagged", 3, 20.0, [{"memo": "a***@b.test"}] * 2)
    first = (*tagged, 1, "a***@b.test", 2, 1)
    second = (*tagged, 2, "a***@b.test", 1, 1)
    assert_rows(
        response.drop("total", "redaction_count", "redacted_types"),
        [
            (*first, 1, NOW - 2 * HOUR, 1, 1),
            (*first, 2, NOW - HOUR, 0, 0),
            (*first, 3, NOW, 1, 1),
            (*second, 1, NOW, 1, 1),
            (2, "none", 0, None, [], *[None] * 8),
        ],
    )
    assert read_audit_statuses(gateway) == ["success"]


def test_sibling_aggregations_on_array_column(gateway):
    sub_aggregations = {
        "all": Aggregation("summary", metrics={"ms": ("sum", "processing_time_ms")}),
        "state": Aggregation("top_terms", "status", size=1),
    }
    response = gateway.aggregate("transactions-*", "tags", inner=sub_aggregations)
    assert_rows(
        response.select("tags", "doc_count", "all_ms", "state_value"),
        [("x", 3, 40, None), ("x", 3, None, "failed")]
        + [("y", 1, 30, None), ("y", 1, None, "failed")],
    )


def test_paginates_by_page_number_or_after_key(gateway):
    def fetch_page(**options):
        keys = ["status", "memo"]
        response = gateway.analyze(
            "transactions-*", "pages", keys=keys, size=2, **options
        )
        return sorted(collect_rows(response.select("position", *keys, "doc_count")))

    assert fetch_page() == [
        (1, "completed", "a***@b.test", 1),
        (2, "failed", "a***@b.test", 1),
    ]
    assert (
        fetch_page(page=2)
        == fetch_page(after=["failed", "abe@b.test"])
        == [(1, "failed", "a***@b.test", 1)]
    )


def test_over_limit_and_invalid_requests_are_rejected_and_audited(gateway):
    analyze = partial(gateway.analyze, "transactions-*", now=NOW)
    by_status = Aggregation("top_terms", "status")
    three_level_agg = replace(
        by_status, inner={"b": replace(by_status, inner={"c": by_status})}
    )
    calls = [
        lambda: analyze("summary", inner={"a": three_level_agg}),
        lambda: analyze("summary", inner={"a": replace(by_status, size=1001)}),
        lambda: analyze("summary", inner={"a": Aggregation("pages", keys=["status"])}),
        lambda: analyze("time_histogram", width=MINUTE, empty=True, time_range=DAY),
        lambda: analyze("time_histogram", width=SECOND, empty=True),
        lambda: analyze("summary", percentiles={"p": ("memo", 0.5)}),
        lambda: analyze("summary", counts={"doc_count": exists("memo")}),
        lambda: analyze("summary", samples=Samples(["base64(memo)"])),
        lambda: gateway.search("transactions-*", text=phrase("memo", "ada")),
    ]
    for call in calls:
        with pytest.raises(RequestRejectedError):
            call()
    assert read_audit_statuses(gateway) == ["error"] * len(calls)


def test_hits_default_to_relevance_order_and_filters_do_not_affect_scores(gateway):
    text = words("error_message", "LIMIT")
    fields = ["payment_id", "error_message"]
    search = partial(gateway.search, "transactions-*", text=text, fields=fields)
    top_hit, second_hit = sorted(search().collect())
    assert top_hit.error_message == "limit, limit: a***@b.test"
    assert (second_hit.payment_id, second_hit.total) == (1, 2)
    (filtered_hit,) = search(term("tags", "y"), time_range=MINUTE, now=NOW).collect()
    assert top_hit["_score"] > second_hit["_score"] == filtered_hit["_score"]
    assert [row.payment_id for row in sorted(search(order=["memo"]).collect())] == [
        1,
        0,
    ]
    assert read_audit_statuses(gateway) == ["success"] * 3


def test_common_banking_queries_match_reference_sql(spark, typical_export, tmp_path):
    gateway = Gateway(spark, typical_export, str(tmp_path / "audit"))
    account, user = "ACCT-0000000010", "USR-000000001"
    error_counts = {"n": term("status", *FAILURE_STATUSES)}
    amount_metrics = {"sum": ("sum", "amount"), "most": ("max", "amount")}

    def build_lookback_sql(days, table_name="payments"):
        time_filter = f"ts BETWEEN '{AS_OF - days * DAY}' AND '{AS_OF}'"
        return f"(SELECT DISTINCT *, time_bucket(INTERVAL 1 HOUR, ts) h FROM {table_name} WHERE {time_filter})"

    def search_ids(index, id_column, where, days, **options):
        page = gateway.search(
            index, where, 100, days * DAY, AS_OF, fields=[id_column], **options
        )
        return page.select(id_column)

    def get_buckets(operator, days, index="transactions-*", **options):
        response = gateway.analyze(
            index, operator, time_range=days * DAY, now=AS_OF, **options
        )
        return response.drop("position", "total", "redaction_count", "redacted_types")

    def get_error_samples():
        samples = Samples(["error_message", "ts", "payment_type"])
        response = get_buckets(
            "top_terms", 999, field="error_code", where=is_declined, samples=samples
        )
        return response.selectExpr("error_code", "explode(samples.error_message)")

    search_payments = partial(search_ids, "transactions-*", "payment_id")
    is_declined = term("status", *DECLINED_STATUSES)
    latest_clause = "ORDER BY ts DESC, 1 LIMIT 100"
    top_terms_clause = "GROUP BY 1 ORDER BY count(*) DESC, 1"
    queries = {
        f"SELECT payment_id FROM {build_lookback_sql(1)} WHERE status = 'failed' AND payment_type = 'SWIFT'": (
            partial(
                search_payments,
                term("status", "failed") & term("payment_type.keyword", "SWIFT"),
                1,
            )
        ),
        f"SELECT payment_id FROM {build_lookback_sql(7)} WHERE amount >= 1e5 ORDER BY amount DESC, 1 LIMIT 100": (
            partial(
                search_payments, within("amount", gte=100_000), 7, order=["-amount"]
            )
        ),
        f"""SELECT payment_id FROM {build_lookback_sql(30)}
            WHERE '{account}' IN (sender_id, receiver_id) {latest_clause}""": (
            partial(
                search_payments,
                term("sender_id", account) | term("receiver_id", account),
                30,
            )
        ),
        f"""SELECT currency, count(*), sum(amount), max(amount) FROM {build_lookback_sql(1)}
            WHERE currency IS NOT NULL {top_terms_clause} LIMIT 20""": (
            partial(
                get_buckets,
                "top_terms",
                1,
                field="currency",
                size=20,
                metrics=amount_metrics,
            )
        ),
        f"""SELECT payment_type, count(*), count(*) FILTER (status IN {DECLINED_STATUSES}) FROM {build_lookback_sql(999)}
            WHERE payment_type IS NOT NULL {top_terms_clause} LIMIT 10""": (
            partial(
                get_buckets,
                "top_terms",
                999,
                field="payment_type",
                counts={"n": is_declined},
            )
        ),
        f"""SELECT error_code, unnest(messages[:3]) FROM (
                SELECT error_code, list(error_message ORDER BY ts DESC, payment_id) AS messages
                FROM {build_lookback_sql(999)} WHERE status IN {DECLINED_STATUSES} AND error_code IS NOT NULL
                {top_terms_clause} LIMIT 10)""": get_error_samples,
        f"SELECT h, count(*), sum(amount), max(amount) FROM {build_lookback_sql(1)} GROUP BY h": (
            partial(
                get_buckets, "time_histogram", 1, width=HOUR, metrics=amount_metrics
            )
        ),
        f"SELECT h, count(*), count(*) FILTER (status IN {FAILURE_STATUSES}) FROM {build_lookback_sql(35)} GROUP BY h": (
            partial(get_buckets, "time_histogram", 35, width=HOUR, counts=error_counts)
        ),
        f"""SELECT event_id FROM {build_lookback_sql(90, "audit_events")} WHERE user_id = '{user}'
            ORDER BY ts, 1 LIMIT 100""": (
            partial(
                search_ids,
                "audit-*",
                "event_id",
                term("user_id", user),
                90,
                order=["ts"],
            )
        ),
        f"""SELECT user_id, count(*) FROM {build_lookback_sql(1, "audit_events")}
            WHERE user_id IS NOT NULL {top_terms_clause} LIMIT 20""": (
            partial(get_buckets, "top_terms", 1, "audit-*", field="user_id", size=20)
        ),
        f"""SELECT h, count(event_id) FROM {build_lookback_sql(30, "audit_events")} RIGHT JOIN (
                SELECT TIMESTAMPTZ '{AS_OF}' - to_hours(range) AS h FROM range(721)
            ) USING (h) GROUP BY h""": (
            partial(
                get_buckets, "time_histogram", 30, "audit-*", width=HOUR, empty=True
            )
        ),
    }
    with ThreadPoolExecutor(6) as pool:
        futures = {sql: pool.submit(run_query) for sql, run_query in queries.items()}
    for sql, future in futures.items():
        expected = [
            tuple(brute_force.mask_all(list(row), []))
            for row in collect_rows(run_sql(typical_export, sql))
        ]
        assert expected
        assert_rows(future.result(), expected)
    assert read_audit_statuses(gateway) == ["success"] * 11
