"""Test screening, validation and replay of logged requests. Malicious requests are synthetic."""

from __future__ import annotations

import json

import pytest

from ledgerlight.analyses import request_log
from ledgerlight.errors import RequestRejectedError
from ledgerlight.functions.access_rules import check_pattern
from ledgerlight.functions.periods import HOUR, MICROSECOND, utc
from ledgerlight.plans.request_log import validate_query_fields
from tests import brute_force
from tests.support import assert_rows, collect_rows, read_stored_records, table

NOON = utc("2024-03-10T12:00")


def make_search_calls_df(spark, arguments):
    payloads = [
        item if isinstance(item, str) else json.dumps(item) for item in arguments
    ]
    defaults = {"tool": "search", "ts": NOON, "cluster_name": "c"}
    records = [
        {**defaults, "call_id": i, "arguments": payload}
        for i, payload in enumerate(payloads)
    ]
    return table(spark, "tool_calls", [*records, {"call_id": -1, "tool": "discover"}])


def test_keyword_screening_decodes_escapes_and_checks_only_query(spark):
    expected_keywords = {
        '{"query": {"a": "_BULK", "b": "DeScRiPtIoN"}}': "script",
        '{"query": {"scr\\u0069pt": 1}}': "script",
        '{"query": "ctx\\u002e_source"}': "ctx._source",
        '{"query": {}, "query": ["_delete"]}': "_delete",
        '{"index": "scripts", "query": {"a": "ctx-_source"}}': None,
        '{"index": "scripts"}': None,
        '{"index": "scripts", "query": {}': "script",
        '{"query": {}} _update': "_update",
        '{"query": {}},{"_end": 0}] _update': "_update",
        '["_bulk"]': "_bulk",
        "": None,
    }
    assert_rows(
        request_log.screen_queries(make_search_calls_df(spark, expected_keywords)),
        [
            (i, keyword, keyword is None)
            for i, keyword in enumerate(expected_keywords.values())
        ],
    )


def test_screen_targets_is_consistent_with_check_pattern(spark):
    verdicts = {
        "logs-a,logs-*": "allowed",
        "logs-a,vault": "denied",
        "logs-a,": "denied",
        "LOGS-a": "denied",
        "*": "denied",
        "logs-a\n": "invalid",
        "logs-?": "invalid",
        "": "invalid",
    }
    calls = make_search_calls_df(
        spark, [*({"index": target} for target in verdicts), {"index": 5}, {}, "{"]
    )
    actual = [
        row[1:]
        for row in sorted(collect_rows(request_log.screen_targets(calls, ["logs-*"])))
    ]
    assert actual == [*verdicts.items(), *[(None, "invalid")] * 3]
    for target, verdict in verdicts.items():
        if verdict != "allowed":
            expected_message = "Malformed" if verdict == "invalid" else "allow-list"
            with pytest.raises(RequestRejectedError, match=expected_message):
                check_pattern(target, ["logs-*"])


def test_replay_bounds_are_inclusive_and_null_timestamps_match_only_without_range(
    spark, either_path
):
    timestamps = [
        None,
        NOON - 2 * HOUR - MICROSECOND,
        NOON - 2 * HOUR,
        NOON,
        NOON + MICROSECOND,
    ]
    records = [
        {"payment_id": i, "sender_id": "A", "ts": ts} for i, ts in enumerate(timestamps)
    ]
    payments = table(spark, "payments", [*records * 3, {"payment_id": 9, "ts": NOON}])

    def make_search(account="A", **overrides):
        query = {"query": {"term": {"sender_id.keyword": account}}}
        return {"index": "transactions-*", "query": query, **overrides}

    replayable = [
        make_search(time_range="now-2h"),
        make_search(),
        make_search(time_range="now-001d"),
        make_search("B"),
    ]
    unsupported = [
        make_search(time_range=value)
        for value in (None, "now-2h\n", "now-1000d", "now-1d/d", 2)
    ]
    calls = make_search_calls_df(
        spark,
        [
            *replayable,
            *unsupported,
            make_search(7),
            make_search(index="logs-*"),
            {"query": 1},
        ],
    )
    assert_rows(
        request_log.replay_account_searches(calls, payments),
        [
            (0, "A", NOON - 2 * HOUR, 2),
            (1, "A", None, 5),
            (2, "A", NOON - 24 * HOUR, 3),
            (3, "B", None, 0),
        ],
    )


def expected_validation(calls, catalog):
    field_paths = {
        e["entry_id"]: {f[1] for f in brute_force.extract_typed_fields(e["mapping"])}
        for e in catalog
    }
    for call in calls:
        request = brute_force.json_or_none(call["arguments"])
        index = request.get("index") if isinstance(request, dict) else None
        if call["tool"] != "search" or not isinstance(index, str):
            continue
        target_field_sets = [
            field_paths[entry["entry_id"]]
            for entry in catalog
            if entry["cluster_name"] == call["cluster_name"]
            and any(
                brute_force.matches_glob(entry["index_name"], glob)
                for glob in index.split(",")
            )
        ]
        query_fields = set()
        for path, node in brute_force.iter_json_objects(request.get("query")):
            if path and path[-1] in request_log.FIELD_CLAUSES:
                query_fields.update(node)
            if isinstance(node.get("field"), str):
                query_fields.add(node["field"])
        for field in query_fields:
            n_matches = sum(field in field_set for field_set in target_field_sets)
            yield call["call_id"], field, len(
                target_field_sets
            ), n_matches, n_matches > 0


def test_field_validation_edge_cases(spark, either_path):
    def make_entry(entry_id, name, *fields, cluster="c"):
        properties = {field: {"type": "text"} for field in fields}
        mapping = (
            json.dumps({name: {"mappings": {"properties": properties}}})
            if fields
            else None
        )
        return {
            "entry_id": entry_id,
            "cluster_name": cluster,
            "index_name": name,
            "mapping": mapping,
        }

    catalog = [
        make_entry(1, "ab", "x", ""),
        make_entry(2, ".b", "x"),
        make_entry(3, "b_"),
    ]
    catalog.append(make_entry(4, "ab", cluster="d"))
    query = [
        {"term": {"x": 1, "": 2}},
        {"aggs": {"field": "X "}},
        {"range": "y", "field": 3},
    ]
    targets = ["*", "ab,a*,*b", "*b*", "", "a?", "a_", "b_", "ab*b", "none"]
    calls = make_search_calls_df(
        spark, [{"index": index, "query": query} for index in targets * 9]
    )
    assert_rows(
        request_log.validate_fields(calls, table(spark, "index_catalog", catalog)),
        expected_validation(calls.toArrow().to_pylist(), catalog),
    )


def test_field_validation_matches_reference_for_all_logged_searches(spark, export):
    expected = expected_validation(
        read_stored_records(export, "tool_calls"),
        read_stored_records(export, "index_catalog"),
    )
    assert_rows(validate_query_fields(spark, export), expected)


@pytest.mark.parametrize("depth", [1_100, 100_000])
def test_screening_and_replay_handle_deeply_nested_and_oversized_json(spark, depth):
    nested_json = "[" * depth + '{"scr\\u0069pt": 1}' + "]" * depth
    term_query = '{"query": {"term": {"sender_id.keyword": "A"}}}'
    calls = make_search_calls_df(
        spark,
        [
            f'{{"index": "logs-a", "query": {nested_json}}}',
            f'{{"index": "transactions-*", "size": {"9" * depth}, "query": {term_query}}}',
            f'{{"index": {nested_json}, "query": {{"{"k" * depth}_b\\u0075lk": 1}}}}',
            f'{{"index": "logs-a", "query": {nested_json[:-1]}}}',
        ],
    )
    keywords = request_log.screen_queries(calls).drop("allowed")
    assert_rows(keywords, enumerate(["script", None, "_bulk", None]))
    targets = request_log.screen_targets(calls, []).drop("verdict")
    assert_rows(targets, enumerate(["logs-a", "transactions-*", None, None]))
    payments = table(spark, "payments", [{"payment_id": 1, "sender_id": "A"}])
    assert_rows(
        request_log.replay_account_searches(calls, payments), [(1, "A", None, 1)]
    )
