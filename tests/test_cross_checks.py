"""Tests for cross-source record matching and corroboration against brute-force references."""

from __future__ import annotations

import random

import pytest

from ledgerlight.analyses.audit_trail import pair_with_logs
from ledgerlight.functions.periods import (
    DAY,
    EPOCH,
    HOUR,
    MICROSECOND,
    SECOND,
    Period,
    utc,
)
from ledgerlight.jobs.compliance_audit import run_audit
from ledgerlight.jobs.cross_check import cross_check
from ledgerlight.operators.covering import find_min_covering_id
from ledgerlight.operators.pairing import pair_in_time
from ledgerlight.operators.skew import DEFAULT_ROWS_PER_TASK, ROWS_PER_TASK_SETTING
from ledgerlight.runtime import create_local_df
from ledgerlight.sources.tables import get_table_path
from tests.support import assert_rows, setting, table, write_export

NOON = utc("2024-05-02T12:00")
READ_EVENT = {"user_id": "u", "action": "read"}


def maximum_matching_size(candidates):
    """Return the size of a maximum bipartite matching, using augmenting paths."""
    matched_to = {}

    def augment(record, visited):
        for candidate in candidates[record]:
            if candidate not in visited:
                visited.add(candidate)
                if candidate not in matched_to or augment(
                    matched_to[candidate], visited
                ):
                    matched_to[candidate] = record
                    return True
        return False

    return sum(augment(record, set()) for record in candidates)


def test_five_events_and_one_log_entry_leave_four_unmatched(spark):
    events = [
        {"event_id": i, "ts": NOON + (2 - i) * SECOND, **READ_EVENT} for i in range(5)
    ]
    events += [
        {"event_id": 8, "ts": NOON, "user_id": "u"},
        {"event_id": 9, **READ_EVENT},
    ]
    logs = [{"log_id": 1, "ts": NOON, **READ_EVENT}] * 2
    logs += [{"log_id": 2, "ts": NOON + 7 * SECOND + MICROSECOND, **READ_EVENT}]
    pairs = pair_with_logs(
        table(spark, "audit_events", events), table(spark, "app_logs", logs)
    )
    assert_rows(
        pairs.select("state", "event_id", "log_id"),
        [
            ("paired", 4, 1),
            ("log_only", None, 2),
            *(("audit_only", i, None) for i in range(4)),
        ],
    )


@pytest.mark.parametrize(
    ("rows_per_task", "seconds"), [(DEFAULT_ROWS_PER_TASK, 3), (40, 3), (40, 0)]
)
def test_pairs_match_brute_force_and_form_maximum_matching(
    spark, rows_per_task, seconds
):
    rng = random.Random(seconds)

    def generate_records():
        keys = rng.choices(["hot", "burst", "a", "b", ""], [20, 8, 1, 1, 1], k=300)
        offsets = (
            rng.randrange(-99, 99) // (33 if key == "burst" else 1) for key in keys
        )
        return sorted(
            (EPOCH + offset * SECOND, i, key)
            for i, (key, offset) in enumerate(zip(keys, offsets))
        )

    left = generate_records()
    right = generate_records()
    candidates = {
        record: [
            x
            for x in right
            if x[2] == record[2] and abs(x[0] - record[0]) <= seconds * SECOND
        ]
        for record in left
    }
    unmatched, expected = set(right), []
    for ts, record_id, key in left:
        match = next(
            (x for x in candidates[ts, record_id, key] if x in unmatched), (None, None)
        )
        unmatched.discard(match)
        expected.append((key, record_id, ts, match[1], match[0]))
    assert len(right) - len(unmatched) == maximum_matching_size(candidates)

    schema = "ts timestamp, id long, key string"
    input_dfs = (
        create_local_df(spark, records * 2, schema) for records in (left, right)
    )
    with setting(spark, ROWS_PER_TASK_SETTING, rows_per_task):
        assert_rows(
            pair_in_time(*input_dfs, ["key"], seconds * SECOND),
            expected
            + [(key, None, None, record_id, ts) for ts, record_id, key in unmatched],
        )


@pytest.mark.parametrize("longest", [5, 300])
def test_min_covering_id_matches_brute_force(spark, longest):
    rng = random.Random(longest)
    starts = [rng.randrange(-400, 300) for _ in range(90)]
    lengths = [
        rng.choice([5, min(longest, 11), rng.randint(5, longest)]) for _ in starts
    ]
    ranges = [
        (i % 3, i, start, start + n)
        for i, (start, n) in enumerate(zip(starts, lengths))
    ]
    points = [(key, ts) for key in range(4) for ts in range(-410, 610)]
    result = find_min_covering_id(
        create_local_df(spark, points * 2, "key int, at long"),
        create_local_df(spark, ranges, "key int, id long, start long, end long"),
        ["key"],
        5,
        longest,
    )

    def find_expected_id(key, ts):
        covering_ids = (
            i
            for range_key, i, start, end in ranges
            if range_key == key and start <= ts < end
        )
        return min(covering_ids, default=None)

    assert_rows(result, [(*point, find_expected_id(*point)) for point in points])


@pytest.fixture
def sources(tmp_path):
    """Write events for hours 0-5, logs for hours 1-4 and spans for hours 3-5; return the paths."""
    events = [
        {"event_id": hour, "ts": NOON + hour * HOUR, **READ_EVENT} for hour in range(6)
    ]
    events[2]["user_id"] = "ada@b.test"  # Synthetic email address
    logs = [
        {"log_id": log_id, "ts": NOON + HOUR + 5 * SECOND, **READ_EVENT}
        for log_id in (7, 6)
    ]
    spans = [
        {
            "span_id": 9,
            "ts": NOON + 2.5 * HOUR,
            "user_id": "u",
            "duration_ms": 1_795_000,
        }
    ]
    export = write_export(
        tmp_path,
        audit_events=events * 2,
        app_logs=[*logs, {"log_id": 1, "ts": NOON + 4 * HOUR, "user_id": "u"}],
        apm_spans=[*spans, {"span_id": 1, "ts": NOON + 5 * HOUR}],
    )
    return [
        get_table_path(export, name)
        for name in ("audit_events", "app_logs", "apm_spans")
    ]


def test_cross_check_distinguishes_missing_evidence_from_coverage_gaps(
    spark, sources, tmp_path
):
    events_path, *evidence_paths = sources
    period = Period(NOON, NOON + DAY)
    output_dir = tmp_path / "out"
    findings = cross_check(
        spark, events_path, "true", period, str(output_dir), *evidence_paths
    )
    assert_rows(
        findings["verdicts"].drop("user_id", "action", "ts"),
        [
            (0, None, None, "not_covered", "not_covered", "unverifiable"),
            (1, 6, None, "confirmed", "not_covered", "corroborated"),
            (2, None, None, "missing", "not_covered", "uncorroborated"),
            (3, None, 9, "missing", "confirmed", "corroborated"),
            (4, None, None, "missing", "missing", "uncorroborated"),
            (5, None, None, "not_covered", "missing", "uncorroborated"),
        ],
    )
    assert_rows(
        findings["unwitnessed"].select("user_id"), zip(["a***@b.test", "u", "u", "u"])
    )
    assert {folder.name for folder in output_dir.iterdir()} == {
        "unwitnessed",
        "sources",
    }


def test_audit_uses_traces_when_logs_are_unavailable(spark, sources, tmp_path):
    events_path, logs_path, spans_path = sources
    period = Period(NOON, NOON + DAY)
    output_dir = str(tmp_path / "out")
    findings = run_audit(
        spark,
        events_path,
        f"{logs_path}-lost",
        "true",
        period,
        output_dir,
        spans_path=spans_path,
    )
    assert_rows(findings["unwitnessed"].select("event_id"), zip([0, 1, 2, 4, 5]))
    assert_rows(
        findings["sources"],
        [
            ("log", False, None, None),
            ("trace", True, NOON + 2.5 * HOUR, NOON + 5 * HOUR),
        ],
    )
