"""Test streaming incident detection against brute-force segmentation and across restarts."""

from __future__ import annotations

import random
from itertools import compress, groupby, product

import pytest
from pyspark.sql.functions import col, size

from ledgerlight.functions.periods import MINUTE, utc
from ledgerlight.streaming.files import read_table_stream
from ledgerlight.streaming.incidents import IncidentRule, incident_monitor
from tests.support import collect_rows, write_export

NOON = utc("2024-05-02T12:00")

# Under this rule, each failed or successful call changes the score by half the threshold.
TWO_INTERVAL_RULE = IncidentRule(
    normal_share=0.01, raised_share=0.99, odds=100, min_intervals=2
)


def calls(pattern, start_minute=0, name="ledger"):
    """Build calls from one character per minute: ``x`` fails, ``.`` succeeds, a space is no call."""
    return [
        (name, minute, char == "x")
        for minute, char in enumerate(pattern, start_minute)
        if char != " "
    ]


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that adds a file of calls, runs the job and returns rows with times in minutes."""

    def run(events, rule=TWO_INTERVAL_RULE, **options):
        spans = [
            {"dependency": name, "ts": NOON + minute * MINUTE, "is_error": failed}
            for name, minute, failed in events
        ]
        stream = read_table_stream(
            spark, write_export(tmp_path, apm_spans=spans), "apm_spans"
        )
        table = incident_monitor(
            stream,
            f"{tmp_path}/job",
            "dependency",
            col("is_error"),
            rule,
            MINUTE,
            **options,
        )
        table.start().awaitTermination()
        return [
            (name, *(ts and (ts - NOON) // MINUTE for ts in timestamps), total, errors)
            for name, *timestamps, total, errors in sorted(collect_rows(table.read()))
        ]

    return run


def test_emits_one_row_per_outage_and_ignores_short_bursts(deliver):
    burst = calls("..x...", name="rates") * 500
    invalid_calls = [(None, minute, True) for minute in range(5)] + [
        ("vault", minute, None) for minute in range(5)
    ]
    assert deliver(calls("..xxx...x.x..xx.xx  x...x xx.") + burst + invalid_calls) == [
        ("ledger", 2, 3, 5, 6, 3, 3),
        ("ledger", 13, 14, 21, 22, 6, 5),
        ("ledger", 24, 26, None, None, 3, 3),
    ]


def test_incidents_form_an_optimal_segmentation(deliver):
    rng = random.Random(0)
    rule = IncidentRule(0.2, 0.6, odds=10, min_intervals=2)
    series = {
        f"dependency {i}": [
            [rng.random() < error_rate for _ in range(rng.randint(1, 4))]
            for error_rate in rng.choices([0.1, 0.8], k=9)
        ]
        + [[False] * 4] * 2
        for i in range(60)
    }
    events = [
        (name, minute, failed)
        for name, intervals in series.items()
        for minute, outcomes in enumerate(intervals)
        for failed in outcomes
    ]
    incidents = deliver(events, rule)

    def score_segmentation(evidence, labels):
        n_incidents = sum(label for label, _ in groupby(labels))
        return sum(compress(evidence, labels)) - n_incidents * rule.limit

    assert len(incidents) > 20
    for name, intervals in series.items():
        evidence = [
            rule.evidence(len(outcomes), sum(outcomes)) for outcomes in intervals
        ]
        segments = [range(row[1], row[3]) for row in incidents if row[0] == name]
        actual_labels = [
            any(minute in segment for segment in segments)
            for minute in range(len(intervals))
        ]
        best_score = max(
            score_segmentation(evidence, labels)
            for labels in product([0, 1], repeat=len(intervals))
        )
        assert score_segmentation(evidence, actual_labels) == best_score


def test_late_rows_update_and_retract_an_incident(deliver):
    assert deliver(calls("xx", 5)) == [("ledger", 5, 6, None, None, 2, 2)]
    assert deliver(calls("x  ..", 4)) == [("ledger", 4, 5, 7, 8, 3, 3)]
    assert deliver(calls(".", 5) * 2) == []


def test_state_is_bounded_and_very_late_rows_are_counted(spark, tmp_path, deliver):
    first_incident = ("ledger", 0, 1, 2, 3, 2, 2)
    future_calls = calls(".", 10**6)
    incidents = deliver(calls("xx...xxxxx") + future_calls, open_intervals=3)
    assert incidents == [first_incident, ("ledger", 5, 6, None, None, 5, 5)]
    incidents = deliver(calls("x..", 10) + calls("x", 3), open_intervals=3)
    assert incidents == [first_incident, ("ledger", 5, 6, 11, 12, 7, 7)]
    state = spark.read.format("statestore").load(f"{tmp_path}/job/checkpoint")
    assert collect_rows(state.select(size("value.groupState.number"))) == [(3,)]


@pytest.mark.parametrize(
    "settings",
    [{"normal_share": 0}, {"raised_share": 0.01}, {"odds": 1}, {"min_intervals": 0}],
)
def test_rejects_invalid_rule_settings(settings):
    with pytest.raises(ValueError):
        IncidentRule(**settings)
