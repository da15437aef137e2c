"""Test incident root cause analysis against a breadth-first search and on synthetic outages."""

from __future__ import annotations

import random
from itertools import count

from ledgerlight.analyses.outages import outages
from ledgerlight.functions.periods import MINUTE, utc
from ledgerlight.jobs.outages import trace_outages
from ledgerlight.operators.propagation import with_origins
from ledgerlight.plans.telemetry import incident_origins
from ledgerlight.runtime import create_local_df
from tests.support import assert_rows, collect_rows, table

NOON = utc("2024-05-02T12:00")
ORIGIN_COLUMNS = ("component", "onset", "origin", "origin_onset", "hops")


def at(minute):
    return None if minute is None else NOON + minute * MINUTE


def reference_origins(incidents, edges, tolerance):
    def iter_direct_causes(onset, name):
        for callee in (target for source, target in edges if source == name != target):
            candidates = [
                row
                for row in incidents
                if row[0] == callee and row[1] <= onset + tolerance
            ]
            if candidates and (
                (latest := max(candidates))[2] is None or latest[2] > onset
            ):
                yield latest[1], callee

    def find_reachable(node):
        hops, queue = {node: 0}, [node]
        for effect in queue:
            for cause in set(iter_direct_causes(*effect)) - hops.keys():
                hops[cause] = hops[effect] + 1
                queue.append(cause)
        return hops

    reachable = {
        (onset, name): find_reachable((onset, name)) for name, onset, _ in incidents
    }
    return [
        (name, onset, origin[1], origin[0], hops)
        for (onset, name), distances in reachable.items()
        for origin, hops in distances.items()
        if all(
            origin in reachable[other] and origin <= other
            for other in reachable[origin]
        )
    ]


def test_origins_match_reference_implementation(spark):
    rng = random.Random(1)
    names = [f"service {i}" for i in range(12)]
    edges = {(rng.choice(names), rng.choice(names)) for _ in range(16)}
    edges |= {(name, names[0]) for name in names[::3]} | {
        ("ping", "pong"),
        ("pong", "ping"),
    }
    incidents = [("pong", at(0), None), ("ping", at(2), at(9)), ("alone", at(1), at(3))]
    for name in names:
        minutes = [*sorted(rng.sample(range(40), 7)), rng.choice([45, None])]
        incidents += [
            (name, at(onset), at(end))
            for onset, end in zip(minutes[::2], minutes[1::2])
        ]

    expected = reference_origins(incidents, edges, 2 * MINUTE)
    assert ("ping", at(2), "pong", at(0), 1) in expected
    assert max(row[-1] for row in expected) > 1
    result = with_origins(
        create_local_df(
            spark, incidents, "component string, onset timestamp, ended timestamp"
        ),
        create_local_df(
            spark, [*edges, (None, names[0])], "source string, target string"
        ),
        "component",
        2 * MINUTE,
    )
    assert_rows(result.select(*ORIGIN_COLUMNS), expected)


def test_recent_origin_ranks_above_long_running_origin(spark):
    incidents = [
        ("rates", at(0), None),
        ("ledger", at(600), None),
        ("payments", at(601), None),
    ]
    calls = [("payments", "rates"), ("payments", "ledger")]
    result = with_origins(
        create_local_df(
            spark, incidents, "component string, onset timestamp, ended timestamp"
        ),
        create_local_df(spark, calls, "source string, target string"),
        "component",
        2 * MINUTE,
    )
    payments_origins = result.filter("component = 'payments'").select(
        "origin", "is_likeliest"
    )
    assert_rows(payments_origins, [("ledger", True), ("rates", False)])
    assert_rows(
        outages(result).select("origin", "affected"), [("ledger", 1), ("rates", 0)]
    )


def test_blocked_callers_are_traced_to_slow_dependency(spark, tmp_path):
    rng = random.Random(0)
    span_ids = count(1)
    spans = []

    def add_span(minute, service, duration_ms, parent_id=None, dependency=None):
        span_id = next(span_ids)
        id_fields = {
            "span_id": span_id,
            "trace_id": parent_id or span_id,
            "parent_span_id": parent_id,
        }
        service_fields = {"service": service, "dependency": dependency}
        spans.append(
            {
                **id_fields,
                **service_fields,
                "ts": at(minute),
                "duration_ms": duration_ms,
            }
        )
        return span_id

    for minute in range(240):
        ledger_ms = rng.randint(90, 110) * (10 if 40 <= minute < 60 else 1)
        self_time_ms = rng.randint(40, 50) * (20 if minute >= 200 else 1)
        add_span(
            minute,
            "payments",
            ledger_ms,
            add_span(minute, "gateway", ledger_ms + self_time_ms),
            "ledger",
        )
        add_span(
            minute, "reports", rng.randint(90, 110) * (10 if 42 <= minute < 58 else 1)
        )

    results = trace_outages(
        table(spark, "apm_spans", spans), str(tmp_path), MINUTE, 5 * MINUTE
    )
    assert_rows(
        results["outages"],
        [
            ("ledger", at(40), 3, 2, 2, False, at(60)),
            ("reports", at(42), 1, 0, 0, False, at(58)),
            ("gateway", at(200), 1, 0, 0, True, None),
        ],
    )


def test_report_traces_every_slowdown(spark, export, typical_export, tmp_path):
    result = incident_origins(spark, export, str(tmp_path))
    slowdowns, calls = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("slowdowns", "calls")
    )
    incidents = collect_rows(slowdowns.select("component", "onset", "ended"))
    assert incidents or export != typical_export
    expected = reference_origins(
        incidents, collect_rows(calls.select("source", "target")), 30 * MINUTE
    )
    assert_rows(result.select(*ORIGIN_COLUMNS), expected)
    likeliest = result.filter("is_likeliest").select("component", "onset", "ended")
    assert_rows(likeliest, incidents)
