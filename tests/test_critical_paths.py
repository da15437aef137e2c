"""Tests for trace critical path analysis against a recursive reference implementation."""

from __future__ import annotations

import random

import pytest

from ledgerlight.functions.periods import MILLISECOND, utc
from ledgerlight.jobs.critical_paths import analyze_critical_paths
from ledgerlight.operators.critical_path import find_critical_nodes
from ledgerlight.runtime import create_local_df
from tests.support import assert_rows, collect_rows, setting, table

NOON = utc("2024-05-02T12:00")
NODE_SCHEMA = "tree long, node long, parent long, start long, end long"


def reference_critical_paths(nodes):
    def walk(tree, node, root, start, end):
        child_intervals = [
            (-min(child_end, end), max(child_start, start), child)
            for child_tree, child, parent, child_start, child_end in nodes
            if (child_tree, parent) == (tree, node)
            and max(child_start, start) < min(child_end, end)
        ]
        self_time, deadline = end - start, end
        for negated_end, child_start, child in sorted(child_intervals):
            if -negated_end <= deadline:
                yield from walk(tree, child, root, child_start, -negated_end)
                self_time = self_time + negated_end + child_start
                deadline = child_start
        yield tree, node, root, self_time

    node_keys = {row[:2] for row in nodes}
    for tree, node, parent, start, end in nodes:
        if (tree, parent) not in node_keys:
            yield from walk(tree, node, node, start, end)


def test_critical_path_excludes_faster_concurrent_call(spark, tmp_path):
    calls = [(None, None, 0, 1000), (0, "auth", 0, 50)]
    calls += [(0, "ledger", 60, 900), (0, "fraud", 70, 800)]
    spans = [
        {
            "span_id": span_id,
            "trace_id": 1,
            "parent_span_id": parent,
            "dependency": dependency,
        }
        | {"ts": NOON + start * MILLISECOND, "duration_ms": duration}
        for span_id, (parent, dependency, start, duration) in enumerate(calls)
    ]
    findings = analyze_critical_paths(
        table(spark, "apm_spans", spans * 2), str(tmp_path)
    )
    assert_rows(
        findings["spans"].select("span_id", "critical_ms"), [(0, 50), (1, 50), (2, 900)]
    )
    assert_rows(
        findings["dependencies"], [(1, "ledger", 1, 900, 90.0), (2, "auth", 1, 50, 5.0)]
    )


@pytest.mark.usefixtures("either_path")
def test_random_deep_and_wide_trees_match_reference(spark):
    rng, nodes = random.Random(2), []
    for node in range(400):
        tree, start = node // 40, rng.randrange(-10, 20)
        parent = rng.choice(
            [40 * tree] * 3 + [node - rng.randrange(-1, 5)] * 5 + [None]
        )
        is_first = node % 40 == 0
        interval = (
            (-9, 30) if is_first else (start, start + rng.choice([0, 2, 3, 5, 30]))
        )
        nodes.append((tree, node, None if is_first else parent, *interval))
    nodes += [
        (-1, 1000 + depth, 999 + depth, depth, 90 - depth % 7) for depth in range(12)
    ]
    nodes += [(-1, 2000 + i, 1011, 3 * i, 3 * i + 2 + i % 3) for i in range(20)]
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 25):
        assert_rows(
            find_critical_nodes(create_local_df(spark, nodes * 2, NODE_SCHEMA)),
            reference_critical_paths(nodes),
        )


def test_thousands_of_nested_and_sequential_calls_are_all_critical(spark):
    deep = [(1, node, node - 1, node, 10_000 - node) for node in range(4097)]
    wide = [
        (2, -1, None, 0, 9000),
        *((2, -2 - n, -1, 2 * n, 2 * n + 1) for n in range(4097)),
    ]
    critical_df = find_critical_nodes(create_local_df(spark, deep + wide, NODE_SCHEMA))
    totals = critical_df.groupBy("root").agg({"own_time": "sum"})
    assert critical_df.count() == len(deep + wide) and sorted(collect_rows(totals)) == [
        (-1, 9000),
        (0, 10_000),
    ]
