"""Test the physical plan properties that reports need to scale to large inputs."""

from __future__ import annotations

import io
import math
import re
from contextlib import redirect_stdout

import pytest

from ledgerlight import runtime
from ledgerlight.operators import skew
from ledgerlight.operators.skew import ROWS_PER_TASK_SETTING
from ledgerlight.plans.directory import all_reports
from ledgerlight.sources.families import read_index_families
from tests.support import setting

REPORTS = all_reports()


def explained(df, mode="formatted"):
    """Return the query plan with automatic broadcast joins disabled to simulate large tables."""
    with setting(df.sparkSession, "spark.sql.autoBroadcastJoinThreshold", -1):
        with redirect_stdout(io.StringIO()) as stdout:
            df.explain(mode)
    return stdout.getvalue()


@pytest.fixture(params=["small files", "large files"])
def plan_of(request, spark, tiny_export, monkeypatch):
    """Return a function that explains a report, with or without input sampling for skewed keys."""
    if request.param == "large files":
        for module in (runtime, skew):
            monkeypatch.setattr(module, "stored_bytes", lambda df: math.inf)
    return lambda name: explained(REPORTS[name](spark, tiny_export))


def count(operator, plan):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "pushed", "read"),
    [
        ("failed_transactions", ["EqualTo(status,failed)", "GreaterThanOrEqual(ts"], 7),
        ("failure_overview", ["In(status", "LessThanOrEqual(ts"], 3),
        ("aml_structuring", ["GreaterThanOrEqual(amount", "LessThan(amount"], 5),
        ("audit_gaps", ["GreaterThanOrEqual(ts"], 1),
        ("reconcile_sources", ["GreaterThanOrEqual(ts", "IsNotNull(action)"], 4),
        ("select_present_fields", ["IsNotNull(card.terminal_id)"], 7),
    ],
)
def test_predicate_pushdown_and_column_pruning(plan_of, name, pushed, read):
    plan = plan_of(name)
    scans = re.findall(r"PushedFilters: (.*)\nReadSchema: (.*)", plan)
    assert scans
    for filters, schema in scans:
        assert all(condition in filters for condition in pushed)
        assert schema.count(":") == read


@pytest.mark.parametrize(
    "name", ["mask_cards", "redact_text", "redact_spans", "filter_match"]
)
def test_text_processing_avoids_python_udfs_and_shuffles(plan_of, name):
    plan = plan_of(name)
    assert "Python" not in plan and count("Exchange", plan) == 0


@pytest.mark.parametrize(
    "name", ["redact_json", "redact_two_stage", "flatten_mappings", "screen_query_log"]
)
def test_python_udf_runs_once_per_row_using_arrow(plan_of, name):
    plan = plan_of(name)
    assert count("ArrowEvalPython", plan) == 1 and count("BatchEvalPython", plan) == 0


@pytest.mark.parametrize(
    "name",
    [
        "payment_journey",
        "trace_call_trees",
        "pair_audit_logs",
        "profile_change_history",
    ],
)
def test_non_skewed_groups_are_shuffled_once(plan_of, name):
    assert count("Exchange", plan_of(name)) == 1


@pytest.mark.parametrize(
    "name", ["top_terms_per_bucket", "top_hits", "discover_tables", "onboarding_funnel"]
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "replay_searches",
        "validate_query_fields",
        "verify_erasure",
        "throughput",
        "limit_capped",
    ]
    + ["signal_lead_lag", "audit_volume_dips"],
)
def test_no_cartesian_or_nested_loop_joins(plan_of, name):
    assert not re.search("CartesianProduct|NestedLoopJoin", plan_of(name))


def test_dated_index_pattern_is_pushed_down_as_time_range(spark, tiny_export):
    month_df = read_index_families(spark, tiny_export, "transactions-2024.01.*")
    assert re.search(
        r"PushedFilters: .*LessThan\(ingested_at,2024-0[12]", explained(month_df)
    )


def test_erasure_requests_are_broadcast_only_below_row_threshold(spark, typical_export):
    def uses_broadcast_join(rows_per_task):
        with setting(spark, ROWS_PER_TASK_SETTING, rows_per_task):
            report = REPORTS["verify_erasure"](spark, typical_export)
        return "BroadcastHashJoin [user_id" in explained(report, "simple")

    assert uses_broadcast_join(1000) and not uses_broadcast_join(2)
