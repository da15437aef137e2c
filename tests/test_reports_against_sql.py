"""Compare each report that has an equivalent SQL query with that query's result in DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerlight.operators.skew import ROWS_PER_TASK_SETTING
from ledgerlight.plans.directory import all_reports, get_equivalent_sql
from tests.support import assert_rows, collect_rows, run_sql, setting

REPORTS = all_reports()
REPORTS_WITH_SQL = [
    name for name, report in REPORTS.items() if get_equivalent_sql(report)
]

NONDETERMINISTIC_COLUMNS = ("store_bytes", "record_json")

SKEW_HANDLING_REPORTS = [
    "latency_attribution",
    "payment_journey",
    "reconcile_sources",
    "replay_searches",
    "service_dependency_map",
    "subject_records",
    "trace_call_trees",
    "verify_consent",
    "verify_erasure",
]


def compare(spark, export, name):
    expected = run_sql(export, get_equivalent_sql(REPORTS[name]))
    actual = REPORTS[name](spark, export).drop(*NONDETERMINISTIC_COLUMNS)
    assert actual.columns == expected.column_names
    assert_rows(actual, collect_rows(expected))
    return len(expected)


@pytest.fixture(scope="module")
def comparisons(request, spark, export):
    """Return completed comparison futures for the selected reports, keyed by report name.

    Running the comparisons concurrently halves the runtime.
    """
    tests = [
        item for item in request.session.items if item.obj is test_report_equals_its_sql
    ]
    report_names = {test.callspec.params["name"] for test in tests}
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(compare, spark, export, name)
            for name in sorted(report_names)
        }


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_equals_its_sql(comparisons, export, typical_export, name):
    assert comparisons[name].result() > 0 or export != typical_export


@pytest.mark.parametrize("name", SKEW_HANDLING_REPORTS)
def test_report_is_unchanged_when_skewed_keys_are_split(spark, export, name):
    with setting(spark, ROWS_PER_TASK_SETTING, 6):
        compare(spark, export, name)
