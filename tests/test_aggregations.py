"""Test bucket aggregations, pagination, time series analysis and sketches."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerlight.analyses.failures import failure_course
from ledgerlight.analyses.telemetry import (
    build_latency_rollup,
    detect_service_slowdowns,
)
from ledgerlight.functions.periods import EPOCH, HOUR, MINUTE, Period
from ledgerlight.operators import buckets, series, sketches
from ledgerlight.operators.paging import first_page, page_size
from ledgerlight.operators.segmentation import find_incidents
from ledgerlight.plans import aggregations as reports
from ledgerlight.plans.defaults import AS_OF
from ledgerlight.runtime import create_local_df
from tests.support import assert_rows, collect_rows, read_stored_records, table


@pytest.mark.parametrize("id_type", ["bigint", "string"])
def test_duplicates_are_counted_once_for_each_id_type(spark, id_type):
    ids = [0, 1, 63, 64, -1, -64, -65, 2**32, 2**63 - 1, -(2**63)]
    records = [(i, i > 0, None) for i in ids * 3]
    df = create_local_df(spark, records, "id bigint, up boolean, no boolean")
    df = df.withColumn("id", col("id").cast(id_type))
    options = {"once": "id", "counts": {"ups": col("up"), "unknown": col("no")}}
    assert collect_rows(buckets.buckets(df, **options)) == [(10, 5, 0)]
    assert collect_rows(buckets.buckets(df.limit(0), **options)) == [(0, 0, 0)]


def test_null_key_counts_toward_parent_but_creates_no_bucket(spark):
    records = [("a", "x", 2), ("a", None, 4), ("a", "y", None), (None, "x", 8)]
    df = create_local_df(spark, records, "top string, sub string, n int")
    assert_rows(
        buckets.nested_buckets(df, ["top", "sub"], "n"),
        [
            (1, "a", None, 3, 2, 6, 3.0, 4),
            (2, "a", "x", 1, 1, 2, 2.0, 2),
            (2, "a", "y", 1, 0, 0, None, None),
        ],
    )


def test_paging_resumes_without_skipping_or_repeating(spark):
    df = spark.range(60).selectExpr("string(id % 4) AS a", "id % 3 AS b")
    all_rows = sorted(collect_rows(buckets.paged_buckets(df, ["a", "b"], 5)))
    assert [row[2] for row in all_rows] == [1] * 5 + [2] * 5 + [3] * 2
    remaining_df = buckets.paged_buckets(df, ["a", "b"], 5, after=all_rows[4][:2])
    assert_rows(
        remaining_df, [(a, b, page - 1, *rest) for a, b, page, *rest in all_rows[5:]]
    )


def test_first_page_counts_distinct_records_and_respects_size_cap(spark):
    ids = spark.range(20).union(spark.range(20))
    df = ids.selectExpr("id", "nullif(id DIV 2, 9) AS n", "map(1, 2) AS m")
    page = first_page(df, ["id"], ["-n"], size=50, cap=3)
    assert_rows(page.drop("m"), [(1, 16, 8, 20), (2, 17, 8, 20), (3, 14, 7, 20)])
    assert [page_size(1000, cap) for cap in (-5, 1, 100, 9999)] == [1, 1, 100, 500]


def test_empty_buckets_are_filled_for_null_groups_and_long_periods(spark):
    records = [
        (None, EPOCH - MINUTE / 2),
        (None, EPOCH + 2 * MINUTE),
        ("a", EPOCH),
        ("a", None),
    ]
    df = create_local_df(spark, records, "key string, ts timestamp")
    histogram_df = buckets.time_histogram(df, MINUTE, ["key"])
    assert_rows(
        buckets.fill_empty_buckets(histogram_df, MINUTE, by=["key"]),
        [
            ("a", EPOCH, 1),
            *((None, EPOCH + i * MINUTE, int(i in (-1, 2))) for i in range(-1, 3)),
        ],
    )
    dense_df = buckets.fill_empty_buckets(
        histogram_df, MINUTE, Period(EPOCH, EPOCH + 200 * HOUR), ["key"]
    )
    assert collect_rows(dense_df.agg(F.count("*"), F.sum("doc_count"))) == [
        (2 * 200 * 60, 2)
    ]


def test_empty_table_is_gap_filled_only_when_period_is_given(spark):
    histogram_df = buckets.time_histogram(
        create_local_df(spark, [], "ts timestamp"), HOUR
    )
    assert (
        buckets.fill_empty_buckets(
            histogram_df, HOUR, Period(EPOCH, EPOCH + 3 * HOUR)
        ).count()
        == 3
    )
    assert buckets.fill_empty_buckets(histogram_df, HOUR).isEmpty()


def make_histogram_df(spark, series_by_name):
    points = [
        (name, EPOCH + i * HOUR, float(value))
        for name, values in series_by_name.items()
        for i, value in enumerate(values)
    ]
    return create_local_df(spark, points, "name string, bucket timestamp, value double")


def test_onset_requires_full_baseline_window_and_value_above_threshold(spark):
    baseline = [10] * 12
    series_by_name = {
        "lasting": [*baseline, 50, 90, 21],
        "passing": [*baseline, 50, 20],
        "doubling": [*baseline, 20],
        "early": [10, 10, 500],
    }
    onset = EPOCH + 12 * HOUR
    assert_rows(
        series.detect_onset(
            make_histogram_df(spark, series_by_name), "value", ["name"]
        ),
        [
            ("lasting", 15, onset, 50.0, 20.0, True),
            ("passing", 14, onset, 50.0, 20.0, False),
            ("doubling", 13, None, None, None, False),
            ("early", 3, None, None, None, False),
        ],
    )


def test_trend_classification(spark):
    series_by_name = {
        "flat": [3],
        "step": [1, 2, 1, 9, 9],
        "gradual": [9, 7, 5, 6, 4, 2],
        "oscillating": [1, 5, 1, 5, 1],
    }
    trends_df = series.classify_trend(
        make_histogram_df(spark, series_by_name), "value", ["name"]
    )
    assert_rows(trends_df.select("name", "trend"), zip(series_by_name, series_by_name))


def test_find_incidents_detects_sustained_increases_and_ignores_noise(spark):
    series_by_name = {
        "sudden": [10] * 60 + [20] * 40,
        "fresh": [10] * 96 + [40] * 4,
        "over": [10] * 40 + [40] * 45 + [10] * 15,
        "creeping": [10] * 50 + list(range(20, 520, 10)),
        "falling": [20] * 50 + [10] * 50,
        "spike": [10] * 50 + [90] + [10] * 49,
    }
    noisy = {
        name: [v + i * 7 % 5 for i, v in enumerate(values)]
        for name, values in series_by_name.items()
    }
    incidents_df = find_incidents(
        make_histogram_df(spark, {**noisy, "still": [5] * 20}), "value", ["name"]
    )
    assert_rows(
        incidents_df.select("name", "onset", "ongoing", "trend"),
        [
            ("sudden", EPOCH + 60 * HOUR, True, "step"),
            ("fresh", EPOCH + 96 * HOUR, True, "step"),
            ("over", EPOCH + 40 * HOUR, False, "step"),
            ("creeping", EPOCH + 50 * HOUR, True, "gradual"),
            ("falling", None, False, "oscillating"),
            ("spike", None, False, "oscillating"),
            ("still", None, False, "flat"),
        ],
    )


def test_detects_onset_in_short_series(spark):
    series_by_name = {
        "twelve": [5] * 6 + [90] * 6,
        "four": [5, 5, 90, 90],
        "two": [5, 90],
        "one": [5],
    }
    assert_rows(
        find_incidents(
            make_histogram_df(spark, series_by_name), "value", ["name"]
        ).select("name", "onset"),
        [
            ("twelve", EPOCH + 6 * HOUR),
            ("four", EPOCH + 2 * HOUR),
            ("two", None),
            ("one", None),
        ],
    )


def test_reports_start_end_and_failure_rate_of_injected_outages(spark):
    outages = {
        "first": (0, 90),
        "early": (120, 240),
        "midway": (600, 660),
        "late": (1320, 1415),
    }
    outages |= {"lasting": (1380, 1440), "none": (0, 0)}
    rng = random.Random(0)
    day = Period.last(24 * HOUR, AS_OF)
    records = [
        {
            "ts": day.start + minute * MINUTE,
            "payment_type": name,
            "status": (
                "failed"
                if rng.random() < (0.9 if start <= minute < end else 0.05)
                else ""
            ),
        }
        for name, (start, end) in outages.items()
        for minute in [*range(1440)] * 4
    ]
    payments_df = table(
        spark, "payments", [{"payment_id": i, **row} for i, row in enumerate(records)]
    )
    incidents = collect_rows(failure_course(payments_df, day).drop("incident"))
    incidents_by_type = {name: rest for name, *rest in incidents}
    assert len(incidents) == len(outages)
    assert incidents_by_type.pop("none") == [
        None,
        None,
        None,
        False,
        "oscillating",
        None,
    ]
    for name, (
        onset,
        rate_before,
        rate_after,
        ongoing,
        trend,
        ended,
    ) in incidents_by_type.items():
        start, end = (day.start + minute * MINUTE for minute in outages[name])
        assert (onset, ended or AS_OF, ongoing, trend) == (
            start,
            end,
            name == "lasting",
            "step",
        )
        failure_flags = defaultdict(list)
        for row in records:
            failure_flags[row["payment_type"], start <= row["ts"] < end].append(
                row["status"] == "failed"
            )
        expected_rates = [
            100 * statistics.mean(failure_flags[name, in_outage])
            for in_outage in (False, True)
        ]
        assert [rate_before, rate_after] == pytest.approx(expected_rates)


def test_15_minute_slowdown_reports_exact_bounds_and_latency(spark):
    spans = [
        {
            "ts": AS_OF - minutes_ago * MINUTE,
            "service": "cards",
            "duration_ms": 100 + minutes_ago % 7,
        }
        | ({"duration_ms": 5000} if 300 < minutes_ago <= 315 else {})
        for minutes_ago in range(720)
    ]
    rollup = build_latency_rollup(
        table(spark, "apm_spans", spans), Period.last(6 * HOUR, AS_OF)
    )
    slowdowns_df = detect_service_slowdowns(rollup).select(
        "onset", "ended", "after_ms", "ongoing"
    )
    assert collect_rows(slowdowns_df) == [
        (AS_OF - 315 * MINUTE, AS_OF - 300 * MINUTE, 5000, False)
    ]


def test_approx_distinct_users_is_within_tolerance(spark, export):
    user_ids_by_key = defaultdict(list)
    for event in read_stored_records(export, "audit_events"):
        if event["resource"] is not None and event["ts"]:
            user_ids_by_key[event["resource"], "day", event["ts"].date()].append(
                event["user_id"]
            )
            user_ids_by_key[event["resource"], "all", None].append(event["user_id"])
    estimates = collect_rows(reports.approx_distinct_users(spark, export))
    assert Counter(row[:3] for row in estimates) == Counter(user_ids_by_key.keys())
    for *key, row_count, estimate in estimates:
        user_count = len(set(user_ids_by_key[tuple(key)]) - {None})
        assert row_count == len(user_ids_by_key[tuple(key)])
        assert abs(estimate - user_count) <= (
            max(2, 0.06 * user_count) if user_count else 0
        )


def test_distinct_estimate_is_accurate_at_high_cardinality(spark):
    df = spark.range(600_000).selectExpr("string(id % 200000) AS user", "id % 7 AS day")
    overall = (
        sketches.estimate_distinct(df, "user", ["day"], "day")
        .filter("day IS NULL")
        .first()
    )
    assert overall.estimate == pytest.approx(200_000, rel=0.03)


def test_approx_percentiles_are_within_rank_error_bound(spark, export):
    durations = defaultdict(list)
    for span in read_stored_records(export, "apm_spans"):
        if span["duration_ms"] is not None:
            durations[span["service"]].append(span["duration_ms"])
    estimates = collect_rows(reports.approx_latency_percentiles(spark, export))
    assert len(estimates) == len(durations)
    for service, count, *percentiles, max_duration in estimates:
        sorted_durations = sorted(durations[service])
        assert (count, max_duration) == (len(sorted_durations), sorted_durations[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count + 1), count)
            assert (
                sorted_durations[min_rank - 1]
                <= estimate
                <= sorted_durations[max_rank - 1]
            )


def check_top_terms(estimates, counts):
    total = sum(counts.values())
    assert [row[0] for row in estimates] == list(range(1, min(20, len(counts)) + 1))
    assert estimates == sorted(estimates, key=lambda row: (-row[2], row[1]))
    for _, value, estimate, error_bound, reported_total in estimates:
        assert (
            abs(estimate - counts[value]) <= error_bound <= total / 1000
            and reported_total == total
        )
    top_terms = {row[1] for row in estimates}
    max_omitted_count = max(
        (count for value, count in counts.items() if value not in top_terms), default=0
    )
    assert all(max_omitted_count - counts[value] <= total / 500 for value in top_terms)


def test_approx_top_accounts(spark, export):
    counts = Counter(
        payment["receiver_id"] for payment in read_stored_records(export, "payments")
    )
    del counts[None]
    check_top_terms(
        sorted(collect_rows(reports.approx_top_accounts(spark, export))), counts
    )


@pytest.mark.parametrize(
    "value", ["if(id % 3 = 0, id % 90, id)", "id DIV 2", "id % 3", "NULL"]
)
def test_top_terms_when_cardinality_exceeds_sketch_capacity(spark, value):
    df = spark.range(300_000).selectExpr(f"string({value}) AS value")
    counts = Counter(value for (value,) in collect_rows(df) if value is not None)
    check_top_terms(
        sorted(collect_rows(sketches.estimate_top_terms(df, "value"))), counts
    )
