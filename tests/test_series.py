"""Test change points, seasonality, lags and cycles using synthetic series and reference results."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlight.analyses.failures import failure_course
from ledgerlight.functions.periods import DAY, EPOCH, HOUR, MINUTE, Period
from ledgerlight.operators.lags import cross_correlation
from ledgerlight.operators.periodogram import find_cycles
from ledgerlight.operators.seasonality import flag_dips
from ledgerlight.operators.segmentation import (
    find_change_points,
    find_incidents,
    summarise_segments,
)
from ledgerlight.plans.telemetry import detect_incidents, latency_levels
from ledgerlight.runtime import create_local_df
from tests.support import assert_rows, collect_rows, run_sql, table


def make_histogram_df(spark, series):
    points = [
        (name, EPOCH + hour * HOUR, float(value))
        for name, values in series.items()
        for hour, value in enumerate(values)
        if not np.isnan(value)
    ]
    return create_local_df(spark, points, "name string, bucket timestamp, value double")


def to_epoch_hour(ts):
    return ts and (ts - EPOCH) // HOUR


def collect_incidents(df):
    """Return the ordered (start hour, end hour, trend) incident tuples for each series."""
    incidents_by_series = {}
    for row in sorted(df.toArrow().to_pylist(), key=lambda row: row["incident"] or 0):
        incident = (
            to_epoch_hour(row["onset"]),
            to_epoch_hour(row["ended"]),
            row["trend"],
        )
        incidents_by_series.setdefault(row["name"], []).extend(
            [incident] if row["incident"] else []
        )
    return incidents_by_series


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 9), min_size=3, max_size=10),
    st.floats(0, 30),
    st.integers(1, 3),
)
def test_pruned_search_matches_exhaustive_segmentation(values, penalty, min_length):
    size = len(values)
    costs = {
        (a, b): np.var(values[a:b]) * (b - a)
        for a, b in combinations(range(size + 1), 2)
    }

    def compute_total_cost(change_points):
        segments = list(pairwise([0, *change_points, size]))
        too_short = any(stop - start < min_length for start, stop in segments)
        return (
            np.inf
            if too_short
            else sum(costs[segment] + penalty for segment in segments)
        )

    def get_segment_costs(starts, stop):
        return np.array([costs[start, stop] for start in starts])

    candidates = (
        change_points
        for n in range(size)
        for change_points in combinations(range(1, size), n)
    )
    min_cost = min(map(compute_total_cost, candidates))
    assert compute_total_cost(
        find_change_points(get_segment_costs, size, penalty, min_length)
    ) == pytest.approx(min_cost)


def test_detects_each_incident_and_estimates_baseline(spark):
    def make_series(*level_shifts):
        values = 5 + np.random.default_rng(len(level_shifts)).normal(0, 0.5, 288)
        for start, stop, delta in level_shifts:
            values[start:stop] += delta
        return values

    series = {
        "three": make_series((24, 48, 85), (120, 144, 85), (220, 244, 85)),
        "dwarfed": make_series((30, 50, 5000), (200, 212, 4)),
        "worsening": make_series(
            (100, 130, 20), (130, 160, 22), (258, 288, np.arange(1, 31) * 3)
        ),
        None: make_series((100, 110, -4)),
    }
    result = find_incidents(make_histogram_df(spark, series), "value", ["name"])
    assert collect_incidents(result) == {
        "three": [(24, 48, "step"), (120, 144, "step"), (220, 244, "step")],
        "dwarfed": [(30, 50, "step"), (200, 212, "step")],
        "worsening": [(100, 160, "step"), (258, None, "gradual")],
        None: [],
    }
    for before, after in collect_rows(
        result.filter("name = 'three'").select("before", "after")
    ):
        assert (before, after) == pytest.approx((5, 90), abs=0.3)


def test_pure_noise_produces_no_incidents(spark):
    rng = np.random.default_rng(0)
    latencies = {f"s{i}": rng.lognormal(5, 0.8, 288) for i in range(100)}
    result = find_incidents(
        make_histogram_df(spark, latencies), "value", ["name"], scale="log"
    )
    assert not any(collect_incidents(result).values())


def test_rare_failures_at_low_volume_produce_no_incidents(spark):
    rng = random.Random(0)
    records = [
        {"ts": EPOCH + minute * MINUTE, "payment_type": f"t{type_id}", "status": status}
        for type_id in range(40)
        for minute in range(0, 1440, 5)
        for status in rng.choices(["failed", "completed"], [3, 97])
    ]
    payments = table(
        spark, "payments", [{"payment_id": i, **row} for i, row in enumerate(records)]
    )
    result = failure_course(payments, Period(EPOCH, EPOCH + DAY))
    assert collect_rows(result.select("incident")) == [(None,)] * 40


def test_segment_summary_includes_level_decreases(spark):
    result = summarise_segments(
        make_histogram_df(spark, {"x": [4] * 10 + [9] * 5 + [1] * 7}), "value"
    )
    assert_rows(
        result.drop("first_bucket", "last_bucket"),
        [(1, 10, 4.0, None), (2, 5, 9.0, 5.0), (3, 7, 1.0, -8.0)],
    )


def test_reports_cover_every_series_and_bucket(spark, export):
    sql = """
        SELECT {0}, count(DISTINCT time_bucket(INTERVAL 5 MINUTES, ts)) FROM apm_spans
        WHERE {0} IS NOT NULL AND duration_ms IS NOT NULL GROUP BY {0}"""
    bucket_counts = latency_levels(spark, export).groupBy("service").sum("buckets")
    assert_rows(bucket_counts, collect_rows(run_sql(export, sql.format("service"))))
    incidents = detect_incidents(spark, export).collect()
    dependencies = dict(collect_rows(run_sql(export, sql.format("dependency"))))
    assert {row.dependency for row in incidents} == dependencies.keys()
    assert all(row.after_ms > row.before_ms for row in incidents if row.incident)


def test_flag_dips_detects_data_loss_and_ignores_seasonal_lows(spark):
    daily_profile = np.array([5] * 7 + [400] * 11 + [60] * 6)
    baseline = np.outer([1, 1, 1, 1, 1, 0.3, 0.3] * 3, daily_profile).ravel()
    counts = np.random.default_rng(0).poisson(baseline)
    partial_hour = 24 * 2 + 12
    missing_hours = range(24 * 12 + 8, 24 * 12 + 12)
    counts_with_loss = counts.copy()
    counts_with_loss[partial_hour] //= 2
    counts_with_loss[missing_hours] = 0
    series = {"damaged": counts_with_loss, "whole": counts, "idle": 0 * counts}
    dips = flag_dips(
        make_histogram_df(spark, series), "value", ["name"], spreads=6
    ).filter("is_dip")
    assert_rows(
        dips.select("name", "bucket"),
        [("damaged", EPOCH + n * HOUR) for n in (partial_hour, *missing_hours)],
    )


def test_cross_correlation_recovers_known_lag_and_matches_numpy(spark):
    rng = np.random.default_rng(0)
    base_signal = rng.poisson(20, 200).astype(float)
    signals = {
        "late": np.roll(base_signal, 7) + rng.normal(0, 2, 200),
        "cause": base_signal,
    }
    signals |= {"twin": 2 * base_signal, "still": np.append(np.ones(198), [2, 3])}
    points = zip((EPOCH + hour * HOUR for hour in range(200)), *signals.values())
    schema = f"bucket timestamp, {', '.join(f'{name} double' for name in signals)}"
    rows = cross_correlation(
        create_local_df(spark, points, schema), list(signals), HOUR, 10
    ).collect()

    assert len(rows) == 6 * 21
    for row in rows:
        values_a = signals[row.signal_a][max(0, -row.lag) : 200 - max(0, row.lag)]
        values_b = signals[row.signal_b][max(0, row.lag) : 200 - max(0, -row.lag)]
        expected = np.corrcoef(values_a, values_b)[0, 1] if np.ptp(values_b) else None
        assert row.correlation == pytest.approx(expected)
    best_lags = {row[:2]: (row.lag, row.leader) for row in rows if row.is_best}
    assert (best_lags["late", "cause"], best_lags["cause", "twin"]) == (
        (-7, "cause"),
        (0, None),
    )


def test_find_cycles_recovers_known_period_and_ignores_noise_and_trend(spark):
    rng = np.random.default_rng(0)
    hours = np.arange(720)
    wave = np.sin(2 * np.pi * hours / 24) + rng.normal(0, 0.5, 720)
    series = {
        "wave": wave + hours / 10,
        "gappy": np.where(rng.random(720) < 0.7, np.nan, 50 + wave),
        "drift": hours * 3.0,
        "step": hours >= 400,
        "lone": [1],
        **{f"noise{i}": rng.normal(9, 2, 720) for i in range(20)},
    }
    period = Period(EPOCH, EPOCH + 30 * DAY)
    result = find_cycles(
        make_histogram_df(spark, series), "value", HOUR, period, ["name"]
    )
    expected_periods = dict.fromkeys(series) | {"wave": 24.0, "gappy": 24.0}
    assert_rows(result.select("name", "cycle_buckets"), expected_periods.items())
