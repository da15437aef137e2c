"""Test incident root cause analysis against injected outages and a brute-force reference."""

from __future__ import annotations

import math
import random
from itertools import product

import pytest

from ledgerlight.analyses.failures import NARROW_BUCKET_WIDTH, find_incident_causes
from ledgerlight.functions.periods import DAY, Period, utc
from ledgerlight.operators.localisation import localise_incidents
from ledgerlight.plans import failures as reports
from ledgerlight.runtime import create_local_df
from tests.support import assert_rows, collect_rows, table

START = utc("2024-05-02")
CELL_SCHEMA = "series string, incident int, a string, b string, c string, records bigint, cases bigint"


def test_finds_cause_of_each_outage_and_ignores_high_baseline_failure_rate(spark):
    def failure_probability(bucket, currency, country):
        if 10 <= bucket < 18 and (currency, country) == ("USD", "DE"):
            return 1
        if 40 <= bucket < 48 and country == "NL":
            return 0.7
        baseline_rate = 0.12 if currency == "GBP" else 0.02
        return baseline_rate * (6 if bucket >= 72 else 1)

    rng = random.Random(0)
    payment_grid = product(
        range(80), ["USD", "EUR", "GBP"], ["DE", "NL", "FR"], range(20)
    )
    records = [
        {
            "payment_id": payment_id,
            "ts": START + bucket * NARROW_BUCKET_WIDTH,
            "payment_type": "SWIFT",
            "currency": currency,
            "receiver_country": country,
            "sender_id": f"a{rng.randrange(500)}",
            "status": "failed" if is_failed else "completed",
        }
        for payment_id, (bucket, currency, country, _) in enumerate(payment_grid)
        for is_failed in [rng.random() < failure_probability(bucket, currency, country)]
    ]
    payments = table(spark, "payments", records + records[::2])
    causes_df = find_incident_causes(payments, Period.last(DAY, START + DAY))
    columns = (
        "incident",
        "onset",
        "currency",
        "receiver_country",
        "n_fields",
        "payments",
    )
    assert_rows(
        causes_df.select(*columns),
        [
            (1, START + 10 * NARROW_BUCKET_WIDTH, "USD", "DE", 2, 160),
            (2, START + 40 * NARROW_BUCKET_WIDTH, None, "NL", 1, 480),
            (3, START + 72 * NARROW_BUCKET_WIDTH, None, None, 0, 1440),
        ],
    )


def reference_best_cause(incident_cells, baseline_cells):
    def split_counts(cells, values):
        def matches(cell_values):
            return all(
                value in (None, actual) for value, actual in zip(values, cell_values)
            )

        groups = (
            [cell for cell in cells if matches(cell) == is_match]
            for is_match in (True, False)
        )
        return [
            (sum(cell[3] for cell in group), sum(cell[4] for cell in group))
            for group in groups
        ]

    def log_likelihood_term(observed, expected):
        return observed * math.log(observed / expected) if observed else 0

    (n_all, k_all), (n_baseline, k_baseline) = (
        split_counts(cells, ())[0] for cells in (incident_cells, baseline_cells)
    )
    prior = (n_baseline + 1) / (k_baseline + 0.5)
    candidates = []
    for values in product(["", "x", "y", None], repeat=3):
        (n, k), (other_n, other_k) = split_counts(incident_cells, values)
        rate, other_rate = (
            (cases + 1) / (size + prior)
            for size, cases in split_counts(baseline_cells, values)
        )
        expected, other_expected, n_fields = (
            n * rate,
            other_n * other_rate,
            3 - values.count(None),
        )
        if 5 * k >= k_all and k * other_expected >= other_k * expected:
            split_score = log_likelihood_term(k, expected) + log_likelihood_term(
                other_k, other_expected
            )
            evidence = split_score - log_likelihood_term(
                k_all, expected + other_expected
            )
            metrics = (n_fields, n, k, expected, 100 * k / k_all, evidence)
            candidates.append(
                (evidence - n_fields * math.log(n_all), (*values, *metrics))
            )
    return max(candidates, key=lambda candidate: candidate[0])[1]


def test_selected_cause_matches_brute_force(spark):
    rng, cells, expected = random.Random(2), [], []

    def generate_cells(cause):
        for values in product(["", "x", "y", None], repeat=3):
            is_affected = cause is not None and values[: len(cause)] == cause
            size = rng.randint(5, 40)
            yield *values, size, sum(
                rng.random() < 0.02 + 0.9 * is_affected for _ in range(size)
            )

    for series, baseline_cells in (
        ("known", list(generate_cells(None))),
        ("never normal", []),
    ):
        cells += [(series, None, *cell) for cell in baseline_cells]
        for incident, cause in enumerate(
            [(), ("x",), ("y", ""), ("", "x", "y"), (None,)]
        ):
            incident_cells = list(generate_cells(cause))
            cells += [(series, incident, *cell) for cell in incident_cells]
            expected.append(
                (
                    series,
                    incident,
                    *reference_best_cause(incident_cells, baseline_cells),
                )
            )
    cells += [("calm", None, "x", "x", "x", 9, 1), ("no cases", 1, "x", "x", "x", 9, 0)]
    assert {0, 1, 2} <= {row[5] for row in expected}
    assert_rows(
        localise_incidents(
            create_local_df(spark, cells, CELL_SCHEMA), "series", list("abc")
        ),
        expected,
    )


def test_rejects_zero_min_share_pct(spark):
    with pytest.raises(ValueError):
        localise_incidents(
            create_local_df(spark, [], CELL_SCHEMA), "series", ["a"], min_share_pct=0
        )


def test_every_incident_in_export_has_one_cause(spark, export):
    key_cols = ("payment_type", "incident", "onset", "ended")
    incidents = (
        reports.failure_rate_incidents(spark, export)
        .dropna(subset="incident")
        .select(*key_cols)
    )
    assert_rows(
        reports.incident_causes(spark, export).select(*key_cols),
        collect_rows(incidents),
    )
