"""Test contrast set mining on an injected failure signature and against brute force."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from ledgerlight.analyses.failures import find_failure_signatures
from ledgerlight.functions.periods import ALL_TIME
from ledgerlight.operators.itemsets import find_contrast_sets
from ledgerlight.runtime import create_local_df
from tests.support import assert_rows, collect_rows, table


def parts(values):
    return set(product(*({value, None} for value in values)))


def test_finds_three_field_signature_when_no_subset_qualifies(spark):
    fields = ("payment_type", "currency", "receiver_country")
    signature = ("SWIFT", "USD", "DE")
    payments = [
        {**dict(zip(fields, values)), "status": status, "sender_id": f"a{i % 2}"}
        for values in product(
            ["SWIFT", "SEPA", "CARD"], ["USD", "EUR", "GBP"], ["DE", "NL", "FR"]
        )
        for i in range(40)
        for status in [
            "failed" if i < (12 if values == signature else 4) else "completed"
        ]
    ]
    records = [{"payment_id": i, **row} for i, row in enumerate(payments)]
    result = find_failure_signatures(table(spark, "payments", records * 2), ALL_TIME)
    assert collect_rows(
        result.select(*fields, "n_fields", "failures", "successes")
    ) == [(*signature, 3, 12, 28)]


def test_contrast_sets_match_brute_force(spark):
    rng, fields = random.Random(1), list("abcdef")
    records = [
        tuple(rng.choices(["x", "", "y", None], [5, 3, 1, 1], k=6)) for _ in range(400)
    ]
    labelled = [
        (*row, rng.random() < 0.1 + 0.6 * (row[0] == row[5])) for row in records
    ]
    case_counts, control_counts = (
        Counter(
            itemset
            for *values, label in labelled
            if label == is_case
            for itemset in parts(values)
        )
        for is_case in (True, False)
    )
    empty_itemset = (None,) * 6

    def compute_case_rate(itemset):
        return Fraction(
            case_counts[itemset], case_counts[itemset] + control_counts[itemset]
        )

    expected = [
        (*values, 6 - values.count(None), n, control_counts[values])
        for values, n in case_counts.items()
        if n >= 3 and 100 * n >= 2.5 * case_counts[empty_itemset]
        if 2 * n * control_counts[empty_itemset]
        >= 3 * control_counts[values] * case_counts[empty_itemset]
        if all(
            compute_case_rate(values) > compute_case_rate(subset)
            for subset in parts(values) - {values}
        )
    ]
    df = create_local_df(
        spark, labelled, f"{' string, '.join(fields)} string, label boolean"
    )
    result = find_contrast_sets(
        df, fields, col("label"), min_share_pct=2.5, min_lift=1.5
    )
    assert max(row[6] for row in expected) >= 4
    assert_rows(result.drop("rate_pct", "share_pct"), expected)


@pytest.mark.parametrize("is_case", [True, False])
def test_single_class_input_has_no_contrast_sets(spark, is_case):
    df = spark.range(50).selectExpr("id % 2 AS a")
    assert collect_rows(find_contrast_sets(df, ["a"], lit(is_case))) == []
