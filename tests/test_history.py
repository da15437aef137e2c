"""Tests for change history built from record versions. All personal data is synthetic."""

from __future__ import annotations

import random
from itertools import groupby, zip_longest

import pytest

from ledgerlight.analyses.customers import build_profile_history
from ledgerlight.functions.periods import DAY, EPOCH
from ledgerlight.operators.history import change_history
from ledgerlight.runtime import create_local_df
from tests.support import assert_rows, table


@pytest.mark.usefixtures("either_path")
def test_validity_periods_match_brute_force(spark):
    rng = random.Random(0)
    keys = ["hot", None, "a", "b"]
    versions = [
        (key, rng.randrange(60), version, *rng.choices(["x", "X", None], k=2))
        for version, key in enumerate(rng.choices(keys, [30, 15, 1, 1], k=150))
    ]
    expected = []
    for key in keys:
        latest_per_day = sorted(
            {row[1]: row[1:] for row in versions if row[0] == key}.values()
        )
        for field_index, field in enumerate("uv", 2):
            changes = [
                next(group)
                for _, group in groupby(latest_per_day, lambda row: row[field_index])
            ]
            previous_value = None
            for row, next_row in zip_longest(changes, changes[1:], fillvalue=[None]):
                expected.append(
                    (
                        key,
                        field,
                        row[0],
                        next_row[0],
                        row[1],
                        row[field_index],
                        previous_value,
                    )
                )
                previous_value = row[field_index]
    df = create_local_df(
        spark, versions, "key string, day int, version int, u string, v string"
    )
    assert_rows(change_history(df, "key", "day", "version", ["u", "v"]), expected)


def test_detects_changes_when_masked_values_are_identical(spark):
    profiles = [
        {"profile_id": day, "user_id": "u", "updated_at": EPOCH + day * DAY, "ssn": ssn}
        for day, ssn in enumerate(["900-11-2222", "900-11-2222", "900-11-3333"])
    ]
    history = build_profile_history(
        table(spark, "customer_profiles", profiles), ["ssn", "kyc.status"]
    )
    assert_rows(
        history.select("field", "profile_id", "value", "previous_value"),
        [
            ("ssn", 0, "***-**-****", None),
            ("ssn", 2, "***-**-****", "***-**-****"),
            ("kyc.status", 0, None, None),
        ],
    )
