"""Tests for predicates, time periods and text normalization."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import lit

from ledgerlight.functions import bank_ids, predicates, wording
from ledgerlight.functions.periods import (
    DAY,
    HOUR,
    MONTH,
    Period,
    bucket_start,
    format_iso_millis,
    utc,
    utc_date,
)
from ledgerlight.operators.fields import with_fields_present
from ledgerlight.runtime import create_local_df
from tests.support import collect_rows

BOLD_A = "\N{MATHEMATICAL BOLD CAPITAL A}"


@pytest.mark.parametrize(
    ("condition", "arguments", "kept", "dropped"),
    [
        (
            predicates.matches_words,
            ["Pool ÉCHEC"],
            ["POOL_size", "un échec!", "🙂pool"],
            ["pools", "pool2", "echec", f"{BOLD_A}pool", f"pool{BOLD_A}", ""],
        ),
        (predicates.matches_words, ["a b", True], ["b, a"], ["a", "ab"]),
        (predicates.matches_words, ["?!"], [], ["?!"]),
        (
            predicates.matches_phrase,
            ["timed out"],
            ["TIMED-OUT", "timed timed\n out."],
            ["timedout", "timed it out", "out timed", "timed outs"],
        ),
        (
            predicates.matches_wildcard,
            ["*a_%.?"],
            ["\na_%.🙂"],
            ["ab%.c", "a_%xc", "a_%.", "A_%.c"],
        ),
        (predicates.matches_regex, ["a|b+"], ["a", "bb"], ["ab", "a\n"]),
        (
            bank_ids.is_iban,
            [],
            ["NO0012345678901"],
            ["NO001234567890", "NO0012345678901\n", ""],
        ),
        (
            bank_ids.is_bic,
            [],
            ["TESTNO22", "TESTNO22XXX"],
            ["TESTNO22X", "testno22", "TEST1O22"],
        ),
    ],
)
def test_text_predicates(spark, condition, arguments, kept, dropped):
    df = create_local_df(spark, zip([*kept, *dropped, None]), "text string")
    assert collect_rows(df.filter(condition("text", *arguments))) == list(zip(kept))


def test_predicates_handle_nulls(spark):
    records = [(1, 5, ["x", None]), (2, None, [None]), (3, 9, None), (4, 0, [])]
    df = create_local_df(spark, records, "id int, n int, tags array<string>")

    def collect_ids(filtered_df):
        return [row[0] for row in collect_rows(filtered_df)]

    has_tag = predicates.lists_any("tags", "x", "y")
    is_in_range = predicates.in_range("n", gt=0, lte=9)
    assert collect_ids(df.filter(predicates.all_of([]))) == [1, 2, 3, 4]
    assert collect_ids(
        df.filter(predicates.all_of([], exclude=[has_tag, is_in_range]))
    ) == [2, 4]
    assert collect_ids(df.filter(predicates.at_least(1, [has_tag, is_in_range]))) == [
        1,
        3,
    ]
    assert collect_ids(df.filter(predicates.at_least(2, [has_tag, is_in_range]))) == [1]
    assert collect_ids(with_fields_present(df, "tags")) == [1]
    assert collect_ids(with_fields_present(df, "n")) == [1, 3, 4]


def test_calendar_periods():
    now = utc("2024-03-31T01:30+02:00")
    assert Period.since_start_of("day", now).start == utc("2024-03-30")
    assert Period.since_start_of("week", now, back=1).start == utc("2024-03-18")
    assert Period.since_start_of("month", now, back=3).start == utc("2023-12-01")
    assert Period.last(MONTH, now).start == utc("2024-02-29T23:30")
    assert Period.last(DAY, now).preceding() == Period(
        now - 2 * DAY, now - DAY, include_end=False
    )
    assert len(Period.last(DAY, now).bucket_numbers(HOUR)) == 25


def test_invalid_periods_are_rejected():
    with pytest.raises(ValueError):
        Period("2024-01-02", "2024-01-01")
    with pytest.raises(ValueError):
        Period("2024-01-02").preceding()
    with pytest.raises(ValueError):
        Period.since_start_of("fortnight", utc("2024-01-02"))


def test_pre_epoch_timestamps_are_truncated_in_utc(spark):
    df = create_local_df(spark, [(utc("1969-12-31T23:59:59.999999"),)], "ts timestamp")
    truncated_df = df.select(
        bucket_start("ts", HOUR), utc_date("ts"), utc_date("ts", "week")
    )
    assert collect_rows(truncated_df) == [
        (utc("1969-12-31T23:00"), date(1969, 12, 31), date(1969, 12, 29))
    ]
    assert collect_rows(df.select(format_iso_millis("ts"))) == [
        ("1969-12-31T23:59:59.999Z",)
    ]


def test_text_normalization(spark):
    normalized_df = spark.range(1).select(
        wording.ascii_lower(
            wording.extract_message_template(lit(" ÉCHEC\tof  x@y, Row-7 \r\n"))
        ),
        wording.normalize_words(lit("  Straße-ØY, d'Éloïse 7 ")),
        wording.normalize_transliteration(lit("philipp yousef")),
    )
    assert collect_rows(normalized_df) == [
        ("Échec of <*> <*>", "strasse oy deloise", "filip iusef")
    ]
