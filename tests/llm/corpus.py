"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerlight.runtime import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row row_key start end score label count kind value fingerprint spans offset".split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ze ño é".split()


def prose(seed: int, n_words: int) -> str:
    """Generate ``n_words`` synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


# Nulls, blank strings, duplicate rows and IDs, special characters, and one very long text.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n"),
    (None, "a text without an id"),
    (None, None),
    (903, "a row that comes twice"),
    (903, "a row that comes twice"),
    (904, "one id"),
    (904, "with Two different TEXTS"),
    (
        905,
        "\ufeffÉcole İstanbul ΟΔΟΣ 漢字 😀 e\u0301 \0 no\xa0break \u2003 <|endoftext|>",
    ),
    (906, prose(906, 70_000)),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame in two partitions, with conflicting columns added."""
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, text string").coalesce(2)
    )


def runs_python(df: DataFrame) -> bool:
    """Return whether the physical plan sends rows to Python workers."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "InArrow"))
