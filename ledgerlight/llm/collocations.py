"""Mine collocations: phrases whose parts co-occur far more often than expected by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
)

from ledgerlight.llm.phrase_graph import build_graph, phrase_counts
from ledgerlight.operators.ordering import top_per_group
from ledgerlight.operators.skew import disable_broadcast

UNKNOWN_LANGUAGE = "und"

_SCORE_SQL = """
    1000 * count::decimal(19) * total::decimal(19)
    DIV (left_count::decimal(19) * right_count::decimal(19))"""


def mine_collocations(
    docs: DataFrame, max_words: int = 5, min_count: int = 100, absorbed_pct: int = 100
) -> DataFrame:
    """Score phrases of 2 to ``max_words`` words seen at least ``min_count`` times, per ``lang``.

    See ``build_graph`` for tokenization and ``score_phrases`` for the output schema. A null or
    missing language defaults to ``und``, null text is treated as empty, and duplicate rows are all
    counted. Text is never truncated, other columns are ignored, and empty input gives no rows.
    """
    lang = docs["lang"].cast("string") if "lang" in docs.columns else lit(None)
    graph = build_graph(docs, coalesce(lang, lit(UNKNOWN_LANGUAGE)), max_words)
    return score_phrases(phrase_counts(graph, min_count), absorbed_pct)


def score_phrases(counts: DataFrame, absorbed_pct: int = 100) -> DataFrame:
    """Score each phrase from ``phrase_counts`` by its lowest-scoring split, in exact arithmetic.

    Returns ``lang``, ``phrase``, ``count``, the split's ``left_count`` and ``right_count``, the
    ``total`` word count, and ``score``: the ratio of the observed count to the count expected if
    the two sides were independent, scaled by 1000. Ties go to the earliest split.

    A phrase is dropped if a longer one accounts for at least ``absorbed_pct`` percent of its
    occurrences. A phrase is never more frequent than its subphrases, so only one-word extensions
    need to be checked.
    """
    phrases = counts.filter(col("length") >= 2)
    subphrases = (
        expr(f"substring_index(phrase, ' ', {side} * (length - 1))") for side in (1, -1)
    )
    extension_counts = (
        phrases.select("lang", explode(array(*subphrases)).alias("phrase"), "count")
        .groupBy("lang", "phrase")
        .agg(F.max("count").alias("longer_count"))
    )
    splits = (
        phrases.join(disable_broadcast(extension_counts), ["lang", "phrase"], "left")
        .filter(100 * coalesce("longer_count", lit(0)) < absorbed_pct * col("count"))
        .withColumn("cut", explode(sequence(lit(1), col("length") - 1)))
    )
    lookups = {
        "left_count": "substring_index(phrase, ' ', cut)",
        "right_count": "substring_index(phrase, ' ', cut - length)",
        "total": "''",
    }
    # The counts are materialized, so AQE can split join partitions skewed by frequent subphrases.
    for name, key_expr in lookups.items():
        part_counts = counts.select(
            "lang", col("phrase").alias("part"), col("count").alias(name)
        )
        splits = splits.withColumn("part", expr(key_expr)).join(
            part_counts, ["lang", "part"]
        )

    scored = splits.withColumn("score", expr(_SCORE_SQL))
    min_score_splits = top_per_group(scored, ["lang", "phrase"], ["score", "cut"], 1)
    return min_score_splits.select("lang", "phrase", "count", *lookups, "score")


def get_top_collocations(collocations: DataFrame, size: int) -> DataFrame:
    """Return the top ``size`` collocations per language, with their ``rank``.

    Rows are ranked by descending score, then descending count, then phrase in byte order.
    """
    order = [desc("score"), desc("count"), "phrase"]
    return top_per_group(collocations, ["lang"], order, size, "rank")
