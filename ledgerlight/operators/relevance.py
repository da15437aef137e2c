"""Rank documents by BM25 relevance to search queries."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    broadcast,
    col,
    count,
    inline,
    lit,
    lower,
    regexp_extract_all,
    struct,
)

from ledgerlight.functions.measures import sum_or_zero
from ledgerlight.functions.predicates import tokens
from ledgerlight.operators.buckets import buckets
from ledgerlight.operators.ordering import top_per_group
from ledgerlight.runtime import repartition_if_needed, written


def search_top_matches(
    df: DataFrame,
    key: str,
    field: str,
    queries: Sequence[str],
    size: int = 100,
    saturation: float = 1.2,
    length_weight: float = 0.75,
) -> DataFrame:
    """Return the top rows per ``search_text``, with ``position``, ``score`` and ``total`` matches.

    A row matches if ``field`` contains any query token. Scores are compared to nine decimal places,
    with ties broken by the unique ``key``. Documents are tokenised once for all queries, and their
    text is never shuffled.
    """
    terms = sorted({token for query in queries for token in tokens(query)})
    term_counts_df = written(
        _with_term_counts(repartition_if_needed(df), field, terms).select(
            key, "_length", "_sought"
        )
    )
    scorer = _build_scorer(term_counts_df, terms, None, saturation, length_weight)
    scores = (
        struct(lit(query).alias("search_text"), scorer(query).alias("score"))
        for query in dict.fromkeys(queries)
    )
    non_empty_df = term_counts_df.filter(col("_length") > 0)
    matches_df = non_empty_df.select(key, inline(array(*scores))).filter(
        col("score") > 0
    )
    totals_df = matches_df.groupBy("search_text").agg(count("*").alias("total"))
    top_df = top_per_group(
        matches_df, ["search_text"], [F.round("score", 9).desc(), key], size
    )
    return df.join(broadcast(top_df.join(totals_df, "search_text")), key)


def with_relevance(
    matches_df: DataFrame,
    corpus_df: DataFrame,
    field: str,
    query: str,
    once: str | None = None,
) -> DataFrame:
    """Add a BM25 ``_score`` to a subset of corpus rows, each containing at least one query token.

    Inverse document frequency uses the whole corpus, so scores do not depend on the subset.
    """
    terms = sorted(set(tokens(query)))
    score = _build_scorer(_with_term_counts(corpus_df, field, terms), terms, once)(
        query
    )
    return (
        _with_term_counts(matches_df, field, terms)
        .withColumn("_score", score)
        .drop("_length", "_sought")
    )


def _with_term_counts(df: DataFrame, field: str, terms: Sequence[str]) -> DataFrame:
    doc_tokens = regexp_extract_all(lower(field), lit(r"[\p{L}\p{Nd}]+"), 0)
    matched_tokens = F.filter("_tokens", lambda token: token.isin(terms))
    token_cols = {"_length": F.size("_tokens"), "_sought": matched_tokens}
    return df.withColumn("_tokens", doc_tokens).withColumns(token_cols).drop("_tokens")


def _build_scorer(
    corpus_df: DataFrame,
    terms: Sequence[str],
    once: str | None,
    saturation: float = 1.2,
    length_weight: float = 0.75,
) -> Callable[[str], Column]:
    """Compute statistics for a tokenised corpus and return a BM25 scorer for queries over ``terms``."""
    term_predicates = {
        f"n{i}": array_contains("_sought", term) for i, term in enumerate(terms)
    }
    length_counts_df = buckets(
        corpus_df, ["_length"], once=once, counts=term_predicates
    )
    sum_exprs = (
        "if(_length > 0, doc_count, 0)",
        "_length * doc_count",
        *term_predicates,
    )
    n_docs, n_tokens, *doc_freqs = length_counts_df.agg(
        *(sum_or_zero(F.expr(expr)) for expr in sum_exprs)
    ).first()
    idf = {
        term: math.log(1 + (n_docs - n + 0.5) / (n + 0.5))
        for term, n in zip(terms, doc_freqs)
    }
    avg_doc_length = n_tokens / n_docs if n_docs else 1
    length_norm = 1 - length_weight + length_weight * col("_length") / avg_doc_length

    def score_term(term: str) -> Column:
        term_freq = F.size("_sought") - F.size(array_remove("_sought", term))
        return idf[term] * term_freq / (term_freq + saturation * length_norm)

    return lambda query: sum(map(score_term, sorted(set(tokens(query)))), lit(0.0))
