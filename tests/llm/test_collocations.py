"""Tests for phrase counts and collocations against brute-force counts. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from ledgerlight.llm import phrase_graph
from ledgerlight.llm.collocations import (
    mine_collocations,
    score_phrases,
    get_top_collocations,
)
from ledgerlight.llm.phrase_graph import PhraseGraph, build_graph, phrase_counts
from ledgerlight.llm.reports import top_collocations
from ledgerlight.runtime import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, with_conflicting_columns
from tests.support import assert_rows, collect_rows


def corpus(spark, texts):
    return with_conflicting_columns(
        create_local_df(spark, texts, "lang string, text string").coalesce(2)
    )


def generate_repetitive_texts(seed, n_texts=120):
    """Generate texts with a small vocabulary and frequent delimiters.

    This makes phrases repeat, overlap and end at segment boundaries in many combinations.
    """
    rng = random.Random(seed)
    tokens = ["a ", "a ", "a ", "b\t", "C  ", "É ", "x\0y ", ". ", ",", "\r\n"]
    tokens, langs = [*tokens, "in the long run of it "], ["en", "en", "d e", "", None]
    return [
        (rng.choice(langs), "".join(rng.choices(tokens, k=rng.randrange(60))))
        for _ in range(n_texts)
    ]


def reference_ngram_counts(texts, max_order=5):
    counts = Counter()
    for lang, text in texts:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            counts[lang, ()] += len(words)
            for size in range(1, max_order + 1):
                counts.update(
                    (lang, phrase) for phrase in zip(*(words[i:] for i in range(size)))
                )
    return counts


def reference_scores(counts, min_count, absorbed_pct=100):
    frequent = {
        key: n for key, n in counts.items() if n >= min_count and len(key[1]) > 1
    }
    subsumed = {
        (lang, words[start:stop])
        for (lang, words), n in frequent.items()
        for start in range(len(words))
        for stop in range(start + 2, len(words) + (start > 0))
        if 100 * n >= absorbed_pct * counts[lang, words[start:stop]]
    }
    for lang, words in frequent.keys() - subsumed:
        n, total = counts[lang, words], counts[lang, ()]
        splits = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        left, right = min(
            splits, key=lambda split: 1000 * n * total // (split[0] * split[1])
        )
        yield lang, " ".join(words), n, left, right, total, 1000 * n * total // (
            left * right
        )


def test_compacts_only_non_branching_paths(spark):
    texts = [("en", "a b c d e f g. A b c d e f g. a b c x. hi, hi"), ("de", "a b c d")]
    graph = build_graph(corpus(spark, texts).coalesce(1), "lang", order=3)
    assert_rows(
        graph.paths,
        [
            ("en", "a b c", 3, 3, 0),
            ("en", "b c d e f g", 6, 2, 2),
            ("en", "b c x", 3, 1, 1),
            ("en", "hi", 1, 2, 2),
            ("de", "a b c d", 4, 1, 1),
        ],
    )


@pytest.mark.parametrize(
    ("order", "min_count", "edges_per_shard"), [(5, 1, 9999), (2, 3, 40)]
)
def test_graph_phrase_counts_match_brute_force(
    spark, order, min_count, edges_per_shard
):
    texts = [(lang or "und", text) for lang, text in generate_repetitive_texts(order)]
    subgraphs = [build_graph(corpus(spark, texts[i::2]), "lang", order) for i in (0, 1)]
    merged_graph = PhraseGraph(subgraphs[0].paths.union(subgraphs[1].paths), order)
    counts = reference_ngram_counts(texts, order).items()
    assert_rows(
        phrase_counts(merged_graph, min_count, edges_per_shard),
        [
            (lang, " ".join(ngram), len(ngram), n)
            for (lang, ngram), n in counts
            if n >= min_count
        ],
    )


def test_counts_hot_word_missed_by_sampling(spark, monkeypatch):
    monkeypatch.setattr(phrase_graph, "_MAX_CROWDED", 0)
    texts = [("en", f"the w{i} the cat") for i in range(300)]
    counts = phrase_counts(
        build_graph(corpus(spark, texts), "lang"), 300, edges_per_shard=10
    )
    assert_rows(
        counts.select("phrase", "count"),
        [("", 1200), ("the", 600), ("cat", 300), ("the cat", 300)],
    )


@pytest.mark.parametrize("absorbed_pct", [100, 60])
def test_collocations_match_brute_force(spark, absorbed_pct):
    texts = generate_repetitive_texts(1) + [("en", text) for _, text in EDGE_CASE_ROWS]
    actual_df = mine_collocations(
        corpus(spark, texts), min_count=2, absorbed_pct=absorbed_pct
    )
    assert_rows(
        actual_df, reference_scores(reference_ngram_counts(texts), 2, absorbed_pct)
    )


def test_scores_are_exact_beyond_64_bits_and_ties_break_by_byte_order(spark):
    n = 10**13 + 7
    left = 3 * 10**13 + 1
    right = 7 * 10**13 + 3
    total = 10**15 + 9
    counts = [("", 0, total), ("x", 1, left), ("é", 1, right), ("z", 1, right)]
    counts += [("x é", 2, n), ("x z", 2, n)]
    schema = "lang string, phrase string, length int, count bigint"
    scored_df = score_phrases(
        create_local_df(spark, [("en", *row) for row in counts], schema)
    )
    assert collect_rows(
        get_top_collocations(scored_df, 1).select("phrase", "score")
    ) == [("x z", 1000 * n * total // (left * right))]


@pytest.mark.parametrize("texts", [[], [(None, None), ("en", " .\t,")]])
def test_input_without_words_returns_no_collocations(spark, texts):
    assert (
        collect_rows(mine_collocations(corpus(spark, texts).drop("lang"), min_count=1))
        == []
    )


def test_report_ranks_collocations_per_language(spark, typical_export):
    docs_table = pq.read_table(
        f"{typical_export}/documents.parquet", columns=["lang", "text"]
    )
    scores = reference_scores(reference_ngram_counts(collect_rows(docs_table)), 100)
    ranks, expected = Counter(), []
    for lang, *rest in sorted(
        scores, key=lambda row: (-row[-1], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        expected += [(lang, ranks[lang], *rest)] * (ranks[lang] <= 2000)
    assert expected
    assert_rows(top_collocations(spark, typical_export), expected)
