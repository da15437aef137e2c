"""Tests for phrase search and contamination detection against a brute-force scan."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from ledgerlight.llm.decontamination import detect_contamination, decontaminate
from ledgerlight.llm.positional_index import build_index, find_phrases, find_windows
from ledgerlight.llm.reports import benchmark_overlap
from ledgerlight.runtime import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, with_conflicting_columns
from tests.support import assert_rows, collect_rows, read_stored_records

BENCHMARK_ITEMS = [
    (2, prose(2, 30)),
    (10, prose(2, 14)),
    (10, prose(2, 14)),
    (11, "ROW, that!"),
    (12, "École"),
    (13, "école"),
    (14, None),
    (15, "..."),
    (None, "two different"),
    (16, prose(16, 13)),
]
TEXTS = [
    *EDGE_CASE_ROWS,
    (1, f"{prose(1, 9)} {prose(2, 30).replace(' ', '_')} {prose(2, 13)}"),
    (2, prose(2, 12)),
    (3, f"{prose(3, 247)} {prose(16, 13)}"),
    (4, f"{prose(3, 248)} {prose(16, 13)}"),
    (5, f"{prose(5, 70_000)} {prose(16, 13)}"),
]


def split_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def expected_verdicts(texts, items):
    ids_by_window = {}
    for item_id, text in items:
        if words := split_words(text):
            for start in range(max(len(words) - 12, 1)):
                ids_by_window.setdefault(words[start : start + 13], set()).add(item_id)
    for doc_id, text in texts:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in {len(window) for window in ids_by_window}:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in ids_by_window:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= ids_by_window[words[start : start + size]] - {None}
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def benchmark(spark, items):
    return with_conflicting_columns(
        create_local_df(spark, items, "item_id bigint, text string")
    )


def test_report_matches_brute_force(spark, sample_export):
    texts = [
        (doc["doc_id"], doc["text"])
        for doc in read_stored_records(sample_export, "documents")
    ]
    items = [
        (item["item_id"], item["text"])
        for item in read_stored_records(sample_export, "benchmark")
    ]
    expected = []
    for *counts, ids, contaminated in expected_verdicts(texts, items):
        digest = hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()
        expected.append((*counts, len(ids), digest, contaminated))
    assert_rows(benchmark_overlap(spark, sample_export), expected)


def test_handles_edge_case_rows_short_items_and_threshold_boundary(spark):
    docs_df = documents(spark, TEXTS)
    expected = list(expected_verdicts(TEXTS, BENCHMARK_ITEMS))
    assert [result[-1] for result in expected[-5:]] == [True, False, True, False, False]
    index = build_index(docs_df, shard_bytes=2_000)
    assert_rows(
        detect_contamination(index, benchmark(spark, BENCHMARK_ITEMS)).drop("row_key"),
        expected,
    )
    assert detect_contamination(index, benchmark(spark, [])).filter(
        "n_hit = 0"
    ).count() == len(TEXTS)

    clean_df = decontaminate(docs_df, benchmark(spark, BENCHMARK_ITEMS))
    assert_rows(
        clean_df,
        [row for row, result in zip(collect_rows(docs_df), expected) if not result[-1]],
    )


def test_handles_instruction_prefix_shared_by_all_items_and_many_documents(spark):
    prefix = prose(100, 40)
    items = [(n, f"{prefix} {prose(n, 15)}") for n in range(50)] + [
        (50, prefix.title())
    ]
    texts = [
        (n, f"{prefix if n % 3 else ''} {prose(n, 15 * (n % 2))}")
        for n in range(30, 70)
    ]
    actual_df = detect_contamination(
        build_index(documents(spark, texts)), benchmark(spark, items)
    )
    assert_rows(actual_df.drop("row_key"), expected_verdicts(texts, items))


def test_find_windows_searches_only_given_offsets(spark):
    index = build_index(
        documents(spark, [(1, "a b c d e"), (2, "x e"), (3, "c"), (4, "d")])
    )
    passages_df = create_local_df(
        spark,
        [(7, "A b, c d e", [0, 2, 4, 5, 99]), (8, None, [0]), (9, "x e", None)],
        "passage bigint, text string, offsets array<int>",
    )
    assert_rows(
        find_windows(index, passages_df, window_words=2).drop("row"),
        [(1, 7, 0, 0, 2), (1, 7, 2, 2, 4), (1, 7, 4, 4, 5), (2, 7, 4, 1, 2)],
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_finds_phrases_of_frequent_words_across_multiple_blocks(spark, slop):
    rng = random.Random(slop)
    texts = [
        (n, " ".join(rng.choices("aaabbcd", k=rng.randint(0, 25)))) for n in range(40)
    ]
    phrases = {" ".join(rng.choices("aabcdz", k=rng.randint(1, 5))) for _ in range(60)}

    def find_match_end(words, start, terms):
        remaining = iter(enumerate(words[start : start + len(terms) + slop], start + 1))
        ends = [
            next((end for end, word in remaining if word == term), None)
            for term in terms
        ]
        return ends[-1] if ends[0] == start + 1 else None

    expected = [
        (doc_id, phrase, start, end)
        for doc_id, text in texts
        for phrase in phrases
        for start in range(len(text.split()))
        if (end := find_match_end(text.split(), start, phrase.split()))
    ]
    index = build_index(documents(spark, texts), shard_bytes=200)
    phrases_df = create_local_df(
        spark, [(phrase,) for phrase in [*phrases, None, "?"]], "phrase string"
    )
    assert_rows(
        find_phrases(index, phrases_df, slop, block_chars=120).drop("row"), expected
    )


def test_empty_corpus_returns_no_rows(spark):
    docs_df = documents(spark, [])
    benchmark_df = create_local_df(
        spark, [("a", "some words")], "item_id string, text string"
    )
    assert detect_contamination(build_index(docs_df), benchmark_df).isEmpty()
    assert decontaminate(docs_df, benchmark_df).isEmpty()
