"""Test periodic runs and suffix trees against brute-force references. All texts are synthetic."""

from __future__ import annotations

import random
import re
from itertools import groupby, permutations, product
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerlight.llm.periodic_runs import find_runs, most_repeated, remove_loops
from ledgerlight.llm.suffix_trees import SuffixTrees
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import assert_rows, collect_rows


def reference_runs(words, min_words=24, min_repeats=3):
    """Find maximal runs by trying every period, and report each with its smallest period."""
    codes = np.unique(np.array(words, object), return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        matches = np.concatenate([[False], codes[period:] == codes[:-period], [False]])
        for start, stop in np.flatnonzero(np.diff(matches)).reshape(-1, 2).tolist():
            if stop - start + period >= max(min_words, min_repeats * period):
                min_periods.setdefault((start, stop - start + period), period)
    runs = ((start, length, period) for (start, length), period in min_periods.items())
    return sorted(runs, key=lambda run: (run[0], run[2]))


def reference_retained_words(words, runs):
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped]


def expected_rows(texts, *thresholds):
    for doc_id, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        retained_words = reference_retained_words(
            words, runs := reference_runs(words, *thresholds)
        )
        run_structs = [dict(zip(("start", "length", "period"), run)) for run in runs]
        yield doc_id, len(words), run_structs, len(retained_words), " ".join(
            retained_words
        )


@given(st.lists(st.lists(st.integers(1, 3), max_size=25), min_size=1, max_size=3))
def test_suffix_trees_compute_ranks_and_longest_common_prefixes(texts):
    texts = [[*text, 0] for text in texts]
    suffixes = [
        (text_id, text[i:])
        for text_id, text in enumerate(texts)
        for i in range(len(text))
    ]
    bounds = np.cumsum([0, *map(len, texts)])
    trees = SuffixTrees(np.array([suffix[0] for _, suffix in suffixes]), bounds)
    assert [suffixes[position] for position in np.argsort(trees.rank)] == sorted(
        suffixes
    )
    for _, positions in groupby(
        range(len(suffixes)), lambda position: suffixes[position][0]
    ):
        pairs = np.array(list(permutations(positions, 2)), int).reshape(-1, 2)
        lcp_lengths = [
            len(commonprefix([suffixes[left][1], suffixes[right][1]]))
            for left, right in pairs
        ]
        assert trees.extension(*pairs.T).tolist() == lcp_lengths


def test_runs_match_reference_for_all_short_binary_texts(spark):
    texts = [
        " ".join(words) for size in range(11) for words in product("ab", repeat=size)
    ]
    runs_df = find_runs(documents(spark, enumerate(texts)), min_words=1, min_repeats=2)
    assert_rows(runs_df, expected_rows(enumerate(texts), 1, 2))


def test_handles_nested_and_overlapping_runs_and_edge_case_rows(spark):
    rng = random.Random(3)

    def make_nested_repeats(depth):
        if depth == 0:
            return rng.choices(["a", "b", "A", "é\xa0", "\0"], k=rng.randint(1, 5))
        return (
            make_nested_repeats(depth - 1)
            + make_nested_repeats(depth - 1)[: rng.randrange(9)]
        ) * rng.randint(1, 5)

    previous_word, fibonacci_word = ["b"], ["a"]
    while len(fibonacci_word) < 600:
        previous_word, fibonacci_word = fibonacci_word, fibonacci_word + previous_word
    word_lists = [
        fibonacci_word,
        *(make_nested_repeats(3) + make_nested_repeats(2) for _ in range(60)),
    ]
    texts = [
        (i, rng.choice([" ", "\n", " \t\v"]).join(words))
        for i, words in enumerate(word_lists)
    ]
    texts += EDGE_CASE_ROWS[:-1]
    assert_rows(find_runs(documents(spark, texts)), expected_rows(texts))


def test_very_long_texts_are_not_truncated(spark):
    chapter = prose(1, 30_000)
    texts = [
        (1, "la " * 200_000),
        (2, f"once {chapter} {chapter} {chapter} end"),
        EDGE_CASE_ROWS[-1],
    ]
    assert_rows(
        find_runs(documents(spark, texts)).select("doc_id", "runs", "collapsed"),
        [
            (1, [{"start": 0, "length": 200_000, "period": 1}], "la"),
            (
                2,
                [{"start": 1, "length": 90_000, "period": 30_000}],
                f"once {chapter} end",
            ),
            (EDGE_CASE_ROWS[-1][0], [], EDGE_CASE_ROWS[-1][1]),
        ],
    )


def test_most_repeated_breaks_ties_by_earliest_run(spark):
    texts = [(1, "a b a b x c d c d c d y e e e"), (2, "nothing repeats")]
    runs_df = find_runs(documents(spark, texts), min_words=1, min_repeats=2)
    assert_rows(
        runs_df.select("doc_id", most_repeated()),
        [(1, {"start": 5, "length": 6, "period": 2}), (2, None)],
    )


def test_empty_input_has_no_runs_and_min_repeats_of_one_raises(spark):
    assert collect_rows(find_runs(documents(spark, []))) == []
    with pytest.raises(ValueError):
        find_runs(documents(spark, []), min_repeats=1)


def test_remove_loops_preserves_whitespace_and_columns(spark):
    def collapse_runs(text):
        spaced_words = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+", text)
        runs = reference_runs(
            [word.lstrip(" \t\n\v\f\r") for word in spaced_words], 4, 2
        )
        return (
            "".join(reference_retained_words(spaced_words, runs))
            + text[len("".join(spaced_words)) :]
        )

    rng = random.Random(4)
    parts = ["a ", "a\n", "é\xa0\t", "b", " ", "\r\n\r\n"]
    texts = [(i, "".join(rng.choices(parts, k=rng.randrange(60)))) for i in range(200)]
    texts += [(200, "  Title\n\nla la\tla\nla la\n\n    end\n"), *EDGE_CASE_ROWS[:-1]]
    cleaned = remove_loops(docs := documents(spark, texts), min_words=4, min_repeats=2)
    assert cleaned.columns == docs.columns
    assert collapse_runs(texts[200][1]) == "  Title\n\nla\n\n    end\n"
    assert_rows(
        cleaned.select("doc_id", "text"),
        [(i, t and collapse_runs(t)) for i, t in texts],
    )
    assert collect_rows(remove_loops(documents(spark, []))) == []
