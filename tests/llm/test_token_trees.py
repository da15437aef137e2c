"""Test incremental token counts against a full re-encode of the text, using synthetic edits."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

from ledgerlight.llm import token_trees
from ledgerlight.llm.encoder import get_tokenizer_path
from ledgerlight.llm.token_trees import apply_edits, attach_edits, build_trees
from ledgerlight.runtime import create_local_df, written
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, with_conflicting_columns
from tests.support import assert_rows, collect_rows

FRAGMENTS = [
    *"    \n\t.,'s1Σ\xa0\u0301\u2003漢😀",
    "the",
    " word",
    "'ll",
    "<|endoftext|>",
]


def make_edits_df(spark, edits):
    schema = "doc_id bigint, revision int, start bigint, end bigint, replacement string"
    return with_conflicting_columns(create_local_df(spark, edits, schema))


def reference_apply_edits(text, edits):
    for *_, start, end, replacement in edits:
        if start is not None and end is not None:
            start = min(max(start, 0), len(text))
            text = text[:start] + (replacement or "") + text[max(end, start) :]
    return text


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_stay_exact_over_two_batches_of_edits(spark, name):
    path = get_tokenizer_path(name)
    rng = random.Random(name)
    tokenizer = Tokenizer.from_file(path)

    def random_text(max_fragments):
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))

    def count_tokens(text):
        return len(tokenizer.encode(text, add_special_tokens=False).ids)

    texts = EDGE_CASE_ROWS + [(n, random_text(400)) for n in range(150)]
    trees, texts = build_trees(documents(spark, texts), path), [
        (n, t or "") for n, t in texts
    ]
    assert_rows(
        trees.select("doc_id", "n_tokens"),
        [(n, count_tokens(text)) for n, text in texts],
    )
    for _ in range(2):
        edits = {
            n: [
                (
                    n,
                    revision,
                    start,
                    start + rng.choice([-1, 0, 1, 2, 9, 300]),
                    random_text(size),
                )
                for revision, size in enumerate(rng.choices([0, 1, 3, 200], k=12))
                for start in [rng.randint(-2, len(text) + 2)]
            ]
            for n, text in texts
            if n not in (None, 7)
        }
        edits[8] += [
            (8, 20, None, 3, "skipped"),
            (8, 21, 0, 3, None),
            (8, 22, 0, 10**12, ""),
        ]
        edit_rows = [edit for doc_edits in edits.values() for edit in doc_edits]
        edits_df = make_edits_df(
            spark, [*edit_rows, edit_rows[0], (None, 0, 0, 1, "nobody's")]
        )
        trees = written(
            apply_edits(attach_edits(with_conflicting_columns(trees), edits_df), path)
        )
        changes = [
            (n, text, reference_apply_edits(text, edits.get(n, [])))
            for n, text in texts
        ]
        assert_rows(
            trees.select("doc_id", "text", "n_tokens", "added_tokens"),
            [
                (n, new, count_tokens(new), count_tokens(new) - count_tokens(old))
                for n, old, new in changes
            ],
        )
        texts = [(n, new) for n, _, new in changes]

    for text, *sum_trees in collect_rows(
        trees.select("text", "char_sums", "token_sums")
    ):
        assert sum_trees[0][1] == len(text)
        for sums in sum_trees:
            assert all(
                sums[n] == sums[2 * n] + sums[2 * n + 1]
                for n in range(1, len(sums) // 2)
            )


def test_small_edit_reencodes_only_a_small_region(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    trees = build_trees(
        documents(spark, [(1, prose(1, 20_000)), (2, "untouched")]), path
    )
    edited_df = apply_edits(
        attach_edits(trees, make_edits_df(spark, [(1, 0, 9000, 9004, "x")])), path
    )
    encoded_chars = dict(collect_rows(edited_df.select("doc_id", "encoded_chars")))
    assert 0 < encoded_chars[1] < 300 and encoded_chars[2] == 0


def test_unedited_rows_skip_python_processing(spark, monkeypatch):
    path = get_tokenizer_path("byte_bpe_50k.json")
    trees = written(build_trees(documents(spark, [(1, "left alone")]), path))
    monkeypatch.setattr(token_trees, "_edited", None)
    result_df = apply_edits(
        attach_edits(trees, make_edits_df(spark, [(2, 0, 0, 1, "x")])), path
    )
    assert collect_rows(result_df.select("text", "n_tokens", "added_tokens")) == [
        ("left alone", 2, 0)
    ]


def test_empty_table(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    trees = attach_edits(
        build_trees(documents(spark, []), path), make_edits_df(spark, [])
    )
    assert apply_edits(trees, path).isEmpty()
