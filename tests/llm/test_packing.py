"""Test tokenized pieces against the reference tokenizer and check sequence packing invariants."""

from __future__ import annotations

import json
import random
import struct
import zlib
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerlight.llm.encoder import Encoder, read_tokenizer, get_tokenizer_path
from ledgerlight.llm.packing import assemble_sequences, tokenize_and_split, pack
from ledgerlight.llm.reports import packed_pieces
from ledgerlight.runtime import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import assert_rows, collect_rows, read_stored_records

FRAGMENTS = [
    *" \n\t\r.,!$:'sAé1Σ\0\x1c\x85\xa0\u0301\u2003\u3000\u1680漢😀",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def words():
    return get_tokenizer_path("word_bpe_49k.json")


def expected_pieces(path, texts, capacity):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            checksum = zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk))
            yield doc_id, piece, start, len(chunk), checksum, chunk


def encode_by_segments(encoder, texts):
    _, ids, offsets = encoder.segments(pa.array(["ahead", *texts])[1:])
    return [
        ids[start:end].flatten().to_pylist() for start, end in zip(offsets, offsets[1:])
    ]


def sequence_lengths(packed, capacity):
    lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed.select("sequence_id", "offset", "length"))
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_segmented_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr("ledgerlight.llm.encoder._REMEMBERED_SEGMENTS", 100)
    encoder = Encoder(read_tokenizer(get_tokenizer_path(name)))

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text()
        )
    )
    def check(texts):
        assert encode_by_segments(encoder, texts) == encoder.ids(texts)

    check()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_segmented_encoding_preserves_token_ids_of_plain_words(name):
    encoder = Encoder(read_tokenizer(get_tokenizer_path(name)))
    templates = (" {}", "\n{}s", " Z{}", " {0}{0}é", " a{}a")
    texts = [
        template.format(chr(code_point))
        for template in templates
        for code_point in range(0x520)
    ]
    assert encode_by_segments(encoder, texts) == encoder.ids(texts)


def test_rejects_tokenizer_that_adds_prefix_space(tmp_path):
    definition = json.loads(
        Path(get_tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    definition["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="across words"):
        read_tokenizer(str(tmp_path / "prefixed.json"))


def test_report_packs_all_pieces_with_high_utilization(spark, typical_export, words):
    texts = [
        (doc["doc_id"], doc["text"])
        for doc in read_stored_records(typical_export, "documents")
    ]
    packed = packed_pieces(spark, typical_export)
    expected = [piece[:5] for piece in expected_pieces(words, texts, 2048)]
    assert_rows(packed.drop("sequence_id", "offset"), expected)
    lengths = sequence_lengths(packed, 2048)
    assert sum(lengths) > 0.99 * 2048 * len(lengths)


def test_edge_case_rows_round_trip_through_packing(spark, words):
    texts = [*EDGE_CASE_ROWS, (1, "a " * 510), (2, "a " * 511), (3, "a " * 512)]
    packed = pack(
        tokenize_and_split(documents(spark, texts), words, capacity=512), capacity=512
    )
    unpacked = [
        (doc_id, ids[start:end])
        for _, ids, doc_ids, offsets in collect_rows(assemble_sequences(packed))
        for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], None])
    ]
    expected = [(piece[0], piece[5]) for piece in expected_pieces(words, texts, 512)]
    assert sorted(unpacked, key=str) == sorted(expected, key=str)


def test_underfull_bins_merge_over_several_levels(spark):
    rng = random.Random(0)
    items = [(n, rng.choice([1, 2, 3, 3, 5, 61])) for n in range(300)]
    items_df = with_conflicting_columns(
        create_local_df(spark, items, "item bigint, length bigint")
    )
    packed = pack(items_df, capacity=100, items_per_group=20, fan_in=2)
    assert_rows(packed.select("item", "length"), items)
    assert (
        len(sequence_lengths(packed, 100))
        <= sum(length == 61 for _, length in items) + 1
    )

    unit_items_df = create_local_df(spark, [(1,)] * 200, "length bigint")
    assert sequence_lengths(
        pack(unit_items_df, 200, items_per_group=20, fan_in=3), 200
    ) == [200]


def test_input_fitting_one_task_is_split_into_groups_and_merged(spark):
    unit_items_df = create_local_df(
        spark, [(n, 1) for n in range(1_200)], "n bigint, length bigint"
    )
    packed = pack(unit_items_df, 1_200)
    assert sequence_lengths(packed, 1_200) == [1_200]
    # A single group would have preserved the input order of equal-length items.
    assert not packed.filter("n != offset").isEmpty()


def test_null_and_negative_lengths_count_as_zero_and_oversized_items_raise(spark):
    items_df = create_local_df(spark, [(None,), (-4,), (10,)], "length bigint")
    assert_rows(
        pack(items_df, 10).select("length", "offset"), [(10, 0), (None, 10), (-4, 10)]
    )
    with pytest.raises(ValueError, match="does not fit"):
        pack(items_df, 9)


def test_single_group_matches_best_fit_decreasing(spark):
    lengths = random.Random(5).choices(range(7, 71), k=300)
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in bin_loads if load + length <= 100), default=0
        )
        if best_fit_load:
            bin_loads.remove(best_fit_load)
        bin_loads.append(best_fit_load + length)
    packed = pack(create_local_df(spark, zip(lengths), "length bigint"), capacity=100)
    assert_rows(
        packed.groupBy("sequence_id").sum("length").drop("sequence_id"), zip(bin_loads)
    )
