"""Tests for chunking, span redaction and entity detection. All personal data is synthetic."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerlight.functions.spans import ENTITY_TYPES
from ledgerlight.plans import redaction as reports
from ledgerlight.redaction.chunks import MAX_CHUNK_BYTES, chunk_documents, cut
from ledgerlight.redaction.entities import detect_entities, with_prefilter
from ledgerlight.redaction.records import redact_records
from ledgerlight.redaction.tagger import EntityTagger, train_tagger
from ledgerlight.redaction.texts import redact_spans
from ledgerlight.redaction.token_features import Tokens
from ledgerlight.runtime import create_local_df
from tests import brute_force
from tests.support import (
    make_arrow_table,
    assert_rows,
    collect_rows,
    read_stored_records,
    table,
)

SPAN_LIST_TYPE = (
    "array<struct<entity_type: string, begin_offset: int, end_offset: int>>"
)
MARKER_PATTERN = re.compile(r"\[REDACTED:([A-Z_]+)\]")


def span(entity_type, begin, end):
    return {"entity_type": entity_type, "begin_offset": begin, "end_offset": end}


def held_out(notes):
    return [
        note
        for note in notes
        if note["note_id"] % 5 == 0 and note["entities"] is not None
    ]


@given(st.text("ab \n\ré確🙂", max_size=60), st.integers(4, 12))
def test_chunking_matches_brute_force(text, max_bytes):
    assert list(cut(text, max_bytes)) == brute_force.split_chunks(text, max_bytes)


def test_chunk_documents_handles_edge_cases(spark):
    texts = [None, "", "\n", "abcd", "abcd\n", "\n\n\n\n\n\nab", "abcde", "a🙂🙂b\nc"]
    chunked = chunk_documents(
        create_local_df(spark, enumerate(texts), "id int, t string"), "t", 4
    )
    assert_rows(
        chunked,
        [
            (i, chunk_index, *chunk)
            for i, text in enumerate(texts)
            for chunk_index, chunk in enumerate(brute_force.split_chunks(text, 4))
        ],
    )


def test_case_note_chunks_match_brute_force(spark, export):
    assert_rows(
        reports.chunk_documents(spark, export),
        [
            (note["note_id"], chunk_index, *chunk)
            for note in read_stored_records(export, "case_notes")
            for chunk_index, chunk in enumerate(
                brute_force.split_chunks(note["body"], 4500)
            )
        ],
    )


def test_merges_overlapping_but_not_adjacent_spans(spark):
    spans = [
        span("AGE", 6, 8),
        span("NAME", 1, 4),
        span("ADDRESS", 3, 6),
        span("EMAIL", 0, 9),
    ]
    df = create_local_df(
        spark, [("🙂bcdefghi", spans)], f"text string, spans {SPAN_LIST_TYPE}"
    )
    result = redact_spans(df, "text", "spans").drop("spans")
    assert collect_rows(result) == [
        ("🙂[REDACTED:NAME][REDACTED:AGE]i", 2, ["AGE", "NAME"])
    ]


def test_random_span_redaction_matches_brute_force(spark):
    rng, cases, expected = random.Random(2), [], []
    for case_id in range(1500):
        length = rng.choice([0, 1, 9, 9, 9, 1023, 1024, 2048, 2500])
        text = (
            None if case_id % 50 == 0 else "".join(rng.choices("ab\n\r確🙂", k=length))
        )
        offsets = [
            None,
            -1,
            0,
            length,
            length + 1,
            1024,
            *rng.choices(range(length + 1), k=6),
        ]
        entity_types = ["NAME", "AGE", "ADDRESS", "EMAIL", None]
        sampled_types = rng.choices(entity_types, k=case_id % 14)
        spans = [
            span(entity_type, *rng.choices(offsets, k=2))
            for entity_type in sampled_types
        ]
        spans = None if case_id % 31 == 0 else [*spans, None]
        redacted_types = []
        cases.append((case_id, text, spans))
        redacted_text = brute_force.mark(text, spans, redacted_types)
        expected.append(
            (case_id, redacted_text, len(redacted_types), sorted(set(redacted_types)))
        )
    df = create_local_df(spark, cases, f"id int, text string, spans {SPAN_LIST_TYPE}")
    assert_rows(redact_spans(df, "text", "spans").drop("spans"), expected)


def test_case_note_span_redaction_matches_brute_force(spark, export):
    expected = []
    for note in read_stored_records(export, "case_notes"):
        redacted_types = []
        text = brute_force.mark(note["body"], note["entities"], redacted_types)
        expected.append((note["note_id"], text, *brute_force.totals(redacted_types)))
    assert_rows(reports.redact_spans(spark, export), expected)


def test_detector_is_accurate_on_held_out_notes(spark, sample_export, tmp_path):
    notes = read_stored_records(sample_export, "case_notes")
    detected = defaultdict(list)
    entities = reports.detect_entities(spark, sample_export, str(tmp_path))
    for note_id, *predicted in sorted(collect_rows(entities)):
        detected[note_id].append(predicted)
    for note in notes:
        boundaries = [
            offset
            for begin, end, _ in detected[note["note_id"]]
            for offset in (begin, end - 0.5)
        ]
        assert boundaries == sorted(boundaries) and all(
            0 <= offset < len(note["body"]) for offset in boundaries
        )
        assert all(
            entity_type in ENTITY_TYPES
            for _, _, entity_type in detected[note["note_id"]]
        )

    def get_char_labels(get_spans):
        return {
            (note["note_id"], offset, entity_type)
            for note in held_out(notes)
            for begin, end, entity_type in get_spans(note)
            for offset in range(begin, end)
        }

    predicted = get_char_labels(lambda note: detected[note["note_id"]])
    labelled = get_char_labels(
        lambda note: brute_force.valid_labels(note["body"], note["entities"])
    )
    precision = len(predicted & labelled) / len(predicted)
    recall = len(predicted & labelled) / len(
        {char_label[:2] for char_label in labelled}
    )
    assert precision >= 0.9 and recall >= 0.9
    reported = spark.read.parquet(str(tmp_path / "quality")).first()
    assert (reported.precision, reported.recall) == pytest.approx((precision, recall))


def test_held_out_labels_and_row_order_do_not_affect_the_detector(
    spark, tiny_export, tmp_path
):
    notes = read_stored_records(tiny_export, "case_notes")
    for note in held_out(notes):
        note["entities"] = [span("PASSWORD", 0, len(note["body"] or ""))]
    pq.write_table(
        make_arrow_table("case_notes", reversed(notes)), tmp_path / "case_notes.parquet"
    )
    original = collect_rows(reports.detect_entities(spark, tiny_export))
    assert_rows(reports.detect_entities(spark, str(tmp_path)), original)


def test_saved_detector_generalises_and_skips_clean_chunks(spark, tmp_path):
    names = [
        stem + suffix
        for stem in ("Ar", "Bel", "Cor", "Dun")
        for suffix in ("a", "en", "ix")
    ]
    examples = [
        {"body": f"We met {name} today.", "entities": [span("NAME", 7, 7 + len(name))]}
        for name in names
    ]
    edge_cases = [
        {"body": None, "entities": []},
        {"body": "", "entities": [None]},
        {"body": "Zed"},
    ]
    model_path = str(tmp_path / "model")
    train_tagger(
        table(spark, "case_notes", examples + edge_cases),
        "body",
        "entities",
        model_path,
    )
    tagger = EntityTagger.load(spark, model_path)
    chunks = ["We met today.", "We met Quorra today.", " ", "\0"]
    assert list(tagger(chunks)) == [(1, "NAME", 7, 13)]
    assert len(tagger.doubtful_tokens(Tokens(["We met today."]))) == 0


def test_prefilter_keeps_labelled_chunks_and_skips_most_clean_ones(
    spark, sample_export
):
    flags = {
        (note_id, offset): flag
        for note_id, _, offset, flag in collect_rows(
            reports.prefilter_chunks(spark, sample_export)
        )
    }
    positive_flags, clean_flags = [], []
    for note in held_out(read_stored_records(sample_export, "case_notes")):
        labels = brute_force.valid_labels(note["body"], note["entities"])
        for offset, chunk in brute_force.split_chunks(note["body"], MAX_CHUNK_BYTES):
            if any(
                begin < offset + len(chunk) and offset < end for begin, end, _ in labels
            ):
                positive_flags.append(flags[note["note_id"], offset])
            elif not note["entities"]:
                clean_flags.append(flags[note["note_id"], offset])
    assert positive_flags.count(False) <= max(2, 0.02 * len(positive_flags))
    assert clean_flags.count(True) <= max(3, 0.25 * len(clean_flags))


def test_custom_detector_receives_only_flagged_chunks(spark):
    def expensive_detector(chunks):
        assert all("Quorra" in chunk for chunk in chunks)
        return [(chunk_index, "NAME", 0, 6) for chunk_index in range(len(chunks))]

    detector = with_prefilter(
        expensive_detector, lambda chunks: ["Q" in chunk for chunk in chunks]
    )
    notes = create_local_df(
        spark, enumerate(["clean", "Quorra", None, "ok"]), "id int, body string"
    )
    assert_rows(
        detect_entities(notes.coalesce(1), "body", detector), [(1, "NAME", 0, 6)]
    )


def test_training_set_size_is_limited_only_by_max_texts(spark, tmp_path):
    notes = table(
        spark, "case_notes", [{"body": f"met n{i}", "entities": []} for i in range(30)]
    )
    for max_texts, expected_count in ((4, 4), (100, 30)):
        train_tagger(
            notes,
            "body",
            "entities",
            str(tmp_path / str(max_texts)),
            max_texts=max_texts,
        )
        assert (
            max(pq.read_table(tmp_path / str(max_texts))["NONE"].to_pylist())
            == expected_count
        )


def test_detector_without_training_labels_finds_no_entities(spark, tmp_path):
    notes = table(spark, "case_notes", [{"note_id": 1, "body": "We met Quorra."}])
    tagger = train_tagger(notes, "body", "entities", str(tmp_path / "model"))
    assert detect_entities(notes, "body", tagger).isEmpty()


def test_second_stage_passes_all_masked_chunks_to_custom_detector(spark):
    def find_quorra(chunks):
        for chunk_index, chunk in enumerate(chunks):
            assert len(chunk.encode()) <= MAX_CHUNK_BYTES and "ada@" not in chunk
            yield from (
                (chunk_index, "NAME", *match.span())
                for match in re.finditer("Quorra", chunk)
            )

    long_text = "é Quorra " * 3000 + "ada@b.test"
    df = create_local_df(
        spark,
        [(long_text, ["Quorra", None]), (None, None)],
        "text string, more array<string>",
    )
    redacted_text = long_text.replace("Quorra", "[REDACTED:NAME]").replace(
        "ada@", "a***@"
    )
    assert_rows(
        redact_records(df, detector=find_quorra),
        [
            (
                redacted_text,
                ["[REDACTED:NAME]", None],
                1,
                ["email"],
                3001,
                3002,
                ["NAME", "email"],
            ),
            (None, None, 0, [], 0, 0, []),
        ],
    )


def test_two_stage_redaction_of_case_notes(spark, export):
    notes = read_stored_records(export, "case_notes")
    results = {
        row[0]: row[1:] for row in collect_rows(reports.redact_two_stage(spark, export))
    }
    assert len(results) == len(notes)
    for note in notes:
        text, *redaction_stats = results[note["note_id"]]
        stage1_types = []
        stage2_types = MARKER_PATTERN.findall(text or "")
        masked = brute_force.mask(note["body"], stage1_types)
        combined_totals = brute_force.totals(stage1_types + stage2_types)
        assert redaction_stats == [
            *brute_force.totals(stage1_types),
            len(stage2_types),
            *combined_totals,
        ]
        assert (text is None) == (masked is None)
        offset = 0
        for segment in MARKER_PATTERN.split(text or "")[::2]:
            offset = (masked or "").index(segment, offset) + len(segment)


def test_two_stage_redaction_removes_held_out_entities_without_over_redacting(
    spark, sample_export
):
    texts = {
        row[0]: row[1]
        for row in collect_rows(reports.redact_two_stage(spark, sample_export))
    }
    redacted_flags = []
    unlabelled_chars = 0
    retained_chars = 0
    for note in held_out(read_stored_records(sample_export, "case_notes")):
        body, text = note["body"] or "", texts[note["note_id"]] or ""
        labels = set(brute_force.valid_labels(body, note["entities"]))
        redacted_flags += [
            text.count(body[begin:end]) < body.count(body[begin:end])
            for begin, end, _ in labels
        ]
        labelled_offsets = {
            offset for begin, end, _ in labels for offset in range(begin, end)
        }
        unlabelled_chars += len(brute_force.mask(body)) - len(labelled_offsets)
        retained_chars += len(MARKER_PATTERN.sub("", text))
    assert sum(redacted_flags) >= 0.9 * len(redacted_flags)
    assert 0.97 * unlabelled_chars <= retained_chars <= 1.01 * unlabelled_chars
