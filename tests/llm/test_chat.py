"""Tests for formatting and parsing conversations. All turns are synthetic."""

from __future__ import annotations

import random

from ledgerlight.llm.chat import (
    format_conversations,
    parse_turns,
    extract_training_targets,
)
from ledgerlight.runtime import create_local_df
from tests.llm.corpus import prose, runs_python, with_conflicting_columns
from tests.support import assert_rows, collect_rows

PART_SCHEMA = (
    "type: string, text: string, uri: string, width: int, height: int, duration_ms: int"
)


def make_messages_df(spark, turns, content_schema="text string"):
    schema = f"conv_id bigint, turn bigint, role string, {content_schema}"
    return with_conflicting_columns(create_local_df(spark, turns, schema))


def test_multimodal_parts_become_ordered_placeholders(spark):
    question = [
        {"type": "text", "text": "Compare"},
        {"type": "image", "uri": "a.png", "width": 1024, "height": 513},
        {"type": "audio", "uri": "b.wav", "duration_ms": 2001},
    ]
    answer = [
        {"type": "document", "uri": "c.pdf"},
        {"text": "<|image_1|>"},
        {"type": "video"},
    ]
    turns = [
        (1, 1, "assistant", answer),
        (1, 0, "user", question),
        (1, 2, "user", None),
    ]
    turns += [(1, 3, "user", [None])]
    messages_df = make_messages_df(
        spark, turns, f"content array<struct<{PART_SCHEMA}>>"
    )
    formatted_df = format_conversations(messages_df, "content")
    assert not runs_python(formatted_df)
    ((*_, text, loss_spans, attachments, attachment_tokens, text_tokens),) = (
        collect_rows(formatted_df)
    )
    assert text == (
        "<s>user<|says|>Compare\n<|image_1|>\n<|audio_2|></s>"
        "<s>assistant<|says|><|document_3|>\n<\\|image_1|>\n<|attachment_4|></s>"
        "<s>user<|says|></s><s>user<|says|></s>"
    )
    assert [text[span["start"] : span["end"]] for span in loss_spans] == [
        "<\\|image_1|>"
    ]
    actual = [
        (text[a["start"] : a["end"]], a["uri"], a["turn"], a["tokens"])
        for a in attachments
    ]
    assert actual == [
        ("<|image_1|>", "a.png", 0, 4 * 256),
        ("<|audio_2|>", "b.wav", 0, 3 * 25),
        ("<|document_3|>", "c.pdf", 1, 512),
        ("<|attachment_4|>", None, 1, 1),
    ]
    assert (attachment_tokens, text_tokens) == (1024 + 75 + 512 + 1, 2 + 3 + 4 * 4)


def test_adversarial_and_edge_case_turns_round_trip(spark):
    tokens = [
        *"<[\\|>/s\n😀\ufeff$",
        "<s>",
        "</s>",
        "<|says|>",
        "[INST]",
        "[/INST]",
        "/s>",
        "INST]",
    ]
    rng = random.Random(0)

    def generate_text():
        return "".join(rng.choices(tokens, k=rng.randint(0, 6)))

    turns = [
        (
            n % 150,
            n // 150,
            rng.choice(["user", "assistant", generate_text()]),
            generate_text(),
        )
        for n in range(900)
    ]
    turns += [
        (None, 0, None, None),
        (None, None, "assistant", None),
        (None, 0, "assistant", "tie"),
    ]
    turns += [(200, 1, "assistant", "twice")] * 2 + [
        (200, 0, "assistant", prose(0, 70_000))
    ]

    expected = {}
    for conv_id, _, role, text in sorted(
        turns, key=lambda t: (t[1] is None, t[1], t[2] or "")
    ):
        expected.setdefault(conv_id, []).append(
            {"role": role or "", "text": text or ""}
        )
    formatted_df = format_conversations(make_messages_df(spark, turns))
    actual = collect_rows(
        formatted_df.select(
            "conv_id", "text", parse_turns(), extract_training_targets()
        )
    )
    assert {conv_id: parsed_turns for conv_id, _, parsed_turns, _ in actual} == expected
    for _, text, parsed_turns, targets in actual:
        assert targets == [
            turn["text"] for turn in parsed_turns if turn["role"] == "assistant"
        ]
        assert (
            text.count("<s>")
            == text.count("</s>")
            == text.count("<|")
            == len(parsed_turns)
        )
        assert "[INST]" not in text and "[/INST]" not in text


def test_returns_one_row_per_conversation_regardless_of_turn_numbers(spark):
    messages_df = make_messages_df(
        spark, [(1, turn, "u", str(turn)) for turn in (None, 10**15, 1000, 999, -1)]
    )
    text = "".join(f"<s>u<|says|>{turn}</s>" for turn in (-1, 999, 1000, 10**15, None))
    assert_rows(
        format_conversations(messages_df).select("segment", "offset", "text"),
        [(0, 0, text)],
    )


def test_concatenated_segments_match_unsegmented_conversation(spark):
    parts = [{"type": "image"}, {"text": "</s> é"}]
    turns = [
        (conv_id, n, "assistant", parts)
        for conv_id in (1, None)
        for n in [*range(11), None]
    ]
    messages_df = make_messages_df(
        spark, turns, f"content array<struct<{PART_SCHEMA}>>"
    )
    unsegmented = format_conversations(messages_df, "content").first()
    rows = sorted(
        format_conversations(messages_df, "content", turns_per_segment=5).collect(),
        key=str,
    )
    for segments in (rows[:3], rows[3:]):
        assert [row.segment for row in segments] == [0, 1, 2]
        assert "".join(row.text for row in segments) == unsegmented.text
        starts = [
            row.offset + span.start for row in segments for span in row.loss_spans
        ]
        assert starts == [span.start for span in unsegmented.loss_spans]


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(make_messages_df(spark, [])).isEmpty()
