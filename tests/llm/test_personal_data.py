"""Test PII format matching against Python regexes, and identifier discovery on injected contexts.

All addresses and numbers are synthetic.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from ledgerlight.llm import personal_data
from ledgerlight.llm.personal_data import (
    find_personal_data,
    mask_personal_data,
    score_graph,
)
from ledgerlight.llm.reports import personal_data_spans
from ledgerlight.runtime import create_local_df, written
from tests.llm.corpus import EDGE_CASE_ROWS, documents, runs_python
from tests.support import assert_rows, collect_rows, read_stored_records


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(spans_df, discovered):
    return [
        (
            doc_id,
            [
                (s["kind"], s["start"], s["end"])
                for s in spans
                if s["discovered"] == discovered
            ],
        )
        for doc_id, spans, _ in collect_rows(spans_df)
    ]


def test_report_matches_reference_regexes(spark, typical_export):
    expected = []
    for doc in read_stored_records(typical_export, "documents"):
        spans = reference_spans(doc["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_FORMATS]
        expected.append(
            (
                doc["doc_id"],
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert_rows(
        personal_data_spans(spark, typical_export).drop("n_discovered"), expected
    )


def test_finds_adjacent_overlapping_and_edge_case_matches_without_python_udfs(
    spark, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        personal_data, "written", lambda df: plans.append(df) or written(df)
    )
    parts = [
        *"..@@ -+(_a1é😀",
        "a@b.c",
        "1.2",
        "255.256",
        "0000000000001",
        "4111 1111 1111 1111",
    ]
    rng = random.Random(0)
    texts = [
        (n, "".join(rng.choices(parts, k=rng.randint(1, 14))))
        for n in range(1000, 2500)
    ]
    texts += EDGE_CASE_ROWS + [
        (None, "+1 (555) 010-0000"),
        (5, "10.0.0.1"),
        (5, "10.0.0.1"),
    ]
    spans_df = find_personal_data(documents(spark, texts))
    expected = [(doc_id, reference_spans(text)) for doc_id, text in texts]
    assert sorted(collect_spans(spans_df, False), key=str) == sorted(expected, key=str)
    assert not any(map(runs_python, [*plans, spans_df]))


def test_long_runs_and_many_matches_take_linear_time(spark):
    texts = [
        (1, "a" * 300_000 + " @ x@y.z"),
        (2, "1 " * 150_000 + "2" * 300_000),
        (3, "a@" + "b." * 100_000 + "c"),
        (4, "é 10.0.0.1" * 20_000),
    ]
    spans_by_doc_id = dict(
        collect_spans(find_personal_data(documents(spark, texts)), False)
    )
    assert (
        spans_by_doc_id[1] == [("email", 300_003, 300_008)] and spans_by_doc_id[2] == []
    )
    assert spans_by_doc_id[3] == [("email", 0, 200_003)]
    assert spans_by_doc_id[4] == [
        ("ip", offset + 2, offset + 10) for offset in range(0, 200_000, 10)
    ]


def test_patterns_discover_unseen_identifiers_over_two_hops(spark):
    first_hop = [f"020 555 {n:04d}" for n in range(12)]
    discovery_texts = [f"please ring me on {number} today" for number in first_hop]
    discovery_texts += [f"her fax is {number}." for number in [*first_hop, "555-0199"]]
    discovery_texts += [f"member no. MB-{n:05d} left" for n in range(9)]
    background_texts = [
        f"please ring me on +31 20 555 {n:04d} today" for n in range(100, 220)
    ]
    background_texts += [f"order {n:07d} has shipped" for n in range(20)]
    # A single seed value is not enough to support a pattern, however often it is duplicated.
    background_texts += ["ticket +31 20 555 0100 closed"] * 50 + [
        "ticket 20240131 closed"
    ]
    texts = list(enumerate(discovery_texts + background_texts))
    members = [("member", f"MB-{n:05d}") for n in range(8)] + [(None, None)]
    seeds = create_local_df(spark, members, "kind string, value string")

    def discover_identifiers(**options):
        doc_spans = collect_spans(
            find_personal_data(documents(spark, texts), seeds, **options), True
        )
        return {
            (kind, texts[n][1][start:end])
            for n, spans in doc_spans
            for kind, start, end in spans
        }

    expected_first_hop = {("phone", number) for number in first_hop} | {
        *members[:8],
        ("member", "MB-00008"),
    }
    assert discover_identifiers(max_hops=1) == expected_first_hop
    assert discover_identifiers() == expected_first_hop | {("phone", "555-0199")}


def test_scores_match_reference_fixed_point_over_many_hops(spark):
    """Each pattern matches all of the previous pattern's values plus one new value."""
    edges = [(f"p{hop}", f"v{n}") for hop in range(8) for n in range(4 + hop)]
    edges += [
        ("mixed", value)
        for value in ("v0", "v10", "w0", "w1", "w2", "w3", "w4", "w5", "x")
    ]
    seeds = {
        **{f"v{n}": "phone" for n in range(3)},
        **{f"w{n}": "card" for n in range(6)},
    }
    degrees = Counter(pattern for pattern, _ in edges)
    scores = dict.fromkeys(seeds.items(), 1.0)
    for _ in range(200):
        for kind in ("phone", "card"):
            support = Counter()
            for pattern, value in edges:
                support[pattern] += scores.get((value, kind), 0) / (
                    degrees[pattern] + 2
                )
            for pattern, value in edges:
                if support[pattern] >= 0.49 and value not in seeds:
                    scores[value, kind] = max(
                        scores.get((value, kind), 0), support[pattern]
                    )
    ranked = sorted(
        (confidence, kind, value) for (value, kind), confidence in scores.items()
    )
    expected = {
        value: (pytest.approx(score, abs=2e-4), kind) for score, kind, value in ranked
    }

    edges_df = create_local_df(spark, edges, "pattern string, value string")
    seeds_df = create_local_df(spark, seeds.items(), "value string, kind string")
    scores_df = score_graph(edges_df, seeds_df, min_confidence=0.49)
    assert {value: tuple(rest) for value, *rest in collect_rows(scores_df)} == expected
    assert {"v9", "x"} <= expected.keys()


def test_custom_identifier_pattern_discovers_short_values(spark):
    texts = [(n, f"my pin is {n}00") for n in range(10)]
    seeds = create_local_df(
        spark, [("pin", f"{n}00") for n in range(9)], "kind string, value string"
    )
    spans_df = find_personal_data(
        documents(spark, texts), seeds, max_hops=1, identifier="[0-9]{3}"
    )
    assert dict(collect_spans(spans_df, True))[9] == [("pin", 10, 13)]


def test_masking_covers_overlapping_and_discovered_spans(spark, either_path):
    seed_rows = [(n, f"é mail to user{n}@example.test") for n in range(9)]
    nonstandard_rows = [
        (None, "é mail to ada [at] example (dot) test"),
        (9, "+4111 1111 1117 or 1.2.3.4"),
    ]
    docs = documents(spark, seed_rows + nonstandard_rows + EDGE_CASE_ROWS)
    assert_rows(
        mask_personal_data(docs, find_personal_data(docs), "#").select(
            "doc_id", "text"
        ),
        [
            *((n, "é mail to #") for n in [*range(9), None]),
            (9, "# or #"),
            *EDGE_CASE_ROWS,
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).isEmpty()
