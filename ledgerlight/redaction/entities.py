"""Run an entity detector over full texts and evaluate it against ground-truth labels."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import compress, islice
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, count, inline, isnotnull
from pyspark.sql.pandas.types import from_arrow_type

from ledgerlight.functions.columns import ColumnOrName
from ledgerlight.functions.measures import sum_or_zero
from ledgerlight.functions.spans import ENTITY_TYPES, filter_valid_spans
from ledgerlight.redaction.chunks import cut

# A detector takes text chunks and yields (chunk index, entity type, begin, end).
Detector = Callable[[Sequence[str]], Iterable[tuple[int, str, int, int]]]

# A prefilter takes text chunks and returns whether each should be passed to the detector.
Prefilter = Callable[[Sequence[str]], Iterable[bool]]

_CHUNKS_PER_CALL = 512

# Split long lines at sentence or word boundaries to keep entities intact.
_CHUNK_SEPARATORS = (b"\n", b". ", b" ")

_SPAN_TYPE = pa.struct(
    [
        ("entity_type", pa.string()),
        ("begin_offset", pa.int32()),
        ("end_offset", pa.int32()),
    ]
)


def iter_chunk_batches(
    texts: Iterable[str | None],
) -> Iterator[tuple[tuple, tuple, tuple]]:
    """Split texts to fit a detector and yield batches of (text indices, offsets, chunks)."""
    indexed_chunks = (
        (text_idx, offset, chunk)
        for text_idx, text in enumerate(texts)
        for offset, chunk in cut(text or "", breaks=_CHUNK_SEPARATORS)
    )
    while batch := list(islice(indexed_chunks, _CHUNKS_PER_CALL)):
        yield tuple(zip(*batch))


def with_prefilter(detector: Detector, prefilter: Prefilter) -> Detector:
    """Wrap an expensive detector so it runs only on the chunks flagged by a cheap prefilter."""

    def detect(chunks: Sequence[str]) -> Iterator[tuple[int, str, int, int]]:
        if flagged_indices := list(compress(range(len(chunks)), prefilter(chunks))):
            for idx, *entity in detector(
                [chunks[chunk_idx] for chunk_idx in flagged_indices]
            ):
                yield flagged_indices[idx], *entity

    return detect


def may_contain_entities(chunk: ColumnOrName, prefilter: Prefilter) -> Column:
    """Apply a prefilter to a column of chunks. The boolean result is never null."""

    def apply_prefilter(chunks: pa.Array) -> pa.Array:
        texts = chunks.fill_null("").to_pylist()
        batches = (
            texts[i : i + _CHUNKS_PER_CALL]
            for i in range(0, len(texts), _CHUNKS_PER_CALL)
        )
        return pa.array(
            [bool(flag) for batch in batches for flag in prefilter(batch)], pa.bool_()
        )

    return arrow_udf(apply_prefilter, "boolean")(chunk)


def detect_spans(text: ColumnOrName, detector: Detector, nesting: int = 0) -> Column:
    """Detect entity spans in a text column, or in each string of a nested array column."""
    return_type = pa.list_(_SPAN_TYPE)
    for _ in range(nesting):
        return_type = pa.list_(return_type)

    def detect(values: pa.Array) -> pa.Array:
        texts, spans = [], []

        def init_span_lists(value: Any, depth: int) -> list:
            if depth:
                return [init_span_lists(item, depth - 1) for item in value or ()]
            texts.append(value)
            spans.append([])
            return spans[-1]

        nested_spans = init_span_lists(values.to_pylist(), nesting + 1)
        for text_indices, offsets, chunks in iter_chunk_batches(texts):
            for idx, entity_type, begin, end in detector(chunks):
                spans[text_indices[idx]].append(
                    (entity_type, offsets[idx] + begin, offsets[idx] + end)
                )
        return pa.array(nested_spans, return_type)

    return arrow_udf(detect, from_arrow_type(return_type))(text)


def detect_entities(df: DataFrame, text: str, detector: Detector) -> DataFrame:
    """Explode a text column into one row per detected entity, dropping the text."""
    return df.select(*df.drop(text).columns, inline(detect_spans(text, detector)))


def evaluate_detector(
    df: DataFrame, text: str, labels: str, detector: Detector
) -> DataFrame:
    """Compute character-level precision and recall. A match requires the same entity type."""
    num_types = len(ENTITY_TYPES)
    type_index_sql = f"array_position(array{ENTITY_TYPES}, span.entity_type) - 1"

    def encode_positions_sql(spans_col: str) -> str:
        positions_sql = "sequence(bigint(span.begin_offset), span.end_offset - 1)"
        encoded_sql = (
            f"transform({positions_sql}, at -> at * {num_types} + {type_index_sql})"
        )
        return f"array_distinct(flatten(transform({spans_col}, span -> {encoded_sql}))) AS {spans_col}"

    counts_df = (
        df.filter(isnotnull(labels))
        .select(
            filter_valid_spans(text, labels).alias("labelled"),
            detect_spans(text, detector).alias("detected"),
        )
        .selectExpr(encode_positions_sql("labelled"), encode_positions_sql("detected"))
        .selectExpr(
            f"size(array_distinct(transform(labelled, at -> at DIV {num_types}))) AS labelled",
            "size(detected) AS detected",
            "size(array_intersect(detected, labelled)) AS correct",
        )
    )
    totals_df = counts_df.agg(
        count("*").alias("texts"),
        *(sum_or_zero(name).alias(name) for name in counts_df.columns),
    )
    return totals_df.selectExpr(
        "*",
        "try_divide(correct, detected) AS precision",
        "try_divide(correct, labelled) AS recall",
    )
