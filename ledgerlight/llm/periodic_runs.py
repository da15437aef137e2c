"""Detect and collapse periodic runs: spans in which a word sequence repeats consecutively.

Under one of the two alphabet orderings, every run contains a Lyndon word as long as its period that
extends from some position to the next smaller suffix (Bannai et al., "The 'Runs' Theorem"). This
leaves two candidates per word. Each is extended right using the text's suffix tree and left using
the reversed text's suffix tree, so the cost of detection is independent of the period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, arrow_udf, col, get, isnotnull, when

from ledgerlight.functions.columns import ColumnOrName
from ledgerlight.llm.documents import prepare_for_python_workers, sanitize_text
from ledgerlight.llm.suffix_trees import RangeMinima, SuffixTrees
from ledgerlight.llm.text_arrays import (
    EncodedWords,
    iter_chunks,
    encode_words,
    from_utf8,
    to_list_array,
    sizes_to_offsets,
    to_utf8,
)

RUN_SCHEMA = """
    doc_id bigint, n_words bigint,
    runs array<struct<start: bigint, length: bigint, period: bigint>>,
    n_kept bigint, collapsed string"""

_CHUNK_BYTES = 256 << 10
_WHITE_SPACE = list(b" \t\n\v\f\r")


def find_runs(docs: DataFrame, min_words: int = 24, min_repeats: int = 3) -> DataFrame:
    """Return each document's ``runs``, sorted by start and period, and its collapsed text.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run cannot be
    extended at either end, has at least ``min_words`` words, and repeats its smallest ``period`` at
    least ``min_repeats`` times. Runs may overlap or nest. ``collapsed`` is the ``n_kept`` words
    left after dropping everything past each run's first period, joined with single spaces.

    Returns one row per input row, including duplicates and null ids. A null text has no words.
    Texts are never truncated and need about 600 bytes of memory per word. Other columns are
    ignored, empty input produces no rows, and no shuffle is required.
    """
    _validate_min_repeats(min_repeats)

    def find_partition_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_chunks(batch["text"], _CHUNK_BYTES):
                words = encode_words(pc.ascii_split_whitespace(batch["text"][rows]))
                yield _rows(
                    batch["doc_id"][rows],
                    words,
                    *_detect_runs(words, min_words, min_repeats),
                )

    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    return prepare_for_python_workers(texts).mapInArrow(find_partition_runs, RUN_SCHEMA)


def remove_loops(
    docs: DataFrame, min_words: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Collapse every run in ``text`` to its first period, preserving all rows and columns.

    Removes the same words as :func:`find_runs`, along with their leading whitespace. All other
    characters are kept, preserving paragraphs and indentation. A null text stays null, and rows are
    not deduplicated. There is no text length limit, and empty input produces no rows.
    """
    _validate_min_repeats(min_repeats)

    @arrow_udf("string")
    def collapse_runs(texts: pa.Array) -> pa.Array:
        collapsed = [pa.array([], pa.string())]
        for rows in iter_chunks(texts, _CHUNK_BYTES):
            words = encode_words(pc.ascii_split_whitespace(texts[rows]))
            keep_mask = _build_keep_mask(
                words, *_detect_runs(words, min_words, min_repeats)
            )
            collapsed.append(_filter_words(texts[rows], keep_mask))
        return pa.concat_arrays(collapsed)

    return prepare_for_python_workers(docs).withColumn(
        "text", when(isnotnull("text"), collapse_runs(sanitize_text()))
    )


def most_repeated(runs: ColumnOrName = "runs") -> Column:
    """Return the first run with the highest exact length/period ratio, or null if there is none."""

    def max_by_repeats(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return when(has_more_repeats, run).otherwise(best)

    return aggregate(runs, get(runs, 0), max_by_repeats)


def _validate_min_repeats(min_repeats: int) -> None:
    if min_repeats < 2:
        raise ValueError("A run holds its period at least twice.")


def _detect_runs(words: EncodedWords, min_words: int, min_repeats: int) -> np.ndarray:
    """Return run starts, periods and lengths. Starts are word offsets in the concatenated texts."""
    # Add a zero sentinel before and after every text, so the reversed text is terminated too.
    padded = np.insert(words.codes.astype(np.int64) + 1, words.bounds, 0)
    bounds = words.bounds + np.arange(len(words.bounds))
    total_size, sizes = bounds[-1], np.diff(bounds)
    forward_trees = SuffixTrees(padded[1:], bounds)
    reverse_trees = SuffixTrees(padded[-2::-1], total_size - bounds[::-1])
    text_idx = np.repeat(np.arange(len(sizes)), sizes)

    runs = []
    for rank in (forward_trees.rank, -forward_trees.rank):
        root_ends = RangeMinima(rank, int(sizes.max())).next_smaller()
        root = np.flatnonzero(root_ends < bounds[1:][text_idx])
        root_end = root_ends[root]
        period = root_end - root
        left_extension = reverse_trees.extension(
            total_size - 1 - root, total_size - 1 - root_end
        )
        length = left_extension + period + forward_trees.extension(root, root_end)
        is_run = length >= np.maximum(min_words, min_repeats * period)
        start = (root - left_extension)[is_run]
        runs.append([start - text_idx[start], period[is_run], length[is_run]])
    return np.unique(np.hstack(runs), axis=1)


def _build_keep_mask(
    words: EncodedWords, start: np.ndarray, period: np.ndarray, length: np.ndarray
) -> np.ndarray:
    n_words = len(words.codes)
    start_counts, end_counts = (
        np.bincount(start + n, minlength=n_words + 1) for n in (period, length)
    )
    return np.cumsum(start_counts - end_counts)[:n_words] == 0


def _filter_words(texts: pa.Array, keep_mask: np.ndarray) -> pa.Array:
    """Filter words by mask. Trailing whitespace maps to the next text's first word, always kept."""
    data, bounds = to_utf8(texts)
    in_word = ~np.isin(data, _WHITE_SPACE)
    is_boundary = np.append(~in_word, True)
    is_boundary[bounds] = True
    word_ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
    byte_mask = np.repeat(
        np.append(keep_mask, True), np.diff(word_ends, prepend=0, append=len(data))
    )
    return from_utf8(data[byte_mask], sizes_to_offsets(byte_mask)[bounds])


def _rows(
    doc_ids: pa.Array,
    words: EncodedWords,
    start: np.ndarray,
    period: np.ndarray,
    length: np.ndarray,
) -> pa.RecordBatch:
    run_offsets = np.searchsorted(start, words.bounds)
    start_in_doc = start - np.repeat(words.bounds[:-1], np.diff(run_offsets))
    runs = pa.record_batch({"start": start_in_doc, "length": length, "period": period})

    keep_mask = _build_keep_mask(words, start, period, length)
    bounds = sizes_to_offsets(keep_mask)[words.bounds]
    kept_words = to_list_array(words.vocabulary.take(words.codes[keep_mask]), bounds)
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "n_words": np.diff(words.bounds),
            "runs": to_list_array(runs.to_struct_array(), run_offsets),
            "n_kept": np.diff(bounds),
            "collapsed": pc.binary_join(kept_words, " "),
        }
    )
