"""Compute exact counts of all frequent phrases from a weighted de Bruijn graph of the corpus.

Only the highest-order n-grams are counted directly. Each is an edge between two overlapping
(n-1)-gram nodes. A node's count is the total weight of its outgoing edges plus the number of pieces
(delimited text segments) that end at it. The same relation holds between each shorter phrase and
the nodes it is a prefix of, so all counts can be derived from the graph.

The graph is stored with its unary paths compacted, so it is no larger than the text. It is shuffled
once, by edge prefix, so that each phrase is aggregated in a single task and the many rare phrases
are filtered out within that task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from ledgerlight.functions.columns import ColumnOrName
from ledgerlight.llm.documents import prepare_for_python_workers, sanitize_text
from ledgerlight.llm.text_arrays import (
    EncodedWords,
    iter_chunks,
    encode_words,
    from_utf8,
    to_list_array,
    group_positions,
    sizes_to_offsets,
    mix_bits,
    decode_word_spans,
    to_utf8,
)
from ledgerlight.runtime import make_temp_path, written

PATH_SCHEMA = "lang string, words string, n_words int, weight bigint, piece_ends bigint"

# Delimiters that split a text into pieces. Phrases never span a delimiter.
PIECE_DELIMITERS = b".,;:!?\n\v\f\r"

_NORMALISATION_TABLE = bytes.maketrans(
    PIECE_DELIMITERS + b"\t", b"\n" * len(PIECE_DELIMITERS) + b" "
).lower()
_WORDS_PER_CHUNK = 400_000
_BLOCK_SCHEMA = "lang string, shard bigint, size bigint, phrases binary, numbers binary"
_NUMERIC_FIELDS = ("count", "length", "routed_by")

# A prefix is heavy (skewed) if sampling estimates that it would fill a tenth of a shard.
_SAMPLED_PER_FULL_SHARD = 1000
_CROWDED_SHARE = 0.1
_MAX_CROWDED = 1 << 20
_MAX_SHARDS_IN_MEMORY = 3


class PhraseGraph(NamedTuple):
    """A compacted de Bruijn graph: ``PATH_SCHEMA`` rows and the number of words per edge.

    Each window of ``order`` consecutive ``words`` in a path is an edge that occurs ``weight``
    times, and ``piece_ends`` counts the pieces that end at the last edge. A path shorter than
    ``order`` is an entire piece. Rows are additive, so the union of the paths of two corpora is the
    graph of the combined corpus.
    """

    paths: DataFrame
    order: int


def build_graph(
    docs: DataFrame, lang: ColumnOrName, order: int = 5, path: str | None = None
) -> PhraseGraph:
    """Write the graph for each ``lang`` to ``path`` or a shared temp path, without a shuffle.

    ASCII letters are lowercased, texts are split into pieces on ``PIECE_DELIMITERS``, and pieces
    are split into words on spaces and tabs. A null text or language is treated as empty, and
    duplicate rows are counted each time. Texts are never truncated, other columns are ignored, and
    empty input produces no paths.
    """
    if order < 2:
        raise ValueError("An edge needs at least two words.")

    def build_path_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _build_paths(batch[rows], order) for rows in iter_chunks(batch["text"])
            )

    spark = docs.sparkSession
    path = path or make_temp_path(docs.sparkSession, "phrase-graph")
    texts = prepare_for_python_workers(
        docs.select(sanitize_text(lang).alias("lang"), sanitize_text().alias("text"))
    )
    texts.mapInArrow(build_path_batches, PATH_SCHEMA).write.parquet(
        path, compression="zstd"
    )
    return PhraseGraph(spark.read.schema(PATH_SCHEMA).parquet(path), order)


def phrase_counts(
    graph: PhraseGraph, min_count: int, edges_per_shard: int = 400_000
) -> DataFrame:
    """Count all phrases that occur at least ``min_count`` times.

    Returns ``lang``, ``phrase``, ``length`` and ``count``. The empty phrase (length 0) holds the
    total word count of its language. Overlapping occurrences are all counted. ``edges_per_shard``
    bounds memory use per task and does not affect the result.
    """
    spark = graph.paths.sparkSession
    order = graph.order
    n_edges = graph.paths.agg(F.sum("n_words")).first()[0] or 1
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(math.ceil(n_edges / edges_per_shard), 2 * n_partitions)
    fraction = min(1.0, _SAMPLED_PER_FULL_SHARD / edges_per_shard)
    sample = graph.paths.sample(fraction, seed=0)
    threshold = _CROWDED_SHARE * fraction * n_edges / n_shards
    heavy_prefixes = spark.sparkContext.broadcast(
        _find_heavy_prefixes(sample, order, max(threshold, 2))
    )

    def partition_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for paths in _rebatch_by_size(batches, "n_words", _WORDS_PER_CHUNK):
            yield _blocks(paths, order, heavy_prefixes.value, n_shards)

    def aggregate_shard(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        # If a shard is still too large, count it in chunks and let Spark sum the partial counts.
        chunks = _rebatch_by_size(
            batches, "size", _MAX_SHARDS_IN_MEMORY * edges_per_shard
        )
        first_chunks = list(islice(chunks, 2))
        for chunk in chain(first_chunks, chunks):
            counts = _count_phrases_from_edges(
                _unpacked(chunk), order, min_count if len(first_chunks) == 1 else 1
            )
            yield from counts.add_column(
                0, "lang", pa.repeat(key[0], len(counts))
            ).to_batches()

    return written(
        graph.paths.mapInArrow(partition_edges, _BLOCK_SCHEMA)
        .groupBy("lang", "shard")
        .applyInArrow(
            aggregate_shard, "lang string, phrase string, count bigint, length int"
        )
        .groupBy("lang", "phrase", "length")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= min_count)
    )


def _build_paths(docs: pa.RecordBatch, order: int) -> pa.RecordBatch:
    """Aggregate the edges of a batch of texts and compact them into non-branching paths."""
    data, bounds = to_utf8(docs["text"])
    pieces = pc.split_pattern(
        from_utf8(data.tobytes().translate(_NORMALISATION_TABLE), bounds), "\n"
    )
    words = encode_words(pc.split_pattern(pieces.flatten(), " "))
    piece_idx, position = group_positions(np.diff(words.bounds))
    remaining = _count_remaining_words(words)
    doc_idx = pieces.value_parent_indices().to_numpy()[piece_idx]
    langs = docs["lang"].dictionary_encode().indices.to_numpy()

    def encode_ngrams(starts: np.ndarray, length: int) -> np.ndarray:
        """Dictionary-encode the n-grams, assigning ids in order of first occurrence."""
        rows = np.full((len(starts), length + 1), -1, np.int32)
        max_lengths = remaining[starts]
        rows[:, length] = langs[doc_idx[starts]]
        for step in range(length):
            rows[:, step] = np.where(
                max_lengths > step, words.codes.take(starts + step, mode="clip"), -1
            )
        row_type = pa.binary(rows.itemsize * (length + 1))
        keys = pa.Array.from_buffers(row_type, len(rows), [None, pa.py_buffer(rows)])
        return keys.dictionary_encode().indices.to_numpy()

    starts = np.flatnonzero((remaining >= order) | (position == 0))
    edge_ids = encode_ngrams(starts, order)
    weight = np.bincount(edge_ids)
    piece_ends = np.bincount(
        edge_ids[remaining[starts] <= order], minlength=len(weight)
    )
    first_seen = starts[
        np.searchsorted(np.maximum.accumulate(edge_ids), np.arange(len(weight)))
    ]

    node_ids = encode_ngrams(
        np.flatnonzero(is_node := remaining >= order - 1), order - 1
    )
    node_counts = np.zeros(len(remaining), np.int64)
    node_counts[is_node] = np.bincount(node_ids)[node_ids]

    # If one incoming and one outgoing edge account for a node's entire count, their first
    # occurrences are adjacent. A unary path is thus a span of the text and needs no graph traversal.
    can_merge = (np.diff(first_seen) == 1) & (position[first_seen[1:]] > 0)
    can_merge &= (np.diff(weight) == 0) & (node_counts[first_seen[1:]] == weight[1:])
    heads = np.flatnonzero(np.append(True, ~can_merge)[: len(weight)])
    tails = np.flatnonzero(np.append(~can_merge, True)[: len(weight)])
    n_words = tails - heads + np.minimum(remaining[first_seen[tails]], order)
    return pa.record_batch(
        {
            "lang": docs["lang"].take(doc_idx[first_seen[heads]]),
            "words": decode_word_spans(words, first_seen[heads], n_words),
            "n_words": n_words.astype(np.int32),
            "weight": weight[heads],
            "piece_ends": piece_ends[tails],
        }
    )


def _find_heavy_prefixes(sample: DataFrame, order: int, threshold: float) -> np.ndarray:
    """Return sorted hashes of edge prefixes whose count exceeds ``threshold`` (at most 8 MB)."""

    def hash_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = encode_words(pc.split_pattern(batch["words"], " "))
            hashes = _hash_words(words)
            remaining = _count_remaining_words(words)
            prefix_hashes = np.zeros_like(hashes)
            for step in range(order):
                prefix_hashes = mix_bits(prefix_hashes + np.roll(hashes, -step))
                yield pa.record_batch(
                    {"hash": prefix_hashes[remaining > step].view(np.int64)}
                )

    prefix_counts = (
        sample.select("words")
        .mapInArrow(hash_prefixes, "hash bigint")
        .groupBy("hash")
        .count()
    )
    heavy_prefixes = prefix_counts.filter(col("count") > threshold).orderBy(
        desc("count")
    )
    return np.sort(
        heavy_prefixes.limit(_MAX_CROWDED).toArrow()["hash"].to_numpy().view(np.uint64)
    )


def _blocks(
    paths: pa.RecordBatch, order: int, heavy_prefixes: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Expand paths into edges and piece ends, compressed into one block per language and shard."""
    words = encode_words(pc.split_pattern(paths["words"], " "))
    path_idx = np.repeat(np.arange(len(paths)), np.diff(words.bounds))
    remaining = _count_remaining_words(words)
    weight, piece_ends = (
        paths[name].to_numpy()[path_idx] for name in ("weight", "piece_ends")
    )
    count = np.where(remaining >= order, weight, piece_ends)
    length = np.minimum(remaining, order)
    keys, prefix_length = _compute_routing_keys(words, length, heavy_prefixes)
    langs = paths["lang"].dictionary_encode()
    shard_ids = (keys % n_shards).astype(np.int64)
    block_ids = langs.indices.to_numpy()[path_idx] * np.int64(n_shards) + shard_ids

    starts = np.flatnonzero(count)
    starts = starts[
        np.argsort(
            ((block_ids * (order + 1) + length) * (order + 2) + prefix_length)[starts]
        )
    ]
    unique_block_ids, sizes = np.unique(block_ids[starts], return_counts=True)
    bounds = sizes_to_offsets(sizes)
    phrases = pc.binary_join(
        to_list_array(decode_word_spans(words, starts, length[starts]), bounds), "\n"
    )
    numeric_fields = zip(
        *(np.split(n[starts], bounds[1:-1]) for n in (count, length, prefix_length))
    )
    zstd = pa.Codec("zstd")
    return pa.record_batch(
        {
            "lang": langs.dictionary.take(unique_block_ids // n_shards),
            "shard": unique_block_ids % n_shards,
            "size": sizes,
            "phrases": [
                zstd.compress(text.as_buffer(), asbytes=True) for text in phrases
            ],
            "numbers": [
                zstd.compress(b"".join(arrays), asbytes=True)
                for arrays in numeric_fields
            ],
        }
    )


def _compute_routing_keys(
    words: EncodedWords, length: np.ndarray, heavy_prefixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and length of the shortest non-heavy prefix of the phrase at each word.

    If every prefix is heavy, the key is salted with a hash of the whole path, which distributes the
    phrase's occurrences across all shards.
    """
    hashes = _hash_words(words)
    heavy_set = pa.array(heavy_prefixes)
    keys = np.zeros_like(hashes)
    prefix_length = np.ones(len(hashes), np.int64)
    pending, step = np.arange(len(hashes)), 0
    while len(pending):
        keys[pending] = mix_bits(keys[pending] + hashes[pending + step])
        pending = pending[np.asarray(pc.is_in(keys[pending], heavy_set))]
        prefix_length[pending] += 1
        pending = pending[length[pending] > (step := step + 1)]
    salt = np.repeat(np.add.reduceat(hashes, words.bounds[:-1]), np.diff(words.bounds))
    return np.where(prefix_length > length, mix_bits(keys + salt), keys), prefix_length


def _unpacked(blocks: pa.RecordBatch) -> pa.Table:
    def decompress(name: str) -> Iterator[bytes]:
        streams = (pa.BufferReader(block.as_buffer()) for block in blocks[name])
        return (pa.CompressedInputStream(stream, "zstd").read() for stream in streams)

    phrases = pc.split_pattern(
        pa.array(decompress("phrases"), pa.binary()), "\n"
    ).flatten()
    numeric_fields = [
        np.frombuffer(raw, np.int64).reshape(3, -1) for raw in decompress("numbers")
    ]
    return pa.table(
        [phrases.view(pa.string()), *np.hstack(numeric_fields)],
        ["phrase", *_NUMERIC_FIELDS],
    )


def _count_phrases_from_edges(edges: pa.Table, order: int, min_count: int) -> pa.Table:
    """Roll up edge counts into successively shorter prefixes, adding piece ends at each length.

    A phrase shorter than the routing prefix of its edges also has partial counts in other shards,
    so it is kept regardless of ``min_count``.
    """
    results = []
    prefix_counts = edges.drop_columns("length")[:0]
    for length in range(order, -1, -1):
        direct_counts = edges.filter(pc.equal(edges["length"], length)).drop_columns(
            "length"
        )
        totals = (
            pa.concat_tables([prefix_counts, direct_counts])
            .group_by("phrase", use_threads=False)
            .aggregate([("count", "sum"), ("routed_by", "max")])
            .rename_columns(prefix_counts.column_names)
        )
        count, prefix_length = (
            totals[name].to_numpy() for name in ("count", "routed_by")
        )
        candidates = totals.select(["phrase", "count"]).filter(
            (count >= min_count) | (prefix_length > length)
        )
        results.append(
            candidates.append_column(
                "length", pa.repeat(np.int32(length), len(candidates))
            )
        )
        parts = pc.split_pattern(totals["phrase"], " ", max_splits=1, reverse=True)
        prefixes = (
            pc.list_element(parts, 0) if length > 1 else pa.repeat("", len(totals))
        )
        prefix_counts = totals.set_column(0, "phrase", prefixes)
    return pa.concat_tables(results)


def _rebatch_by_size(
    batches: Iterator[pa.RecordBatch], size: str, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, emitting a batch once its ``size`` column sums to at least ``target_size``."""
    buffer, capacity = [], target_size
    for batch in batches:
        while len(batch):
            totals = np.cumsum(batch[size].to_numpy())
            n_rows = min(int(np.searchsorted(totals, capacity)) + 1, len(batch))
            buffer = [*buffer, batch[:n_rows]]
            capacity = capacity - totals[n_rows - 1]
            batch = batch[n_rows:]
            if capacity <= 0:
                yield pa.concat_batches(buffer)
                buffer, capacity = [], target_size
    if buffer:
        yield pa.concat_batches(buffer)


def _count_remaining_words(words: EncodedWords) -> np.ndarray:
    """Return the number of words from each word (inclusive) to the end of its text."""
    return np.repeat(words.bounds[1:], np.diff(words.bounds)) - np.arange(
        len(words.codes)
    )


def _hash_words(words: EncodedWords) -> np.ndarray:
    vocabulary_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return pd.util.hash_array(vocabulary_bytes, categorize=False)[words.codes]
