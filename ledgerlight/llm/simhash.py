"""Near-duplicate detection using SimHash and deletion-variant signatures.

Two fingerprints within Hamming distance ``k`` differ by at most one bit in at least one of
``k // 2 + 1`` segments. Each distinct segment value is indexed once per bit, with that bit as a
wildcard. Only two values can share such a signature, so the equi-join on it has no hot keys.
Fingerprints with equal or joined segment values form a candidate bucket, within which the full
distance is verified. Oversized buckets are split the same way, on the bits outside their segment.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from ledgerlight.functions.columns import ColumnOrName
from ledgerlight.llm.components import connected_components, min_value_per_key
from ledgerlight.llm.documents import (
    prepare_for_python_workers,
    row_key,
    filter_by_row_keys,
    exclude_by_row_keys,
    sanitize_text,
)
from ledgerlight.llm.text_arrays import sizes_to_offsets, runs
from ledgerlight.operators.skew import coalesce_for_rows, disable_broadcast
from ledgerlight.runtime import written

SEED = 42

_SHINGLES_PER_BATCH = 1 << 15
_COMPARISONS_PER_BATCH = 1 << 20


def fingerprint(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text as a bigint.

    Words are split on ASCII whitespace, and A-Z are lowercased. A bit is set if it is set in the
    XXH64 of more than half the shingles, counting duplicates. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null and blank texts have fingerprint zero.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        values = [_simhash(text.as_py(), shingle_words) for text in texts]
        return pa.array(values, pa.int64())

    return simhash(sanitize_text(text).cast("binary"))


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Transitively group documents whose fingerprints differ by at most ``max_distance`` bits.

    Returns one row per input row, including duplicates, with ``doc_id``, ``fingerprint``,
    ``component_id`` (the group's smallest id), ``row_key`` and ``is_leader``. Rows with null ids
    are grouped normally; a group with only null ids has a null ``component_id``. The leader is the
    row with the smallest id, with ties broken by the smallest text hash. Null and blank texts are
    duplicates of each other. Texts are never truncated, other columns are ignored, and empty input
    returns no rows.
    """
    return _assign_duplicate_groups(
        _compute_fingerprints(docs, shingle_words), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per group, with all its columns, even if the leader is duplicated."""
    fingerprints = _compute_fingerprints(docs, shingle_words)
    key_counts = (
        _assign_duplicate_groups(fingerprints, max_distance)
        .groupBy("row_key", "is_leader")
        .count()
    )
    duplicate_keys = written(
        coalesce_for_rows(
            key_counts.filter("NOT is_leader OR count > 1"), fingerprints.count()
        )
    )
    unique_docs = exclude_by_row_keys(docs, duplicate_keys)
    duplicate_leaders = duplicate_keys.filter("is_leader")
    if duplicate_leaders.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_row_keys(docs, duplicate_leaders).dropDuplicates(["doc_id", "text"])
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int = 3, max_bucket_size: int = 1024
) -> DataFrame:
    """Return ``(node, other)`` edges that span each group of distinct, near-duplicate fingerprints.

    The edges form the same connected components as all pairs within ``max_distance`` would. Each
    bucket emits at most one edge per member. Buckets larger than ``max_bucket_size`` are split
    further, which does not affect connectivity.
    """
    if not 0 <= max_distance < 64:
        raise ValueError(f"max_distance must be from 0 to 63; got {max_distance}.")
    n_segments = max(2, max_distance // 2 + 1)
    width = 64
    edges = []
    members = fingerprints.select(
        lit(0).alias("scope"), col("fingerprint").alias("bits"), "fingerprint"
    )
    n_members = members.count()
    while True:
        segment_width = width // n_segments
        width -= segment_width
        segments = _explode_segments(members, n_segments, segment_width)
        n_signatures = n_members * n_segments * segment_width
        buckets = written(
            coalesce_for_rows(
                _build_candidate_buckets(segments, segment_width), n_signatures
            )
        )
        is_oversized = (col("size") > max_bucket_size) & lit(width >= n_segments)
        edges.append(
            _assign_to_buckets(segments, buckets.filter(~is_oversized))
            .groupBy("scope")
            .agg(sort_array(collect_list("fingerprint")).alias("members"))
            .mapInArrow(
                partial(_verify_candidates, max_distance), "node bigint, other bigint"
            )
        )
        oversized_buckets = buckets.filter(is_oversized)
        if not (total_bucket_size := oversized_buckets.agg(F.sum("size")).first()[0]):
            return reduce(DataFrame.union, edges)
        n_joined = n_members * n_segments + total_bucket_size
        members = written(
            coalesce_for_rows(_assign_to_buckets(segments, oversized_buckets), n_joined)
        )
        n_members = members.count()


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    texts = prepare_for_python_workers(docs.select("doc_id", "text"))
    fingerprint_column = fingerprint("text", shingle_words).alias("fingerprint")
    return written(texts.select(row_key(texts).alias("row_key"), fingerprint_column))


def _assign_duplicate_groups(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Cluster the distinct fingerprints and join each row to its group's leader."""
    n_rows = fingerprints.count()
    sort_key = struct(col("row_key.doc_id").isNull().alias("unnamed"), "row_key")
    fingerprint_leaders = fingerprints.groupBy("fingerprint").agg(
        F.min(sort_key).alias("leader")
    )
    distinct = written(coalesce_for_rows(fingerprint_leaders, n_rows))

    roots = connected_components(find_spanning_edges(distinct, max_distance))
    with_roots = distinct.join(roots, col("fingerprint") == col("node"), "left").select(
        "fingerprint", coalesce("root", "fingerprint").alias("root"), "leader"
    )
    members = written(coalesce_for_rows(with_roots, n_rows))
    group_leaders = members.join(
        min_value_per_key(members, "root", "leader"), "root"
    ).select("fingerprint", col("lowest.row_key").alias("leader"))
    return fingerprints.join(group_leaders, "fingerprint").select(
        "row_key.doc_id",
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        "row_key",
        (col("row_key") == col("leader")).alias("is_leader"),
    )


def _explode_segments(members: DataFrame, n_segments: int, width: int) -> DataFrame:
    """Return a row per member and segment, with its ``value`` and the remaining ``bits`` packed."""

    def build_segment(index: int) -> Column:
        bits, shift = col("bits"), index * width
        shifted = shiftrightunsigned(bits, shift)
        high_bits = shiftleft(shiftrightunsigned(shifted, width), shift)
        return struct(
            xxhash64("scope", lit(index)).alias("scope"),
            shifted.bitwiseAND((1 << width) - 1).alias("value"),
            high_bits.bitwiseOR(bits.bitwiseAND((1 << shift) - 1)).alias("bits"),
        )

    return members.select(
        inline(array(*map(build_segment, range(n_segments)))), "fingerprint"
    )


def _build_candidate_buckets(segments: DataFrame, width: int) -> DataFrame:
    """Map each segment value to the ids (``meeting``) and sizes of its candidate buckets."""
    value, size = col("value"), col("size")
    value_counts = segments.groupBy("scope", "value").agg(count("*").alias("size"))
    variants = value_counts.withColumn(
        "wildcard", explode(sequence(lit(0), lit(width - 1)))
    )
    masked = value.bitwiseAND(expr("~shiftleft(1L, wildcard)"))
    signature = (masked * width + col("wildcard")).alias("signature")
    zeros = variants.filter(masked == value).select(
        "scope", signature, size.alias("other_size")
    )
    ones = variants.filter(masked != value).select("scope", signature, value, size)
    near_matches = ones.join(disable_broadcast(zeros), ["scope", "signature"]).select(
        "scope",
        array(value, expr(f"signature DIV {width}")).alias("values"),
        (size + col("other_size")).alias("size"),
    )
    exact_matches = value_counts.filter(size > 1).select("scope", array(value), size)
    return near_matches.union(exact_matches).select(
        "scope",
        explode("values").alias("value"),
        xxhash64("scope", "values").alias("meeting"),
        size,
    )


def _assign_to_buckets(segments: DataFrame, buckets: DataFrame) -> DataFrame:
    assignments = disable_broadcast(segments).join(buckets, ["scope", "value"])
    return assignments.select(col("meeting").alias("scope"), "bits", "fingerprint")


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED))
    bit_weights = np.zeros(64, np.int64)
    while len(block := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bits = np.unpackbits(block.view(np.uint8)).reshape(-1, 64)
        bit_weights += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
            block
        )
    return int.from_bytes(np.packbits(bit_weights > 0).tobytes(), "little", signed=True)


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Within each bucket, link every fingerprint to the smallest one in its connected component."""
    for batch in batches:
        fingerprints = batch["members"].flatten().to_numpy()
        sizes = batch["members"].value_lengths().to_numpy()
        for size in np.unique(sizes).tolist():
            starts = sizes_to_offsets(sizes)[:-1][sizes == size]
            indices = np.arange(size)
            for chunk in runs(
                np.full(len(starts), size * size), _COMPARISONS_PER_BATCH
            ):
                members = fingerprints[starts[chunk, None] + indices]
                differences = (members[:, :, None] ^ members[:, None, :]).view(
                    np.uint64
                )
                labels = _label_components(
                    np.bitwise_count(differences) <= max_distance
                )
                roots = np.take_along_axis(members, labels, axis=1)
                is_non_root = labels != indices
                yield pa.record_batch(
                    {"node": members[is_non_root], "other": roots[is_non_root]}
                )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node in a stack of adjacency matrices with the lowest index in its component."""
    labels = adjacency.argmax(axis=2)
    while True:
        min_labels = np.where(adjacency, labels[:, None], labels.shape[1]).min(axis=2)
        if (min_labels == labels).all():
            return labels
        labels = np.take_along_axis(min_labels, min_labels, axis=1)
