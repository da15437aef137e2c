"""Maintain exact token counts incrementally, without re-encoding a whole document after an edit.

A document is split into leaves: short runs of pre-tokens whose boundaries no token crosses. A
segment tree stores each node's character and token counts in an array, with the root at index 1 and
the leaves in the second half. An edit finds the affected leaves by character offset, re-encodes
them and propagates the changes to the root. Trees are columns, so they can be stored with the text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_set,
    lit,
    sort_array,
    struct,
    transform,
)

from ledgerlight.llm.documents import prepare_for_python_workers, sanitize_text
from ledgerlight.llm.encoder import Encoder, Segments, broadcast_encoder
from ledgerlight.llm.text_arrays import (
    CHUNK_BYTES,
    iter_chunks,
    to_list_array,
    group_positions,
    sizes_to_offsets,
)

TREE_SCHEMA = """
    doc_id bigint, text string, n_tokens bigint, added_tokens bigint, encoded_chars bigint,
    char_sums array<int>, token_sums array<int>"""

_SEGMENTS_PER_LEAF = 16

# Below this many regions, encoding them directly is cheaper than an encoder cache lookup.
_SMALL_REGION_COUNT = 100


def build_trees(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Count each document's tokens and build its segment tree, returning ``TREE_SCHEMA`` rows.

    Returns one row per input row, including duplicates and rows with null ids. Null texts are
    treated as empty and have no tokens. ``added_tokens`` is the change in token count from the
    latest step, and ``encoded_chars`` is the number of characters that step encoded. Texts are
    never truncated, other columns are ignored, and empty input returns no rows.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def build_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get_encoder()
        for chunk in (
            batch[rows] for batch in batches for rows in iter_chunks(batch["text"])
        ):
            segments = encoder.segments(chunk["text"])
            prefix_sums = _compute_prefix_sums(segments)
            trees = [
                _build_segment_tree(_build_leaves(prefix_sums, *bounds))
                for bounds in pairwise(segments.first)
            ]
            yield _rows(
                chunk["doc_id"], chunk["text"], trees, [tree[1] for tree in trees]
            )

    texts = prepare_for_python_workers(
        docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    )
    return texts.mapInArrow(build_partition, TREE_SCHEMA)


def attach_edits(trees: DataFrame, edits: DataFrame) -> DataFrame:
    """Join ``(doc_id, revision, start, end, replacement)`` rows to each tree as an ``edits`` array.

    Edits are deduplicated and sorted by those columns. Null ids never match. An existing ``edits``
    column is replaced, and other tree columns are preserved. A document's edits depend on each
    other, so they are collected into one row; apply very long histories in several batches.
    """
    edit = struct("revision", "start", "end", "replacement")
    by_document = edits.dropna(subset="doc_id").groupBy("doc_id")
    sorted_edits = by_document.agg(sort_array(collect_set(edit)).alias("edits"))
    return trees.drop("edits").join(sorted_edits, "doc_id", "left")


def apply_edits(trees: DataFrame, tokenizer_path: str) -> DataFrame:
    """Apply each row's ``edits``, an array of ``struct<start, end, replacement>``, in order.

    An edit's offsets refer to the text produced by the preceding edits and are clamped to its
    bounds. An end before the start is treated as an insertion. Edits with a null offset are
    skipped, and a null replacement deletes the span. Use the tokenizer the trees were built with.

    The result has only the ``TREE_SCHEMA`` columns. Rows without edits never leave the JVM. Texts
    are never truncated, and empty input returns no rows.
    """
    get_encoder = broadcast_encoder(trees.sparkSession, tokenizer_path)

    def update_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_chunks(batch["text"], 4 * CHUNK_BYTES):
                yield _edited(batch[rows], get_encoder())

    valid_edits = F.filter(
        "edits", lambda edit: edit["start"].isNotNull() & edit["end"].isNotNull()
    )
    edits = transform(
        valid_edits,
        lambda edit: struct(
            edit["start"].cast("bigint").alias("start"),
            edit["end"].cast("bigint").alias("end"),
            sanitize_text(edit["replacement"]).alias("replacement"),
        ),
    )
    has_edits = (array_size("edits") > 0).eqNullSafe(True)
    columns = ["doc_id", "text", "char_sums", "token_sums", edits.alias("edits")]
    edited = prepare_for_python_workers(
        trees.filter(has_edits).select(*columns)
    ).mapInArrow(update_partition, TREE_SCHEMA)
    zero_metrics = dict.fromkeys(["added_tokens", "encoded_chars"], lit(0))
    return edited.union(
        trees.filter(~has_edits).withColumns(zero_metrics).select(edited.columns)
    )


def _edited(batch: pa.RecordBatch, encoder: Encoder) -> pa.RecordBatch:
    """Apply edits in vectorized rounds: every row's first edit, then its second, and so on."""
    forest = _TokenForest(batch)
    encoded_chars = np.zeros(len(batch), np.int64)
    n_tokens_before = forest.totals()[:, 1]
    n_edits = batch["edits"].value_lengths().to_numpy()
    edits = batch["edits"].flatten()
    edit_offsets = sizes_to_offsets(n_edits)
    for edit_index in range(n_edits.max()):
        docs = np.flatnonzero(n_edits > edit_index)
        start, end, replacements = edits.take(edit_offsets[docs] + edit_index).flatten()
        encoded_chars[docs] += forest.edit(
            encoder, docs, start.to_numpy(), end.to_numpy(), replacements
        )
    metrics = np.stack([encoded_chars, forest.totals()[:, 1] - n_tokens_before], axis=1)
    return _rows(
        batch["doc_id"],
        forest.texts,
        list(map(forest.tree, range(len(batch)))),
        metrics,
    )


class _TokenForest:
    """A batch of texts, with their segment trees packed into one array of (characters, tokens)."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self.texts: list[str] = batch["text"].to_pylist()
        sums = [
            batch[name].flatten().to_numpy() for name in ("char_sums", "token_sums")
        ]
        self._sums = np.stack(sums, axis=1)
        self._sizes = batch["char_sums"].value_lengths().to_numpy().astype(np.int64)
        self._bases = sizes_to_offsets(self._sizes)[:-1]

    def tree(self, doc: int) -> np.ndarray:
        return self._sums[self._bases[doc] : self._bases[doc] + self._sizes[doc]]

    def totals(self) -> np.ndarray:
        return self._sums[self._bases + 1]

    def edit(
        self,
        encoder: Encoder,
        docs: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
        replacements: pa.Array,
    ) -> np.ndarray:
        """Apply one edit per document and return the number of characters re-encoded for each."""
        length = self.totals()[docs, 0]
        start = np.clip(start, 0, length)
        end = np.clip(end, start, length)
        # A segment boundary depends on the characters on both sides. Including one unchanged
        # character on each side of the edit keeps the region's two outer boundaries valid.
        first_leaf, region_starts = self._leaf_at(docs, np.maximum(start - 1, 0))
        last_leaf, region_ends = self._leaf_at(
            docs, np.minimum(end, np.maximum(length - 1, 0))
        )
        region_ends += self._sums[self._bases[docs] + last_leaf, 0]

        regions = []
        spans = np.stack(
            [docs, region_starts, start, end, region_ends], axis=1
        ).tolist()
        for (doc, region_start, edit_start, edit_end, region_end), replacement in zip(
            spans, replacements.to_pylist()
        ):
            text = self.texts[doc]
            regions.append(
                text[region_start:edit_start] + replacement + text[edit_end:region_end]
            )
            self.texts[doc] = f"{text[:edit_start]}{replacement}{text[edit_end:]}"
        segments = encoder.segments(
            pa.array(regions, pa.string()), len(docs) >= _SMALL_REGION_COUNT
        )
        self._replace(
            docs,
            first_leaf,
            last_leaf - first_leaf + 1,
            prefix_sums := _compute_prefix_sums(segments),
            segments.first,
        )
        return np.diff(prefix_sums[segments.first, 0])

    def _leaf_at(
        self, docs: np.ndarray, position: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the node index and start offset of the leaf containing each character position."""
        node = np.ones(len(docs), np.int64)
        offset = np.zeros(len(docs), np.int64)
        while len(active := np.flatnonzero(2 * node < self._sizes[docs])):
            left_chars = self._sums[self._bases[docs[active]] + 2 * node[active], 0]
            goes_right = position[active] >= offset[active] + left_chars
            node[active] = 2 * node[active] + goes_right
            offset[active] += left_chars * goes_right
        return node, offset

    def _replace(
        self,
        docs: np.ndarray,
        first: np.ndarray,
        n_leaves: np.ndarray,
        prefix_sums: np.ndarray,
        offsets: np.ndarray,
    ) -> None:
        """Distribute each region's segments over its leaves, rebuilding a tree only on overflow."""
        (region, slot), n_segments = group_positions(n_leaves), np.diff(offsets)
        leaf_bounds = (
            offsets[region] + n_segments[region] * (slot + n) // n_leaves[region]
            for n in (1, 0)
        )
        base = self._bases[docs[region]]
        node = first[region] + slot
        delta = (
            np.subtract(*(prefix_sums[bound] for bound in leaf_bounds))
            - self._sums[base + node]
        )
        while len(node):
            np.add.at(self._sums, base + node, delta.astype(np.int32))
            base, node, delta = base[node > 1], node[node > 1] // 2, delta[node > 1]

        rebuilt_trees, size = [], len(self._sums)
        for overflow_index in np.flatnonzero(
            n_segments > 2 * _SEGMENTS_PER_LEAF * n_leaves
        ):
            tree, leaf = self.tree(doc := docs[overflow_index]), first[overflow_index]
            unchanged = (
                tree[len(tree) // 2 : leaf],
                tree[leaf + n_leaves[overflow_index] :],
            )
            leaves = np.vstack(
                [
                    unchanged[0],
                    _build_leaves(
                        prefix_sums, *offsets[overflow_index : overflow_index + 2]
                    ),
                    unchanged[1],
                ]
            )
            rebuilt_trees.append(_build_segment_tree(leaves[leaves[:, 0] > 0]))
            self._bases[doc], self._sizes[doc] = size, len(rebuilt_trees[-1])
            size += len(rebuilt_trees[-1])
        if rebuilt_trees:
            self._sums = np.vstack([self._sums, *rebuilt_trees])


def _compute_prefix_sums(segments: Segments) -> np.ndarray:
    """Return the cumulative character and token counts before each segment and after the last."""
    sizes = pc.utf8_length(segments.texts), segments.ids.value_lengths()
    return np.stack([sizes_to_offsets(size.to_numpy()) for size in sizes], axis=1)


def _build_leaves(prefix_sums: np.ndarray, first: int, end: int) -> np.ndarray:
    return np.diff(prefix_sums[[*range(first, end, _SEGMENTS_PER_LEAF), end]], axis=0)


def _build_segment_tree(leaves: np.ndarray) -> np.ndarray:
    """Build a segment tree of sums over (characters, tokens) leaves, padded to a power of two."""
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    tree = np.zeros((2 * width, 2), np.int32)
    tree[width : width + len(leaves)] = leaves
    while width := width // 2:
        children = tree[2 * width : 4 * width]
        tree[width : 2 * width] = children[::2] + children[1::2]
    return tree


def _rows(
    doc_ids: pa.Array,
    texts: pa.Array | Sequence[str],
    trees: Sequence[np.ndarray],
    metrics: Sequence[tuple[int, int]],
) -> pa.RecordBatch:
    encoded_chars, added_tokens = np.array(metrics, np.int64).T
    sums = np.concatenate(trees)
    offsets = sizes_to_offsets([len(tree) for tree in trees])
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "text": pa.array(texts, pa.string()),
            "n_tokens": sums[offsets[:-1] + 1, 1].astype(np.int64),
            "added_tokens": added_tokens,
            "encoded_chars": encoded_chars,
            "char_sums": to_list_array(sums[:, 0], offsets),
            "token_sums": to_list_array(sums[:, 1], offsets),
        }
    )
