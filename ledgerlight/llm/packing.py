"""Pack documents into training sequences with hierarchical best-fit bin packing.

Groups of pieces are packed independently using best-fit decreasing. Nearly full bins are final.
The rest become the items of the next level, where several groups are merged and packed again.
Packing uses only the lengths, not the token ids.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    flatten,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from ledgerlight.llm.documents import prepare_for_python_workers, sanitize_text
from ledgerlight.llm.encoder import broadcast_encoder
from ledgerlight.llm.text_arrays import (
    iter_chunks,
    to_list_array,
    group_positions,
    sizes_to_offsets,
)
from ledgerlight.runtime import written

# Parallelize even inputs that fit in one task, provided each group has enough items to pack well.
_FEWEST_GROUPS, _ITEMS_WORTH_A_GROUP = 4, 256


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    eos_id: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start`` (token offset in the document), ``length``,
    ``ids_crc32`` (over little-endian 32-bit ids) and optionally ``ids``. A null or empty text
    yields only ``eos_id``. Duplicate rows and rows with a null id are separate documents. Texts are
    never truncated, other columns are ignored, and empty input produces no rows.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = get_encoder()
        for chunk in (
            batch[rows] for batch in batches for rows in iter_chunks(batch["text"])
        ):
            segments = encoder.segments(chunk["text"])
            doc_offsets = segments.ids.offsets.to_numpy()[segments.first]
            ids = np.insert(
                segments.ids.values.to_numpy(), doc_offsets[1:], eos_id
            ).astype("<i4")
            doc_lengths = np.diff(doc_offsets) + 1
            row, piece = group_positions(-(-doc_lengths // capacity))
            lengths = np.minimum(capacity, doc_lengths[row] - piece * capacity)
            offsets = sizes_to_offsets(lengths)
            columns = {
                "doc_id": chunk["doc_id"].take(row),
                "piece": piece.astype(np.int32),
                "start": piece * capacity,
                "length": lengths,
                "ids_crc32": [
                    zlib.crc32(ids[start:end])
                    for start, end in zip(offsets, offsets[1:])
                ],
            }
            yield pa.record_batch(
                columns | ({"ids": to_list_array(ids, offsets)} if with_ids else {})
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    texts = prepare_for_python_workers(
        docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    )
    return texts.mapInArrow(
        tokenize_partition, f"{schema}, ids array<int>" if with_ids else schema
    )


def pack(
    pieces: DataFrame,
    capacity: int = 2048,
    fill_threshold: float = 0.995,
    items_per_group: int = 100_000,
    fan_in: int = 8,
) -> DataFrame:
    """Pack rows by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset``.

    Those two columns are overwritten and all others are preserved. Duplicate rows are separate
    items, equal lengths in a group are packed in input order, and a null or negative length counts
    as zero. Raises ``ValueError`` if a piece exceeds ``capacity``. Each task packs up to about
    ``items_per_group`` items at once. Empty input produces no rows.
    """
    length = col("length")
    items = written(
        pieces.drop("sequence_id", "offset").select(
            monotonically_increasing_id().alias("item"),
            greatest(length, lit(0)).cast("bigint").alias("length"),
            struct("*").alias("piece"),
        )
    )
    n_items, max_length = items.agg(count("*"), F.max(length)).first()
    if n_items and max_length > capacity:
        raise ValueError(
            f"A piece of {max_length} tokens does not fit into {capacity}."
        )

    min_groups = min(_FEWEST_GROUPS, max(1, n_items // _ITEMS_WORTH_A_GROUP))
    n_groups = max(min_groups, math.ceil(n_items / items_per_group))
    levels = [
        _pack_best_fit(items.withColumn("group", xxhash64("item")), n_groups, capacity)
    ]
    while n_groups > 1:
        bins = (
            levels[-1]
            .filter("item = bin")
            .selectExpr("group", "item", "fill AS length")
        )
        underfull = bins.filter(length < fill_threshold * capacity)
        # A bin is also final if even the least-filled bin would not fit into it.
        min_fill = underfull.agg(F.min(length)).first()[0] or 0
        mergeable = underfull.filter(length + min_fill <= capacity)
        n_items = mergeable.count()
        n_parents = max(
            math.ceil(n_groups / fan_in), math.ceil(n_items / items_per_group)
        )
        if n_items < 2 or n_parents >= n_groups and len(levels) > 1:
            break
        n_groups = min(n_parents, n_groups)
        levels.append(_pack_best_fit(mergeable, n_groups, capacity))

    assignments = levels.pop()
    for level in reversed(levels):
        parents = assignments.selectExpr(
            "item AS bin", "bin AS parent", "offset AS shift"
        )
        assignments = level.join(parents, "bin", "left").selectExpr(
            "item",
            "coalesce(parent, bin) AS bin",
            "offset + coalesce(shift, 0) AS offset",
        )
    return items.join(assignments, "item").select(
        "piece.*", col("bin").alias("sequence_id"), "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into sequences, with document ids and offsets."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        flatten(pieces["ids"]).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def _pack_best_fit(items: DataFrame, n_groups: int, capacity: int) -> DataFrame:
    """Merge the groups into ``n_groups`` and pack each. A bin takes the id of its first item."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("item", "ascending")])
        free_sizes: list[int] = []
        bins_by_free_size: dict[int, list[int]] = {}
        fills, bins, offsets = [0] * len(group), [], []
        for row, length in enumerate(group["length"].to_numpy().tolist()):
            bin_idx = row
            if (best_fit := bisect_left(free_sizes, length)) < len(free_sizes):
                bin_idx = bins_by_free_size[free_sizes[best_fit]].pop()
                if not bins_by_free_size[free_sizes[best_fit]]:
                    del bins_by_free_size[free_sizes.pop(best_fit)]
            bins.append(bin_idx)
            offsets.append(fills[bin_idx])
            fills[bin_idx] += length
            if (free_size := capacity - fills[bin_idx]) not in bins_by_free_size:
                insort(free_sizes, free_size)
            bins_by_free_size.setdefault(free_size, []).append(bin_idx)
        assignments = {
            "bin": group["item"].take(bins),
            "offset": offsets,
            "fill": np.take(fills, bins),
        }
        return pa.table({"group": group["group"], "item": group["item"], **assignments})

    schema = "group bigint, item bigint, bin bigint, offset bigint, fill bigint"
    merged = items.select(pmod("group", lit(n_groups)).alias("group"), "item", "length")
    return written(merged.groupBy("group").applyInArrow(pack_group, schema))
