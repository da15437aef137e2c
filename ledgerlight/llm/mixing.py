"""Mix sources by target weight into shards of fixed-length token blocks.

Each source's documents are concatenated and split into blocks. Every output shard samples its
per-source block counts from a multinomial distribution. A source's draws are numbered across all
shards, and a pseudorandom permutation maps each number to a block index, so blocks are sampled
without replacement within an epoch. A join on that index assigns blocks to shard slots. Planning
uses only document sizes; tokens are not shuffled until the plan is executed.
"""

from __future__ import annotations

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    shiftright,
    sort_array,
    struct,
    trim,
    when,
    xxhash64,
)

from ledgerlight.functions.columns import ColumnOrName, to_column
from ledgerlight.llm.documents import row_key, with_join_hint, sanitize_text
from ledgerlight.llm.text_arrays import mix_bits
from ledgerlight.operators.ordering import with_global_row_number
from ledgerlight.operators.skew import lookup_join, disable_broadcast
from ledgerlight.runtime import repartition_if_needed, written

_DRAW_COLUMNS = ("shard", "n_shards", "source_no", "first_draw", "n_draws")
_FAN_OUT = 256
_SOURCES_PER_DRAW = 1 << 14
_ROWS_PER_LANE, _MIN_LANE_BITS = 100_000, 9
_FEISTEL_ROUNDS = 4


class MixPlan(NamedTuple):
    """The sampling plan for a data mix.

    ``sources``
        ``source``, ``weight``, ``source_size`` and ``target``.
    ``pieces``
        One row per document span in the mix: its block's ``shard``, ``position``, ``source``
        and ``epoch``, its ``offset`` in that block, its ``doc_id`` and ``row_key``, and its
        ``start`` and ``length`` in the document's tokens. All indices are zero-based.
    ``documents``
        One row per input row: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, and
        ``taken``, the number of tokens sampled from it, including repeats.
    """

    sources: DataFrame
    pieces: DataFrame
    documents: DataFrame


def words(text: ColumnOrName = "text") -> Column:
    """Split text on ASCII whitespace. This is the default tokenization."""
    return regexp_extract_all(sanitize_text(text), lit(r"[^\x20\x09-\x0D]+"), 0)


def word_count(text: ColumnOrName = "text") -> Column:
    """Count the ``words`` without materializing the array."""
    normalized = trim(regexp_replace(sanitize_text(text), r"[\x20\x09-\x0D]+", " "))
    n_spaces = octet_length(normalized) - octet_length(replace(normalized, lit(" ")))
    return n_spaces + (normalized != "").cast("int")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: ColumnOrName | None = None,
    budget: float = 1.0,
    max_epochs: int = 3,
    block_tokens: int = 2048,
    blocks_per_shard: int = 512,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the total token count from ``(source, weight)`` rows.

    ``size`` is each document's token count and defaults to its word count. Each source meets its
    target to the nearest token, and no document is sampled more than ``max_epochs`` times. Only a
    source's last block and last draw can be partial. The plan is deterministic for the same rows
    and ``seed``, regardless of partitioning.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and
    duplicate ``weights`` entries are summed. A null text or size counts as zero tokens. Duplicate
    rows and rows with a null id are separate documents. There is no document length limit, other
    columns are ignored, and empty input produces an empty plan.
    """
    if min(max_epochs, block_tokens, blocks_per_shard) < 1 or budget < 0:
        raise ValueError(
            "Epochs, blocks and shards must be positive, and the budget not negative."
        )
    size = greatest(word_count() if size is None else to_column(size), lit(0)).cast(
        "bigint"
    )
    doc_sizes = written(
        repartition_if_needed(docs).select(
            monotonically_increasing_id().alias("row"),
            row_key(docs).alias("row_key"),
            col("source").cast("string"),
            size.alias("size"),
        )
    )
    source_weights = weights.select(
        col("source").cast("string"), col("weight").cast("double")
    )
    sources = with_global_row_number(
        doc_sizes.unionByName(source_weights, allowMissingColumns=True)
        .groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.sum("weight").alias("weight"))
        .dropna(subset="source_size"),
        [asc_nulls_last("source")],
        "source_no",
    )
    sources = written(with_target_sizes(sources, budget, max_epochs))
    lookup = with_join_hint(sources)
    doc_offsets = written(_with_document_offsets(doc_sizes, lookup, seed))
    slots = _assign_shard_slots(sources, lookup, block_tokens, blocks_per_shard, seed)
    pieces = written(
        _split_into_blocks(doc_offsets, block_tokens)
        .join(disable_broadcast(slots), ["source_no", "block"])
        .withColumn("length", least("length", col("room") - col("offset")))
        .filter(col("length") > 0)
    )
    sampled_counts = pieces.groupBy("row").agg(F.sum("length").alias("taken"))
    documents = (
        doc_offsets.join(sampled_counts, "row", "left")
        .fillna({"taken": 0})
        .join(lookup, "source_no")
    )
    placement_cols = ["shard", "position", "source", "epoch", "offset"]
    return MixPlan(
        sources.select("source", "weight", "source_size", "target"),
        pieces.select(*placement_cols, "row_key.doc_id", "row_key", "start", "length"),
        documents.select(
            "row_key.doc_id", "source", "size", "source_size", "target", "taken"
        ),
    )


def build_mixed_blocks(
    docs: DataFrame, plan: MixPlan, tokens: ColumnOrName | None = None
) -> DataFrame:
    """Execute a plan, returning each block's ``shard``, ``position``, ``source`` and ``tokens``.

    ``tokens`` must be the array whose size was used for planning, and defaults to ``words``. The
    join is salted to spread heavily duplicated rows across tasks. All blocks of a shard end up in
    the same partition.
    """
    tokens_col = (words() if tokens is None else to_column(tokens)).alias("tokens")
    distinct_docs = docs.select(
        row_key(docs).alias("row_key"), tokens_col
    ).dropDuplicates(["row_key"])
    piece_tokens = F.slice(
        "tokens", col("start").cast("int") + 1, col("length").cast("int")
    )
    sorted_pieces = sort_array(collect_list(struct("offset", "tokens")))["tokens"]
    slot_cols = ["shard", "position"]
    return (
        lookup_join(
            plan.pieces, distinct_docs, ["row_key"], salt_by=slot_cols, broadcast=False
        )
        .select(*slot_cols, "source", "offset", piece_tokens.alias("tokens"))
        .repartition("shard")
        .groupBy(*slot_cols, "source")
        .agg(flatten(sorted_pieces).alias("tokens"))
    )


def write_mixed_shards(
    docs: DataFrame, plan: MixPlan, path: str, tokens: ColumnOrName | None = None
) -> DataFrame:
    """Write the output of :func:`build_mixed_blocks` to a new directory, one file per shard.

    Files are sorted by position, so reading any shard sequentially yields the mix. Returns the
    ``n_blocks`` and ``n_tokens`` written per ``shard`` and ``source``. An empty plan has no shards.
    """
    blocks = build_mixed_blocks(docs, plan, tokens).sortWithinPartitions(
        "shard", "position"
    )
    blocks.write.partitionBy("shard").parquet(path)
    return (
        docs.sparkSession.read.schema(blocks.schema)
        .parquet(path)
        .groupBy("shard", "source")
        .agg(count("*").alias("n_blocks"), F.sum(F.size("tokens")).alias("n_tokens"))
    )


def with_target_sizes(
    sources: DataFrame, budget: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """Add a ``target`` column allocating ``budget`` times the total ``source_size`` by ``weight``.

    Each target is capped at ``max_epochs`` times the source's size. The excess is redistributed by
    weight among the remaining sources until no target exceeds its cap.
    """
    weight = greatest("weight", lit(0.0))
    cap = col("source_size") * max_epochs
    is_capped = lit(False)
    n_capped = None
    target = lit(0.0)
    while True:
        stats = sources.agg(
            count_if(is_capped).alias("n_full"),
            (F.sum("source_size") * budget - F.sum(cap * is_capped.cast("int"))).alias(
                "left"
            ),
            F.sum(when(~is_capped, weight)).alias("weight"),
        ).first()
        if not stats.weight or (n_capped is not None and stats.n_full <= n_capped):
            return sources.withColumns({"weight": weight, "target": least(target, cap)})
        n_capped = stats.n_full
        target = weight * stats.left / stats.weight
        is_capped = target >= cap


def permute_indices(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map each ``index`` through a pseudorandom permutation of ``range(size)`` seeded by ``key``.

    Uses a Feistel network over the next power of four with cycle walking, so no lookup table is
    needed for a range of any size. Out-of-range indices are returned unchanged.
    """
    half_bits = ((np.frexp(size)[1] + 1) // 2).astype(np.uint64)
    result, size, key = (values.astype(np.uint64) for values in (index, size, key))
    pending = np.flatnonzero(result < size)
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        high = result[pending] >> bits
        low = result[pending] & mask
        for round_idx in range(_FEISTEL_ROUNDS):
            high, low = (
                low,
                high ^ mix_bits(mix_bits(key[pending] + round_idx) + low) & mask,
            )
        result[pending] = high << bits | low
        pending = pending[result[pending] >= size[pending]]
    return result.astype(np.int64)


def _with_document_offsets(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Add each document's start offset in a randomly ordered concatenation of its source.

    Documents are bucketed by the leading bits of the sort key, so no task sorts an entire source.
    """
    bits = max(_MIN_LANE_BITS, (doc_sizes.count() // _ROWS_PER_LANE).bit_length())
    sort_key = xxhash64(lit(seed), "row_key")
    bucketed = doc_sizes.withColumn(
        "lane", struct("source", shiftright(sort_key, 64 - bits).alias("no"))
    )
    source_window = Window.partitionBy("source_no").orderBy("lane.no")
    bucket_offsets = (
        bucketed.groupBy("lane")
        .agg(F.sum("size").alias("size"))
        .join(sources, col("lane.source").eqNullSafe(sources["source"]))
        .select(
            "lane",
            "source_no",
            (F.sum("size").over(source_window) - col("size")).alias("begin"),
        )
    )
    running_size = F.sum("size").over(
        Window.partitionBy("lane").orderBy(sort_key, "row_key", "row")
    )
    begin = (col("begin") + running_size - col("size")).alias("begin")
    return bucketed.join(bucket_offsets, "lane").select(
        "row", "row_key", "source_no", "size", begin
    )


def _split_into_blocks(doc_offsets: DataFrame, block_tokens: int) -> DataFrame:
    begin = col("begin")
    block_begin = col("block") * block_tokens
    start = greatest(begin, block_begin)
    stop = least("end", block_begin + block_tokens)
    blocks = expr(f"sequence(begin DIV {block_tokens}, (end - 1) DIV {block_tokens})")
    piece_cols = {
        "start": start - begin,
        "offset": start - block_begin,
        "length": stop - start,
    }
    return (
        doc_offsets.filter(col("size") > 0)
        .withColumn("end", begin + col("size"))
        .withColumn("block", explode(blocks))
        .withColumns(piece_cols)
        .drop("begin", "end", "size")
    )


def _assign_shard_slots(
    sources: DataFrame,
    lookup: DataFrame,
    block_tokens: int,
    blocks_per_shard: int,
    seed: int,
) -> DataFrame:
    """Return one row per shard position with its assigned ``block`` and token limit (``room``)."""

    @arrow_udf("bigint")
    def permute(index: pa.Array, size: pa.Array, key: pa.Array) -> pa.Array:
        return pa.array(
            permute_indices(index.to_numpy(), size.to_numpy(), key.to_numpy())
        )

    def block_count_sql(tokens: str) -> str:
        return f"(({tokens} + {block_tokens - 1}) DIV {block_tokens})"

    quota = "bigint(round(target))"
    n_blocks = block_count_sql("source_size")
    n_draws = f"{quota} DIV source_size * {n_blocks} + {block_count_sql(f'{quota} % source_size')}"
    draw_counts = sources.filter(f"{quota} > 0").selectExpr(
        "source_no", f"{n_draws} AS n_draws"
    )
    key = xxhash64(lit(seed), "source", "epoch")
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(key, "turn"), "source_no", "draw"
    )
    return (
        _allocate_draws_to_shards(draw_counts, blocks_per_shard, seed)
        .repartition("shard")
        .join(lookup, "source_no")
        .selectExpr(
            "*", "explode(sequence(first_draw, first_draw + n_draws - 1)) AS draw"
        )
        .selectExpr("*", f"draw DIV {n_blocks} AS epoch", f"draw % {n_blocks} AS turn")
        .select(
            "shard",
            (row_number().over(shard_window) - 1).alias("position"),
            "source",
            "source_no",
            "epoch",
            permute("turn", expr(f"source_size DIV {block_tokens}"), key).alias(
                "block"
            ),
            expr(f"{quota} - epoch * source_size - turn * {block_tokens}").alias(
                "room"
            ),
        )
    )


def _allocate_draws_to_shards(
    draw_counts: DataFrame, blocks_per_shard: int, seed: int
) -> DataFrame:
    """Distribute each source's ``n_draws`` across shards by recursively splitting shard ranges."""

    def split_range(counts: pa.Table) -> pa.Table:
        return _multinomial_split(counts.sort_by("source_no"), seed)

    n_shards = math.ceil(
        (draw_counts.agg(F.sum("n_draws")).first()[0] or 1) / blocks_per_shard
    )
    root_range = {"shard": lit(0), "n_shards": lit(n_shards), "first_draw": lit(0)}
    allocated = draw_counts.withColumns(root_range).select(
        *(col(name).cast("bigint") for name in _DRAW_COLUMNS)
    )
    source_bucket = expr(f"source_no DIV {_SOURCES_PER_DRAW}")
    while n_shards > 1:
        allocated = allocated.groupBy("shard", source_bucket).applyInArrow(
            split_range, allocated.schema.toNullable()
        )
        n_shards = math.ceil(n_shards / _FAN_OUT)
    return allocated


def _multinomial_split(counts: pa.Table, seed: int) -> pa.Table:
    """Split a shard range into subranges and sample the per-source draw counts of each.

    Probabilities are proportional to each source's remaining draws, so sampling error does not
    accumulate and every source hits its exact total. Draws exceeding the remainder are resampled.
    """
    shards, n_shards, source_no, first_draw, remaining = (
        counts[name].to_numpy() for name in _DRAW_COLUMNS
    )
    shard, n_shards, total = int(shards[0]), int(n_shards[0]), int(remaining.sum())
    rng = np.random.default_rng([seed % 2**64, shard, n_shards, source_no[0]])
    parts, n_parts = [], n_shards
    while n_parts > _FAN_OUT:
        n_parts = math.ceil(n_parts / _FAN_OUT)
    for start, stop in pairwise(
        n_shards * part // n_parts for part in range(n_parts + 1)
    ):
        drawn = np.zeros_like(remaining)
        n_slots = total * stop // n_shards - total * start // n_shards
        while n_unfilled := n_slots - drawn.sum():
            available = remaining - drawn
            drawn += np.minimum(
                rng.multinomial(n_unfilled, available / available.sum()), available
            )
        columns = np.broadcast_arrays(
            shard + start, stop - start, source_no, first_draw, drawn
        )
        parts.append(np.stack(columns)[:, drawn > 0])
        first_draw = first_draw + drawn
        remaining = remaining - drawn
    return pa.table(list(np.hstack(parts)), _DRAW_COLUMNS)
