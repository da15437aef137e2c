"""Exact nearest-neighbour search by inner product, using a block matrix join on int8 codes.

Queries are broadcast in blocks to avoid shuffling the corpus. Within a tile, the product of the
int8 codes estimates every score with a guaranteed error bound. A pair is pruned if its upper bound
is below the lower bounds of k others. The remaining candidates are rescored in double precision and
pushed onto the query's top-k heap. The bounds always hold, so no true neighbour is pruned.

One task per core streams its corpus partition, and only its heaps are shuffled. Shuffle size
therefore scales with the number of queries, not with the size of the corpus.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    exists,
    forall,
    posexplode,
    size,
    xxhash64,
)

from ledgerlight.llm.text_arrays import group_positions, sizes_to_offsets, runs
from ledgerlight.operators.ordering import with_global_row_number
from ledgerlight.runtime import make_temp_path

# Rankings store negated scores, so an ascending sort puts the nearest first and breaks ties by id.
_RANKING_TYPE = pa.list_(pa.struct([("cost", pa.float64()), ("vec_id", pa.int64())]))
_RANKING_DDL = "array<struct<cost: double, vec_id: bigint>>"

_CELLS_PER_TILE = 1 << 18
_VALUES_PER_HEAP_ENTRY = 12


class _QuantisedVectors(NamedTuple):
    codes: np.ndarray
    scale: np.ndarray
    norm: np.ndarray
    error: np.ndarray


def nearest_neighbours(
    queries: DataFrame, corpus: DataFrame, k: int = 20, values_per_block: int = 1 << 22
) -> DataFrame:
    """Return each query's top ``k`` neighbours: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; normalise the vectors for cosine similarity.
    Ranks start at 1, and ties go to the smaller id. Null ids and vectors that are null, zero or
    contain a null or non-finite value are skipped. Duplicate rows and ids count separately; only
    self-matches (same id and vector as the query) are excluded. Only vectors of equal dimension are
    compared. Other columns are ignored, and the result is empty if either input is empty.

    A query block and its heaps use at most the memory of ``values_per_block`` doubles, but always
    hold at least one query. Each block costs one corpus scan. Block size does not affect results.
    """
    spark = corpus.sparkSession
    path = make_temp_path(corpus.sparkSession, "neighbours")
    queries = with_global_row_number(
        _filter_valid_vectors(queries), ["identity"], "query"
    )
    n_queries, max_dim = queries.agg(count("*"), F.max(size("embedding"))).first()
    block_size = max(
        1, values_per_block // ((max_dim or 1) + k * _VALUES_PER_HEAP_ENTRY)
    )
    valid_corpus = _filter_valid_vectors(corpus).coalesce(
        spark.sparkContext.defaultParallelism
    )
    for start in range(0, n_queries or 1, block_size):
        block = queries.filter(col("query").between(start + 1, start + block_size))
        neighbours = _search_query_block(
            valid_corpus, block_bc := spark.sparkContext.broadcast(block.toArrow()), k
        )
        neighbours.write.parquet(f"{path}/{start}")
        block_bc.destroy()
    return spark.read.schema(neighbours.schema).parquet(path, recursiveFileLookup=True)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    return (
        vectors.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
        .select(col("vec_id").cast("bigint"), "embedding")
        .withColumn(
            "identity", xxhash64("vec_id", col("embedding").cast("array<double>"))
        )
    )


def _search_query_block(
    corpus: DataFrame, block_bc: Broadcast[pa.Table], k: int
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = {
            dim: _TopKSearch(rows, k)
            for dim, rows in _group_by_dimension(block_bc.value)
        }
        for dim, rows in (
            group for batch in batches for group in _group_by_dimension(pa.table(batch))
        ):
            if dim in searches:
                for chunk in runs(np.full(len(rows), dim), _CELLS_PER_TILE):
                    searches[dim].meet(rows[chunk])
        for search in searches.values():
            yield from search.rankings().to_batches()

    @arrow_udf(_RANKING_DDL)
    def merge_rankings(collected: pa.Array) -> pa.Array:
        rankings = collected.flatten()
        costs, ids = (values.to_numpy() for values in rankings.flatten().flatten())
        bounds = pairwise(sizes_to_offsets(rankings.value_lengths().to_numpy()))
        iterators = (zip(costs[start:stop], ids[start:stop]) for start, stop in bounds)
        merged = (
            heapq.merge(*islice(iterators, n))
            for n in collected.value_lengths().to_pylist()
        )
        return pa.array([list(islice(hits, k)) for hits in merged], _RANKING_TYPE)

    return (
        corpus.mapInArrow(
            search_partition, f"query bigint, vec_id bigint, ranking {_RANKING_DDL}"
        )
        .groupBy("query", col("vec_id").alias("query_id"))
        .agg(collect_list("ranking").alias("rankings"))
        .select(
            "query_id", merge_rankings.asNondeterministic()("rankings").alias("ranking")
        )
        .select("query_id", posexplode("ranking").alias("place", "hit"))
        .selectExpr(
            "query_id", "place + 1 AS rank", "hit.vec_id", "0D - hit.cost AS score"
        )
    )


class _TopKSearch:
    """Top-k search for queries of one dimension, with a min-heap of the best matches per query."""

    def __init__(self, queries: pa.Table, k: int) -> None:
        self._queries = queries
        self._k = k
        self._vectors = _to_embedding_matrix(queries)
        self._identities, self._quantised = queries["identity"].to_numpy(), _quantise(
            self._vectors
        )
        self._heaps: list[list[tuple[float, int]]] = [[] for _ in range(len(queries))]
        self._to_beat = np.full(len(queries), -np.inf)

    def meet(self, rows: pa.Table) -> None:
        rows = _drop_excess_duplicates(rows, self._k)
        ids = rows["vec_id"].to_numpy()
        vectors = _to_embedding_matrix(rows)
        for query_idx, corpus_idx in self._survivors(
            _quantise(vectors), rows["identity"].to_numpy()
        ):
            for chunk in runs(
                np.full(len(query_idx), vectors.shape[1]), _CELLS_PER_TILE
            ):
                # Sum sequentially so identical vectors get identical scores in every tile.
                terms = self._vectors[query_idx[chunk]] * vectors[corpus_idx[chunk]]
                self._push(
                    query_idx[chunk],
                    np.cumsum(terms, axis=1)[:, -1],
                    ids[corpus_idx[chunk]],
                )

    def rankings(self) -> pa.Table:
        top_k = [
            sorted((-score, -neg_id) for score, neg_id in heap) for heap in self._heaps
        ]
        query_keys = self._queries.select(["query", "vec_id"])
        return query_keys.append_column("ranking", pa.array(top_k, _RANKING_TYPE))

    def _survivors(
        self, corpus: _QuantisedVectors, identities: np.ndarray
    ) -> Iterator[tuple]:
        # These float types hold sums of int8 products exactly and have fast matrix multiplication.
        exact_type = (
            np.float32 if corpus.codes.shape[1] * 127**2 < 2**24 else np.float64
        )
        corpus_codes = corpus.codes.astype(exact_type).T
        n_rows = len(identities)
        for tile in runs(np.full(len(self._heaps), n_rows), _CELLS_PER_TILE):
            queries = _QuantisedVectors(*(field[tile] for field in self._quantised))
            products = queries.codes.astype(exact_type) @ corpus_codes
            estimate = products * np.outer(queries.scale, corpus.scale)
            estimate[self._identities[tile, None] == identities] = np.nan
            error_bound = np.outer(queries.error, corpus.norm)
            error_bound += np.outer(queries.norm + queries.error, corpus.error)
            threshold = self._to_beat[tile]
            if n_rows >= self._k and np.isinf(threshold).any():
                kth_lower_bound = -np.partition(
                    error_bound - estimate, self._k - 1, axis=1
                )[:, self._k - 1]
                threshold = np.fmax(threshold, kth_lower_bound)
            query_idx, corpus_idx = np.nonzero(
                estimate + error_bound >= threshold[:, None]
            )
            yield query_idx + tile.start, corpus_idx

    def _push(self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        is_candidate = scores >= self._to_beat[query_idx]
        for query, score, vec_id in zip(
            *(x[is_candidate].tolist() for x in (query_idx, scores, ids))
        ):
            heap = self._heaps[query]
            (heapq.heappush if len(heap) < self._k else heapq.heappushpop)(
                heap, (score, -vec_id)
            )
            if len(heap) == self._k:
                self._to_beat[query] = heap[0][0]


def _group_by_dimension(rows: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    dims = rows["embedding"].combine_chunks().value_lengths().to_numpy()
    return ((dim, rows.filter(dims == dim)) for dim in np.unique(dims))


def _to_embedding_matrix(rows: pa.Table) -> np.ndarray:
    values = rows["embedding"].combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(len(rows), -1)


def _drop_excess_duplicates(rows: pa.Table, k: int) -> pa.Table:
    """Keep the 2k lowest-id copies of each vector: k that can win ties, plus k self-matches."""

    def first_n_per_key(keys: np.ndarray, n: int) -> np.ndarray:
        _, group_ids, counts = np.unique(keys, return_inverse=True, return_counts=True)
        return np.argsort(group_ids, kind="stable")[group_positions(counts)[1] < n]

    rows = rows.take(first_n_per_key(rows["identity"].to_numpy(), k)).sort_by("vec_id")
    vectors = _to_embedding_matrix(rows)
    return rows.take(
        first_n_per_key(
            vectors.view(np.dtype((np.void, vectors[0].nbytes))).ravel(), 2 * k
        )
    )


def _quantise(vectors: np.ndarray) -> _QuantisedVectors:
    """Quantise to int8 with a per-vector scale. ``error`` bounds the L2 norm of the residual."""
    scale = np.abs(vectors).max(axis=1) / 127
    codes = np.rint(vectors / scale[:, None]).astype(np.int8)
    norm = np.linalg.norm(vectors, axis=1)
    error = np.linalg.norm(vectors - codes * scale[:, None], axis=1) + 1e-9 * norm
    return _QuantisedVectors(codes, scale, norm, error)
