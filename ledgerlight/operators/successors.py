"""Temporal paths: match each edge to its successor and trace the resulting chains."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_position,
    array_prepend,
    arrow_udf,
    col,
    concat,
    expr,
    get,
    isnull,
    last,
    lit,
    stack,
    struct,
    when,
    zip_with,
)

from ledgerlight.operators.batches import is_group_start
from ledgerlight.operators.buckets import filter_not_null
from ledgerlight.operators.ordering import with_range_slices
from ledgerlight.operators.skew import lookup_join, disable_broadcast
from ledgerlight.operators.unions import union_all
from ledgerlight.runtime import written

_INT64_MAX = np.iinfo(np.int64).max


def find_next_similar(
    arrivals: DataFrame, departures: DataFrame, keys: Sequence[str], min_pct: int
) -> DataFrame:
    """Match each arrival to the first later departure with ``min_pct`` to 100 percent of its value.

    Both inputs need the join ``keys`` and the bigint columns ``id``, ``at`` and a positive
    ``value``, all non-null. Ties go to the smaller id. Returns ``id``, ``next`` and ``next_at``
    for matched arrivals only.

    Values are binned so that each search range covers the top of one band and the bottom of the
    next. Each part then has a single bound, so :func:`find_next_at_most` needs no pairwise join.
    """
    band, value = col("_band"), col("value")

    def stack_bounds(
        df: DataFrame, is_query: bool, lower_band: Column, lower: Column
    ) -> DataFrame:
        bounds = stack(lit(2), 2 * band, value, 2 * lower_band + 1, -lower)
        return df.withColumn("_band", _band(value, min_pct)).select(
            *keys,
            "id",
            "at",
            lit(is_query).alias("asks"),
            bounds.alias("_side", "value"),
        )

    min_value = expr(f"(value::decimal(19) * {min_pct} + 99) DIV 100")
    queries = stack_bounds(arrivals, True, band - 1, min_value)
    matches = find_next_at_most(
        queries.union(stack_bounds(departures, False, band, value)), [*keys, "_side"]
    )
    earliest = matches.groupBy("id").agg(
        F.min(struct("next_at", "next")).alias("first")
    )
    return earliest.select("id", "first.next", "first.next_at")


def find_next_at_most(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Match each query row to the first later candidate with an equal or lower ``value``.

    Rows where ``asks`` is true are queries; the rest are candidates. Rows are range-partitioned by
    key and time into slices of bounded size, regardless of skew. Most queries match within their
    slice. The rest skip ahead using per-slice minima and only search the target slice's prefix
    minima: the candidates with a lower value than all earlier ones.
    """

    def search(table: pa.Table) -> pa.Table:
        return _search_slice(table.sort_by("place"), keys)

    sliced = with_range_slices(df, [*keys, "at", "asks", "id"])
    schema = sliced.schema.toNullable().add("next", "long").add("next_at", "long")
    slice_results = written(sliced.groupBy("slice").applyInArrow(search, schema))
    results = [slice_results, _search_later_slices(slice_results, keys)]
    return filter_not_null(
        union_all(part.select("id", "next", "next_at") for part in results), "next"
    )


def trace_simple_paths(edges: DataFrame) -> DataFrame:
    """Build a ``path`` from each edge by following ``next``, stopping before any node repeats.

    ``edges`` has a unique ``id``, a nullable ``next`` edge id, and distinct ``source`` and
    ``target`` nodes. A path is an array of edge structs. Each iteration appends the entire path of
    the next edge (pointer jumping), so a path of n edges takes about log2(n) iterations.
    """
    edge = struct(*edges.drop("next").columns)
    paths = written(edges.select("id", array(edge).alias("path"), "next"))
    finished = []
    nodes = array_prepend(col("path.target"), col("path")[0]["source"])
    is_first_visit = zip_with(
        nodes, array_distinct(nodes), lambda left, right: left.eqNullSafe(right)
    )
    while True:
        finished.append(paths.filter(isnull("next")))
        if (active := filter_not_null(paths, "next")).isEmpty():
            return union_all(finished).drop("next")
        suffixes = union_all([*finished, active]).toDF("next", "rest", "beyond")
        paths = written(
            lookup_join(active, suffixes, ["next"], salt_by=["id"])
            .withColumn("path", concat("path", "rest"))
            .withColumn("returns_at", array_position(is_first_visit, False).cast("int"))
            .selectExpr(
                "id",
                "if(returns_at = 0, path, slice(path, 1, returns_at - 2)) AS path",
                "if(returns_at = 0, beyond, NULL) AS next",
            )
        )


def _band(value: Column, min_pct: int) -> Column:
    """Return the index of the geometric band that contains ``value``.

    Each band starts at the first value whose search range excludes the previous band's start.
    """
    if not 0 < min_pct < 100:
        raise ValueError("The least share must lie between 0 and 100 percent.")
    starts = [1]
    while (start := starts[-1] * 100 // min_pct + 1) <= _INT64_MAX:
        starts.append(start)
    boundaries = expr(f"array({', '.join(f'{start}L' for start in starts)})")

    def bisect(band: Column, stride: Column) -> Column:
        return when(get(boundaries, band + stride) <= value, band + stride).otherwise(
            band
        )

    strides = [1 << bit for bit in reversed(range(len(starts).bit_length()))]
    return aggregate(lit(strides), lit(0), bisect)


def _find_first_at_most(
    values: np.ndarray, starts: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the first index at or after each start whose value is at most the matching limit.

    The index is out of bounds if no value qualifies.
    """
    minima = [values]
    while (half := 1 << len(minima) - 1) < len(values):
        previous = minima[-1]
        minima.append(
            np.append(np.minimum(previous[:-half], previous[half:]), previous[-half:])
        )
    for level in reversed(range(len(minima))):
        starts = starts + ((minima[level].take(starts, mode="clip") > limits) << level)
    return starts


def _search_slice(table: pa.Table, keys: Sequence[str]) -> pa.Table:
    """Return matched queries, the last key's unmatched ones and the first key's prefix minima."""
    group = np.cumsum(is_group_start(table, keys))
    is_query = table["asks"].to_numpy()
    values = table["value"].to_numpy()
    candidates = np.where(is_query, _INT64_MAX, values)
    query_idx = np.flatnonzero(is_query)
    next_idx = np.full(len(table), len(table))
    next_idx[query_idx] = _find_first_at_most(candidates, query_idx, values[query_idx])
    match_idx = pa.array(
        next_idx,
        mask=(is_unmatched := next_idx >= np.searchsorted(group, group, "right")),
    )
    is_prefix_min = (group == 1) & (
        candidates < np.minimum.accumulate(np.append(_INT64_MAX, candidates[:-1]))
    )
    return (
        table.append_column("next", table["id"].take(match_idx))
        .append_column("next_at", table["at"].take(match_idx))
        .filter(~is_unmatched | is_prefix_min | is_query & (group == group[-1]))
    )


def _search_later_slices(slice_results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Resolve unmatched queries in later slices. Collects one value per slice to the driver."""
    prefix_minima = slice_results.filter("NOT asks")
    min_by_slice = dict(prefix_minima.groupBy("slice").agg(F.min("value")).collect())
    minima = np.array(
        [
            min_by_slice.get(i, _INT64_MAX)
            for i in range(max(min_by_slice, default=0) + 2)
        ]
    )

    @arrow_udf("bigint")
    def find_target_slice(slices: pa.Array, limits: pa.Array) -> pa.Array:
        return pa.array(
            _find_first_at_most(minima, slices.to_numpy() + 1, limits.to_numpy())
        )

    unmatched = slice_results.filter(
        f"asks AND next IS NULL AND slice < {len(minima) - 2}"
    )
    queries = unmatched.withColumn("target", find_target_slice("slice", "value"))
    # Replicate the prefix minima per querying slice so that no single task receives every query.
    partition_keys = [*keys, "slice", "target"]
    candidates = prefix_minima.selectExpr(
        *keys, "slice AS target", "value", "asks", "id next", "at next_at"
    )
    replicated = (
        queries.select(*partition_keys)
        .distinct()
        .join(disable_broadcast(candidates), [*keys, "target"])
    )
    value_window = Window.partitionBy(*partition_keys).orderBy("value", "asks")
    return (
        queries.unionByName(replicated, allowMissingColumns=True)
        .withColumns(
            {name: last(name, True).over(value_window) for name in ("next", "next_at")}
        )
        .filter("asks")
    )
