"""Critical path analysis for trees of nested time ranges.

Normal-sized trees are shuffled once and processed in batches within a task. Trees too large for a
single task are processed with joins. Both strategies use pointer doubling, across levels as well as
across siblings, so the number of iterations is logarithmic for both deep and wide trees.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, isnull, lit

from ledgerlight.operators.batches import rebatch_by_group
from ledgerlight.operators.buckets import filter_not_null
from ledgerlight.operators.ordering import with_running_total
from ledgerlight.operators.skew import (
    estimate_heavy_keys,
    lookup_join,
    split_by_heavy_keys,
)
from ledgerlight.operators.unions import union_all
from ledgerlight.runtime import written


def find_critical_nodes(nodes: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Return ``tree``, ``node``, ``extra_cols``, ``root`` and ``own_time`` for each critical node.

    ``nodes`` has the bigint columns ``tree``, ``node``, ``parent``, ``start`` and ``end``; rows
    with the same node are duplicates. A node is a root if its parent is not in its tree. Nodes
    with no path to a root are dropped. Each range is clipped to its parent's range.

    Roots are critical. A critical node's critical children are selected backwards from its end:
    each step picks the non-empty child that ends last, at or before the start of the previous pick.
    Ties are broken by earliest start, then smallest node ID. ``own_time`` is the part of a node's
    range not covered by those children, so it sums to the duration of the root.
    """
    output_cols = ["tree", "node", *extra_cols]
    nodes = nodes.select(*output_cols, "parent", "start", "end")
    heavy_keys = estimate_heavy_keys(nodes, ["tree"])
    if not heavy_keys:
        return _solve_in_tasks(nodes, output_cols)
    regular_df, skewed_df = split_by_heavy_keys(nodes, ["tree"], heavy_keys)
    return _solve_in_tasks(regular_df, output_cols).unionByName(
        _solve_by_joins(skewed_df, output_cols)
    )


def _solve_in_tasks(nodes: DataFrame, output_cols: Sequence[str]) -> DataFrame:
    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for trees in rebatch_by_group(batches, ["tree"]):
            yield from _solve_table(trees, output_cols).to_batches()

    schema = (
        nodes.select(*output_cols)
        .schema.toNullable()
        .add("root", "long")
        .add("own_time", "long")
    )
    partitioned = nodes.repartition("tree").distinct().sortWithinPartitions("tree")
    return partitioned.mapInArrow(solve_partition, schema)


def _solve_table(nodes: pa.Table, output_cols: Sequence[str]) -> pa.Table:
    tree, node, start, end = (
        nodes[name].to_numpy() for name in ("tree", "node", "start", "end")
    )
    parent = (
        pc.index_in(nodes["parent"], nodes["node"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    is_root = (parent < 0) | (tree[parent] != tree)
    jump_table = [np.where(is_root, np.arange(len(tree)), parent)]
    while (
        is_root[top_ancestor := jump_table[-1][jump_table[-1]]].sum()
        > is_root[jump_table[-1]].sum()
    ):
        jump_table.append(top_ancestor)
    for ancestor in [*jump_table, top_ancestor]:
        start, end = np.maximum(start, start[ancestor]), np.minimum(end, end[ancestor])

    children = np.flatnonzero(~is_root & is_root[top_ancestor] & (start < end))
    selected = children[
        _select_critical_children(
            *(values[children] for values in (parent, start, end, node))
        )
    ]
    own_time = end - start
    is_critical = is_root.copy()
    np.subtract.at(own_time, parent[selected], own_time[selected])
    is_critical[selected] = True
    for ancestor in jump_table:
        is_critical = is_critical & is_critical[ancestor]
    result = nodes.select(output_cols).append_column(
        "root", pa.array(node[top_ancestor])
    )
    return result.append_column("own_time", pa.array(own_time)).filter(is_critical)


def _select_critical_children(
    parent: np.ndarray, start: np.ndarray, end: np.ndarray, node: np.ndarray
) -> np.ndarray:
    """Return the indices of the children selected by traversing back from each parent's end."""
    order = np.lexsort((node, start, -end, parent))
    size = len(node)
    # Encode parent and time as one sort key, so a single binary search finds each child's successor.
    time_rank = np.unique(-np.append(end[order], start[order]), return_inverse=True)[1]
    parent = parent[order].astype(np.int64)
    end_keys, start_keys = (
        parent * 2 * size + ranks for ranks in np.split(time_rank, 2)
    )
    jump = np.searchsorted(end_keys, start_keys)
    jump = np.append(
        np.where(jump < np.searchsorted(parent, parent, "right"), jump, size), size
    )
    reached = np.flatnonzero(np.diff(parent, prepend=-1))
    while len(newly_reached := jump[reached][jump[reached] < size]):
        reached = np.append(reached, newly_reached)
        jump = jump[jump]
    return order[reached]


def _solve_by_joins(nodes: DataFrame, output_cols: Sequence[str]) -> DataFrame:
    nodes = written(nodes.distinct())
    parents = nodes.selectExpr("tree", "node AS parent", "node AS _found")
    linked = lookup_join(nodes, parents, ["tree", "parent"], "left", salt_by=["node"])
    clipped = _resolve_roots_and_clip(
        linked.selectExpr("node", "_found AS parent", "start", "end")
    )
    children = filter_not_null(clipped, "parent").filter("start < end")
    selected = children.join(
        _select_critical_children_by_joins(children), "node", "left_semi"
    )
    critical = _resolve_roots_and_clip(
        clipped.filter(isnull("parent")).unionByName(selected)
    )
    duration = col("end") - col("start")
    child_durations = critical.groupBy(col("parent").alias("node")).agg(
        F.sum(duration).alias("_waited")
    )
    return (
        critical.join(child_durations, "node", "left")
        .join(nodes.select(*output_cols), "node")
        .select(
            *output_cols,
            "root",
            (duration - coalesce("_waited", lit(0))).alias("own_time"),
        )
    )


def _resolve_roots_and_clip(nodes: DataFrame) -> DataFrame:
    """Return the nodes that have a path to a root, with their ``root`` and clipped range."""
    pointers = written(nodes.withColumns({"root": col("node"), "up": col("parent")}))
    resolved = []
    while True:
        resolved.append(pointers.filter(isnull("up")))
        n_total, n_pending = pointers.agg(count("*"), count("up")).first()
        if n_pending in (0, n_total):
            return union_all(resolved).drop("up")
        pending = filter_not_null(pointers, "up")
        ancestors = union_all([*resolved, pending]).selectExpr(
            "node AS up", "struct(*) AS above"
        )
        pointers = written(
            lookup_join(pending, ancestors, ["up"], salt_by=["node"]).selectExpr(
                "node",
                "parent",
                "greatest(start, above.start) AS start",
                "least(end, above.end) AS end",
                "above.root",
                "above.up",
            )
        )


def _select_critical_children_by_joins(children: DataFrame) -> DataFrame:
    """Select the same children as ``_select_critical_children``, using joins.

    With siblings ranked by descending end time, a child's successor is the first sibling that
    ends at or before the child's start.
    """
    endpoints_expr = "stack(2, end, 1, start, 0) AS (at, ends)"
    endpoints = children.selectExpr("parent", "node", "start", endpoints_expr)
    order = [desc("at"), "ends", "start", "node"]
    pointers = written(
        with_running_total(endpoints, ["parent"], order, col("ends"))
        .groupBy("parent", "node")
        .agg(
            expr("max(so_far) FILTER (WHERE ends = 1)").alias("rank"),
            expr("max(so_far + 1) FILTER (WHERE ends = 0 AND so_far < in_all)").alias(
                "jump"
            ),
        )
        .withColumn("reached", col("rank") == 1)
    )
    while not pointers.filter("rank = 1 AND jump IS NOT NULL").isEmpty():
        successors = pointers.selectExpr("parent", "rank AS jump", "jump AS further")
        reached = (
            filter_not_null(pointers, "jump")
            .filter("reached")
            .selectExpr("parent", "jump rank", "true hit")
        )
        pointers = written(
            lookup_join(
                pointers, successors, ["parent", "jump"], "left", salt_by=["node"]
            )
            .join(reached, ["parent", "rank"], "left")
            .selectExpr(
                "parent",
                "node",
                "rank",
                "further AS jump",
                "nvl(hit, reached) AS reached",
            )
        )
    return pointers.filter("reached")
