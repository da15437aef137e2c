"""Compute roots, depths and subtree sizes from parent pointers, tolerating orphans and cycles.

Both strategies use pointer doubling: each iteration points every node at its ancestor's ancestor,
so a chain of depth d takes about log2(d) iterations. Normal-sized trees are shuffled once and
processed in batches within a task. Trees too large for a task take one Spark join per iteration.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull

from ledgerlight.operators.batches import rebatch_by_group
from ledgerlight.operators.skew import (
    estimate_heavy_keys,
    lookup_join,
    split_by_heavy_keys,
)
from ledgerlight.operators.unions import union_all
from ledgerlight.runtime import written


def resolve_forest(nodes: DataFrame, inherit: Sequence[str] = ()) -> DataFrame:
    """Compute each node's ``root``, ``depth`` and number of ``descendants``.

    ``nodes`` has the bigint columns ``tree``, ``node`` and ``parent``; rows with the same node
    are duplicates. A node is a root if its parent is not in its tree. The root's value of each
    ``inherit`` column is returned as ``root_<name>``. All computed columns are null for nodes
    with no path to a root.
    """
    nodes = nodes.select(*dict.fromkeys(["tree", "node", "parent", *inherit]))
    heavy_keys = estimate_heavy_keys(nodes, ["tree"])
    if not heavy_keys:
        return _resolve_in_tasks(nodes, inherit)
    regular_df, skewed_df = split_by_heavy_keys(nodes, ["tree"], heavy_keys)
    return _resolve_in_tasks(regular_df, inherit).unionByName(
        _resolve_by_joins(skewed_df, inherit)
    )


def follow_to_roots(edges: DataFrame) -> DataFrame:
    """Use joins to find the ``root`` of each ``node`` with a ``parent``. Input must be acyclic."""
    pointers = written(edges.select("node", col("parent").alias("root")))
    while True:
        ancestors = pointers.selectExpr("node AS root", "root AS next_root")
        joined = written(pointers.join(ancestors, "root", "left"))
        if joined.filter(isnotnull("next_root")).isEmpty():
            return pointers
        pointers = joined.select("node", coalesce("next_root", "root").alias("root"))


def _resolve_in_tasks(nodes: DataFrame, inherit: Sequence[str]) -> DataFrame:
    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for trees in rebatch_by_group(batches, ["tree"]):
            yield from _resolve_table(trees, inherit).to_batches()

    schema = "tree bigint, node bigint, root bigint, depth bigint, descendants bigint"
    for name in inherit:
        schema += f", root_{name} {nodes.schema[name].dataType.simpleString()}"
    partitioned = nodes.repartition("tree").distinct().sortWithinPartitions("tree")
    return partitioned.mapInArrow(resolve_partition, schema)


def _resolve_table(nodes: pa.Table, inherit: Sequence[str]) -> pa.Table:
    tree = nodes["tree"].to_numpy()
    parent = (
        pc.index_in(nodes["parent"], nodes["node"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    has_parent = (parent >= 0) & (tree[parent] == tree)
    ancestor = np.where(has_parent, parent, np.arange(len(tree)))
    depth = has_parent.astype(np.int64)
    subtree_size = np.ones(len(tree), np.int64)

    jump_length = 1
    prev_n_pending = None
    pending = np.flatnonzero(has_parent)
    while len(pending) not in (0, prev_n_pending):
        target = ancestor[pending]
        np.add.at(subtree_size, target, subtree_size[pending])
        depth[pending] += depth[target]
        ancestor[pending] = ancestor[target]
        jump_length = 2 * jump_length
        prev_n_pending = len(pending)
        pending = pending[depth[pending] == jump_length]

    is_unresolved = depth == jump_length
    root = pa.array(ancestor, mask=is_unresolved)
    return pa.table(
        {
            "tree": nodes["tree"],
            "node": nodes["node"],
            "root": nodes["node"].take(root),
            "depth": pa.array(depth, mask=is_unresolved),
            "descendants": pa.array(subtree_size - 1, mask=is_unresolved),
            **{f"root_{name}": nodes[name].take(root) for name in inherit},
        }
    )


def _resolve_by_joins(nodes: DataFrame, inherit: Sequence[str]) -> DataFrame:
    nodes = written(nodes.distinct())
    parents = nodes.selectExpr("tree", "node AS parent", "node AS up")
    linked = lookup_join(nodes, parents, ["tree", "parent"], "left", salt_by=["node"])
    pointers = written(
        linked.selectExpr(
            "tree",
            "node",
            "nvl(up, node) AS up",
            "bigint(up IS NOT NULL) AS depth",
            "1L AS size",
        )
    )

    # A node is pending while its depth equals the jump length, and only pending nodes are
    # rewritten. Once an iteration resolves none, only nodes in or below cycles remain.
    resolved, size_contributions = [], []
    jump_length, prev_n_pending = 1, None
    while True:
        resolved.append(pointers.filter(col("depth") < jump_length))
        pending = pointers.filter(col("depth") == jump_length)
        size_contributions.append(pending.selectExpr("up AS node", "size"))
        if (n_pending := pending.count()) in (0, prev_n_pending):
            break
        pointers = written(_jump_pointers(pending, union_all([*resolved, pending])))
        jump_length = 2 * jump_length
        prev_n_pending = n_pending

    roots = nodes.selectExpr(
        "node AS root", *(f"{name} AS root_{name}" for name in inherit)
    )
    descendant_counts = (
        union_all(size_contributions)
        .groupBy("node")
        .agg(F.sum("size").alias("descendants"))
    )
    rooted = union_all(resolved).selectExpr("tree", "node", "up AS root", "depth")
    return (
        lookup_join(rooted, roots, ["root"], salt_by=["node"])
        .join(descendant_counts, "node", "left")
        .fillna({"descendants": 0})
        .unionByName(pending.select("tree", "node"), allowMissingColumns=True)
    )


def _jump_pointers(pending: DataFrame, all_nodes: DataFrame) -> DataFrame:
    """Run one pointer doubling step, adding each pending node's size to its ancestor's."""
    ancestors = all_nodes.selectExpr("node AS up", "up AS next_up", "depth AS further")
    size_increments = pending.groupBy(col("up").alias("node")).agg(
        F.sum("size").alias("gain")
    )
    return (
        lookup_join(pending, ancestors, ["up"], salt_by=["node"])
        .join(size_increments, "node", "left")
        .selectExpr(
            "tree",
            "node",
            "next_up AS up",
            "depth + further AS depth",
            "size + nvl(gain, 0) AS size",
        )
    )
