"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    when,
)

from ledgerlight.operators.skew import coalesce_for_rows
from ledgerlight.runtime import written


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Compute the connected components of undirected ``(node, other)`` edges.

    Returns ``(node, root)``, where ``root`` is the smallest node in the component. Roots have no
    row of their own. Duplicate edges, self-loops and edges with a null endpoint are ignored.

    No step collects a node's neighbours, and AQE can split partitions skewed by high-degree nodes
    in every join. Edges are materialized after each iteration, so losing an executor requires
    recomputing at most one iteration.
    """
    node = col("node")
    root = col("root")
    min_node = col("lowest")
    edges = written(
        input_edges.filter(node != col("other"))
        .select(
            greatest("node", "other").alias("node"),
            least("node", "other").alias("root"),
        )
        .distinct()
    )
    while True:
        endpoints = edges.select(explode(array(node, root)).alias("node"), root)
        node_stats = endpoints.groupBy(node).agg(
            F.min(root).alias("lowest"), count("*").alias("degree")
        )
        is_unconverged = (min_node < node) & (col("degree") > 1)
        n_endpoints, n_unconverged = node_stats.agg(
            F.sum("degree"), count_if(is_unconverged)
        ).first()
        if not n_unconverged:
            return edges
        large_stars = (
            edges.join(
                min_value_per_key(endpoints, "node", "root").withColumnRenamed(
                    "node", "root"
                ),
                "root",
            )
            .select(node, min_node.alias("root"))
            .distinct()
        )
        relinked_node = when(root == min_node, node).otherwise(root)
        small_stars = (
            large_stars.join(min_value_per_key(large_stars, "node", "root"), "node")
            .select(relinked_node.alias("node"), min_node.alias("root"))
            .distinct()
        )
        edges = written(coalesce_for_rows(small_stars, n_endpoints))


def min_value_per_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Return the minimum ``value`` per ``key`` as ``lowest``, for use in a possibly skewed join.

    AQE only splits skewed partitions when both sides of the join come directly from a shuffle. The
    key is therefore returned as an aggregate, so the join cannot reuse the existing partitioning.
    """
    grouped = df.groupBy(col(key).alias("_group"))
    return grouped.agg(F.min(key).alias(key), F.min(value).alias("lowest")).drop(
        "_group"
    )
