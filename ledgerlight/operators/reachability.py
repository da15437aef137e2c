"""All-pairs shortest path lengths in a directed graph that may contain cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgerlight.runtime import written


def shortest_hops(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from each ``source`` to every other reachable ``target``.

    ``edges`` must hold distinct node pairs and should be materialised, as it is read several times.
    Each iteration extends the longest known paths by all known paths, doubling the search depth. A
    path of length d takes about log2(d) joins of materialised tables, in which Spark can split the
    skewed partitions of high-degree nodes.
    """
    hops = col("hops")
    is_not_self_loop = col("source") != col("target")
    paths_df = edges.filter(is_not_self_loop).select(
        "source", "target", lit(1).alias("hops")
    )
    depth = 1
    while not (frontier_df := paths_df.filter(hops == depth)).isEmpty():
        extended_df = (
            frontier_df.select("source", col("target").alias("via"))
            .join(paths_df.withColumnRenamed("source", "via"), "via")
            .filter(is_not_self_loop)
            .select("source", "target", hops + depth)
        )
        shortest_df = (
            paths_df.union(extended_df)
            .groupBy("source", "target")
            .agg(F.min(hops).alias("hops"))
        )
        paths_df, depth = written(shortest_df), 2 * depth
    return paths_df
