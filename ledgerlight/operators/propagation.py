"""Trace incidents to their root causes through a directed dependency graph."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    last,
    lit,
    row_number,
    struct,
    unix_micros,
)

from ledgerlight.functions.periods import MICROSECOND
from ledgerlight.operators.reachability import shortest_hops
from ledgerlight.operators.skew import disable_broadcast
from ledgerlight.runtime import written


def find_candidate_causes(
    incidents: DataFrame, edges: DataFrame, by: str, tolerance: timedelta
) -> DataFrame:
    """Link each incident (``source``) to its candidate causes (``target``) in direct dependencies.

    Each incident has a series column ``by``, an ``onset`` and a nullable ``ended`` timestamp.
    Incidents within a series must not overlap. ``edges`` has one row per dependency of a ``source``
    series on a ``target`` series. The candidate cause is the target's latest incident starting no
    later than the source's onset plus ``tolerance``, unless it had ended by the source's onset.
    Both output columns are ``(onset, series)`` structs.

    Incidents from both ends of an edge are unioned into one timeline to avoid a pairwise join.
    """
    node = struct("onset", col(by).alias("series"))
    onset = unix_micros("onset")

    def join_edges(join_key: str, *columns: Column) -> DataFrame:
        return disable_broadcast(
            incidents.select(col(by).alias(join_key), *columns)
        ).join(edges, join_key)

    cause = struct(node.alias("node"), unix_micros("ended").alias("until")).alias(
        "cause"
    )
    timeline_df = join_edges(
        "source", onset.alias("at"), node.alias("effect")
    ).unionByName(
        join_edges("target", (onset - tolerance // MICROSECOND).alias("at"), cause),
        allowMissingColumns=True,
    )
    edge_window = Window.partitionBy("source", "target").orderBy(
        "at", isnotnull("effect")
    )
    return (
        timeline_df.filter("source != target")
        .withColumn("cause", last("cause", ignorenulls=True).over(edge_window))
        .filter(
            "effect IS NOT NULL AND cause IS NOT NULL AND (cause.until <= at) IS NOT TRUE"
        )
        .selectExpr("effect AS source", "cause.node AS target")
    )


def with_origins(
    incidents: DataFrame, edges: DataFrame, by: str, tolerance: timedelta
) -> DataFrame:
    """Return one row per incident and ``origin`` reachable through :func:`find_candidate_causes`.

    An origin is an incident with no candidate cause, or the earliest in a cycle with no external
    cause. ``origin_onset`` is its start time and ``hops`` its distance, which is 0 for the incident
    itself. Every incident has at least one origin. ``is_likeliest`` marks the one with the closest
    onset, with ties broken by fewest hops, then name. Both inputs are read several times and should
    be materialised.
    """
    node = struct("onset", col(by).alias("series"))
    self_loops_df = incidents.select(
        node.alias("source"), node.alias("target"), lit(0).alias("hops")
    )
    reachable_df = self_loops_df.union(
        shortest_hops(written(find_candidate_causes(incidents, edges, by, tolerance)))
    )

    # A target has a smaller reachable set than its source, unless it has a path back to the source.
    reachable_counts_df = reachable_df.groupBy(col("source").alias("target")).agg(
        count("*").alias("size")
    )
    origins_df = (
        reachable_df.join(reachable_counts_df, "target")
        .groupBy("source")
        .agg(F.min(struct("size", "target")).alias("deepest"))
        .filter("source = deepest.target")
        .selectExpr("source AS target")
    )
    incident_origins_df = reachable_df.join(origins_df, "target").selectExpr(
        "source AS _node",
        "target.series AS origin",
        "target.onset AS origin_onset",
        "hops",
    )
    onset_gap = F.abs(unix_micros("_node.onset") - unix_micros("origin_onset"))
    rank_window = Window.partitionBy("_node").orderBy(
        onset_gap, "hops", "origin", "origin_onset"
    )
    ranked_df = incident_origins_df.withColumn(
        "is_likeliest", row_number().over(rank_window) == 1
    )
    return incidents.withColumn("_node", node).join(ranked_df, "_node").drop("_node")
