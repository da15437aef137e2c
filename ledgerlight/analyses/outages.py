"""Detect outages: slowdowns across multiple services that share a root cause."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    isnull,
    when,
)

from ledgerlight.analyses.telemetry import compute_latency_series, slowdowns
from ledgerlight.operators.buckets import filter_not_null


def detect_component_slowdowns(spans: DataFrame, width: timedelta) -> DataFrame:
    """Detect slowdowns for every ``component`` (service or dependency) in a single scan."""
    components = explode(array_distinct(array("service", "dependency")))
    latency = compute_latency_series(
        spans.withColumn("component", components), "component", width
    )
    incidents = filter_not_null(slowdowns(latency, "component"), "incident")
    return incidents.select(
        "component", "onset", "ended", "trend", "before_ms", "after_ms"
    )


def outages(traced_slowdowns: DataFrame) -> DataFrame:
    """Aggregate slowdowns by their most likely ``origin``, with each outage's extent and end time.

    ``affected`` counts the impacted components other than the origin. ``ended`` is null while any
    of the slowdowns is ``ongoing``, which may be long after the origin has recovered.
    """
    affected_component = when(col("component") != col("origin"), col("component"))
    is_ongoing = bool_or(isnull("ended"))
    attributed_slowdowns = traced_slowdowns.filter("is_likeliest")
    return attributed_slowdowns.groupBy("origin", "origin_onset").agg(
        count("*").alias("slowdowns"),
        count_distinct(affected_component).alias("affected"),
        F.max("hops").alias("max_hops"),
        is_ongoing.alias("ongoing"),
        when(~is_ongoing, F.max("ended")).alias("ended"),
    )
