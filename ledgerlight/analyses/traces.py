"""Distributed trace analysis: payment journeys, call trees and the dependency map."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_millis,
    when,
)

from ledgerlight.analyses.failures import is_failure
from ledgerlight.functions.measures import percent
from ledgerlight.functions.predicates import one_of
from ledgerlight.operators.buckets import filter_not_null
from ledgerlight.operators.critical_path import find_critical_nodes
from ledgerlight.operators.forests import resolve_forest
from ledgerlight.operators.ordering import (
    with_global_row_number,
    with_running_total,
    parse_sort_order,
)
from ledgerlight.operators.reachability import shortest_hops
from ledgerlight.operators.skew import lookup_join
from ledgerlight.operators.unions import union_all
from ledgerlight.runtime import written

# Record types in a journey, in tie-break order for equal timestamps.
JOURNEY_SOURCES = ["payment", "log", "span"]

# Weight of the span itself in its running count of active children; exceeds any child count.
_ITSELF = 1 << 48


def build_payment_journeys(
    payments: DataFrame, logs: DataFrame, spans: DataFrame
) -> DataFrame:
    """Return all records of each payment referenced by logs or spans, numbered by ``step``."""

    def select_records(
        df: DataFrame, source: str, id_column: str, service: Column, is_error: Column
    ) -> DataFrame:
        return filter_not_null(df, "payment_id").select(
            "payment_id",
            lit(JOURNEY_SOURCES.index(source)).alias("source"),
            col(id_column).alias("record_id"),
            "ts",
            service.alias("service"),
            is_error.eqNullSafe(True).alias("is_error"),
        )

    all_records = union_all(
        [
            select_records(
                payments,
                "payment",
                "payment_id",
                lit(None).cast("string"),
                is_failure(),
            ),
            select_records(
                logs, "log", "log_id", col("service"), one_of("log_level", "ERROR")
            ),
            select_records(spans, "span", "span_id", col("service"), col("is_error")),
        ]
    )
    order = parse_sort_order("ts", "source", "record_id")
    is_referenced = (col("in_all") > 1) | (
        col("source") != JOURNEY_SOURCES.index("payment")
    )
    return (
        with_running_total(all_records, ["payment_id"], order, lit(1))
        .filter(is_referenced)
        .withColumns(
            {"step": col("so_far"), "source": get(lit(JOURNEY_SOURCES), "source")}
        )
        .select(
            "payment_id", "step", "source", "record_id", "ts", "service", "is_error"
        )
    )


def build_call_trees(spans: DataFrame) -> DataFrame:
    """Resolve each span's root, depth and descendant count.

    ``link_state`` is ``complete`` under the true root of a trace, ``orphaned`` under a span
    whose parent is missing, and ``loop`` if the parent chain contains a cycle.
    """
    nodes = spans.selectExpr(
        "trace_id AS tree", "span_id AS node", "parent_span_id AS parent", "service"
    )
    resolved = resolve_forest(nodes, inherit=["service", "parent"])
    state = when(isnull("root"), "loop").when(isnull("root_parent"), "complete")
    return resolved.select(
        col("node").alias("span_id"),
        col("tree").alias("trace_id"),
        col("root").alias("root_span_id"),
        "root_service",
        col("depth").cast("int"),
        "descendants",
        state.otherwise("orphaned").alias("link_state"),
    )


def attribute_latency(spans: DataFrame) -> DataFrame:
    """Compute self time and originating errors per service and dependency.

    ``own_ms`` is a span's self time: the whole milliseconds during which none of its children is
    active. An error is an origin if no child failed. A null or negative duration counts as zero.

    A sweep line over the start and end events of a span and its children finds when only the span
    is active. This avoids a join, and skewed spans with many children are split across partitions.
    """
    start_ms = unix_millis("ts")
    duration_ms = greatest("duration_ms", lit(0))
    span_details = struct(
        "service", "dependency", duration_ms.alias("duration_ms"), "is_error"
    )

    def build_boundary_events(
        owner_column: str, weight: int, details: Column, child_failed: Column
    ) -> list[Column]:
        return [
            struct(
                col(owner_column).alias("owner"),
                event_ms.alias("at"),
                lit(delta).cast("bigint").alias("change"),
                when(lit(delta > 0), details).alias("span"),
                child_failed.alias("child_failed"),
            )
            for event_ms, delta in (
                (start_ms, weight),
                (start_ms + duration_ms, -weight),
            )
        ]

    self_events = build_boundary_events("span_id", _ITSELF, span_details, lit(False))
    child_events = build_boundary_events(
        "parent_span_id", 1, lit(None), col("is_error")
    )
    delta = col("change")
    running_total = col("so_far")
    timeline = spans.select(
        "trace_id", "span_id", inline(array(*self_events, *child_events))
    ).filter((F.abs(delta) == _ITSELF) | (col("owner") != col("span_id")))
    self_time_sign = (running_total - delta == _ITSELF).cast("int") - (
        running_total == _ITSELF
    ).cast("int")
    return (
        with_running_total(
            timeline, ["trace_id", "owner"], ["at", "span_id", "change"], delta
        )
        .groupBy("trace_id", "owner")
        .agg(
            F.max("span").alias("span"),
            F.sum(col("at").cast("decimal(19)") * self_time_sign).alias("own_ms"),
            bool_or("child_failed").alias("child_failed"),
        )
        .filter(isnotnull("span"))
        .groupBy("span.service", "span.dependency")
        .agg(
            count("*").alias("spans"),
            F.sum("span.duration_ms").alias("total_ms"),
            F.sum("own_ms").cast("bigint").alias("own_ms"),
            count_if("span.is_error").alias("errors"),
            count_if(col("span.is_error") & ~col("child_failed")).alias(
                "error_origins"
            ),
        )
    )


def find_critical_path_spans(spans: DataFrame) -> DataFrame:
    """Return the spans on each trace's critical path, with the ``critical_ms`` each contributes.

    A call running in parallel with a slower one is excluded, since speeding it up gains nothing.
    Durations are in whole milliseconds, and a null or negative duration counts as zero.
    """
    nodes = spans.selectExpr(
        "trace_id AS tree",
        "span_id AS node",
        "parent_span_id AS parent",
        "unix_millis(ts) AS start",
        "unix_millis(ts) + greatest(duration_ms, 0) AS end",
        "service",
        "dependency",
    )
    return find_critical_nodes(nodes, ["service", "dependency"]).selectExpr(
        "node AS span_id",
        "tree AS trace_id",
        "root AS root_span_id",
        "service",
        "dependency",
        "own_time AS critical_ms",
    )


def rank_critical_dependencies(critical_spans: DataFrame) -> DataFrame:
    """Rank dependencies from :func:`find_critical_path_spans` by share of total trace duration."""
    dependency_totals = critical_spans.groupBy("dependency").agg(
        count("*").alias("critical_calls"), F.sum("critical_ms").alias("critical_ms")
    )
    share = percent("critical_ms", dependency_totals.agg(F.sum("critical_ms")).scalar())
    shares = filter_not_null(
        dependency_totals.withColumn("share_pct", share), "dependency"
    )
    return with_global_row_number(
        shares, parse_sort_order("-critical_ms", "dependency")
    )


def direct_calls(spans: DataFrame) -> DataFrame:
    """Count direct calls from each ``source`` service to a ``target`` service or dependency."""
    join_keys = ["trace_id", "parent_span_id"]
    parents = spans.selectExpr(
        "trace_id", "span_id AS parent_span_id", "service AS caller"
    )
    children = spans.select(*join_keys, "span_id", "service", "dependency")
    # The join co-locates duplicate spans, so deduplicating them needs no extra shuffle.
    joined = lookup_join(
        children,
        parents.dropDuplicates(join_keys),
        join_keys,
        "left",
        salt_by=["span_id"],
    )
    return (
        joined.distinct()
        .selectExpr(
            "stack(2, caller, service, service, dependency) AS (source, target)"
        )
        .filter(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(count("*").alias("direct_calls"))
    )


def build_dependency_map(spans: DataFrame) -> DataFrame:
    """Return each service's direct and transitive dependencies, with the minimum ``hops``."""
    calls = written(direct_calls(spans))
    return (
        shortest_hops(calls)
        .join(calls, ["source", "target"], "left")
        .fillna({"direct_calls": 0})
        .withColumnsRenamed({"source": "service", "target": "depends_on"})
    )
