"""Use traces to measure the impact of slow dependencies on services, payments and customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    lit,
    struct,
    when,
)

from ledgerlight.analyses.telemetry import is_degraded, is_slow
from ledgerlight.analyses.terms import SLOW_MS
from ledgerlight.functions.measures import percent
from ledgerlight.functions.periods import Period
from ledgerlight.functions.predicates import one_of
from ledgerlight.operators.buckets import buckets, filter_not_null
from ledgerlight.operators.unions import union_all
from ledgerlight.runtime import written

_FINDING_KEYS = ["dependency", "dimension", "value"]


def collect_trace_entities(
    spans: DataFrame, period: Period, service: str | None = None, slow_ms: int = SLOW_MS
) -> DataFrame:
    """Return the distinct services, users and payments of each trace in a period.

    ``dependency`` is set only for slow calls, restricted to ``service`` if one is given.
    ``failed`` flags an error, and ``affected`` flags an error or a slow span.
    """
    is_slow_call = (
        is_slow(slow_ms)
        if service is None
        else is_slow(slow_ms) & one_of("service", service)
    )
    slow_dependency = when(is_slow_call, col("dependency")).alias("dependency")
    return (
        spans.filter(period.covers())
        .groupBy("trace_id", "service", "user_id", "payment_id", slow_dependency)
        .agg(
            bool_or("is_error").alias("failed"),
            bool_or(is_degraded(slow_ms)).alias("affected"),
        )
    )


def compute_dependency_impact(
    trace_entities: DataFrame,
    payments: DataFrame | None,
    segments: DataFrame | None,
    logs: DataFrame | None,
) -> DataFrame:
    """Compute each slow dependency's share of traces per service, payment type and segment.

    ``trace_entities`` and the customer ``segments`` should be materialized tables. If ``payments``
    or ``segments`` is None, that dimension is omitted. If ``logs`` is None, ``log_errors`` is null
    (unknown) rather than zero.
    """

    def select_dimension(df: DataFrame, dimension: str, value: Column) -> DataFrame:
        dimension_value = struct(
            lit(dimension).alias("dimension"), value.alias("value")
        )
        return df.select(
            "trace_id", dimension_value.alias("fact"), "dependency", "failed"
        )

    dimension_dfs = [select_dimension(trace_entities, "service", col("service"))]
    if payments is not None:
        payment_types = filter_not_null(payments, "payment_type").select(
            "payment_id", "payment_type"
        )
        payment_types = written(
            payment_types.join(trace_entities, "payment_id", "left_semi").distinct()
        )
        dimension_dfs.append(
            select_dimension(
                trace_entities.join(payment_types, "payment_id"),
                "payment_type",
                col("payment_type"),
            )
        )
    if segments is not None:
        users = filter_not_null(trace_entities, "user_id").join(
            segments, "user_id", "left"
        )
        dimension_dfs.append(
            select_dimension(users, "segment", coalesce("segment", lit("unknown")))
        )
    traces = written(
        union_all(dimension_dfs)
        .groupBy("trace_id")
        .agg(
            collect_set("fact").alias("facts"),
            collect_set("dependency").alias("dependencies"),
            bool_or("failed").alias("failed"),
        )
    ).select("trace_id", "dependencies", "failed", inline("facts"))

    impacted_traces = traces.withColumn("dependency", explode("dependencies"))
    impact = (
        buckets(
            impacted_traces,
            _FINDING_KEYS,
            total="hit_traces",
            counts={"error_traces": col("failed")},
        )
        .join(buckets(traces, _FINDING_KEYS[1:], total="traces"), _FINDING_KEYS[1:])
        .withColumn("hit_pct", percent("hit_traces", "traces"))
        .select(*_FINDING_KEYS, "traces", "hit_traces", "hit_pct", "error_traces")
    )
    if logs is None:
        return impact.withColumn("log_errors", lit(None).cast("bigint"))
    log_error_counts = _count_log_errors(impacted_traces, trace_entities, logs)
    return impact.join(log_error_counts, _FINDING_KEYS, "left").fillna(
        {"log_errors": 0}
    )


def _count_log_errors(
    impacted_traces: DataFrame, trace_entities: DataFrame, logs: DataFrame
) -> DataFrame:
    """Count error log entries per dependency, dimension and value.

    Each entry references one payment, so summing over distinct payments avoids double counting.
    """
    errors = filter_not_null(logs.filter(one_of("log_level", "ERROR")), "payment_id")
    errors_per_payment = buckets(errors, ["payment_id"], once="log_id", total="entries")
    trace_payment_errors = (
        trace_entities.select("trace_id", "payment_id")
        .distinct()
        .join(errors_per_payment, "payment_id")
    )
    return (
        impacted_traces.join(trace_payment_errors, "trace_id")
        .select(*_FINDING_KEYS, "payment_id", "entries")
        .distinct()
        .groupBy(_FINDING_KEYS)
        .agg(F.sum("entries").alias("log_errors"))
    )
