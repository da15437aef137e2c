"""Corroboration of audit events against application logs and traces.

A missing record counts against an event only if the source covers the event's timestamp, because
logs and traces have a much shorter retention period than the audit trail.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from ledgerlight.analyses.audit_trail import CLOCK_TOLERANCE
from ledgerlight.functions.periods import EPOCH, MICROSECOND, Period
from ledgerlight.functions.predicates import all_of, any_of
from ledgerlight.operators.buckets import filter_not_null, deduplicate_by_key
from ledgerlight.operators.covering import find_min_covering_id
from ledgerlight.operators.skew import is_broadcastable, lookup_join
from ledgerlight.runtime import create_local_df, run_concurrently, written

# Exceeds the gap between any two timestamps, but can be added to one without overflow.
_MAX_DURATION_MS = 10**15


@dataclass(frozen=True)
class EvidenceSource:
    """A source of corroborating records. ``records`` is None if the source is unavailable.

    ``first`` and ``last`` are the minimum and maximum timestamps of all its records, and
    ``longest`` is their maximum duration, all in microseconds.
    """

    name: str
    id_column: str
    keys: tuple[str, ...]
    records: DataFrame | None = None
    first: int | None = None
    last: int | None = None
    longest: int | None = None


def build_evidence_sources(
    spark: SparkSession, logs: DataFrame | None, spans: DataFrame | None
) -> list[EvidenceSource]:
    """Build the log and trace sources with the time range each covers. Either input may be None."""

    def build_source(
        df: DataFrame | None,
        name: str,
        id_column: str,
        keys: tuple,
        duration_ms_sql: str,
    ) -> EvidenceSource:
        if df is None:
            return EvidenceSource(name, id_column, keys)
        duration_us_sql = (
            f"1000 * least(greatest({duration_ms_sql}, 0), {_MAX_DURATION_MS}) AS lasts"
        )
        records = df.selectExpr(*keys, f"{id_column} AS id", "ts", duration_us_sql)
        bounds = (unix_micros(F.min("ts")), unix_micros(F.max("ts")), F.max("lasts"))
        return EvidenceSource(
            name, id_column, keys, records, *records.agg(*bounds).first()
        )

    return run_concurrently(
        spark,
        partial(build_source, logs, "log", "log_id", ("user_id", "action"), "0"),
        partial(build_source, spans, "trace", "span_id", ("user_id",), "duration_ms"),
    )


def summarize_source_coverage(
    spark: SparkSession, sources: list[EvidenceSource]
) -> DataFrame:
    """Return each ``source``, whether it was ``available``, and the time range it covers."""
    rows = [
        (source.name, source.records is not None, source.first, source.last)
        for source in sources
    ]
    coverage = create_local_df(
        spark, rows, "source string, available boolean, first long, last long"
    )
    bounds = (
        "timestamp_micros(first) AS covers_from",
        "timestamp_micros(last) AS covers_until",
    )
    return coverage.selectExpr("source", "available", *bounds)


def with_verdicts(
    events: DataFrame,
    sources: list[EvidenceSource],
    period: Period,
    tolerance: timedelta = CLOCK_TOLERANCE,
) -> DataFrame:
    """Deduplicate the events in a period and add each source's match state and a ``verdict``.

    A record confirms events that share its keys and fall within the tolerance of its time range;
    the smallest matching id is returned. A source's ``<name>_state`` is ``confirmed``, ``missing``
    or ``not_covered``. An event is ``corroborated`` if any source confirms it, ``unverifiable`` if
    none covers it, and ``uncorroborated`` otherwise.
    """
    event_us = col("_at")
    tolerance_us = tolerance // MICROSECOND
    period_events = events.filter(period.covers()).withColumn("_at", unix_micros("ts"))
    all_keys = dict.fromkeys(key for source in sources for key in source.keys)
    event_times = written(
        period_events.select(*all_keys, event_us.alias("at")).distinct()
    )
    can_broadcast = is_broadcastable(event_times)
    enriched = deduplicate_by_key(period_events, "event_id")
    for source in sources:
        if source.first is None:
            enriched = enriched.withColumn(source.id_column, lit(None).cast("bigint"))
        else:
            join_keys = [*source.keys, "_at"]
            matches = _find_corroborating_records(
                source, event_times, can_broadcast, period, tolerance_us
            )
            enriched = lookup_join(
                enriched,
                matches,
                join_keys,
                "left",
                salt_by=["event_id"],
                broadcast=can_broadcast,
            )
        state = when(isnotnull(source.id_column), "confirmed")
        state = state.when(
            event_us.between(lit(source.first), lit(source.last)), "missing"
        )
        enriched = enriched.withColumn(
            f"{source.name}_state", state.otherwise("not_covered")
        )

    states = [col(f"{source.name}_state") for source in sources]
    verdict = (
        when(any_of(state == "confirmed" for state in states), "corroborated")
        .when(all_of(state == "not_covered" for state in states), "unverifiable")
        .otherwise("uncorroborated")
    )
    id_columns = (source.id_column for source in sources)
    return enriched.select(
        *events.columns, *id_columns, *states, verdict.alias("verdict")
    )


def _find_corroborating_records(
    source: EvidenceSource,
    event_times: DataFrame,
    can_broadcast: bool,
    period: Period,
    tolerance_us: int,
) -> DataFrame:
    keys, (start, end) = list(source.keys), period.bounds()
    earliest_us = max(
        (start - EPOCH) // MICROSECOND - tolerance_us - source.longest, source.first
    )
    in_range = col("ts").between(
        timestamp_micros(lit(earliest_us)), end + tolerance_us * MICROSECOND
    )
    records = filter_not_null(source.records.filter(in_range), *keys)
    if can_broadcast:
        records = records.join(broadcast(event_times.select(*keys)), keys, "left_semi")
    min_length = 2 * tolerance_us + 1
    range_start = unix_micros("ts") - tolerance_us
    ranges = records.withColumns(
        {"start": range_start, "end": range_start + col("lasts") + min_length}
    )
    max_length = min_length + source.longest
    matches = find_min_covering_id(
        filter_not_null(event_times, *keys), ranges, keys, min_length, max_length
    )
    return matches.toDF(*keys, "_at", source.id_column)
