"""Match and count events in time ranges without a range join."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    lit,
    unix_micros,
    when,
)

from ledgerlight.functions.periods import MICROSECOND
from ledgerlight.functions.predicates import all_of
from ledgerlight.operators.buckets import filter_not_null
from ledgerlight.operators.ordering import with_running_total
from ledgerlight.operators.skew import (
    estimate_heavy_keys,
    lookup_join,
    split_by_heavy_keys,
)

# Sentinels that sort before and after every real timestamp, in microseconds.
_DAWN, _DUSK = -(2**63), 2**63 - 1

# Block length as a multiple of the tolerance. At this size, only 2% of events are near a boundary.
_TOLERANCES_PER_BLOCK = 100


def flag_corroborated(
    events: DataFrame,
    keys: Sequence[str],
    side_col: str,
    tolerance: timedelta,
    id_col: str,
    time_col: str = "ts",
) -> DataFrame:
    """Add ``corroborated``: whether the other source has a same-key event within ``tolerance``.

    The boolean column ``side_col`` distinguishes the two sources. Nulls never match. Events are
    partitioned by key and time block to spread out skewed keys, and events near a boundary are
    replicated to the adjacent block. Within a block, each event is compared only with the nearest
    events from the other source.
    """
    tolerance_us = tolerance // MICROSECOND
    block_us = _TOLERANCES_PER_BLOCK * tolerance_us + 1
    block_ids = f"array_distinct(array((_at - {tolerance_us}) DIV {block_us}, (_at + {tolerance_us}) DIV {block_us}))"
    keys_not_null = all_of(isnotnull(key) for key in keys)
    binned = events.withColumn(
        "_at", when(keys_not_null, unix_micros(time_col))
    ).selectExpr("*", f"explode({block_ids}) AS _block")
    block_keys = [*keys, "_block"]
    heavy_keys = estimate_heavy_keys(binned, block_keys)
    regular_df, skewed_df = (
        split_by_heavy_keys(binned, block_keys, heavy_keys)
        if heavy_keys
        else (binned, None)
    )
    flagged = _corroborate_in_window(regular_df, block_keys, side_col, tolerance_us)
    if skewed_df is not None:
        flagged = flagged.unionByName(
            _corroborate_by_join(skewed_df, block_keys, side_col, tolerance_us, id_col)
        )
    return flagged.filter(f"_block <=> _at DIV {block_us}").select(
        *events.columns, "corroborated"
    )


def count_in_ranges(
    ranges: DataFrame,
    events: DataFrame,
    key: str,
    range_id: str,
    event_id: str,
    time_col: str = "ts",
) -> DataFrame:
    """For each range, count distinct events with its key from ``range_start`` to ``range_end``.

    Both bounds are inclusive, and a null bound is unbounded. Events with no timestamp count towards
    ranges with no start. Events and range endpoints are merged into one timeline per key; a range's
    ``total`` is the difference between the running counts at its two endpoints.
    """
    range_cols = [range_id, key, "range_start", "range_end"]
    start = f"coalesce(unix_micros(range_start), {_DAWN}L)"
    end = f"coalesce(unix_micros(range_end), {_DUSK}L)"
    endpoints = ranges.selectExpr(
        *range_cols, f"stack(2, {start}, -1, {end}, 1) AS (_at, _side)"
    )
    event_time = coalesce(unix_micros(time_col), lit(_DAWN))
    event_points = filter_not_null(events, key).select(
        key, event_id, event_time.alias("_at"), lit(0).alias("_side")
    )
    timeline = with_running_total(
        endpoints.unionByName(event_points, allowMissingColumns=True),
        by=[key],
        order=["_at", "_side", event_id, range_id],
        value=(col("_side") == 0).cast("int"),
    )
    return (
        timeline.filter(col("_side") != 0)
        .groupBy(*range_cols)
        .agg(greatest(F.sum(col("_side") * col("so_far")), lit(0)).alias("total"))
    )


def _corroborate_in_window(
    events: DataFrame, block_keys: list[str], side_col: str, tolerance_us: int
) -> DataFrame:
    over_clause = (
        f"IGNORE NULLS OVER (PARTITION BY {', '.join(block_keys)} ORDER BY _at)"
    )
    gaps = [
        f"least(_at - lag({time_expr}) {over_clause}, lead({time_expr}) {over_clause} - _at)"
        for time_expr in (f"if({side_col}, NULL, _at)", f"if({side_col}, _at, NULL)")
    ]
    return events.selectExpr(
        "*",
        f"(if({side_col}, {gaps[0]}, {gaps[1]}) <= {tolerance_us}) IS TRUE AS corroborated",
    )


def _corroborate_by_join(
    events: DataFrame,
    block_keys: list[str],
    side_col: str,
    tolerance_us: int,
    id_col: str,
) -> DataFrame:
    """Add ``corroborated`` using a join, for blocks too large to sort in a single task.

    Time is divided into cells as wide as an event's tolerance window. Each window spans a suffix
    of one cell and a prefix of the next, so two offsets describe a source's coverage of a cell,
    and each event needs a single lookup.
    """
    cell_us = 2 * tolerance_us + 1
    start_offset = f"pmod(_at - {tolerance_us}, {cell_us})"
    cell_start = f"_at - {tolerance_us} - {start_offset}"
    segments = f"stack(2, {cell_start}, {start_offset}, 0L, {cell_start} + {cell_us}, {cell_us}L, {start_offset})"
    coverage = (
        events.selectExpr(
            *block_keys,
            f"NOT {side_col} AS {side_col}",
            f"{segments} AS (_cell, _from, _until)",
        )
        .groupBy(*block_keys, side_col, "_cell")
        .agg(F.min("_from").alias("_from"), F.max("_until").alias("_until"))
    )
    event_offset = f"pmod(_at, {cell_us})"
    binned = events.selectExpr("*", f"_at - {event_offset} AS _cell")
    is_covered = expr(f"({event_offset} >= _from OR {event_offset} < _until) IS TRUE")
    return lookup_join(
        binned, coverage, [*block_keys, side_col, "_cell"], "left", salt_by=[id_col]
    ).select(*events.columns, is_covered.alias("corroborated"))
