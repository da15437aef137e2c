"""Maximum one-to-one matching of records from two sources within a time tolerance.

Each record in the first source defines a window around its timestamp. All windows have the same
length, so they close in the order they open, and greedily assigning each record in the second
source to the oldest open, unmatched window is optimal.

To avoid a sequential scan per key, the scan state is expressed as the lead: the number of matched
or closed windows minus the number of arrivals. Each event clamps the lead between two running
counts, and a composition of clamps is itself a clamp. A burst of any length can therefore be split
into slices, each summarised by a lower and an upper bound.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import timedelta
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from ledgerlight.functions.periods import MICROSECOND
from ledgerlight.operators.batches import is_group_start, rebatch_by_group
from ledgerlight.operators.buckets import filter_not_null
from ledgerlight.operators.ordering import with_range_slices
from ledgerlight.operators.skew import estimate_heavy_keys, split_by_heavy_keys

# Event kinds, in processing order for equal timestamps.
_OPENS, _ARRIVES, _CLOSES = _KINDS = range(3)
_PAIR_COLUMNS = ("first_id", "first_at", "second_id", "second_at")


def pair_in_time(
    first_df: DataFrame, second_df: DataFrame, keys: Sequence[str], tolerance: timedelta
) -> DataFrame:
    """Match records from two sources one-to-one by ``keys``, within a time ``tolerance``.

    Both sources must have the ``keys``, a bigint ``id`` and ``ts``. Rows with a null in any of
    these columns are ignored, and duplicates are removed.

    Returns ``keys``, ``first_id``, ``first_ts``, ``second_id`` and ``second_ts``. Each remaining
    record appears in exactly one row, with nulls for the other side if unmatched. The result is the
    maximum matching in which each record of the first source, ordered by time and id, takes the
    earliest available record of the second.
    """

    def prepare_source(df: DataFrame, is_first: bool) -> DataFrame:
        ts_micros = unix_micros("ts").alias("at")
        source_flag = lit(is_first).alias("is_first")
        return filter_not_null(df, *keys, "id", "ts").select(
            *keys, "id", ts_micros, source_flag
        )

    records = prepare_source(first_df, True).union(prepare_source(second_df, False))
    tolerance_micros = tolerance // MICROSECOND
    heavy_keys = estimate_heavy_keys(records, keys)
    regular_df, skewed_df = (
        split_by_heavy_keys(records, keys, heavy_keys)
        if heavy_keys
        else (records, None)
    )
    pairs_df = _pair_in_tasks(regular_df, keys, tolerance_micros)
    if skewed_df is not None:
        pairs_df = pairs_df.unionByName(
            _pair_in_slices(skewed_df, keys, tolerance_micros)
        )
    timestamp_cols = {
        f"{name}_ts": timestamp_micros(f"{name}_at") for name in ("first", "second")
    }
    return pairs_df.withColumns(timestamp_cols).select(
        *keys, "first_id", "first_ts", "second_id", "second_ts"
    )


class _TimelineWalk:
    """Prefix scan over a timeline slice. ``before`` holds the count of prior events of each kind."""

    def __init__(self, kinds: np.ndarray, before: Sequence[int] = (0, 0, 0)) -> None:
        self.kinds = kinds
        self.opened, self.arrived, closed = (
            np.cumsum(kinds == k) + before[k] for k in _KINDS
        )
        low = closed - self.arrived
        high = self.opened - self.arrived
        step = 1
        while (low[step:] < high[step:]).any():
            low[step:], high[step:] = np.clip(
                [low[:-step], high[:-step]], low[step:], high[step:]
            )
            step *= 2
        self.low, self.high = low, high

    def windows(self, initial_lead: int = 0) -> np.ndarray:
        """Return the one-based ID of the window each event opens or matches, or 0 if none."""
        leads = np.append(initial_lead, np.clip(initial_lead, self.low, self.high))
        is_match = (self.kinds == _ARRIVES) & (np.diff(leads) == 0)
        return np.select(
            [self.kinds == _OPENS, is_match], [self.opened, leads[1:] + self.arrived]
        )


def _pair_in_tasks(
    records: DataFrame, keys: Sequence[str], tolerance_micros: int
) -> DataFrame:
    def pair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_group(batches, keys):
            yield from _pair_table(table, keys, tolerance_micros).to_batches()

    schema = records.select(
        *keys, *(lit(None).cast("bigint").alias(name) for name in _PAIR_COLUMNS)
    ).schema
    sorted_df = (
        records.repartition(*keys).distinct().sortWithinPartitions(*keys, "at", "id")
    )
    return sorted_df.mapInArrow(pair_batches, schema.toNullable())


def _pair_table(
    records: pa.Table, keys: Sequence[str], tolerance_micros: int
) -> pa.Table:
    # All keys share one timeline, spaced just beyond the tolerance to prevent cross-key matches.
    gaps = np.minimum(
        np.diff(records["at"].to_numpy(), prepend=0), tolerance_micros + 1
    )
    timeline = np.cumsum(
        np.where(is_group_start(records, keys), tolerance_micros + 1, gaps)
    )
    is_first = records["is_first"].to_numpy()
    first_idx = np.flatnonzero(is_first)
    second_idx = np.flatnonzero(~is_first)
    event_times = [
        timeline[first_idx] - tolerance_micros,
        timeline[second_idx],
        timeline[first_idx] + tolerance_micros,
    ]
    kinds = np.repeat(_KINDS, list(map(len, event_times)))[
        np.argsort(np.hstack(event_times), kind="stable")
    ]
    window_ids = _TimelineWalk(kinds).windows()[kinds == _ARRIVES]

    match_idx = np.full(len(first_idx), -1)
    unmatched_idx = second_idx[window_ids == 0]
    match_idx[window_ids[window_ids > 0] - 1] = second_idx[window_ids > 0]
    side_indices = np.append(first_idx, np.full(len(unmatched_idx), -1)), np.append(
        match_idx, unmatched_idx
    )
    columns = records.select(keys).take(np.append(first_idx, unmatched_idx)).columns
    for indices in side_indices:
        columns += (
            records.select(["id", "at"])
            .take(pa.array(indices, mask=indices < 0))
            .columns
        )
    return pa.table(columns, [*keys, *_PAIR_COLUMNS])


def _pair_in_slices(
    records: DataFrame, keys: Sequence[str], tolerance_micros: int
) -> DataFrame:
    """Match records for skewed keys, collecting only five numbers per slice to the driver."""
    kinds = when(col("is_first"), lit([_OPENS, _CLOSES])).otherwise(lit([_ARRIVES]))
    event_time = col("at") + (col("kind") - _ARRIVES).cast("bigint") * tolerance_micros
    events_df = records.distinct().withColumn("kind", explode(kinds))
    timeline_df = with_range_slices(events_df, [*keys, event_time, "kind", "id"])
    by_slice = timeline_df.select("slice", "place", "kind").groupBy("slice")
    slice_counts = by_slice.agg(
        *(count_if(col("kind") == kind) for kind in _KINDS)
    ).collect()
    prior_counts = np.cumsum(
        [(0, 0, 0), *(counts for _, *counts in sorted(slice_counts))], axis=0
    )

    def scan_slice(table: pa.Table) -> tuple[int, _TimelineWalk]:
        slice_id = table["slice"][0].as_py()
        return slice_id, _TimelineWalk(table["kind"].to_numpy(), prior_counts[slice_id])

    def compute_slice_bounds(table: pa.Table) -> pa.Table:
        slice_id, scan = scan_slice(table.sort_by("place"))
        return pa.table(
            {"slice": [slice_id], "low": scan.low[-1:], "high": scan.high[-1:]}
        )

    slice_bounds = sorted(
        by_slice.applyInArrow(
            compute_slice_bounds, "slice long, low long, high long"
        ).collect()
    )
    initial_leads = list(
        accumulate(
            slice_bounds,
            lambda lead, bounds: min(max(lead, bounds.low), bounds.high),
            initial=0,
        )
    )

    def assign_pair_ids(table: pa.Table) -> pa.Table:
        slice_id, scan = scan_slice(table := table.sort_by("place"))
        window_ids = pa.array(scan.windows(initial_leads[slice_id]))
        return table.append_column("pair", window_ids).filter(scan.kinds != _CLOSES)

    is_first = col("is_first")
    side_cols = [
        when(is_side, col(name))
        for is_side in (is_first, ~is_first)
        for name in ("id", "at")
    ]
    return (
        timeline_df.groupBy("slice")
        .applyInArrow(
            assign_pair_ids, timeline_df.schema.toNullable().add("pair", "long")
        )
        .groupBy(*keys, expr("if(pair > 0, pair, -place)"))
        .agg(
            *(F.max(value).alias(name) for name, value in zip(_PAIR_COLUMNS, side_cols))
        )
        .select(*keys, *_PAIR_COLUMNS)
    )
