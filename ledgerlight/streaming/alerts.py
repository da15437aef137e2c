"""Track the error alert lifecycle: opening, recovery and periods with no payments.

The state for each payment type holds its counts per interval. Whenever the counts change, its
transitions are recomputed and only the diff is written to the output table, so a late row can
update or retract a transition. Rows are pre-aggregated before the shuffle, so high-volume payment
types do not cause skew.

Silence (the absence of rows) can only be detected by a timeout. Timeouts follow a watermark that
tracks the latest interval across all types. Separate heartbeat rows (``tick``) advance the
watermark instead of the count rows, because Spark drops rows that are behind it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from datetime import timedelta
from fractions import Fraction
from itertools import groupby
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    timestamp_micros,
    timestamp_millis,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerlight.analyses.failures import is_failure
from ledgerlight.functions.periods import HOUR, MICROSECOND, SECOND
from ledgerlight.streaming.revisions import RevisableTable, count_by_interval, diff_rows

_STATE_SCHEMA = "numbers array<bigint>, totals array<bigint>, errors array<bigint>, is_silent boolean"
_CHANGES_SCHEMA = """
    payment_type string, changed_at bigint, state string, previous_state string,
    held_until bigint, alert_event string, withdrawn boolean"""

# Heartbeats advance 1 ms per interval from this offset, since a watermark cannot predate 1970.
_CLOCK_OFFSET = 1 << 40


class _Transition(NamedTuple):
    changed_at: int
    state: str
    previous_state: str | None
    held_until: int | None
    alert_event: str | None


def alert_monitor(
    payments: DataFrame,
    job_dir: str,
    interval: timedelta = HOUR,
    threshold: float = 0.2,
) -> RevisableTable:
    """Build a table of each payment type's transitions from ``previous_state`` to ``state``.

    An interval is ``active`` if the error rate of its delivered rows exceeds the threshold, ``ok``
    if it does not, and ``silent`` if it has no rows. ``held_until`` is the time of the next
    transition. An alert stays open across silent intervals; ``alert_event`` marks the transitions
    where it is ``opened`` or ``recovered``.
    """
    if interval < SECOND:
        raise ValueError("An interval must last at least a second.")
    exact_threshold = Fraction(str(threshold))
    interval_micros = interval // MICROSECOND

    def update_group(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        rows = [(*key, *row) for row in _update(batches, state, exact_threshold)]
        columns = ["payment_type", *_Transition._fields, "withdrawn"]
        yield pd.DataFrame(rows, columns=columns, dtype=object)

    counts = count_by_interval(payments, "payment_type", is_failure(), interval)
    heartbeat_ts = timestamp_millis(col("number") + _CLOCK_OFFSET)
    timestamp_cols = {
        name: timestamp_micros(col(name) * interval_micros)
        for name in ("changed_at", "held_until")
    }
    timeout = GroupStateTimeout.EventTimeTimeout
    changes = (
        counts.withColumn("tick", explode(array(lit(None), heartbeat_ts)))
        .withWatermark("tick", "0 seconds")
        .groupBy("payment_type")
        .applyInPandasWithState(
            update_group, _CHANGES_SCHEMA, _STATE_SCHEMA, "update", timeout
        )
        .withColumns(timestamp_cols)
    )
    return RevisableTable(changes, job_dir, key=["payment_type", "changed_at"])


def _update(
    batches: Iterator[pd.DataFrame], state: GroupState, threshold: Fraction
) -> list[tuple]:
    """Merge counts into a payment type's state and return changed or retracted transitions."""
    interval_ids, *stored_counts, was_silent = (
        state.get if state.exists else ([], [], [], False)
    )
    totals, errors = (
        Counter(dict(zip(interval_ids, counts))) for counts in stored_counts
    )

    def compute_transitions(is_silent: bool) -> dict[int, _Transition]:
        states = {
            n: "active" if errors[n] > threshold * totals[n] else "ok" for n in totals
        }
        return {row.changed_at: row for row in _iter_transitions(states, is_silent)}

    previous_transitions = compute_transitions(was_silent)
    for counts in batches:
        sums = (
            counts[counts["tick"].isna()].groupby("number")[["total", "errors"]].sum()
        )
        totals.update(sums["total"].to_dict())
        errors.update(sums["errors"].to_dict())
    last_seen_ms = max(totals) + _CLOCK_OFFSET
    is_silent = state.getCurrentWatermarkMs() > last_seen_ms
    state.update(
        (list(totals), list(totals.values()), [errors[n] for n in totals], is_silent)
    )
    if not is_silent:
        state.setTimeoutTimestamp(last_seen_ms)
    return diff_rows(previous_transitions, compute_transitions(is_silent))


def _iter_transitions(
    states: Mapping[int, str], is_silent: bool
) -> Iterator[_Transition]:
    timeline = sorted(
        ({interval_id + 1: "silent" for interval_id in states} | states).items()
    )
    observed = timeline if is_silent else timeline[:-1]
    state_changes = [
        next(run) for _, run in groupby(observed, lambda interval: interval[1])
    ]
    previous_state, is_open = None, False
    for (interval_id, state), held_until in zip(
        state_changes, [*(interval_id for interval_id, _ in state_changes[1:]), None]
    ):
        event = {("active", False): "opened", ("ok", True): "recovered"}.get(
            (state, is_open)
        )
        yield _Transition(interval_id, state, previous_state, held_until, event)
        previous_state = state
        is_open = is_open != (event is not None)
