"""Streaming incident detection that avoids the flapping of a simple threshold.

Each key has a score between zero and a limit. Errors increase it and other rows decrease it by
their log-likelihood ratio (Page's CUSUM, clamped at both bounds). An incident opens when the score
reaches the limit and recovers when it returns to zero. Its onset and end are then backdated to
when the score last left the opposite bound.

This is a single-pass penalised segmentation: it selects the incident segments that maximise the
total log-likelihood ratio, with a penalty equal to the limit for each segment.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, timestamp_micros
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerlight.functions.periods import MICROSECOND, MINUTE
from ledgerlight.streaming.revisions import RevisableTable, count_by_interval, diff_rows

_TIME_COLUMNS = ("onset", "opened_at", "ended", "recovered_at")
_COUNT_COLUMNS = ("number", "total", "errors")


@dataclass(frozen=True)
class IncidentRule:
    """Baseline and incident error rates, and the detection threshold.

    A state change requires a likelihood ratio of ``odds`` to one. Each interval contributes at
    most ``1 / min_intervals`` of the required score regardless of its row count, so a single
    burst does not change the state.
    """

    normal_share: float = 0.05
    raised_share: float = 0.5
    odds: float = 10_000
    min_intervals: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.normal_share < self.raised_share < 1:
            raise ValueError(
                "The shares must lie between 0 and 1, the normal one below the other."
            )
        if self.odds < 2 or self.min_intervals < 1:
            raise ValueError(
                "A change takes odds of 2 to one and one interval at least."
            )

    @property
    def limit(self) -> int:
        """The score at which an incident opens."""
        return _scaled_log_odds(self.odds)

    def evidence(self, total: int, errors: int) -> int:
        """Return the clamped log-likelihood ratio that one interval adds to the score."""
        increase = errors * _scaled_log_odds(self.raised_share / self.normal_share)
        decrease = (total - errors) * _scaled_log_odds(
            (1 - self.normal_share) / (1 - self.raised_share)
        )
        max_delta = math.ceil(self.limit / self.min_intervals)
        return min(max(increase - decrease, -max_delta), max_delta)


class _Incident(NamedTuple):
    onset: int | None = None
    opened_at: int | None = None
    ended: int | None = None
    recovered_at: int | None = None
    total: int = 0
    errors: int = 0


class _DetectorState(NamedTuple):
    """The CUSUM score, row counts since it was last zero, and the candidate or open incident."""

    score: int = 0
    total: int = 0
    errors: int = 0
    incident: _Incident = _Incident()


def incident_monitor(
    df: DataFrame,
    job_dir: str,
    key: str,
    is_error: Column,
    rule: IncidentRule = IncidentRule(),
    interval: timedelta = 5 * MINUTE,
    open_intervals: int = 10_000,
) -> RevisableTable:
    """Build a continuously updated table with one row per incident per ``key``.

    ``opened_at`` and ``recovered_at`` are the intervals in which each state change was detected.
    ``onset`` is the incident's first interval, and ``ended`` is the first one after it (null until
    recovery). ``total`` and ``errors`` count the delivered rows confirmed as part of the incident.
    Empty intervals do not affect the score.

    Each key's state retains counts for its latest ``open_intervals`` non-empty intervals, so a late
    row can update or retract an incident. Older intervals are finalized. Rows that arrive for a
    finalized interval are counted in the oldest open interval rather than dropped.
    """
    if open_intervals < 1:
        raise ValueError("At least one interval must stay open.")
    columns = [key, *_Incident._fields, "withdrawn"]

    def update_group(
        group_key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        changed_rows = [
            (*group_key, *row) for row in _update(batches, state, rule, open_intervals)
        ]
        yield pd.DataFrame(changed_rows, columns=columns, dtype=object)

    incident_fields = ", ".join(f"{name} bigint" for name in _Incident._fields)
    output_schema = f"{key} string, {incident_fields}, withdrawn boolean"
    state_schema = ", ".join(
        f"{name} array<bigint>" for name in ("settled", *_COUNT_COLUMNS)
    )
    interval_micros = interval // MICROSECOND
    changes = (
        count_by_interval(df, key, is_error, interval)
        .groupBy(key)
        .applyInPandasWithState(
            update_group,
            output_schema,
            state_schema,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .withColumns(
            {
                name: timestamp_micros(col(name) * interval_micros)
                for name in _TIME_COLUMNS
            }
        )
    )
    return RevisableTable(changes, job_dir, key=[key, "onset"])


def _scaled_log_odds(odds: float) -> int:
    """Return the log-odds in integer thousandths, so that sums are exact."""
    return round(1000 * math.log(odds))


def _update(
    batches: Iterator[pd.DataFrame],
    state: GroupState,
    rule: IncidentRule,
    open_intervals: int,
) -> list[tuple]:
    """Merge counts into a key's state and return changed or retracted incidents."""
    finalized_state, *open_counts = state.get if state.exists else ([], [], [], [])
    detector = _DetectorState(
        *finalized_state[:3], incident=_Incident(*finalized_state[3:])
    )
    counts = pd.DataFrame(dict(zip(_COUNT_COLUMNS, open_counts)), dtype="int64")
    _, previous_incidents = _replay_intervals(
        detector, counts.to_numpy().tolist(), rule
    )

    oldest_open = counts["number"].min() if finalized_state else None
    for batch in batches:
        clamped_batch = batch[list(_COUNT_COLUMNS)].assign(
            number=batch["number"].clip(lower=oldest_open)
        )
        counts = (
            pd.concat([counts, clamped_batch]).groupby("number", as_index=False).sum()
        )
    intervals = counts.to_numpy().tolist()
    _, current_incidents = _replay_intervals(detector, intervals, rule)

    if expired_intervals := intervals[:-open_intervals]:
        detector, _ = _replay_intervals(detector, expired_intervals, rule)
        finalized_state = [*detector[:3], *detector.incident]
    state.update((finalized_state, *map(list, zip(*intervals[-open_intervals:]))))
    return diff_rows(previous_incidents, current_incidents)


def _replay_intervals(
    detector: _DetectorState, intervals: Iterable[list[int]], rule: IncidentRule
) -> tuple[_DetectorState, dict[int, _Incident]]:
    """Replay ``(number, total, errors)`` rows and return the new state and incidents by onset."""
    incidents, limit = {}, rule.limit
    for interval_id, total, errors in intervals:
        score = min(max(detector.score + rule.evidence(total, errors), 0), limit)
        running_counts = {
            "total": detector.total + total,
            "errors": detector.errors + errors,
        }
        incident = detector.incident if detector.score else _Incident(onset=interval_id)
        is_open = incident.opened_at is not None
        if score == limit:
            incident = _Incident(
                incident.onset,
                incident.opened_at if is_open else interval_id,
                **running_counts,
            )
        elif detector.score == limit:
            incident = incident._replace(ended=interval_id)
        if is_open and score == 0:
            incidents[incident.onset] = incident._replace(recovered_at=interval_id)
        detector = (
            _DetectorState(score, incident=incident, **running_counts)
            if score
            else _DetectorState()
        )
    if detector.incident.opened_at is not None:
        incidents[detector.incident.onset] = detector.incident._replace(ended=None)
    return detector, incidents
