"""Helpers for vectorised processing of many small groups in a task. Rows must be sorted by group."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def is_group_start(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return a mask of rows whose ``keys`` differ from the previous row. Keys must be non-null."""
    is_start = np.arange(len(table)) == 0
    for key in keys:
        is_start[1:] |= np.asarray(pc.not_equal(table[key][1:], table[key][:-1]))
    return is_start


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch rows so that no group spans a batch boundary."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        prev_row = pending[-1][-1:] if pending else batch[:1]
        starts = np.flatnonzero(
            is_group_start(pa.Table.from_batches([prev_row, batch]), keys)[1:]
        )
        if len(starts):
            yield pa.Table.from_batches([*pending, batch[: starts[-1]]])
            pending, batch = [], batch[starts[-1] :]
        pending.append(batch)
    if pending:
        yield pa.Table.from_batches(pending)
