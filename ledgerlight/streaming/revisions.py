"""Shared helpers for monitors whose findings can be updated or retracted by late data."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import unix_micros

from ledgerlight.functions.periods import MICROSECOND, bucket_start
from ledgerlight.operators.buckets import filter_not_null
from ledgerlight.streaming.keyed_table import KeyedTable


class RevisableTable(KeyedTable):
    """A keyed table that supports soft deletes through the ``withdrawn`` flag."""

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding soft-deleted rows."""
        return super().read().filter("NOT withdrawn").drop("withdrawn")


def diff_rows(before: Mapping[int, tuple], after: Mapping[int, tuple]) -> list[tuple]:
    """Return inserted, updated and deleted rows, each with its ``withdrawn`` flag appended."""
    upserts = [(*row, False) for key, row in after.items() if before.get(key) != row]
    return upserts + [(*row, True) for key, row in before.items() if key not in after]


def count_by_interval(
    df: DataFrame, key: str, is_error: Column, interval: timedelta
) -> DataFrame:
    """Pre-aggregate ``total`` and ``errors`` in each partition by ``key`` and interval ``number``.

    This needs no shuffle or state, so a hot key costs the downstream stateful operator no more
    than any other key. ``key`` must be a string column. Rows are not deduplicated, and those with
    a null key or ``ts`` are dropped.
    """
    group_cols = [key, "number"]
    count_cols = ["total", "errors"]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        acc = []
        for batch in batches:
            ones = pa.repeat(1, len(batch))
            increments = pa.table(
                [*batch.select(group_cols).columns, ones, batch["failed"]],
                group_cols + count_cols,
            )
            groups = pa.concat_tables([*acc, increments]).group_by(
                group_cols, use_threads=False
            )
            sums = groups.aggregate([(name, "sum") for name in count_cols])
            acc = [sums.rename_columns(group_cols + count_cols)]
        for counts in acc:
            yield from counts.to_batches()

    return (
        filter_not_null(df, "ts", key)
        .withColumn("start", unix_micros(bucket_start("ts", interval)))
        .withColumn("failed", is_error.eqNullSafe(True).cast("bigint"))
        .selectExpr(key, f"start DIV {interval // MICROSECOND} AS number", "failed")
        .mapInArrow(
            aggregate_partition,
            f"{key} string, number bigint, total bigint, errors bigint",
        )
    )
