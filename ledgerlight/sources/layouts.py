"""Storage layouts for searchable records.

Each layout reads the records matching an index pattern and a period, pruning directories where
its partitioning allows, and adds the ``RECORD_ID`` and ``EVENT_TIME`` columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ledgerlight.functions.access_rules import check_pattern
from ledgerlight.functions.periods import Period
from ledgerlight.sources.daily_slices import read_daily_partitions
from ledgerlight.sources.families import (
    EVENT_TIME,
    RECORD_ID,
    IndexFamily,
    read_index_families,
)
from ledgerlight.sources.index_store import read_indices


@dataclass(frozen=True)
class ExportLayout:
    """One unpartitioned table per index family."""

    def read(
        self, spark: SparkSession, root: str, pattern: str, period: Period
    ) -> DataFrame:
        """Read matching records, scanning only the tables of matching index families."""
        return read_index_families(spark, root, pattern).filter(
            period.covers(EVENT_TIME)
        )


@dataclass(frozen=True)
class IndexPartitionedLayout:
    """The layout written by ``write_indices``. ``key`` and ``time`` are column names."""

    key: str
    time: str = "ts"
    schema: StructType | None = None

    def read(
        self, spark: SparkSession, root: str, pattern: str, period: Period
    ) -> DataFrame:
        """Read matching records, scanning only the partitions of matching indices."""
        records = read_indices(spark, root, pattern, schema=self.schema)
        return _with_id_and_event_time(
            records.filter(period.covers(self.time)), self.key, self.time
        )


@dataclass(frozen=True)
class DailyPartitionedLayout:
    """The layout written by ``write_daily_partitions``, with indices ``<prefix>yyyy.MM.dd``."""

    prefix: str
    key: str
    time: str = "ts"
    schema: StructType | None = None

    def read(
        self, spark: SparkSession, root: str, pattern: str, period: Period
    ) -> DataFrame:
        """Read matching records, scanning only the partitions that overlap the period."""
        index_filter = IndexFamily(root, (self.prefix,), self.time).rows_matching(
            check_pattern(pattern)
        )
        records = read_daily_partitions(spark, root, period, self.time, self.schema)
        return _with_id_and_event_time(
            records.filter(index_filter), self.key, self.time
        )


Layout = ExportLayout | IndexPartitionedLayout | DailyPartitionedLayout


def _with_id_and_event_time(records: DataFrame, key_col: str, ts_col: str) -> DataFrame:
    return records.withColumns({RECORD_ID: col(key_col), EVENT_TIME: col(ts_col)})
