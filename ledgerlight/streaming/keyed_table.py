"""A Parquet table that holds the latest row per key, maintained by streaming upserts."""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerlight.operators.ordering import latest_versions
from ledgerlight.runtime import glob_paths
from ledgerlight.streaming.files import start, state_on_disk, get_table_dir

_BATCH_COL = "_batch"


@dataclass(frozen=True)
class KeyedTable:
    """An upsert table on plain Parquet. The highest ``version`` wins; ties go to the later batch.

    Each micro-batch writes only its changed rows to a new directory, which becomes visible once
    Spark writes its ``_SUCCESS`` marker. Readers therefore never see a partial merge, and replayed
    batches are detected and skipped. Compaction is tiered: ``fan_in`` batches are compacted into
    one directory, ``fan_in`` of those into one, and so on. Each row is rewritten once per tier
    (four times in a million batches), and the active directories can be derived from the latest
    batch ID without a directory listing. Files are never deleted.

    ``large_state`` stores the stream's operator state in RocksDB instead of on the heap.
    """

    changes: DataFrame
    job_dir: str
    key: Sequence[str]
    version: Sequence[str] = ()
    fan_in: int = 32
    large_state: bool = False

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the streaming query that upserts ``changes`` into the table."""
        writer = self.changes.writeStream.outputMode("update").foreachBatch(self.upsert)
        with (
            state_on_disk(self.changes.sparkSession)
            if self.large_state
            else nullcontext()
        ):
            return start(writer, self.job_dir, every)

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch idempotently. Batch IDs must be consecutive, starting at zero."""
        spark = batch_df.sparkSession
        if self._folder(spark, batch_id):
            # Upstream stateful operators only commit their state once their output is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        output_df = batch_df.withColumn(_BATCH_COL, lit(batch_id).cast("bigint"))
        if ids_to_compact := self._live(batch_id) - self._live(batch_id + 1):
            output_df = self._current(
                output_df.unionByName(self._stored(spark, ids_to_compact))
            )
        elif self.version:
            output_df = self._current(output_df)
        writer = output_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{get_table_dir(self.job_dir)}/{batch_id}/{uuid.uuid4().hex}")

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        spark, upper_bound = self.changes.sparkSession, 1
        while self._folder(spark, upper_bound):
            upper_bound *= 2
        n_batches = bisect_left(
            range(upper_bound), True, key=lambda n: not self._folder(spark, n)
        )
        if not (active_ids := self._live(n_batches)):
            return spark.createDataFrame([], self.changes.schema)
        stored_df = self._stored(spark, active_ids)
        return (stored_df if len(active_ids) == 1 else self._current(stored_df)).drop(
            _BATCH_COL
        )

    def _current(self, df: DataFrame) -> DataFrame:
        return latest_versions(df, self.key, [*self.version, _BATCH_COL])

    def _live(self, n_batches: int) -> set[int]:
        """Return the batch IDs whose directories together cover the first ``n_batches`` batches."""
        active_ids, tier_size = set(), 1
        while n_batches:
            while n_batches % (tier_size * self.fan_in) == 0:
                tier_size *= self.fan_in
            active_ids.add(n_batches - 1)
            n_batches -= tier_size
        return active_ids

    def _stored(self, spark: SparkSession, batch_ids: set[int]) -> DataFrame:
        schema = StructType([*self.changes.schema]).add(_BATCH_COL, "long")
        return spark.read.schema(schema).parquet(
            *(self._folder(spark, n) for n in batch_ids)
        )

    def _folder(self, spark: SparkSession, batch_id: int) -> str | None:
        """Return the committed directory for a batch, or None if there is none."""
        markers = glob_paths(
            spark, f"{get_table_dir(self.job_dir)}/{batch_id}/*/_SUCCESS"
        )
        return markers[0].rpartition("/")[0] if markers else None
