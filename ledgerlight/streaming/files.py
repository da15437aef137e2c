"""Helpers for reading file streams and starting streaming queries."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerlight.sources.tables import TABLES

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, max_bytes_per_batch: int = 64 << 30
) -> DataFrame:
    """Read an exported table as a file stream with its declared schema.

    Files are read regardless of modification time; by default Spark skips those over a week old.
    """
    # A streaming source path must be a glob to match either a single file or a directory.
    return (
        spark.readStream.schema(TABLES[name].schema)
        .option("maxBytesPerTrigger", max_bytes_per_batch)
        .option("maxFileAge", "36500d")
        .parquet(f"{str(data_dir).rstrip('/')}/{{{name}.parquet}}")
    )


def get_table_dir(job_dir: str) -> str:
    """Return the directory of a job's output table."""
    return f"{job_dir}/table"


def start(
    writer: DataStreamWriter, job_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query with trigger interval ``every``. If None, process available data and stop."""
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return (
        writer.option("checkpointLocation", f"{job_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries first started in this block, unless a state store is configured."""
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is not None:
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
