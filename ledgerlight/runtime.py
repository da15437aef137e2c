"""Shared Spark utilities: session setup, the shared working directory and checkpointing."""

from __future__ import annotations

import atexit
import math
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Spark only exposes the checkpoint subdirectory it created, not the configured parent directory.
_CHECKPOINT_DIRS: dict[str, str] = {}

_MAX_FILES_TO_MEASURE = 64
_MIN_BYTES_PER_TASK = 128 << 10
_FULL_SPLIT_BYTES = 16 << 20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. The library works with any other session."""
    builder = SparkSession.builder.appName("ledgerlight")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then gets a temporary folder, which is removed
    when the process ends. If the setting changes, checkpoints follow it.
    """
    sc = spark.sparkContext
    checkpoint_subdir = sc.getCheckpointDir()
    current_dir = _CHECKPOINT_DIRS.get(checkpoint_subdir, checkpoint_subdir)
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if shared_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="ledgerlight-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if shared_dir != current_dir:
        sc.setCheckpointDir(shared_dir)
        _CHECKPOINT_DIRS[sc.getCheckpointDir()] = shared_dir
    return shared_dir.rstrip("/")


def make_temp_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` as a new Parquet table and read it back.

    Unlike a checkpoint, this supports column pruning and gives the optimizer an accurate size.
    """
    spark = df.sparkSession
    path = path or make_temp_path(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame that can be read without starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob, on any file system that Spark can read."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def stored_bytes(df: DataFrame) -> float:
    """Return the total input file size, or infinity if there are no files or too many to check."""
    spark, files = df.sparkSession, df.inputFiles()
    if not 0 < len(files) <= _MAX_FILES_TO_MEASURE:
        return math.inf
    resolved_paths = [
        _resolve_hadoop_path(spark, getattr(spark._jvm, "java.net.URI")(file))
        for file in files
    ]
    return sum(fs.getFileStatus(path).getLen() for fs, path in resolved_paths)


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition an input that has too few splits to use all cores for expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = stored_bytes(df)
    if not 2 * _MIN_BYTES_PER_TASK <= size_bytes < cores * _FULL_SPLIT_BYTES:
        return df
    return df.repartition(min(cores, int(size_bytes // _MIN_BYTES_PER_TASK)))


def _resolve_hadoop_path(spark: SparkSession, path: Any) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
