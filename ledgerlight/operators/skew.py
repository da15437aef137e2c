"""Data skew handling: detect heavy keys and distribute their rows across tasks.

``spark.ledgerlight.rowsPerTask`` limits both the rows per key in a single task and the rows in a
broadcast. It only affects how work is partitioned, never the results.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from ledgerlight.functions.columns import ColumnOrName, quoted
from ledgerlight.runtime import create_local_df, stored_bytes

ROWS_PER_TASK_SETTING = "spark.ledgerlight.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000

# Any key ranked below this cutoff accounts for less than 0.01% of the rows.
MAX_HEAVY_KEYS = 10_000

_SAMPLED_ROWS_PER_TASK = 200
_STORED_BYTES_PER_ROW = 16
_MAX_BROADCAST_TEXT_BYTES = 64 << 20


def rows_per_task(spark: SparkSession) -> int:
    """Return the configured row limit per task."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def is_small_input(df: DataFrame) -> bool:
    """Check whether the input files of ``df`` are small enough to ignore skew."""
    return stored_bytes(df) < rows_per_task(df.sparkSession) * _STORED_BYTES_PER_ROW


def is_broadcastable(df: DataFrame) -> bool:
    """Scan ``df`` to check whether its row count and text size are within the broadcast limits."""
    text_cols = (
        name for name, dtype in df.dtypes if re.search("string|binary|array|map", dtype)
    )
    row_bytes = octet_length(
        concat_ws("", *(df[quoted(name)].cast("string") for name in text_cols))
    )
    n_rows, n_bytes = df.agg(F.count("*"), F.sum(row_bytes)).first()
    return (
        n_rows <= rows_per_task(df.sparkSession)
        and (n_bytes or 0) <= _MAX_BROADCAST_TEXT_BYTES
    )


def estimate_heavy_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Sample ``df`` and map each heavy key's hash to the estimated number of tasks it needs."""
    if is_small_input(df):
        return {}
    limit = rows_per_task(df.sparkSession)
    sampled_limit = min(limit, _SAMPLED_ROWS_PER_TASK)
    heavy_key_counts = (
        df.select(*keys)
        .sample(sampled_limit / limit, seed=0)
        .groupBy(xxhash64(*keys))
        .count()
        .filter(col("count") > sampled_limit)
        .orderBy(desc("count"))
        .limit(MAX_HEAVY_KEYS)
    )
    return {
        key_hash: count // sampled_limit + 1
        for key_hash, count in heavy_key_counts.collect()
    }


def split_by_heavy_keys(
    df: DataFrame, keys: Sequence[str], heavy_keys: dict[int, int]
) -> tuple[DataFrame, DataFrame]:
    """Separate the rows of ordinary keys from those of the heavy ones."""
    annotated = _with_salt_counts(df, keys, heavy_keys)
    is_heavy = col("_shares") > 1
    return annotated.filter(~is_heavy).drop("_shares"), annotated.filter(is_heavy).drop(
        "_shares"
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    salt_by: Sequence[str],
    broadcast: bool | None = None,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a ``lookup`` table of any size.

    Heavy keys are salted using the ``salt_by`` columns, and only their lookup rows are replicated.
    Adaptive query execution cannot handle this skew when the lookup comes directly from an
    aggregation. If the lookup is cheap to count, pass ``broadcast=is_broadcastable(lookup)`` to
    base the broadcast decision on its actual size instead of Spark's estimate.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would repeat the lookup's unmatched rows.")
    if broadcast:
        return df.join(F.broadcast(lookup), list(keys), how)

    def join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        return left.join(
            right if broadcast is None else disable_broadcast(right), on, how
        )

    heavy_keys = estimate_heavy_keys(df, keys)
    if not heavy_keys:
        return join(df, lookup, list(keys))
    # Hashing the partition ID spreads even exact duplicates and is stable across task retries.
    salted = _with_salt_counts(df, keys, heavy_keys).withColumn(
        "_salt", pmod(xxhash64(*salt_by, spark_partition_id()), col("_shares"))
    )
    # Cast the join keys to matching types so that equal values hash the same on both sides.
    cast_keys = [col(key).try_cast(df.schema[key].dataType) for key in keys]
    replicated = _with_salt_counts(lookup, cast_keys, heavy_keys).withColumn(
        "_salt", explode(sequence(lit(0), col("_shares") - 1))
    )
    return join(
        salted.drop("_shares"), replicated.drop("_shares"), [*keys, "_salt"]
    ).drop("_salt")


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, as Spark badly underestimates the size of exploded rows."""
    return df.hint("merge")


def repartition_for_write(df: DataFrame, partition_col: str) -> DataFrame:
    """Repartition by the output partition column to write a few well-sized files per partition.

    Rebalancing splits a skewed partition across tasks. It is skipped for small inputs, where it
    would leave a single task writing every partition directory sequentially.
    """
    if is_small_input(df):
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, partition_col
        )
    return df.hint("rebalance", partition_col)


def coalesce_for_rows(df: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce to one partition per core, or more if needed to hold ``n_rows`` narrow rows.

    This keeps the output file count low even if the session uses many small partitions.
    """
    spark = df.sparkSession
    n_tasks = math.ceil(n_rows / rows_per_task(spark))
    return df.coalesce(max(n_tasks, spark.sparkContext.defaultParallelism))


def _with_salt_counts(
    df: DataFrame, keys: Sequence[ColumnOrName], heavy_keys: dict[int, int]
) -> DataFrame:
    salt_counts = create_local_df(
        df.sparkSession, heavy_keys.items(), "_key_hash bigint, _shares bigint"
    )
    return (
        df.withColumn("_key_hash", xxhash64(*keys))
        .join(F.broadcast(salt_counts), "_key_hash", "left")
        .drop("_key_hash")
        .fillna({"_shares": 1})
    )
