"""Tables partitioned by UTC date, with partition pruning for time range reads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ledgerlight.functions.periods import ALL_TIME, Period, utc_date
from ledgerlight.operators.skew import repartition_for_write
from ledgerlight.runtime import glob_paths


def write_daily_partitions(df: DataFrame, root: str, ts_col: str = "ts") -> StructType:
    """Write rows partitioned by UTC date and return the schema of the stored table.

    Only the partitions present in ``df`` are overwritten. Rows with a null timestamp go to a
    separate partition.
    """
    dated_df = df.withColumn("day", utc_date(ts_col))
    (
        repartition_for_write(dated_df, "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(root)
    )
    return dated_df.schema


def read_daily_partitions(
    spark: SparkSession,
    root: str,
    period: Period = ALL_TIME,
    ts_col: str = "ts",
    schema: StructType | None = None,
) -> DataFrame:
    """Read the rows in a period. Files in other partitions are neither listed nor opened."""
    partition_paths = [
        path
        for path in glob_paths(spark, f"{root}/day=*")
        if _overlaps_partition(period, path)
    ]
    reader = (spark.read if schema is None else spark.read.schema(schema)).option(
        "basePath", root
    )
    if not partition_paths:
        return reader.parquet(root).filter(lit(False))
    return reader.parquet(*partition_paths).filter(period.covers(ts_col))


def _overlaps_partition(period: Period, path: str) -> bool:
    try:
        partition_date = date.fromisoformat(path.rpartition("=")[2])
    except ValueError:
        return period == ALL_TIME
    start_date = period.start.date() if period.start else date.min
    end_date = period.end.date() if period.end else date.max
    return start_date <= partition_date <= end_date
