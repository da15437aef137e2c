"""Parquet storage partitioned by index name and read by index pattern."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote, unquote_plus

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, url_decode, url_encode
from pyspark.sql.types import StringType, StructField, StructType

from ledgerlight.functions.access_rules import (
    check_pattern,
    is_hidden,
    name_matches_globs,
)
from ledgerlight.functions.columns import ColumnOrName
from ledgerlight.operators.skew import repartition_for_write
from ledgerlight.runtime import glob_paths

INDEX_PARTITION_COL = "stored_index"

# Spark's directory name for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def encode_index_partition(index_name: ColumnOrName) -> Column:
    """URL-encode an index name as a partition value. URL-safe names are unchanged."""
    return url_encode(index_name)


def decode_index_partition() -> Column:
    """Decode a row's index name from its partition value."""
    return coalesce(url_decode(INDEX_PARTITION_COL), lit(""))


def write_indices(
    df: DataFrame, root: str, index_col: str = "index_name"
) -> StructType:
    """Append each row to its index partition and return the document schema."""
    documents = df.withColumn(
        INDEX_PARTITION_COL, encode_index_partition(index_col)
    ).drop(index_col)
    repartition_for_write(documents, INDEX_PARTITION_COL).write.mode(
        "append"
    ).partitionBy(INDEX_PARTITION_COL).parquet(root)
    return documents.drop(INDEX_PARTITION_COL).schema


def read_indices(
    spark: SparkSession,
    root: str,
    pattern: str = "*",
    allow: Sequence[str] = (),
    schema: StructType | None = None,
) -> DataFrame:
    """Read the indices matching both the pattern and the allow-list, adding ``source_index``.

    Partitions are pruned by directory name, so other indices' files are neither listed nor opened.
    """
    documents = _read_matching_partitions(spark, root, pattern, allow, schema)
    return documents.select(decode_index_partition().alias("source_index"), "*").drop(
        INDEX_PARTITION_COL
    )


def compute_index_stats(
    spark: SparkSession, root: str, pattern: str = "*"
) -> DataFrame:
    """Count the documents and stored bytes of each index. Only file footers are read."""
    file_stats = (
        _read_matching_partitions(spark, root, pattern, (), StructType())
        .groupBy(INDEX_PARTITION_COL, "_metadata.file_name", "_metadata.file_size")
        .count()
    )
    return (
        file_stats.groupBy(decode_index_partition().alias("index_name"))
        .agg(F.sum("count").alias("doc_count"), F.sum("file_size").alias("store_bytes"))
        .select(
            "index_name",
            is_hidden("index_name").alias("hidden"),
            "doc_count",
            "store_bytes",
        )
    )


def _read_matching_partitions(
    spark: SparkSession,
    root: str,
    pattern: str,
    allow: Sequence[str],
    schema: StructType | None,
) -> DataFrame:
    globs = check_pattern(pattern)
    names_by_path = {
        path: _parse_index_name(path)
        for path in glob_paths(spark, f"{root}/{INDEX_PARTITION_COL}=*")
    }
    matching_paths = [
        path
        for path, name in names_by_path.items()
        if name_matches_globs(name, globs) and name_matches_globs(name, allow or ["*"])
    ]
    reader = _create_reader(spark, schema).option("basePath", root)
    return (
        reader.parquet(*matching_paths)
        if matching_paths
        else reader.parquet(root).filter(lit(False))
    )


def _create_reader(spark: SparkSession, schema: StructType | None) -> DataFrameReader:
    if schema is None:
        return spark.read.option("mergeSchema", "true")
    return spark.read.schema(
        StructType([*schema.fields, StructField(INDEX_PARTITION_COL, StringType())])
    )


def _parse_index_name(path: str) -> str:
    """Reverse Spark's partition value escaping, then :func:`encode_index_partition`."""
    value = path.rpartition(f"/{INDEX_PARTITION_COL}=")[2]
    return "" if value == _HIVE_DEFAULT_PARTITION else unquote_plus(unquote(value))
