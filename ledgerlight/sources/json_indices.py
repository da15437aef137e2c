"""Indices of JSON documents that tolerate schema drift.

Each document is stored as one line of raw JSON in its index partition. The schema is applied on
read, so schema drift has no effect on writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    struct,
    to_json,
    when,
)

from ledgerlight.functions.json_values import with_json_object
from ledgerlight.operators.skew import repartition_for_write
from ledgerlight.sources.index_store import (
    INDEX_PARTITION_COL,
    encode_index_partition,
    decode_index_partition,
)

_QUARANTINE_DIR = "set-aside"


def write_json_indices(
    df: DataFrame,
    root: str,
    id_col: str,
    document_col: str,
    index_col: str = "index_name",
) -> None:
    """Append documents to their indices, quarantining any that are not JSON objects."""
    documents = df.filter(col(document_col).isNotNull()).select(
        col(id_col).alias("id"),
        col(index_col).alias("index_name"),
        col(document_col).alias("text"),
    )
    parsed_df = with_json_object(repartition_for_write(documents, "index_name"), "text")
    # Valid JSON has line breaks only between tokens, so replacing them with spaces is safe. A
    # document that Spark's parser cannot handle is stored as a string alongside a sanitized copy.
    single_line_json = regexp_replace("text", r"[\r\n]", " ")
    sanitized_with_original = concat(
        "tamed", lit(',"original":'), to_json(array("text"))
    )
    document = when(isnull("tamed"), single_line_json).otherwise(
        sanitized_with_original
    )
    valid_line = concat(
        lit('{"id":'), col("id").cast("string"), lit(',"document":'), document, lit("}")
    )
    quarantine_line = to_json(struct("id", "index_name", "text"))
    is_valid = isnotnull("parsed")
    lines = parsed_df.select(
        when(is_valid, valid_line).otherwise(quarantine_line).alias("line"),
        is_valid.alias("readable"),
        when(is_valid, encode_index_partition("index_name"))
        .otherwise(_QUARANTINE_DIR)
        .alias(INDEX_PARTITION_COL),
    )
    lines.write.mode("append").partitionBy("readable", INDEX_PARTITION_COL).text(root)


def read_json_indices(spark: SparkSession, root: str, fields: str) -> DataFrame:
    """Read all indices as ``(id, index_name, document)``, with the declared struct ``fields``.

    A field that is missing or does not match its type is null; other fields are unaffected.
    """
    records = _read_json(spark, root, f"id bigint, document struct<{fields}>").filter(
        "readable"
    )
    return records.select(
        "id", decode_index_partition().alias("index_name"), "document"
    )


def read_quarantined_documents(spark: SparkSession, root: str) -> DataFrame:
    """Read the quarantined documents as ``(id, index_name, text)``."""
    records = _read_json(spark, root, "id bigint, index_name string, text string")
    return records.filter(~col("readable")).drop("readable", INDEX_PARTITION_COL)


def _read_json(spark: SparkSession, root: str, fields: str) -> DataFrame:
    return spark.read.schema(
        f"{fields}, readable boolean, {INDEX_PARTITION_COL} string"
    ).json(root)
