"""Append-only audit log of tool calls, stored as JSON Lines."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    octet_length,
    struct,
    substring,
    to_json,
    when,
)

from ledgerlight.functions.masks import masked_text
from ledgerlight.functions.periods import format_iso_millis

# The nine fields of an audit entry, and the id of the captured call if there is one.
AUDIT_SCHEMA = """
    call_id bigint, timestamp string, tool_called string, input_parameters string,
    output_size_bytes bigint, redaction_count bigint, redacted_types array<string>,
    execution_time_ms bigint, status string, error_message string"""

# Truncation settings for logged input, and the fallback for failures without an error message.
MAX_INPUT_LENGTH = 500
TRUNCATION_SUFFIX = "...[truncated]"
UNKNOWN_ERROR = "Unknown error"


def build_audit_entries(calls: DataFrame) -> DataFrame:
    """Convert completed calls into audit entries with PII masked.

    ``calls`` has ``call_id``, ``ts``, ``tool``, ``arguments``, ``execution_time_ms``,
    ``succeeded`` and ``error_message``, plus ``reply_bytes``, ``redaction_count`` and
    ``redacted_types`` for the masked response. The input is masked before truncation, since a
    partial card number would no longer be detected.
    """
    succeeded = col("succeeded")
    masked_error = when(col("error_message") != "", masked_text("error_message"))
    masked_calls = calls.withColumns(
        {
            "arguments": masked_text("arguments"),
            "error_message": when(~succeeded, masked_error.otherwise(UNKNOWN_ERROR)),
        }
    )
    truncated_input = concat(
        substring("arguments", 1, MAX_INPUT_LENGTH), lit(TRUNCATION_SUFFIX)
    )
    logged_input = when(
        length("arguments") > MAX_INPUT_LENGTH, truncated_input
    ).otherwise(col("arguments"))
    error_reply = struct(
        lit("error").alias("type"), col("error_message").alias("error")
    )
    output_size = when(succeeded, col("reply_bytes")).otherwise(
        octet_length(to_json(error_reply))
    )
    return masked_calls.select(
        "call_id",
        format_iso_millis("ts").alias("timestamp"),
        col("tool").alias("tool_called"),
        logged_input.alias("input_parameters"),
        output_size.cast("bigint").alias("output_size_bytes"),
        "redaction_count",
        "redacted_types",
        "execution_time_ms",
        when(succeeded, "success").otherwise("error").alias("status"),
        "error_message",
    )


def append_audit_log(calls: DataFrame, path: str, enabled: bool = True) -> None:
    """Append one entry per call. Does nothing if auditing is disabled.

    Each append writes to its own subdirectory, so concurrent writers do not conflict.
    """
    if enabled:
        writer = build_audit_entries(calls).write.option("ignoreNullFields", "true")
        writer.json(f"{path}/append-{uuid.uuid4().hex}")


def read_audit_log(spark: SparkSession, path: str) -> DataFrame:
    """Read all entries in an audit log."""
    return (
        spark.read.schema(AUDIT_SCHEMA).option("recursiveFileLookup", "true").json(path)
    )
