"""Mask free-text columns and report which fields contain PII."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    array_size,
    col,
    count,
    expr,
    isnotnull,
    lit,
    when,
)

from ledgerlight.functions.columns import quoted
from ledgerlight.functions.masks import (
    CATEGORIES,
    mask_pii,
    mask_pii_sql,
    redaction_totals,
)
from ledgerlight.functions.measures import sum_or_zero
from ledgerlight.functions.spans import with_markers
from ledgerlight.operators.unions import union_all
from ledgerlight.runtime import create_local_df


def redact_text(
    df: DataFrame, text: str, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Mask a column in place, and add ``redaction_count`` and ``redacted_types``."""
    return _apply_redaction_result(df, text, mask_pii(quoted(text), categories))


def redact_spans(df: DataFrame, text: str, spans: str) -> DataFrame:
    """Redact ``spans`` in a text column, and add ``redaction_count`` and ``redacted_types``."""
    return _apply_redaction_result(df, text, with_markers(quoted(text), spans))


def build_pii_report(
    tables: Mapping[str, tuple[DataFrame, Sequence[str]]],
) -> DataFrame:
    """Count the PII matches by category in the given text fields of each table."""
    values_df = union_all(
        df.filter(isnotnull(field)).select(
            lit(table).alias("source_table"),
            lit(field).alias("field"),
            col(field).alias("value"),
        )
        for table, (df, fields) in tables.items()
        for field in fields
    )
    # Add a placeholder row per field so that fields with no values still appear in the report.
    table_fields = [
        (table, field) for table, (_, fields) in tables.items() for field in fields
    ]
    placeholders_df = create_local_df(
        values_df.sparkSession, table_fields, "source_table string, field string"
    )
    counts_df = (
        values_df.selectExpr(
            "source_table", "field", f"{mask_pii_sql('value')}.found AS found"
        )
        .unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("source_table", "field")
        .agg(
            count("found").alias("rows_scanned"),
            expr("count_if(array_size(found) > 0) AS rows_affected"),
            sum_or_zero(array_size("found")).alias("redaction_count"),
            *(sum_or_zero(_count_matches(name)).alias(name) for name in CATEGORIES),
        )
    )
    matched_types = array(*(when(col(name) > 0, name) for name in sorted(CATEGORIES)))
    return counts_df.withColumn("redacted_types", array_compact(matched_types))


def _count_matches(category: str) -> Column:
    return array_size("found") - array_size(array_remove("found", category))


def _apply_redaction_result(df: DataFrame, text: str, result: Column) -> DataFrame:
    return (
        df.withColumn("_result", result)
        .withColumns(
            {text: col("_result.text"), **redaction_totals(col("_result.found"))}
        )
        .drop("_result")
    )
