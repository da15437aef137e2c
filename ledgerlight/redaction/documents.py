"""Mask the string values in JSON documents whose schema is not known in advance."""

from __future__ import annotations

import json
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, arrow_udf, col, expr, flatten

from ledgerlight.functions.columns import let, quoted
from ledgerlight.functions.masks import mask_pii_sql, redaction_totals
from ledgerlight.strict_json import replace_lone_surrogates, parse_each, write

_DOCUMENT_PARTS_TYPE = pa.struct(
    [("frame", pa.list_(pa.string())), ("values", pa.list_(pa.string()))]
)


def redact_json(df: DataFrame, json_col: str) -> DataFrame:
    """Mask a JSON column in place, preserving keys, numbers, order and structure.

    Escape sequences are decoded before masking so they cannot hide PII. For duplicate keys, only
    the last value is kept. Invalid JSON is masked as plain text. The added columns are
    ``valid_json``, the masked ``string_values``, ``redaction_count`` and ``redacted_types``.
    """
    quoted_col = quoted(json_col)
    split_udf = arrow_udf(_split_documents, "frame array<string>, values array<string>")
    is_valid_sql = "_parts.frame IS NOT NULL"
    values_sql = f"if({is_valid_sql}, _parts.values, array({quoted_col}))"
    json_value_sql = let(
        "_list", "to_json(array(_value))", "substring(_list, 2, length(_list) - 2)"
    )
    rebuilt_sql = f"""array_join(zip_with(_parts.frame, _masked.text,
        (_piece, _value) -> _piece || if(_value IS NULL, '', {json_value_sql})), '')"""
    return (
        df.withColumn("_parts", split_udf(col(quoted_col)))
        .selectExpr(
            "*", f"transform({values_sql}, _text -> {mask_pii_sql('_text')}) AS _masked"
        )
        .withColumns(
            {
                json_col: expr(f"if({is_valid_sql}, {rebuilt_sql}, _masked[0].text)"),
                "valid_json": expr(is_valid_sql),
                "string_values": array_compact("_masked.text"),
                **redaction_totals(flatten("_masked.found")),
            }
        )
        .drop("_parts", "_masked")
    )


def _split_documents(documents: pa.Array) -> pa.Array:
    """Split each document into its string values and the surrounding JSON fragments."""
    parts = [
        _split_document(document) if is_valid else (None, [])
        for is_valid, document in parse_each(documents)
    ]
    return pa.array(parts, _DOCUMENT_PARTS_TYPE)


def _split_document(document: Any) -> tuple[list[str], list[str]]:
    values = []

    def replace_with_placeholder(value: str) -> str:
        values.append(replace_lone_surrogates(value))
        return "\0"

    return write(document, replace_with_placeholder, json.dumps).split("\0"), values
