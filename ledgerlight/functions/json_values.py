"""Strict parsing of JSON strings whose fields may have any type."""

from __future__ import annotations

import json
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    octet_length,
    schema_of_variant,
    to_json,
    try_variant_get,
    when,
)

from ledgerlight.functions.columns import (
    ColumnOrName,
    to_column,
    let,
    quoted,
    string_literal,
)
from ledgerlight.functions.predicates import matches_regex
from ledgerlight.strict_json import parse_each, write

# Spark's parser fails at 1,000 nesting levels or digits, and on very long keys.
_PARSER_LIMIT = 1000
_MAX_NESTING_DEPTH = 64


def with_json_object(df: DataFrame, text: str, fields_ddl: str = "") -> DataFrame:
    """Parse a JSON column into a ``parsed`` struct, null unless the input is a single object.

    ``fields_ddl`` declares the struct fields, such as ``index: variant, query: string``. A field
    that does not match its type becomes null without affecting the others.

    Long strings that Spark rejects fall back to a parser without size limits. Valid ones are then
    parsed from ``tamed``, a sanitized copy that replaces each oversized part with an array holding
    its JSON text. Oversized parts therefore stay searchable and do not affect sibling fields.
    ``tamed`` is null for all other rows.
    """
    # Using a generator stops the optimizer from inlining the parse into downstream filters.
    parsed_df = df.withColumn(
        "parsed", explode(array(_parse_json_object(text, fields_ddl)))
    )
    rejected_json = when(
        isnull("parsed") & (octet_length(text) > _PARSER_LIMIT), col(text)
    )
    reparsed = when(
        isnotnull("tamed"), _parse_json_object("tamed", fields_ddl)
    ).otherwise(col("parsed"))
    sanitized_df = parsed_df.withColumn(
        "tamed", arrow_udf(_sanitize_json_batch, "string")(rejected_json)
    )
    return sanitized_df.withColumn("parsed", explode(array(reparsed)))


def parse_string(value: ColumnOrName) -> Column:
    """Extract a JSON string from a variant, returning null for any other type."""
    return when(schema_of_variant(value) == "STRING", to_column(value).cast("string"))


def parse_int(raw_value: ColumnOrName) -> Column:
    """Parse an integer from a number or string consisting of one to nine digits."""
    return when(
        matches_regex(raw_value, "[0-9]{1,9}"), to_column(raw_value).try_cast("int")
    )


def parse_double(value: ColumnOrName) -> Column:
    """Parse a double from a variant holding any JSON number or a plain decimal string."""
    is_numeric = matches_regex(to_json(value), r'-?[0-9].*|"[0-9]+(?:\.[0-9]+)?"')
    return when(is_numeric, try_variant_get(value, "$", "double"))


def parse_boolean(raw_value: ColumnOrName) -> Column:
    """Parse a boolean from a literal or string that is exactly ``true`` or ``false``."""
    text = to_column(raw_value)
    return when(text.isin("true", "false"), text == "true")


def _parse_json_object(column_name: str, fields_ddl: str) -> Column:
    # from_json ignores trailing content after the first value. To detect it, wrap the input in an
    # array and append a sentinel that the input cannot forge: its own hash.
    text = quoted(column_name)
    element_type = f"struct<{fields_ddl}{', ' if fields_ddl else ''}_end: bigint>"
    parsed = f"""from_json(
        concat('[', {text}, ',{{"_end":', string(xxhash64({text})), '}}]'),
        {string_literal(f"array<{element_type}>")},
        map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"""
    is_single_value = f"size(_values) = 2 AND get(_values, 1)._end = xxhash64({text})"
    return expr(let("_values", parsed, f"if({is_single_value}, _values[0], NULL)"))


def _sanitize_json_batch(texts: pa.Array) -> pa.Array:
    sanitized = (
        (
            write(_sanitize_json_node(node, _MAX_NESTING_DEPTH), json.dumps, json.dumps)
            if is_valid
            else None
        )
        for is_valid, node in parse_each(texts.drop_null())
    )
    not_null_mask = texts.is_valid().to_numpy(zero_copy_only=False)
    return pa.array(
        [next(sanitized) if not_null else None for not_null in not_null_mask],
        pa.string(),
    )


def _sanitize_json_node(node: Any, remaining_depth: int) -> Any:
    if isinstance(node, (list, dict)) and not remaining_depth:
        return [write(node)]
    if isinstance(node, list):
        return [_sanitize_json_node(item, remaining_depth - 1) for item in node]
    if isinstance(node, dict):
        oversized = {
            key: node.pop(key) for key in list(node) if len(key) >= _PARSER_LIMIT
        }
        sanitized = {
            key: _sanitize_json_node(item, remaining_depth - 1)
            for key, item in node.items()
        }
        return sanitized | (
            {" " * _PARSER_LIMIT: [write(oversized)]} if oversized else {}
        )
    return (
        [write(node)]
        if isinstance(node, bytes) and len(node) >= _PARSER_LIMIT
        else node
    )
