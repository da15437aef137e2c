"""Helpers for referencing columns and composing SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    lit,
    map_entries,
    sort_array,
    transform,
)

ColumnOrName = Column | str


def to_column(field: ColumnOrName) -> Column:
    """Convert a dotted field path to a Column, or return an existing Column unchanged."""
    return col(field) if isinstance(field, str) else field


def quoted(name: str) -> str:
    """Backtick-quote an identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def format_map_entries(mapping: ColumnOrName, separator: str) -> Column:
    """Format a map as ``key=value`` pairs sorted by key, skipping null values."""
    entries = sort_array(map_entries(mapping))
    return array_join(
        transform(entries, lambda entry: concat(entry.key, lit("="), entry.value)),
        separator,
    )
