"""Search predicates. Each is a plain ``Column``, so they compose and allow predicate pushdown."""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, exists, lit, lower, when
from pyspark.sql.types import ArrayType, DataType

from ledgerlight.functions.columns import ColumnOrName, to_column

_SEPARATOR = r"[^\p{L}\p{Nd}]"


def one_of(field: ColumnOrName, *values: Any) -> Column:
    """Test whether the field exactly equals one of the values."""
    return to_column(field).isin(*values)


def lists_any(field: ColumnOrName, *values: Any) -> Column:
    """Test whether an array field contains an exact match for any of the values."""
    return any_of(array_contains(field, value) for value in values)


def in_range(
    field: ColumnOrName,
    *,
    gte: Any = None,
    gt: Any = None,
    lte: Any = None,
    lt: Any = None,
) -> Column:
    """Test whether the field is within all the specified bounds."""
    value = to_column(field)
    bounds = (
        (operator.ge, gte),
        (operator.gt, gt),
        (operator.le, lte),
        (operator.lt, lt),
    )
    return all_of(
        compare(value, bound) for compare, bound in bounds if bound is not None
    )


def is_present(field: ColumnOrName, data_type: DataType | None = None) -> Column:
    """Test whether the field is non-null. Empty strings count; arrays need a non-null element."""
    if isinstance(data_type, ArrayType):
        return exists(field, lambda element: element.isNotNull()).eqNullSafe(True)
    return to_column(field).isNotNull()


def all_of(conditions: Iterable[Column], exclude: Iterable[Column] = ()) -> Column:
    """Test whether all conditions and no exclusions are true. Null exclusions count as false."""
    required = [*conditions, *(~condition.eqNullSafe(True) for condition in exclude)]
    return reduce(operator.and_, required) if required else lit(True)


def any_of(conditions: Iterable[Column]) -> Column:
    """Test whether any condition is true."""
    predicates = list(conditions)
    return reduce(operator.or_, predicates) if predicates else lit(False)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true, treating null as false."""
    return sum((when(condition, 1).otherwise(0) for condition in conditions), lit(0))


def at_least(minimum: int, conditions: Sequence[Column]) -> Column:
    """Test whether at least ``minimum`` conditions are true."""
    return any_of(conditions) if minimum == 1 else count_true(conditions) >= minimum


def tokens(text: str) -> list[str]:
    """Tokenize a search string into lowercase runs of letters and decimal digits."""
    return "".join(
        c if c.isalpha() or c.isdecimal() else " " for c in text.lower()
    ).split()


def build_token_conditions(field: ColumnOrName, text: str) -> list[Column]:
    """Build one predicate per distinct search token, testing whether the field contains it."""
    return [
        _has_adjacent_tokens(field, [token]) for token in dict.fromkeys(tokens(text))
    ]


def matches_words(field: ColumnOrName, text: str, require_all: bool = False) -> Column:
    """Test for a full-text match on any or all search tokens, without stemming or scoring."""
    conditions = build_token_conditions(field, text)
    return all_of(conditions) if require_all and conditions else any_of(conditions)


def matches_phrase(field: ColumnOrName, phrase: str) -> Column:
    """Test whether a phrase's tokens appear consecutively and in order, ignoring separators."""
    search_tokens = tokens(phrase)
    return _has_adjacent_tokens(field, search_tokens) if search_tokens else lit(False)


def matches_wildcard(field: ColumnOrName, wildcard: str) -> Column:
    """Match the entire value against a wildcard, where ``*`` is any text and ``?`` one character."""
    return to_column(field).like(glob_to_like_pattern(wildcard).replace("?", "_"))


def matches_regex(field: ColumnOrName, regex: str) -> Column:
    """Match the entire value against a Java regular expression."""
    return to_column(field).rlike(rf"\A(?:{regex})\z")


def glob_to_like_pattern(glob: str) -> str:
    """Convert a glob in which only ``*`` is special to a ``LIKE`` pattern."""
    return re.sub(r"([\\%_])", r"\\\1", glob).replace("*", "%")


def _has_adjacent_tokens(field: ColumnOrName, search_tokens: Sequence[str]) -> Column:
    text = lower(field)
    phrase_pattern = f"{_SEPARATOR}++".join(search_tokens)
    # The substring check short-circuits the regex for most rows.
    return text.contains(max(search_tokens, key=len)) & text.rlike(
        rf"(?:\A|{_SEPARATOR}){phrase_pattern}(?:{_SEPARATOR}|\z)"
    )
