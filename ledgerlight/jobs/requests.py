"""Declarative conditions and aggregations for gateway requests.

A request contains only field names, literals and enumerated options. It cannot contain
expressions, so it cannot execute code, read another source or bypass redaction. The fields
``x.keyword`` and ``x.raw`` refer to the full string value of ``x``.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields
from datetime import date, timedelta
from decimal import Decimal
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import ArrayType, DataType, StringType

from ledgerlight.errors import MissingFieldsError, RequestRejectedError
from ledgerlight.functions import predicates
from ledgerlight.sources.families import EVENT_TIME

NEWEST_FIRST = (f"-{EVENT_TIME}",)

_TEXT_PREDICATES = {
    "words": predicates.matches_words,
    "phrase": predicates.matches_phrase,
    "wildcard": predicates.matches_wildcard,
    "regex": predicates.matches_regex,
}
_LITERAL_TYPES = (str, int, float, Decimal, date, type(None))


@dataclass(frozen=True)
class Condition:
    """A filter condition, built by the functions below and combined with ``&``, ``|`` and ``~``."""

    test: str
    field: str | None
    arguments: tuple

    def __and__(self, other: Condition) -> Condition:
        return at_least(2, self, other)

    def __or__(self, other: Condition) -> Condition:
        return at_least(1, self, other)

    def __invert__(self) -> Condition:
        """Negate the condition. The negation also matches rows where the field is null."""
        return Condition("not", None, (self,))


def term(field: str, *values: Any) -> Condition:
    """Match if the field, or any element of an array field, equals one of the values."""
    return Condition("term", field, values)


def within(
    field: str, *, gte: Any = None, gt: Any = None, lte: Any = None, lt: Any = None
) -> Condition:
    """Match if the field satisfies all the given range bounds."""
    return Condition("within", field, (gte, gt, lte, lt))


def exists(field: str) -> Condition:
    """Match if the field has a value."""
    return Condition("exists", field, ())


def words(field: str, text: str, require_all: bool = False) -> Condition:
    """Match if the field contains any word in ``text``, or all of them with ``require_all``."""
    return Condition("words", field, (text, require_all))


def phrase(field: str, text: str) -> Condition:
    """Match if the field contains the words in ``text`` consecutively."""
    return Condition("phrase", field, (text,))


def wildcard(field: str, pattern: str) -> Condition:
    """Match the entire value against a pattern with ``*`` and ``?`` wildcards."""
    return Condition("wildcard", field, (pattern,))


def regex(field: str, pattern: str) -> Condition:
    """Match the entire value against a regular expression."""
    return Condition("regex", field, (pattern,))


def at_least(minimum: int, *conditions: Condition) -> Condition:
    """Match if at least ``minimum`` of the conditions are true."""
    return Condition("at_least", None, (minimum, *conditions))


@dataclass(frozen=True)
class Samples:
    """A request for selected ``fields`` of each bucket's top records, newest first by default."""

    fields: Sequence[str]
    size: int = 3
    order: Sequence[str] = NEWEST_FIRST


@dataclass(frozen=True)
class Aggregation:
    """A bucket aggregation. Each bucket has a ``position`` and ``doc_count``. The operators are:

    ``top_terms``
        The ``size`` most frequent values of ``field``, returned as ``value``.
    ``time_histogram``
        One ``bucket`` per ``width`` interval and ``value`` of an optional ``field``. ``empty`` adds
        empty buckets across the time range, or between the first and last if it is unbounded.
    ``conditions``
        One bucket per entry in ``conditions``, with its name as ``value``. Buckets may overlap.
    ``pages``
        All combinations of ``keys`` in sorted order, ``size`` per page. Request a ``page`` by
        number, or pass the last returned keys as the ``after`` cursor, unless they were redacted.
    ``summary``
        A single bucket.

    Any bucket can have conditional ``counts``, ``metrics`` (pairs of ``count``, ``distinct``,
    ``min``, ``max``, ``sum`` or ``avg`` and a field), exact ``percentiles`` (pairs of a field and a
    fraction) and an array of ``samples``. ``inner`` sub-aggregations run within each bucket. They
    return one row per nested bucket, with columns prefixed by their name and an underscore.
    """

    operator: str
    field: str | None = None
    size: int = 10
    width: timedelta | None = None
    counts: Mapping[str, Condition] | None = None
    metrics: Mapping[str, tuple[str, str]] | None = None
    percentiles: Mapping[str, tuple[str, float]] | None = None
    samples: Samples | None = None
    inner: Mapping[str, Aggregation] | None = None
    empty: bool = False
    conditions: Mapping[str, Condition] | None = None
    keys: Sequence[str] = ()
    page: int = 1
    after: Sequence[Any] | None = None

    def __repr__(self) -> str:
        """Show only non-default fields, since audit entries have a size limit."""
        items = ((field, getattr(self, field.name)) for field in fields(self))
        args = (
            f"{field.name}={value!r}"
            for field, value in items
            if value is not field.default
        )
        return f"Aggregation({', '.join(args)})"


def resolve_field(records: DataFrame, field: str) -> tuple[str, DataType]:
    """Return the dotted path and data type of a requested field."""
    if not isinstance(field, str) or not re.fullmatch(r"[\w@-]+(\.[\w@-]+)*", field):
        raise RequestRejectedError(f"{field!r} is not the name of a field.")
    base_path = re.sub(r"\.(keyword|raw)\Z", "", field)
    if (
        base_path != field
        and _get_element_type(data_type := resolve_field(records, base_path)[1])
        == StringType()
    ):
        return base_path, data_type
    try:
        return field, records.select(records[field]).schema[0].dataType
    except AnalysisException:
        raise MissingFieldsError(f"There is no field {field!r}.") from None


def compile_condition(records: DataFrame, condition: Condition) -> Column:
    """Compile a ``Condition`` into a filter expression, rejecting any other type."""
    if not isinstance(condition, Condition):
        raise RequestRejectedError(
            "Conditions must come from ledgerlight.jobs.requests, not from code."
        )
    operator = condition.test
    values = condition.arguments
    if operator == "not":
        return predicates.all_of([], exclude=[compile_condition(records, values[0])])
    if operator == "at_least":
        minimum = int(values[0])
        clauses = [compile_condition(records, cond) for cond in values[1:]]
        require_all = minimum == len(clauses)
        return (
            predicates.all_of(clauses)
            if require_all
            else predicates.at_least(minimum, clauses)
        )

    path, data_type = resolve_field(records, condition.field)
    literals = coerce_literals(records, condition.field, values)
    if operator in _TEXT_PREDICATES:
        return _TEXT_PREDICATES[operator](path, *values)
    if operator == "exists":
        return predicates.is_present(path, data_type)
    if operator == "within":
        return predicates.in_range(
            path, **dict(zip(("gte", "gt", "lte", "lt"), literals))
        )
    if operator == "term":
        is_array = isinstance(data_type, ArrayType)
        return (predicates.lists_any if is_array else predicates.one_of)(
            path, *literals
        )
    raise RequestRejectedError(f"There is no test {operator!r}.")


def coerce_literals(records: DataFrame, field: str, values: Sequence[Any]) -> list[Any]:
    """Coerce literals for comparison with a field, rejecting non-literal values."""
    if not all(isinstance(value, _LITERAL_TYPES) for value in values):
        raise RequestRejectedError(f"{field} can only be compared with plain values.")
    # Avoid an implicit cast of a string column: a failed cast leaks the stored value in the error.
    is_string = _get_element_type(resolve_field(records, field)[1]) == StringType()
    return [
        str(value) if is_string and value is not None else value for value in values
    ]


def resolve_sort_keys(
    records: DataFrame, order: Sequence[str]
) -> list[tuple[str, str]]:
    """Return ``(sign, path)`` for each sort key. The sign is ``-`` if descending, else empty."""
    keys = list(map(str, order))
    return [
        ("-" * key.startswith("-"), resolve_field(records, key.removeprefix("-"))[0])
        for key in keys
    ]


def _get_element_type(data_type: DataType) -> DataType:
    return data_type.elementType if isinstance(data_type, ArrayType) else data_type
