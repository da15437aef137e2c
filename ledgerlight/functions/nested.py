"""Extract and replace string values in records with arbitrarily nested schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from ledgerlight.functions.columns import let, quoted, string_literal

# Matches a string in compact JSON, including the trailing colon if it is a key.
_JSON_STRING = string_literal(r'"(?:[^"\\]++|\\.)*+":?')


class StringSlots:
    """SQL expressions that extract and replace a record's strings, grouped by array/map depth.

    ``gathered[depth]`` has one expression per string field at that depth: the string itself at
    depth 0, an array of strings at depth 1, and so on. ``rebuilt`` has an expression that rebuilds
    each column containing strings. It looks up replacements by position in the ``text`` field of
    the structs in column ``<changes><depth>``, and keeps the original if the replacement is null.
    Map keys are not extracted. A variant is treated as an array of its string values.
    """

    def __init__(self, fields: Iterable[StructField], changes: str) -> None:
        self._changes = changes
        self.gathered: dict[int, list[str]] = {}
        self.rebuilt = {
            field.name: self._copy(quoted(field.name), field.dataType, ())
            for field in fields
            if _contains_strings(field.dataType)
        }

    def _copy(
        self, value: str, data_type: DataType, parent_arrays: tuple[str, ...]
    ) -> str:
        depth = len(parent_arrays)
        if not _contains_strings(data_type):
            return value
        if isinstance(data_type, StructType):
            struct_args = ", ".join(
                f"{string_literal(field.name)}, "
                + self._copy(
                    f"{value}.{quoted(field.name)}", field.dataType, parent_arrays
                )
                for field in data_type
            )
            return f"if({value} IS NULL, {value}, named_struct({struct_args}))"
        if isinstance(data_type, ArrayType):
            element = self._copy(
                f"_item{depth}", data_type.elementType, (*parent_arrays, value)
            )
            return f"transform({value}, (_item{depth}, _at{depth}) -> {element})"
        if isinstance(data_type, MapType):
            values = self._copy(
                f"map_values({value})", ArrayType(data_type.valueType), parent_arrays
            )
            return f"map_from_arrays(map_keys({value}), {values})"
        if isinstance(data_type, VariantType):
            return self._copy_variant(value, parent_arrays)
        return f"coalesce({self._new_slot(value, parent_arrays)}.text, {value})"

    def _copy_variant(self, value: str, parent_arrays: tuple[str, ...]) -> str:
        """Split a variant's JSON on string tokens, and reparse it only if a string has changed."""
        tokens = f"regexp_extract_all(to_json({value}), {_JSON_STRING}, 0)"
        unquoted = "if(endswith(_json, ':'), NULL, parse_json(_json)::string)"
        old_strings = f"transform({tokens}, _json -> {unquoted})"
        serialized = f"zip_with({tokens}, _new, (_json, _own) -> nvl(to_json(_own::variant), _json))"
        separators = f"split(to_json({value}), {_JSON_STRING})"
        segments = f"zip_with({separators}, {serialized}, (_gap, _json) -> _gap || nvl(_json, ''))"
        json_text = f"array_join({segments}, '')"
        new_strings = self._copy(old_strings, ArrayType(StringType()), parent_arrays)
        return let(
            "_new",
            new_strings,
            f"if(_new <=> {old_strings}, {value}, parse_json({json_text}))",
        )

    def _new_slot(self, value: str, parent_arrays: tuple[str, ...]) -> str:
        for depth, array_expr in reversed(list(enumerate(parent_arrays))):
            value = (
                f"coalesce(transform({array_expr}, _item{depth} -> {value}), array())"
            )
        slots = self.gathered.setdefault(len(parent_arrays), [])
        slots.append(value)
        subscripts = "".join(f"[_at{depth}]" for depth in range(len(parent_arrays)))
        return f"{self._changes}{len(parent_arrays)}[{len(slots) - 1}]{subscripts}"


def transform_nested_sql(array_expr: str, depth: int, alias: str, body: str) -> str:
    """Build SQL that maps each leaf ``alias`` to ``body`` through ``depth`` inner array levels."""
    if depth > 0:
        alias, body = f"_list{depth}", transform_nested_sql(
            f"_list{depth}", depth - 1, alias, body
        )
    return f"transform({array_expr}, {alias} -> {body})"


def zip_nested_sql(left: str, right: str, depth: int, aliases: str, body: str) -> str:
    """Build SQL that zips two nested arrays of equal shape, binding leaf pairs to ``aliases``."""
    if depth > 0:
        inner_aliases = f"_left{depth}", f"_right{depth}"
        aliases, body = ", ".join(inner_aliases), zip_nested_sql(
            *inner_aliases, depth - 1, aliases, body
        )
    return f"zip_with({left}, {right}, ({aliases}) -> {body})"


def flatten_nested_sql(array_expr: str, depth: int) -> str:
    """Build SQL that flattens ``depth`` inner array levels into a single array."""
    return "flatten(" * depth + array_expr + ")" * depth


def _contains_strings(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return any(_contains_strings(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _contains_strings(data_type.elementType)
    if isinstance(data_type, MapType):
        return _contains_strings(data_type.valueType)
    return isinstance(data_type, (StringType, VariantType))
