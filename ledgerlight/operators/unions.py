"""Unions of DataFrames with different schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    struct,
    to_json,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from ledgerlight.functions.columns import quoted

_NESTED_TYPES = (StructType, ArrayType, MapType)


def union_all(
    dfs: Iterable[DataFrame], allow_missing_columns: bool = False
) -> DataFrame:
    """Union DataFrames by column name, optionally filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allow_missing_columns), dfs
    )


def union_tables(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames after merging their schemas, including nested fields.

    Missing fields are filled with nulls. Where types conflict, the first type seen is used, and
    values that cannot be cast to it become null.
    """
    schema = reduce(_merge_types, (df.schema for df in dfs))
    return union_all(_conform_to_schema(df, schema) for df in dfs)


def _merge_types(first: DataType, later: DataType) -> DataType:
    if isinstance(first, StructType) and isinstance(later, StructType):
        types = {field.name: field.dataType for field in first}
        for field in later:
            types[field.name] = _merge_types(
                types.get(field.name, NullType()), field.dataType
            )
        return StructType([StructField(name, dtype) for name, dtype in types.items()])
    if isinstance(first, ArrayType) and isinstance(later, ArrayType):
        return ArrayType(_merge_types(first.elementType, later.elementType))
    return later if isinstance(first, NullType) else first


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    if df.schema == schema:
        return df
    columns = {name: col(quoted(name)) for name in df.columns}
    return df.select(_conform_fields(columns, df.schema, schema))


def _conform_fields(
    columns: dict[str, Column], source: StructType, target: StructType
) -> list[Column]:
    return [
        (
            _cast_to_type(
                columns[field.name], source[field.name].dataType, field.dataType
            )
            if field.name in columns
            else lit(None).cast(field.dataType)
        ).alias(field.name)
        for field in target
    ]


def _cast_to_type(value: Column, source: DataType, target: DataType) -> Column:
    if source.simpleString() == target.simpleString():
        return value
    if isinstance(source, StructType) and isinstance(target, StructType):
        fields = _conform_fields(
            {name: value[name] for name in source.names}, source, target
        )
        return when(value.isNotNull(), struct(fields))
    if isinstance(source, ArrayType) and isinstance(target, ArrayType):
        return transform(
            value,
            lambda item: _cast_to_type(item, source.elementType, target.elementType),
        )
    if (
        isinstance(source, MapType)
        and isinstance(target, MapType)
        and source.keyType == target.keyType
    ):
        return transform_values(
            value,
            lambda _, item: _cast_to_type(item, source.valueType, target.valueType),
        )
    if isinstance(source, _NESTED_TYPES) and isinstance(target, StringType):
        return to_json(value)
    if isinstance(source, _NESTED_TYPES) or isinstance(target, _NESTED_TYPES):
        return lit(None).cast(target)
    if isinstance(source, NumericType) and isinstance(target, NumericType):
        return value.try_cast(target)
    return value.cast("string").try_cast(target)
