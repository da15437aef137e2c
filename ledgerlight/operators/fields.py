"""Schema inspection, required-field validation and field presence counts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, posexplode
from pyspark.sql.types import DataType, StructType

from ledgerlight.errors import MissingFieldsError
from ledgerlight.functions.columns import quoted
from ledgerlight.functions.measures import sum_or_zero
from ledgerlight.functions.predicates import all_of, any_of, is_present
from ledgerlight.operators.buckets import buckets
from ledgerlight.runtime import create_local_df


def leaf_fields(schema: StructType) -> Iterator[tuple[tuple[str, ...], DataType]]:
    """Yield the path and data type of every leaf field, flattening nested structs."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from (
                ((field.name, *path), dtype)
                for path, dtype in leaf_fields(field.dataType)
            )
        else:
            yield (field.name,), field.dataType


def require_fields(df: DataFrame, fields: Iterable[str], source: str) -> None:
    """Fail fast with ``MissingFieldsError`` if any of ``fields`` is missing from the schema."""
    available = {*df.columns, *(".".join(path) for path, _ in leaf_fields(df.schema))}
    missing = [field for field in fields if field not in available]
    if missing:
        raise MissingFieldsError(
            f"The {source} source lacks these fields: {', '.join(missing)}."
        )


def with_fields_present(df: DataFrame, *fields: str) -> DataFrame:
    """Filter to rows where all ``fields`` are populated, whether they are arrays or scalars."""
    dtypes = [field.dataType for field in df.select(*fields).schema]
    return df.filter(all_of(map(is_present, fields, dtypes)))


def field_presence(
    df: DataFrame, groups: Mapping[str, Column], once: str | None = None
) -> DataFrame:
    """For each ``field``, count the records in each named group where it is populated.

    Records are pre-aggregated by their combination of populated fields, which has low cardinality.
    """
    leaves = list(leaf_fields(df.schema))
    presence_flags = array(
        *(is_present(".".join(map(quoted, path)), dtype) for path, dtype in leaves)
    )
    flagged = df.filter(any_of(groups.values())).withColumn("_present", presence_flags)
    combinations = buckets(flagged, ["_present"], once=once, counts=groups)
    field_counts = combinations.select(
        *groups, posexplode("_present").alias("_leaf", "_has")
    )
    field_names = create_local_df(
        df.sparkSession,
        enumerate(".".join(path) for path, _ in leaves),
        "_leaf int, field string",
    )
    return (
        field_counts.filter("_has")
        .unionByName(field_names, allowMissingColumns=True)
        .groupBy("_leaf")
        .agg(
            F.max("field").alias("field"),
            *(sum_or_zero(name).alias(name) for name in groups),
        )
        .drop("_leaf")
    )
