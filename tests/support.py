"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, suppress
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlight.sources.tables import TABLES, get_table_path


@contextmanager
def setting(spark: SparkSession, name: str, value: Any) -> Iterator[None]:
    """Temporarily override a Spark session config value, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def make_arrow_table(name: str, records: Iterable[Mapping[str, Any]]) -> pa.Table:
    """Build an Arrow table with the named export table's schema. Missing fields are null."""
    schema = to_arrow_schema(StructType.fromDDL(TABLES[name].schema))
    return pa.Table.from_pylist(list(records), schema)


def table(
    spark: SparkSession, name: str, records: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Build a DataFrame with the named export table's schema. Missing fields are null."""
    return spark.createDataFrame(make_arrow_table(name, records))


def write_export(export_dir: Path, **tables: Iterable[Mapping[str, Any]]) -> str:
    """Append one Parquet file to each named table and return the export directory."""
    for name, records in tables.items():
        table_dir = Path(get_table_path(str(export_dir), name))
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a hidden file, then rename it, so a running stream never reads a partial file.
        pq.write_table(make_arrow_table(name, records), table_dir / "_arriving")
        (table_dir / "_arriving").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(export_dir)


def read_stored_records(export_dir: str, name: str) -> list[dict[str, Any]]:
    """Read an exported table as a list of dicts without using Spark."""
    return pq.read_table(get_table_path(export_dir, name)).to_pylist()


def run_sql(export_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over an export."""
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.read_parquet(get_table_path(export_dir, name)).create_view(name)
        return pa.table(conn.sql(sql))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as tuples, with timestamps in UTC."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in arrow_table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def assert_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, comparing doubles within a small tolerance."""
    actual_rows = collect_rows(actual)
    expected_rows = list(expected)
    with suppress(TypeError):
        if Counter(actual_rows) == Counter(expected_rows):
            return
    actual_rows.sort(key=_sort_key)
    expected_rows.sort(key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_approx_equal, actual_row, expected_row)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _approx_equal(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return got == wanted


def _sort_key(row: tuple) -> list[str]:
    return [f"{value:.6g}" if isinstance(value, float) else str(value) for value in row]
