"""Generate a test export by deliberately corrupting the values of a sample export.

Only the table constraints are preserved: non-nullable columns stay non-null, and rows with the same
key are exact duplicates. Any other value may be null, malformed, extreme or on a report's boundary.
"""

from __future__ import annotations

import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow.parquet as pq

from ledgerlight.functions.periods import MICROSECOND, SECOND, utc
from ledgerlight.sources.tables import TABLES, get_table_path
from tests.support import make_arrow_table, read_stored_records

NON_NULL_COLUMNS = {
    "payments": "ingested_at",
    "app_logs": "index_name",
    "apm_spans": "service trace_id ts",
    "customer_profiles": "updated_at user_id",
    "privacy_requests": "kind requested_at user_id",
    "case_notes": "ts",
    "index_catalog": "cluster_name index_name",
    "shard_states": "cluster_name index_name is_primary shard state",
    "alert_rules": "enabled name rule_type_id space_id",
    "alert_events": "fired_at rule_id",
    "tool_calls": "arguments cluster_name execution_time_ms tool ts",
}

BOUNDARY_TIMESTAMPS = """
    1969-12-31 2023-01-31 2023-10-31 2023-11-02 2023-12-01 2024-01-01 2024-01-08T06:30
    2024-01-14T18:00 2024-01-22 2024-01-24 2024-01-25T15:45 2024-01-30 2024-01-30T12:00
    2024-01-30T18:00 2024-01-30T23:55 2024-01-31 2024-01-31 2200-01-01""".split()

AMOUNTS = "0 -0.01 100 8999.99 9000 9000 9999.99 10000 50000 100000 9999999999999999.99".split()

SUFFIXES = ["", " ", "\n", "\N{FULLWIDTH TILDE}", "🙂", " 900-11-2222", "/%_'\\"]


def write_corrupted_export(source_dir: str, output_dir: Path) -> str:
    """Write a corrupted copy of a sample export and return its directory."""
    rng = random.Random(5)
    for name, table_spec in TABLES.items():
        non_null_cols = NON_NULL_COLUMNS.get(name, "").split()
        records = [
            {
                field: (
                    _to_extreme_id(value)
                    if field == table_spec.key
                    else _corrupt_value(field, value, rng, field not in non_null_cols)
                )
                for field, value in record.items()
            }
            for record in {
                row[table_spec.key]: row
                for row in read_stored_records(source_dir, name)
            }.values()
        ]
        if table_spec.redelivered:
            records += rng.choices(records, k=50) + [records[-1]] * (len(records) // 2)
        rng.shuffle(records)
        pq.write_table(
            make_arrow_table(name, records), get_table_path(str(output_dir), name)
        )
    return str(output_dir)


def _to_extreme_id(value: Any) -> Any:
    return (value - 200) * (2**41 + 1) if isinstance(value, int) else value


def _corrupt_value(
    field: str, value: Any, rng: random.Random, nullable: bool = True
) -> Any:
    if nullable and rng.random() < 0.08:
        return None
    should_corrupt = rng.random() < 0.2
    match value:
        case dict():
            return {key: _corrupt_value(key, item, rng) for key, item in value.items()}
        case list() if value and isinstance(value[0], tuple):
            return [(key, _corrupt_value(key, item, rng)) for key, item in value]
        case list():
            return [
                _corrupt_value(field, item, rng)
                for item in value * (1 + should_corrupt)
            ]
        case int() if field.endswith("_id"):
            return _to_extreme_id(value + should_corrupt * rng.randint(-2, 2))
        case int() if should_corrupt and field.endswith("_ms"):
            return rng.choice([-5, 0, 999, 1000, 2**40])
        case Decimal() if should_corrupt:
            return Decimal(rng.choice(AMOUNTS))
        case datetime() if should_corrupt:
            offsets = [MICROSECOND * step for step in (-1, 0, 0, 1)] + [5 * SECOND]
            return utc(rng.choice(BOUNDARY_TIMESTAMPS)) + rng.choice(offsets)
        case str() if should_corrupt and rng.random() < 0.5:
            return rng.choice([value, value, value.upper(), ""]) + rng.choice(SUFFIXES)
    return value
