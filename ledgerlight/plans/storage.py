"""Write exports partitioned by index or day, and read them back with partition pruning."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerlight.functions.access_rules import check_pattern
from ledgerlight.functions.json_values import (
    parse_double,
    parse_string,
    parse_boolean,
    parse_int,
)
from ledgerlight.functions.periods import DAY, Period
from ledgerlight.operators import unions
from ledgerlight.plans.defaults import ALLOW_LIST, AS_OF
from ledgerlight.runtime import make_temp_path
from ledgerlight.sources.daily_slices import (
    read_daily_partitions,
    write_daily_partitions,
)
from ledgerlight.sources.index_store import (
    compute_index_stats,
    read_indices,
    write_indices,
)
from ledgerlight.sources.json_indices import read_json_indices, write_json_indices
from ledgerlight.sources.tables import read_table


def scan_pattern(
    spark: SparkSession,
    data_dir: str,
    pattern: str = "logs-gateway-*,*-2024.01.2*",
    out_dir: str | None = None,
) -> DataFrame:
    """Write the logs by index, then read the allow-listed indices that match ``pattern``."""
    check_pattern(pattern)
    base_path = out_dir or make_temp_path(spark, "log-indices")
    schema = write_indices(read_table(spark, data_dir, "app_logs"), base_path)
    logs = read_indices(spark, base_path, pattern, ALLOW_LIST, schema)
    return logs.select("source_index", "log_id", "ts", "service", "log_level")


def scan_dated(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-01-08T06:30",
    end: str = "2024-01-14T18:00",
    out_dir: str | None = None,
) -> DataFrame:
    """Partition payments by day, then read a time range from the overlapping partitions."""
    period = Period(start, end)
    base_path = out_dir or make_temp_path(spark, "daily-payments")
    schema = write_daily_partitions(read_table(spark, data_dir, "payments"), base_path)
    payments = read_daily_partitions(spark, base_path, period, schema=schema)
    return payments.select("day", "payment_id", "ts", "status", "currency", "amount")


def table_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the logs by index, then return each index's document count and size in bytes."""
    base_path = out_dir or make_temp_path(spark, "log-indices")
    write_indices(read_table(spark, data_dir, "app_logs"), base_path)
    return compute_index_stats(spark, base_path)


def union_drifting_indices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the logs' JSON contexts by index, then read them back with a unified schema."""
    base_path = out_dir or make_temp_path(spark, "log-contexts")
    write_json_indices(
        read_table(spark, data_dir, "app_logs"), base_path, "log_id", "context"
    )
    schema = "http_status: string, elapsed_ms: variant, retry: string, client: struct<ip: variant>"
    return read_json_indices(spark, base_path, schema).select(
        col("id").alias("log_id"),
        "index_name",
        parse_int("document.http_status").alias("http_status"),
        parse_double("document.elapsed_ms").alias("elapsed_ms"),
        parse_boolean("document.retry").alias("retry"),
        parse_string("document.client.ip").alias("client_ip"),
    )


def union_tables(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Union the last day of audit events, logs and spans, filling missing columns with nulls."""
    events = unions.union_tables(
        [
            read_table(spark, data_dir, name).withColumn("source_table", lit(name))
            for name in ("audit_events", "app_logs", "apm_spans")
        ]
    )
    return events.filter(Period.last(DAY, now).covers()).select(
        "source_table", "ts", "user_id", "service", "action", "resource", "duration_ms"
    )
