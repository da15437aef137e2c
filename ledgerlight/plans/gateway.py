"""Queries through the access-controlled gateway, and audit logging of captured calls."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    isnotnull,
    posexplode_outer,
    size,
    transform,
)

from ledgerlight.analyses.request_log import mask_responses
from ledgerlight.analyses.terms import DECLINED_STATUSES, LATENCY_PERCENTILES
from ledgerlight.functions.periods import DAY, HOUR
from ledgerlight.jobs.gateway import Gateway
from ledgerlight.jobs.requests import Aggregation, Samples, term, words
from ledgerlight.plans.defaults import ALLOW_LIST, AS_OF
from ledgerlight.runtime import make_temp_path, repartition_if_needed
from ledgerlight.sources.audit_log import append_audit_log, read_audit_log
from ledgerlight.sources.index_store import write_indices
from ledgerlight.sources.layouts import IndexPartitionedLayout
from ledgerlight.sources.tables import read_table


def secure_search(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Return the past week's latest declined payments, masked (500 requested, capped at 100)."""
    hits = _create_gateway(spark, data_dir, out_dir).search(
        "transactions-*",
        term("status", *DECLINED_STATUSES),
        size=500,
        time_range=7 * DAY,
        now=now,
        fields=[
            "payment_id",
            "ts",
            "amount",
            "iban",
            "memo",
            "error_message",
            "card.pan",
        ],
    )
    return hits.select(*hits.drop("total", "redacted_types").columns, "total")


def secure_aggregation(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Return the top 50 IBANs by payment count in the last 30 days, masked after aggregation."""
    top_ibans = _create_gateway(spark, data_dir, out_dir).aggregate(
        "transactions-*",
        "iban",
        size=50,
        time_range=30 * DAY,
        now=now,
        counts={"failures": term("status", *DECLINED_STATUSES)},
    )
    return top_ibans.selectExpr(
        "position", "iban AS bucket_key", "doc_count", "failures", "total"
    )


def search_stored_indices(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Write logs partitioned by index, then query a week's errors and top terms in one call."""
    response = _create_indexed_logs_gateway(spark, data_dir, out_dir).search(
        "logs-app-*,logs-gateway-*",
        term("log_level.keyword", "ERROR"),
        size=100,
        time_range=7 * DAY,
        now=now,
        fields=["source_index", "log_id", "ts", "message"],
        aggregations={
            "service": Aggregation("top_terms", "service.keyword", size=20),
            "message": Aggregation("top_terms", "message.keyword", size=1000),
        },
    )
    return response.select(
        "part",
        "position",
        "source_index",
        "log_id",
        "ts",
        coalesce("message", "value").alias("value"),
        "doc_count",
        "total",
        response.agg(F.sum("redaction_count")).scalar().alias("redaction_count"),
    )


def secure_ranked_search(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    text: str = "Mailbox full, posting rolled back",
    out_dir: str | None = None,
) -> DataFrame:
    """Write logs partitioned by index, then return the week's errors most relevant to ``text``."""
    hits = _create_indexed_logs_gateway(spark, data_dir, out_dir).search(
        "logs-app-*,logs-batch-*",
        term("log_level", "ERROR"),
        size=500,
        time_range=7 * DAY,
        now=now,
        fields=["source_index", "log_id", "ts", "message"],
        text=words("message", text),
    )
    hit_columns = ("source_index", "log_id", "ts", "_score AS score", "message")
    return hits.selectExpr("position", *hit_columns, "redaction_count", "total")


def secure_drilldown(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Group a day's declines by type, error code and hour, with latencies and masked samples."""
    hourly_agg = Aggregation(
        "time_histogram",
        width=HOUR,
        empty=True,
        percentiles={
            name: ("processing_time_ms", pct)
            for name, pct in LATENCY_PERCENTILES.items()
        },
        samples=Samples(["payment_id", "error_message"]),
    )
    response = _create_gateway(spark, data_dir, out_dir).aggregate(
        "transactions-*",
        "payment_type",
        term("status", *DECLINED_STATUSES),
        time_range=DAY,
        now=now,
        inner={
            "code": Aggregation("top_terms", "error_code", inner={"hour": hourly_agg})
        },
    )
    samples = posexplode_outer("hour_samples").alias("place", "sample")
    error_code_buckets = response.filter(isnotnull("code_position")).select(
        "*", samples
    )
    return error_code_buckets.selectExpr(
        "position AS type_position",
        "code_position",
        "hour_bucket AS hour_start",
        "nvl(place + 1, 0) AS sample_no",
        "payment_type",
        "code_value AS error_code",
        "total",
        "doc_count AS type_count",
        "code_doc_count AS code_count",
        *(f"hour_{name} AS {name}" for name in ("doc_count", *LATENCY_PERCENTILES)),
        "sample.*",
    )


def discover_indices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List each cluster's 50 largest allowed indices, with fields formatted as ``path:type``."""
    indices = _create_gateway(spark, data_dir, out_dir).discover()
    field_specs = transform(
        "fields", lambda item: concat_ws(":", item.field, item.field_type)
    )
    return indices.select(
        "cluster_name",
        "index_name",
        "position",
        "health",
        "status",
        "doc_count",
        "store_size",
        size("fields").cast("bigint").alias("field_count"),
        array_join(field_specs, ",").alias("fields"),
        "total_indices",
        "discovered",
    )


def alert_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the critical error-rate rules that are firing, from the first page of each space."""
    rules = _create_gateway(spark, data_dir, out_dir).alert_status(
        "critical", "apm.error_rate", "active"
    )
    return rules.select(
        "space_id",
        "rule_id",
        "name",
        "enabled",
        "last_execution_date",
        col("last_execution_status_reason").alias("reason"),
        "total",
        "returned",
    )


def cluster_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report health status, node counts and shard counts at cluster, index and shard level."""
    report = _create_gateway(spark, data_dir, out_dir).cluster_health("shards")
    return report.drop("redaction_count", "redacted_types")


def write_audit_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append an audit entry for every captured call, and return the log."""
    log_path = out_dir or make_temp_path(spark, "audit-log")
    append_audit_log(
        mask_responses(
            repartition_if_needed(read_table(spark, data_dir, "tool_calls"))
        ),
        log_path,
    )
    entries = read_audit_log(spark, log_path)
    return entries.withColumn("redacted_types", array_join("redacted_types", ","))


def _create_gateway(
    spark: SparkSession, data_dir: str, audit_path: str | None
) -> Gateway:
    return Gateway(
        spark, data_dir, audit_path or make_temp_path(spark, "audit-log"), ALLOW_LIST
    )


def _create_indexed_logs_gateway(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Gateway:
    out_dir = out_dir or make_temp_path(spark, "log-search")
    schema = write_indices(
        read_table(spark, data_dir, "app_logs"), f"{out_dir}/indices"
    )
    layout = IndexPartitionedLayout("log_id", schema=schema)
    return Gateway(
        spark, f"{out_dir}/indices", f"{out_dir}/audit", ["logs-*"], layout=layout
    )
