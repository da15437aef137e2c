"""Streaming jobs that process all available input, then return their output table.

Rerunning a job with the same ``out_dir`` processes only the files added since the last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from ledgerlight.analyses.telemetry import is_degraded
from ledgerlight.functions.periods import MINUTE
from ledgerlight.operators.skew import is_small_input
from ledgerlight.runtime import make_temp_path
from ledgerlight.sources.tables import read_table
from ledgerlight.streaming import monitors
from ledgerlight.streaming.alerts import alert_monitor
from ledgerlight.streaming.files import read_table_stream
from ledgerlight.streaming.incidents import IncidentRule, incident_monitor
from ledgerlight.streaming.ingest import MaskedTable, customer_lookup
from ledgerlight.streaming.keyed_table import KeyedTable


def stream_redact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Mask PII in payments on ingestion and return the stored records."""
    payments = _read_repartitioned_stream(spark, data_dir, "payments")
    masked_df = _await_and_read(
        MaskedTable(payments, out_dir or make_temp_path(spark, "masked-payments"))
    )
    return masked_df.select(
        "payment_id",
        "ts",
        "iban",
        col("card.pan").alias("card_pan"),
        "memo",
        "error_message",
        "redaction_count",
        array_join("redacted_types", ",").alias("redacted_types"),
    )


def stream_profile_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each customer's latest profile into a masked lookup table."""
    profiles = _read_repartitioned_stream(spark, data_dir, "customer_profiles")
    lookup_df = _await_and_read(
        customer_lookup(profiles, out_dir or make_temp_path(spark, "customers"))
    )
    return lookup_df.select(
        "user_id",
        "profile_id",
        "updated_at",
        "marketing_consent",
        "segment",
        col("kyc.status").alias("kyc_status"),
        "ssn",
        "contact.phone",
    )


def stream_error_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    minutes: int = 60,
    threshold: float = 0.2,
) -> DataFrame:
    """Compute the error rate per payment type and window (hourly by default), with alert flags."""
    payments = read_table_stream(spark, data_dir, "payments")
    job_dir = out_dir or make_temp_path(spark, "errors")
    return _await_and_read(
        monitors.error_monitor(payments, job_dir, minutes * MINUTE, threshold)
    )


def stream_alert_transitions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    minutes: int = 60,
    threshold: float = 0.2,
) -> DataFrame:
    """Track when each payment type's error alert opens or recovers, and when its data stops."""
    payments = read_table_stream(spark, data_dir, "payments")
    job_dir = out_dir or make_temp_path(spark, "alerts")
    return _await_and_read(
        alert_monitor(payments, job_dir, minutes * MINUTE, threshold)
    )


def stream_recovery_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each dependency's latency over 15-minute sliding windows."""
    spans = read_table_stream(spark, data_dir, "apm_spans")
    return _await_and_read(
        monitors.recovery_monitor(spans, out_dir or make_temp_path(spark, "recovery"))
    )


def stream_slowdown_incidents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    minutes: int = 5,
    normal_share: float = 0.05,
    raised_share: float = 0.5,
) -> DataFrame:
    """Detect incidents of slow or failed calls per dependency, with their recovery times."""
    spans = read_table_stream(spark, data_dir, "apm_spans")
    job_dir = out_dir or make_temp_path(spark, "incidents")
    rule = IncidentRule(normal_share, raised_share)
    table = incident_monitor(
        spans, job_dir, "dependency", is_degraded(), rule, minutes * MINUTE
    )
    return _await_and_read(table).withColumnsRenamed(
        {"total": "calls", "errors": "degraded_calls"}
    )


def stream_aml_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag high-value activity and possible structuring per account and day."""
    payments = read_table_stream(spark, data_dir, "payments")
    return _await_and_read(
        monitors.aml_monitor(payments, out_dir or make_temp_path(spark, "aml"))
    )


def _read_repartitioned_stream(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table as a stream, repartitioning small inputs so that masking uses all cores."""
    stream = read_table_stream(spark, data_dir, table_name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        stream.repartition(parallelism)
        if is_small_input(read_table(spark, data_dir, table_name))
        else stream
    )


def _await_and_read(table: MaskedTable | KeyedTable) -> DataFrame:
    table.start().awaitTermination()
    return table.read()
