"""Streaming monitors that each maintain a table of findings.

By default there is no watermark: a row updates its time window however late it arrives, so a
monitor retains one small state row per window and key indefinitely. ``lateness`` sets a watermark
to bound that state; rows that lag the latest event time by more than this may be dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when, window

from ledgerlight.analyses.aml import is_just_below_threshold
from ledgerlight.analyses.failures import is_failure
from ledgerlight.analyses.telemetry import is_slow
from ledgerlight.analyses.terms import (
    HIGH_VALUE_THRESHOLD,
    REPORTING_THRESHOLD,
    SLOW_MS,
)
from ledgerlight.functions.measures import money_sum, percent
from ledgerlight.functions.periods import DAY, HOUR, MICROSECOND, MINUTE, utc_date
from ledgerlight.operators.buckets import filter_not_null
from ledgerlight.streaming.keyed_table import KeyedTable


def error_monitor(
    payments: DataFrame,
    job_dir: str,
    interval: timedelta = HOUR,
    threshold: float = 0.2,
    lateness: timedelta | None = None,
) -> KeyedTable:
    """Track the error rate per interval and payment type, without deduplicating rows.

    ``alert_state`` is ``active`` when the error rate exceeds ``threshold``, otherwise ``ok``.
    """
    max_rate = Fraction(str(threshold))
    is_alerting = (
        col("errors") * max_rate.denominator > col("total") * max_rate.numerator
    )
    error_rates_df = (
        _apply_watermark(filter_not_null(payments, "payment_type"), lateness)
        .groupBy(window("ts", _format_interval(interval)), "payment_type")
        .agg(count("*").alias("total"), count_if(is_failure()).alias("errors"))
        .select(
            _window_start(),
            "payment_type",
            "total",
            "errors",
            percent("errors", "total").alias("error_rate_pct"),
            when(is_alerting, "active").otherwise("ok").alias("alert_state"),
        )
    )
    return KeyedTable(error_rates_df, job_dir, key=["window_start", "payment_type"])


def recovery_monitor(
    spans: DataFrame,
    job_dir: str,
    length: timedelta = 15 * MINUTE,
    slide: timedelta = 5 * MINUTE,
    slow_ms: int = SLOW_MS,
    lateness: timedelta | None = None,
) -> KeyedTable:
    """Track call latency per dependency over sliding windows, without deduplicating rows."""
    latencies_df = (
        _apply_watermark(filter_not_null(spans, "dependency", "duration_ms"), lateness)
        .groupBy(
            window("ts", _format_interval(length), _format_interval(slide)),
            "dependency",
        )
        .agg(
            count("*").alias("calls"),
            count_if(is_slow(slow_ms)).alias("slow_calls"),
            avg("duration_ms").alias("avg_ms"),
            F.max("duration_ms").alias("max_ms"),
        )
        .select(
            _window_start(), "dependency", "calls", "slow_calls", "avg_ms", "max_ms"
        )
    )
    return KeyedTable(latencies_df, job_dir, key=["window_start", "dependency"])


def aml_monitor(
    payments: DataFrame,
    job_dir: str,
    high_value: int = HIGH_VALUE_THRESHOLD,
    threshold: int = REPORTING_THRESHOLD,
    min_near_threshold: int = 2,
    lateness: timedelta | None = None,
) -> KeyedTable:
    """Flag days on which an account sent a high-value payment or several just below ``threshold``.

    Redelivered payments are deduplicated. Only high-value and near-threshold payments enter the
    deduplication state, which is stored on disk rather than on the heap.
    """
    is_high_value = col("amount") >= high_value
    is_near_threshold = is_just_below_threshold(threshold)
    account_cols = ["sender_id", "currency"]
    flagged_df = filter_not_null(
        payments.filter(is_high_value | is_near_threshold), *account_cols
    )
    findings_df = (
        _apply_watermark(
            _deduplicate_within_batches(
                flagged_df.select("payment_id", "ts", *account_cols, "amount")
            ),
            lateness,
        )
        .dropDuplicates(["payment_id", "ts"])
        .groupBy(*account_cols, window("ts", _format_interval(DAY)))
        .agg(
            count_if(is_high_value).alias("high_value"),
            count_if(is_near_threshold).alias("near_threshold"),
            money_sum("amount").alias("flagged_amount"),
        )
        .filter((col("high_value") > 0) | (col("near_threshold") >= min_near_threshold))
        .withColumn("day", utc_date("window.start"))
        .select(*account_cols, "day", "high_value", "near_threshold", "flagged_amount")
    )
    return KeyedTable(
        findings_df, job_dir, key=[*account_cols, "day"], large_state=True
    )


def _deduplicate_within_batches(stream_df: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch, since streaming dropDuplicates would shuffle every row."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate, stream_df.schema)


def _apply_watermark(stream_df: DataFrame, lateness: timedelta | None) -> DataFrame:
    valid_df = filter_not_null(stream_df, "ts")
    return (
        valid_df
        if lateness is None
        else valid_df.withWatermark("ts", _format_interval(lateness))
    )


def _format_interval(duration: timedelta) -> str:
    return f"{duration // MICROSECOND} microseconds"


def _window_start() -> Column:
    return col("window.start").alias("window_start")
