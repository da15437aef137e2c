"""Schemas, keys and readers for the exported tables.

An export is a directory with one ``NAME.parquet`` file or directory per table. Event tables have
at-least-once delivery, so rows with the same key are exact duplicates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession

from ledgerlight.errors import SourceUnavailableError


@dataclass(frozen=True)
class TableSpec:
    """A table's key, time column and schema. ``redelivered`` means it may contain duplicates."""

    key: str
    time: str | None
    schema: str
    redelivered: bool = False


TABLES = {
    "payments": TableSpec(
        key="payment_id",
        time="ts",
        redelivered=True,
        schema="""
            payment_id bigint, ts timestamp, ingested_at timestamp, payment_type string,
            status string, amount decimal(18,2), currency string, user_id string,
            sender_id string, receiver_id string, sender_country string, receiver_country string,
            iban string, beneficiary_bank_bic string,
            card struct<card_type: string, merchant_category_code: string, terminal_id: string,
                        pan: string>,
            sepa struct<sepa_type: string, mandate_id: string>,
            tags array<string>, memo string, error_code string, error_message string,
            initiated_at timestamp, completed_at timestamp, settled_at timestamp,
            processing_time_ms bigint""",
    ),
    "audit_events": TableSpec(
        key="event_id",
        time="ts",
        redelivered=True,
        schema="""
            event_id bigint, ts timestamp, user_id string, user_role string, department string,
            action string, resource string, session_id string, source_ip string,
            outcome string""",
    ),
    "app_logs": TableSpec(
        key="log_id",
        time="ts",
        redelivered=True,
        schema="""
            log_id bigint, index_name string, ts timestamp, service string, log_level string,
            user_id string, action string, payment_id bigint, message string, context string""",
    ),
    "apm_spans": TableSpec(
        key="span_id",
        time="ts",
        redelivered=True,
        schema="""
            span_id bigint, trace_id bigint, parent_span_id bigint, ts timestamp, service string,
            dependency string, duration_ms bigint, is_error boolean, user_id string,
            payment_id bigint""",
    ),
    "customer_profiles": TableSpec(
        key="profile_id",
        time="updated_at",
        schema="""
            profile_id bigint, user_id string, updated_at timestamp, full_name string,
            segment string, ssn string, marketing_consent boolean,
            kyc struct<status: string, started_at: timestamp, documents_at: timestamp,
                       verified_at: timestamp>,
            contact struct<emails: array<string>, phone: string,
                           address: struct<street: string, country: string>>,
            accounts array<struct<account_id: string, iban: string, card_number: string>>,
            attributes map<string, string>""",
    ),
    "privacy_requests": TableSpec(
        key="request_id",
        time="requested_at",
        schema="""
            request_id bigint, user_id string, kind string, requested_at timestamp,
            closed_at timestamp""",
    ),
    "case_notes": TableSpec(
        key="note_id",
        time="ts",
        schema="""
            note_id bigint, user_id string, ts timestamp, body string,
            entities array<struct<entity_type: string, begin_offset: int, end_offset: int>>""",
    ),
    "index_catalog": TableSpec(
        key="entry_id",
        time=None,
        schema="""
            entry_id bigint, cluster_name string, index_name string, health string,
            status string, docs_count string, store_size string, mapping string""",
    ),
    "shard_states": TableSpec(
        key="copy_id",
        time=None,
        schema="""
            copy_id bigint, cluster_name string, index_name string, shard int,
            is_primary boolean, state string, node string""",
    ),
    "alert_rules": TableSpec(
        key="rule_id",
        time=None,
        schema="""
            rule_id string, space_id string, name string, rule_type_id string, enabled boolean,
            tags array<string>, schedule map<string, string>,
            execution_status struct<status: string, last_execution_date: string,
                                    error: struct<reason: string>>""",
    ),
    "alert_events": TableSpec(
        key="alert_id",
        time="fired_at",
        redelivered=True,
        schema="""
            alert_id bigint, rule_id string, fired_at timestamp, recovered_at timestamp,
            verdict string""",
    ),
    "tool_calls": TableSpec(
        key="call_id",
        time="ts",
        schema="""
            call_id bigint, ts timestamp, cluster_name string, tool string, arguments string,
            response string, error_message string, execution_time_ms bigint""",
    ),
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table within an export."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, as_stored: bool = False
) -> DataFrame:
    """Read an exported table with its declared schema, avoiding schema inference.

    A declared field that is missing from the files reads as null. Jobs that need to detect
    missing fields can set ``as_stored`` to infer the schema instead.
    """
    path = get_table_path(data_dir, name)
    reader = spark.read if as_stored else spark.read.schema(TABLES[name].schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        raise SourceUnavailableError(
            f"The table {name} cannot be read from {path}."
        ) from error


@contextmanager
def unreadable_files_reported() -> Iterator[None]:
    """Re-raise failures on corrupt or inaccessible files as a one-line error naming the file."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        match = re.search(r"\[FAILED_READ_FILE[.\w]*\] (.*)", str(error))
        if match is None:
            raise
        raise SourceUnavailableError(match[1]) from error
