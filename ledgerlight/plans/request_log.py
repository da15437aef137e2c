"""Reports on captured search requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.analyses import request_log
from ledgerlight.plans.defaults import ALLOW_LIST
from ledgerlight.sources.tables import read_table


def screen_query_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search with the first write or scripting keyword it contains, if any."""
    return request_log.screen_queries(read_table(spark, data_dir, "tool_calls"))


def check_index_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each search's target index pattern as invalid, denied or allowed."""
    return request_log.screen_targets(
        read_table(spark, data_dir, "tool_calls"), ALLOW_LIST
    )


def validate_query_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the fields referenced by each search against its target index mappings."""
    calls = read_table(spark, data_dir, "tool_calls")
    return request_log.validate_fields(
        calls, read_table(spark, data_dir, "index_catalog")
    )


def replay_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each search for an account's payments to get its exact hit count at request time."""
    calls = read_table(spark, data_dir, "tool_calls")
    return request_log.replay_account_searches(
        calls, read_table(spark, data_dir, "payments")
    )
