"""Reports on indices, their mappings, shards and alerting rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from ledgerlight.analyses import alerts, catalog
from ledgerlight.functions.access_rules import is_allowed
from ledgerlight.functions.columns import format_map_entries
from ledgerlight.plans.defaults import ALLOW_LIST
from ledgerlight.runtime import repartition_if_needed
from ledgerlight.sources.tables import read_table


def flatten_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields and types of each mapping, in declaration order."""
    entries = repartition_if_needed(read_table(spark, data_dir, "index_catalog"))
    return catalog.flatten_mappings(entries).drop("appearance")


def merge_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve one type per field across the indices of each alias, and count type conflicts."""
    entries = repartition_if_needed(read_table(spark, data_dir, "index_catalog"))
    return catalog.merge_fields(catalog.flatten_mappings(entries))


def attach_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog entry with its field names, including entries with invalid mappings."""
    entries = repartition_if_needed(read_table(spark, data_dir, "index_catalog"))
    return catalog.attach_fields(entries).select(
        "entry_id",
        "cluster_name",
        "index_name",
        array_join("fields.field", ",").alias("fields"),
    )


def mapping_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields whose type differs between the indices of a cluster."""
    return catalog.find_type_conflicts(
        repartition_if_needed(read_table(spark, data_dir, "index_catalog"))
    )


def discover_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's ten largest indices, including hidden ones, for capacity planning."""
    entries = read_table(spark, data_dir, "index_catalog")
    return catalog.get_largest_indices(
        entries, include_hidden=True, max_indices=10
    ).select(
        "cluster_name",
        "index_name",
        "position",
        "doc_count",
        "total_indices",
        "discovered",
    )


def filter_allowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indices permitted by the allow-list."""
    entries = read_table(spark, data_dir, "index_catalog")
    allowed = entries.filter(is_allowed("index_name", ALLOW_LIST))
    return allowed.select("entry_id", "cluster_name", "index_name")


def health_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clusters and indices whose health status is not green."""
    report = catalog.health(read_table(spark, data_dir, "shard_states"), "indices")
    return report.filter(col("status") != "green")


def normalize_alert_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all alerting rules in a single flat schema, with defaults applied."""
    rules = alerts.normalize_rules(read_table(spark, data_dir, "alert_rules")).drop(
        "space_id"
    )
    return rules.withColumns(
        {
            "tags": array_join("tags", ","),
            "schedule": format_map_entries("schedule", ","),
        }
    )


def alert_false_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert count, false positive rate and time to recovery for each rule."""
    events = read_table(spark, data_dir, "alert_events")
    return alerts.false_positives(events, read_table(spark, data_dir, "alert_rules"))
