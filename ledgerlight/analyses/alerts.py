"""Current status and historical performance of alerting rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    create_map,
    isnull,
    lit,
    when,
)

from ledgerlight.functions.measures import percent
from ledgerlight.functions.periods import elapsed_time
from ledgerlight.functions.predicates import lists_any, one_of
from ledgerlight.operators.buckets import buckets
from ledgerlight.operators.ordering import top_per_group


def normalize_rules(rules: DataFrame) -> DataFrame:
    """Flatten rule records, defaulting tags and schedule to empty and status to ``unknown``."""
    last_run = col("execution_status")
    return rules.select(
        "space_id",
        "rule_id",
        "name",
        "rule_type_id",
        "enabled",
        coalesce("tags", array()).alias("tags"),
        coalesce("schedule", create_map()).alias("schedule"),
        coalesce(last_run["status"], lit("unknown")).alias("last_execution_status"),
        last_run["last_execution_date"].alias("last_execution_date"),
        last_run["error"]["reason"].alias("last_execution_status_reason"),
    )


def get_rule_status(
    rules: DataFrame,
    severity: str | None = None,
    rule_type: str | None = None,
    status: str | None = None,
    page_size: int = 20,
) -> DataFrame:
    """Return each space's first page of rules by name, filtered by severity tag and rule type.

    The ``status`` filter is applied after pagination. ``total`` counts the matching rules before
    pagination, and ``returned`` counts those remaining on the page.
    """
    matching_rules = normalize_rules(rules)
    if severity is not None:
        matching_rules = matching_rules.filter(lists_any("tags", severity))
    if rule_type is not None:
        matching_rules = matching_rules.filter(one_of("rule_type_id", rule_type))
    page = top_per_group(matching_rules, ["space_id"], ["name", "rule_id"], page_size)
    if status is not None:
        page = page.filter(one_of("last_execution_status", status))
    return page.withColumn(
        "returned", count("*").over(Window.partitionBy("space_id"))
    ).join(buckets(matching_rules, ["space_id"], total="total"), "space_id")


def false_positives(alerts: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute alert counts, false positive percentage and mean recovery time per fired rule."""
    recovery_seconds = elapsed_time("fired_at", "recovered_at")
    outcome_conditions = {
        "unrecovered": isnull("recovered_at"),
        "confirmed": one_of("verdict", "confirmed"),
        "false_positives": one_of("verdict", "false_positive"),
    }
    rule_stats = buckets(
        alerts,
        ["rule_id"],
        once="alert_id",
        total="alerts",
        counts=outcome_conditions,
        metrics={
            "avg_recovery_seconds": avg(when(recovery_seconds >= 0, recovery_seconds))
        },
    )
    reviewed_count = col("confirmed") + col("false_positives")
    return rule_stats.join(rules, "rule_id", "left").select(
        "rule_id",
        "name",
        "rule_type_id",
        "alerts",
        *outcome_conditions,
        percent("false_positives", reviewed_count).alias("false_positive_pct"),
        "avg_recovery_seconds",
    )
