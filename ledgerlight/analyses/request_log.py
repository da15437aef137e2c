"""Offline auditing of requests captured by the access layer."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    inline_outer,
    isnotnull,
    isnull,
    octet_length,
    regexp_extract,
    split,
    timestamp_add,
    when,
)

from ledgerlight.analyses.catalog import attach_fields
from ledgerlight.functions.access_rules import classify_index_access, first_blocked_word
from ledgerlight.functions.json_values import parse_string, with_json_object
from ledgerlight.functions.predicates import one_of
from ledgerlight.operators.buckets import filter_not_null
from ledgerlight.operators.glob_join import glob_join
from ledgerlight.operators.intervals import count_in_ranges
from ledgerlight.operators.skew import is_broadcastable, lookup_join, disable_broadcast
from ledgerlight.redaction.documents import redact_json
from ledgerlight.runtime import repartition_if_needed, written
from ledgerlight.strict_json import replace_lone_surrogates, members, parse_each

# Query clauses whose keys are field names.
FIELD_CLAUSES = ("term", "range", "match", "match_phrase")

_RELATIVE_RANGE = r"\Anow-([0-9]{1,3})([hd])\z"


def mask_responses(calls: DataFrame) -> DataFrame:
    """Redact each captured ``response`` and add a success flag and size for the audit log."""
    return redact_json(calls, "response").withColumns(
        {"succeeded": isnotnull("response"), "reply_bytes": octet_length("response")}
    )


def screen_queries(calls: DataFrame) -> DataFrame:
    """Label each search with the blocked word that violates the read-only rule, if any.

    The query is unescaped first. Arguments that cannot be parsed are screened as raw text.
    """
    query_text = when(isnull("request"), col("arguments")).otherwise(
        col("request.query")
    )
    return (
        _parse_search_calls(calls, "query: string")
        .select("call_id", first_blocked_word(query_text).alias("blocked_word"))
        .withColumn("allowed", isnull("blocked_word"))
    )


def screen_targets(calls: DataFrame, allowlist: Sequence[str]) -> DataFrame:
    """Label the index pattern of each search as invalid, denied or allowed."""
    return (
        _parse_search_calls(calls, "index: variant")
        .select("call_id", parse_string("request.index").alias("target"))
        .withColumn("verdict", classify_index_access("target", allowlist))
    )


def replay_account_searches(
    calls: DataFrame, payments: DataFrame, index: str = "transactions-*"
) -> DataFrame:
    """Recount the payments matched by each sender search, with time ranges relative to the call."""
    request_schema = """index: variant, time_range: variant,
        query: struct<query: struct<term: struct<`sender_id.keyword`: variant>>>"""
    time_range = parse_string("request.time_range")
    lookback = regexp_extract(time_range, _RELATIVE_RANGE, 1).try_cast("int")
    lookback_hours = lookback * when(time_range.endswith("d"), 24).otherwise(1)
    is_replayable = (parse_string("request.index") == index) & (
        isnull("request.time_range") | lookback.isNotNull()
    )
    sender_id = parse_string("request.query.query.term.`sender_id.keyword`")
    searches = _parse_search_calls(calls, request_schema).select(
        "call_id",
        when(is_replayable, sender_id).alias("sender_id"),
        timestamp_add("HOUR", -lookback_hours, "ts").alias("range_start"),
        when(lookback.isNotNull(), col("ts")).alias("range_end"),
    )
    ranges = written(filter_not_null(searches, "sender_id"))
    sender_payments = lookup_join(
        payments,
        ranges.select("sender_id").distinct(),
        ["sender_id"],
        salt_by=["payment_id"],
        broadcast=is_broadcastable(ranges),
    )
    return count_in_ranges(
        ranges, sender_payments, "sender_id", "call_id", "payment_id"
    ).drop("range_end")


def validate_fields(calls: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each field a search references, count the target indices and those containing the field.

    Each distinct pattern is resolved once per cluster, regardless of how many calls use it. Its
    indices are checked only for the fields that those calls reference.
    """
    field_names = explode(
        arrow_udf(_extract_field_names_batch, "array<string>")("arguments")
    )
    call_fields = written(
        _parse_search_calls(calls, "index: variant")
        .withColumn("target", parse_string("request.index"))
        .filter(isnotnull("target"))
        .select("call_id", "cluster_name", "target", field_names.alias("field"))
    )
    pattern_keys = ["cluster_name", "target"]
    pattern_fields = written(call_fields.select(*pattern_keys, "field").distinct())
    patterns = pattern_fields.select(pattern_keys).distinct()
    globs = patterns.withColumn("glob", explode(split("target", ",")))
    entries = catalog.select("entry_id", "cluster_name", "index_name")
    matched = glob_join(entries, globs, "index_name", "glob", within="cluster_name")
    targets = written(matched.select("entry_id", *pattern_keys).distinct())

    index_fields = attach_fields(repartition_if_needed(catalog)).select(
        "entry_id", inline_outer("fields")
    )
    coverage = (
        targets.join(pattern_fields, pattern_keys)
        .join(disable_broadcast(index_fields), ["entry_id", "field"])
        .groupBy(*pattern_keys, "field")
        .agg(count("*").alias("indices_with_field"))
    )
    index_counts = targets.groupBy(pattern_keys).agg(count("*").alias("target_indices"))
    field_stats = pattern_fields.join(coverage, [*pattern_keys, "field"], "left").join(
        index_counts, pattern_keys, "left"
    )
    return (
        call_fields.join(written(field_stats), [*pattern_keys, "field"], "left")
        .select("call_id", "field", "target_indices", "indices_with_field")
        .fillna(0, ["target_indices", "indices_with_field"])
        .withColumn("known", col("indices_with_field") > 0)
    )


def _parse_search_calls(calls: DataFrame, request_schema: str) -> DataFrame:
    """Filter to search calls and parse their arguments into ``request`` using the given schema."""
    searches = repartition_if_needed(calls.filter(one_of("tool", "search")))
    return with_json_object(searches, "arguments", request_schema).withColumnRenamed(
        "parsed", "request"
    )


def _extract_field_names_batch(arguments: pa.Array) -> pa.Array:
    field_names = [
        _extract_query_fields(members(request).get("query"))
        for _, request in parse_each(arguments)
    ]
    return pa.array(field_names, pa.list_(pa.string()))


def _extract_query_fields(query: Any) -> list[str]:
    names, nodes = set(), [query]
    for node in nodes:
        if isinstance(node, list):
            nodes.extend(node)
        elif isinstance(node, dict):
            nodes.extend(node.values())
            names.update(
                *(members(node, clause) for clause in FIELD_CLAUSES if clause in node)
            )
            if isinstance(node.get("field"), str):
                names.add(node["field"])
    return sorted({replace_lone_surrogates(name) for name in names})
