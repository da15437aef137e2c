"""Cluster catalog analyses: indices, field mappings and shard health."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    grouping_id,
    inline_outer,
    least,
    lit,
    posexplode,
    regexp_extract,
    row_number,
    size,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from ledgerlight.errors import RequestRejectedError
from ledgerlight.functions.access_rules import (
    check_pattern,
    matches_globs,
    is_allowed,
    is_hidden,
)
from ledgerlight.functions.masks import SPACES
from ledgerlight.functions.predicates import one_of
from ledgerlight.operators.buckets import buckets
from ledgerlight.operators.ordering import top_per_group
from ledgerlight.strict_json import replace_lone_surrogates, members, parse_each

# Key columns for each level of a health report.
HEALTH_LEVELS = {
    "cluster": ["cluster_name"],
    "indices": ["cluster_name", "index_name"],
    "shards": ["cluster_name", "index_name", "shard"],
}

# The states in which a shard copy serves requests.
ACTIVE_STATES = ("STARTED", "RELOCATING")

_TYPED_PATH = [("field", pa.string()), ("field_type", pa.string())]
_POSITION_FIELDS = [("member", pa.string()), ("ordinal", pa.int64())]


def flatten_mappings(catalog: DataFrame, prefix: str = "") -> DataFrame:
    """Flatten mappings to one row per catalog entry, member and typed field.

    ``appearance`` orders the fields across members: each node comes first, then its ``properties``,
    then its sub-``fields``. A missing or malformed mapping produces no rows.
    """
    return_type = pa.list_(pa.struct(_POSITION_FIELDS + _TYPED_PATH))

    def extract_fields(mappings: pa.Array) -> pa.Array:
        field_lists = [
            [
                (replace_lone_surrogates(member), ordinal, *field)
                for member, body in members(document).items()
                for ordinal, field in enumerate(_iter_field_types(body, prefix), 1)
            ]
            for _, document in parse_each(mappings)
        ]
        return pa.array(field_lists, return_type)

    fields = arrow_udf(extract_fields, from_arrow_type(return_type))("mapping")
    exploded = catalog.select(
        "entry_id", posexplode(fields).alias("appearance", "found")
    )
    return exploded.select("entry_id", "found.*", "appearance")


def merge_fields(fields: DataFrame) -> DataFrame:
    """Keep the first type seen per entry and field path. ``n_types`` > 1 indicates a conflict."""
    # An entry's fields come from one document, so one shuffle by entry is enough for all steps.
    merged = (
        fields.repartition("entry_id")
        .groupBy("entry_id", "field")
        .agg(
            F.min(struct("appearance", "field_type", "member")).alias("first"),
            size(collect_set("member")).cast("bigint").alias("n_members"),
            size(collect_set("field_type")).cast("bigint").alias("n_types"),
        )
    )
    position = row_number().over(
        Window.partitionBy("entry_id").orderBy("first.appearance")
    )
    return merged.select(
        "entry_id",
        "field",
        position.cast("bigint").alias("position"),
        "first.field_type",
        col("first.member").alias("first_member"),
        "n_members",
        "n_types",
    )


def get_largest_indices(
    catalog: DataFrame,
    pattern: str = "*",
    include_hidden: bool = False,
    allow: Sequence[str] = (),
    max_indices: int = 50,
) -> DataFrame:
    """Return each cluster's largest allowed indices, by the leading integer in ``docs_count``.

    ``total_indices`` counts the cluster's allowed indices; ``discovered`` counts those returned.
    """
    index_filter = matches_globs("index_name", check_pattern(pattern)) & is_allowed(
        "index_name", allow
    )
    if not include_hidden:
        index_filter &= ~is_hidden("index_name")
    leading_number = regexp_extract("docs_count", rf"\A[{SPACES}]*([+-]?\d+)", 1)
    allowed_indices = catalog.filter(index_filter).withColumn(
        "doc_count", coalesce(leading_number.try_cast("bigint"), lit(0))
    )
    totals = buckets(allowed_indices, ["cluster_name"], total="total_indices")
    return (
        top_per_group(
            allowed_indices,
            ["cluster_name"],
            [desc("doc_count"), "entry_id"],
            max_indices,
        )
        .join(totals, "cluster_name")
        .withColumn("discovered", least("total_indices", lit(max_indices)))
        .drop("docs_count")
    )


def attach_fields(entries: DataFrame) -> DataFrame:
    """Replace each entry's ``mapping`` with a ``fields`` array, ordered as in :func:`merge_fields`.

    A malformed mapping yields an empty array. Fields are merged within each row, without a shuffle.
    """
    return_type = pa.list_(pa.struct(_TYPED_PATH))

    def extract_unique_fields(mappings: pa.Array) -> pa.Array:
        field_lists = []
        for _, document in parse_each(mappings):
            type_by_path: dict[str, str] = {}
            for path, field_type in chain.from_iterable(
                map(_iter_field_types, members(document).values())
            ):
                type_by_path.setdefault(path, field_type)
            field_lists.append(list(type_by_path.items()))
        return pa.array(field_lists, return_type)

    fields = arrow_udf(extract_unique_fields, from_arrow_type(return_type))("mapping")
    return entries.withColumn("fields", fields).drop("mapping")


def find_type_conflicts(entries: DataFrame) -> DataFrame:
    """Find fields with conflicting types across a cluster's indices, counting indices per type.

    A search across those indices cannot sort or aggregate on such a field.
    """
    # With a plain inline, Spark would parse every mapping a second time just to check array size.
    typed_fields = attach_fields(entries).select("cluster_name", inline_outer("fields"))
    field_keys = ["cluster_name", "field"]
    type_counts = buckets(typed_fields, [*field_keys, "field_type"], total="indices")
    return type_counts.withColumn(
        "n_types", count("*").over(Window.partitionBy(field_keys))
    ).filter(col("n_types") > 1)


def get_level_key_columns(level: str) -> list[str]:
    """Return the key columns for a health report level, or raise if the level is unknown."""
    if level not in HEALTH_LEVELS:
        raise RequestRejectedError(
            f"Unknown level {level!r}; use one of {', '.join(HEALTH_LEVELS)}."
        )
    return HEALTH_LEVELS[level]


def health(shards: DataFrame, level: str = "cluster") -> DataFrame:
    """Compute health status, node count and shard counts from cluster level down to ``level``.

    The status is red if any primary shard is inactive, and yellow if only replicas are inactive.
    """
    keys = get_level_key_columns(level)
    levels = list(HEALTH_LEVELS)[: len(keys)]
    is_active = one_of("state", *ACTIVE_STATES)
    is_primary = col("is_primary")
    status = when(bool_or(is_primary & ~is_active), "red").when(
        bool_or(~is_active), "yellow"
    )
    agg_exprs = {
        "status": status.otherwise("green"),
        "number_of_nodes": count_distinct("node"),
        "active_primary_shards": count_if(is_active & is_primary),
        "active_shards": count_if(is_active),
        "unassigned_shards": count_if(one_of("state", "UNASSIGNED")),
    }
    return (
        shards.groupingSets([HEALTH_LEVELS[name] for name in levels], *keys)
        .agg(
            get(lit(levels[::-1]), bit_count(grouping_id())).alias("level"),
            *(expr.alias(name) for name, expr in agg_exprs.items()),
        )
        .select("level", *keys, *agg_exprs)
    )


def _iter_field_types(member: Any, prefix: str = "") -> Iterator[tuple[str, str]]:
    """Yield a member's paths and types depth-first, using a stack to avoid the recursion limit."""
    path_prefix = f"{prefix}." if prefix else ""
    root_properties = members(member, "mappings", "properties")
    stack = [
        (path_prefix + name, node) for name, node in reversed(root_properties.items())
    ]
    while stack:
        path, node = stack.pop()
        if not isinstance(node, dict):
            continue
        if (field_type := node.get("type")) and isinstance(field_type, str):
            yield replace_lone_surrogates(path), replace_lone_surrogates(field_type)
        for section in ("fields", "properties"):
            if section in node:
                children = reversed(members(node, section).items())
                stack += [(f"{path}.{name}", child) for name, child in children]
