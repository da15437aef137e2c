"""Test index mappings, index discovery, shard health and alerting rules."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from ledgerlight.analyses import alerts, catalog
from ledgerlight.errors import RequestRejectedError
from ledgerlight.plans import catalog as reports
from ledgerlight.plans.gateway import discover_indices
from tests.brute_force import extract_typed_fields
from tests.support import assert_rows, collect_rows, read_stored_records, table


def mapping(**members):
    return json.dumps(
        {name: {"mappings": {"properties": body}} for name, body in members.items()}
    )


def entries(spark, *mappings):
    records = [{"entry_id": i, "mapping": text} for i, text in enumerate(mappings)]
    return table(spark, "index_catalog", records)


def reference_merged_fields(text):
    """Map each field path to its (member index, type) pairs, in order of first appearance."""
    occurrences = defaultdict(list)
    for member, path, field_type in extract_typed_fields(text):
        occurrences[path].append((member, field_type))
    return occurrences


def test_flatten_orders_parent_then_properties_then_multi_fields(spark):
    properties = {
        "payer": {
            "fields": {"raw": {"type": "keyword"}},
            "properties": {
                "type": {"type": "text"},
                "fields": {"properties": {"é": {"type": "ip"}}},
            },
            "type": "nested",
        },
        "untyped": {"type": ""},
        "numeric": {"type": 5},
        "scalar": 7,
    }
    flattened_df = catalog.flatten_mappings(
        entries(spark, mapping(a=properties)), prefix="doc"
    )
    assert collect_rows(flattened_df.select("ordinal", "field", "field_type")) == [
        (1, "doc.payer", "nested"),
        (2, "doc.payer.type", "text"),
        (3, "doc.payer.fields.é", "ip"),
        (4, "doc.payer.raw", "keyword"),
    ]


def test_entries_with_invalid_mappings_are_kept_with_no_fields(spark):
    invalid_df = entries(
        spark, None, "", "{", "[]", "{}", '{"a": null}', '{"a": {"mappings": []}}'
    )
    assert catalog.flatten_mappings(invalid_df).isEmpty()
    assert (
        collect_rows(catalog.attach_fields(invalid_df).select("fields")) == [([],)] * 7
    )


def test_merge_uses_field_type_from_first_declared_member(spark):
    alias_mapping = mapping(
        z={"n": {"type": "long"}}, a={"m": {"type": "ip"}, "n": {"type": "text"}}
    )
    assert_rows(
        catalog.merge_fields(catalog.flatten_mappings(entries(spark, alias_mapping))),
        [(0, "n", 1, "long", "z", 2, 2), (0, "m", 2, "ip", "a", 1, 1)],
    )


def test_flatten_merge_and_attach_match_reference(spark, export):
    expected_flattened = []
    expected_merged = []
    expected_attached = []
    for entry in read_stored_records(export, "index_catalog"):
        entry_id, paths = entry["entry_id"], reference_merged_fields(entry["mapping"])
        for member, fields in groupby(
            extract_typed_fields(entry["mapping"]), lambda field: field[0]
        ):
            expected_flattened += [
                (entry_id, member, i, *field[1:]) for i, field in enumerate(fields, 1)
            ]
        for i, (path, occurrences) in enumerate(paths.items(), 1):
            members, types = zip(*occurrences)
            expected_merged.append(
                (
                    entry_id,
                    path,
                    i,
                    types[0],
                    members[0],
                    len({*members}),
                    len({*types}),
                )
            )
        expected_attached.append(
            (entry_id, entry["cluster_name"], entry["index_name"], ",".join(paths))
        )
    assert_rows(reports.flatten_mappings(spark, export), expected_flattened)
    assert_rows(reports.merge_fields(spark, export), expected_merged)
    assert_rows(reports.attach_fields(spark, export), expected_attached)


def test_type_conflicts_within_each_cluster(spark, export):
    type_counts = defaultdict(Counter)
    for entry in read_stored_records(export, "index_catalog"):
        for path, occurrences in reference_merged_fields(entry["mapping"]).items():
            type_counts[entry["cluster_name"], path][occurrences[0][1]] += 1
    conflicts = {
        field: counts for field, counts in type_counts.items() if len(counts) > 1
    }
    assert_rows(
        reports.mapping_conflicts(spark, export),
        [
            (*field, *item, len(counts))
            for field, counts in conflicts.items()
            for item in counts.items()
        ],
    )


def test_discovers_indices_across_all_clusters(spark, export):
    def parse_doc_count(entry):
        match = re.match(r"\s*[+-]?[0-9]+", entry["docs_count"] or "")
        return int(match[0]) if match else 0

    entries_by_cluster = defaultdict(list)
    expected = []
    for entry in sorted(
        read_stored_records(export, "index_catalog"),
        key=lambda e: (-parse_doc_count(e), e["entry_id"]),
    ):
        if entry["index_name"].startswith(("logs-", "transactions-")):
            entries_by_cluster[entry["cluster_name"]].append(entry)
    for cluster, allowed_entries in entries_by_cluster.items():
        for position, entry in enumerate(allowed_entries[:50], 1):
            fields = [
                f"{path}:{occurrences[0][1]}"
                for path, occurrences in reference_merged_fields(
                    entry["mapping"]
                ).items()
            ]
            index_stats = (
                entry["health"],
                entry["status"],
                parse_doc_count(entry),
                entry["store_size"],
            )
            counts = (
                len(fields),
                ",".join(fields),
                len(allowed_entries),
                len(allowed_entries[:50]),
            )
            expected.append(
                (cluster, entry["index_name"], position, *index_stats, *counts)
            )
    assert_rows(discover_indices(spark, export), expected)


def test_parses_malformed_doc_counts_and_excludes_hidden_indices_by_default(spark):
    counts = {".sys": "99", "a": " +12x", "b": "1,200", "c": "n/a", "d": None}
    counts |= {"e": "9" * 20, "f": "-3"}
    catalog_df = table(
        spark,
        "index_catalog",
        [
            {
                "entry_id": i,
                "cluster_name": "c",
                "index_name": name,
                "docs_count": count,
            }
            for i, (name, count) in enumerate(counts.items())
        ],
    )

    def collect_indices(**options):
        largest_df = catalog.get_largest_indices(catalog_df, **options).orderBy(
            "position"
        )
        return collect_rows(
            largest_df.select("index_name", "doc_count", "total_indices", "discovered")
        )

    expected_counts = [("a", 12), ("b", 1), ("c", 0), ("d", 0), ("e", 0), ("f", -3)]
    assert collect_indices() == [(*row, 6, 6) for row in expected_counts]
    assert collect_indices(include_hidden=True, max_indices=1) == [(".sys", 99, 7, 1)]
    assert collect_indices(pattern="a,b,c", allow=["b", "f"]) == [("b", 1, 1, 1)]
    with pytest.raises(RequestRejectedError):
        collect_indices(pattern="../a")


def test_health_reports_worst_status_down_to_requested_level(spark):
    shard_copies = [
        ("a", True, "STARTED", "n1"),
        ("a", False, "INITIALIZING", "n2"),
        ("b", True, "RELOCATING", "n1"),
        ("c", True, "UNASSIGNED", None),
    ]
    columns = ("index_name", "is_primary", "state", "node")
    records = [
        {"cluster_name": "x", "shard": 0, **dict(zip(columns, row))}
        for row in shard_copies
    ]
    shards_df = table(spark, "shard_states", records)
    assert collect_rows(catalog.health(shards_df)) == [
        ("cluster", "x", "red", 2, 2, 2, 1)
    ]
    assert_rows(
        catalog.health(shards_df, "indices").select("index_name", "status"),
        [(None, "red"), ("a", "yellow"), ("b", "green"), ("c", "red")],
    )
    with pytest.raises(RequestRejectedError):
        catalog.health(shards_df, "nodes")


def test_rule_status_filter_is_applied_after_pagination(spark):
    statuses = {"B": "ok", "a": "active", "b": "active", " z": None}
    rules_df = table(
        spark,
        "alert_rules",
        [
            {
                "rule_id": name,
                "space_id": "s",
                "name": name,
                "execution_status": {"status": status},
            }
            for name, status in statuses.items()
        ],
    )

    def collect_page(**options):
        return collect_rows(
            alerts.get_rule_status(rules_df, **options).select(
                "name", "total", "returned"
            )
        )

    assert collect_page(status="active", page_size=3) == [("a", 4, 1)]
    assert collect_page(status="unknown") == [(" z", 4, 1)]
    assert collect_page(severity="critical") == []
