"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from ledgerlight.llm.components import connected_components, min_value_per_key
from ledgerlight.llm.reports import simhash_groups
from ledgerlight.llm.simhash import (
    drop_near_duplicates,
    near_duplicates,
    find_spanning_edges,
)
from ledgerlight.runtime import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import assert_rows, collect_rows, setting, read_stored_records


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return components


def pairs_within_hamming_distance(values, distance):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def expected_groups(texts):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in texts]
    distinct = {value for _, value in fingerprints}
    components = reference_components(
        distinct, pairs_within_hamming_distance(distinct, 3)
    )
    rows_with_id = [
        (doc_id, value) for doc_id, value in fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            value,
            min(
                (i for i, other in rows_with_id if other in components[value]),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]


def test_report_matches_brute_force(spark, tiny_export):
    texts = [
        (doc["doc_id"], doc["text"])
        for doc in read_stored_records(tiny_export, "documents")
    ]
    expected = [(i, f"{value:016x}", root) for i, value, root in expected_groups(texts)]
    assert_rows(simhash_groups(spark, tiny_export), expected)


def test_groups_edge_case_rows_and_near_duplicates(spark):
    texts = EDGE_CASE_ROWS + [
        (i, f"{prose(0, 600)} {prose(i, i % 9)}") for i in range(40)
    ]
    groups_df = near_duplicates(documents(spark, texts)).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert_rows(
        groups_df,
        [
            (i, to_signed_int64(value), root)
            for i, value, root in expected_groups(texts)
        ],
    )


@pytest.mark.parametrize(
    ("distance", "crowd"), [(0, 1024), (3, 1024), (3, 40), (4, 1024)]
)
def test_spanning_edges_yield_same_components_as_brute_force(spark, distance, crowd):
    rng = random.Random(distance)
    values = {0, 2**64 - 1}
    for centre in [*values, *(rng.getrandbits(64) for _ in range(30))]:
        bit_flips = (rng.sample(range(64), rng.randint(1, 5)) for _ in range(12))
        values |= {centre ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    # Add skew: about a third of the fingerprints share the same upper 32 bits.
    values |= {
        0xABCD << 32 | sum(1 << b for b in rng.sample(range(32), 3)) for _ in range(200)
    }
    values = [to_signed_int64(value) for value in values]
    df = create_local_df(spark, [(value,) for value in values], "fingerprint bigint")
    edges = collect_rows(find_spanning_edges(df, distance, crowd))
    pairs = pairs_within_hamming_distance(values, distance)
    assert reference_components(values, edges) == reference_components(values, pairs)


def test_connected_components_handles_chain_star_and_degenerate_edges(spark):
    chain = random.Random(0).sample(range(100), 24)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(200, 260)),
        (500, 501),
        (501, 500),
    ]
    edges_df = create_local_df(
        spark, [*edges, (700, 700), (None, 3)], "node bigint, other bigint"
    )
    components = reference_components({node for edge in edges for node in edge}, edges)
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert_rows(connected_components(edges_df), expected)


def test_join_with_min_value_per_key_splits_skewed_partition(spark):
    edges = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS root", "id AS node"
    )
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k"),
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
        ),
        setting(spark, "spark.sql.adaptive.skewJoin.skewedPartitionFactor", "1.5"),
    ):
        joined = edges.join(min_value_per_key(edges, "root", "node"), "root")
        assert all(row["lowest"] == row["root"] for row in joined.collect())
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (7, "A ROW that comes  twice"), (904, "one id")]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id"),
        [(i,) for i in (900, None, 7, 904, 904, 905, 906)],
    )
