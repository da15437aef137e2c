"""Test generic operators against brute force on random data with nulls, duplicates and skew."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql.functions import col, count_if, expr, spark_partition_id

from ledgerlight.functions.periods import EPOCH, MICROSECOND, SECOND
from ledgerlight.operators.forests import resolve_forest
from ledgerlight.operators.fuzzy_join import fuzzy_join
from ledgerlight.operators.glob_join import glob_join
from ledgerlight.operators.intervals import count_in_ranges, flag_corroborated
from ledgerlight.operators.ordering import (
    with_global_row_number,
    with_running_total,
    top_per_group,
    parse_sort_order,
)
from ledgerlight.operators.percentiles import exact_percentiles
from ledgerlight.operators.reachability import shortest_hops
from ledgerlight.operators.skew import (
    ROWS_PER_TASK_SETTING,
    estimate_heavy_keys,
    lookup_join,
    coalesce_for_rows,
)
from ledgerlight.operators.unions import union_tables
from ledgerlight.runtime import create_local_df
from tests import brute_force
from tests.support import assert_rows, collect_rows, setting

KEYS = ["hot"] * 6 + ["a", "b", "", None]


@pytest.fixture
def chance():
    return random.Random(3)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small test partitions are not merged into one."""
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        yield


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(spark, either_path, chance, how):
    records = [(chance.choice([1, 1, 1, 1, 2, 3, None]), i) for i in range(80)]
    left = create_local_df(spark, records, "key bigint, id int")
    right = create_local_df(
        spark, [(1, "x"), (1, "y"), (2, "z"), (None, "n")], "key int, value string"
    )
    joined = lookup_join(left, right, ["key"], how, salt_by=["id"])
    assert_rows(joined, collect_rows(left.join(right, "key", how)))


@pytest.mark.parametrize(
    "salt_by", ["id", "key"], ids=["distinct rows", "exact copies"]
)
def test_lookup_join_distributes_skewed_key_across_tasks(
    spark, many_partitions, salt_by
):
    left = spark.range(0, 30_000, 1, 40).withColumn(
        "key", expr("if(id % 3 = 0, 0, id)")
    )
    lookup = left.groupBy("key").count()
    with (
        setting(spark, ROWS_PER_TASK_SETTING, 500),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
    ):
        assert len(estimate_heavy_keys(left, ["key"])) == 1
        joined = lookup_join(left, lookup, ["key"], salt_by=[salt_by])
        partition_counts = joined.groupBy(spark_partition_id()).agg(
            count_if(col("count") > 1)
        )
        assert max(n_rows for _, n_rows in collect_rows(partition_counts)) < 4_000


def test_global_row_number_is_consecutive_across_files(spark, many_partitions, chance):
    records = [(chance.choice(KEYS), i) for i in range(500)]
    df = create_local_df(spark, records, "key string, id int")
    with setting(spark, "spark.sql.files.maxRecordsPerFile", 25):
        result = with_global_row_number(df, parse_sort_order("key", "-id"))
    records.sort(key=lambda record: (record[0] is None, record[0] or "", -record[1]))
    assert_rows(result, [(i, *record) for i, record in enumerate(records, 1)])
    assert with_global_row_number(df.limit(0), ["id"]).isEmpty()


def test_running_total(spark, either_path, many_partitions, chance):
    records = [
        (chance.choice([*KEYS, f"rare{i}"]), i, chance.randint(-5, 5))
        for i in range(200)
    ]
    sums, expected = Counter(), []
    for key, position, value in records:
        sums[key] += value
        expected.append((key, position, value, sums[key]))
    df = create_local_df(spark, reversed(records), "key string, place int, value int")
    result = with_running_total(df.union(df), ["key"], ["place"], col("value"))
    assert_rows(result, [(*row, sums[row[0]]) for row in expected])


@pytest.mark.parametrize("size", [2, 1200])
def test_top_per_group_with_small_and_large_limits(spark, size):
    df = spark.range(3000).withColumn("group", expr("if(id < 2000, NULL, id % 2)"))
    groups = {None: range(2000), 0: range(2000, 3000, 2), 1: range(2001, 3000, 2)}
    assert_rows(
        top_per_group(df, ["group"], ["id"], size),
        [
            (id_, key, i)
            for key, ids in groups.items()
            for i, id_ in enumerate(ids[:size], 1)
        ],
    )


def test_exact_percentiles(spark, chance):
    samples = {
        "wide": [
            chance.choice([-1, 1]) * chance.lognormvariate(3, 4) for _ in range(3000)
        ],
        "narrow": [1e9 + chance.random() for _ in range(500)],
        "ties": [float(chance.randint(-1, 2)) for _ in range(101)],
        "single": [4.0],
        None: [1.0, 1000.0],
    }
    records = [
        (key, value) for key, values in samples.items() for value in [*values, None]
    ]
    df = create_local_df(spark, [*records, ("empty", None)], "key string, value double")
    quantiles = {"low": 0, "median": 0.5, "tail": 0.99, "high": 1}

    def compute_stats(values):
        return (
            len(values),
            np.mean(values),
            *np.quantile(values, [0, 0.5, 0.99, 1]),
            max(values),
        )

    assert_rows(
        exact_percentiles(df, ["key"], "value", quantiles),
        [(key, *compute_stats(values)) for key, values in samples.items()],
    )
    assert_rows(
        exact_percentiles(df, [], "value", quantiles),
        [compute_stats(sum(samples.values(), []))],
    )


@pytest.mark.parametrize("seconds", [0, 5])
def test_flag_corroborated_at_tolerance_boundaries(spark, either_path, chance, seconds):
    def random_timestamp():
        return (
            EPOCH
            + chance.randint(-130, 130) * 5 * SECOND
            + chance.randint(-1, 1) * MICROSECOND
        )

    def is_match(event, other):
        comparable = (
            None not in event + other and event[1] != other[1] and event[2] == other[2]
        )
        return comparable and abs(event[3] - other[3]) <= seconds * SECOND

    timestamps = [random_timestamp() if i % 20 else None for i in range(1500)]
    events = [
        (i, i % 3 > 0, chance.choice(KEYS), ts) for i, ts in enumerate(timestamps)
    ]
    events += [(2000 + i, True, "hot", EPOCH) for i in range(30)]
    df = create_local_df(
        spark, events, "id int, first boolean, key string, ts timestamp"
    )
    assert_rows(
        flag_corroborated(df, ["key"], "first", seconds * SECOND, "id"),
        [(*event, any(is_match(event, other) for other in events)) for event in events],
    )


def test_count_in_ranges(spark, either_path, chance):
    timestamps = [EPOCH + i * SECOND for i in range(-5, 6)]
    events = [(i, chance.choice(KEYS), chance.choice(timestamps)) for i in range(100)]
    ranges = [
        (i, chance.choice(KEYS), *chance.choices(timestamps, k=2)) for i in range(60)
    ]
    bounds_schema = "range_start timestamp, range_end timestamp"
    result = count_in_ranges(
        create_local_df(spark, ranges, f"id int, key string, {bounds_schema}"),
        create_local_df(spark, events * 2, "event int, key string, ts timestamp"),
        "key",
        "id",
        "event",
    )
    keyed_events = [event for event in events if event[1] is not None]
    assert_rows(
        result,
        [
            (*r, sum(e[1] == r[1] and r[2] <= e[2] <= r[3] for e in keyed_events))
            for r in ranges
        ],
    )


def test_count_in_ranges_distributes_sort_of_identical_timestamps(
    spark, many_partitions
):
    events = spark.range(8000).selectExpr(
        "id AS event", "'hot' AS key", "timestamp(0) AS ts"
    )
    ranges = events.limit(1).selectExpr(
        "1 AS id", "key", "ts AS range_start", "ts AS range_end"
    )
    with setting(spark, ROWS_PER_TASK_SETTING, 500):
        result = count_in_ranges(ranges, events, "key", "id", "event")
    assert collect_rows(result.select("total")) == [(8000,)]
    assert max(spark.read.parquet(file).count() for file in result.inputFiles()) < 2000


def test_resolve_forest_with_chains_stars_cycles_and_orphans(
    spark, either_path, chance
):
    nodes = {i: (1, i - 1 if i else None) for i in range(33)}
    nodes |= {100 + i: (2, 100 if i else 999) for i in range(20)}
    nodes |= {200 + i: (3, 200 + (i + 1) % 3) for i in range(12)}
    nodes |= {300: (4, 300), 301: (5, 5)}
    nodes |= {
        400 + i: (10 + i // 6, 400 + i + chance.randint(-3, 1)) for i in range(120)
    }

    def find_path_to_root(node):
        path = [node]
        while len(path) <= len(nodes):
            tree, parent = nodes[path[-1]]
            if nodes.get(parent, [None])[0] != tree:
                return path
            path.append(parent)
        return []

    paths = {node: find_path_to_root(node) for node in nodes}
    descendant_counts = Counter(
        ancestor for path in paths.values() for ancestor in path[1:]
    )
    expected = [
        (nodes[node][0], node)
        + (
            (path[-1], len(path) - 1, descendant_counts[node], nodes[path[-1]][1])
            if path
            else (None,) * 4
        )
        for node, path in paths.items()
    ]
    records = [(node, *tree_and_parent) for node, tree_and_parent in nodes.items()]
    df = create_local_df(spark, records, "node bigint, tree bigint, parent bigint")
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 4):
        assert_rows(resolve_forest(df, inherit=["parent"]), expected)


def test_shortest_hops_in_cyclic_graph(spark, either_path, chance):
    edges = {
        (chance.choice("abcdefghij"), chance.choice("abcdefghijk")) for _ in range(20)
    }
    hops = defaultdict(lambda: 99, dict.fromkeys(edges, 1))
    for via, source, target in product("abcdefghijk", repeat=3):
        hops[source, target] = min(
            hops[source, target], hops[source, via] + hops[via, target]
        )
    assert_rows(
        shortest_hops(create_local_df(spark, edges, "source string, target string")),
        [(a, b, count) for (a, b), count in hops.items() if a != b and count < 99],
    )


def test_shortest_hops_in_long_cycle(spark):
    edges = [(str(n), str((n + 1) % 21)) for n in range(21)]
    assert_rows(
        shortest_hops(create_local_df(spark, edges, "source string, target string")),
        [
            (str(a), str(b), (b - a) % 21)
            for a, b in product(range(21), repeat=2)
            if a != b
        ],
    )


def test_glob_join(spark, either_path, chance):
    def generate_rows(alphabet, count):
        words = {
            "".join(chance.choices(alphabet, k=chance.randint(0, 5)))
            for _ in range(count)
        }
        return [(chance.choice("xy"), word) for word in sorted(words)]

    long_name = "ab" * 30
    names = [*generate_rows("aab_%\\\n🙂", 150), ("x", long_name)]
    globs = [
        *generate_rows("aab***_%\\🙂?", 150),
        ("x", long_name),
        ("x", f"*{long_name[1:]}"),
    ]
    joined = glob_join(
        create_local_df(spark, names, "place string, name string"),
        create_local_df(spark, globs, "place string, glob string"),
        "name",
        "glob",
        within="place",
    )
    pairs = [
        (a, name, glob) for (a, name), (b, glob) in product(names, globs) if a == b
    ]
    expected = [pair for pair in pairs if brute_force.matches_glob(*pair[1:])]
    assert_rows(joined.select("place", "name", "glob"), expected)


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_fuzzy_join(spark, either_path, chance, max_edits):
    def generate_words():
        return {
            "".join(chance.choices("abc🙂", k=chance.randint(0, 7))) for _ in range(60)
        }

    def get_deletion_variants(word, max_deletions):
        lengths = range(max(len(word) - max_deletions, 0), len(word) + 1)
        return {variant for length in lengths for variant in combinations(word, length)}

    left, right = generate_words(), generate_words()
    expected = {
        (a, b): edits
        for edits in range(max_edits, -1, -1)
        for a, b in product(left, right)
        if get_deletion_variants(a, edits) & get_deletion_variants(b, edits)
    }
    dfs = (
        create_local_df(spark, zip([*left, None]), "a string"),
        create_local_df(spark, zip(right), "b string"),
    )
    joined = fuzzy_join(*dfs, "a", "b", max_edits)
    assert_rows(joined, [(*pair, edits) for pair, edits in expected.items()])


def test_union_recursively_casts_to_first_seen_type(spark):
    old_df = create_local_df(
        spark, [(1, {"a": 1}, "x")], "n int, s struct<a: int>, t string"
    )
    new_df = create_local_df(
        spark,
        [("2", {"b": True, "a": "3"}, [1], 0.5), ("n/a", None, None, None)],
        "n string, s struct<b: boolean, a: string>, t array<int>, extra double",
    )
    assert_rows(
        union_tables([old_df, new_df]),
        [
            (1, {"a": 1, "b": None}, "x", None),
            (2, {"a": 3, "b": True}, "[1]", 0.5),
            (None, None, None, None),
        ],
    )


@pytest.mark.parametrize("rows_per_core", [0, 10, 30])
def test_coalesce_preserves_parallelism_and_scales_with_row_count(spark, rows_per_core):
    cores = spark.sparkContext.defaultParallelism
    n_rows = rows_per_core * cores
    with setting(spark, ROWS_PER_TASK_SETTING, 10):
        coalesced = coalesce_for_rows(spark.range(0, 1000, 1, 5 * cores), n_rows)
    assert coalesced.rdd.getNumPartitions() == max(cores, n_rows // 10)
    assert coalesced.count() == 1000
