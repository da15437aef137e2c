"""Tests for mixing sources to their target sizes. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, count_if

from ledgerlight.llm import mixing
from ledgerlight.llm.mixing import (
    build_mixed_blocks,
    permute_indices,
    plan_mix,
    write_mixed_shards,
)
from ledgerlight.llm.reports import source_mix
from ledgerlight.operators.skew import ROWS_PER_TASK_SETTING
from ledgerlight.runtime import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, with_conflicting_columns
from tests.support import assert_rows, collect_rows, setting

WEIGHTS = {
    "web": 1,
    "books": 3,
    "tiny": 9,
    "small": 4,
    None: 2,
    "blank": 5,
    "absent": 7,
}


def corpus(spark, texts):
    return with_conflicting_columns(
        create_local_df(spark, texts, "doc_id bigint, source string, text string")
    )


def make_weights_df(spark, weights):
    return create_local_df(spark, weights.items(), "source string, weight double")


def make_traceable_texts():
    """Generate texts in which each word encodes its document ID and position."""
    rng = random.Random(0)
    sources = (
        ["web"] * 70
        + ["books"] * 14
        + ["small"] * 9
        + ["tiny", None, None, "unweighted"]
    )
    texts = [
        (
            i,
            source,
            " ".join(f"{i}:{position}" for position in range(rng.randint(1, 50))),
        )
        for i, source in enumerate(sources)
    ]
    return [*texts, (500, "blank", None), (501, "blank", " \n")]


def reference_targets(sizes, weights, max_epochs=3):
    capped = {}
    while True:
        uncapped_weights = {
            source: weights.get(source, 0) for source in sizes if source not in capped
        }
        tokens_per_weight = Fraction(
            sum(sizes.values()) - sum(capped.values()),
            sum(uncapped_weights.values()) or 1,
        )
        shares = {
            source: tokens_per_weight * weight
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in shares
            if shares[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def check_totals(documents, weights):
    sizes, taken = Counter(), Counter()
    for row in documents:
        sizes[row.source] += row.size
        taken[row.source] += row.taken
    targets = reference_targets(sizes, weights)
    for row in documents:
        epochs = row.target // max(row.source_size, 1)
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(float(targets[row.source]), rel=1e-14)
        assert abs(taken[row.source] - row.target) <= 0.5
        assert epochs * row.size <= row.taken <= min(3, epochs + 1) * row.size


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000])
def test_permute_indices_keeps_partial_block_last(size):
    index = np.arange(size + 1)
    orders = [
        permute_indices(index, np.full(size + 1, size), np.full(size + 1, key))
        for key in (-7, 8)
    ]
    assert all(sorted(order) == list(index) and order[-1] == size for order in orders)
    assert size < 16 or len({tuple(order) for order in [index, *orders]}) == 3


def test_blocks_contain_exactly_the_planned_tokens(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_FAN_OUT", 4)
    docs = corpus(spark, texts := make_traceable_texts())
    mix = plan_mix(
        docs, make_weights_df(spark, WEIGHTS), block_tokens=8, blocks_per_shard=10
    )
    check_totals(documents := mix.documents.collect(), WEIGHTS)

    source_by_doc_id = {doc_id: source for doc_id, source, _ in texts}
    token_counts = Counter()
    taken = Counter()
    partial_blocks = Counter()
    shards = defaultdict(list)
    for shard, position, source, tokens in collect_rows(build_mixed_blocks(docs, mix)):
        doc_ids = [int(token.partition(":")[0]) for token in tokens]
        assert {source_by_doc_id[doc_id] for doc_id in doc_ids} == {source} and len(
            tokens
        ) <= 8
        token_counts.update(tokens)
        taken.update(doc_ids)
        partial_blocks[source] += len(tokens) < 8
        shards[shard].append(position)
    assert taken == Counter({row.doc_id: row.taken for row in documents})
    assert max(token_counts.values()) == 3 and max(partial_blocks.values()) <= 3
    assert sorted(shards) == list(range(len(shards)))
    assert all(
        sorted(positions) in (list(range(9)), list(range(10)))
        for positions in shards.values()
    )


def test_source_counts_per_shard_follow_multinomial_distribution(spark):
    docs = spark.range(400).selectExpr(
        "id doc_id", "string(id % 2) source", "'' text", "100 n"
    )
    weights = make_weights_df(spark, {"0": 1, "1": 3})
    mix = plan_mix(docs, weights, size="n", block_tokens=1, blocks_per_shard=100)
    counts = np.array(
        collect_rows(mix.pieces.groupBy("shard").agg(count_if(col("source") == "0")))
    )
    assert len(counts) == 400 and counts[:, 1].mean() == 25
    assert counts[:, 1].var() == pytest.approx(100 * 0.25 * 0.75, rel=0.25)


def test_plan_depends_on_seed_but_not_partitioning(spark):
    def collect_pieces(docs, seed):
        weights = make_weights_df(spark, WEIGHTS)
        mix = plan_mix(docs, weights, block_tokens=8, blocks_per_shard=9, seed=seed)
        return Counter(collect_rows(mix.pieces.drop("row_key")))

    baseline = collect_pieces(corpus(spark, make_traceable_texts()), 0)
    with setting(spark, "spark.sql.shuffle.partitions", 3):
        assert (
            collect_pieces(
                corpus(spark, make_traceable_texts()[::-1]).repartition(5), 0
            )
            == baseline
        )
    assert collect_pieces(corpus(spark, make_traceable_texts()), 1) != baseline


def test_edge_case_rows_are_treated_as_separate_documents(spark):
    texts = [
        (doc_id, None if doc_id == 906 else "web", text)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    documents = plan_mix(
        corpus(spark, texts), make_weights_df(spark, WEIGHTS)
    ).documents
    check_totals(documents.collect(), WEIGHTS)
    assert_rows(
        documents.select("doc_id", "size"),
        [
            (doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", text or "")))
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )


@pytest.mark.parametrize(
    "texts", [[], [(1, "web", "")], [(1, "unweighted", "some words")]]
)
def test_empty_or_unweighted_input_produces_empty_mix(spark, texts):
    mix = plan_mix(corpus(spark, texts), make_weights_df(spark, WEIGHTS))
    assert collect_rows(mix.pieces) == []
    assert collect_rows(mix.documents.select("target", "taken")) == [(0.0, 0)] * len(
        texts
    )


def test_report_assigns_source_weights_round_robin(spark, typical_export):
    documents = source_mix(spark, typical_export).collect()
    sources = sorted(
        {row.source for row in documents}, key=lambda name: (name is None, name)
    )
    check_totals(
        documents, {source: index % 3 + 1 for index, source in enumerate(sources)}
    )


def test_shard_files_contain_planned_pieces_in_order(spark, tmp_path):
    texts = [*make_traceable_texts(), *[(600, "web", "a third of all rows")] * 50]
    docs = corpus(spark, texts)
    mix = plan_mix(
        docs, make_weights_df(spark, WEIGHTS), block_tokens=16, blocks_per_shard=20
    )
    with setting(spark, ROWS_PER_TASK_SETTING, 5):
        manifest = write_mixed_shards(docs, mix, str(tmp_path / "mix"))

    words = {doc_id: (text or "").split() for doc_id, _, text in texts}
    planned_tokens = defaultdict(list)
    sizes = Counter()
    for piece in mix.pieces.orderBy("position", "offset").collect():
        planned_tokens[piece.shard] += words[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        sizes[piece.shard, piece.source] += piece.length
    for shard, tokens in planned_tokens.items():
        (file,) = (tmp_path / "mix" / f"shard={shard}").glob("*.parquet")
        assert sum(pq.read_table(file)["tokens"].to_pylist(), []) == tokens
    assert_rows(
        manifest.drop("n_blocks"), [(*key, size) for key, size in sizes.items()]
    )
    empty_mix = mix._replace(pieces=mix.pieces.limit(0))
    assert (
        collect_rows(write_mixed_shards(docs, empty_mix, str(tmp_path / "empty"))) == []
    )
