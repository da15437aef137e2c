"""Test nearest-neighbour search against a brute-force reference. Recall must be 1."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ledgerlight.llm.neighbours import nearest_neighbours
from ledgerlight.llm.reports import similar_embeddings
from ledgerlight.runtime import create_local_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows, setting, read_stored_records


def brute_force_neighbours(vectors, query_ids, k):
    valid_vectors = [
        (vec_id, vector)
        for vec_id, vector in vectors
        if vector
        and any(vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    for query_id, query in (row for row in valid_vectors if row[0] in query_ids):
        ranked = sorted(
            (-math.fsum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in valid_vectors
            if vec_id is not None and (vec_id, vector) != (query_id, query)
            if len(vector) == len(query)
        )
        yield from (
            (query_id, rank, i, 0 - neg_score)
            for rank, (neg_score, i) in enumerate(ranked[:k], 1)
        )


def table(spark, vectors):
    return with_conflicting_columns(
        create_local_df(spark, vectors, "vec_id bigint, embedding array<float>")
    )


def test_report_matches_brute_force(spark, sample_export):
    vectors = [
        (row["vec_id"], row["embedding"])
        for row in read_stored_records(sample_export, "embeddings")
    ]
    expected = brute_force_neighbours(
        vectors, {i for i, _ in vectors if i % 20 == 0}, 20
    )
    assert_rows(similar_embeddings(spark, sample_export), expected)


@pytest.mark.parametrize("values_per_block", [1 << 20, 900])
def test_handles_duplicates_near_ties_and_edge_case_vectors(spark, values_per_block):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(300, 8)) * rng.choice([1e-3, 1, 5], (300, 1))
    matrix[:100] = matrix[0] * 20
    # These vectors differ by far less than one quantization step.
    matrix[100:160] = 9 + rng.normal(size=(60, 8)) * 1e-3
    vectors = list(enumerate(matrix.astype(np.float32).tolist()))
    edge_case_vectors = [
        None,
        [],
        [0.0] * 8,
        [1.0, None],
        [math.nan] * 8,
        [-math.inf] * 8,
        [1.0, 2.0],
        [-2.0, 1.0],
    ]
    vectors += [
        *zip(range(400, 480, 10), edge_case_vectors),
        vectors[10],
        vectors[200],
        (None, [99.0] * 8),
    ]
    vectors += [vectors[0]] * 12 + [(201, [10.0] * 8), (110, [11.0] * 8)]
    corpus = table(spark, vectors)
    with setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", values_per_block // 100
    ):
        neighbours_df = nearest_neighbours(
            corpus.filter("vec_id % 10 = 0"), corpus, 5, values_per_block
        )
    assert_rows(
        neighbours_df, brute_force_neighbours(vectors, set(range(0, 500, 10)), 5)
    )


def test_empty_queries_or_corpus_return_no_rows(spark):
    nonempty_df = table(spark, [(1, [1.0])])
    empty_df = table(spark, [])
    assert (
        nearest_neighbours(nonempty_df, empty_df).isEmpty()
        and nearest_neighbours(empty_df, nonempty_df).isEmpty()
    )
