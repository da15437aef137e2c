"""End-to-end tests for the five pipeline stages. The injected texts and credential are synthetic."""

from __future__ import annotations

import pytest

import corpus_pipeline
from ledgerlight.runtime import create_local_df, written
from tests.llm.corpus import EDGE_CASE_ROWS, prose, with_conflicting_columns
from tests.support import collect_rows, read_stored_records

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def stage_results(spark, export, texts, schema=DOCUMENT_SCHEMA):
    docs = with_conflicting_columns(create_local_df(spark, texts, schema).coalesce(2))
    input_dtypes, results = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        results[name] = docs = written(stage(spark, docs, export))
    return results


def test_each_stage_affects_only_its_target_rows(spark, typical_export):
    benchmark_text = read_stored_records(typical_export, "benchmark")[0]["text"]
    leaked_secret = 'token = "3f9a1c07be54d2e86a7f40c91b5d3e28f6a09c71"'
    injected_rows = [
        (1, prose(1, 900)),
        (2, f"{prose(2, 40)} 1d10t stupid, m o r o n, trash {prose(-2, 40)}"),
        (3, prose(1, 900) + " more"),
        (4, f"{prose(4, 40)} {benchmark_text}"),
        (5, f"{prose(5, 40)} {leaked_secret}"),
    ]
    results = stage_results(spark, typical_export, injected_rows + EDGE_CASE_ROWS)
    ids = {
        name: sorted(n or 0 for (n,) in collect_rows(df.select("doc_id")))
        for name, df in results.items()
    }
    assert ids["toxicity"] == [
        0,
        0,
        1,
        3,
        4,
        5,
        900,
        901,
        902,
        903,
        903,
        904,
        904,
        905,
        906,
    ]
    assert ids["near_duplicates"] == [0, 1, 4, 5, 900, 903, 904, 904, 905, 906]
    assert (
        ids["decontamination"]
        == ids["secrets"]
        == [0, 1, 5, 900, 903, 904, 904, 905, 906]
    )
    assert set(ids["packing"]) == set(ids["secrets"])
    masked = f'{prose(5, 40)} token = "[SECRET]"'
    redacted_df = results["secrets"].dropna(subset="n_chars").select("text", "n_chars")
    assert collect_rows(redacted_df) == [(masked, len(masked))]


def test_all_stages_accept_empty_input_with_minimal_schema(spark, tiny_export):
    results = stage_results(spark, tiny_export, [], "doc_id bigint, text string")
    assert all(result.isEmpty() for result in results.values())


def test_output_sequences_retain_most_sample_documents(spark, tiny_export, tmp_path):
    corpus_pipeline.write_token_sequences(
        spark, tiny_export, str(tmp_path / "sequences.parquet")
    )
    sequences = read_stored_records(str(tmp_path), "sequences")
    assert all(0 < len(sequence["ids"]) <= 2048 for sequence in sequences)
    retained_ids = {doc_id for sequence in sequences for doc_id in sequence["doc_ids"]}
    assert len(retained_ids) / len(
        read_stored_records(tiny_export, "documents")
    ) == pytest.approx(0.8, abs=0.15)
