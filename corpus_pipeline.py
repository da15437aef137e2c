"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUT_DIR

``DATA_DIR`` contains the ``documents``, ``labels`` and ``benchmark`` tables. Each stage consumes
the previous stage's output, and all but the last preserve the input columns. Every stage treats
null text as empty, passes null ids through, processes text without truncation, and returns an empty
table for empty input. Only ``doc_id`` and ``text`` are required. Other columns pass through
regardless of their names, until the packing stage drops them.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.llm.decontamination import decontaminate
from ledgerlight.llm.documents import read_corpus
from ledgerlight.llm.encoder import get_tokenizer_path
from ledgerlight.llm.packing import assemble_sequences, tokenize_and_split, pack
from ledgerlight.llm.secret_scan import redact_secrets, train_secret_filter
from ledgerlight.llm.simhash import drop_near_duplicates
from ledgerlight.llm.toxicity import drop_toxic, is_held_out, train_toxicity
from ledgerlight.runtime import build_session, make_temp_path, written

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop rows scoring 0.5 or higher."""
    labels = read_corpus(spark, sf_dir, "labels").filter(~is_held_out())
    return drop_toxic(docs, train_toxicity(read_corpus(spark, sf_dir), labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop repeated rows and exact or near duplicates, keeping the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows where word 13-grams from the benchmark cover at least 5% of the text."""
    return decontaminate(docs, read_corpus(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars``, if present, in those rows. No rows are dropped."""
    path_col = "source" if "source" in docs.columns else None
    return redact_secrets(docs, train_secret_filter(docs), path_col, length="n_chars")


def pack_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str, with_ids: bool = False
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return one row per document chunk."""
    return pack(
        tokenize_and_split(
            docs, get_tokenizer_path("word_bpe_49k.json"), with_ids=with_ids
        )
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, stages: Sequence[Stage] = STAGES
) -> DataFrame:
    """Apply the stages to ``documents``, materializing each result in the shared directory."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in stages:
        docs = written(stage(spark, docs, sf_dir), make_temp_path(spark, name))
    return docs


def write_token_sequences(spark: SparkSession, sf_dir: str, out_dir: str) -> None:
    """Run the pipeline and write one row of token ids per training sequence."""
    cleaned_docs = run(spark, sf_dir, STAGES[:-1])
    assemble_sequences(
        pack_sequences(spark, cleaned_docs, sf_dir, with_ids=True)
    ).write.parquet(out_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into sequences."
    )
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    args = parser.parse_args()
    write_token_sequences(build_session(), args.data_dir, args.out_dir)
