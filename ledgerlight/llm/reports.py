"""Predefined reports on training corpus tables, each callable as ``report(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    concat_ws,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from ledgerlight.llm.collocations import mine_collocations, get_top_collocations
from ledgerlight.llm.decontamination import detect_contamination
from ledgerlight.llm.documents import read_corpus
from ledgerlight.llm.encoder import get_tokenizer_path
from ledgerlight.llm.mixing import plan_mix
from ledgerlight.llm.neighbours import nearest_neighbours
from ledgerlight.llm.packing import tokenize_and_split, pack
from ledgerlight.llm.personal_data import PII_PATTERNS, find_personal_data
from ledgerlight.llm.positional_index import build_index
from ledgerlight.llm.secret_scan import scan_secrets, train_secret_filter
from ledgerlight.llm.simhash import near_duplicates
from ledgerlight.llm.toxicity import is_held_out, score_documents, train_toxicity
from ledgerlight.operators.ordering import with_global_row_number


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document verified PII counts by kind, a hash of verified spans, and all spans."""

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_spans(spans: Column, kind: str) -> Column:
        return size(F.filter(spans, lambda span: span["kind"] == kind)).cast("bigint")

    verified = F.filter("spans", lambda span: ~span["discovered"])
    return find_personal_data(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(count_spans(verified, kind).alias(f"n_{kind}") for kind in PII_PATTERNS),
        sha2(serialize_spans(verified), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        (size("spans") - size(verified)).cast("bigint").alias("n_discovered"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component.

    Documents are connected when their fingerprints are within a Hamming distance of 3.
    """
    groups = near_duplicates(
        read_corpus(spark, data_dir), shingle_words=3, max_distance=3
    )
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every candidate secret with its random forest prediction."""
    docs = read_corpus(spark, data_dir)
    return scan_secrets(docs, train_secret_filter(docs), path="source").drop("row_key")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return the position of each piece."""
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    return pack(
        tokenize_and_split(read_corpus(spark, data_dir), tokenizer_path, with_ids=False)
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per document, the words covered by benchmark 13-grams and the items matched."""
    index = build_index(read_corpus(spark, data_dir))
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return detect_contamination(
        index, read_corpus(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("bigint").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours among all vectors for each ``vec_id`` divisible by 20."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained without the held-out 20% of labels."""
    docs = read_corpus(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels")
    model = train_toxicity(docs, labels.filter(~is_held_out()))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of 2 to 5 words with 100+ occurrences."""
    collocations = get_top_collocations(
        mine_collocations(read_corpus(spark, data_dir)), 2000
    )
    count_exprs = ("count AS a", "left_count AS l", "right_count AS r", "total AS n")
    return collocations.selectExpr("lang", "rank", "phrase", *count_exprs, "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document, with source weights cycling through 1, 2, 3."""
    docs = read_corpus(spark, data_dir)
    sources = with_global_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    mix = plan_mix(docs, sources.withColumn("weight", (col("position") - 1) % 3 + 1))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )
