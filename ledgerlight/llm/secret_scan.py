"""Detect secrets in text with high-recall rules and a random forest that filters false positives.

Secret values never leave the task that found them. Results contain their offsets and hashes.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlight.llm.documents import (
    ROW_KEY_TYPE,
    prepare_for_python_workers,
    replace_spans,
    row_key,
    sanitize_text,
)
from ledgerlight.llm.secret_features import (
    ANY_RULE_PATTERN,
    LONGEST_WORD,
    SHORTEST_WORD,
    find_candidates,
    features,
)
from ledgerlight.llm.starter_findings import CODE_WORDS, generate_starter_findings
from ledgerlight.llm.text_arrays import iter_chunks, split_words
from ledgerlight.runtime import create_local_df, written

_CANDIDATE_SCHEMA = f"""
    row_key {ROW_KEY_TYPE}, rule string, start bigint, end bigint, value_sha256 string,
    features array<double>"""
_CHUNKS_PER_COUNT = 16
_FINDINGS_PER_FITTING_TASK = 25_000


class SecretModel(NamedTuple):
    """A trained random forest and the dictionary used to compute its features."""

    forest: RandomForestClassificationModel
    dictionary: Broadcast[frozenset[str]]


def find_common_words(docs: DataFrame, min_share: float = 1e-5) -> list[str]:
    """Return the 4- to 12-letter words that each make up at least ``min_share`` of such words.

    The result has at most ``1 / min_share`` entries, regardless of corpus size.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_pattern = f"^[a-z]{{{SHORTEST_WORD},{LONGEST_WORD}}}$"
        partial_counts = []
        for texts in (
            batch["text"][rows]
            for batch in batches
            for rows in iter_chunks(batch["text"])
        ):
            words, codes, _ = split_words(texts)
            counts = pa.table({"word": words, "n": np.bincount(codes)})
            partial_counts.append(
                counts.filter(pc.match_substring_regex(words, word_pattern))
            )
            if len(partial_counts) == _CHUNKS_PER_COUNT:
                yield from _sum_word_counts(partial_counts)
                partial_counts = []
        if partial_counts:
            yield from _sum_word_counts(partial_counts)

    counts = (
        prepare_for_python_workers(docs.select(sanitize_text().alias("text")))
        .mapInArrow(count_words, "word string, n_sum bigint")
        .groupBy("word")
        .agg(F.sum("n_sum").alias("n"))
    )
    counts = written(counts)
    total = counts.agg(F.sum("n")).first()[0] or 0
    common_words = counts.filter(col("n") >= min_share * total).select("word")
    return sorted(common_words.toArrow()["word"].to_pylist())


def train_secret_filter(
    docs: DataFrame, findings: DataFrame | None = None, max_findings: int = 200_000
) -> SecretModel:
    """Build the dictionary from all of ``docs`` and train the forest on labelled ``findings``.

    Findings have ``value``, the text ``before`` and ``after`` it, ``path`` and ``is_secret``, and
    default to the output of ``generate_starter_findings``. At most ``max_findings`` are used,
    sampled by hash. Duplicate and unlabelled findings are dropped, and null strings are treated as
    empty. Raises ``ValueError`` unless the sample includes both secrets and false positives.
    """
    spark = docs.sparkSession
    words = sorted({*find_common_words(docs), *CODE_WORDS})
    dictionary = spark.sparkContext.broadcast(frozenset(words))
    if findings is None:
        findings = generate_starter_findings(spark, words)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.drop_columns("label").to_pylist()
            feature_rows = [
                features(**row, dictionary=dictionary.value) for row in rows
            ]
            vectors = pa.array(feature_rows, pa.list_(pa.float64()))
            yield pa.record_batch({"label": batch["label"], "features": vectors})

    text_columns = [
        sanitize_text(name).alias(name) for name in ("value", "before", "after", "path")
    ]
    examples = written(
        findings.select(
            *text_columns, col("is_secret").cast("boolean").cast("int").alias("label")
        )
        .dropna()
        .distinct()
        .orderBy(xxhash64("value", "before", "after", "path", "label"))
        .limit(max_findings)
        .mapInArrow(extract_features, "label int, features array<double>")
    )
    n_examples, n_secrets = examples.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if n_secrets in (0, n_examples):
        raise ValueError("The findings must include both secrets and false alarms.")
    forest = RandomForestClassifier(
        numTrees=40,
        maxDepth=10,
        featureSubsetStrategy="onethird",
        seed=0,
        maxMemoryInMB=64,
    ).fit(
        examples.withColumn("features", array_to_vector("features")).coalesce(
            math.ceil(n_examples / _FINDINGS_PER_FITTING_TASK)
        )
    )
    return SecretModel(forest, dictionary)


def save_secret_filter(spark: SparkSession, model: SecretModel, path: str) -> None:
    """Save a model to a new directory so that later scans can skip building the dictionary."""
    words = create_local_df(spark, zip(sorted(model.dictionary.value)), "word string")
    words.coalesce(1).write.parquet(f"{path}/dictionary")
    model.forest.save(f"{path}/forest")


def load_secret_filter(spark: SparkSession, path: str) -> SecretModel:
    """Load a model saved by :func:`save_secret_filter`."""
    words = spark.read.parquet(f"{path}/dictionary").toArrow()["word"].to_pylist()
    forest = RandomForestClassificationModel.load(f"{path}/forest")
    return SecretModel(forest, spark.sparkContext.broadcast(frozenset(words)))


def scan_secrets(
    docs: DataFrame, model: SecretModel, path: str | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return one scored row per candidate secret. ``path`` names the source path column.

    The output has ``doc_id``, ``rule``, ``start``, ``end``, ``value_sha256``, ``score``,
    ``is_secret`` (``score >= threshold``) and ``row_key``. Null and empty texts produce no rows,
    null paths are treated as empty, null ids are preserved, and duplicate rows produce duplicate
    candidates. Texts are never truncated, other columns are ignored, and empty input returns no
    rows.
    """
    dictionary = model.dictionary
    schema = to_arrow_schema(StructType.fromDDL(_CANDIDATE_SCHEMA))

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_chunks(batch["text"])
        ):
            matching_docs = chunk.filter(
                pc.match_substring_regex(chunk["text"], ANY_RULE_PATTERN)
            )
            rows = [
                {
                    **candidate._asdict(),
                    "row_key": doc["row_key"],
                    "value_sha256": hashlib.sha256(
                        candidate.value.encode()
                    ).hexdigest(),
                    "features": features(
                        candidate.value,
                        candidate.before,
                        candidate.after,
                        doc["path"],
                        dictionary.value,
                    ),
                }
                for doc in matching_docs.to_pylist()
                for candidate in find_candidates(doc["text"])
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    texts = docs.select(
        row_key(docs).alias("row_key"),
        sanitize_text().alias("text"),
        sanitize_text(path or lit("")).alias("path"),
    )
    candidates = prepare_for_python_workers(texts).mapInArrow(
        extract_candidates, _CANDIDATE_SCHEMA
    )
    scored = model.forest.transform(
        candidates.withColumn("features", array_to_vector("features"))
    )
    return scored.withColumn("score", vector_to_array("probability")[1]).select(
        "row_key.doc_id",
        "rule",
        "start",
        "end",
        "value_sha256",
        "score",
        (col("score") >= threshold).alias("is_secret"),
        "row_key",
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    path: str | None = None,
    length: str | None = None,
    marker: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret in ``text`` with ``marker``, preserving all rows and columns.

    Overlapping secrets share one marker. ``length`` names a column to keep in sync with the length
    of the redacted text. Rows without secrets are unchanged. Rows with the same id and text are
    redacted identically, regardless of their paths.
    """
    return replace_spans(
        docs, scan_secrets(docs, model, path).filter("is_secret"), marker, length
    )


def _sum_word_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
    by_word = pa.concat_tables(counts).group_by("word", use_threads=False)
    return by_word.aggregate([("n", "sum")]).to_batches()
