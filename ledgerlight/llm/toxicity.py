"""Toxicity scoring for deobfuscated text.

Words and their stems are hashed into a fixed-size feature space. A Spark aggregation selects the
features that are significantly more common in toxic documents, and a logistic regression is fitted
on their counts and the text length. Scores depend only on the text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    crc32,
    lit,
    log,
    xxhash64,
)
from pyspark.sql.types import StructType

from ledgerlight.functions.columns import ColumnOrName
from ledgerlight.llm.deobfuscation import (
    CharacterModel,
    restore_texts,
    deobfuscate_text,
    train_character_model,
)
from ledgerlight.llm.documents import (
    prepare_for_python_workers,
    with_join_hint,
    sanitize_text,
)
from ledgerlight.llm.text_arrays import (
    map_chunks,
    iter_chunks,
    to_list_array,
    group_positions,
    sizes_to_offsets,
    split_words,
    to_utf8,
)
from ledgerlight.runtime import create_local_df, written

_HASH_BITS = 22
_STEM_BYTES = (4, 5, 7)

# A selected feature must pass a G-test at p < 0.0001, be over four times as common in toxic text,
# and occur in at least two toxic texts.
_MIN_G, _MIN_LIFT, _MIN_TOXIC_TEXTS = 15.14, 4, 2

# Weights are summed as fixed-point integers so that the totals do not depend on partitioning.
_STEPS_PER_WEIGHT = 16

_REGULARISATION = 0.2
_ROWS_PER_FITTING_TASK = 20_000

_MODEL_SCHEMA = (
    "costs array<float>, cues array<bigint>, weights array<double>, intercept double"
)


class ToxicityModel(NamedTuple):
    """A character model, sorted feature hashes (cues), their weights and a text length weight."""

    characters: CharacterModel
    cues_and_weights: Broadcast[tuple[np.ndarray, np.ndarray]]
    intercept: float


def is_held_out(folds: int = 5) -> Column:
    """Flag documents in the holdout set used for evaluation. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(0)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_labels: int = 200_000
) -> ToxicityModel:
    """Train a character model on all documents and a toxicity classifier on ``labels.toxic``.

    The classifier uses at most ``max_labels`` labels, sampled by a hash of ``doc_id``. Null ids and
    labels are ignored. Identical texts are deduplicated and count as toxic if any copy is labelled
    toxic. If either class is missing, the score is constant: below 0.5 unless all examples are
    toxic.
    """
    char_model = train_character_model(docs)
    sampled_labels = written(
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).cast("int").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_labels)
    )
    examples = written(
        docs.select("doc_id", sanitize_text().alias("text"))
        .join(with_join_hint(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
        .select(deobfuscate_text("text", char_model).alias("text"), "label")
    )
    n_examples, n_toxic = examples.agg(count("*"), count_if(col("label") == 1)).first()
    broadcast = docs.sparkSession.sparkContext.broadcast
    if n_toxic in (0, n_examples):
        odds = (n_toxic + 0.5) / (n_examples - n_toxic + 1)
        return ToxicityModel(
            char_model, broadcast((np.empty(0, int), np.zeros(1))), math.log(odds)
        )

    selected_hashes = _find_cues(examples)
    vectors = _vectors(examples, broadcast(selected_hashes))
    lr_model = LogisticRegression(
        regParam=_REGULARISATION / n_examples,
        standardization=False,
        maxIter=40,
        tol=1e-4,
    ).fit(written(vectors).coalesce(math.ceil(n_examples / _ROWS_PER_FITTING_TASK)))
    weights = lr_model.coefficients.toArray()
    return ToxicityModel(
        char_model, broadcast((selected_hashes, weights)), lr_model.intercept
    )


def save_toxicity(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Save the model as a new single-row Parquet table so that later runs score consistently."""
    row = (model.characters.value, *model.cues_and_weights.value, model.intercept)
    create_local_df(spark, [row], _MODEL_SCHEMA).write.parquet(path)


def load_toxicity(spark: SparkSession, path: str) -> ToxicityModel:
    """Load a model saved by :func:`save_toxicity`."""
    *arrays, intercept = (
        column[0] for column in spark.read.parquet(path).toArrow().columns
    )
    costs, selected_hashes, weights = (array.values.to_numpy() for array in arrays)
    broadcast = spark.sparkContext.broadcast
    return ToxicityModel(
        broadcast(costs), broadcast((selected_hashes, weights)), intercept.as_py()
    )


def toxicity(text: ColumnOrName, model: ToxicityModel) -> Column:
    """Return the probability that the full text is toxic. Null is scored as an empty string."""
    char_model, hashes_and_weights, intercept = model

    def score_chunk(texts: pa.Array) -> pa.Array:
        hashes, weights = hashes_and_weights.value
        row, feature, value = _build_sparse_features(
            restore_texts(texts, char_model.value), hashes
        )
        margin = intercept + np.bincount(row, weights[feature] * value, len(texts))
        return pa.array(np.exp(-np.logaddexp(0, -margin)))

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return map_chunks(score_chunk, texts)

    return score(sanitize_text(text))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for every row, including duplicates and null ids.

    Null text is scored as an empty string. Texts are never truncated, other columns are ignored,
    and empty input returns no rows.
    """
    texts = prepare_for_python_workers(docs.select("doc_id", "text"))
    return texts.select("doc_id", toxicity("text", model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return rows scoring below ``threshold``, unchanged. Each is scored only on its own text."""
    return docs.filter(toxicity("text", model) < threshold)


def _find_cues(examples: DataFrame) -> np.ndarray:
    """Select the feature hashes associated with toxicity. The hash space bounds the result size.

    A hash that occurs n times in a text contributes log2(1 + n). An isolated use in a clean text
    therefore counts less than heavy use, but repetition in one text cannot get a feature selected.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, 1 << _HASH_BITS), np.int32)
        clean, toxic, n_toxic = sums
        for chunk in (
            batch[rows] for batch in batches for rows in iter_chunks(batch["text"])
        ):
            row, feature, value = _build_sparse_features(chunk["text"])
            quantised = np.rint(value / math.log(2) * _STEPS_PER_WEIGHT).astype(
                np.int32
            )
            is_hash = feature < len(clean)
            is_toxic = chunk["label"].to_numpy()[row] == 1
            np.add.at(
                clean, feature[is_hash & ~is_toxic], quantised[is_hash & ~is_toxic]
            )
            np.add.at(toxic, feature[is_hash & is_toxic], quantised[is_hash & is_toxic])
            np.add.at(n_toxic, feature[is_hash & is_toxic], np.int32(1))
        seen = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [seen, *sums[:, seen]], ["cue", "clean", "toxic", "n_toxic"]
        )

    clean, toxic = col("clean"), col("toxic")
    sum_exprs = [F.sum(clean).alias("clean"), F.sum(toxic).alias("toxic")]
    counts = written(
        examples.mapInArrow(
            count_features, "cue bigint, clean int, toxic int, n_toxic int"
        )
        .groupBy("cue")
        .agg(*sum_exprs, F.sum("n_toxic").alias("n_toxic"))
        .withColumns(
            {"clean": clean / _STEPS_PER_WEIGHT, "toxic": toxic / _STEPS_PER_WEIGHT}
        )
    )
    total_clean, total_toxic = (
        1 + (total or 0) for total in counts.agg(*sum_exprs).first()
    )

    def g_test_term(observed: Column, class_total: int) -> Column:
        expected = (clean + toxic) * (class_total / (total_clean + total_toxic))
        return coalesce(2 * observed * log(observed / expected), lit(0.0))

    is_significant = (
        g_test_term(clean, total_clean) + g_test_term(toxic, total_toxic) > _MIN_G
    )
    has_min_lift = toxic / total_toxic > _MIN_LIFT * clean / total_clean
    selected = counts.filter(
        is_significant & has_min_lift & (col("n_toxic") >= _MIN_TOXIC_TEXTS)
    )
    return np.sort(selected.select("cue").toArrow()["cue"].to_numpy())


def _vectors(examples: DataFrame, selected_hashes: Broadcast[np.ndarray]) -> DataFrame:
    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_chunks(batch["text"])
        ):
            row, feature, value = _build_sparse_features(
                chunk["text"], selected_hashes.value
            )
            offsets = sizes_to_offsets(np.bincount(row))
            sparse = {
                "type": np.zeros(len(chunk), np.int8),
                "size": np.full(len(chunk), len(selected_hashes.value) + 1, np.int32),
                "indices": to_list_array(feature.astype(np.int32), offsets),
                "values": to_list_array(value, offsets),
            }
            features = pa.record_batch(sparse).to_struct_array()
            yield pa.record_batch({"label": chunk["label"], "features": features})

    schema = StructType().add("label", "integer").add("features", VectorUDT())
    return examples.mapInArrow(vectorise, schema)


def _build_sparse_features(
    texts: pa.Array, hashes: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a sparse feature matrix in COO format (rows, columns, values), with one row per text.

    Columns hold the log count of each hash in ``hashes``, or of every hash if it is None. The last
    column holds the length feature.
    """
    vocabulary, codes, offsets = split_words(pc.utf8_lower(texts))
    n_words = np.diff(offsets)
    width = 1 + (1 << _HASH_BITS if hashes is None else len(hashes))
    row_starts = np.arange(len(texts)) * width
    word_row_starts = np.repeat(row_starts, n_words)
    flat_indices = [row_starts + width - 1]
    for columns in _hash_words_and_stems(vocabulary):
        if hashes is not None:
            positions = np.searchsorted(hashes, columns)
            columns = np.where(
                np.append(hashes, -2)[positions] == columns, positions, -1
            )
        has_feature = (columns >= 0)[codes]
        flat_indices.append(word_row_starts[has_feature] + columns[codes[has_feature]])
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    row, feature = np.divmod(flat_indices, width)
    return (
        row,
        feature,
        np.log1p(np.where(feature == width - 1, n_words[row] / 50, counts)),
    )


def _hash_words_and_stems(words: pa.Array) -> Iterator[np.ndarray]:
    """Yield the word hashes, then the hashes for each stem length (-1 if a word is too short)."""
    data, offsets = to_utf8(words)
    starts, lengths = offsets[:-1], np.diff(offsets)
    mixed = (group_positions(lengths)[1] << 8 | data) * 0x2545F4914F6CDD1D
    prefix_sums = sizes_to_offsets((mixed ^ mixed >> 29) * 0x2545F4914F6CDD1D)
    for salt, size in enumerate([lengths, *_STEM_BYTES]):
        sums = prefix_sums[starts + np.minimum(size, lengths)] - prefix_sums[starts]
        yield np.where(lengths >= size, ((sums >> 32) + salt) % (1 << _HASH_BITS), -1)
