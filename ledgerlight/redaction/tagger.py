"""An entity detector trained on labelled texts, with no dependency on a hosted service.

Training counts co-occurrences of token features and labels in a single Spark aggregation. The
model consists of these counts, which are exact, independent of partitioning, and robust to a
minority of incorrect labels. Tokens are classified by naive Bayes with uniform priors, which
favours recall over precision.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, xxhash64

from ledgerlight.functions.spans import ENTITY_TYPES, filter_valid_spans
from ledgerlight.redaction.entities import iter_chunk_batches
from ledgerlight.redaction.token_features import Tokens

LABELS = ("NONE", *ENTITY_TYPES)

_MODEL_SCHEMA = ", ".join(f"{name} bigint" for name in ("feature", *LABELS))
_MIN_FEATURE_COUNT = 2
_SMOOTHING = 0.5

# A known non-entity word occurs at least this often, with at most this fraction inside entities.
_NON_ENTITY_MIN_COUNT = 10
_NON_ENTITY_MAX_RATIO = 0.02


class EntityTagger:
    """A trained detector, callable on text chunks. Its lookup tables are broadcast once."""

    def __init__(
        self, spark: SparkSession, features: np.ndarray, counts: np.ndarray
    ) -> None:
        totals = counts.sum(axis=1)
        prior = (counts.sum(axis=0) + 1) / (counts.sum() + len(LABELS))
        log_likelihoods = np.log(counts / prior + _SMOOTHING)
        is_non_entity = (totals >= _NON_ENTITY_MIN_COUNT) & (
            counts[:, 0] >= totals * (1 - _NON_ENTITY_MAX_RATIO)
        )
        # Unknown features map to index -1, which selects this extra row of zero weights.
        weights = np.vstack([log_likelihoods, np.zeros(len(LABELS))]).astype(np.float32)
        tables = (pd.Index(features), weights, np.r_[is_non_entity, False])
        self._features, self._votes, self._harmless = map(
            spark.sparkContext.broadcast, tables
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> EntityTagger:
        """Load a model saved by :func:`train_tagger`."""
        model = spark.read.schema(_MODEL_SCHEMA).parquet(path).toArrow()
        counts = np.column_stack([model[label].to_numpy() for label in LABELS])
        return cls(spark, model["feature"].to_numpy(), counts)

    def __call__(self, chunks: Sequence[str]) -> Iterator[tuple[int, str, int, int]]:
        """Yield (chunk index, entity type, begin, end) for each detected entity."""
        tokens = Tokens(chunks)
        candidates = self.doubtful_tokens(tokens)
        scores = sum(
            self._votes.value[self._find(row)] for row in tokens.features(candidates)
        )
        labels = np.zeros(len(tokens.text), np.int64)
        labels[candidates] = scores.argmax(axis=1)

        first = np.flatnonzero(np.diff(labels, prepend=-1))
        last = np.r_[first[1:], len(labels)] - 1
        is_entity = (labels[first] > 0) & np.logical_or.reduceat(~tokens.is_sign, first)
        first, last = first[is_entity], last[is_entity]
        chunk_offsets = tokens.chunk_starts[tokens.chunk[first]]
        return zip(
            tokens.chunk[first].tolist(),
            [LABELS[label] for label in labels[first]],
            (tokens.begin[first] - chunk_offsets).tolist(),
            (tokens.end[last] - chunk_offsets).tolist(),
        )

    def prefilter(self, chunks: Sequence[str]) -> np.ndarray:
        """Flag the chunks that may contain an entity, using only lookups and no scoring.

        A chunk is flagged if any token is ruled out by neither its text nor its shape and context.
        """
        tokens = Tokens(chunks)
        candidates = np.flatnonzero(self._is_unusual(tokens))
        non_entity_masks = [
            self._harmless.value[self._find(row)]
            for row in tokens.features(candidates, 3)[1:]
        ]
        return np.isin(
            np.arange(len(chunks)),
            tokens.chunk[candidates[~np.any(non_entity_masks, axis=0)]],
        )

    def doubtful_tokens(self, tokens: Tokens) -> np.ndarray:
        """Return the indices of tokens to score, skipping chunks of only known non-entity words."""
        is_candidate = self._is_unusual(tokens)
        in_candidate_chunk = (
            np.isin(tokens.chunk, tokens.chunk[is_candidate]) & ~tokens.is_border
        )
        return np.flatnonzero(is_candidate | (tokens.is_sign & in_candidate_chunk))

    def _is_unusual(self, tokens: Tokens) -> np.ndarray:
        return (
            ~tokens.is_sign
            & ~self._harmless.value[self._find(tokens.text.view(np.int64))]
        )

    def _find(self, features: np.ndarray) -> np.ndarray:
        return self._features.value.get_indexer(features)


def split_train_test(
    df: DataFrame, id_col: str, num_folds: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Split rows by ID into training and test sets, holding out one fold for testing."""
    is_test = col(id_col) % num_folds == 0
    return df.filter(~is_test), df.filter(is_test)


def train_tagger(
    df: DataFrame, text: str, labels: str, path: str, max_texts: int = 50_000
) -> EntityTagger:
    """Train on the rows with non-null ``labels``, save the model to ``path`` and return it.

    At most ``max_texts`` distinct labelled texts are sampled by hash. This bounds the size of the
    model, which keeps every feature that occurs at least twice.
    """
    labelled_df = df.filter(isnotnull(labels) & isnotnull(text))
    text_hash = xxhash64(text)
    sampled_hashes_df = (
        labelled_df.select(text_hash.alias("lot"))
        .distinct()
        .orderBy("lot")
        .limit(max_texts)
    )
    train_df = labelled_df.filter(
        text_hash <= sampled_hashes_df.agg(F.max("lot")).scalar()
    ).select(col(text).alias("text"), filter_valid_spans(text, labels).alias("spans"))
    label_count_exprs = [
        f"sum(if(label = {i}, times, 0)) AS {name}" for i, name in enumerate(LABELS)
    ]
    counts_df = (
        train_df.mapInArrow(
            _count_features, "feature bigint, label bigint, times bigint"
        )
        .groupBy("feature")
        .agg(F.sum("times").alias("seen"), *map(expr, label_count_exprs))
        .filter(col("seen") >= _MIN_FEATURE_COUNT)
    )
    counts_df.select("feature", *LABELS).write.parquet(path)
    return EntityTagger.load(df.sparkSession, path)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].to_pylist()
        char_labels = list(map(_label_characters, texts, batch["spans"].to_pylist()))
        for text_indices, offsets, chunks in iter_chunk_batches(texts):
            tokens = Tokens(chunks)
            flat_labels = np.zeros(tokens.chunk_starts[-1], np.uint8)
            for text_idx, offset, chunk, start in zip(
                text_indices, offsets, chunks, tokens.chunk_starts
            ):
                flat_labels[start : start + len(chunk)] = char_labels[text_idx][
                    offset : offset + len(chunk)
                ]
            token_indices = np.flatnonzero(~tokens.is_border)
            features = tokens.features(token_indices)
            labels = flat_labels[tokens.begin[token_indices]]
            for label in np.unique(labels).tolist():
                unique_features, counts = np.unique(
                    features[:, labels == label], return_counts=True
                )
                yield pa.record_batch(
                    {
                        "feature": unique_features,
                        "label": np.full(len(counts), label),
                        "times": counts,
                    }
                )


def _label_characters(text: str, spans: Sequence[dict]) -> np.ndarray:
    """Return each character's label index. Overlaps take the highest, regardless of span order."""
    char_labels = np.zeros(len(text), np.uint8)
    for span in spans:
        span_labels = char_labels[span["begin_offset"] : span["end_offset"]]
        np.maximum(span_labels, LABELS.index(span["entity_type"]), out=span_labels)
    return char_labels
