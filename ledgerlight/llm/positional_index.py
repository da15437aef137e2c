"""Build a positional inverted index of a corpus and run phrase and proximity queries against it.

The index is a document-partitioned table, as in a search engine. Each row is a shard covering a few
megabytes of text and holds its ``documents``, its ``terms`` and the ``positions`` of each term.
This distributes the postings of even the most frequent term evenly, and neither indexing nor
searching shuffles them. For better compression, positions are delta-encoded across the whole shard
as 32-bit little-endian integers with wraparound.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, monotonically_increasing_id

from ledgerlight.llm.documents import (
    ROW_KEY_TYPE,
    prepare_for_python_workers,
    row_key,
    sanitize_text,
)
from ledgerlight.llm.text_arrays import (
    iter_chunks,
    from_utf8,
    to_list_array,
    group_positions,
    sizes_to_offsets,
    runs,
    split_words,
    to_utf8,
)
from ledgerlight.runtime import make_temp_path, written

INDEX_SCHEMA = f"""
    documents array<struct<row: bigint, row_key: {ROW_KEY_TYPE}, n_words: bigint>>,
    terms array<string>, positions array<binary>"""
MATCH_SCHEMA = (
    "row bigint, doc_id bigint, passage bigint, offset int, start bigint, end bigint"
)

_BLOCK_SCHEMA = pa.schema(
    {"passage": pa.int64(), "text": pa.string(), "offsets": pa.list_(pa.int32())}
)

# Rows are large, so the Parquet writer must check its buffer size after every row.
_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
_CANDIDATES_PER_BATCH = 1 << 19
_TERMS_PER_BATCH = 1 << 20


def build_index(
    docs: DataFrame, path: str | None = None, shard_bytes: int = 4 << 20
) -> DataFrame:
    """Index every word of every text, write the postings to a new table and return it.

    Texts are tokenized with ``split_words``. Every input row gets a unique ``row`` id, including
    duplicates and rows with a null id. A null text has no words. A text longer than ``shard_bytes``
    gets its own shard. Texts are never truncated, other columns are ignored, and empty input
    returns no rows.
    """

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_chunks(batch["text"], shard_bytes):
                yield _build_shard(batch[rows])

    spark = docs.sparkSession
    texts = prepare_for_python_workers(docs.select("doc_id", "text"))
    path = path or make_temp_path(spark, "index")
    texts.select(
        monotonically_increasing_id().alias("row"),
        row_key(texts).alias("row_key"),
        sanitize_text().alias("text"),
    ).mapInArrow(build_shards, INDEX_SCHEMA).write.options(**_WRITE_OPTIONS).parquet(
        path
    )
    return spark.read.schema(INDEX_SCHEMA).parquet(path)


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return ``row``, ``row_key`` and ``n_words`` for each document without reading postings."""
    return index.select(inline("documents"))


def find_phrases(
    index: DataFrame, phrases: DataFrame, slop: int = 0, block_chars: int = 16 << 20
) -> DataFrame:
    """Return ``row``, ``doc_id``, ``phrase``, ``start`` and ``end`` for every ``phrase`` match.

    Positions are word offsets. Words must appear in order, with at most ``slop`` intervening words
    in total; each start is reported once, with its earliest end. Phrases are deduplicated, and a
    phrase with no words matches nothing. See ``find_windows`` for ``block_chars``.
    """
    distinct_phrases = phrases.select(sanitize_text("phrase").alias("text")).distinct()
    passages = written(
        distinct_phrases.withColumn("passage", monotonically_increasing_id())
    )
    queries = passages.withColumn("offsets", array(lit(0)))
    return (
        find_windows(index, queries, None, slop, block_chars)
        .join(passages, "passage")
        .select("row", "doc_id", col("text").alias("phrase"), "start", "end")
    )


def find_windows(
    index: DataFrame,
    passages: DataFrame,
    window_words: int | None,
    slop: int = 0,
    block_chars: int = 16 << 20,
) -> DataFrame:
    """Search for possibly overlapping windows of longer passages and return ``MATCH_SCHEMA`` rows.

    Matching works as in ``find_phrases``. ``passages`` has a ``passage`` id, its ``text``, and the
    word ``offsets`` at which its windows start. A window spans ``window_words`` words, or the rest
    of the passage if that is shorter or no size is given. Passages are broadcast in blocks of about
    ``block_chars`` characters, with one index scan per block. Each word is broadcast once,
    regardless of how many windows contain it.
    """
    spark = index.sparkSession
    path = make_temp_path(spark, "matches")
    for block in _blocks(passages, block_chars):
        broadcast_block = spark.sparkContext.broadcast(block)
        matches = index.mapInArrow(
            partial(_search_shards, broadcast_block, window_words, slop), MATCH_SCHEMA
        )
        matches.write.mode("append").parquet(path)
        broadcast_block.destroy()
    return spark.read.schema(MATCH_SCHEMA).parquet(path)


def _build_shard(docs: pa.RecordBatch) -> pa.RecordBatch:
    terms, codes, bounds = split_words(docs["text"])
    postings = np.sort(codes.astype(np.int64) << 32 | np.arange(len(codes)))
    deltas = np.diff(postings, prepend=0).astype("<u4")
    list_bounds = 4 * sizes_to_offsets(np.bincount(codes))
    columns = {
        "documents": pa.StructArray.from_arrays(
            [docs["row"], docs["row_key"], pa.array(np.diff(bounds))],
            ["row", "row_key", "n_words"],
        ),
        "terms": terms,
        "positions": from_utf8(deltas, list_bounds, pa.binary()),
    }
    return pa.record_batch(
        {
            name: to_list_array(values, [0, len(values)])
            for name, values in columns.items()
        }
    )


def _blocks(passages: DataFrame, block_chars: int) -> Iterator[pa.RecordBatch]:
    queries = passages.select("passage", sanitize_text().alias("text"), "offsets")
    block, size = [], 0
    for passage in queries.toLocalIterator(prefetchPartitions=True):
        if block and size + len(passage.text) > block_chars:
            yield pa.RecordBatch.from_pylist(block, _BLOCK_SCHEMA)
            block, size = [], 0
        block.append(passage.asDict())
        size += len(passage.text)
    yield pa.RecordBatch.from_pylist(block, _BLOCK_SCHEMA)


def _search_shards(
    block: Broadcast[pa.RecordBatch],
    window_words: int | None,
    slop: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    passage_ids, texts, offset_lists = block.value.columns
    vocabulary, codes, bounds = split_words(texts)
    passage_idx = offset_lists.value_parent_indices().to_numpy()
    offsets = offset_lists.flatten()
    window_starts = np.clip(
        bounds[passage_idx] + offsets.to_numpy(),
        bounds[passage_idx],
        bounds[passage_idx + 1],
    )
    lengths = np.minimum(
        bounds[passage_idx + 1] - window_starts, window_words or len(codes)
    )
    for batch in batches:
        for shard in zip(batch["documents"], batch["terms"], batch["positions"]):
            documents, terms, positions = (cell.values for cell in shard)
            query_terms = (
                pc.index_in(vocabulary, value_set=terms).fill_null(-1).to_numpy()[codes]
            )
            doc_bounds = sizes_to_offsets(documents.field("n_words").to_numpy())
            for window_idx, start, end in _find_occurrences(
                positions, query_terms, window_starts, lengths, slop
            ):
                doc_idx = np.searchsorted(doc_bounds, start, "right") - 1
                matches = {
                    "row": documents.field("row").take(doc_idx),
                    "doc_id": documents.field("row_key").field("doc_id").take(doc_idx),
                    "passage": passage_ids.take(passage_idx[window_idx]),
                    "offset": offsets.take(window_idx),
                    "start": start - doc_bounds[doc_idx],
                    "end": end - doc_bounds[doc_idx],
                }
                yield pa.record_batch(matches).filter(end <= doc_bounds[doc_idx + 1])


def _find_occurrences(
    posting_lists: pa.Array,
    terms: np.ndarray,
    window_starts: np.ndarray,
    lengths: np.ndarray,
    slop: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Search one shard for windows of ``terms``, skipping any with a missing term (negative id)."""
    n_missing = sizes_to_offsets(terms < 0)
    candidates = np.flatnonzero(
        (n_missing[window_starts + lengths] == n_missing[window_starts]) & (lengths > 0)
    )
    for windows in (
        candidates[chunk] for chunk in runs(lengths[candidates], _TERMS_PER_BATCH)
    ):
        window_idx, offset = group_positions(lengths[windows])
        window_terms = terms[window_starts[windows][window_idx] + offset]
        for phrase, start, end in _intersect_postings(
            posting_lists, window_terms, lengths[windows], slop
        ):
            yield windows[phrase], start, end


def _intersect_postings(
    posting_lists: pa.Array, terms: np.ndarray, lengths: np.ndarray, slop: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the phrase indices, starts and ends of the matches in one shard.

    ``terms`` holds the concatenated term ids of all phrases. Candidate starts are the postings of a
    phrase's rarest term minus that term's offset. They are then filtered against the posting lists
    of the other terms, in order of increasing frequency.
    """
    data, byte_bounds = to_utf8(posting_lists)
    positions = np.cumsum(data.view("<u4"), dtype=np.uint32).astype(np.int64)
    list_bounds = byte_bounds // 4
    list_sizes, terms = np.diff(list_bounds), terms.astype(np.int64)
    # Pack the term id into the upper 32 bits so that all posting lists form one sorted array.
    postings = np.repeat(np.arange(len(list_sizes)) << 32, list_sizes) | positions
    postings = np.append(postings, 1 << 62)

    def find_next_position(term_idx: np.ndarray, position: np.ndarray) -> np.ndarray:
        base = terms[term_idx] << 32
        return postings[np.searchsorted(postings, base | position)] - base

    (term_to_phrase, offset), first_term_idx = (
        group_positions(lengths),
        sizes_to_offsets(lengths)[:-1],
    )
    by_frequency = np.lexsort((list_sizes[terms], term_to_phrase))
    rarest = by_frequency[first_term_idx]
    for chunk in runs(list_sizes[terms[rarest]] * (slop + 1), _CANDIDATES_PER_BATCH):
        phrase, posting_idx = group_positions(list_sizes[terms[rarest[chunk]]])
        phrase += chunk.start
        max_start = (
            positions[list_bounds[terms[rarest[phrase]]] + posting_idx]
            - offset[rarest[phrase]]
        )
        starts = max_start[:, None] - np.arange(slop + 1)
        phrase, start = np.divmod(
            np.unique((phrase[:, None] << 32 | starts)[starts >= 0]), 1 << 32
        )
        for rank in range(1, lengths[chunk].max()):
            term_idx = by_frequency[
                first_term_idx[phrase] + np.minimum(rank, lengths[phrase] - 1)
            ]
            within_slop = (
                find_next_position(term_idx, start + offset[term_idx])
                <= start + offset[term_idx] + slop
            )
            phrase = phrase[within_slop]
            start = start[within_slop]

        # With slop, the filter above only guarantees proximity; scan the terms to verify their order.
        end = start
        for step in range(lengths[phrase].max(initial=0)):
            term_idx = first_term_idx[phrase] + np.minimum(step, lengths[phrase] - 1)
            end = np.where(
                step < lengths[phrase], find_next_position(term_idx, end) + 1, end
            )
            within_slop = end - start <= offset[term_idx] + 1 + (slop if step else 0)
            phrase = phrase[within_slop]
            start = start[within_slop]
            end = end[within_slop]
        yield phrase, start, end
