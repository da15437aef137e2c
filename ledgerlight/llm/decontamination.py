"""Detect and remove training documents that overlap with a benchmark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from ledgerlight.llm.documents import exclude_by_row_keys, sanitize_text
from ledgerlight.llm.positional_index import (
    build_index,
    find_windows,
    indexed_documents,
)
from ledgerlight.operators.skew import disable_broadcast
from ledgerlight.runtime import written

# A word as tokenized by the index: a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def detect_contamination(
    index: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Check every document in a positional index for matching benchmark windows (word n-grams).

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by any match, counted once), the
    sorted matching ``item_ids``, ``contaminated`` (``n_hit`` is nonzero and at least
    ``min_percent`` percent of ``n_words``) and ``row_key``. A match may contain up to ``slop``
    intervening words.

    Duplicate documents produce duplicate rows. Null or empty text has no words, in either input.
    Items with the same ID count as one. Items with a null ID count towards ``n_hit`` but are not
    listed. An empty benchmark matches nothing, and extra benchmark columns are ignored. Text is
    never truncated, and an empty index gives no rows.
    """
    item_phrases, windows, matches = _search_benchmark_windows(
        index, benchmark, window_words, slop
    )
    return (
        _flag_contaminated_docs(index, matches, min_percent)
        .join(_collect_matched_items(item_phrases, windows, matches), "row", "left")
        .select(
            "row_key.doc_id",
            "n_words",
            "n_hit",
            coalesce("item_ids", array()).alias("item_ids"),
            "contaminated",
            "row_key",
        )
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13, min_percent: int = 5
) -> DataFrame:
    """Return the uncontaminated rows unchanged, evaluating each row on its own full text.

    All columns are preserved, as are rows with null or empty text. Empty input gives no rows.
    """
    index = build_index(docs)
    *_, matches = _search_benchmark_windows(index, benchmark, window_words, slop=0)
    contaminated = _flag_contaminated_docs(index, matches, min_percent).filter(
        "contaminated"
    )
    return exclude_by_row_keys(docs, written(contaminated.select("row_key")))


def _search_benchmark_windows(
    index: DataFrame, benchmark: DataFrame, window_words: int, slop: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each item's window phrases, the distinct windows, and their matches in the index.

    Each window is keyed by its first ``(passage, offset)``, so it is searched for only once even if
    many items contain it. Those items are not collected: ``sharers`` is a 128-bit digest of their
    set of IDs. An item shorter than ``window_words`` forms a single window.
    """
    passage_id = monotonically_increasing_id().alias("passage")
    items = written(
        benchmark.select(passage_id, "item_id", sanitize_text().alias("text"))
    )
    words = col("words")
    starts = sequence(lit(1), greatest(size(words) - window_words + 1, lit(1)))
    phrases = transform(
        starts, lambda pos: array_join(F.slice(words, pos, window_words), " ")
    )
    item_phrases = (
        items.withColumn("words", regexp_extract_all("text", lit(WORD_PATTERN), 0))
        .filter(size(words) > 0)
        .select("passage", "item_id", posexplode(phrases).alias("offset", "phrase"))
        .groupBy("phrase", "item_id")
        .agg(F.min(struct("passage", "offset")).alias("first"))
    )
    digest = array(*(bit_xor(xxhash64(lit(salt), "item_id")) for salt in range(2)))
    windows = written(
        item_phrases.groupBy("phrase")
        .agg(F.min("first").alias("first"), digest.alias("sharers"))
        .select("first.*", "phrase", "sharers")
    )
    offsets = windows.groupBy("passage").agg(collect_list("offset").alias("offsets"))
    return (
        item_phrases,
        windows,
        find_windows(index, offsets.join(items, "passage"), window_words, slop),
    )


def _flag_contaminated_docs(
    index: DataFrame, matches: DataFrame, min_percent: int
) -> DataFrame:
    spans = sort_array(collect_set(struct("start", "end")))
    hits = matches.groupBy("row").agg(_count_covered_words(spans).alias("n_hit"))
    n_hit = coalesce("n_hit", lit(0))
    is_contaminated = (n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))
    doc_hits = indexed_documents(index).join(hits, "row", "left")
    return doc_hits.withColumns({"n_hit": n_hit, "contaminated": is_contaminated})


def _collect_matched_items(
    item_phrases: DataFrame, windows: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return the matching ``item_ids`` for each ``row``.

    Windows shared by the same set of items are deduplicated before joining to those items.
    Otherwise, an instruction prefix common to all items would fan out to one row per window and
    item for every document that contains it.
    """
    representatives = windows.groupBy("sharers").agg(F.min("phrase").alias("phrase"))
    group_items = item_phrases.join(
        disable_broadcast(representatives), "phrase"
    ).select("sharers", "item_id")
    return (
        matches.join(windows, ["passage", "offset"])
        .groupBy("row")
        .agg(collect_set("sharers").alias("quoted"))
        .select("row", explode("quoted").alias("sharers"))
        .join(written(group_items), "sharers")
        .groupBy("row")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )


def _count_covered_words(sorted_spans: Column) -> Column:
    def build_state(total: Column, max_end: Column) -> Column:
        return struct(
            total.cast("bigint").alias("total"), max_end.cast("bigint").alias("reach")
        )

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        return build_state(
            acc["total"] + max_end - greatest(acc["reach"], span["start"]), max_end
        )

    return aggregate(sorted_spans, build_state(lit(0), lit(0)), merge_span)["total"]
