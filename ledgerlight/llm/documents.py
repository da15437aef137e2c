"""Shared text and row-key utilities for operators on document tables.

A document table has ``doc_id`` and ``text`` columns. Operators only read other columns when asked
to, so additional columns can have any name. IDs may be null or duplicated, so per-row results are
joined back on a ``row_key`` that also includes a hash of the text.
"""

from __future__ import annotations

import codecs

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    broadcast,
    coalesce,
    collect_list,
    concat,
    decode,
    encode,
    length,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ledgerlight.functions.columns import ColumnOrName, to_column, quoted
from ledgerlight.operators.skew import is_broadcastable, disable_broadcast
from ledgerlight.runtime import repartition_if_needed, written
from ledgerlight.sources.tables import read_table

ROW_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a table from a directory containing one ``NAME.parquet`` per table."""
    return read_table(spark, data_dir, table, as_stored=True)


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Normalize text for all operators: nulls become empty, and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(to_column(text).cast("string"), lit("")))


def row_key(docs: DataFrame) -> Column:
    """Return a non-null join key shared only by rows with the same ID and text."""
    return struct(docs["doc_id"], xxhash64(docs["text"])).cast(ROW_KEY_TYPE)


def prepare_for_python_workers(texts: DataFrame) -> DataFrame:
    """Repartition as needed to use all cores, and limit the Arrow batch size for Python workers.

    Several copies of each batch are held off-heap. If the session has no batch size limit, this
    sets one just under 8 MiB, which does not affect results.
    """
    if texts.sparkSession.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        texts.sparkSession.conf.set(_ARROW_BATCH_BYTES_CONF, 8_000_000)
    return repartition_if_needed(texts)


def with_join_hint(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the row count allows it, otherwise a shuffle join.

    Expects a materialized table with narrow rows. AQE can split skewed partitions in a shuffle join
    between two materialized tables.
    """
    return broadcast(df) if is_broadcastable(df) else disable_broadcast(df)


def filter_by_row_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is in the materialized table ``keys``."""
    return _match(docs, keys, "left_semi")


def exclude_by_row_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is not in the materialized table ``keys``."""
    return _match(docs, keys, "left_anti")


def replace_spans(
    docs: DataFrame, spans: DataFrame, marker: str, length_col: str | None = None
) -> DataFrame:
    """Replace each ``(row_key, start, end)`` span in ``text`` with ``marker``.

    Overlapping spans are merged into one marker. If given, ``length_col`` is updated to the length
    of the modified text. All rows and columns are preserved, and rows without spans are unchanged.
    """
    spans = written(spans.select("row_key", "start", "end").distinct())
    sorted_bounds = (
        sort_array(collect_list(bound)).alias(bound) for bound in ("start", "end")
    )
    bounds = spans.groupBy("row_key").agg(*sorted_bounds)
    bounds = (
        broadcast(bounds)
        if is_broadcastable(spans)
        else disable_broadcast(written(bounds))
    )

    # Starts and ends are sorted independently. Keep the text between each end and the next start,
    # unless the spans overlap.
    text = sanitize_text(docs["text"])
    gaps = zip_with(
        array_prepend(bounds["end"], lit(0).cast("bigint")),
        array_append(bounds["start"], length(text).cast("bigint")),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    gap_texts = extract_span_texts(
        text, F.filter(gaps, lambda gap: gap["start"] <= gap["end"])
    )
    replaced_text = array_join(gap_texts, marker)
    columns = {name: docs[quoted(name)] for name in docs.columns}
    for name, value in (("text", replaced_text), (length_col, length(replaced_text))):
        if name in columns:
            columns[name] = when(bounds["row_key"].isNull(), columns[name]).otherwise(
                value
            )
    return docs.join(bounds, row_key(docs) == bounds["row_key"], "left").select(
        *(value.alias(name) for name, value in columns.items())
    )


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Extract the substring for each ``struct<start, end>`` in ``spans``, in linear time.

    ``substring`` rescans a string from the start on every call, so this slices fixed-width UTF-32
    bytes instead.
    """

    def slice_span(utf32: Column, span: Column) -> Column:
        span_bytes = substring(
            utf32, span["start"] * 4 + 1, (span["end"] - span["start"]) * 4
        )
        return decode(concat(lit(codecs.BOM_UTF32_BE), span_bytes), "UTF-32")

    encoded = array(encode(text, "UTF-32"))
    return transform(
        encoded, lambda utf32: transform(spans, lambda span: slice_span(utf32, span))
    )[0]


def _match(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    join_keys = with_join_hint(keys.select("row_key"))
    return docs.join(join_keys, row_key(docs) == join_keys["row_key"], how)
