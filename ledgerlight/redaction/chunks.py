"""Split long texts into chunks that fit an entity detector's input limit."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    lit,
    octet_length,
    posexplode,
    struct,
    when,
)

# Maximum size of a chunk passed to a detector, in UTF-8 bytes.
MAX_CHUNK_BYTES = 4500

_CHUNK_LIST_TYPE = pa.list_(
    pa.struct([("begin_offset", pa.int32()), ("chunk", pa.string())])
)


def chunk_documents(
    df: DataFrame, text: str, max_bytes: int = MAX_CHUNK_BYTES
) -> DataFrame:
    """Explode a text column into one row per ``chunk``, with ``chunk_no`` and ``begin_offset``.

    Texts are split at the last newline that fits, falling back to a character boundary. Only
    texts longer than ``max_bytes`` are sent from the JVM to the Python UDF.
    """
    if max_bytes < 4:
        raise ValueError(
            "A chunk must have room for any one character, which is 4 bytes."
        )

    def split_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [list(cut(item or "", max_bytes)) for item in texts.to_pylist()],
            _CHUNK_LIST_TYPE,
        )

    text_col = col(text)
    exceeds_limit = octet_length(text_col) > max_bytes
    split_udf = arrow_udf(
        split_texts, "array<struct<begin_offset: int, chunk: string>>"
    )
    single_chunk = array(struct(lit(0).alias("begin_offset"), text_col.alias("chunk")))
    chunks = when(exceeds_limit, split_udf(when(exceeds_limit, text_col))).otherwise(
        single_chunk
    )
    other_cols = df.drop(text).columns
    return (
        df.filter(text_col != "")
        .select(*other_cols, posexplode(chunks).alias("chunk_no", "_piece"))
        .select(*other_cols, "chunk_no", "_piece.*")
    )


def cut(
    text: str, max_bytes: int = MAX_CHUNK_BYTES, breaks: Sequence[bytes] = (b"\n",)
) -> Iterator[tuple[int, str]]:
    """Yield ``(offset, chunk)`` for each non-empty chunk, with offsets in code points.

    ``breaks`` lists the ASCII separators to split on, in priority order. The last byte of the
    separator is dropped at each split.
    """
    data = text.encode()
    start = offset = 0
    while start < len(data):
        end, skipped = _find_chunk_end(data, start, start + max_bytes, breaks)
        chunk = data[start:end].decode()
        if chunk:
            yield offset, chunk
        start = end + skipped
        offset = offset + len(chunk) + skipped


def _find_chunk_end(
    data: bytes, start: int, limit: int, breaks: Sequence[bytes]
) -> tuple[int, int]:
    if limit >= len(data):
        return len(data), 0
    for separator in breaks:
        if (pos := data.rfind(separator, start, limit + 1)) >= 0:
            return pos + len(separator) - 1, 1
    while data[limit] & 0xC0 == 0x80:
        limit -= 1
    return limit, 0
