"""Read and write web archives (WARC, ISO 28500) as DataFrames with one binary ``record`` per row.

A record consists of its header and content block, without the two trailing line breaks.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from itertools import groupby
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

_BLANK_LINE_RE = re.compile(rb"\n\r?\n")
_HEADER_FOLD_RE = re.compile(r"\r?\n[ \t]+")
_CHUNK_BYTES = 4 << 20
_SEPARATOR = "\r\n\r\n"
_RECORD_SCHEMA = "file string, number bigint, record binary"


class Message(NamedTuple):
    """A WARC record or HTTP message, with a start line, ordered header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    def by_name(self) -> dict[str, str]:
        """Return the first value of each header field, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.fields)}


def parse_message(data: bytes) -> Message:
    """Parse arbitrary bytes, splitting at the first blank line. Replace invalid header UTF-8."""
    raw_header, *body = _BLANK_LINE_RE.split(data, maxsplit=1)
    header = raw_header.decode("utf-8", "replace")
    if "\n " in header or "\n\t" in header:
        header = _HEADER_FOLD_RE.sub(" ", header)
    first_line, *lines = header.split("\n")
    split_lines = (line.partition(":") for line in lines)
    fields = [
        (name.strip(), value.strip()) for name, colon, value in split_lines if colon
    ]
    return Message(first_line.strip(), fields, body[0] if body else b"")


def format_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialise a WARC 1.1 record, omitting null or empty fields and adding ``Content-Length``."""
    lines = [
        f"{name}: {' '.join(value.splitlines())}"
        for name, value in fields.items()
        if value
    ]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return header.encode() + block


def digest(data: bytes) -> str:
    """Return the conventional WARC digest: Base32-encoded SHA-1 with an algorithm prefix."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(labelled_digest: str | None, data: bytes) -> bool | None:
    """Verify a hex or Base32 digest. Return None if it is missing or its algorithm is unknown."""
    algorithm, _, expected = (
        (labelled_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    if len(expected) == 2 * len(actual) and not expected.endswith("="):
        return expected == actual.hex()
    return expected.rstrip("=") == base64.b32encode(actual).decode().lower().rstrip("=")


def parse_content_length(fields: Mapping[str, str]) -> int | None:
    """Return ``Content-Length`` from ``Message.by_name`` fields, or None if missing or invalid."""
    value = fields.get("content-length", "")
    return int(value) if value.isdecimal() and len(value) < 19 else None


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped archives into ``file``, ``number`` and ``record`` columns.

    A task holds one raw file in memory and decompresses it a few megabytes at a time. Invalid bytes
    between records are skipped. Truncated records are returned as they are, and a null record marks
    the point at which decompression failed.
    """
    return read_archive_files(spark, path).mapInArrow(split_archives, _RECORD_SCHEMA)


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``path`` and raw ``content`` of each file."""
    return spark.read.format("binaryFile").load(path).select("path", "content")


def split_archives(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert batches from ``read_archive_files`` into ``read_warc`` rows within a task."""
    for file, content in (row for batch in files for row in zip(*batch.columns)):
        yield from _iter_record_batches(
            file.as_py(), pa.BufferReader(content.as_buffer())
        )


def read_large_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read ``.gz`` archives of any size, such as public crawls, with the ``read_warc`` schema.

    Spark decompresses each file in one task and streams it in order, split at blank lines, so no
    file is fully loaded into memory. Unlike ``read_warc``, this fails on decompression errors. It
    also rejects other file extensions, since Spark might split those files mid-record.
    """

    def split_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for file, chunks in groupby(rows, lambda row: row[0].as_py()):
            if not file.endswith(".gz"):
                raise ValueError(f"{file} does not end in .gz.")
            yield from _iter_record_batches(
                file, _ChainedStream(chunk.as_py() for _, chunk in chunks)
            )

    chunk = concat(lit(_SEPARATOR.encode()), col("value").cast("binary")).alias("piece")
    chunks = spark.read.text(path, lineSep=_SEPARATOR).select(
        "_metadata.file_path", chunk
    )
    return chunks.mapInArrow(split_records, _RECORD_SCHEMA)


def write_warc(
    records: DataFrame, path: str, compress: bool = False, records_per_file: int = 5_000
) -> None:
    """Write non-null records to a new directory of WARC files.

    Spark's built-in writer commits the files, so task retries do not produce duplicates.
    """
    raw = records.dropna(subset="record").select(col("record").cast("string"))
    writer = raw.write.option("maxRecordsPerFile", records_per_file)
    writer = writer.option("zlib.compress.level", "BEST_SPEED")
    writer.text(path, compression="gzip" if compress else "none", lineSep=_SEPARATOR)


class _ChainedStream(io.RawIOBase):
    """A readable stream over an iterator of non-empty byte chunks."""

    def __init__(self, pieces: Iterator[bytes]) -> None:
        self._pieces, self._rest = pieces, memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        remaining = self._rest or memoryview(next(self._pieces, b""))
        size = min(len(buffer), len(remaining))
        buffer[:size], self._rest = remaining[:size], remaining[size:]
        return size


def _iter_record_batches(file: str, content: io.RawIOBase) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"file": pa.string(), "number": pa.int64(), "record": pa.binary()}
    )
    rows, batch_bytes = [], 0
    for number, record in enumerate(_iter_records(content)):
        rows.append({"file": file, "number": number, "record": record})
        if (batch_bytes := batch_bytes + len(record or b"")) >= _CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _iter_records(content: io.RawIOBase) -> Iterator[bytes | None]:
    stream = io.BufferedReader(content, 1 << 16)
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream, mode="rb")
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                lines = [line]
                while lines[-1].strip(b"\r\n"):
                    lines.append(stream.readline())
                header = b"".join(lines)
                yield header + _read_in_chunks(
                    stream, parse_content_length(parse_message(header).by_name()) or 0
                )
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None


def _read_in_chunks(stream: BinaryIO, size: int) -> bytes:
    """Read up to ``size`` bytes in chunks, so a corrupt length cannot cause a huge allocation."""
    chunks = []
    while size and (chunk := stream.read(min(size, _CHUNK_BYTES))):
        chunks.append(chunk)
        size -= len(chunk)
    return b"".join(chunks)
