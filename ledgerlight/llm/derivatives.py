"""Derive metadata (WAT) and plain-text (WET) records from WARC response records."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerlight.llm.text_arrays import CHUNK_BYTES
from ledgerlight.llm.warc import (
    Message,
    read_archive_files,
    parse_content_length,
    digest,
    digest_matches,
    format_record,
    parse_message,
    split_archives,
)
from ledgerlight.llm.web_pages import Page, decode_chunked_body, with_last_flag

DERIVATIVE_SCHEMA = pa.schema(
    {
        "warc_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "concurrent_to": pa.string(),
        "target_uri": pa.string(),
        "warc_date": pa.string(),
        "block_digest": pa.string(),
        "source_payload_digest": pa.string(),
        "digests_verified": pa.bool_(),
        "problem": pa.string(),
        "segment_number": pa.int32(),
        "record": pa.binary(),
    }
)

_SEGMENT_BYTES = 8 << 20
_CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}


def derive_records(
    records: DataFrame, segment_bytes: int = _SEGMENT_BYTES
) -> DataFrame:
    """Convert each response in the ``record`` column to rows with ``DERIVATIVE_SCHEMA``.

    A ``metadata`` record contains JSON with all of the source's WARC and HTTP headers in order,
    plus its digests, title and links. A ``conversion`` record contains the text of an HTML or
    plain-text payload. Both reference the source ID and each other, and keep the source URI and
    date. IDs are derived deterministically from the source, so duplicate rows produce identical
    records. No shuffle is needed.

    Pages are never truncated. If a page decompresses to more than ``segment_bytes``, the remaining
    text is written to ``continuation`` records, ordered by ``segment_number``.

    ``digests_verified`` is null if the source declares no digest. Truncated, corrupt or undecodable
    responses yield any recoverable text and report the error in ``problem``. Null or unreadable
    records also set ``problem``. Other record types are skipped, other columns are ignored, and
    empty input gives no rows.
    """
    derive = partial(_derive_batches, segment_bytes=segment_bytes)
    return records.select("record").mapInArrow(
        derive, from_arrow_schema(DERIVATIVE_SCHEMA)
    )


def derive_from_archives(
    spark: SparkSession, path: str, segment_bytes: int = _SEGMENT_BYTES
) -> DataFrame:
    """Combine ``read_warc`` and ``derive_records`` in one pass, avoiding a JVM round trip."""

    def derive(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _derive_batches(split_archives(files), segment_bytes)

    return read_archive_files(spark, path).mapInArrow(
        derive, from_arrow_schema(DERIVATIVE_SCHEMA)
    )


def _derive_batches(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for record in (record for batch in batches for record in batch["record"]):
        for row in _derive_from_record(
            parse_message(record.as_py() or b""), segment_bytes
        ):
            rows.append(row)
            if (buffered_bytes := buffered_bytes + len(row["record"])) >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(rows, DERIVATIVE_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, DERIVATIVE_SCHEMA)


def _derive_from_record(
    source: Message, segment_bytes: int
) -> Iterator[dict[str, Any]]:
    warc_headers, error = source.by_name(), None
    if not source.first_line.startswith("WARC/") or "warc-type" not in warc_headers:
        error = "unreadable record"
    elif warc_headers["warc-type"].lower() != "response":
        return
    elif parse_content_length(warc_headers) != len(source.body):
        error = "block differs from its declared length"

    is_http = source.body.startswith(b"HTTP/")
    response = parse_message(source.body) if is_http else Message("", [], source.body)
    payload, is_complete = decode_chunked_body(
        response.body, http_headers := response.by_name()
    )
    if not is_complete or "warc-truncated" in warc_headers:
        error = error or "payload is cut off"
    page = Page(payload, http_headers, segment_bytes)
    provenance = _extract_provenance(source, response, payload)
    source_id = provenance["refers_to"] or digest(repr(source).encode())

    def build_record_id(suffix: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id}#{suffix}').urn}>"

    def build_text_record(
        segment: int | None, block: bytes, total_bytes: int | None
    ) -> dict[str, Any]:
        row = {
            "warc_type": "conversion",
            "record_id": text_id,
            "concurrent_to": metadata_id,
        }
        if segment and segment > 1:
            row |= {
                "warc_type": "continuation",
                "record_id": build_record_id(f"conversion-{segment}"),
            }
            row |= {"origin": text_id, "total": total_bytes}
        segment_fields = {"problem": error or page.problem, "segment_number": segment}
        return _with_warc_record(row | provenance | segment_fields, block)

    metadata_id, text_id, total_bytes, last_record = (
        build_record_id("metadata"),
        build_record_id("conversion"),
        0,
        None,
    )
    for segment, (text, is_last) in enumerate(
        with_last_flag(page.text() if is_http else ()), 1
    ):
        total_bytes += len(block := text.encode())
        if is_last:
            last_record = build_text_record(
                segment if segment > 1 else None, block, total_bytes
            )
        else:
            yield build_text_record(segment, block, None)

    common_fields = {**provenance, "problem": error or page.problem}
    metadata = {
        **common_fields,
        "warc_headers": source.fields,
        "http_status": response.first_line,
        "http_headers": response.fields,
        "payload_bytes": len(payload),
        "title": page.title,
        "links": page.links,
    }
    metadata_row = {
        "warc_type": "metadata",
        "record_id": metadata_id,
        "concurrent_to": last_record and text_id,
    }
    yield _with_warc_record(metadata_row | common_fields, json.dumps(metadata).encode())
    if last_record:
        yield last_record


def _extract_provenance(
    source: Message, response: Message, payload: bytes
) -> dict[str, Any]:
    # Crawlers differ on whether the payload digest is computed before or after transfer decoding.
    warc_headers = source.by_name()
    declared_digest = warc_headers.get("warc-payload-digest")
    checks = {
        digest_matches(warc_headers.get("warc-block-digest"), source.body),
        digest_matches(declared_digest, payload)
        or digest_matches(declared_digest, response.body),
    } - {None}
    return {
        "refers_to": warc_headers.get("warc-record-id"),
        "target_uri": warc_headers.get("warc-target-uri"),
        "warc_date": warc_headers.get("warc-date"),
        "source_payload_digest": declared_digest or digest(payload),
        "digests_verified": all(checks) if checks else None,
    }


def _with_warc_record(row: dict[str, Any], block: bytes) -> dict[str, Any]:
    fields = {
        "WARC-Type": row["warc_type"],
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": row["warc_date"],
        "WARC-Target-URI": row["target_uri"],
        "WARC-Refers-To": row["refers_to"],
        # The WARC standard forbids this field in a conversion record.
        "WARC-Concurrent-To": (
            row["concurrent_to"] if row["warc_type"] == "metadata" else None
        ),
        "WARC-Segment-Number": row.get("segment_number"),
        "WARC-Segment-Origin-ID": row.get("origin"),
        "WARC-Segment-Total-Length": row.get("total"),
        "WARC-Block-Digest": digest(block),
        "WARC-Source-Payload-Digest": row["source_payload_digest"],
        "Content-Type": _CONTENT_TYPES.get(row["warc_type"]),
    }
    headers = {name: str(value) for name, value in fields.items() if value is not None}
    return row | {
        "block_digest": headers["WARC-Block-Digest"],
        "record": format_record(headers, block),
    }
