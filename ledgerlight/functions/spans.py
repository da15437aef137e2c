"""Replace entity spans with typed redaction markers.

A span is a ``struct<entity_type, begin_offset, end_offset>``. Offsets are zero-based code point
positions, and the end is exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from ledgerlight.functions.columns import let

# PII entity types that are replaced with a marker. Regex masking handles the other types.
ENTITY_TYPES = (
    "NAME",
    "ADDRESS",
    "DATE_TIME",
    "AGE",
    "USERNAME",
    "PASSWORD",
    "IP_ADDRESS",
    "BANK_ACCOUNT_NUMBER",
    "PASSPORT_NUMBER",
    "DRIVER_ID",
    "AWS_ACCESS_KEY",
    "MAC_ADDRESS",
)

# Seeking to an offset in UTF-8 requires a scan from the start. Splitting the text into blocks
# first keeps the cost linear for long strings with many spans.
_BLOCK_SIZE = 1024


def filter_valid_spans(text: str, spans: str) -> Column:
    """Return the non-empty spans that have a supported entity type and lie within the text."""
    return expr(_filter_valid_spans_sql(text, spans))


def with_markers(text: str, spans: str) -> Column:
    """Replace each valid span with ``[REDACTED:TYPE]`` and return ``struct<text, found>``.

    Overlapping spans are merged and take the type of the earliest span, with ties broken by
    longest span, then alphabetically by type. Adjacent spans are not merged.
    """
    return expr(redact_spans_sql(text, spans))


def redact_spans_sql(text: str, spans: str) -> str:
    """Build the SQL for :func:`with_markers`, for use inside lambdas."""
    sorted_spans = f"""sort_array(transform({_filter_valid_spans_sql(text, spans)}, _span -> named_struct(
        'start', _span.begin_offset, 'minus_end', -_span.end_offset, 'kind', _span.entity_type)))"""
    end_offsets = (
        "concat(array(0), sort_array(transform(_sorted, _span -> -_span.minus_end)))"
    )
    # With start and end offsets sorted separately, a span begins a new marker exactly when all
    # preceding spans have ended at or before its start.
    marker_starts = """filter(
        transform(_sorted, (_span, _i) -> named_struct(
            'gap', _ends[_i], 'start', _span.start, 'kind', _span.kind)),
        _span -> _span.gap <= _span.start)"""
    blocks = f"regexp_extract_all({text}, '(?s).{{1,{_BLOCK_SIZE}}}', 0)"
    segment = f"{_substring_sql('_span.gap', '_span.start')} || '[REDACTED:' || _span.kind || ']'"
    tail = _substring_sql("element_at(_ends, -1)", f"size(_blocks) * {_BLOCK_SIZE}")
    result = f"""named_struct(
        'text', array_join(transform(_openers, _span -> {segment}), '') || {tail},
        'found', _openers.kind)"""
    redacted = let(
        "_ends",
        end_offsets,
        let("_openers", marker_starts, let("_blocks", blocks, result)),
    )
    unchanged = f"named_struct('text', {text}, 'found', CAST(array() AS array<string>))"
    return let(
        "_sorted", sorted_spans, f"if(size(_sorted) > 0, {redacted}, {unchanged})"
    )


def _filter_valid_spans_sql(text: str, spans: str) -> str:
    is_valid = f"""_span.entity_type IN {ENTITY_TYPES} AND 0 <= _span.begin_offset
        AND _span.begin_offset < _span.end_offset AND _span.end_offset <= _length"""
    return let("_length", f"length({text})", f"filter({spans}, _span -> {is_valid})")


def _substring_sql(start: str, end: str) -> str:
    first_block = f"int(({start}) DIV {_BLOCK_SIZE})"
    last_block = f"int(({end}) DIV {_BLOCK_SIZE})"
    block_text = f"array_join(slice(_blocks, {first_block} + 1, {last_block} - {first_block} + 1), '')"
    return (
        f"substring({block_text}, ({start}) % {_BLOCK_SIZE} + 1, ({end}) - ({start}))"
    )
