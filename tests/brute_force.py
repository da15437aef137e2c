"""Brute-force reference implementations in plain Python, used to verify the Spark results."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from typing import Any

from ledgerlight.functions.spans import ENTITY_TYPES

UNICODE_SPACES = "".join(
    map(
        chr,
        [
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
            0xFEFF,
        ],
    )
)

# Regex for each PII category, in the order masking is applied.
PII_PATTERNS = {
    "credit_card": r"\b\d{4}([\s-]?\d{4}){3}\b",
    "iban": r"\b[A-Z]{2}\d{2}[A-Z0-9]{11,30}\b",
    "ssn": r"\b\d{3}-\d{2}-\d{4}\b",
    "email": r"\b[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\b",
    "phone": r"\+\d{1,3}[\s.-]?\d[\s.-]?\d{3,4}[\s.-]?\d{3,4}\b",
}


def mask(
    text: str | None,
    categories: list[str] | None = None,
    raw_values: list[str] | None = None,
) -> str | None:
    """Mask PII in a text, recording each masked match in ``categories`` and ``raw_values``."""
    for category, regex in PII_PATTERNS.items() if text else ():
        pattern = re.compile(regex.replace(r"\s", r"\s" + UNICODE_SPACES), re.ASCII)
        for match in reversed(list(pattern.finditer(text))):
            replacement = _mask_match(category, match[0])
            if replacement:
                text = text[: match.start()] + replacement + text[match.end() :]
                if categories is not None:
                    categories.append(category)
                if raw_values is not None:
                    raw_values.append(match[0])
    return text


def mask_all(value: Any, categories: list[str]) -> Any:
    """Recursively mask strings in a nested value. Tuples are map entries; keys are not masked."""
    match value:
        case str():
            return mask(value, categories)
        case dict():
            return {key: mask_all(item, categories) for key, item in value.items()}
        case list():
            return [mask_all(item, categories) for item in value]
        case (key, item):
            return key, mask_all(item, categories)
    return value


def extract_strings(value: Any) -> list[str]:
    """Return the string values of a parsed JSON document, in document order."""
    if isinstance(value, (dict, list)):
        items = value.values() if isinstance(value, dict) else value
        return [text for item in items for text in extract_strings(item)]
    return [value] if isinstance(value, str) else []


def totals(categories: list[str]) -> tuple[int, str]:
    """Return the mask count and the distinct categories, formatted as in the reports."""
    return len(categories), ",".join(sorted(set(categories)))


def valid_labels(
    text: str | None, spans: list[dict] | None
) -> list[tuple[int, int, str]]:
    """Return ``(begin, end, entity_type)`` for each valid span."""
    complete_spans = [
        span for span in spans or [] if span and None not in span.values()
    ]
    labels = [
        (s["begin_offset"], s["end_offset"], s["entity_type"]) for s in complete_spans
    ]
    length = len(text or "")
    return [
        (a, b, kind)
        for a, b, kind in labels
        if kind in ENTITY_TYPES and 0 <= a < b <= length
    ]


def mark(
    text: str | None, spans: list[dict] | None, entity_types: list[str]
) -> str | None:
    """Replace spans with redaction markers, scanning one character at a time."""
    labels = valid_labels(text, spans)
    interior_positions = {
        pos for begin, end, _ in labels for pos in range(begin + 1, end)
    }
    starts = {begin for begin, _, _ in labels}
    parts = []
    for pos, char in enumerate(text or ""):
        if pos in interior_positions:
            continue
        if pos in starts:
            entity_types.append(
                min((-end, kind) for begin, end, kind in labels if begin == pos)[1]
            )
            char = f"[REDACTED:{entity_types[-1]}]"
        parts.append(char)
    return text and "".join(parts)


def split_chunks(text: str | None, max_bytes: int) -> list[tuple[int, str]]:
    """Split a text into ``(offset, text)`` chunks by checking every candidate length."""
    chunks, offset, remaining = [], 0, text or ""
    while len(remaining.encode()) > max_bytes:
        max_chars = len(remaining.encode()[:max_bytes].decode(errors="ignore"))
        newlines = [
            length for length in range(max_chars + 1) if remaining[length] == "\n"
        ]
        length, step = (
            (newlines[-1], newlines[-1] + 1) if newlines else (max_chars, max_chars)
        )
        chunks.append((offset, remaining[:length]))
        offset, remaining = offset + step, remaining[step:]
    return [chunk for chunk in [*chunks, (offset, remaining)] if chunk[1]]


def json_or_none(text: str | None) -> Any:
    """Parse a JSON string, returning None if it is missing or invalid."""
    try:
        return json.loads(text or "")
    except ValueError:
        return None


def iter_json_objects(node: Any, path: tuple = ()) -> Iterator[tuple[tuple, dict]]:
    """Yield ``(path, object)`` for each JSON object, where the path holds keys and indexes."""
    if isinstance(node, dict):
        yield path, node
    if isinstance(node, (dict, list)):
        for key, item in node.items() if isinstance(node, dict) else enumerate(node):
            yield from iter_json_objects(item, (*path, key))


def extract_typed_fields(mapping: str | None) -> list[tuple[str, str, str]]:
    """Return the top-level key, dotted path and type of each field definition in a mapping."""
    document = json_or_none(mapping)
    objects = dict(iter_json_objects(document))

    def sort_key(path: tuple) -> list[int]:
        return [
            key == "fields" if i % 2 == 0 and i else list(objects[path[:i]]).index(key)
            for i, key in enumerate(path)
        ]

    paths = [
        path
        for path, node in objects.items()
        if all(isinstance(key, str) for key in path)
        and len(path) % 2 == 0
        and path[1:3] == ("mappings", "properties")
        and set(path[4::2]) <= {"properties", "fields"}
        and isinstance(node.get("type"), str)
        and node["type"]
    ]
    return [
        (p[0], ".".join(p[3::2]), objects[p]["type"])
        for p in sorted(paths, key=sort_key)
    ]


def matches_glob(name: str, glob: str) -> bool:
    """Return whether the full name matches a glob whose only wildcard is ``*``."""
    return bool(
        re.fullmatch(".*".join(map(re.escape, glob.split("*"))), name, re.DOTALL)
    )


def _mask_match(category: str, value: str) -> str | None:
    digits = "".join(re.findall("[0-9]", value))
    if category == "credit_card":
        luhn_digits = "".join(
            str(int(digit) * (2 - i % 2)) for i, digit in enumerate(digits)
        )
        sep = next(candidate for candidate in ("-", " ", "") if candidate in value)
        return (
            None
            if sum(map(int, luhn_digits)) % 10
            else sep.join(["****"] * 3 + [digits[12:]])
        )
    return {
        "iban": f"{value[:4]}****{value[-4:]}",
        "ssn": "***-**-****",
        "email": f"{value[0]}***{value[value.find('@'):]}",
        "phone": f"+{digits[:2]}***{digits[-2:]}",
    }[category]
