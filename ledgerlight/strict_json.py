"""Executor-side JSON parsing that preserves key order and supports arbitrary nesting depth."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import partial
from typing import Any

import pyarrow as pa

_WHITESPACE = re.compile(r"[ \t\n\r]*")
_CLOSING_BRACKETS = {list: "]", dict: "}"}

_quote_json = partial(json.dumps, ensure_ascii=False)


def parse_each(texts: pa.Array) -> Iterator[tuple[bool, Any]]:
    """Parse each text as JSON and yield ``(is_valid, value)``, with no depth or size limit.

    Numbers are returned as their source literals, in bytes, to avoid losing precision.
    """
    decoder = json.JSONDecoder(
        parse_int=str.encode, parse_float=str.encode, parse_constant=_reject_constant
    )
    for text in texts.to_pylist():
        try:
            yield True, _parse(text or "", decoder)
        except ValueError:
            yield False, None


def write(
    node: Any,
    serialize_value: Callable[[str], str] = _quote_json,
    serialize_key: Callable[[str], str] = _quote_json,
) -> str:
    """Serialize a parsed value as compact JSON.

    ``serialize_value`` is called on string values in document order, ``serialize_key`` on keys.
    """
    parts, stack = [], [node]
    while stack:
        match node := stack.pop():
            case str():
                parts.append(serialize_value(node))
            case bytes():
                parts.append(node.decode(errors="surrogatepass"))
            case list() | dict() if node:
                is_list = isinstance(node, list)
                stack.append(_CLOSING_BRACKETS[type(node)].encode())
                for key in reversed(range(len(node)) if is_list else node):
                    prefix = "" if is_list else f"{serialize_key(key)}:"
                    stack += [node[key], prefix.encode(errors="surrogatepass"), b","]
                stack[-1] = b"[" if is_list else b"{"
            case _:
                parts.append(json.dumps(node))
    return "".join(parts)


def members(node: Any, *path: str) -> dict[str, Any]:
    """Return the JSON object at ``path`` under ``node``, or an empty dict if there is none."""
    for key in path:
        node = node.get(key) if isinstance(node, dict) else None
    return node if isinstance(node, dict) else {}


def replace_lone_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON escapes allow but UTF-8 cannot encode."""
    if text.isascii():
        return text
    return text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def _parse(text: str, decoder: json.JSONDecoder) -> Any:
    try:
        return decoder.decode(text)
    except RecursionError:
        return _parse_iteratively(text, decoder)


def _parse_iteratively(text: str, decoder: json.JSONDecoder) -> Any:
    """Parse arrays and objects with an explicit stack, using the decoder only for scalars."""
    pos, root = 0, []
    stack: list[Any] = [root]

    def consume(token: str) -> bool:
        nonlocal pos
        pos = _WHITESPACE.match(text, pos).end()
        pos += (matched := text.startswith(token, pos))
        return matched

    while True:
        if isinstance(parent := stack[-1], dict):
            key, pos = (
                decoder.raw_decode(text, pos - 1) if consume('"') else (None, pos)
            )
            if key is None or not consume(":"):
                raise ValueError(f"A member is expected at {pos}.")
        if (value := [] if consume("[") else {} if consume("{") else None) is None:
            value, pos = decoder.raw_decode(text, pos)
        if isinstance(parent, dict):
            parent[key] = value
        else:
            parent.append(value)
        if type(value) in _CLOSING_BRACKETS and not consume(
            _CLOSING_BRACKETS[type(value)]
        ):
            stack.append(value)
            continue
        while len(stack) > 1 and consume(_CLOSING_BRACKETS[type(stack[-1])]):
            stack.pop()
        if len(stack) == 1 and _WHITESPACE.fullmatch(text, pos):
            return root[0]
        if len(stack) == 1 or not consume(","):
            raise ValueError(f"Unexpected text at {pos}.")


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON.")
