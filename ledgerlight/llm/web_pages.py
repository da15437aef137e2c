"""Decompress and decode an HTTP payload, and extract the text and links from its HTML."""

from __future__ import annotations

import codecs
import html
import io
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from contextlib import suppress
from itertools import chain, pairwise
from typing import AnyStr

from ledgerlight.llm.warc import parse_content_length

# Hidden elements are not rendered, and block elements start a new line.
HIDDEN_ELEMENTS = "script|style|noscript|template|title"
BLOCK_ELEMENTS = (
    "address|article|aside|blockquote|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|header|"
    "hr|li|main|nav|ol|p|pre|section|table|td|th|tr|ul"
)

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|))*+"""
_MARKUP_RE = re.compile(
    r"(?P<whole><(?:!(?=--).*?(?:--(?=>)|\Z)"
    rf"|(?P<hidden>{HIDDEN_ELEMENTS})(?![\w-]){_ATTRIBUTES_PATTERN}(?<!/)>"
    r"(?P<content>.*?)(?:</(?P=hidden)(?![\w-])[^>]*+|\Z)"
    rf"|a(?P<anchor>\s{_ATTRIBUTES_PATTERN})"
    rf"|/?(?:(?P<block>{BLOCK_ELEMENTS})(?![\w-])|[a-z]){_ATTRIBUTES_PATTERN}"
    r"|[!?/][^>]*+)(?:>|(?P<unfinished>\Z)))",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_CHARSET_RE = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_ENCODING_DECLARATION_RE = re.compile(
    rb"""<(?:meta\s[^<>]*?charset|\?xml\s[^<>]*?encoding)\s*=\s*["']?(?!utf-?16)([\w-]+)""",
    re.IGNORECASE,
)
_BOM_ENCODINGS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}

# Overlap between consecutive chunks, to handle declarations or entities that span a boundary.
_OVERLAP = 1024
_COMPRESSED_CHUNK_BYTES = 16 << 10


class Page:
    """A streaming parser that keeps memory use low even if the payload decompresses to gigabytes.

    ``title``, ``links`` (unresolved) and ``problem`` are final once all text has been consumed.
    If text may have been lost or corrupted, ``problem`` holds the first cause.
    """

    def __init__(
        self, payload: bytes, headers: Mapping[str, str], chunk_bytes: int
    ) -> None:
        self._payload = payload
        self._headers = headers
        self._piece_bytes = chunk_bytes
        self.title: str | None = None
        self.links: list[str] = []
        self.problem: str | None = None

    def text(self) -> Iterator[str]:
        """Yield text chunks in linear time, or nothing if the payload is not HTML or plain text.

        For HTML, only visible text is extracted, with one line per block element.
        """
        media_type = self._headers.get("content-type", "text/html").partition(";")[0]
        match media_type.strip().lower():
            case "text/html" | "application/xhtml+xml":
                return _normalise_text(
                    self._without_markup(self._decoded(self._declared_charsets()))
                )
            case "text/plain":
                return self._decoded(())
        return iter(())

    def _note(self, problem: str) -> None:
        self.problem = self.problem or problem

    def _unpacked(self) -> Iterator[bytes]:
        encoding = self._headers.get("content-encoding", "").lower()
        buffer = bytearray()
        if encoding in ("", "identity") or not self._payload:
            yield self._payload
        elif encoding not in ("gzip", "x-gzip", "deflate"):
            self._note("unknown content encoding")
        else:
            try:
                for chunk in _decompress(self._payload, self._piece_bytes):
                    if len(buffer) + len(chunk) > self._piece_bytes:
                        yield bytes(buffer)
                        buffer.clear()
                    buffer += chunk
            except EOFError:
                self._note("content encoding is cut off")
            except zlib.error:
                self._note("damaged content encoding")
            if buffer or not self.problem:
                yield bytes(buffer)

    def _declared_charsets(self) -> Iterator[str]:
        for prev_chunk, chunk in pairwise(chain([b""], self._unpacked())):
            for declaration in _ENCODING_DECLARATION_RE.finditer(
                prev_chunk[-_OVERLAP:] + chunk
            ):
                yield declaration[1].decode()

    def _decoded(self, body_charsets: Iterable[str]) -> Iterator[str]:
        http_charsets = _CHARSET_RE.findall(self._headers.get("content-type", ""))
        decoder = None
        for chunk, is_last in with_last_flag(self._unpacked()):
            bom_charsets = (
                name for bom, name in _BOM_ENCODINGS.items() if chunk.startswith(bom)
            )
            decoder = decoder or _get_decoder(
                chain(bom_charsets, http_charsets, body_charsets), chunk
            )
            state = decoder.getstate()
            try:
                text = decoder.decode(chunk, is_last)
            except UnicodeError:
                self._note("undecodable bytes")
                decoder.errors = "replace"
                decoder.setstate(state)
                text = decoder.decode(chunk, is_last)
            yield text.encode(errors="replace").decode()

    def _without_markup(self, chunks: Iterator[str]) -> Iterator[str]:
        pending, stride = "", _MARKUP_RE.groups + 1
        for chunk, is_last in with_last_flag(chunks):
            parts, pending = _MARKUP_RE.split(pending + chunk), ""
            if len(parts) > 1 and parts[-2] is not None:
                pending, parts = parts[-stride], parts[:-stride]
                if is_last or len(pending) > self._piece_bytes + 2 * _OVERLAP:
                    self._note("markup never ends" if is_last else "overlong markup")
                    pending = pending[:_OVERLAP] + pending[-_OVERLAP:]
            elif parts[-1].endswith("<") and not is_last:
                pending, parts[-1] = "<", parts[-1][:-1]
            yield self._shown(*(parts[group::stride] for group in range(stride)))

    def _shown(self, texts: list[str], *markup_groups: list[str | None]) -> str:
        """Join the visible text, and record the title and links from the markup capture groups."""
        _, hidden_tags, contents, anchors, blocks, _ = markup_groups
        for name, content in zip(hidden_tags, contents):
            if name and self.title is None and name.lower() == "title":
                self.title = " ".join(html.unescape(content).split())
        for attributes in map(_ATTRIBUTE_RE.findall, filter(None, anchors)):
            hrefs = [
                "".join(value) for name, *value in attributes if name.lower() == "href"
            ]
            self.links += map(html.unescape, hrefs[:1])
        block_text_pairs = zip([None, *blocks], texts)
        return "".join(
            [f"\n{text}" if block else text for block, text in block_text_pairs]
        )


def decode_chunked_body(body: bytes, headers: Mapping[str, str]) -> tuple[bytes, bool]:
    """Decode any chunked transfer encoding, and return the body and whether it is complete.

    A body that is incorrectly labelled as chunked is returned unchanged.
    """
    if "chunked" not in headers.get("transfer-encoding", "").lower():
        return body, len(body) >= (parse_content_length(headers) or 0)
    stream, chunks = io.BytesIO(body), []
    while size_match := re.match(
        rb"([0-9a-fA-F]{1,8})[ \t]*(?:;|\r?\n)", stream.readline()
    ):
        if int(size_match[1], 16) == 0:
            return b"".join(chunks), True
        chunks.append(stream.read(int(size_match[1], 16)))
        stream.readline()
    return (b"".join(chunks), False) if chunks else (body, True)


def with_last_flag(chunks: Iterable[AnyStr]) -> Iterator[tuple[AnyStr, bool]]:
    """Yield ``(chunk, is_last)`` for each chunk."""
    return (
        (chunk, next_chunk is None)
        for chunk, next_chunk in pairwise(chain(chunks, [None]))
    )


def _decompress(payload: bytes, max_chunk_bytes: int) -> Iterator[bytes]:
    """Decompress all members of gzip, zlib or raw deflate data. Raise ``EOFError`` if truncated."""
    is_zlib = (
        payload[0] & 0x0F == zlib.DEFLATED and int.from_bytes(payload[:2]) % 31 == 0
    )
    wbits = (
        zlib.MAX_WBITS | 32
        if is_zlib or payload[:2] == b"\x1f\x8b"
        else -zlib.MAX_WBITS
    )
    stream, compressed = io.BytesIO(payload), b""
    while compressed.strip(b"\0\r\n") or stream.tell() < len(payload):
        inflater = zlib.decompressobj(wbits)
        while not inflater.eof:
            compressed = compressed or stream.read(_COMPRESSED_CHUNK_BYTES)
            chunk = inflater.decompress(compressed, max_chunk_bytes)
            if not (chunk or compressed or inflater.eof):
                raise EOFError
            compressed = (
                inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            )
            yield chunk


def _get_decoder(
    charsets: Iterable[str], first_chunk: bytes
) -> codecs.IncrementalDecoder:
    """Return an incremental decoder for the first usable charset, falling back to UTF-8."""
    for charset in charsets:
        with suppress(LookupError, UnicodeError):
            b"\xff".decode(charset, "replace")
            codecs.getincrementaldecoder(charset)("replace").decode(
                first_chunk[:_OVERLAP]
            )
            return codecs.getincrementaldecoder(charset)()
    return codecs.getincrementaldecoder("utf-8")()


def _normalise_text(chunks: Iterator[str]) -> Iterator[str]:
    """Unescape HTML entities and normalise whitespace, independently of chunk boundaries."""
    pending, separator, last_char = "", "", ""
    for chunk, is_last in with_last_flag(chunks):
        text, pending = pending + chunk, ""
        if not is_last and (entity_start := text.rfind("&", -_OVERLAP)) >= 0:
            text, pending = text[:entity_start], text[entity_start:]
        text = last_char + separator + html.unescape(text)
        lines = (" ".join(line.split()) for line in text.split("\n") if line)
        yield (normalised := "\n".join(filter(None, lines)))[len(last_char) :]
        trailing = text[len(text.rstrip()) :]
        last_char = normalised[-1:]
        separator = "\n" if "\n" in trailing else trailing[:1]
