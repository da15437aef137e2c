"""Exact batch tokenization that encodes each distinct text segment only once.

A segment starts at whitespace or punctuation that follows a word. Byte-level and word-level BPE
never merge across such a boundary, so a text's token ids are the concatenation of its segments'
ids. ``read_tokenizer`` rejects tokenizers that violate this assumption.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ledgerlight.llm.text_arrays import iter_chunks, from_utf8, to_utf8

_REMEMBERED_SEGMENTS = 1_000_000
_BYTES_PER_CALL = 8192

# Latin, Greek and Cyrillic letters, which normalisation never combines with an adjacent letter.
_ALPHABET = [letter for letter in map(chr, range(0x500)) if letter.isalpha()]

_SPACE, _STOP, _LETTER, _VISIBLE, _WIDE, _AHEAD_OF_WIDE_SPACE = (
    1 << bit for bit in range(6)
)
_BYTE_CLASSES = bytes(
    _SPACE * (byte in b" \t\n\r")
    | _STOP * (byte in b'.,!?:;)"#$%&*')
    | _LETTER * bytes([byte]).isalpha()
    | _VISIBLE * (0x20 < byte < 0x7F)
    | _WIDE * (byte > 0x7F)
    # The second-to-last UTF-8 byte of every non-ASCII whitespace character.
    | _AHEAD_OF_WIDE_SPACE * (byte in b"\x80\x81\x9a\xc2")
    for byte in range(256)
)

_PROBE_TEXT = "It's  ready, Dr. McMüller...\n\n\tΟΔΟΣ 12,500.75 (e\u0301)\u00a0 漢字 x.'s a.b!\r\n end "


class Segments(NamedTuple):
    """Text segments and their token ids. Text ``i`` spans segments ``first[i]:first[i + 1]``."""

    texts: pa.Array
    ids: pa.ListArray
    first: np.ndarray


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """Read and validate a ``tokenizers`` JSON file, so executors do not need a local copy."""
    definition = Path(path).read_text(encoding="utf-8")
    encoder = Encoder(definition)
    probe = " ".join([_PROBE_TEXT, *encoder.added_tokens()])
    if (
        encoder.segments(pa.array([probe])).ids.flatten().to_pylist()
        != encoder.ids([probe])[0]
    ):
        raise ValueError(
            f"The tokens of {path} reach across words, which is not supported."
        )
    return definition


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Broadcast a tokenizer and return a function that gets the current worker's encoder.

    Python workers reuse broadcast values across tasks, so the encoder's cache is reused too.
    """
    tokenizer_bc = spark.sparkContext.broadcast({"definition": read_tokenizer(path)})

    def get_encoder() -> Encoder:
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = Encoder(tokenizer_bc.value["definition"])
        return tokenizer_bc.value["encoder"]

    return get_encoder


class Encoder:
    """A tokenizer with a bounded cache of encoded segments."""

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spellings, self._plain_word = self._learn_spellings()
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def added_tokens(self) -> list[str]:
        """Return the added tokens, which encode to a single token in any context."""
        return [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    def ids(self, texts: list[str]) -> list[list[int]]:
        """Encode a small batch of texts directly, without adding special tokens."""
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def segments(self, texts: pa.Array, use_cache: bool = True) -> Segments:
        """Split a chunk of texts into segments and encode them."""
        data, offsets = to_utf8(texts)
        flags = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
        prev_flags = np.roll(flags, 1)
        prev2_flags = np.roll(flags, 2)
        after_visible_multibyte = (prev_flags & _WIDE > 0) & (
            prev2_flags & _AHEAD_OF_WIDE_SPACE == 0
        )
        at_space = (flags & _SPACE > 0) & (
            (prev_flags & _VISIBLE > 0) | after_visible_multibyte
        )
        is_boundary = np.append(
            at_space | (flags & _STOP > 0) & (prev_flags & _LETTER > 0), True
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = from_utf8(data, boundaries)
        dict_encoded = segments.dictionary_encode()
        encode = self._look_up if use_cache else self._encode_any
        ids = encode(dict_encoded.dictionary).take(dict_encoded.indices)
        return Segments(segments, ids, np.searchsorted(boundaries, offsets))

    def _look_up(self, distinct: pa.Array) -> pa.ListArray:
        if len(self._known) > _REMEMBERED_SEGMENTS:
            # Frequent segments tend to be cached early, so evict the newest entries.
            retained = slice(_REMEMBERED_SEGMENTS * 3 // 4)
            self._known, self._known_ids = (
                self._known[retained],
                self._known_ids[retained],
            )
        input_indices = (
            pc.index_in(self._known, value_set=distinct).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        is_miss = cache_indices < 0
        is_plain = np.asarray(pc.match_substring_regex(distinct, self._plain_word))
        for mask, encode in (
            (is_plain, self._encode_words),
            (~is_plain, self._encode_any),
        ):
            misses = distinct.filter(selected := is_miss & mask)
            cache_indices[selected] = len(self._known) + np.arange(len(misses))
            new_ids = [
                encode(misses[rows]) for rows in iter_chunks(misses, _BYTES_PER_CALL)
            ]
            self._known = pa.concat_arrays([self._known, misses])
            self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        return self._known_ids.take(cache_indices)

    def _encode_any(self, segments: pa.Array) -> pa.ListArray:
        return pa.array(self.ids(segments.to_pylist()), self._known_ids.type)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode plain words (single pre-tokens) directly with the model, at a third of the cost."""
        tokenize = self._tokenizer.model.tokenize
        pre_tokens = "\0".join(words.to_pylist()).translate(self._spellings).split("\0")
        ids = [[token.id for token in tokenize(word)] for word in pre_tokens]
        return pa.array(ids, self._known_ids.type)

    def _learn_spellings(self) -> tuple[dict[int, str], str]:
        """Return a translation table from characters to model input, and a plain-word regex."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def build_char_map(characters: Iterable[str], prefix: str) -> dict[str, str]:
            char_map = {}
            for character in characters:
                text = f"{prefix}{character}a"
                text = normalizer.normalize_str(text) if normalizer else text
                match pre_tokenizer.pre_tokenize_str(text):
                    case [(pre_token, _)]:
                        char_map[character] = pre_token[len(prefix) : -1]
            return char_map

        if pre_tokenizer and not any(
            token.strip().isalpha() for token in self.added_tokens()
        ):
            spaces = build_char_map(" \n", "")
            letters = build_char_map(_ALPHABET, "a")
            if spaces and letters:
                return (
                    str.maketrans(spaces | letters),
                    f"^[{''.join(spaces)}][{''.join(letters)}]+$",
                )
        return {}, "^$"
