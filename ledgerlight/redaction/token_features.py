"""Vectorized tokenization and feature hashing for batches of text chunks.

A token is a run of letters and digits, or any other single visible character. A word is a run of
tokens without whitespace, such as ``10.0.0.1``. A shape reduces text to its character classes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_SPACE, _LOWER, _UPPER, _DIGIT, _UNCASED, _SIGN = range(6)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Chunks are padded with two separator tokens so that context features never cross chunks.
_CHUNK_SEPARATOR = "\0"
_CLOSING_PUNCTUATION = [ord(char) for char in ".,;:!?)"]
_OPENING_PUNCTUATION = [ord(char) for char in "(="]


class Tokens:
    """The tokens in a batch of chunks, stored as parallel arrays."""

    def __init__(self, chunks: Sequence[str]) -> None:
        padding = f" {_CHUNK_SEPARATOR} {_CHUNK_SEPARATOR} "
        code_points = np.frombuffer(
            padding.join(["", *chunks, ""]).encode("utf-32-le"), np.uint32
        )
        self.chunk_starts = len(padding) + np.cumsum(
            [0, *(len(chunk) + len(padding) for chunk in chunks)]
        )

        class_table, lowercase_table = _build_character_tables(code_points)
        char_classes = class_table[code_points]
        run_classes = np.where(
            (char_classes == _UPPER) | (char_classes == _DIGIT), _LOWER, char_classes
        )
        run_starts = np.flatnonzero(
            np.r_[
                True, (run_classes[1:] != run_classes[:-1]) | (run_classes[1:] == _SIGN)
            ]
        )
        run_lengths = np.diff(np.r_[run_starts, len(code_points)])
        pos_in_run = np.arange(len(code_points)) - np.repeat(run_starts, run_lengths)
        powers = np.cumprod(np.full(run_lengths.max(), _HASH_MULTIPLIER))
        is_token = char_classes[run_starts] != _SPACE

        self.begin = run_starts[is_token]
        self.end = self.begin + run_lengths[is_token]
        self.chunk = np.searchsorted(self.chunk_starts, self.begin, "right") - 1
        self.text = np.add.reduceat(
            lowercase_table[code_points] * powers[pos_in_run], run_starts
        )[is_token]
        self.is_sign = char_classes[self.begin] == _SIGN
        self.is_border = code_points[self.begin] == ord(_CHUNK_SEPARATOR)
        self._first = np.where(
            self.is_sign, code_points[self.begin], char_classes[self.begin]
        )
        self._kinds = np.bitwise_or.reduceat(np.uint8(1) << char_classes, run_starts)[
            is_token
        ]

    def features(self, idx: np.ndarray, num_templates: int | None = None) -> np.ndarray:
        """Return hashed features for the tokens at ``idx``, with one column per token.

        The first row holds the token text hashes, followed by one row for each of the first
        ``num_templates`` context feature templates (default: all).
        """
        text, length = self.text, self.end - self.begin
        base_shape = _combine_hashes(self._first, self._kinds)
        shape = _combine_hashes(
            base_shape, np.where(self._kinds & 1 << _DIGIT, length, 0)
        )
        word_ids, first, last = self._words()
        pos_in_word = np.arange(len(text)) - first[word_ids]
        coarse_shape = np.where(self._kinds & 1 << _DIGIT, np.uint64(1), base_shape)
        word_shape = np.add.reduceat(_combine_hashes(coarse_shape, pos_in_word), first)

        token_shape = shape[idx]
        word_context = _combine_hashes(word_shape[word_ids[idx]], pos_in_word[idx])
        before = first[word_ids[idx]] - 1
        after = last[word_ids[idx]] + 1
        templates = [
            (word_context, token_shape),
            (word_context, text[before]),
            (word_context, text[after]),
            (word_context, text[before], text[before - 1]),
            (word_context, text[after], text[after + 1]),
            (word_context, base_shape[before], text[before - 1]),
            (word_context, base_shape[after], text[after + 1]),
            (token_shape, shape[idx - 1], shape[idx + 1]),
            (token_shape, text[idx - 1]),
            (token_shape, text[idx + 1]),
            (text[idx], base_shape[idx - 1]),
            (text[idx], base_shape[idx + 1]),
            (
                base_shape[idx],
                base_shape[idx - 2],
                base_shape[idx - 1],
                base_shape[idx + 1],
                base_shape[idx + 2],
            ),
        ][:num_templates]
        hashed = [
            _combine_hashes(np.full(len(idx), i), *parts)
            for i, parts in enumerate(templates, 1)
        ]
        return np.stack([text[idx], *hashed]).view(np.int64)

    def _words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's word index, and each word's first and last token indices.

        Opening and trailing punctuation marks count as separate words.
        """
        follows_space = np.r_[True, self.begin[1:] > self.end[:-1]]
        is_closing = self.is_sign & np.isin(self._first, _CLOSING_PUNCTUATION)
        is_opening = self.is_sign & np.isin(self._first, _OPENING_PUNCTUATION)
        is_trailing = (
            is_closing
            & np.r_[
                follows_space[1:] | (is_closing & (self._first != ord(":")))[1:], True
            ]
        )
        is_word_start = (
            follows_space | is_trailing | is_opening | np.r_[False, is_opening[:-1]]
        )
        first = np.flatnonzero(is_word_start)
        return (
            np.cumsum(is_word_start) - 1,
            first,
            np.r_[first[1:], len(is_word_start)] - 1,
        )


def _build_character_tables(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build character class and lowercase lookup tables for the given code points."""
    counts = np.bincount(code_points)
    class_table = np.zeros(len(counts), np.uint8)
    lowercase_table = np.zeros(len(counts), np.uint64)
    for code_point in np.flatnonzero(counts):
        char = chr(code_point)
        class_flags = (
            char.isspace(),
            char.islower(),
            char.isupper(),
            char.isdigit(),
            char.isalpha(),
        )
        class_table[code_point] = (
            _SIGN if char == "\n" else (*class_flags, True).index(True)
        )
        lowercase_table[code_point] = ord(char.lower()[0])
    return class_table, lowercase_table


def _combine_hashes(*parts: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        hashes = (
            hashes + part.astype(np.uint64, copy=False) + np.uint64(1)
        ) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes
