"""Helpers for processing text batches as flat arrays within a task, a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20

# Translation table that lowercases A-Z and maps non-alphanumeric ASCII bytes to zero.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 0 for b in range(256)).lower()


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. The words of text ``i`` are ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def runs(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``. An oversized item gets its own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Iterate over slices of whole texts that are small enough to expand in memory."""
    return runs(np.diff(to_utf8(texts)[1]), max_bytes)


def map_chunks(function: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply a function that returns one value per text to each chunk and concatenate the output."""
    return pa.concat_arrays(
        [function(texts[rows]) for rows in iter_chunks(texts)] or [function(texts)]
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to cumulative offsets, starting at zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_positions(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given consecutive group sizes, return each element's group index and position within it."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - sizes_to_offsets(sizes)[group_ids]


def to_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes and the offsets of each text."""
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    is_large = texts.type in (pa.large_string(), pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64 if is_large else np.int32, texts.offset + len(texts) + 1
    )
    offsets = offsets[texts.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8(
    data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow array from bytes and offsets. The inverse of ``to_utf8``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(dtype, len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts into words on non-alphanumeric ASCII characters, lowercasing A-Z."""
    data, offsets = to_utf8(texts)
    folded = np.frombuffer(data.tobytes().translate(_WORD_BYTES), np.uint8)
    in_word = folded != 0
    after_delimiter = np.concatenate([[True], ~in_word])
    after_delimiter[offsets] = True
    is_start = in_word & after_delimiter[:-1]
    word_bytes = folded[in_word]
    words = from_utf8(
        word_bytes, np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
    )
    encoded = words.dictionary_encode()
    word_offsets = np.searchsorted(np.flatnonzero(is_start), offsets)
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), word_offsets)


def encode_words(word_lists: pa.ListArray) -> EncodedWords:
    """Dictionary-encode the words of pre-split texts, dropping empty strings."""
    words = word_lists.flatten()
    is_nonempty = np.diff(to_utf8(words)[1]) > 0
    encoded = words.filter(is_nonempty).dictionary_encode()
    offsets = sizes_to_offsets(is_nonempty)[
        sizes_to_offsets(word_lists.value_lengths().to_numpy())
    ]
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def decode_word_spans(
    words: EncodedWords, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Decode each span of words into a space-separated string."""
    offsets = sizes_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
    return pc.binary_join(
        to_list_array(words.vocabulary.take(words.codes[indices]), offsets), " "
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers using the SplitMix64 constants."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
