"""Restore words obfuscated with leetspeak, homoglyphs, spacing or repeated letters.

Obfuscation is modelled as a noisy channel. Each character in a candidate span has a few possible
decodings, which together form a lattice. Viterbi decoding finds the lowest-cost path using the
channel costs and a character language model trained on the corpus.

A span is a candidate if it matches an obfuscation pattern, or if the model finds it much more
likely without one of its spaces or doubled letters. All other text is left unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from string import ascii_lowercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerlight.functions.columns import ColumnOrName
from ledgerlight.llm.documents import prepare_for_python_workers, sanitize_text
from ledgerlight.llm.text_arrays import (
    map_chunks,
    iter_chunks,
    from_utf8,
    to_list_array,
    group_positions,
    sizes_to_offsets,
    to_utf8,
)

# Leetspeak characters and the letters they can represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
}
# Non-Latin letters that resemble Latin ones. They are only flagged next to a Latin letter.
HOMOGLYPHS = {
    "\N{CYRILLIC SMALL LETTER A}": "a",
    "\N{CYRILLIC SMALL LETTER ES}": "c",
    "\N{CYRILLIC SMALL LETTER IE}": "e",
    "\N{CYRILLIC SMALL LETTER BYELORUSSIAN-UKRAINIAN I}": "i",
    "\N{CYRILLIC SMALL LETTER O}": "o",
    "\N{CYRILLIC SMALL LETTER ER}": "p",
    "\N{CYRILLIC SMALL LETTER DZE}": "s",
    "\N{CYRILLIC SMALL LETTER HA}": "x",
    "\N{CYRILLIC SMALL LETTER U}": "y",
    "\N{GREEK SMALL LETTER ALPHA}": "a",
    "\N{GREEK SMALL LETTER IOTA}": "i",
    "\N{GREEK SMALL LETTER OMICRON}": "o",
    "\N{GREEK SMALL LETTER UPSILON}": "u",
}
# Characters that may be inserted between the letters of a word, including invisible ones.
FILLER_CHARS = " \N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}._*~-"

# Channel costs in nats for reversing an obfuscation, reversing one that looks like normal text
# (a word split in two, or a single doubled letter), and interpreting a character literally.
_UNDO_COST, _SUBTLE_COST = 1.0, 8.0
_LITERAL_COSTS = {
    **dict.fromkeys([*FILLER_CHARS.strip(), *"!|+"], 1.0),
    **dict.fromkeys([*"0123456789@$", *HOMOGLYPHS], 4.0),
}
_CHAR_SUBSTITUTIONS = LOOKALIKES | HOMOGLYPHS

# Model vocabulary: a word boundary, a to z, and one symbol for all non-ASCII characters.
_GAP, _WIDE, _SYMBOLS, _ORDER = 0, 27, 28, 4
_NUM_CONTEXTS = _SYMBOLS ** (_ORDER - 1)
_BYTE_SYMBOLS = bytes(
    ascii_lowercase.find(chr(byte).lower()) + 1 if byte < 128 else _WIDE
    for byte in range(256)
)

# Small enough for a chunk's per-character arrays to fit in the CPU cache.
_BYTES_PER_CHUNK = 128 << 10

_SPACES = r"\t\n\r"
_LETTERS = r"a-zA-Z\x{C0}-\x{24F}"
_LOOKALIKE_CHARS = "".join(LOOKALIKES)
_DOUBLE_LETTER_PATTERN = "|".join(letter * 2 for letter in ascii_lowercase)
_TRIPLE_LETTER_PATTERN = "|".join(letter * 3 for letter in ascii_lowercase)
_SINGLE = f"[{_LETTERS}{_LOOKALIKE_CHARS}]"
_OUTSIDE = f"[^{_LETTERS}{_LOOKALIKE_CHARS}]"
_TOKEN_PATTERN = f"[{_LETTERS}{_LOOKALIKE_CHARS}{FILLER_CHARS.strip()}]*"
_HOMOGLYPH_CHARS = "".join(HOMOGLYPHS)
_MIXED_SCRIPT_TOKEN_PATTERN = (
    f"[{_LETTERS}{_LOOKALIKE_CHARS}{_HOMOGLYPH_CHARS}{FILLER_CHARS.strip()}]*"
)
_OBFUSCATION_PATTERN = (
    f"(?:^|{_OUTSIDE}){_SINGLE}(?:[{_SPACES}{FILLER_CHARS}]+{_SINGLE}){{2,}}!*(?:$|{_OUTSIDE})"
    f"|{_MIXED_SCRIPT_TOKEN_PATTERN}(?:[{_HOMOGLYPH_CHARS}][{_LETTERS}]|[{_LETTERS}][{_HOMOGLYPH_CHARS}]){_MIXED_SCRIPT_TOKEN_PATTERN}"
    f"|{_TOKEN_PATTERN}(?:[{_LOOKALIKE_CHARS}][{_LETTERS}]|[{_LETTERS}][0-9@$]"
    f"|[{_LETTERS}][{FILLER_CHARS.strip()}]+[{_LETTERS}]|(?i:{_TRIPLE_LETTER_PATTERN}|(?:{_DOUBLE_LETTER_PATTERN}){{2}})){_TOKEN_PATTERN}"
)

_POSITION_RE = re.compile(f"[{_SPACES}{FILLER_CHARS.replace('*', '')}]+|.", re.DOTALL)
_SUBSTITUTION_OR_REPEAT_RE = re.compile(
    f"[{_LOOKALIKE_CHARS}{_HOMOGLYPH_CHARS}]|{_TRIPLE_LETTER_PATTERN}|(?:{_DOUBLE_LETTER_PATTERN}){{2}}",
    re.IGNORECASE,
)
# Up to two asterisks in a word may mask letters. Any more leave too little context to decode.
_CENSORED_WORD_RE = re.compile(
    r"(?<![^\s.,;:?])[^\s*.,;:?]+\*(?:[^\s*.,;:?]*\*)?[^\s*.,;:?]++(?!\*)"
)

_ARC_CACHE: dict[tuple[str, float, bool], list[Arc]] = {}

CharacterModel = Broadcast[np.ndarray]


class Arc(NamedTuple):
    """One possible decoding of a lattice position, which emits ``meant`` at cost ``price``.

    If ``after`` is non-empty, the arc is only valid following one of those symbols.
    """

    meant: str
    price: float
    after: Sequence[int] = ()


def train_character_model(docs: DataFrame) -> CharacterModel:
    """Train a character 4-gram model on all words in the corpus, with Witten-Bell smoothing.

    Returns a broadcast cost table with a fixed size of 2.5 MB, which is uniform if there is no text.
    """
    ngram_counts = (
        prepare_for_python_workers(docs.select(sanitize_text().alias("text")))
        .mapInArrow(_count_char_ngrams, "gram bigint, n bigint")
        .groupBy("gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((_SYMBOLS,) * _ORDER)
    counts.flat[ngram_counts["gram"].to_numpy()] = ngram_counts["n"].to_numpy()
    probs = np.full(_SYMBOLS, 1 / _SYMBOLS)
    for backoff in reversed(range(_ORDER)):
        marginals = counts.sum(axis=tuple(range(backoff)))
        n_types = np.maximum(1, (marginals > 0).sum(axis=-1, keepdims=True))
        probs = (marginals + n_types * probs) / (
            marginals.sum(axis=-1, keepdims=True) + n_types
        )
    return docs.sparkSession.sparkContext.broadcast(
        -np.log(probs).astype(np.float32).ravel()
    )


def deobfuscate_text(text: ColumnOrName, model: CharacterModel) -> Column:
    """Deobfuscate the full text. Nulls become empty strings, and NUL characters become spaces."""

    @arrow_udf("string")
    def restore(texts: pa.Array) -> pa.Array:
        return map_chunks(lambda chunk: restore_texts(chunk, model.value), texts)

    return restore(sanitize_text(text))


def restore_texts(texts: pa.Array, costs: np.ndarray) -> pa.Array:
    """Deobfuscate an Arrow array within a task, decoding each distinct candidate span once."""
    cleaned = pc.replace_substring(texts.cast(pa.string()), "\0", " ")
    parts = pc.split_pattern(
        pc.replace_substring_regex(cleaned, _OBFUSCATION_PATTERN, "\0\\0\0"), "\0"
    )
    n_parts = parts.value_lengths().to_numpy()
    texts = _decoded(
        parts.flatten(),
        group_positions(n_parts)[1] % 2 == 1,
        sizes_to_offsets(n_parts),
        costs,
    )

    data, offsets = to_utf8(texts)
    spans = [
        offsets[rows.start] + _find_unlikely_spans(*to_utf8(texts[rows]), costs)
        for rows in iter_chunks(texts, _BYTES_PER_CHUNK)
    ]
    starts, ends = np.hstack([np.empty((2, 0), int), *spans])
    splits = np.unique(np.concatenate([offsets, starts, ends]))
    is_candidate = np.isin(splits[:-1], starts)
    return _decoded(
        from_utf8(data, splits), is_candidate, np.searchsorted(splits, offsets), costs
    )


def build_lattice(span: str) -> list[list[Arc]]:
    """Build the arcs for each position, where a position is a character or a run of fillers."""
    censored = {
        index
        for word in _CENSORED_WORD_RE.finditer(span)
        for index in range(*word.span())
    }
    repeat_cost = (
        _UNDO_COST if _SUBSTITUTION_OR_REPEAT_RE.search(span) else _SUBTLE_COST
    )
    lattice = []
    for match in _POSITION_RE.finditer(span):
        observed, (start, end) = match[0], match.span()
        if observed[0] in FILLER_CHARS or observed[0].isspace():
            context = span[max(start - 2, 0) : start], span[end : end + 2]
            splits_word = observed != observed.strip() and any(
                len(s) == 2 and s.isalpha() for s in context
            )
            lattice.append(
                _build_filler_arcs(
                    observed, splits_word, observed == "*" and start in censored
                )
            )
        else:
            key = observed, repeat_cost, span[start - 1] == observed
            lattice.append(
                _ARC_CACHE.get(key) or _ARC_CACHE.setdefault(key, _build_arcs(*key))
            )
    return lattice


def viterbi_decode(
    lattice: list[list[Arc]], costs: Sequence[float]
) -> tuple[str, float]:
    """Return the best decoding and its cost. A state is the current word's last three symbols."""
    paths = {_GAP: (0.0, None)}
    for arcs in [*lattice, [Arc(" ", 0.0)]]:
        next_paths = {}
        for output, arc_cost, predecessors in arcs:
            symbol = _char_to_symbol(output[0]) if output else None
            for state, (cost, path) in paths.items():
                if predecessors and state % _SYMBOLS not in predecessors:
                    continue
                if output:
                    ngram = state * _SYMBOLS + symbol
                    state = ngram % _NUM_CONTEXTS if symbol else _GAP
                    cost += costs[ngram] if ngram else 0.0
                if state not in next_paths or cost + arc_cost < next_paths[state][0]:
                    next_paths[state] = (cost + arc_cost, (output, path))
        paths = next_paths
    letters, (cost, path) = [], paths[_GAP]
    while path := path[1]:
        letters.append(path[0])
    return "".join(reversed(letters)), cost


def _build_filler_arcs(
    observed: str, splits_word: bool, may_mask_letter: bool
) -> list[Arc]:
    literal_cost = _LITERAL_COSTS.get(observed.strip()[:1], 0.0)
    deletion_cost = literal_cost + (_SUBTLE_COST if splits_word else _UNDO_COST / 2)
    letter_arcs = [
        Arc(letter, _UNDO_COST) for letter in ascii_lowercase * may_mask_letter
    ]
    return [
        Arc(observed, literal_cost),
        Arc("", deletion_cost, range(_GAP + 1, _SYMBOLS)),
        *letter_arcs,
    ]


def _build_arcs(observed: str, repeat_cost: float, is_doubled: bool) -> list[Arc]:
    arcs = [Arc(observed, _LITERAL_COSTS.get(observed, 0.0))]
    arcs += [
        Arc(letter, _UNDO_COST) for letter in _CHAR_SUBSTITUTIONS.get(observed, "")
    ]
    return arcs + [
        Arc("", arc_cost + repeat_cost, [symbol])
        for output, arc_cost, _ in arcs
        if (symbol := _char_to_symbol(output)) and (symbol != _WIDE or is_doubled)
    ]


def _char_to_symbol(character: str) -> int:
    return _BYTE_SYMBOLS[min(ord(character), 255)]


def _decoded(
    parts: pa.Array, is_candidate: np.ndarray, offsets: np.ndarray, costs: np.ndarray
) -> pa.Array:
    """Decode the candidate parts, then join the parts between consecutive offsets into texts."""
    candidates = parts.filter(is_candidate).dictionary_encode()
    cost_table = memoryview(costs)
    decoded = [
        viterbi_decode(build_lattice(span), cost_table)[0]
        for span in candidates.dictionary.to_pylist()
    ]
    replacements = pa.array(decoded, pa.string()).take(candidates.indices)
    return pc.binary_join(
        to_list_array(pc.replace_with_mask(parts, is_candidate, replacements), offsets),
        "",
    )


def _find_unlikely_spans(
    data: np.ndarray, offsets: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return start and end byte offsets of the words around characters the model would delete."""
    terminated = np.insert(data, offsets[1:], 0)
    characters, symbols, ngrams = _extract_char_ngrams(terminated)
    prev_symbols = np.roll(symbols, 1)
    next_symbols = np.roll(symbols, -1)
    is_space = (
        (characters == ord(" ")) & (prev_symbols != _GAP) & (next_symbols != _GAP)
    )
    candidates = np.flatnonzero(
        is_space | (symbols == prev_symbols) & (symbols % _WIDE != _GAP)
    )
    state = ngrams[candidates - 1] % _NUM_CONTEXTS
    gain = costs[ngrams[candidates]]
    for lookahead in range(1, _ORDER):
        symbol = symbols.take(candidates + lookahead, mode="wrap")
        ngram = state * _SYMBOLS + symbol
        gain += costs[ngrams.take(candidates + lookahead, mode="wrap")] - costs[ngram]
        state = ngram % _NUM_CONTEXTS * (symbol != _GAP)

    deletions = candidates[gain > _SUBTLE_COST]
    is_boundary = symbols == _GAP
    is_boundary[deletions] = False
    boundaries = np.append(-1, np.flatnonzero(is_boundary))
    end_indices = np.unique(np.searchsorted(boundaries, deletions))
    spans = np.stack([boundaries[end_indices - 1] + 1, boundaries[end_indices]])
    continuation_offsets = np.flatnonzero(terminated & 0xC0 == 0x80)
    spans += np.searchsorted(
        continuation_offsets - np.arange(len(continuation_offsets)), spans, "right"
    )
    return spans - np.searchsorted(offsets[1:] + np.arange(len(offsets) - 1), spans)


def _extract_char_ngrams(
    terminated: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each character's first byte, symbol and 4-gram. Texts must end in a word boundary."""
    characters = terminated.tobytes().translate(None, bytes(range(0x80, 0xC0)))
    symbols = np.frombuffer(characters.translate(_BYTE_SYMBOLS), np.uint8)
    context = np.zeros(len(symbols), np.uint16)
    in_word = True
    for lag in range(_ORDER - 1):
        prev_symbols = np.roll(symbols, lag + 1) * in_word
        context += prev_symbols * np.uint16(_SYMBOLS**lag)
        in_word = prev_symbols != _GAP
    return (
        np.frombuffer(characters, np.uint8),
        symbols,
        context * np.int32(_SYMBOLS) + symbols,
    )


def _count_char_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_SYMBOLS**_ORDER, np.int64)
    for batch in batches:
        for rows in iter_chunks(batch["text"], _BYTES_PER_CHUNK):
            data, offsets = to_utf8(batch["text"][rows])
            np.add.at(
                counts, _extract_char_ngrams(np.insert(data, offsets[1:], 0))[2], 1
            )
    counts[_GAP] = 0
    yield pa.record_batch({"gram": np.flatnonzero(counts), "n": counts[counts > 0]})
