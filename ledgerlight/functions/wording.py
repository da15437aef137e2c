"""Text normalization for messages and names."""

from __future__ import annotations

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_replace, replace, translate, trim

from ledgerlight.functions.columns import ColumnOrName

VARIABLE_PLACEHOLDER = "<*>"

# Latin letters that Unicode does not decompose into a base letter and a combining mark.
_NON_DECOMPOSABLE_CHARS = {"ø": "o", "đ": "d", "ð": "d", "ł": "l", "ı": "i", "ħ": "h"}
_LIGATURES = {"ß": "ss", "æ": "ae", "œ": "oe", "þ": "th"}

# Latin spelling variants of the same sound, each paired with its canonical form.
_TRANSLITERATION_RULES = (
    ("ph", "f"),
    ("ck|kh|q|c(?![heiy])", "k"),
    ("x", "ks"),
    ("w", "v"),
    ("y|j|ee", "i"),
    ("ou|oo", "u"),
    (r"(\p{L})\1+", "$1"),
)


def extract_message_template(message: ColumnOrName) -> Column:
    """Collapse whitespace and replace each token containing a digit or ``@`` with ``<*>``."""
    line = regexp_replace(message, r"[ \t\r\n]+", " ")
    return trim(
        regexp_replace(line, r"(?<![^ ])[^ 0-9@]*+[0-9@][^ ]*+", VARIABLE_PLACEHOLDER)
    )


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_words(text: ColumnOrName) -> Column:
    """Normalize text to lowercase, unaccented words separated by single spaces."""
    accent_map = {
        letter: base
        for letter in map(chr, [*range(0xE0, 0x250), *range(0x1E00, 0x1F00)])
        if (base := unicodedata.normalize("NFD", letter)[0]) in string.ascii_lowercase
    } | _NON_DECOMPOSABLE_CHARS
    normalized = translate(
        lower(text), "".join(accent_map), "".join(accent_map.values())
    )
    for ligature, replacement in _LIGATURES.items():
        normalized = replace(normalized, lit(ligature), lit(replacement))
    return trim(
        regexp_replace(regexp_replace(normalized, r"[\p{M}'’]", ""), r"\P{L}+", " ")
    )


def normalize_transliteration(words: ColumnOrName) -> Column:
    """Canonicalize common transliteration variants in already normalized words."""
    for pattern, replacement in _TRANSLITERATION_RULES:
        words = regexp_replace(words, pattern, replacement)
    return words
