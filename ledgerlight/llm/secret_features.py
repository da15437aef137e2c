"""Detect candidate secrets and extract the features used to classify them."""

from __future__ import annotations

import math
import re
import string
import zlib
from collections import Counter
from collections.abc import Container, Iterator
from itertools import pairwise, product
from typing import NamedTuple

_BASE64, _GAP = "[A-Za-z0-9+/=]", r"(?:\s|\\[nr])"
_SECRET_NAME_PATTERN = r"""(?i:key|token|secret|pass|pwd|credential)[\w.-]{0,64}["']?[ \t]*(?::=|=>|[:=])"""
_VALUE_PATTERN = r"""["']?([^\s"',;]+)"""

# Regexes for publicly documented credential formats.
KNOWN_FORMATS = {
    "private_key": (
        r"-----BEGIN [A-Z ]*PRIVATE KEY[A-Z ]*-----"
        rf"(?:{_GAP}+(?:Proc-Type|DEK-Info): [\w,-]+)*(?:{_GAP}*{_BASE64}{{20,}})+"
        rf"(?:(?:{_GAP}+{_BASE64}+)?{_GAP}*-----END [A-Z ]+-----|{_GAP}+{_BASE64}*=)?"
    ),
    "aws_access_key": r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b",
    "github_token": r"\b(?i:gh[opsur]|github_pat)_\w{30,}",
    "slack_token": r"\b(?i:xox[abprs])-[\w-]{10,}",
    "google_api_key": r"\bAIza[\w-]{35}",
    "secret_key": r"\b(?i:sk-|[sr]k_live_)[\w-]{20,}",
    "web_token": r"\beyJ[\w-]{8,}(?:\.[\w-]+){0,2}",
}

# All detection rules, most specific first. Each rule's capture group is the candidate value.
RULES = {
    **{name: f"({pattern})" for name, pattern in KNOWN_FORMATS.items()},
    "url_password": r"://[^\s:/@]+:([^\s/@]+)@",
    "assignment": _SECRET_NAME_PATTERN + _VALUE_PATTERN,
    "spaced_assignment": rf"{_SECRET_NAME_PATTERN}[ \t]+(?={_VALUE_PATTERN})",
    "opaque_string": r"([\w+/-]{20,}={0,2})",
}

# Keywords in the path or surrounding text that make a candidate more or less likely to be a secret.
PATH_WORDS = (
    set("test tests spec fixtures mock example examples sample docs readme".split()),
    set("env config settings credentials secrets deploy prod production".split()),
    set("lock sum vendor dist static assets changelog".split()),
)
NEIGHBOUR_WORDS = (
    set(
        "key apikey token secret pass password passphrase passwd pwd credentials bearer".split()
    ),
    set("commit sha md hash digest checksum integrity etag uuid id base".split()),
    set("example sample dummy fake placeholder public".split()),
)

# Prefilter that matches every text containing a candidate, for regex engines without lookahead.
ANY_RULE_PATTERN = "|".join(RULES.values()).replace("(?=", "(?:")

_COMPILED_RULES = {
    name: re.compile(pattern, re.ASCII) for name, pattern in RULES.items()
}
_KNOWN_FORMAT_RE = re.compile("|".join(KNOWN_FORMATS.values()), re.ASCII)
_ASSIGNMENT_RE = re.compile(rf"""{_SECRET_NAME_PATTERN}[ \t]*["']?\Z""", re.ASCII)
_WORD_RE = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_CHAR_CLASSES = {
    **dict.fromkeys(string.ascii_lowercase, "a"),
    **dict.fromkeys(string.ascii_uppercase, "A"),
    **dict.fromkeys(string.digits, "0"),
}
_CONTEXT_CHARS = 48
_WORD_BUCKETS = 16

SHORTEST_WORD, LONGEST_WORD = 4, 12


class Candidate(NamedTuple):
    """A rule match with its surrounding context on the same line."""

    rule: str
    start: int
    end: int
    value: str
    before: str
    after: str


def find_candidates(text: str) -> Iterator[Candidate]:
    """Yield candidate secrets ordered by start offset.

    Rules run independently so that a false positive cannot hide a secret, and candidates may
    overlap. A span matched by several rules is attributed to the first. Plain words are excluded
    from ``opaque_string`` matches.
    """
    rule_by_span = {
        match.span(1): rule
        for rule in reversed(_COMPILED_RULES)
        for match in _COMPILED_RULES[rule].finditer(text)
    }
    for (start, end), rule in sorted(rule_by_span.items()):
        value = text[start:end]
        if rule != "opaque_string" or not _WORD_RE.fullmatch(value):
            before = text[max(0, start - _CONTEXT_CHARS) : start].rpartition("\n")[2]
            after = text[end : end + _CONTEXT_CHARS].partition("\n")[0]
            yield Candidate(rule, start, end, value, before, after)


def features(
    value: str, before: str, after: str, path: str, dictionary: Container[str]
) -> list[float]:
    """Build the feature vector for a candidate.

    Features cover length, entropy, format, character transitions, dictionary coverage, path
    keywords and neighbouring words.
    """
    n_chars = max(len(value), 1)
    n_pairs = max(len(value) - 1, 1)
    transitions = Counter(
        pairwise(_CHAR_CLASSES.get(character, "-") for character in value)
    )
    words_before = _words(before)[-3:]
    words_after = _words(after)[:2]
    path_words = _words(path)
    buckets = {
        zlib.crc32(word.encode()) % _WORD_BUCKETS for word in words_before + words_after
    }
    return [
        len(value),
        -sum(n / n_chars * math.log2(n / n_chars) for n in Counter(value).values()),
        float(_KNOWN_FORMAT_RE.match(value) is not None),
        *(transitions[pair] / n_pairs for pair in product("aA0-", repeat=2)),
        sum(n for (left, right), n in transitions.items() if left != right) / n_pairs,
        sum(0 <= ord(right) - ord(left) <= 1 for left, right in pairwise(value))
        / n_pairs,
        _count_dictionary_chars(value.lower(), dictionary) / n_chars,
        *(len(keywords.intersection(path_words)) for keywords in PATH_WORDS),
        *(
            len(keywords.intersection(context))
            for keywords in NEIGHBOUR_WORDS
            for context in (words_before[-1:], words_before, words_after)
        ),
        float(_ASSIGNMENT_RE.search(before) is not None),
        float(before.endswith(":") and after.startswith("@")),
        *(float(bucket in buckets) for bucket in range(_WORD_BUCKETS)),
    ]


def _words(text: str) -> list[str]:
    return [word.lower() for word in _WORD_RE.findall(text)]


def _count_dictionary_chars(value: str, dictionary: Container[str]) -> int:
    """Count the characters of ``value`` covered by at least one dictionary word."""
    n_covered = covered_end = 0
    for start in range(len(value) - SHORTEST_WORD + 1):
        for end in range(
            min(start + LONGEST_WORD, len(value)), start + SHORTEST_WORD - 1, -1
        ):
            if end > covered_end and value[start:end] in dictionary:
                n_covered = n_covered + end - max(start, covered_end)
                covered_end = end
    return n_covered
