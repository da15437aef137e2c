"""Read-only access rules, as single-request validators and column expressions for request logs.

An index pattern is a comma-separated list of globs in which ``*`` is the only wildcard. An
allowlist is a sequence of such globs; an empty allowlist allows everything.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from fnmatch import fnmatchcase

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, forall, lit, lower, split, when

from ledgerlight.errors import RequestRejectedError
from ledgerlight.functions.columns import ColumnOrName, to_column
from ledgerlight.functions.predicates import any_of, glob_to_like_pattern, matches_regex

# Keywords that mark a request as a script or a write, in reporting priority order.
BLOCKED_WORDS = ("script", "_update", "_delete", "_bulk", "ctx._source")

# Regex for a well-formed index pattern.
INDEX_PATTERN_SYNTAX = r"[a-zA-Z0-9\-.*,_]+"


def name_matches_globs(name: str, globs: Iterable[str]) -> bool:
    """Return whether the full name matches any of the globs (case-sensitive)."""
    return any(fnmatchcase(name, re.sub(r"[?\[]", r"[\g<0>]", glob)) for glob in globs)


def check_pattern(pattern: str, allowlist: Sequence[str] = ()) -> list[str]:
    """Split an index pattern into globs, rejecting it if it is malformed or not allowed.

    Each glob is checked separately, so ``logs-*`` does not allow ``logs-a,secret``.
    """
    if not re.fullmatch(INDEX_PATTERN_SYNTAX, pattern):
        raise RequestRejectedError(
            f"Malformed index pattern {pattern!r}: use letters, digits and -.*,_"
        )
    globs = pattern.split(",")
    denied = [
        glob for glob in globs if allowlist and not name_matches_globs(glob, allowlist)
    ]
    if denied:
        raise RequestRejectedError(
            f"{denied[0]!r} is outside the allow-list {', '.join(allowlist)}."
        )
    return globs


def check_read_only(request: str) -> None:
    """Reject a request that contains a blocked word, even as a substring of another word."""
    matches = [word for word in BLOCKED_WORDS if word in request.lower()]
    if matches:
        raise RequestRejectedError(
            f"The request holds the blocked word {matches[0]!r}."
        )


def matches_globs(name: ColumnOrName, globs: Iterable[str]) -> Column:
    """Return true where the full name matches any of the globs."""
    return any_of(to_column(name).like(glob_to_like_pattern(glob)) for glob in globs)


def is_allowed(name: ColumnOrName, allowlist: Sequence[str]) -> Column:
    """Return true where the allowlist permits reading the index."""
    return matches_globs(name, allowlist) if allowlist else lit(True)


def is_hidden(name: ColumnOrName) -> Column:
    """Return true for system indices, whose names start with a dot."""
    return to_column(name).startswith(".")


def classify_index_access(pattern: ColumnOrName, allowlist: Sequence[str]) -> Column:
    """Classify a pattern as ``invalid``, ``denied`` or ``allowed``, per :func:`check_pattern`."""
    well_formed = matches_regex(pattern, INDEX_PATTERN_SYNTAX)
    permitted = forall(split(pattern, ","), lambda glob: is_allowed(glob, allowlist))
    decision = when(permitted, "allowed").otherwise("denied")
    return when(well_formed, decision).otherwise("invalid")


def first_blocked_word(request: ColumnOrName) -> Column:
    """Return the blocked word that :func:`check_read_only` would report, or null if none."""
    text = lower(request)
    return coalesce(*(when(text.contains(word), word) for word in BLOCKED_WORDS))
