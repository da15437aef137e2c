"""Format checks for bank identifiers. These catch typos but do not validate checksums."""

from __future__ import annotations

from pyspark.sql import Column

from ledgerlight.functions.columns import ColumnOrName
from ledgerlight.functions.predicates import matches_regex

# Electronic formats of an IBAN and of an 8- or 11-character BIC.
IBAN_FORMAT = r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}"
BIC_FORMAT = r"[A-Z]{6}[A-Z0-9]{2}(?:[A-Z0-9]{3})?"


def is_iban(value: ColumnOrName) -> Column:
    """Return whether the full value matches the IBAN format, or null for null input."""
    return matches_regex(value, IBAN_FORMAT)


def is_bic(value: ColumnOrName) -> Column:
    """Return whether the full value matches the BIC format, or null for null input."""
    return matches_regex(value, BIC_FORMAT)
