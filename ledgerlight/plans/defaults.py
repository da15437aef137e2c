"""Defaults shared across reports."""

from ledgerlight.functions.periods import utc

# Default reporting date. Reports never read the system clock; pass ``now`` to use another date.
AS_OF = utc("2024-01-31")

# Index patterns that callers of the access layer may read.
ALLOW_LIST = ("logs-*", "transactions-*")
