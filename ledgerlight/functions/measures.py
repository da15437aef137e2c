"""Percentages and aggregations of monetary amounts and counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

from ledgerlight.functions.columns import ColumnOrName, to_column

MONEY_TOTAL_TYPE = "decimal(28,2)"


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return a ratio as a percentage, or null if the denominator is zero."""
    return try_divide(to_column(numerator) * 100.0, to_column(denominator))


def money_sum(amount: ColumnOrName) -> Column:
    """Return the exact sum of the non-null amounts, or zero if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL_TYPE)


def money_mean(amount: ColumnOrName) -> Column:
    """Compute the mean as a double from the exact sum. ``avg`` would limit it to six decimals."""
    return try_divide(F.sum(amount).cast("double"), F.count(amount))


def sum_or_zero(count: ColumnOrName) -> Column:
    """Return the sum of partial counts, or zero if there are none."""
    return coalesce(F.sum(count), lit(0))
