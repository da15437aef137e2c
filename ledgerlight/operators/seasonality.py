"""Estimate the expected volume per time bucket from its cycle's level and its seasonal share."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    median,
    pmod,
    sqrt,
    try_divide,
    unix_micros,
)

from ledgerlight.functions.periods import DAY, MICROSECOND, bucket_start


def with_expected_volume(
    histogram: DataFrame, count_col: str, by: Sequence[str] = (), cycle: timedelta = DAY
) -> DataFrame:
    """Add ``share``, ``level`` and their product, ``expected``, to a zero-filled histogram.

    ``share`` is the median fraction of cycle volume at each phase, across non-empty cycles.
    ``level`` is the median of count divided by share within a cycle. Medians make both robust to
    buckets with data loss, and a uniformly busy cycle simply has a higher level.
    """
    cycle_start = bucket_start("bucket", cycle)
    phase = pmod(unix_micros("bucket"), cycle // MICROSECOND)
    cycle_total = F.sum(count_col).over(Window.partitionBy(*by, cycle_start))
    # Partition by series up front so the window functions need no further shuffles.
    partitioned_df = histogram.repartition(*by) if by else histogram.repartition(1)
    return (
        partitioned_df.withColumn("share", try_divide(count_col, cycle_total))
        .withColumn("share", _median(col("share"), *by, phase))
        .withColumn("level", _median(try_divide(count_col, "share"), *by, cycle_start))
        .withColumn("expected", col("level") * col("share"))
    )


def flag_dips(
    histogram: DataFrame,
    count_col: str,
    by: Sequence[str] = (),
    cycle: timedelta = DAY,
    min_drop_ratio: float = 0.25,
    spreads: float = 4.0,
) -> DataFrame:
    """Add the :func:`with_expected_volume` columns, ``allowed_deficit`` and an ``is_dip`` flag.

    Count noise scales with the square root of the volume, so the spread is the median absolute
    residual in units of ``sqrt(expected)``. A bucket is a dip if its deficit exceeds both
    ``spreads`` times the spread (in those units) and ``min_drop_ratio`` times its expected volume.
    """
    expected = col("expected")
    deficit = expected - col(count_col)
    spread = _median(try_divide(F.abs(deficit), sqrt(expected)), *by)
    allowed_deficit = greatest(
        expected * min_drop_ratio, spreads * spread * sqrt(expected)
    )
    return (
        with_expected_volume(histogram, count_col, by, cycle)
        .withColumn("allowed_deficit", allowed_deficit)
        .withColumn("is_dip", deficit > col("allowed_deficit"))
    )


def _median(value: Column, *partition_cols: Column | str) -> Column:
    return coalesce(median(value).over(Window.partitionBy(*partition_cols)), lit(0.0))
