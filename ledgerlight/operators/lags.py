"""Lead-lag analysis of signals using cross-correlation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    covar_pop,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    posexplode,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from ledgerlight.functions.periods import MICROSECOND
from ledgerlight.operators.buckets import filter_not_null


def cross_correlation(
    histogram: DataFrame,
    signals: Sequence[str],
    width: timedelta,
    max_lag: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute each signal pair's Pearson ``correlation``, with the second ``lag`` buckets later.

    ``signals`` are columns of ``histogram``; ``signal_a`` is the one listed first. Only buckets
    where both are non-null are used, and the correlation is null if either is constant over them.
    ``is_best`` flags a pair's highest correlation, rounded to nine decimals; ties are broken by
    smallest absolute lag, then positive lag. On that row, ``leader`` names the leading signal,
    unless the lag is zero.
    """
    bucket_index = expr(f"unix_micros(bucket) DIV {width // MICROSECOND}")
    values = array(*(col(name).cast("double") for name in signals))
    lag = col("lag")
    shifted = histogram.withColumn(
        "lag", explode(sequence(lit(-max_lag), lit(max_lag)))
    )
    # A struct join key is null-safe, so series with a null key are not dropped by the join.
    left = histogram.select(
        struct(*by, bucket_index.alias("_number")).alias("_key"),
        posexplode(values).alias("_a", "_x"),
    )
    right = shifted.select(
        struct(*by, (bucket_index - lag).alias("_number")).alias("_key"),
        posexplode(values).alias("_b", "_y"),
        "lag",
        *by,
    )
    both_vary = (F.min("_x") < F.max("_x")) & (F.min("_y") < F.max("_y"))
    pearson = try_divide(covar_pop("_x", "_y"), sqrt(var_pop("_x") * var_pop("_y")))
    sort_order = [F.round("correlation", 9).desc_nulls_last(), F.abs(lag), lag.desc()]
    rank = row_number().over(Window.partitionBy(*by, "_a", "_b").orderBy(*sort_order))
    signal_a, signal_b = (
        get(lit(list(signals)), index_col) for index_col in ("_a", "_b")
    )
    leader = when(
        col("is_best") & (lag != 0), when(lag > 0, signal_a).otherwise(signal_b)
    )
    return (
        filter_not_null(left.join(right, "_key"), "_x", "_y")
        .filter("_a < _b")
        .groupBy(*by, "_a", "_b", "lag")
        .agg(when(both_vary, pearson).alias("correlation"))
        .withColumn("is_best", (rank == 1) & isnotnull("correlation"))
        .withColumns({"signal_a": signal_a, "signal_b": signal_b, "leader": leader})
        .select(*by, "signal_a", "signal_b", "lag", "correlation", "is_best", "leader")
    )
