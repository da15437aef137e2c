"""Find the minimum id among the ranges that cover each point in time, without a range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, expr, least, when

from ledgerlight.operators.skew import disable_broadcast


def find_min_covering_id(
    points: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    min_length: int,
    max_length: int,
) -> DataFrame:
    """Return the minimum covering range ``id``, or null, for each distinct ``keys`` and ``at``.

    ``ranges`` has the ``keys``, ``id``, ``start`` and an exclusive ``end``. Range lengths must be
    between ``min_length`` and ``max_length``, and all input values must be non-null.

    Time is divided into bins of width ``min_length``, so each range consists of a bin suffix, zero
    or more full bins and a bin prefix. Partial bins are matched to points with a window per bin.
    Full bins are covered by blocks whose sizes are powers of two, at most two of each size.
    """
    bin_keys = [*keys, "_cell"]

    def bin_sql(time_col: str) -> str:
        return f"(({time_col} - pmod({time_col}, {min_length})) DIV {min_length})"

    # At equal timestamps, range ends sort first, then range starts, then query points.
    endpoints = ranges.selectExpr(
        *keys, "id", "stack(2, end, 0, start, 1) AS (at, _kind)"
    )
    query_points = points.selectExpr(*keys, "NULL AS id", "at", "2 AS _kind")
    asc_window = Window.partitionBy(*bin_keys).orderBy("at", "_kind")
    desc_window = Window.partitionBy(*bin_keys).orderBy(desc("at"), desc("_kind"))
    min_started_id = F.min(when(col("_kind") == 1, col("id"))).over(asc_window)
    min_ending_later_id = F.min(when(col("_kind") == 0, col("id"))).over(desc_window)
    partial_bin_matches = (
        endpoints.unionByName(query_points)
        .groupBy(*keys, "at", "_kind")
        .agg(F.min("id").alias("id"))
        .withColumn("_cell", expr(bin_sql("at")))
        .withColumn("id", least(min_started_id, min_ending_later_id))
        .filter("_kind = 2")
    )
    if max_length <= min_length:
        return partial_bin_matches.select(*keys, "at", "id")

    block_keys = [*keys, "_level", "_block"]
    levels_sql = (
        f"explode(sequence(0, {(max_length // min_length).bit_length() - 1})) AS _level"
    )
    blocks = (
        ranges.selectExpr(
            *keys, "id", f"{bin_sql('start')} AS _from", f"{bin_sql('end')} AS _to"
        )
        .filter("_to - _from > 1")
        .selectExpr("*", levels_sql)
        .selectExpr(
            "*", "(_from >> _level) + 1 AS _first", "(_to >> _level) - 1 AS _last"
        )
        .filter("_first <= _last")
        .withColumn("_block", explode(array("_first", "_last")))
        .groupBy(*block_keys)
        .agg(F.min("id").alias("_throughout"))
    )
    full_bin_matches = (
        points.selectExpr(*keys, f"{bin_sql('at')} AS _cell")
        .distinct()
        .selectExpr("*", levels_sql)
        .selectExpr("*", "_cell >> _level AS _block")
        .join(disable_broadcast(blocks), block_keys)
        .groupBy(*bin_keys)
        .agg(F.min("_throughout").alias("_throughout"))
    )
    joined = partial_bin_matches.join(full_bin_matches, bin_keys, "left")
    return joined.select(*keys, "at", least("id", "_throughout").alias("id"))
