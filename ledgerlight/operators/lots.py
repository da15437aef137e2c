"""FIFO matching of outflows to the inflows that fund them.

Each inflow and outflow maps to an interval on the account's cumulative amount axis. A match is the
overlap of an inflow interval with an outflow interval. Every match ends where one of its two
intervals ends, so there are fewer matches than movements, and running aggregates find them all
without a join.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, least, lit, struct, when

from ledgerlight.functions.columns import ColumnOrName
from ledgerlight.operators.buckets import filter_not_null
from ledgerlight.operators.ordering import with_range_slices
from ledgerlight.operators.skew import estimate_heavy_keys, split_by_heavy_keys

Aggregate = Callable[[ColumnOrName], Column]


def match_fifo(movements: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Match outflows to inflows, returning ``keys``, ``inflow``, ``outflow`` and ``amount``.

    ``movements`` must have the account ``keys``, ``is_inflow``, ``ts``, an ``id`` that is unique
    per direction, and an exact numeric ``amount``. Rows with a null in any of these columns or a
    non-positive amount are ignored. ``inflow`` and ``outflow`` are structs of each movement's
    columns, excluding the keys and ``is_inflow``.

    An outflow only matches strictly earlier inflows. Any shortfall is attributed to the opening
    balance: it produces no match and is not covered by later inflows.
    """
    movements = filter_not_null(movements, *keys, "is_inflow", "ts", "id").filter(
        col("amount") > 0
    )
    heavy_keys = estimate_heavy_keys(movements, keys)
    if not heavy_keys:
        return _match_flows(movements, keys, _accumulate_in_tasks)
    regular_df, skewed_df = split_by_heavy_keys(movements, keys, heavy_keys)
    return _match_flows(regular_df, keys, _accumulate_in_tasks).unionByName(
        _match_flows(skewed_df, keys, _accumulate_in_slices)
    )


def _match_flows(
    movements: DataFrame, keys: Sequence[str], accumulate_fn: Callable[..., DataFrame]
) -> DataFrame:
    amount = col("amount")
    is_inflow = col("is_inflow")
    net = col("net")
    signed_amount = when(is_inflow, amount).otherwise(-amount)
    time_order = ["ts", "is_inflow", "id"]
    movement = struct(*movements.drop(*keys, "is_inflow").columns).alias("movement")
    rows = movements.select(*keys, *time_order, "amount", movement)
    rows = accumulate_fn(
        rows,
        keys,
        time_order,
        F.sum,
        {"net": signed_amount, "got": greatest(signed_amount, lit(0))},
    )
    # The running minimum of the net position gives the amount drawn from the opening balance.
    shortfall_cols = {
        "low": least(net, lit(0)),
        "low_before": least(net - signed_amount, lit(0)),
    }
    rows = accumulate_fn(rows, keys, time_order, F.min, shortfall_cols)

    total_in = col("got")
    total_out = col("got") - net
    begin = when(is_inflow, total_in - amount).otherwise(
        total_out - amount + col("low_before")
    )
    end = when(is_inflow, total_in).otherwise(total_out + col("low"))
    interval = struct(end.alias("end"), begin.alias("begin"), "movement").alias(
        "stretch"
    )
    intervals_df = rows.filter(begin < end).select(*keys, "is_inflow", interval)
    # In descending order of end offset, each side's most recent interval covers the current offset.
    current_interval = col("stretch")
    side_cols = {
        "inflow": when(is_inflow, current_interval),
        "outflow": when(~is_inflow, current_interval),
    }
    candidates_df = accumulate_fn(
        intervals_df, keys, [desc("stretch.end"), "is_inflow"], F.min, side_cols
    )
    overlap = col("stretch.end") - greatest("inflow.begin", "outflow.begin")
    return (
        filter_not_null(candidates_df, *side_cols)
        .filter(overlap > 0)
        .select(
            *keys,
            *(col(side)["movement"].alias(side) for side in side_cols),
            overlap.cast(movements.schema["amount"].dataType).alias("amount"),
        )
    )


def _accumulate_in_tasks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    aggregate: Aggregate,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add the running aggregate of each value. Successive calls share one shuffle."""
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return rows.withColumns(
        {name: aggregate(value).over(running_window) for name, value in values.items()}
    )


def _accumulate_in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    aggregate: Aggregate,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add running aggregates for skewed keys, seeding each slice with the aggregate of prior slices."""
    sliced_df = with_range_slices(rows, [*keys, *order]).withColumns(dict(values))
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows_df = (
        sliced_df.groupBy(*keys, "slice")
        .agg(*(aggregate(name).alias(name) for name in values))
        .withColumns({name: aggregate(name).over(preceding_window) for name in values})
    )
    seeded_df = sliced_df.unionByName(seed_rows_df, allowMissingColumns=True)
    columns = {name: col(name) for name in values}
    accumulated_df = _accumulate_in_tasks(
        seeded_df, [*keys, "slice"], ["place"], aggregate, columns
    )
    return filter_not_null(accumulated_df, "place").drop("slice", "place")
