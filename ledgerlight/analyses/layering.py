"""Detect layering: funds moved rapidly through accounts to conceal their origin."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    posexplode,
    struct,
    unix_micros,
    when,
)

from ledgerlight.analyses.terms import BOOKED_STATUSES
from ledgerlight.functions.measures import money_sum
from ledgerlight.functions.periods import HOUR, MICROSECOND
from ledgerlight.functions.predicates import one_of
from ledgerlight.operators.buckets import filter_not_null
from ledgerlight.operators.lots import match_fifo
from ledgerlight.operators.successors import find_next_similar, trace_simple_paths
from ledgerlight.runtime import written


def link_transfers(
    payments: DataFrame, max_delay: timedelta = 72 * HOUR, min_pct: int = 90
) -> DataFrame:
    """Link each booked transfer between two accounts to the ``next`` one that forwards its funds.

    The next transfer is the first one the receiver sends afterwards, within ``max_delay`` and in
    the same currency, for ``min_pct`` to 100 percent of the amount. Multiple transfers may link to
    the same next transfer.
    """
    transfers = _get_booked_transfers(payments)
    unscaled_amount_sql = (
        f"bigint(amount * {10 ** payments.schema['amount'].dataType.scale}) AS value"
    )
    match_cols = ("currency", "id", "unix_micros(ts) AS at", unscaled_amount_sql)
    legs = (
        transfers.selectExpr(f"{account_col} AS account", *match_cols)
        for account_col in ("target", "source")
    )
    is_within_max_delay = col("next_at") - unix_micros("ts") <= max_delay // MICROSECOND
    return (
        transfers.join(
            find_next_similar(*legs, ["account", "currency"], min_pct), "id", "left"
        )
        .withColumn("next", when(is_within_max_delay, col("next")))
        .drop("next_at")
    )


def routes(transfers: DataFrame) -> DataFrame:
    """Find all simple paths (no repeated account) of two or more linked transfers, of any length.

    Returns each path's ``origin``, ``destination``, ``currency`` and ``hops``, and its ``first``
    and ``last`` transfer. Subpaths of longer paths are included.
    """
    return (
        trace_simple_paths(transfers)
        .select(
            col("path")[0].alias("first"), posexplode("path").alias("place", "last")
        )
        .filter("place > 0")
        .selectExpr(
            "first.source AS origin",
            "last.target AS destination",
            "first.currency",
            "place + 1 AS hops",
            "first",
            "last",
        )
    )


def detect_layering(
    payments: DataFrame, max_delay: timedelta = 72 * HOUR, min_pct: int = 90
) -> DataFrame:
    """Aggregate :func:`routes` by origin, destination and currency.

    ``is_split`` is true if funds leave the origin on multiple ``branches`` that reconverge. A
    transfer that ends multiple routes is counted once in ``received_amount``.
    """
    route_keys = ["origin", "destination", "currency"]
    last_transfer = struct("last.id", "last.amount").alias("arrival")
    transfer_routes = routes(link_transfers(payments, max_delay, min_pct)).select(
        "*", last_transfer
    )
    received = (
        transfer_routes.select(*route_keys, "arrival").distinct().groupBy(*route_keys)
    )
    sent = transfer_routes.groupBy(*route_keys).agg(
        count("*").alias("routes"),
        count_distinct("first.target").alias("branches"),
        (count_distinct("first.target") > 1).alias("is_split"),
        F.max("hops").alias("max_hops"),
        money_sum("first.amount").alias("sent_amount"),
        F.min("first.ts").alias("first_ts"),
        F.max("last.ts").alias("last_ts"),
    )
    summary = sent.join(
        received.agg(money_sum("arrival.amount").alias("received_amount")), route_keys
    )
    return summary.select(*sent.columns[:-2], "received_amount", "first_ts", "last_ts")


def trace_funds_fifo(payments: DataFrame) -> DataFrame:
    """Allocate inflows to outflows in FIFO order, per ``account`` and ``currency``.

    Each row gives the ``amount`` of an ``inflow`` allocated to an ``outflow``. Both structs hold a
    booked transfer's ``id``, ``ts``, ``amount`` and counterparty (``party``).
    """
    legs_sql = "stack(2, target, source, true, source, target, false) AS (account, party, is_inflow)"
    legs = _get_booked_transfers(payments).selectExpr(
        "id", "ts", "amount", "currency", legs_sql
    )
    return match_fifo(legs, ["account", "currency"])


def detect_fan_in_out(
    payments: DataFrame,
    max_delay: timedelta = 72 * HOUR,
    min_pct: int = 90,
    min_parties: int = 3,
) -> DataFrame:
    """Detect transfers split into smaller ones (``fan_out``) or pooled from them (``fan_in``).

    :func:`routes` misses these because no partial transfer is close to the full amount. A transfer
    is reported if :func:`trace_funds_fifo` traces at least ``min_pct`` percent of it to or from at
    least ``min_parties`` counterparties within ``max_delay``. ``transfers`` counts the partial
    transfers, which occur between ``first_ts`` and ``last_ts``.
    """
    delay = unix_micros("outflow.ts") - unix_micros("inflow.ts")
    patterns_sql = "stack(2, 'fan_out', inflow, outflow, 'fan_in', outflow, inflow)"
    transfer_keys = [
        col("whole.id").alias("payment_id"),
        "account",
        "currency",
        "whole.ts",
    ]
    return (
        trace_funds_fifo(payments)
        .filter(delay <= max_delay // MICROSECOND)
        .selectExpr(
            "account",
            "currency",
            "amount AS traced",
            f"{patterns_sql} AS (pattern, whole, part)",
        )
        .groupBy("pattern", *transfer_keys, "whole.amount")
        .agg(
            money_sum("traced").alias("traced_amount"),
            count("*").alias("transfers"),
            count_distinct("part.party").alias("parties"),
            F.min("part.ts").alias("first_ts"),
            F.max("part.ts").alias("last_ts"),
        )
        .filter(col("parties") >= min_parties)
        .filter(100 * col("traced_amount") >= min_pct * col("amount"))
    )


def _get_booked_transfers(payments: DataFrame) -> DataFrame:
    is_transfer = (col("amount") > 0) & (col("sender_id") != col("receiver_id"))
    account_cols = ("sender_id AS source", "receiver_id AS target")
    return written(
        filter_not_null(
            payments.filter(one_of("status", *BOOKED_STATUSES) & is_transfer),
            "ts",
            "currency",
        )
        .selectExpr("payment_id AS id", *account_cols, "currency", "amount", "ts")
        .distinct()
    )
