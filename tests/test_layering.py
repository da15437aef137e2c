"""Test fund tracing across accounts against synthetic layering schemes and brute-force references."""

from __future__ import annotations

import random
from collections import defaultdict, deque
from decimal import Decimal

import pytest

from ledgerlight.analyses.layering import detect_layering, detect_fan_in_out
from ledgerlight.functions.periods import HOUR, MICROSECOND, utc
from ledgerlight.operators.lots import match_fifo
from ledgerlight.operators.skew import DEFAULT_ROWS_PER_TASK, ROWS_PER_TASK_SETTING
from ledgerlight.operators.successors import find_next_similar, trace_simple_paths
from ledgerlight.runtime import create_local_df
from tests.support import assert_rows, collect_rows, setting, table

NOON = utc("2024-05-02T12:00")


def make_payments_df(spark, transfers):
    records = [
        {
            "payment_id": payment_id,
            "status": "completed",
            "currency": "EUR",
            "sender_id": sender,
            "receiver_id": receiver,
            "amount": Decimal(amount),
            "ts": NOON + delay,
        }
        for payment_id, (sender, receiver, amount, delay) in enumerate(transfers)
    ]
    return table(spark, "payments", records * 2)


def test_detects_funds_that_fan_out_and_reconverge(spark):
    mules = ["m1", "m2", "m3"]
    transfers = [
        *(("boss", mule, "9000", 0 * HOUR) for mule in [*mules, "slow", "greedy"]),
        *((mule, "pool", "8100", 72 * HOUR) for mule in mules),
        ("slow", "pool", "9000", 72 * HOUR + MICROSECOND),
        ("greedy", "pool", "8099.99", HOUR),
        ("pool", "haven", "8100", 73 * HOUR),
        ("haven", "boss", "8000", 74 * HOUR),
    ]
    layering_df = detect_layering(make_payments_df(spark, transfers)).filter(
        "origin = 'boss'"
    )
    assert_rows(
        layering_df.drop("origin", "currency", "first_ts"),
        [
            ("pool", 3, 3, True, 2, 27000, 24300, NOON + 72 * HOUR),
            ("haven", 3, 3, True, 3, 27000, 8100, NOON + 73 * HOUR),
        ],
    )


@pytest.mark.parametrize(
    ("rows_per_task", "min_pct"), [(DEFAULT_ROWS_PER_TASK, 90), (28, 70)]
)
def test_successors_match_brute_force_with_skewed_keys(spark, rows_per_task, min_pct):
    rng = random.Random(min_pct)

    def generate_transactions():
        accounts = rng.choices(["hot", "a", "b", "c"], [9, 1, 1, 1], k=400)
        amounts = [*range(1, 120), 9 * 10**17 - 1, 9 * 10**17, 10**18 - 1, 10**18]
        timestamps = rng.choices(range(-20, 40), k=400)
        return list(zip(range(400), accounts, timestamps, rng.choices(amounts, k=400)))

    inflows = generate_transactions()
    outflows = generate_transactions()
    expected = []
    for in_id, in_account, in_ts, in_amount in inflows:
        candidates = sorted(
            (out_ts, out_id)
            for out_id, out_account, out_ts, out_amount in outflows
            if out_account == in_account
            and out_ts > in_ts
            and min_pct * in_amount <= 100 * out_amount <= 100 * in_amount
        )
        expected += [(in_id, out_id, out_ts) for out_ts, out_id in candidates[:1]]
    schema = "id long, account string, at long, value long"
    input_dfs = (create_local_df(spark, rows, schema) for rows in (inflows, outflows))
    with setting(spark, ROWS_PER_TASK_SETTING, rows_per_task):
        assert_rows(find_next_similar(*input_dfs, ["account"], min_pct), expected)


def test_long_paths_stop_before_revisiting_a_node(spark):
    nodes = [*range(40), 25, *range(100, 110), 105, 0]
    last_edge = len(nodes) - 2
    edges = [
        (i, i + 1 if i < last_edge else None, *nodes[i : i + 2])
        for i in range(last_edge + 1)
    ]
    paths = trace_simple_paths(
        create_local_df(spark, edges, "id long, next long, source int, target int")
    )

    def is_simple_path(start, end):
        return len(set(nodes[start : end + 2])) == end + 2 - start

    assert dict(collect_rows(paths.select("id", "path.id"))) == {
        start: [
            end for end in range(start, last_edge + 1) if is_simple_path(start, end)
        ]
        for start in range(last_edge + 1)
    }


def test_detects_fan_out_and_fan_in_of_a_split_amount(spark):
    mules = ["m1", "m2", "m3"]
    transfers = [
        ("boss", "front", "30000", 0 * HOUR),
        ("pool", "haven", "27000", 80 * HOUR),
        *(("front", mule, "9000", 72 * HOUR) for mule in mules),
        *((mule, "pool", "9000", 75 * HOUR) for mule in mules),
        *(
            ("boss", account, "30000", 0 * HOUR)
            for account in ("slow", "thrifty", "loyal")
        ),
        *(("slow", f"{mule}a", "9000", 72 * HOUR + MICROSECOND) for mule in mules),
        *(("thrifty", f"{mule}b", "8999.99", HOUR) for mule in mules),
        *(("loyal", "landlord", "9000", HOUR) for _ in mules),
    ]
    assert_rows(
        detect_fan_in_out(make_payments_df(spark, transfers)).drop(
            "currency", "ts", "first_ts"
        ),
        [
            ("fan_out", 0, "front", 30000, 27000, 3, 3, NOON + 72 * HOUR),
            ("fan_in", 1, "pool", 27000, 27000, 3, 3, NOON + 75 * HOUR),
        ],
    )


def test_fifo_links_match_reference_queue(spark, either_path):
    rng = random.Random(5)
    accounts = ["hot"] * 120 + rng.choices("abcdefghijklmnopqrstuvwxyz", k=150)
    transactions = [
        (
            account,
            rng.randrange(25),
            rng.random() < 0.5,
            txn_id,
            rng.choice([1, 2, 3, 5, 40]),
        )
        for txn_id, account in enumerate(accounts)
    ]
    queues, expected = defaultdict(deque), []
    for account, _, is_inflow, txn_id, amount in sorted(transactions):
        queue = queues[account]
        if is_inflow:
            queue.append((txn_id, amount))
        while not is_inflow and amount and queue:
            inflow_id, remaining = queue.popleft()
            expected.append(
                (account, inflow_id, txn_id, allocated := min(remaining, amount))
            )
            amount -= allocated
            if remaining > allocated:
                queue.appendleft((inflow_id, remaining - allocated))

    invalid_rows = [
        (None, 1, True, -1, 9),
        ("hot", None, True, -2, 9),
        ("hot", 3, False, -3, -9),
    ]
    schema = "account string, ts bigint, is_inflow boolean, id bigint, amount bigint"
    links = match_fifo(
        create_local_df(spark, transactions + invalid_rows, schema), ["account"]
    )
    assert_rows(
        links.selectExpr("account", "inflow.id AS paid", "outflow.id", "amount"),
        expected,
    )
