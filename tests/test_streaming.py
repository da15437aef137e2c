"""Tests for streaming jobs with restarts and out-of-order data."""

from __future__ import annotations

import random
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ledgerlight.functions.periods import DAY, HOUR, MINUTE, utc
from ledgerlight.plans import streams
from ledgerlight.plans.directory import get_equivalent_sql
from ledgerlight.runtime import create_local_df
from ledgerlight.sources.tables import read_table
from ledgerlight.streaming import monitors
from ledgerlight.streaming.files import read_table_stream
from ledgerlight.streaming.keyed_table import KeyedTable
from tests import brute_force
from tests.support import (
    assert_rows,
    collect_rows,
    run_sql,
    read_stored_records,
    write_export,
)

NOON = utc("2024-05-02T12:00")


def run_in_three_batches(spark, report, table_name, records, base_dir):
    """Write shuffled records to three files, running the job after each write."""
    shuffled = random.Random(4).sample(records, len(records))
    for batch_index in range(3):
        export = write_export(
            base_dir / "export", **{table_name: shuffled[batch_index::3]}
        )
        result_df = report(spark, export, str(base_dir / "job"))
    return result_df


@pytest.mark.parametrize(
    ("report", "name"),
    [
        (streams.stream_error_monitor, "payments"),
        (streams.stream_alert_transitions, "payments"),
        (streams.stream_aml_monitor, "payments"),
        (streams.stream_recovery_monitor, "apm_spans"),
        (streams.stream_slowdown_incidents, "apm_spans"),
        (streams.stream_profile_upsert, "customer_profiles"),
    ],
)
def test_stream_matches_sql_with_out_of_order_data_and_restarts(
    spark, typical_export, tmp_path, report, name
):
    result_df = run_in_three_batches(
        spark, report, name, read_stored_records(typical_export, name), tmp_path
    )
    assert_rows(
        result_df, collect_rows(run_sql(typical_export, get_equivalent_sql(report)))
    )


def test_alerts_open_go_silent_recover_and_are_retracted(spark, tmp_path):
    def run_batch(*payments):
        records = [
            {
                "payment_id": 1,
                "payment_type": payment_type,
                "ts": NOON + hour * HOUR,
                "status": status,
            }
            for payment_type, hour, status in payments
        ]
        export = write_export(tmp_path / "export", payments=records)
        transitions_df = streams.stream_alert_transitions(
            spark, export, f"{tmp_path}/job", threshold=0.5
        )
        return [
            ((start - NOON) // HOUR, state, end and (end - NOON) // HOUR, event)
            for payment_type, start, state, _, end, event in sorted(
                collect_rows(transitions_df)
            )
            if payment_type == "SEPA"
        ]

    initial_transitions = [(0, "ok", 1, None), (1, "active", 2, "opened")]
    assert run_batch(("SEPA", 0, "completed"), ("SEPA", 1, "error")) == [
        (0, "ok", 1, None),
        (1, "active", None, "opened"),
    ]
    assert run_batch(("CARD", 4, "completed")) == [
        *initial_transitions,
        (2, "silent", None, None),
    ]
    assert run_batch(("SEPA", 3, "failed"), ("SEPA", 4, "completed")) == [
        *initial_transitions,
        (2, "silent", 3, None),
        (3, "active", 4, None),
        (4, "ok", None, "recovered"),
    ]
    assert run_batch(("SEPA", 1, "completed"), ("SEPA", 2, "completed")) == [
        (0, "ok", 3, None),
        (3, "active", 4, "opened"),
        (4, "ok", None, "recovered"),
    ]


def test_stream_redact_masks_and_stores_each_payment_once(spark, export, tmp_path):
    payments = read_stored_records(export, "payments")
    expected = []
    for payment in payments:
        pii_categories = []
        masked = brute_force.mask_all(payment, pii_categories)
        masked["pan"] = (masked["card"] or {}).get("pan")
        fields = ("payment_id", "ts", "iban", "pan", "memo", "error_message")
        expected.append(
            (*(masked[field] for field in fields), *brute_force.totals(pii_categories))
        )
    result_df = run_in_three_batches(
        spark, streams.stream_redact, "payments", payments, tmp_path
    )
    assert_rows(result_df, expected)
    stored_columns = spark.read.parquet(str(tmp_path / "job" / "table")).columns
    assert stored_columns[:-2] == read_table(spark, export, "payments").columns


def test_aml_monitor_ignores_late_duplicate_but_flags_second_payment(spark, tmp_path):
    def run_batch(payment_id, ts):
        payment = {
            "payment_id": payment_id,
            "ts": ts,
            "sender_id": "A",
            "currency": "EUR",
        }
        export = write_export(tmp_path, payments=[{**payment, "amount": Decimal(9000)}])
        return collect_rows(
            streams.stream_aml_monitor(spark, export, str(tmp_path / "job"))
        )

    assert (
        run_batch(1, NOON) == run_batch(2, NOON + 400 * DAY) == run_batch(1, NOON) == []
    )
    assert run_batch(3, NOON + HOUR) == [("A", "EUR", NOON.date(), 0, 2, 18000)]


def test_running_monitor_evicts_state_older_than_watermark(spark, tmp_path):
    def write_payment(payment_id, ts):
        payment = {
            "payment_id": payment_id,
            "ts": ts,
            "sender_id": "A",
            "currency": "EUR",
        }
        return write_export(
            tmp_path, payments=[{**payment, "amount": Decimal(100_000)}]
        )

    stream_df = read_table_stream(spark, write_payment(1, NOON), "payments")
    monitor = monitors.aml_monitor(stream_df, str(tmp_path / "job"), lateness=DAY)
    query = monitor.start(every="100 milliseconds")
    try:
        for payment_id, ts in [(2, NOON + 9 * DAY), (3, NOON + 9 * DAY), (4, NOON)]:
            query.processAllAvailable()
            write_payment(payment_id, ts)
        query.processAllAvailable()
        state_row_counts = sorted(
            state.numRowsTotal for state in query.lastProgress.stateOperators
        )
        metrics = query.lastProgress.stateOperators[0].customMetrics
    finally:
        query.stop()
    assert any(name.startswith("rocksdb") for name in metrics)
    assert state_row_counts == [1, 2]
    findings_df = monitor.read().select("day", "high_value")
    assert_rows(findings_df, [(NOON.date(), 1), ((NOON + 9 * DAY).date(), 2)])


def test_crash_between_upsert_and_checkpoint_does_not_double_count(
    spark, tmp_path, monkeypatch
):
    payment = {"ts": NOON, "payment_type": "CARD"}
    export = write_export(tmp_path, payments=[{**payment, "status": "error"}, payment])
    stream_df = read_table_stream(spark, export, "payments")
    monitor = monitors.error_monitor(
        stream_df, str(tmp_path / "job"), MINUTE, 0.5, lateness=DAY
    )
    original_upsert = KeyedTable.upsert

    def upsert_and_crash(self, batch, batch_id):
        original_upsert(self, batch, batch_id)
        raise OSError("a crash made up for this test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", upsert_and_crash)
        monitor.start().awaitTermination()
    monitor.start().awaitTermination()
    assert collect_rows(monitor.read()) == [(NOON, "CARD", 2, 1, 50.0, "ok")]

    write_export(tmp_path, payments=[{**payment, "status": "failed"}] * 2)
    monitor.start().awaitTermination()
    assert collect_rows(monitor.read()) == [(NOON, "CARD", 4, 3, 75.0, "active")]


def test_keyed_table_ignores_uncommitted_upserts_and_compacts(spark, tmp_path):
    def make_batch(*records):
        return create_local_df(spark, records, "key string, version int, value string")

    table = KeyedTable(make_batch(), str(tmp_path), ["key"], ["version"], fan_in=2)
    assert collect_rows(table.read()) == []
    table.upsert(make_batch(("a", 2, "new"), ("a", 1, "old"), ("b", 1, "set")), 0)
    table.upsert(make_batch(("b", 9, "half written")), 1)
    next(Path(tmp_path).glob("table/1/*/_SUCCESS")).unlink()
    assert_rows(table.read(), [("a", 2, "new"), ("b", 1, "set")])

    for batch_id, record in enumerate(
        [("a", 0, "late"), ("b", 2, None), ("c", 1, "added")], 1
    ):
        table.upsert(make_batch(record), batch_id)
    assert_rows(table.read(), [("a", 2, "new"), ("b", 2, None), ("c", 1, "added")])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1

    for batch_id in (4, 5, 6):
        table.upsert(make_batch(("c", batch_id, "again")), batch_id)
    assert_rows(table.read(), [("a", 2, "new"), ("b", 2, None), ("c", 6, "again")])
    assert spark.read.parquet(str(next(tmp_path.glob("table/5/*")))).count() == 1
