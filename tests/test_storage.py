"""Test index storage, daily partitions, JSON indices and the shared checkpoint directory."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from ledgerlight.errors import RequestRejectedError
from ledgerlight.functions.periods import DAY, HOUR, Period, utc
from ledgerlight.plans import storage as reports
from ledgerlight.runtime import (
    checkpoint_df,
    make_temp_path,
    create_local_df,
    get_shared_dir,
)
from ledgerlight.sources.daily_slices import (
    read_daily_partitions,
    write_daily_partitions,
)
from ledgerlight.sources.index_store import (
    compute_index_stats,
    read_indices,
    write_indices,
)
from ledgerlight.sources.json_indices import read_quarantined_documents
from tests.support import assert_rows, collect_rows, write_export

INDEX_NAMES = [
    "logs-a",
    "logs-b",
    "Logs-a",
    ".logs-x",
    "007",
    "",
    "lögs /a=b%20+*",
    "logs-[x]{y}?",
]


@pytest.fixture
def indices(spark, tmp_path):
    root = str(tmp_path / "indices")
    write_indices(
        create_local_df(
            spark, [*enumerate(INDEX_NAMES)] * 2, "id int, index_name string"
        ),
        root,
    )
    return root


def test_arbitrary_index_names_round_trip(spark, indices):
    assert_rows(
        read_indices(spark, indices),
        [(name, i) for i, name in enumerate(INDEX_NAMES)] * 2,
    )


def test_reads_only_matching_allowed_indices(spark, indices):
    for file in Path(indices).glob("*=.logs-x/*.parquet"):
        file.write_bytes(b"deliberately corrupted for this test")
    result = read_indices(spark, indices, "*-a,logs-a,*x", allow=["logs-*"])
    assert collect_rows(result) == [("logs-a", 0)] * 2
    assert read_indices(
        spark, indices, "none", schema=result.drop("source_index").schema
    ).isEmpty()
    with pytest.raises(RequestRejectedError):
        read_indices(spark, indices, "logs-?")


def test_index_stats_match_stored_files(spark, indices):
    write_indices(
        create_local_df(spark, [(9, "logs-a")], "id int, index_name string"), indices
    )
    stats = {
        name: values
        for name, *values in collect_rows(compute_index_stats(spark, indices))
    }
    size_bytes = sum(
        file.stat().st_size for file in Path(indices).glob("*=logs-a/*.parquet")
    )
    assert stats.keys() == set(INDEX_NAMES)
    assert stats["logs-a"] == [False, 3, size_bytes] and stats[".logs-x"][:2] == [
        True,
        2,
    ]


def test_daily_write_overwrites_only_affected_partitions(spark, tmp_path):
    root = str(tmp_path / "days")
    monday = utc("2024-01-01")

    def write(*records):
        write_daily_partitions(
            create_local_df(spark, records, "id int, ts timestamp"), root
        )

    write((1, monday), (2, monday + DAY), (3, monday + 2 * DAY), (4, None))
    write((5, monday + DAY), (6, monday + DAY + 2 * HOUR))
    assert_rows(read_daily_partitions(spark, root).select("id"), zip([1, 3, 4, 5, 6]))
    filtered_df = read_daily_partitions(
        spark, root, Period(monday + HOUR, monday + DAY + HOUR)
    )
    assert collect_rows(filtered_df.select("id")) == [(5,)]
    partitions = {Path(file).parent.name for file in filtered_df.inputFiles()}
    assert partitions == {"day=2024-01-01", "day=2024-01-02"}
    assert read_daily_partitions(spark, root, Period(monday + 9 * DAY)).isEmpty()


def test_nulls_mistyped_fields_and_quarantines_malformed_documents(spark, tmp_path):
    documents = {
        '{"http_status": "007",\n "elapsed_ms": -1e2, "retry": "true"}': (
            7,
            -100.0,
            True,
            None,
        ),
        '{"http_status": 200.0, "elapsed_ms": "1e2", "retry": 1}': (
            None,
            None,
            None,
            None,
        ),
        '{"http_status": -0, "elapsed_ms": "1.50", "retry": "TRUE"}': (
            None,
            1.5,
            None,
            None,
        ),
        '{"client": "{\\"ip\\": \\"x\\"}", "http_status": 1234567890}': (
            None,
            None,
            None,
            None,
        ),
        '{"client": [{"ip": "x"}], "elapsed_ms": true, "retry": false}': (
            None,
            None,
            False,
            None,
        ),
        '{"client": {"ip": 5}, "Retry": true, "http_status": "2\\n"}': (
            None,
            None,
            None,
            None,
        ),
        '{"client": {"ip": ""}, "http_status": 1, "http_status": 2}': (
            2,
            None,
            None,
            "",
        ),
        '{"id": 99, "_end": "x", "document": {"retry": true}}': (
            None,
            None,
            None,
            None,
        ),
    }
    # Synthetic documents, deliberately malformed for this test.
    malformed = [
        "",
        "null",
        "[{}]",
        '{"retry": true',
        "{}}",
        "{} x",
        "{'retry': true}",
        '{"a": "\n"}',
    ]
    logs = [
        {"log_id": i, "index_name": f"logs-{i % 2}", "context": text}
        for i, text in enumerate([*documents, *malformed, None])
    ]
    root = str(tmp_path / "json")
    assert_rows(
        reports.union_drifting_indices(
            spark, write_export(tmp_path, app_logs=logs), root
        ),
        [(i, f"logs-{i % 2}", *values) for i, values in enumerate(documents.values())],
    )
    assert_rows(read_quarantined_documents(spark, root).select("text"), zip(malformed))


def test_checkpoints_and_temp_paths_use_configured_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    assert checkpoint_df(spark.range(3)).count() == 3
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) > existing_checkpoints
    assert make_temp_path(spark, "x").startswith(checkpoint_dir)


def test_checkpoint_dir_follows_config_changes(spark, tmp_path):
    original_dir = spark.conf.get("spark.checkpoint.dir")
    for checkpoint_dir in (original_dir, str(tmp_path), original_dir):
        checkpoint_df(
            spark.builder.config("spark.checkpoint.dir", checkpoint_dir)
            .getOrCreate()
            .range(1)
        )
    assert len(list(tmp_path.glob("*/rdd-*"))) == 1


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
