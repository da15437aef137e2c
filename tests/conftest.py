"""Shared pytest fixtures for the Spark session and test exports."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from ledgerlight.operators.skew import DEFAULT_ROWS_PER_TASK, ROWS_PER_TASK_SETTING
from ledgerlight.sources.tables import TABLES, get_table_path
from tests.hostile import write_corrupted_export
from tests.support import make_arrow_table, setting


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Return a session with a large UTC offset, since results must not depend on the time zone."""
    return _create_session(tmp_path_factory.getbasetemp() / "shared")


@cache
def _create_session(shared_folder: Path) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.checkpoint.dir", str(shared_folder))
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def exports() -> Path:
    """Return the root directory of the sample exports."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_export(exports: Path) -> str:
    """Return the path to the smallest sample export."""
    return str(exports / "sf0.001")


@pytest.fixture(scope="session")
def typical_export(exports: Path) -> str:
    """Return the path to a sample export for which every report is non-empty."""
    return str(exports / "sf0.01")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def sample_export(request: pytest.FixtureRequest, exports: Path) -> str:
    """Parametrize over the sample exports that are large enough to train on."""
    return _create_sample_export(exports, request.param)


@pytest.fixture(scope="session", params=["sf0.01", "odd", "hostile", "empty"])
def export(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    exports: Path,
    tiny_export: str,
    tmp_path_factory: pytest.TempPathFactory,
) -> str:
    """Parametrize over two sample exports, a corrupted export and an empty export."""
    export_dir = tmp_path_factory.mktemp("export")
    if request.param == "hostile":
        return write_corrupted_export(tiny_export, export_dir)
    if request.param == "empty":
        for name in TABLES:
            pq.write_table(
                make_arrow_table(name, []), get_table_path(str(export_dir), name)
            )
        return str(export_dir)
    return _create_sample_export(exports, request.param)


@pytest.fixture(params=[DEFAULT_ROWS_PER_TASK, 7], ids=["ordinary keys", "heavy keys"])
def either_path(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test with the default rows per task, then with few enough to trigger skew handling."""
    with setting(spark, ROWS_PER_TASK_SETTING, request.param):
        yield


def _create_sample_export(exports: Path, name: str) -> str:
    if name == "odd" and not (exports / name).is_dir():
        pytest.skip("There is no odd export.")
    return str(exports / name)
