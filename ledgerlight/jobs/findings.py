"""Write investigation findings as Parquet tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.runtime import run_concurrently, written

Findings = dict[str, DataFrame]


def write_findings(
    spark: SparkSession, out_dir: str, steps: Mapping[str, Callable[[], DataFrame]]
) -> Findings:
    """Run independent steps concurrently, writing each to a new Parquet table ``out_dir/<name>``.

    Existing findings are never overwritten. The written tables are returned by name.
    """

    def write(name: str) -> DataFrame:
        return written(steps[name](), f"{out_dir}/{name}")

    return dict(
        zip(steps, run_concurrently(spark, *(partial(write, name) for name in steps)))
    )
