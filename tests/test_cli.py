"""Test the command-line interface."""

from __future__ import annotations

import pytest

from ledgerlight import cli
from ledgerlight.functions.periods import utc
from ledgerlight.plans.compliance import audit_gaps
from tests.support import assert_rows, collect_rows


def test_list_prints_options_and_descriptions(capsys):
    cli.main(["list"])
    assert (
        "party_transactions(now, account)\n    All that one account"
        in capsys.readouterr().out
    )


def test_run_passes_options_and_saves_the_result(
    spark, tiny_export, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    output_path = str(tmp_path / "gaps")
    cli.main(
        [
            "run",
            "audit_gaps",
            tiny_export,
            "--set",
            "now=2024-01-15",
            "--save",
            output_path,
        ]
    )
    assert_rows(
        spark.read.parquet(output_path),
        collect_rows(audit_gaps(spark, tiny_export, utc("2024-01-15"))),
    )


@pytest.mark.parametrize(
    "arguments",
    ["nothing x", "audit_gaps x --set colour=red", "audit_gaps x --set now=yesterday"],
)
def test_invalid_arguments_exit_before_spark_starts(arguments, monkeypatch):
    monkeypatch.delattr(cli, "build_session")
    with pytest.raises(SystemExit):
        cli.main(["run", *arguments.split()])
