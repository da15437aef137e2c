"""The command line: list the reports, or run one of them on an export."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import datetime
from typing import Any

from ledgerlight.functions.periods import utc
from ledgerlight.plans.directory import ReportFn, all_reports
from ledgerlight.runtime import build_session

_TYPE_CONVERTERS = {datetime: utc, int: int, float: float}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the requested command."""
    reports, parser = all_reports(), _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, report in reports.items():
            summary = inspect.getdoc(report).splitlines()[0]
            print(f"{name}({', '.join(_get_default_options(report))})\n    {summary}")
        return

    if args.report not in reports:
        parser.error(
            f"there is no report {args.report!r}; the command 'list' names them all"
        )
    try:
        options = _parse_options(reports[args.report], args.set)
    except ValueError as error:
        parser.error(str(error))
    result = reports[args.report](build_session(args.master), args.data_dir, **options)
    if args.save is None:
        result.show(truncate=60)
    else:
        result.write.format(args.format).option("header", "true").save(args.save)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerlight", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name each report, its options and its purpose")
    run_parser = subparsers.add_parser("run", help="run one report")
    run_parser.add_argument("report")
    run_parser.add_argument("data_dir", help="the folder of the export")
    run_parser.add_argument(
        "--set", action="append", default=[], metavar="OPTION=VALUE"
    )
    run_parser.add_argument(
        "--save", metavar="PATH", help="write all rows instead of showing the first"
    )
    run_parser.add_argument(
        "--format", choices=["parquet", "json", "csv"], default="parquet"
    )
    run_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit has set one"
    )
    return parser


def _get_default_options(report: ReportFn) -> dict[str, Any]:
    """Return a report's optional parameters with their defaults."""
    parameters = inspect.signature(report).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }


def _parse_options(report: ReportFn, assignments: Sequence[str]) -> dict[str, Any]:
    defaults = _get_default_options(report)
    options = {}
    for name, _, value in (assignment.partition("=") for assignment in assignments):
        if name not in defaults:
            raise ValueError(f"{report.__name__} has no option {name!r}")
        options[name] = _TYPE_CONVERTERS.get(type(defaults[name]), str)(value)
    return options
