"""Registry of reports and their equivalent DuckDB SQL queries."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

ReportFn = Callable[..., DataFrame]

TOPICS = (
    "gateway",
    "investigations",
    "storage",
    "catalog",
    "request_log",
    "filters",
    "aggregations",
    "redaction",
    "payments",
    "failures",
    "compliance",
    "telemetry",
    "streams",
)


def all_reports() -> dict[str, ReportFn]:
    """Return all report functions, keyed by name."""
    modules = [import_module(f"{__package__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_equivalent_sql(report: ReportFn) -> str | None:
    """Return SQL that reproduces a report from the exported tables, or None if there is none.

    Nondeterministic columns, such as file sizes, are omitted. Macros in the SQL files are
    expanded here: for example, ``redact(x)`` becomes the expression in ``sql/redact.sql``.
    """
    sql_dir = resources.files(__package__) / "sql"
    sql_file = sql_dir / report.__module__.rpartition(".")[2] / f"{report.__name__}.sql"
    if not sql_file.is_file():
        return None
    sql = sql_file.read_text(encoding="utf-8")
    for macro in ("redact", "mask_cards"):
        body = (sql_dir / f"{macro}.sql").read_text(encoding="utf-8")
        sql = re.sub(
            rf"\b{macro}\(([\w.]+)\)",
            lambda match: body.replace("$text", match[1]),
            sql,
        )
    return sql
