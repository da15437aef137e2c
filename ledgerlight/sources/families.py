"""Read exported tables by index pattern.

Each table is a family of daily indices, such as ``transactions-2024.01.05``. A pattern can match
specific dates within one family, or span several families.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, struct, translate

from ledgerlight.errors import SourceUnavailableError
from ledgerlight.functions.access_rules import (
    check_pattern,
    matches_globs,
    name_matches_globs,
)
from ledgerlight.functions.periods import ALL_TIME, DAY, MONTH, YEAR, Period, utc_date
from ledgerlight.functions.predicates import any_of
from ledgerlight.operators.unions import union_tables
from ledgerlight.sources.tables import TABLES, read_table

# Columns added to every record: its identifier within the result set, and its event time.
RECORD_ID, EVENT_TIME = "_id", "_time"


@dataclass(frozen=True)
class IndexFamily:
    """A table's index name prefixes and the timestamp column that supplies the date suffix.

    If ``dated_by`` is None, each row stores its index name in ``index_name``.
    """

    table: str
    prefixes: tuple[str, ...]
    dated_by: str | None

    def may_match(self, glob: str) -> bool:
        """Return whether an index in this family could match a glob."""
        literal_prefix, wildcard, _ = glob.partition("*")
        return any(
            literal_prefix.startswith(prefix)
            or bool(wildcard and prefix.startswith(literal_prefix))
            for prefix in self.prefixes
        )

    def rows_matching(self, globs: Sequence[str]) -> Column:
        """Return a predicate for rows whose index name matches any of the globs."""
        if all(name_matches_globs(f"{prefix}*", globs) for prefix in self.prefixes):
            return lit(True)
        if self.dated_by is None:
            return matches_globs("index_name", globs)
        (prefix,) = self.prefixes
        date_suffix = translate(utc_date(self.dated_by).cast("string"), "-", ".")
        index_name = concat(lit(prefix), coalesce(date_suffix, lit("undated")))
        # A filter on the computed name cannot be pushed down to the scan, but a time range can.
        periods = [
            _parse_glob_period(glob, prefix) for glob in globs if self.may_match(glob)
        ]
        return any_of(
            period.covers(self.dated_by) for period in periods
        ) & matches_globs(index_name, globs)


INDEX_FAMILIES = (
    IndexFamily("payments", ("transactions-",), "ingested_at"),
    IndexFamily("audit_events", ("audit-",), "ts"),
    IndexFamily("app_logs", ("logs-", ".logs-"), None),
    IndexFamily("apm_spans", ("apm-",), "ts"),
    IndexFamily("customer_profiles", ("customers-",), "updated_at"),
    IndexFamily("alert_events", ("alerts-",), "fired_at"),
)


def read_index_families(
    spark: SparkSession, data_dir: str, pattern: str, allow: Sequence[str] = ()
) -> DataFrame:
    """Validate an index pattern and read the records in the matching indices."""
    globs = check_pattern(pattern, allow)
    matching_families = [
        family for family in INDEX_FAMILIES if any(map(family.may_match, globs))
    ]
    if not matching_families:
        raise SourceUnavailableError(f"No index matches {pattern!r}.")

    def read_family(family: IndexFamily) -> DataFrame:
        spec = TABLES[family.table]
        key = col(spec.key)
        if len(matching_families) > 1:
            key = struct(lit(family.table).alias("table"), key.alias("key"))
        records = read_table(spark, data_dir, family.table).filter(
            family.rows_matching(globs)
        )
        return records.withColumns({RECORD_ID: key, EVENT_TIME: col(spec.time)})

    return union_tables([read_family(family) for family in matching_families])


def _parse_glob_period(glob: str, prefix: str) -> Period:
    """Parse the year, month or day following the glob's prefix, falling back to ``ALL_TIME``."""
    match = re.match(re.escape(prefix) + r"(\d{4})(?:\.(\d\d)(?:\.(\d\d))?)?", glob)
    if match is None:
        return ALL_TIME
    year, month, day = match.groups()
    try:
        start = datetime(int(year), int(month or 1), int(day or 1))
        return Period(
            start, start + (DAY if day else MONTH if month else YEAR), include_end=False
        )
    except (ValueError, OverflowError):
        return ALL_TIME
