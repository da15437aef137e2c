"""Mask every string in a record, at any nesting depth, while preserving the schema.

Each row's strings are collected into arrays, masked, and written back by position. The query plan
therefore contains the masking expressions once per nesting depth, regardless of the field count.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat

from ledgerlight.functions.masks import (
    CATEGORIES,
    apply_masks_sql,
    mask_pii_sql,
    redaction_totals,
    pii_prefilter_sql,
)
from ledgerlight.functions.nested import (
    StringSlots,
    zip_nested_sql,
    transform_nested_sql,
    flatten_nested_sql,
)
from ledgerlight.functions.spans import redact_spans_sql
from ledgerlight.redaction.entities import Detector, detect_spans


def redact_records(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    detector: Detector | None = None,
    categories: Sequence[str] = CATEGORIES,
) -> DataFrame:
    """Mask all strings in ``columns`` (default: all columns) of a batch or streaming DataFrame.

    ``redaction_count`` and ``redacted_types`` are added as the last two columns. Added columns
    never overwrite input columns: name collisions are resolved by appending underscores. Map and
    variant keys, numbers and nulls are never changed, even if they contain PII.

    Passing a ``detector`` enables a second stage, which replaces the names, addresses and other
    entities detected in the masked text. ``stage_one_count``, ``stage_one_types`` and
    ``stage_two_count`` are then added to report results per stage.
    """
    # Alias the input columns by position to avoid collisions with intermediate names.
    names, aliases = df.columns, [f"_column{i}" for i in range(len(df.columns))]
    target_cols = (
        aliases if columns is None else [aliases[names.index(name)] for name in columns]
    )
    redacted_df = _redact(df.toDF(*aliases), target_cols, detector, categories)
    for added_col in redacted_df.columns[len(names) :]:
        while added_col in map(str.lower, names):
            added_col += "_"
        names = [*names, added_col]
    return redacted_df.toDF(*names)


def _redact(
    df: DataFrame,
    columns: Sequence[str],
    detector: Detector | None,
    categories: Sequence[str],
) -> DataFrame:
    fields = [df.schema[name] for name in columns]
    slots = StringSlots(fields, changes="_changed")
    depths = list(slots.gathered)
    for depth in depths:
        strings_sql = f"array({', '.join(slots.gathered[depth])})"
        if detector is None:
            df = _mask_candidates(df, depth, strings_sql, categories)
        else:
            df = _mask_and_detect(df, depth, strings_sql, categories, detector)

    redactions = _collect_redactions("_changed", depths)
    stage_cols = {}
    if detector is not None:
        pattern_redactions = _collect_redactions("_masked", depths)
        stage_one_totals = redaction_totals(pattern_redactions)
        stage_cols = {
            "stage_one_count": stage_one_totals["redaction_count"],
            "stage_one_types": stage_one_totals["redacted_types"],
            "stage_two_count": redaction_totals(redactions)["redaction_count"],
        }
        redactions = concat(pattern_redactions, redactions)
    rebuilt_cols = {name: F.expr(sql) for name, sql in slots.rebuilt.items()}
    temp_cols = [
        f"{prefix}{depth}"
        for prefix in ("_masked", "_spans", "_changed")
        for depth in depths
    ]
    return df.withColumns(
        {**rebuilt_cols, **stage_cols, **redaction_totals(redactions)}
    ).drop(*temp_cols)


def _mask_candidates(
    df: DataFrame, depth: int, strings_sql: str, categories: Sequence[str]
) -> DataFrame:
    """Mask strings that match the PII prefilter. Most do not, and yield null to avoid a copy."""
    masked_sql = f"if({pii_prefilter_sql('_text', categories)}, {apply_masks_sql('_text', categories)}, NULL)"
    changed_sql = transform_nested_sql(strings_sql, depth, "_text", masked_sql)
    return df.selectExpr("*", f"{changed_sql} AS _changed{depth}")


def _mask_and_detect(
    df: DataFrame,
    depth: int,
    strings_sql: str,
    categories: Sequence[str],
    detector: Detector,
) -> DataFrame:
    masked_col = f"_masked{depth}"
    spans_col = f"_spans{depth}"
    stage_one_sql = transform_nested_sql(
        strings_sql, depth, "_text", mask_pii_sql("_text", categories)
    )
    texts = F.expr(transform_nested_sql(masked_col, depth, "_value", "_value.text"))
    redacted_sql = redact_spans_sql("_value.text", "_entities")
    stage_two_sql = zip_nested_sql(
        masked_col, spans_col, depth, "_value, _entities", redacted_sql
    )
    return (
        df.selectExpr("*", f"{stage_one_sql} AS {masked_col}")
        .withColumn(spans_col, detect_spans(texts, detector, nesting=depth + 1))
        .selectExpr("*", f"{stage_two_sql} AS _changed{depth}")
    )


def _collect_redactions(col_prefix: str, depths: Iterable[int]) -> Column:
    """Flatten a row's redactions from the per-depth result columns into one array."""
    found_exprs = [
        f"{flatten_nested_sql(f'{col_prefix}{depth}', depth)}.found" for depth in depths
    ]
    flattened_exprs = [
        f"coalesce(flatten(array_compact({expr})), array())" for expr in found_exprs
    ]
    return F.expr(
        f"flatten(array({', '.join(['CAST(array() AS array<string>)', *flattened_exprs])}))"
    )
