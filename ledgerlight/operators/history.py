"""Build field-level change history (SCD Type 2) from versioned records."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, get, lag, lit, posexplode, struct

from ledgerlight.operators.ordering import latest_versions, with_global_row_number
from ledgerlight.operators.skew import estimate_heavy_keys, split_by_heavy_keys

ShiftFunction = Callable[[DataFrame, list[str], str, int], DataFrame]


def change_history(
    versions: DataFrame,
    key: str,
    time_col: str,
    version_col: str,
    fields: Sequence[str],
) -> DataFrame:
    """Return one row per ``key``, ``field`` and validity period, with the version that started it.

    A period runs from ``valid_from`` (inclusive) to ``valid_to`` (exclusive; null if current).
    ``value`` and ``previous_value`` are strings, compared with null-safe equality. When versions
    share a ``time_col`` value, the highest ``version_col`` is used. ``fields`` are dotted paths.

    Non-skewed keys need one shuffle. Keys with too many versions for a single task are sorted in
    parallel, and adjacent rows are matched with a self-join on row number.
    """
    values = array(*(col(field).cast("string") for field in fields))
    snapshots = versions.select(
        key, col(time_col).alias("valid_from"), version_col, values.alias("_values")
    )

    def build_periods(rows: DataFrame, shift: ShiftFunction) -> DataFrame:
        changes = (
            shift(
                latest_versions(rows, [key, "valid_from"], [version_col]),
                [key],
                "_values",
                1,
            )
            .select("*", posexplode("_values").alias("_field", "value"))
            .withColumn("previous_value", get("_shifted", "_field"))
            .filter("_shifted IS NULL OR NOT value <=> previous_value")
            .drop("_values", "_shifted")
        )
        return shift(changes, [key, "_field"], "valid_from", -1).select(
            key,
            get(lit(list(fields)), "_field").alias("field"),
            "valid_from",
            col("_shifted").alias("valid_to"),
            version_col,
            "value",
            "previous_value",
        )

    heavy_keys = estimate_heavy_keys(snapshots, [key])
    regular_df, skewed_df = (
        split_by_heavy_keys(snapshots, [key], heavy_keys)
        if heavy_keys
        else (snapshots, None)
    )
    history = build_periods(regular_df.repartition(key), _shift_in_window)
    return (
        history
        if skewed_df is None
        else history.unionByName(build_periods(skewed_df, _shift_by_join))
    )


def _shift_in_window(rows: DataFrame, by: list[str], name: str, back: int) -> DataFrame:
    window = Window.partitionBy(*by).orderBy("valid_from")
    return rows.withColumn("_shifted", lag(name, back).over(window))


def _shift_by_join(rows: DataFrame, by: list[str], name: str, back: int) -> DataFrame:
    numbered = with_global_row_number(rows, [*by, "valid_from"], "_number")
    join_key = struct(*by, "_number")
    shifted = numbered.withColumn("_number", col("_number") + back)
    shifted_values = shifted.select(
        join_key.alias("_place"), col(name).alias("_shifted")
    )
    joined = numbered.withColumn("_place", join_key).join(
        shifted_values, "_place", "left"
    )
    return joined.drop("_place", "_number")
