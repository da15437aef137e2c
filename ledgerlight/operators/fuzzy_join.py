"""Fuzzy string join that uses symmetric deletion to avoid a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    greatest,
    length,
    lit,
    sequence,
    xxhash64,
)

from ledgerlight.operators.skew import lookup_join, rows_per_task
from ledgerlight.runtime import written

# Number of hashes with the same broadcast size as one typical row.
_HASHES_PER_ROW = 8


def fuzzy_join(
    left: DataFrame, right: DataFrame, left_col: str, right_col: str, max_edits: int = 1
) -> DataFrame:
    """Pair the distinct rows of two tables whose texts differ by at most ``max_edits``.

    Two texts pair up if leaving out at most that many characters of each makes them equal, and
    ``edits`` is the least number that does. This finds every insertion, omission, replacement
    and swap. Texts meet in an equi-join on their shortened forms, so each only ever meets the
    texts that it pairs with. A form that many texts of ``left`` share is split over tasks.
    ``right`` should be the smaller side.
    """
    right_variants = _generate_deletion_variants(
        right, right_col, max_edits, "_right_cuts"
    )
    n_variants, max_length = right_variants.agg(
        count("*"), F.max(length(right_col))
    ).first()
    candidates = left.filter(length(left_col) <= (max_length or 0) + max_edits)
    left_variants = _generate_deletion_variants(
        candidates, left_col, max_edits, "_left_cuts"
    )
    if n_variants <= _HASHES_PER_ROW * rows_per_task(right_variants.sparkSession):
        # Nearly all variants have no match, so filter them out before the shuffle.
        hashes = broadcast(right_variants.select(xxhash64("_form").alias("_hash")))
        left_variants = written(
            left_variants.join(hashes, xxhash64("_form") == col("_hash"), "left_semi")
        )
    return (
        lookup_join(
            left_variants,
            right_variants,
            ["_form"],
            salt_by=[left_col],
            broadcast=False,
        )
        .groupBy(*left.columns, *right.columns)
        .agg(F.min(greatest("_left_cuts", "_right_cuts")).alias("edits"))
    )


def _generate_deletion_variants(
    df: DataFrame, text: str, max_edits: int, deletions_col: str
) -> DataFrame:
    """Explode each string into its variants with up to ``max_edits`` characters deleted.

    Deletions run left to right, so no set of positions is generated twice. Deleting one position
    past the end is a no-op.
    """
    variants = df.withColumns(
        {"_form": col(text), deletions_col: lit(0), "_at": lit(1)}
    )
    deletion_exprs = {
        "_form": expr("overlay(_form, '', _at, 1)"),
        deletions_col: expr(f"{deletions_col} + int(_at <= length(_form))"),
    }
    for _ in range(max_edits):
        positions = explode(sequence("_at", length("_form") + 1))
        variants = variants.withColumn("_at", positions).withColumns(deletion_exprs)
    return variants.drop("_at")
