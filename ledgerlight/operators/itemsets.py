"""Contrast set mining: find combinations of field values that distinguish cases from other records.

Only itemsets that meet a minimum support among the cases are expanded. Itemsets over the same
fields are mutually exclusive, so at 1% support there are at most 100 of them, regardless of the
record count. This bounds the size of every collect and lookup in this module.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    when,
)

from ledgerlight.functions.measures import percent, sum_or_zero
from ledgerlight.operators.buckets import buckets, filter_not_null
from ledgerlight.runtime import written

# Each step multiplies the row count by up to 2**_FIELDS_PER_STEP before rare itemsets are pruned.
_FIELDS_PER_STEP = 4


def find_contrast_sets(
    df: DataFrame,
    fields: Sequence[str],
    is_case: Column,
    *,
    once: str | None = None,
    min_cases: int = 3,
    min_share_pct: float = 1,
    min_lift: float = 2,
) -> DataFrame:
    """Find itemsets whose case rate is higher than that of every proper subset.

    An itemset has non-null values, cast to string, for ``n_fields`` of the ``fields``; the rest are
    null. It needs at least ``min_cases`` ``cases``. Its ``share_pct`` of all cases must be at least
    ``min_share_pct`` and at least ``min_lift`` times its share of the ``others``. Its case rate,
    ``rate_pct``, must exceed that of every proper subset, so redundant values are never reported.
    All comparisons use exact arithmetic. The result is empty if there are no cases or no others.
    """
    if min_share_pct <= 0:
        raise ValueError("Without a positive share, the combinations have no bound.")
    flagged = df.withColumns(
        {"_is_case": is_case, **{f: col(f).cast("string") for f in fields}}
    )
    outcomes = {"cases": col("_is_case"), "others": ~col("_is_case")}
    counts = written(
        buckets(flagged, fields, once=once, counts=outcomes).drop("doc_count")
    )
    n_cases, n_others = _sum_counts(counts, []).first()
    min_support = max(
        min_cases, math.ceil(Fraction(str(min_share_pct)) * n_cases / 100), 1
    )
    itemsets = written(find_frequent_itemsets(counts, fields, min_support))

    cases = _exact("cases")
    others = _exact("others")
    lift = Fraction(str(min_lift))
    meets_min_lift = (
        cases * n_others * lift.denominator >= others * n_cases * lift.numerator
    )
    candidate = struct(
        *fields, itemset_size(fields).alias("n_fields"), "cases", "others"
    )
    candidates = itemsets.filter(meets_min_lift).select(
        candidate.alias("_whole"), *fields
    )
    subsets = explode_subsets(candidates, fields).filter(
        itemset_size(fields) < col("_whole.n_fields")
    )
    exceeds_subset_rate = _exact("_whole.cases") * others > cases * _exact(
        "_whole.others"
    )
    subset_key = struct(*fields).alias("_part")
    return (
        subsets.select("_whole", subset_key)
        .join(itemsets.select(subset_key, "cases", "others"), "_part")
        .groupBy("_whole")
        .agg(bool_and(exceeds_subset_rate).alias("_beats_all"))
        .filter("_beats_all")
        .select("_whole.*")
        .withColumn("rate_pct", percent("cases", col("cases") + col("others")))
        .withColumn("share_pct", percent("cases", lit(n_cases)))
    )


def find_frequent_itemsets(
    counts: DataFrame, fields: Sequence[str], min_cases: int
) -> DataFrame:
    """Roll up ``cases`` and ``others``, counted by all ``fields``, to each frequent itemset.

    An itemset is never more frequent than its subsets (the Apriori property). Rare values are
    therefore set to null first, which merges most groups, and frequent itemsets are then extended
    a few fields at a time.
    """
    frequent_values = (
        filter_not_null(
            counts.filter("cases > 0").unpivot("cases", fields, "field", "value"),
            "value",
        )
        .groupBy("field", "value")
        .agg(F.sum("cases").alias("cases"))
        .filter(col("cases") >= min_cases)
        .collect()
    )
    values_by_field = {
        f: [row.value for row in frequent_values if row.field == f] for f in fields
    }
    pruned_cols = {
        field: when(col(field).isin(values_by_field[field]), col(field))
        for field in fields
    }
    itemsets = written(_sum_counts(counts.withColumns(pruned_cols), fields))
    for start in range(0, len(fields), _FIELDS_PER_STEP):
        prefix = fields[: start + _FIELDS_PER_STEP]
        itemsets = explode_subsets(itemsets, prefix[start:]).withColumn(
            "_so_far", struct(*prefix)
        )
        support = (
            itemsets.filter("cases > 0")
            .groupBy("_so_far")
            .agg(F.sum("cases").alias("support"))
        )
        itemsets = itemsets.join(
            written(support.filter(col("support") >= min_cases)), "_so_far", "semi"
        )
    return _sum_counts(itemsets, fields)


def explode_subsets(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Explode each row into one row per subset of its non-null values in ``fields``."""
    bits = {field: 1 << i for i, field in enumerate(fields)}
    subset_mask = col("_subset")
    null_mask = sum(isnull(field).cast("int") * bit for field, bit in bits.items())
    return (
        df.withColumn("_subset", explode(sequence(lit(0), lit(sum(bits.values())))))
        .filter(subset_mask.bitwiseAND(null_mask) == 0)
        .withColumns(
            {
                f: when(subset_mask.bitwiseAND(bit) > 0, col(f))
                for f, bit in bits.items()
            }
        )
        .drop("_subset")
    )


def _sum_counts(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    return df.groupBy(*fields).agg(
        *(sum_or_zero(c).alias(c) for c in ("cases", "others"))
    )


def itemset_size(fields: Sequence[str]) -> Column:
    """Return the number of non-null fields in an itemset."""
    return sum(isnotnull(field).cast("int") for field in fields)


def _exact(count_col: str) -> Column:
    return col(count_col).cast("decimal(19)")
