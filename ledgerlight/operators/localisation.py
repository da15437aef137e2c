"""Root cause localisation: find the combination of field values that best explains an incident.

Each combination (itemset) splits an incident's records into a segment and its complement. Expected
cases for each come from its own baseline rate, so a segment with a consistently high rate is not
flagged. An itemset's evidence is the log-likelihood ratio of its segment's rate increasing more
than the complement's, versus both increasing by the same factor (Kulldorff's scan statistic).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    isnull,
    lit,
    log,
    struct,
    try_divide,
    when,
)

from ledgerlight.functions.measures import percent
from ledgerlight.operators.buckets import filter_not_null
from ledgerlight.operators.itemsets import explode_subsets, itemset_size
from ledgerlight.operators.ordering import top_per_group
from ledgerlight.operators.skew import is_broadcastable, lookup_join
from ledgerlight.runtime import written

_COUNT_COLUMNS = ("records", "cases")


def localise_incidents(
    counts: DataFrame,
    series_col: str,
    fields: Sequence[str],
    min_share_pct: float = 20,
    penalty: float = 1.0,
) -> DataFrame:
    """Return the itemset with the highest penalised ``evidence`` for each incident with cases.

    ``counts`` holds ``records`` and ``cases`` grouped by a non-null ``series_col``, ``incident``
    (null for the baseline) and ``fields``. An itemset has non-null values, cast to string, for
    ``n_fields`` of the fields. It must cover at least ``min_share_pct`` of the incident's cases,
    and each value must add evidence of ``penalty`` times the log of the incident's record count.
    If no itemset qualifies, the increase is attributed to the whole series and all fields are null.
    Ties are broken by fewest fields, then by field order.

    ``records``, ``cases`` and ``share_pct`` describe the itemset during the incident, and
    ``expected`` is the number of cases predicted by its baseline rate.
    """
    if not 0 < min_share_pct <= 100:
        raise ValueError("The least share must be above 0 and at most 100 percent.")
    counts = written(
        counts.withColumns({field: col(field).cast("string") for field in fields})
    )
    pruned = written(_nullify_rare_values(counts, series_col, fields, min_share_pct))
    itemsets = written(
        _sum_counts(explode_subsets(pruned, fields), series_col, fields).select(
            series_col,
            "incident",
            struct(*fields).alias("values"),
            itemset_size(fields).alias("n_fields"),
            struct(*_COUNT_COLUMNS).alias("part"),
        )
    )
    incident_df = filter_not_null(itemsets, "incident")
    baseline_df = itemsets.filter(isnull("incident"))
    incident_totals = incident_df.filter("n_fields = 0").selectExpr(
        series_col, "incident", "part AS whole"
    )
    baseline_segments = baseline_df.selectExpr(
        series_col, "values", "part AS usual_part"
    )
    baseline_totals = baseline_df.filter("n_fields = 0").selectExpr(
        series_col, "part AS usual_whole"
    )
    candidates = (
        incident_df.join(incident_totals, [series_col, "incident"])
        .withColumn("share_pct", percent("part.cases", "whole.cases"))
        .filter(col("share_pct") >= min_share_pct)
        .join(baseline_segments, [series_col, "values"], "left")
        .join(baseline_totals, series_col, "left")
    )
    score = col("evidence") - penalty * col("n_fields") * log("whole.records")
    tie_breakers = (asc_nulls_last(f"values.{field}") for field in fields)
    sort_order = [F.round(score, 9).desc(), "n_fields", *tie_breakers]
    return top_per_group(
        _score_candidates(candidates), [series_col, "incident"], sort_order, 1
    ).select(
        series_col,
        "incident",
        "values.*",
        "n_fields",
        "part.*",
        "expected",
        "share_pct",
        "evidence",
    )


def _nullify_rare_values(
    counts: DataFrame, series_col: str, fields: Sequence[str], min_share_pct: float
) -> DataFrame:
    """Null out values below the minimum share of cases in every incident, merging most groups.

    Each field retains at most ``100 / min_share_pct`` values per incident.
    """
    incident_keys = [series_col, "incident"]
    with_cases = filter_not_null(counts, "incident").filter("cases > 0")
    frequent_values = written(
        filter_not_null(
            with_cases.unpivot([*incident_keys, "cases"], fields, "_field", "_value"),
            "_value",
        )
        .groupBy(*incident_keys, "_field", "_value")
        .agg(F.sum("cases").alias("cases"))
        .join(
            with_cases.groupBy(*incident_keys).agg(F.sum("cases").alias("_all")),
            incident_keys,
        )
        .filter(percent("cases", "_all") >= min_share_pct)
        .groupBy(series_col)
        .agg(struct(*(_collect_field_values(field) for field in fields)).alias("_kept"))
    )
    pruned_cols = {
        f: when(array_contains(col("_kept")[f], col(f)), col(f)) for f in fields
    }
    joined = lookup_join(
        counts,
        frequent_values,
        [series_col],
        salt_by=fields,
        broadcast=is_broadcastable(frequent_values),
    )
    return _sum_counts(joined.withColumns(pruned_cols), series_col, fields)


def _collect_field_values(field: str) -> Column:
    return collect_set(when(col("_field") == field, col("_value"))).alias(field)


def _sum_counts(df: DataFrame, series_col: str, fields: Sequence[str]) -> DataFrame:
    return df.groupBy(series_col, "incident", *fields).agg(
        *(F.sum(c).alias(c) for c in _COUNT_COLUMNS)
    )


def _score_candidates(candidates: DataFrame) -> DataFrame:
    """Add ``expected`` and ``evidence``; drop segments that increased less than their complement."""

    def get_counts(struct_col: str) -> list[Column]:
        return [
            coalesce(col(struct_col)[count_col], lit(0)) for count_col in _COUNT_COLUMNS
        ]

    def get_complement_counts(total_col: str, segment_col: str) -> list[Column]:
        return [
            total - segment
            for total, segment in zip(get_counts(total_col), get_counts(segment_col))
        ]

    def estimate_baseline_rate(n_records: Column, n_cases: Column) -> Column:
        # Smooth with one pseudo-case at the series-wide rate, so unseen segments also get a rate.
        total_records, total_cases = get_counts("usual_whole")
        return (n_cases + 1) / (n_records + (total_records + 1) / (total_cases + 0.5))

    def log_likelihood_term(n_observed: Column, n_expected: Column) -> Column:
        return coalesce(n_observed * log(try_divide(n_observed, n_expected)), lit(0.0))

    (records, cases), (other_records, other_cases) = get_counts(
        "part"
    ), get_complement_counts("whole", "part")
    expected_cols = {
        "expected": records * estimate_baseline_rate(*get_counts("usual_part")),
        "elsewhere": other_records
        * estimate_baseline_rate(*get_complement_counts("usual_whole", "usual_part")),
    }
    expected, other_expected = map(col, expected_cols)
    split_log_likelihood = log_likelihood_term(cases, expected) + log_likelihood_term(
        other_cases, other_expected
    )
    return (
        candidates.withColumns(expected_cols)
        .filter(cases * other_expected >= other_cases * expected)
        .withColumn(
            "evidence",
            split_log_likelihood
            - log_likelihood_term(cases + other_cases, expected + other_expected),
        )
    )
