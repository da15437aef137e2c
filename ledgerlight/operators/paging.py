"""Fetch the first page of search results with an exact match count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from ledgerlight.operators.ordering import top_rows, parse_sort_order

# Default page size cap and its allowed range.
DEFAULT_CAP = 100
MIN_CAP, MAX_CAP = 1, 500


def page_size(requested_size: int, cap: int = DEFAULT_CAP) -> int:
    """Limit the requested page size to ``cap``, which is clamped to its allowed range."""
    if requested_size < 0:
        raise ValueError("A page cannot have a negative size.")
    return min(requested_size, max(cap, MIN_CAP), MAX_CAP)


def first_page(
    matches_df: DataFrame,
    key_cols: Sequence[str],
    order: Sequence[str],
    size: int = 10,
    cap: int = DEFAULT_CAP,
) -> DataFrame:
    """Return the first page of records with their ``position`` and the ``total`` record count.

    ``order`` lists the sort fields, with a leading ``-`` for descending; ``key_cols`` identify a
    record and break ties. Only keys and sort fields are shuffled. The remaining columns are fetched
    only for the page, which the cap keeps small enough to broadcast.
    """
    sort_keys = {f"_sort{i}": field for i, field in enumerate(order)}
    keys_df = matches_df.select(
        *key_cols,
        *(
            col(field.removeprefix("-")).alias(name)
            for name, field in sort_keys.items()
        ),
    ).distinct()
    sort_specs = [
        "-" * field.startswith("-") + name for name, field in sort_keys.items()
    ]
    page_df = top_rows(
        keys_df, parse_sort_order(*sort_specs, *key_cols), page_size(size, cap)
    )
    if order:
        # Filter on the page's last sort value to enable data skipping in the second scan.
        leading_col = col(order[0].removeprefix("-"))
        descending = order[0].startswith("-")
        boundary = page_df.agg((F.min if descending else F.max)("_sort0")).scalar()
        in_page_range = (
            leading_col >= boundary if descending else leading_col <= boundary
        )
        matches_df = matches_df.filter(in_page_range | leading_col.isNull())
    return (
        matches_df.join(
            broadcast(page_df.select(*key_cols, "position")), list(key_cols)
        )
        .dropDuplicates(["position"])
        .select(
            "position",
            *matches_df.columns,
            keys_df.agg(count("*")).scalar().alias("total"),
        )
    )
