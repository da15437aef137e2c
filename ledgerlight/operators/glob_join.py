"""Join names to glob patterns without a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    inline,
    length,
    like,
    regexp_replace,
    translate,
)

from ledgerlight.operators.skew import is_broadcastable, lookup_join

_MAX_ANCHOR_LENGTH = 32


def glob_join(
    names: DataFrame, globs: DataFrame, name_col: str, glob_col: str, within: str
) -> DataFrame:
    """Join each name to the matching globs that have the same value in the ``within`` column.

    ``*`` is the only wildcard. A glob's longest literal segment is its anchor, which must be a
    prefix, suffix or substring of the name. Names are exploded into substrings for each anchor
    position and length, then equi-joined to the anchors. Only the resulting candidates are
    checked against the full pattern.
    """
    literals = f"split({glob_col}, '[*]')"
    longest_literal = (
        f"array_max(transform({literals}, part -> struct(length(part), part))).part"
    )
    anchored_globs = (
        globs.withColumn("_literal", expr(longest_literal))
        .selectExpr(
            "*",
            f"""CASE WHEN startswith({glob_col}, _literal) THEN 'start'
                     WHEN endswith({glob_col}, _literal) THEN 'end' ELSE 'inside' END AS _place""",
        )
        .selectExpr(
            "* EXCEPT (_literal)",
            f"""if(_place = 'end', right(_literal, {_MAX_ANCHOR_LENGTH}), left(_literal, {_MAX_ANCHOR_LENGTH}))
                AS _anchor""",
        )
    )
    # There are three anchor positions and a bounded number of lengths, so this set is tiny.
    anchor_specs = anchored_globs.agg(
        expr("collect_set(struct(_place, length(_anchor) AS _length))")
    )
    substrings = expr(f"""CASE _place
            WHEN 'start' THEN array(left({name_col}, _length))
            WHEN 'end' THEN array(right({name_col}, _length))
            ELSE array_distinct(transform(
                sequence(1, length({name_col}) - _length + 1),
                at -> substring({name_col}, at, _length))) END""")
    exploded_names = (
        names.withColumn("_shapes", anchor_specs.scalar())
        .select(*names.columns, inline("_shapes"))
        .filter(length(name_col) >= col("_length"))
        .select(*names.columns, "_place", explode(substrings).alias("_anchor"))
    )
    like_pattern = translate(regexp_replace(glob_col, r"([\\%_])", r"\\$1"), "*", "%")
    join_keys = [within, "_place", "_anchor"]
    return (
        lookup_join(
            exploded_names,
            anchored_globs,
            join_keys,
            salt_by=[name_col],
            broadcast=is_broadcastable(globs),
        )
        .filter(like(name_col, like_pattern))
        .drop("_place", "_anchor")
    )
