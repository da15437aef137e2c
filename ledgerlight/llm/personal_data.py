"""Detect personally identifiable information (PII) by format validation and pattern bootstrapping.

Values with a verifiable format are used as seeds. The tokens around each mention of a value form
context patterns such as ``call me on _``, and patterns and values form a bipartite graph. A
pattern's confidence for a PII kind is the fraction of its distinct values that are of that kind; a
value's confidence is the maximum over its patterns. Alternating between the two scores discovers
identifiers that match no known format. Only Spark SQL expressions are used, and texts are read
once and never shuffled.
"""

from __future__ import annotations

from itertools import count, islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    forall,
    get,
    inline,
    lead,
    left,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from ledgerlight.llm.documents import replace_spans, row_key, sanitize_text
from ledgerlight.runtime import repartition_if_needed, written

# Seed regexes, in tie-breaking order. Lookbehinds and possessive quantifiers keep matching linear
# and avoid stack overflows; they do not change what matches.
PII_PATTERNS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Candidate identifiers: digit groups, an email address obfuscated with "at" and "dot", or a token
# of at least six characters that contains a digit or an at sign.
IDENTIFIER_PATTERN = (
    r"(?<![\p{L}\p{N}._@/+-])(?:\(?[0-9][0-9\x20().-]{5,}[0-9](?![\p{L}\p{N}])"
    r"|[\w.+-]++\x20?[\[(]at[\])]\x20?[\w-]++(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[\w-]++)++"
    r"|(?=[\p{L}\p{N}._@/+-]{5}[._@/+-]*+[\p{L}\p{N}])"
    r"[\p{L}._/+-]*+[0-9@][\p{L}\p{N}._@/+-]*(?<![._@/+-]))"
)

_CANDIDATE_KIND = ""
_CONTEXT_CHARS = 48
_CONTEXT_TOKEN_PATTERN = r"[\p{L}\p{N}]+|\S"

# Pseudo-count added to each pattern's degree, so that a few seeds cannot give high confidence.
_CONFIDENCE_SMOOTHING = 2
_CONFIDENCE_TYPE = "decimal(5, 4)"


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    min_confidence: float = 0.6,
    max_hops: int | None = None,
    identifier: str = IDENTIFIER_PATTERN,
) -> DataFrame:
    """Detect PII and return ``doc_id``, ``spans`` and ``row_key`` for each document.

    Each span has ``kind``, ``start``, ``end``, ``confidence`` and a ``discovered`` flag. For each
    kind, the leftmost non-overlapping matches of ``PII_PATTERNS`` are kept if they pass validation:
    IP octets must be at most 255, cards must have 12 to 19 digits and pass the Luhn check, and
    phones must have 9 to 15 digits. ``seeds`` can supply additional known ``(kind, value)`` pairs.
    A discovered span matches ``identifier``, overlaps no verified span, and has a value reachable
    from a seed through patterns that meet ``min_confidence``. Spans are sorted by start, then kind.

    Returns one row per input row, including duplicates and rows with a null id. Null and empty
    texts have no spans. Duplicate texts do not increase pattern confidence. Texts are never
    truncated, other columns are ignored, and empty input returns no rows.
    """
    regex_by_kind = {**PII_PATTERNS, _CANDIDATE_KIND: identifier}
    text = col("text")
    doc_matches = written(
        repartition_if_needed(
            docs.select(row_key(docs).alias("row_key"), sanitize_text().alias("text"))
        ).select(
            monotonically_increasing_id().alias("row"),
            "row_key",
            concat(
                *(_extract_matches(text, *rule) for rule in regex_by_kind.items())
            ).alias("matches"),
        )
    )
    mentions = written(_extract_mentions(doc_matches))
    verified = mentions.filter(col("kind") != _CANDIDATE_KIND)
    all_seeds = verified.select("kind", "value")
    if seeds is not None:
        all_seeds = all_seeds.union(seeds.select("kind", "value").dropna())
    value_scores = score_graph(
        _build_pattern_graph(mentions), all_seeds, min_confidence, max_hops
    )

    discovered = (
        mentions.filter(col("kind") == _CANDIDATE_KIND)
        .drop("kind")
        .join(value_scores, "value")
    )
    spans = verified.withColumns({"confidence": lit(1.0), "discovered": lit(False)})
    spans = spans.unionByName(discovered.withColumn("discovered", lit(True)))
    span = struct("kind", "start", "end", "confidence", "discovered").alias("span")
    precedence = array_position(lit(list(PII_PATTERNS)), col("kind"))
    sorted_spans = sort_array(collect_list(struct("start", precedence, span)))["span"]
    return doc_matches.join(
        spans.groupBy("row").agg(sorted_spans.alias("spans")), "row", "left"
    ).select("row_key.doc_id", coalesce("spans", array()).alias("spans"), "row_key")


def mask_personal_data(
    docs: DataFrame, detections: DataFrame, marker: str = "[PERSONAL]"
) -> DataFrame:
    """Replace spans from ``find_personal_data`` with ``marker``, keeping all rows and columns."""
    return replace_spans(docs, detections.select("row_key", inline("spans")), marker)


def score_graph(
    edges: DataFrame,
    seeds: DataFrame,
    min_confidence: float = 0.6,
    max_hops: int | None = None,
) -> DataFrame:
    """Propagate labels from ``(kind, value)`` seeds over distinct ``(pattern, value)`` edges.

    Returns ``value``, ``confidence`` (1 for seeds) and ``kind``. Ties go to the kind that sorts
    last by name. Iterates until convergence, or for at most ``max_hops`` iterations if given.
    Convergence is guaranteed because confidences have four decimal places and never decrease for a
    given kind.
    """
    degrees = written(edges.groupBy("pattern").agg(F.count("*").alias("degree")))
    seed_confidence = lit(1).cast(_CONFIDENCE_TYPE).alias("confidence")
    value_scores = seeds = written(
        seeds.groupBy("value").agg(F.max("kind").alias("kind"), seed_confidence)
    )
    confidence = (col("support") / (col("degree") + _CONFIDENCE_SMOOTHING)).cast(
        _CONFIDENCE_TYPE
    )
    total_confidence = None
    for _ in islice(count(), max_hops):
        pattern_scores = written(
            edges.join(value_scores, "value")
            .groupBy("pattern", "kind")
            .agg(F.sum("confidence").alias("support"))
            .join(degrees, "pattern")
            .select("pattern", "kind", confidence.alias("confidence"))
            .filter(col("confidence") >= min_confidence)
        )
        if total_confidence == (
            total_confidence := pattern_scores.agg(F.sum("confidence")).first()[0]
        ):
            break
        propagated = (
            edges.join(pattern_scores, "pattern")
            .groupBy("value", "kind")
            .agg(F.max("confidence").alias("confidence"))
        )
        value_scores = written(
            seeds.unionByName(propagated.join(seeds, "value", "left_anti"))
        )
    best = F.max(struct(col("confidence").cast("double").alias("confidence"), "kind"))
    return (
        value_scores.groupBy("value").agg(best.alias("best")).select("value", "best.*")
    )


def _extract_matches(text: Column, kind: str, pattern: str) -> Column:
    """Return each match with the length, head and tail of its preceding gap, then the final gap."""

    def build_match_struct(gap: Column, value: Column) -> Column:
        return struct(
            lit(kind).alias("kind"),
            value.alias("value"),
            F.length(gap).alias("gap"),
            left(gap, lit(_CONTEXT_CHARS)).alias("head"),
            right(gap, lit(_CONTEXT_CHARS)).alias("tail"),
        )

    prefilters = {
        "email": text.contains("@"),
        "phone": text.contains("+"),
        _CANDIDATE_KIND: lit(True),
    }
    gaps = split(text, pattern)
    values = regexp_extract_all(text, lit(pattern), 0)
    has_match = prefilters.get(kind, text.rlike("[0-9]")) & text.rlike(pattern)
    return when(has_match, zip_with(gaps, values, build_match_struct)).otherwise(
        array()
    )


def _extract_mentions(doc_matches: DataFrame) -> DataFrame:
    """Return valid matches with offsets and context, excluding candidates that overlap a seed."""
    kind, length = col("kind"), F.length("value")
    kind_window = Window.partitionBy("row", "kind").orderBy("number")
    mentions = (
        doc_matches.select("row", posexplode("matches").alias("number", "match"))
        .select("row", "number", "match.*")
        .repartition("row")
        .select(
            "row",
            "kind",
            "value",
            F.sum(col("gap") + length).over(kind_window).alias("end"),
            col("tail").alias("before"),
            lead("head").over(kind_window).alias("after"),
        )
        .withColumn("start", col("end") - length)
        .filter(_is_valid(kind, col("value")))
    )
    is_seed = kind != _CANDIDATE_KIND
    doc_window = Window.partitionBy("row")
    max_seed_end = F.max(when(is_seed, col("end"))).over(doc_window.orderBy("start"))
    next_seed_start = F.min(when(is_seed, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps_seed = (max_seed_end > col("start")) | (next_seed_start < col("end"))
    flagged = mentions.withColumn("kept", is_seed | ~overlaps_seed.eqNullSafe(True))
    return flagged.filter("kept").drop("kept")


def _is_valid(kind: Column, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    reversed_digits = split(reverse(digits), "").cast("array<int>")
    luhn_terms = transform(
        reversed_digits,
        lambda digit, i: digit + i % 2 * (digit - 9 * (digit > 4).cast("int")),
    )
    passes_luhn = aggregate(luhn_terms, lit(0), lambda acc, term: acc + term) % 10 == 0
    return (
        when(
            kind == "ip",
            forall(split(value, r"\."), lambda n: n.try_cast("int") <= 255),
        )
        .when(kind == "card", F.length(digits).between(12, 19) & passes_luhn)
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(value != "")
    )


def _build_pattern_graph(mentions: DataFrame) -> DataFrame:
    """Build distinct ``(pattern, value)`` edges from the context of each mention.

    A pattern consists of the one, two or three tokens before a value, or one token on each side.
    """

    def tokenize(context_col: str) -> Column:
        normalized = regexp_replace(lower(context_col), "[0-9]+", "0")
        return regexp_extract_all(normalized, lit(_CONTEXT_TOKEN_PATTERN), 0).alias(
            context_col
        )

    placeholder = lit("_")
    next_token = get("after", 0)
    prev_tokens = [try_element_at("before", lit(-offset)) for offset in (3, 2, 1)]
    patterns = [concat_ws(" ", *prev_tokens[start:], placeholder) for start in range(3)]
    patterns.append(concat_ws(" ", prev_tokens[-1], placeholder, next_token))
    edges = (
        mentions.select("value", tokenize("before"), tokenize("after"))
        .select(explode(array(*patterns)).alias("pattern"), "value")
        .filter(col("pattern").rlike(r"\p{L}"))
    )
    return written(edges.distinct())
