"""Sanctions screening for customers and payment parties.

A watchlist has one row per name or alias, with ``list_id`` and ``listed_name``. Matching ignores
case, accents, punctuation and word order, and tolerates common transliterations and typos.
Hits need analyst review, since unrelated people with the same name also match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    collect_set,
    explode,
    explode_outer,
    flatten,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
)

from ledgerlight.functions.columns import let
from ledgerlight.functions.wording import normalize_transliteration, normalize_words
from ledgerlight.operators.buckets import filter_not_null
from ledgerlight.operators.fuzzy_join import fuzzy_join
from ledgerlight.operators.skew import is_broadcastable, lookup_join
from ledgerlight.runtime import repartition_if_needed, written

_RESPELLING_PENALTY = 0.03

_MATCH_COLUMNS = ("screened_name", "list_id", "listed_name", "score")
_PAYMENT_COLUMNS = ("payment_id", "ts", "amount", "currency")


def match_names(
    names: DataFrame, watchlist: DataFrame, max_edits: int = 1, min_score: float = 0.85
) -> DataFrame:
    """Fuzzy-match each distinct ``screened_name`` against the watchlist.

    The ``score`` is 1 if the normalized words are equal in any order. It is reduced by the
    normalized edit distance, and by a small penalty if transliterations had to be normalized.
    """
    screened = _generate_name_variants(
        names.select("screened_name").distinct(), "screened"
    )
    listed = _generate_name_variants(
        watchlist.select("list_id", "listed_name").distinct(), "listed", any_start=True
    )
    edit_ratio = col("edits") / greatest(
        F.length("screened_form"), F.length("listed_form")
    )
    is_respelled = col("screened_respelled") | col("listed_respelled")
    score = 1 - edit_ratio - is_respelled.cast("int") * _RESPELLING_PENALTY
    return (
        fuzzy_join(
            screened,
            repartition_if_needed(written(listed)),
            "screened_form",
            "listed_form",
            max_edits,
        )
        .groupBy("screened_name", "list_id", "listed_name")
        .agg(F.max(score).alias("score"))
        .filter(col("score") >= min_score)
    )


def screen_against_watchlist(
    profiles: DataFrame, payments: DataFrame, watchlist: DataFrame, max_edits: int = 1
) -> DataFrame:
    """Return one alert per matched customer, and one per payment and matched ``role``.

    All of a customer's historical names and accounts are screened. A payment is flagged if a
    matched customer ordered it or holds its sender account, receiver account or payee IBAN, or if
    consecutive words in its memo match a listed name. An alert shows the best of that party's
    ``hits``; :func:`match_names` returns them all. Customer alerts have the role ``customer``.
    """
    customers = filter_not_null(profiles, "full_name").selectExpr(
        "user_id", "full_name AS screened_name"
    )
    ngrams = _extract_word_ngrams("memo", _get_name_word_counts(watchlist)).alias(
        "stretches"
    )
    memos = written(
        repartition_if_needed(filter_not_null(payments, "memo")).select(
            *_PAYMENT_COLUMNS, ngrams
        )
    )
    memo_ngrams = memos.select(
        *_PAYMENT_COLUMNS, explode("stretches").alias("screened_name")
    )
    names = customers.select("screened_name").union(memo_ngrams.select("screened_name"))

    # Aggregate hits per name, then per customer, to avoid a many-to-many join on common names.
    hits = match_names(names, watchlist, max_edits).selectExpr("*", "1L AS hits")
    best_by_name = written(_select_best_hits(hits, "screened_name"))
    customer_hits = lookup_join(
        customers.distinct(), best_by_name, ["screened_name"], salt_by=["user_id"]
    )
    best_by_customer = written(_select_best_hits(customer_hits, "user_id"))
    identifier_hits = lookup_join(
        _get_customer_identifiers(profiles),
        best_by_customer,
        ["user_id"],
        salt_by=["handle"],
    )
    name_hits = best_by_name.selectExpr("*", "'name:' || screened_name AS handle")
    hit_lookup = written(
        _select_best_hits(identifier_hits, "handle").unionByName(
            name_hits, allowMissingColumns=True
        )
    )

    parties = payments.selectExpr(
        *_PAYMENT_COLUMNS,
        """stack(4, 'ordering_customer', 'user:' || user_id, 'sender', 'account:' || sender_id,
            'receiver', 'account:' || receiver_id, 'payee_iban', 'iban:' || iban)
            AS (role, handle)""",
    ).union(
        memo_ngrams.selectExpr(*_PAYMENT_COLUMNS, "'memo'", "'name:' || screened_name")
    )
    payment_alerts = lookup_join(
        parties,
        hit_lookup,
        ["handle"],
        salt_by=["payment_id"],
        broadcast=is_broadcastable(hit_lookup),
    )
    customer_alerts = best_by_customer.selectExpr(
        "'customer' AS role", "user_id", *_MATCH_COLUMNS, "hits"
    )
    return customer_alerts.unionByName(
        payment_alerts.drop("handle").distinct(), allowMissingColumns=True
    )


def _select_best_hits(hits: DataFrame, key: str) -> DataFrame:
    """Return the highest-scoring hit and the total ``hits`` for each key."""
    rank_columns = [
        name
        for name in (*reversed(_MATCH_COLUMNS), "user_id")
        if name in hits.columns and name != key
    ]
    return (
        hits.groupBy(key)
        .agg(F.max(struct(*rank_columns)).alias("best"), F.sum("hits").alias("hits"))
        .select(key, "best.*", "hits")
    )


def _get_customer_identifiers(profiles: DataFrame) -> DataFrame:
    """Return the user id, account ids and IBANs that can identify each customer in a payment."""
    account_ids_sql = """flatten(transform(accounts,
        held -> array('account:' || held.account_id, 'iban:' || held.iban)))"""
    return (
        profiles.selectExpr(
            "user_id",
            f"array('user:' || user_id) || nvl({account_ids_sql}, array()) AS all",
        )
        .select("user_id", explode_outer("all").alias("handle"))
        .filter(col("handle").rlike(r":\s*\S"))
        .distinct()
    )


def _generate_name_variants(
    df: DataFrame, prefix: str, any_start: bool = False
) -> DataFrame:
    """Generate name variants: original or sorted word order, and original or normalized spelling.

    A typo can change the sort order, so watchlist entries use ``any_start`` to add word rotations.
    """
    spellings = posexplode(
        array_distinct(array("_plain", normalize_transliteration("_plain")))
    )
    start_positions = "sequence(1, size(words))" if any_start else "array(1)"
    word_orders = f"""array(sort_array(words))
        || transform({start_positions}, at -> slice(words || words, at, size(words)))"""
    variants = let(
        "words",
        "split(_text, ' ')",
        f"transform({word_orders}, o -> array_join(o, ''))",
    )
    return (
        df.withColumn("_plain", normalize_words(f"{prefix}_name"))
        .select(*df.columns, spellings.alias("_step", "_text"))
        .selectExpr(
            *df.columns,
            f"_step > 0 AS {prefix}_respelled",
            f"explode(array_except({variants}, array(''))) AS {prefix}_form",
        )
    )


def _get_name_word_counts(watchlist: DataFrame) -> list[int]:
    """Return the word counts of listed names, plus or minus one to allow a split or merged word."""
    n_words = size(split(normalize_words("listed_name"), " "))
    word_counts = (
        filter_not_null(watchlist, "listed_name").agg(collect_set(n_words)).first()[0]
    )
    return sorted(
        {count + delta for count in word_counts for delta in (-1, 0, 1)} - {0}
    )


def _extract_word_ngrams(text: str, lengths: list[int]) -> Column:
    """Return the distinct word n-grams of the given lengths from the full normalized text."""

    def build_ngrams(words: Column, length: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - length + 1, lit(1)))
        return transform(
            starts, lambda start: array_join(F.slice(words, start, length), " ")
        )

    def build_all_ngrams(words: Column) -> Column:
        return flatten(transform(lit(lengths or [1]), lambda n: build_ngrams(words, n)))

    return array_distinct(
        transform(array(split(normalize_words(text), " ")), build_all_ngrams)[0]
    )
