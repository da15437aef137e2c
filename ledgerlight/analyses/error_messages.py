"""Group error messages into patterns by template, and into clusters by cause."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    length,
    lit,
    lower,
    md5,
    posexplode,
    regexp_replace,
    split,
    struct,
    substring_index,
    trim,
    when,
    xxhash64,
)

from ledgerlight.functions.predicates import one_of
from ledgerlight.functions.wording import (
    VARIABLE_PLACEHOLDER,
    ascii_lower,
    extract_message_template,
    normalize_words,
)
from ledgerlight.operators.buckets import buckets, filter_not_null
from ledgerlight.operators.forests import follow_to_roots
from ledgerlight.operators.skew import lookup_join
from ledgerlight.runtime import written

# Regexes for common causes in English, German, French, Dutch and Spanish messages, with accents
# stripped. The first match wins, so root causes are listed before their symptoms.
CAUSE_PATTERNS = {
    "resource exhausted": (
        r"exhausted|out of memory|heap|(disk|queue) full|no space|too many connections"
        r"|erschopft|kein speicher|epuise\w*|memoire insuffisante|uitgeput|agotad[oa]s?"
    ),
    "lock conflict": r"(dead)?lock|sperre|verklemmung|verrou\w*|interblocage|interbloqueo",
    "timeout": (
        r"timed? out|timeouts?|deadline exceeded|zeituberschreitung"
        r"|delai( \w+)? (depasse|expire)|tijd verstreken|tiempo de espera"
    ),
    "insufficient funds": (
        r"insufficient (funds|balance)|balance too low|out of funds|deckung"
        r"|(solde|provision|fonds) insuffisant\w*|onvoldoende saldo|(saldo|fondos) insuficientes?"
    ),
    "payee unreachable": (
        r"(payee|beneficiary|recipient|account)( \w+){0,4} (closed|unknown|not found)"
        r"|unknown (payee|beneficiary|recipient|account)|empfanger unbekannt|konto aufgelost"
        r"|beneficiaire inconnu|compte cloture|begunstigde onbekend|beneficiario desconocido"
    ),
    "cut-off missed": r"cut ?off|booking window|annahmeschluss|heure limite|hora limite",
    "duplicate": r"duplicate|already (booked|processed|exists)|doppelt\w*|doublon|duplicad[oa]",
    "authentication": (
        r"token( \w+){0,3} (expired|invalid|revoked)|(expired|invalid|revoked)( \w+)? token"
        r"|one time code|credentials?|password|unauthori[sz]ed|authenti\w+"
        r"|passwort|mot de passe|wachtwoord|contrasena"
    ),
    "connection failure": (
        r"handshake|connection (refused|reset|lost)|unreachable"
        r"|verbindung\w*|connexion|verbinding|conexion"
    ),
}

# Words that carry no information about the cause. Words under three characters are also ignored.
STOP_WORDS = (
    "after and error failed for from its not the this was with "
    "das der die nicht chez des les pas het niet del los"
)

# A word is treated as a variable if its template's median word frequency exceeds its own by more
# than this factor.
_RARE_WORD_RATIO = 20

# Added to the similarity score when known causes match, and subtracted when they differ. Word
# overlap and a specific error code can each add up to 1, so either can outweigh it.
_CAUSE_WEIGHT = 0.6

_FIRST_LAST_SEEN_AGGS = {"first_seen": (F.min, "ts"), "last_seen": (F.max, "ts")}


def summarize_error_patterns(logs: DataFrame) -> DataFrame:
    """Return the error count (including duplicates), service count and time range per pattern."""
    errors = filter_not_null(logs.filter(one_of("log_level", "ERROR")), "message")
    templates = buckets(
        errors.withColumn(
            "template", extract_message_template(substring_index("message", "\n", 1))
        ),
        ["template", "service"],
        extremes=_FIRST_LAST_SEEN_AGGS,
    )
    patterns = templates.groupBy(ascii_lower("template").alias("pattern")).agg(
        F.sum(when(col("template") != "", col("doc_count"))).alias("occurrences"),
        count_distinct("service").alias("services"),
        *(
            agg_func(name).alias(name)
            for name, (agg_func, _) in _FIRST_LAST_SEEN_AGGS.items()
        ),
    )
    return filter_not_null(patterns, "occurrences")


def cluster_errors(
    logs: DataFrame,
    payments: DataFrame,
    min_similarity: float = 0.6,
    causes: Mapping[str, str] = CAUSE_PATTERNS,
) -> DataFrame:
    """Cluster log and payment error messages by likely cause, returning one row per ``wording``.

    All lines of every non-blank message are used. Messages are first normalized and aggregated into
    distinct wordings. Each wording is then compared only with a few candidates (leaders): the most
    frequent wording for its dominant error code, for each of its words, and for its first match in
    the optional ``causes``. The best candidate that reaches ``min_similarity`` becomes its parent,
    and each resulting tree is a cluster.
    """
    wordings = written(
        _aggregate_wordings(written(_count_templates(logs, payments)), causes)
    )
    roots = follow_to_roots(_find_best_parents(wordings, min_similarity))
    clustered = written(
        wordings.join(roots, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
    )
    is_root = col("node") == col("root")
    clusters = clustered.groupBy("root").agg(
        F.max(when(is_root, coalesce("cause", "wording"))).alias("cluster"),
        F.sum("occurrences").alias("cluster_occurrences"),
        count("*").alias("cluster_wordings"),
    )
    return lookup_join(clustered, clusters, ["root"], salt_by=["node"]).select(
        *clusters.columns[1:],
        "wording",
        "error_code",
        "occurrences",
        "in_logs",
        "in_payments",
        "first_seen",
        "last_seen",
    )


def match_known_cause(
    text_col: str, causes: Mapping[str, str] = CAUSE_PATTERNS
) -> Column:
    """Return the first cause whose regex matches a normalized text column, or null if none does."""
    cause_matches = [
        when(col(text_col).rlike(rf"\b(?:{pattern})\b"), cause)
        for cause, pattern in causes.items()
    ]
    return coalesce(*cause_matches, lit(None).cast("string"))


def _count_templates(logs: DataFrame, payments: DataFrame) -> DataFrame:
    """Count log and payment error messages by template and error code."""
    log_errors = logs.filter(one_of("log_level", "ERROR")).selectExpr(
        "log_id AS id", "true AS logged", "message", "string(NULL) AS error_code", "ts"
    )
    messages = log_errors.union(
        payments.selectExpr("payment_id", "false", "error_message", "error_code", "ts")
    )
    # Treat stack frames as variables and collapse them, since stack depth is irrelevant.
    flattened_message = regexp_replace(
        "message", r"\n[ \t]++at (?=[^\s0-9]*+[0-9])", " "
    )
    template = regexp_replace(
        extract_message_template(flattened_message), r"(?<=<\*>) <\*>", ""
    )
    return buckets(
        messages.filter(col("message").rlike(r"\S")).withColumn(
            "template", lower(template)
        ),
        ["template", "error_code"],
        once="id",
        counts={"in_logs": col("logged"), "in_payments": ~col("logged")},
        extremes=_FIRST_LAST_SEEN_AGGS,
    ).drop("doc_count")


def _remove_rare_words(templates: DataFrame) -> DataFrame:
    """Derive a ``wording`` by replacing each template's relatively rare words with a placeholder.

    Rare words are typically names and other variables without digits, which would otherwise split
    one message into many templates.
    """
    # Hash the template so that each exploded word carries a fixed-size key.
    hashed_templates = templates.withColumns(
        {"template": md5("template"), "text": col("template")}
    )
    word_with_position = posexplode(split("text", " ")).alias("place", "word")
    words = hashed_templates.select(*templates.columns, word_with_position)
    word_counts = words.groupBy("word").agg(expr("sum(in_logs + in_payments) AS uses"))
    masked_words_sql = f"transform(words, w -> if(w.uses * {_RARE_WORD_RATIO} < typical, '{VARIABLE_PLACEHOLDER}', w.word))"
    return (
        lookup_join(words, word_counts, ["word"], salt_by=["template"])
        .groupBy(templates.columns)
        .agg(
            expr("sort_array(collect_list(struct(place, word, uses))) AS words"),
            expr(
                f"sort_array(collect_list(if(word = '{VARIABLE_PLACEHOLDER}', NULL, uses))) AS all_uses"
            ),
        )
        .withColumn("typical", expr("get(all_uses, int((size(all_uses) - 1) DIV 2))"))
        .withColumn("wording", expr(f"array_join({masked_words_sql}, ' ')"))
        .withColumn("wording", regexp_replace("wording", r"(?<=<\*>) <\*>", ""))
    )


def _aggregate_wordings(templates: DataFrame, causes: Mapping[str, str]) -> DataFrame:
    """Return one row per wording, with its counts, dominant error code, words and known cause."""
    error_code_sort_key = when(
        trim("error_code") != "", struct(-col("in_payments"), "error_code")
    )
    # Strip key=value settings such as timeout=false, which describe state rather than a cause.
    normalized_text = normalize_words(
        regexp_replace("wording", r"(?<![^ ])[^ =]++=[^ ]*+", " ")
    )
    keywords = array_except(split("prose", " "), split(lit(STOP_WORDS), " "))
    return (
        _remove_rare_words(templates)
        .groupBy("wording")
        .agg(
            F.sum("in_logs").alias("in_logs"),
            F.sum("in_payments").alias("in_payments"),
            F.min(error_code_sort_key)["error_code"].alias("error_code"),
            *(
                agg_func(name).alias(name)
                for name, (agg_func, _) in _FIRST_LAST_SEEN_AGGS.items()
            ),
        )
        .withColumn("prose", normalized_text)
        .withColumns(
            {
                "node": xxhash64("wording"),
                "occurrences": col("in_logs") + col("in_payments"),
                "cause": match_known_cause("prose", causes),
                "words": F.filter(keywords, lambda word: length(word) > 2),
            }
        )
        .drop("prose")
    )


def _find_best_parents(wordings: DataFrame, min_similarity: float) -> DataFrame:
    """Return the best-scoring ``parent`` for each wording that matches a more frequent one."""
    blocking_keys = expr(
        "array_compact(array('cause:' || cause, 'code:' || error_code)) || words"
    )
    features = struct("occurrences", "node", "cause", "error_code", "words")
    keyed_wordings = wordings.select(
        "node", features.alias("own"), explode(blocking_keys).alias("anchor")
    )
    leaders = keyed_wordings.groupBy("anchor").agg(
        F.max("own").alias("leader"),
        (F.max("own.occurrences") / F.sum("own.occurrences")).alias("leader_share"),
    )
    # Weight a shared error code by its leader's share of occurrences, so a catch-all code does not
    # merge unrelated wordings, while a specific code links wordings even across languages.
    similarity = expr(f"""2 * size(array_intersect(own.words, leader.words))
                / greatest(size(own.words) + size(leader.words), 1)
            + if(startswith(anchor, 'code:'), leader_share, 0)
            + nvl(2 * int(own.cause = leader.cause) - 1, 0) * {_CAUSE_WEIGHT}D""")
    best_match = F.max(struct(similarity, "leader.occurrences", "leader.node"))
    return (
        lookup_join(keyed_wordings, leaders, ["anchor"], salt_by=["node"])
        .filter((col("node") != col("leader.node")) & (similarity >= min_similarity))
        .groupBy("node")
        .agg(best_match["node"].alias("parent"))
    )
