"""PII masking for card numbers, IBANs, social security numbers, emails and phone numbers.

A masked value is a ``struct<text, found>``, where ``found`` lists the category of every mask
that was applied. The expressions are built as SQL so that they can be used inside lambdas,
on strings at any nesting depth of a record.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, expr, size, sort_array

from ledgerlight.functions.columns import let

# PII patterns, in the order they are applied. \b and \d are ASCII, \s includes Unicode
# whitespace, and named groups are left unmasked.
PATTERNS = {
    "credit_card": r"\b\d{4}(?:[\s-]?\d{4}){3}\b",
    "iban": r"\b(?<head>[A-Z]{2}\d{2})[A-Z0-9]{7,26}(?<tail>[A-Z0-9]{4})\b",
    "ssn": r"\b\d{3}-\d{2}-\d{4}\b",
    "email": r"\b(?<head>[\w.%+-])[\w.%+-]*+@(?<domain>[a-zA-Z0-9.-]+\.[a-zA-Z]{2,})\b",
    "phone": (
        r"\+(?=(?<first>\d)\D?(?<second>\d))"
        r"\d{1,3}[\s.-]?\d[\s.-]?\d{3,4}[\s.-]?\d{1,2}(?<tail>\d{2})\b"
    ),
    "any_phone": (
        r"\+(?<first>\d)[\s.(-]{0,2}(?<second>\d)"
        r"(?:[\s.()-]{0,2}\d){4,11}[\s.-]?(?<tail>\d{2})\b"
    ),
}

# Replacement templates. A card number also keeps its separator style and its last four digits.
REPLACEMENTS = {
    "credit_card": "****-****-****-",
    "iban": "${head}****${tail}",
    "ssn": "***-**-****",
    "email": "${skipped}${head}***@${domain}",
    "phone": "+${first}${second}***${tail}",
    "any_phone": "+${first}${second}***${tail}",
}

# Categories masked by default. The broader any_phone matches any digit grouping, including
# parentheses, at the cost of more false positives.
CATEGORIES = ("credit_card", "iban", "ssn", "email", "phone")

# The character a string must contain to match each category.
_REQUIRED_CHARS = {"email": "@", "phone": "+", "any_phone": "+"}

# Character class contents for whitespace, including Unicode spaces.
SPACES = (
    r"\s\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}"
)

# Replaces the word boundary before an email address. It tries each run of address
# characters once instead of at every boundary inside it, which keeps the scan linear.
_EMAIL_START = (
    r"(?<skipped>"
    r"(?:\G(?>[^@]*[^\w.%+@-])"  # Skip to the run that ends at the next @,
    r"|(?<![\w.%+-]))[.%+-]*+"  # or start at any run, and consume its leading punctuation;
    r"|\G(?<=\w))"  # or resume immediately after the previous match.
)

# Luhn checksum: double the first digit of each pair, subtracting 9 if the result is 10 or more.
_LUHN_CHECK_SQL = r"""aggregate(
    CAST(regexp_extract_all(_card, r'\d\d', 0) AS array<int>), 0L,
    (_sum, _pair) -> _sum + 2 * (_pair DIV 10) - 9 * (_pair DIV 50) + _pair % 10) % 10 = 0"""


def mask_pii(field: str, categories: Sequence[str] = CATEGORIES) -> Column:
    """Mask a string field as ``struct<text, found>``. Null text stays null, with no matches."""
    return expr(mask_pii_sql(field, categories))


def masked_text(field: str) -> Column:
    """Return a string field with all default masks applied."""
    return mask_pii(field)["text"]


def mask_pii_sql(text: str, categories: Sequence[str] = CATEGORIES) -> str:
    """Build SQL that masks a string expression and returns ``struct<text, found>``."""
    unchanged = f"named_struct('text', {text}, 'found', CAST(array() AS array<string>))"
    return f"if({pii_prefilter_sql(text, categories)}, {apply_masks_sql(text, categories)}, {unchanged})"


def pii_prefilter_sql(text: str, categories: Sequence[str] = CATEGORIES) -> str:
    """Build a cheap SQL prefilter that rejects most PII-free strings, with no false negatives."""
    number_check = (
        f"(octet_length({text}) > 10 AND {text} RLIKE r'\\d\\d[\\dA-Z{SPACES}-]{{9}}')"
    )
    char_checks = {
        category: f"contains({text}, '{char}')"
        for category, char in _REQUIRED_CHARS.items()
    }
    checks = dict.fromkeys(
        char_checks.get(category, number_check)
        for category in _order_categories(categories)
    )
    return f"({' OR '.join(reversed(checks))})"


def apply_masks_sql(text: str, categories: Sequence[str] = CATEGORIES) -> str:
    """Build SQL that applies each mask to the previous mask's output, without the prefilter."""
    steps = _build_mask_steps(text, categories)
    found = ", ".join(_count_masks_sql(*step) for step in steps)
    _, _, result = steps[-1]
    return _chain_mask_steps(
        steps, f"named_struct('text', {result}, 'found', flatten(array({found})))"
    )


def identifiers_sql(text: str) -> str:
    """Build SQL that extracts all maskable values as ``array<struct<category, identifier>>``.

    Email addresses are lowercased, and card and phone numbers are normalized to digits only.
    """
    steps = _build_mask_steps(text, CATEGORIES)
    matches = _chain_mask_steps(
        steps, f"concat({', '.join(_identifiers_sql(*step) for step in steps)})"
    )
    return f"if({pii_prefilter_sql(text)}, {matches}, array())"


def redaction_totals(found: Column) -> dict[str, Column]:
    """Return columns for a row's redaction count and its sorted, distinct categories."""
    return {
        "redaction_count": size(found).cast("bigint"),
        "redacted_types": sort_array(array_distinct(found)),
    }


def _order_categories(categories: Sequence[str]) -> list[str]:
    if not categories or set(categories) - set(PATTERNS):
        raise ValueError(
            f"Choose categories from {', '.join(PATTERNS)}; got {categories!r}."
        )
    return [category for category in PATTERNS if category in categories]


def _build_mask_steps(
    text: str, categories: Sequence[str]
) -> list[tuple[str, str, str]]:
    """Return the category, input expression and output alias of each masking step."""
    ordered_categories = _order_categories(categories)
    text_exprs = [text, *(f"_after_{category}" for category in ordered_categories)]
    return list(zip(ordered_categories, text_exprs, text_exprs[1:]))


def _chain_mask_steps(steps: Sequence[tuple[str, str, str]], body: str) -> str:
    for category, before, after in reversed(steps):
        body = let(after, _replace_sql(category, before), body)
    return body


def _identifiers_sql(category: str, before: str, after: str) -> str:
    def extract_group(index: int) -> str:
        return f"regexp_extract_all({before}, r'{_to_java_pattern(category)}', {index})"

    matches, normalized = extract_group(0), "_match"
    if category == "email":
        matches = f"zip_with({matches}, {extract_group(1)}, (_all, _gap) -> substr(_all, length(_gap) + 1))"
        normalized = "lower(_match)"
    if category == "credit_card":
        matches = f"filter({matches}, _card -> {_LUHN_CHECK_SQL})"
    if category in ("credit_card", "phone"):
        normalized = r"regexp_replace(_match, r'\D', '')"
    match_struct = f"named_struct('category', '{category}', 'identifier', {normalized})"
    return f"if({after} = {before}, array(), transform({matches}, _match -> {match_struct}))"


def _to_java_pattern(category: str) -> str:
    """Adapt a pattern to Java regex, where ``\\b`` is Unicode-aware and ``\\s`` is ASCII-only."""
    pattern = PATTERNS[category].replace(r"\s", SPACES).removesuffix(r"\b") + r"(?!\w)"
    if category == "email":
        return _EMAIL_START + pattern.removeprefix(r"\b")
    # Deferring the lookbehind until the first characters match makes the scan three times faster.
    return re.sub(r"^\\b(.*?)((?:\\d|\[A-Z\])\{\d\})", r"\1\2(?<!\\w\2)", pattern)


def _replace_sql(category: str, text: str) -> str:
    pattern = _to_java_pattern(category)
    has_match = f"{text} RLIKE r'{pattern}'"
    if category == "credit_card":
        return f"if({has_match}, {_replace_cards_sql(text, pattern)}, {text})"
    # Reference groups by number, because Spark SQL treats ${name} as variable substitution.
    group_names = re.findall(r"\(\?<(\w+)>", pattern)
    replacement = re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"${group_names.index(match[1]) + 1}",
        REPLACEMENTS[category],
    )
    may_match = (
        pii_prefilter_sql(text, [category])
        if category in _REQUIRED_CHARS
        else has_match
    )
    return f"if({may_match}, regexp_replace({text}, r'{pattern}', '{replacement}'), {text})"


def _replace_cards_sql(text: str, pattern: str) -> str:
    """Split the text on candidate card numbers, mask those that pass Luhn, and rejoin it."""
    separator = "CASE WHEN contains(_card, '-') THEN '-' WHEN contains(_card, ' ') THEN ' ' ELSE ''"
    masked = f"replace('{REPLACEMENTS['credit_card']}', '-', {separator} END) || right(_card, 4)"
    return f"""array_join(zip_with(
        split({text}, r'{pattern}'), regexp_extract_all({text}, r'{pattern}', 0),
        (_gap, _card) -> _gap || if({_LUHN_CHECK_SQL}, {masked}, coalesce(_card, ''))), '')"""


def _count_masks_sql(category: str, before: str, after: str) -> str:
    """Count masks without rescanning: matches have no asterisks and masks add a fixed number."""
    added_asterisks = f"{_count_asterisks_sql(after)} - {_count_asterisks_sql(before)}"
    count = f"int(({added_asterisks}) DIV {REPLACEMENTS[category].count('*')})"
    return f"if({after} = {before}, array(), array_repeat('{category}', {count}))"


def _count_asterisks_sql(text: str) -> str:
    return f"(octet_length({text}) - octet_length(replace({text}, '*')))"
