"""Synthetic training data for teams that have not labelled any findings of their own yet.

Real secrets cannot be shipped, so all examples are generated: random values in credential formats,
and common false positives such as digests, identifiers and placeholders.
"""

from __future__ import annotations

import random
import uuid
from collections.abc import Sequence
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.llm.secret_features import find_candidates
from ledgerlight.runtime import create_local_df

FINDING_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)

# Words commonly used in placeholders and code identifiers.
CODE_WORDS = (
    "access account change client config default dummy environ example getenv here insert "
    "password placeholder process redacted replace request sample secret settings test token value "
    "your"
).split()

_SECRET_NAMES = (
    "token api_key secret password access_token client_secret authToken DB_PASSWORD SMTP_PASS pwd "
    "passphrase API_TOKEN_LIVE secret_value STORAGE_SECRET_ACCESS_KEY private_key_base64"
)
_SETTING_NAMES = (
    "key keys keyboard passage passed max_tokens token_type sort_key password token"
)
_DIGEST_NAMES = (
    "commit sha256 md5 checksum digest etag integrity request_id uuid public_key hash"
)
_ASSIGNMENT_TEMPLATES = (
    '{} = "{}"',
    "{}={}",
    "{}: {}",
    '"{}": "{}",',
    "{} = '{}'",
    "{} is {}",
)
_PRODUCTION_PATHS = (
    ".env",
    "config/settings.py",
    "deploy/prod.yml",
    "src/client.js",
    "",
    "",
    "",
)
_NON_PRODUCTION_PATHS = (
    "tests/test_login.py",
    "docs/readme.md",
    "package-lock.json",
    "examples/app.py",
)

_HEX = digits + "abcdef"
_ALPHANUMERIC = ascii_letters + digits


def generate_starter_findings(
    spark: SparkSession, words: Sequence[str] = CODE_WORDS, n_lines: int = 4_000
) -> DataFrame:
    """Return labelled candidates from synthetic lines padded with ``words``, half with a secret."""
    rng, rows = random.Random(0), []
    for line_index in range(n_lines):
        is_secret = line_index % 2 == 0
        statement, secret = (
            _generate_secret(rng)
            if is_secret
            else (_generate_false_positive(rng, words), None)
        )
        before, after = (rng.choices(words, k=rng.choice([0, 3, 3])) for _ in range(2))
        line = " ".join([*before, statement, *after])
        path = rng.choice(
            _PRODUCTION_PATHS * (4 if is_secret else 2) + _NON_PRODUCTION_PATHS
        )
        start = line.index(secret) if is_secret else len(line)
        for candidate in find_candidates(line.upper() if rng.random() < 0.08 else line):
            overlaps_secret = start < candidate.end and candidate.start < start + len(
                secret
            )
            rows.append(
                (
                    candidate.value,
                    candidate.before,
                    candidate.after,
                    path,
                    overlaps_secret,
                )
            )
    return create_local_df(spark, rows, FINDING_SCHEMA)


def _generate_secret(rng: random.Random) -> tuple[str, str]:
    """Return a synthetic statement and the secret it contains."""

    def random_string(*lengths: int, alphabet: str = _ALPHANUMERIC) -> str:
        return "".join(rng.choices(alphabet, k=rng.choice(lengths)))

    prefixed_tokens = [
        "AKIA"
        + random_string(
            16, alphabet=ascii_uppercase + rng.choice(["", "234567", digits])
        ),
        "ghp_" + random_string(36),
        f"xoxb-{random_string(12, alphabet=digits)}-{random_string(24)}",
        "AIza" + random_string(35),
        rng.choice(["sk-", "sk_live_"]) + random_string(24, 32, 48),
        f"eyJ{random_string(33)}.eyJ{random_string(40, 90)}.{random_string(43)}",
    ]
    standalone_secrets = [
        (
            "{}",
            f"-----BEGIN PRIVATE KEY-----\n{random_string(64, 256)}\n-----END PRIVATE KEY-----",
        ),
        (
            "{}",
            f"-----BEGIN RSA PRIVATE KEY-----\n{random_string(64)}\n{random_string(24, 64)}",
        ),
        ("postgres://app:{}@db.example.com/main", random_string(10, 16, 24)),
        ("Authorization: Bearer {}", random_string(32, 40, 64)),
        *(("{}", secret) for secret in prefixed_tokens),
    ]
    char_classes = (ascii_lowercase, ascii_uppercase, digits, "!#%&*?")
    password_chars = [
        *(random_string(1, alphabet=alphabet) for alphabet in char_classes),
        *random_string(2, 3, 4, 5),
    ]
    assignment_values = [
        random_string(*range(12, 32, 4), 32, 40, 64, alphabet=_HEX),
        random_string(
            20, 32, 40, 44, alphabet=_ALPHANUMERIC + rng.choice(["", "+/", "_-"])
        ),
        random_string(10, 12, 16, alphabet=_ALPHANUMERIC + "!#%&*?"),
        "".join(rng.sample(password_chars, len(password_chars))),
        random_string(*range(10, 20)),
        random_string(*range(12, 33), alphabet=ascii_letters),
        rng.choice(prefixed_tokens),
    ]
    if rng.random() < 0.4:
        template, secret = rng.choice(standalone_secrets)
        return template.format(secret), secret
    return (
        _generate_assignment(
            rng, _SECRET_NAMES, secret := rng.choice(assignment_values)
        ),
        secret,
    )


def _generate_false_positive(rng: random.Random, words: Sequence[str]) -> str:
    name_parts = rng.choices(rng.choice([CODE_WORDS, words]), k=rng.randint(2, 5))
    prefix, length = rng.choice(
        [("", 12), ("", 32), ("", 40), ("AKIA", 16), ("ghp_", 36)]
    )
    filler = (
        rng.choice(["x", "X", "0", "*", digits, ascii_lowercase, "EXAMPLE"]) * length
    )
    identifiers = [
        rng.choice("_-/").join(name_parts) + rng.choice(["", "-2024", "_v2"]),
        "".join(word.title() for word in name_parts),
        prefix + filler[:length],
    ]
    references = [
        "${" + "_".join(name_parts).upper() + "}",
        "<" + "-".join(name_parts) + ">",
        ".".join(name_parts) + rng.choice(["", "()"]),
        max(name_parts, key=len),
    ]
    digests = [
        "".join(rng.choices(_HEX, k=rng.choice([32, 40, 64]))),
        "".join(rng.choices(_ALPHANUMERIC + "+/", k=rng.choice([22, 43, 86, 200])))
        + "=",
        str(uuid.UUID(int=rng.getrandbits(128))),
    ]
    word = rng.choice([str.lower, str.title])(name_parts[0][: rng.randint(1, 12)])
    settings = [
        word,
        word,
        f"{word}.",
        str(rng.randrange(5000)),
        "None",
        f"/etc/{word}.pem",
    ]
    return rng.choice(
        [
            _generate_assignment(rng, _SETTING_NAMES, rng.choice(settings)),
            _generate_assignment(rng, _SECRET_NAMES, rng.choice(identifiers)),
            _generate_assignment(rng, _SECRET_NAMES, rng.choice(references)),
            _generate_assignment(rng, _DIGEST_NAMES, rng.choice(digests)),
            rng.choice(
                [
                    *identifiers,
                    *digests,
                    f"postgres://app:{name_parts[0]}@localhost/main",
                ]
            ),
        ]
    )


def _generate_assignment(rng: random.Random, names: str, value: str) -> str:
    return rng.choice(_ASSIGNMENT_TEMPLATES).format(rng.choice(names.split()), value)
