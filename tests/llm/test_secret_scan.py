"""Tests for secret detection and false positives. All credentials are random and synthetic."""

from __future__ import annotations

import random
import re
import string

import pytest
from pyspark.sql.functions import lit

from ledgerlight.llm.reports import secret_findings
from ledgerlight.llm.secret_features import RULES
from ledgerlight.llm.secret_scan import (
    find_common_words,
    load_secret_filter,
    redact_secrets,
    save_secret_filter,
    scan_secrets,
    train_secret_filter,
)
from ledgerlight.llm.starter_findings import FINDING_SCHEMA
from ledgerlight.runtime import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, with_conflicting_columns
from tests.support import assert_rows, collect_rows, read_stored_records

HEX = "0123456789abcdef"
BASE32 = string.ascii_uppercase + "234567"


def noise(seed, length, alphabet=string.ascii_letters + string.digits):
    return "".join(random.Random(seed).choices(alphabet, k=length))


@pytest.fixture(scope="module")
def model(spark):
    return train_secret_filter(documents(spark, EDGE_CASE_ROWS))


def test_classifier_accuracy_on_held_out_examples(spark, model):
    secrets, non_secrets = [], []
    for n in range(20):
        secrets += [
            f'{prose(n, 9)} token = "{noise(n, 40, HEX)}" {prose(-n, 9)}',
            f"export PRODUCTION_BILLING_API_KEY={noise(n, 12 + n)}",
            f"{prose(n, 5)} AKIA{noise(n, 16, BASE32)} {prose(n, 3)}",
            f"git clone with ghp_{noise(n, 36)} please",
            f"mysql://root:{noise(n, 14)}@10.0.0.{n}/shop",
            f"-----BEGIN RSA PRIVATE KEY-----\n{noise(n, 900)}\n-----END RSA PRIVATE KEY-----",
        ]
        non_secrets += [
            f"fixed in commit {noise(n, 40, HEX)} last week",
            f"{prose(n, 5)} {noise(n, 8, HEX)}-{noise(n, 4, HEX)}-4abc-9def-{noise(-n, 12, HEX)}",
            f"api_key = '{'x' * (10 + n)}'",
            'token: "insert_your_token_here"',
            "password = os.environ.get(name)",
            f"see {prose(n, 8).replace('é', 'e').replace('ñ', 'n').replace(' ', '_')}",
        ]
    findings_df = scan_secrets(
        documents(spark, enumerate(secrets + non_secrets)), model
    )
    predictions = collect_rows(findings_df.select("doc_id", "is_secret"))
    assert len({doc_id for doc_id, _ in predictions}) == 240
    flagged = {doc_id for doc_id, is_secret in predictions if is_secret}
    assert len(flagged ^ set(range(len(secrets)))) <= 4


def test_model_learns_path_and_context_features_from_custom_findings(spark):
    def generate_examples(seed):
        yield "signing ", "deploy/app.yml", noise(seed, 32), True
        yield "signing ", "tests/app.yml", noise(seed, 32), False
        yield "nonce ", "deploy/app.yml", noise(seed, 32), False

    labelled = [
        (v, before, None, path, s)
        for n in range(60)
        for before, path, v, s in generate_examples(n)
    ]
    training_df = with_conflicting_columns(
        create_local_df(spark, [*labelled, (None,) * 5], FINDING_SCHEMA)
    )
    custom_model = train_secret_filter(documents(spark, []), training_df)
    held_out = list(enumerate(generate_examples(999)))
    texts = [(n, before + value, path) for n, (before, path, value, _) in held_out]
    docs = create_local_df(spark, texts, "doc_id bigint, text string, file string")
    findings_df = scan_secrets(docs, custom_model, path="file").select(
        "doc_id", "is_secret"
    )
    assert_rows(findings_df, [(n, example[-1]) for n, example in held_out])
    with pytest.raises(ValueError, match="both"):
        train_secret_filter(docs, training_df.filter("is_secret"))


def test_redaction_replaces_only_secrets(spark, model):
    key = f"ghp_{noise(0, 36)}"
    long_text = prose(1, 70_000)
    secret_rows = [
        (1, f"\ufeff😀 {key} é {key}"),
        (None, key),
        (904, f"{long_text} {key} end"),
    ]
    texts = [*EDGE_CASE_ROWS, *secret_rows, secret_rows[0]]
    docs = documents(spark, texts).withColumns({"size": lit(-1), "file": lit(None)})
    redacted = redact_secrets(docs, model, path="file", length="size")
    assert redacted.dtypes == docs.dtypes
    expected = [(n, text and text.replace(key, "[SECRET]")) for n, text in texts]
    assert_rows(
        redacted.select("doc_id", "text", "size"),
        [
            (n, text, len(text) if "[SECRET]" in (text or "") else -1)
            for n, text in expected
        ],
    )
    assert redact_secrets(documents(spark, []), model).isEmpty()


def test_redacts_secrets_near_false_positives_and_preserves_surrounding_text(
    spark, model
):
    header = "-----BEGIN PRIVATE KEY-----"
    token = f"ghp_{noise(3, 36)}"
    cases = [
        (f"A key file starts with {header} and my token is {{}} for now", token),
        (
            "{}\nand then some plain words follow",
            f"{header}\n{noise(4, 64)}\n{noise(5, 64)}",
        ),
        ("DB_PASS={}", noise(6, 16)),
        ("export SECRET_KEY_BASE={} and go", noise(7, 16)),
        ("password={}", "xK9#mQ2"),
        ("the key: password = {}", noise(8, 14)),
    ]
    texts = [
        (template.format(secret), template.format("#")) for template, secret in cases
    ]
    non_secrets = [
        "max_tokens=2048",
        "The passage: it was long. Key: none",
        "password: see the wiki",
    ]
    texts += zip(non_secrets, non_secrets)
    docs = documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(texts)])
    assert_rows(
        redact_secrets(docs, model, marker="#").select("doc_id", "text"),
        [(doc_id, masked) for doc_id, (_, masked) in enumerate(texts)],
    )


def test_flags_short_random_values_assigned_to_credential_names(spark, model):
    names = ["DB_PASS", "SECRET_KEY_BASE", "redis.password.old", "apiKeyProd"]
    texts = [(n, f"{names[n % 4]}={noise(n, 16)}") for n in range(200)]
    assert (
        scan_secrets(documents(spark, texts), model).filter("is_secret").count() >= 196
    )


def test_candidates_match_union_of_individual_rule_matches(spark, model):
    parts = [
        " ",
        " ",
        "\n",
        "é",
        "key",
        "=",
        ": ",
        '"',
        "://u:",
        "@",
        "AKIA" + "A7" * 8,
    ]
    parts += [
        "-----BEGIN PRIVATE KEY-----",
        "-----END PRIVATE KEY-----",
        f"ghp_{noise(0, 36)}",
    ]
    rng = random.Random(0)
    texts = [(doc_id, "".join(rng.choices(parts, k=12))) for doc_id in range(500)]
    expected = {
        (doc_id, *match.span(1))
        for doc_id, text in texts
        for pattern in RULES.values()
        for match in re.finditer(pattern, text, re.ASCII)
    }
    findings_df = scan_secrets(documents(spark, texts), model)
    assert_rows(findings_df.select("doc_id", "start", "end"), expected)


def test_find_common_words_returns_only_frequent_words(spark):
    docs = documents(
        spark, [(1, "Often often OFTEN a r2d2x"), (2, "often once"), (3, None)]
    )
    assert find_common_words(docs, min_share=0.5) == ["often"]


def test_report_flags_exactly_the_documents_with_tokens(spark, typical_export):
    docs = read_stored_records(typical_export, "documents")
    expected = [(doc["doc_id"],) for doc in docs if 'token = "' in doc["text"].lower()]
    findings_df = secret_findings(spark, typical_export).filter("is_secret")
    assert_rows(findings_df.select("doc_id").distinct(), expected)


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    save_secret_filter(spark, model, str(tmp_path / "model"))
    loaded = load_secret_filter(spark, str(tmp_path / "model"))
    texts = [f"password={noise(1, 16)}", 'token: "insert_your_token_here"']
    docs = documents(spark, enumerate(texts))
    assert len(expected := collect_rows(scan_secrets(docs, model))) >= 2
    assert_rows(scan_secrets(docs, loaded), expected)
