"""Test the five PII masks on text, nested records and JSON. All personal data is synthetic."""

from __future__ import annotations

import json
import random
import time

import pytest
from pyspark.sql.functions import lit

from ledgerlight.functions.masks import CATEGORIES
from ledgerlight.plans import redaction as reports
from ledgerlight.redaction.documents import redact_json
from ledgerlight.redaction.records import redact_records
from ledgerlight.redaction.texts import build_pii_report, redact_text
from ledgerlight.runtime import create_local_df
from tests import brute_force
from tests.support import assert_rows, collect_rows, read_stored_records

NBSP = "\N{NO-BREAK SPACE}"

EXAMPLES = [
    ("pay 4242-4242-4242-4242.", "pay ****-****-****-4242.", ["credit_card"]),
    ("4242 4242 4242 4242", "**** **** **** 4242", ["credit_card"]),
    ("4242 4242-4242 4242", "****-****-****-4242", ["credit_card"]),
    (NBSP.join(["4242"] * 4), "************4242", ["credit_card"]),
    ("4242-4242-4242-4243", "4242-4242-4242-4243", []),
    ("1000 4242 4242 4242 4242", "1000 4242 4242 4242 4242", []),
    ("to DE00TEST1234567890", "to DE00****7890", ["iban"]),
    ("DE00TEST123456 de00test1234567890", "DE00TEST123456 de00test1234567890", []),
    ("é900-11-2222、", "é***-**-****、", ["ssn"]),
    ("_900-11-2222 900-11-22223", "_900-11-2222 900-11-22223", []),
    ("..ada.l@mail.example.", "..a***@mail.example.", ["email"]),
    ("zoë.b@mail.example", "zoë.b***@mail.example", ["email"]),
    ("a@b.test-cd@e.test", "a***@b.test-***@e.test", ["email", "email"]),
    ("x+999 1 2345 6789", "x+99***89", ["phone"]),
    ("+9 1 234 567", "+91***67", ["phone"]),
    ("+1 (555) 010-0000", "+1 (555) 010-0000", []),
    ("900-11-2222@mail.example", "***-**-****@mail.example", ["ssn"]),
    ("", "", []),
    (None, None, []),
]

FRAGMENTS = [
    *(
        "4242",
        "4242",
        "4242 4242",
        "42424242",
        "0",
        "17",
        "900-11-2222",
        "DE00",
        "TEST1234567",
    ),
    *(
        "+9",
        "+999",
        "1 234 5678",
        "ab",
        "Z",
        "@",
        "@",
        "@x.test",
        ".org",
        "_",
        "%",
        "*",
        "***",
    ),
    *(
        " ",
        " ",
        "-",
        "-",
        ".",
        "\n",
        NBSP,
        "\N{IDEOGRAPHIC SPACE}",
        "é",
        "確",
        "🙂",
        "٣",
        "$1",
        "\\",
    ),
]


def collect_redacted_texts(spark, texts, *categories):
    df = create_local_df(spark, enumerate(texts), "id int, text string")
    return [
        row[1:] for row in sorted(collect_rows(redact_text(df, "text", *categories)))
    ]


def test_redacts_text_examples(spark):
    expected = [
        (masked, len(detected), sorted(set(detected)))
        for _, masked, detected in EXAMPLES
    ]
    assert collect_redacted_texts(spark, [text for text, _, _ in EXAMPLES]) == expected


def test_random_text_redaction_matches_regex_reference(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(30_000)
    ]
    seen_types = set()
    for text, (masked, count, types) in zip(
        texts, collect_redacted_texts(spark, texts)
    ):
        detected = []
        assert (masked, count) == (
            brute_force.mask(text, detected),
            len(detected),
        ), text
        assert types == sorted(set(detected))
        seen_types.update(detected)
    assert seen_types == set(brute_force.PII_PATTERNS)


def test_applies_only_selected_masks(spark):
    text = "900-11-2222 a@b.test"
    assert collect_redacted_texts(spark, [text], ["email"]) == [
        ("900-11-2222 a***@b.test", 1, ["email"])
    ]
    with pytest.raises(ValueError):
        collect_redacted_texts(spark, [text], ["shoe_size"])


def test_opt_in_any_phone_mask_covers_more_formats(spark):
    numbers = ["+1 (555) 010-0000", "+1 555-010-0011", "+99 1 23 45 67 22.", "+12 345"]
    df = create_local_df(spark, [(numbers,)], "numbers array<string>")
    masked = redact_records(df, categories=[*CATEGORIES, "any_phone"])
    assert collect_rows(masked) == [
        (["+15***00", "+15***11", "+99***22.", "+12 345"], 3, ["any_phone"])
    ]


def test_adversarial_texts_are_fully_masked_in_linear_time(spark):
    prefixes = [
        "a." * 200_000,
        "@ " * 200_000,
        "a@" * 200_000,
        "x@" + "b." * 200_000,
        "4" * 400_000,
    ]
    start_time = time.monotonic()
    results = collect_redacted_texts(
        spark, [f"{prefix} ada@mail.example" for prefix in prefixes]
    )
    assert [text[-18:] for text, _, _ in results] == [" a***@mail.example"] * len(
        prefixes
    )
    assert time.monotonic() - start_time < 60


def test_redaction_preserves_schema_map_keys_and_nulls(spark):
    schema = """id bigint, `odd.name` string,
        deep array<struct<`it's`: array<array<string>>, n: int>>,
        lookup map<string, struct<mail: string>>"""
    email = "ada@mail.example"
    masked = "a***@mail.example"

    def make_record(text):
        arrays = [[text, None, "plain"], None, []]
        structs = [None, {"it's": arrays, "n": 1}, {"it's": None, "n": None}]
        return (
            4242424242424242,
            text,
            structs,
            [(email, {"mail": text}), ("none", None)],
        )

    df = create_local_df(
        spark, [make_record(email), (None,) * 4, (1, "", [], [])], schema
    )
    result = redact_records(df)
    assert (
        result.select(df.columns[0], "`odd.name`", *df.columns[2:]).schema == df.schema
    )
    expected = [
        (*make_record(masked), 3, ["email"]),
        (*(None,) * 4, 0, []),
        (1, "", [], [], 0, []),
    ]
    assert_rows(result, expected)


def test_large_array_is_masked_in_linear_time(spark):
    df = spark.range(1).selectExpr(
        "transform(sequence(1, 200000), i -> i || '@b.test') AS mails"
    )
    start_time = time.monotonic()
    result = redact_records(df).selectExpr("mails[199999]", "redaction_count")
    assert collect_rows(result) == [("2***@b.test", 200_000)]
    assert time.monotonic() - start_time < 60


def test_records_without_string_columns_pass_through(spark):
    assert collect_rows(redact_records(spark.range(1))) == [(0, 0, [])]


def test_variants_are_masked_at_any_depth(spark):
    document = (
        '{"a@b.test":["ada\\u0040b.test",1.5,null],"q":"\\":\\n900-11-2222","z":":"}'
    )
    masked = '{"a@b.test":["a***@b.test",1.5,null],"q":"\\":\\n***-**-****","z":":"}'
    json_df = create_local_df(spark, [(document,), ("7",), (None,)], "doc string")
    variant_df = json_df.selectExpr(
        "parse_json(doc) AS top", "array(struct(top)) AS nested"
    )
    redacted = redact_records(variant_df)
    assert_rows(
        redacted.selectExpr(
            "to_json(top)", "to_json(nested[0].top)", "redaction_count"
        ),
        [(masked, masked, 4), ("7", "7", 0), (None, None, 0)],
    )


def test_no_input_column_is_overwritten(spark):
    names = ["Redaction_Count", "redacted_types", "redacted_types_", "_changed0", "a.b"]
    redacted = redact_records(
        spark.range(1).select(*(lit("ada@b.test").alias(n) for n in names))
    )
    assert redacted.columns == [*names, "redaction_count_", "redacted_types__"]
    assert collect_rows(redacted) == [(*["a***@b.test"] * 5, 5, ["email"])]


def test_redacted_profiles_match_brute_force(spark, export, tmp_path):
    result = reports.redact_table(spark, export, str(tmp_path / "copy"))
    written_records = spark.read.parquet(str(tmp_path / "copy")).toArrow().to_pylist()
    written_by_id = {record["profile_id"]: record for record in written_records}

    def concat_non_null(items, get_value=lambda item: item):
        if items is not None:
            values = [get_value(item) for item in items if item is not None]
            return "|".join(value for value in values if value is not None)

    expected = []
    for profile in read_stored_records(export, "customer_profiles"):
        detected = []
        masked = brute_force.mask_all(profile, detected)
        stats = {
            "redaction_count": len(detected),
            "redacted_types": sorted(set(detected)),
        }
        assert written_by_id[profile["profile_id"]] == masked | stats
        contact, attributes = masked["contact"] or {}, masked["attributes"]
        expected.append(
            (
                *(masked[name] for name in ("profile_id", "full_name", "ssn")),
                contact.get("phone"),
                (contact.get("address") or {}).get("street"),
                concat_non_null(contact.get("emails")),
                concat_non_null(masked["accounts"], lambda account: account["iban"]),
                concat_non_null(
                    masked["accounts"], lambda account: account["card_number"]
                ),
                concat_non_null(
                    attributes
                    and [f"{k}={v}" for k, v in sorted(attributes) if v is not None]
                ),
                *brute_force.totals(detected),
            )
        )
    assert_rows(result, expected)


@pytest.mark.parametrize(
    ("document", "valid", "result", "count"),
    [
        ('{"a@b.test": "ada\\u0040b.test"}', True, '{"a@b.test":"a***@b.test"}', 1),
        (
            '["n\\n900-11-2222", 4242424242424242]',
            True,
            '["n\\n***-**-****",4242424242424242]',
            1,
        ),
        ('{"k": "a@b.test", "n": 1e999, "k": null}', True, '{"k":null,"n":1e999}', 0),
        ('"\\ud83d \\u0000"', True, '"\N{REPLACEMENT CHARACTER} \\u0000"', 0),
        (" null ", True, "null", 0),
        ('{"cut": "a@b.test', False, '{"cut": "a***@b.test', 1),
        ("[NaN]", False, "[NaN]", 0),
        ("{} {}", False, "{} {}", 0),
        ("", False, "", 0),
        (None, False, None, 0),
    ],
)
def test_redacts_json_examples(spark, document, valid, result, count):
    masked = redact_json(create_local_df(spark, [(document,)], "doc string"), "doc")
    assert collect_rows(masked.select("valid_json", "doc", "redaction_count")) == [
        (valid, result, count)
    ]


@pytest.mark.parametrize("depth", [1_100, 100_000])
def test_json_nested_beyond_recursion_limit_is_masked(spark, depth):
    document = '{"k":[' * depth + '"ada\\u0040b.test",{},[],1.50,null' + "]}" * depth
    masked = redact_json(
        create_local_df(spark, [(document,)], "doc string"), "doc"
    ).first()
    assert masked.valid_json and masked.doc == document.replace("ada\\u0040", "a***@")


def test_redacted_tool_responses_match_brute_force(spark, export):
    results = {
        row[0]: row[1:] for row in collect_rows(reports.redact_json(spark, export))
    }
    responses = {
        c["call_id"]: c["response"] for c in read_stored_records(export, "tool_calls")
    }
    assert results.keys() == {
        call_id for call_id, response in responses.items() if response is not None
    }
    for call_id, (valid, document, values, *stats) in results.items():
        detected = []
        parsed = brute_force.json_or_none(responses[call_id])
        assert valid == (parsed is not None)
        masked = brute_force.mask_all(parsed if valid else responses[call_id], detected)
        assert json.dumps(json.loads(document) if valid else document) == json.dumps(
            masked
        )
        assert values == "|".join(brute_force.extract_strings(masked))
        assert tuple(stats) == brute_force.totals(detected)


def test_pii_report_includes_all_null_columns(spark):
    df = create_local_df(
        spark, [("a@b.test c@d.test", None), ("", None)], "memo string, note string"
    )
    assert_rows(
        build_pii_report({"letters": (df, ["memo", "note"])}),
        [
            ("letters", "memo", 2, 1, 2, 0, 0, 0, 2, 0, ["email"]),
            ("letters", "note", 0, 0, 0, 0, 0, 0, 0, 0, []),
        ],
    )
