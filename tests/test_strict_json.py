"""Test that deeply nested JSON is validated and parsed like shallow JSON, using synthetic data."""

from __future__ import annotations

import pyarrow as pa
import pytest

from ledgerlight.analyses.catalog import flatten_mappings
from ledgerlight.runtime import create_local_df
from ledgerlight.sources.json_indices import read_json_indices, write_json_indices
from ledgerlight.strict_json import parse_each, write
from tests.support import assert_rows, table

NESTING_DEPTH = 30_000
VALID = [
    '{ "a" : [1 , -2.50e3], "b": {}, "a": "\\u00e9" }',
    "[[] ,{ }]",
    "true, null",
    "",
]
INVALID = [
    "[1,]",
    '{"a":1,}',
    "{1:2}",
    '{"a" 1}',
    "[1 2]",
    "[}",
    "[",
    "]",
    "NaN",
    "01",
    '"\n"',
]


@pytest.mark.parametrize("core", VALID + INVALID)
def test_nesting_depth_does_not_affect_validity_or_parsed_value(core):
    documents = pa.array(
        [
            f"[{core}]",
            " " + "[" * NESTING_DEPTH + f"[{core}]" + "]" * NESTING_DEPTH + "\n",
        ]
    )
    (shallow_is_valid, shallow), (deep_is_valid, deep) = parse_each(documents)
    assert shallow_is_valid == deep_is_valid == (core in VALID)
    assert not deep_is_valid or write(deep)[NESTING_DEPTH:-NESTING_DEPTH] == write(
        shallow
    )


def test_flattens_all_fields_of_deeply_nested_mapping(spark):
    nested = '{"properties":{"n":' * 6_000 + '{"type":"long"}' + "}}" * 6_000
    mapping = (
        '{"m":{"mappings":{"properties":{"top":{"type":"text"},"n":' + nested + "}}}}"
    )
    fields_df = flatten_mappings(
        table(spark, "index_catalog", [{"entry_id": 1, "mapping": mapping}])
    )
    assert_rows(
        fields_df.select("field", "field_type"),
        [("top", "text"), ("n" + ".n" * 6_000, "long")],
    )


def test_writes_and_reads_deeply_nested_document(spark, tmp_path):
    document = (
        '{"deep":' + "[" * NESTING_DEPTH + "]" * NESTING_DEPTH + ',\n"status":200}'
    )
    docs_df = create_local_df(
        spark, [(1, "logs", document)], "id bigint, index_name string, doc string"
    )
    write_json_indices(docs_df, str(tmp_path), "id", "doc")
    assert_rows(
        read_json_indices(spark, str(tmp_path), "status: int"),
        [(1, "logs", {"status": 200})],
    )
