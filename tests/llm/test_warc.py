"""Test WARC I/O and derived records. All pages, valid or malformed, are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import random
import zlib
from html.parser import HTMLParser

import pytest
from pyspark.errors import PythonException

from ledgerlight.llm.derivatives import derive_from_archives, derive_records
from ledgerlight.llm.warc import parse_message, read_large_warc, read_warc, write_warc
from ledgerlight.llm.web_pages import Page
from ledgerlight.runtime import create_local_df
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import assert_rows, collect_rows, setting

PAGE = (
    '<html><head><title>Caf&eacute;\n menu</title><script>a = "</p>";</script></head><body>'
    '<!-- <a href="/hidden"> --><h1>Menu</h1><p>Tea &amp;  <b>ca</b>ke<br>1 < 2</p>'
    "<a title='a>b' href='/x?a=1&amp;b=2'>more</a></body></html>"
).encode()


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def response(name, body, *headers, kind="response", payload_digest=None):
    block = "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body
    fields = [
        "WARC/1.0",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:test:{name}>",
        "WARC-Date: 2024-01-02T03:04:05Z",
        f"WARC-Target-URI: https://example.com/{name}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        f"WARC-Payload-Digest: {payload_digest or sha1(body)}",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*fields, "", ""]).encode() + block


def records(spark, raw_records):
    return with_conflicting_columns(
        create_local_df(spark, [(record,) for record in raw_records], "record binary")
    )


def extract_page_text(markup, chunk_bytes=1 << 30):
    page = Page(
        gzip.compress(markup.encode(), 1), {"content-encoding": "gzip"}, chunk_bytes
    )
    return "".join(page.text())


class VisibleTextParser(HTMLParser):
    hidden, text = False, ""

    def handle_starttag(self, tag, attrs):
        self.hidden = tag in ("script", "style", "title")

    def handle_endtag(self, tag):
        self.hidden = False

    def handle_data(self, data):
        self.text += "" if self.hidden else data


def test_response_yields_linked_metadata_and_conversion_records(spark):
    source = response(
        "a", PAGE, "Content-Type: text/html", "Via: one", "Via: two,\r\n three"
    )
    derived = derive_records(records(spark, [source, source])).toArrow().to_pylist()
    assert derived[:2] == derived[2:]
    metadata, conversion = (parse_message(row["record"]) for row in derived[:2])
    for record, warc_type in ((metadata, "metadata"), (conversion, "conversion")):
        assert record.by_name().items() >= {
            ("warc-type", warc_type),
            ("warc-refers-to", "<urn:test:a>"),
            ("warc-target-uri", "https://example.com/a"),
            ("warc-date", "2024-01-02T03:04:05Z"),
            ("warc-block-digest", sha1(record.body)),
            ("warc-source-payload-digest", sha1(PAGE)),
            ("content-length", str(len(record.body))),
        }
    assert (
        metadata.by_name()["warc-concurrent-to"]
        == conversion.by_name()["warc-record-id"]
    )
    assert conversion.body.decode() == "Menu\nTea & cake\n1 < 2\nmore"
    envelope = json.loads(metadata.body)
    assert list(map(tuple, envelope["warc_headers"])) == parse_message(source).fields
    assert envelope["http_headers"][1:] == [["Via", "one"], ["Via", "two, three"]]
    assert (envelope["title"], envelope["links"]) == ("Café menu", ["/x?a=1&b=2"])


def test_handles_encodings_and_malformed_records(spark):
    compressed = gzip.compress(b"<p>zipped")
    long_text = prose(0, 70_000)
    chunked = b"3;x\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (
        compressed[:3],
        len(compressed) - 3,
        compressed[3:],
    )
    chunked_gzip_headers = ("Transfer-Encoding: chunked", "Content-Encoding: gzip")
    sources = [
        response(
            "chunked", chunked, *chunked_gzip_headers, payload_digest=sha1(compressed)
        ),
        response("deflated", zlib.compress(b"flat")[2:-4], "Content-Encoding: deflate"),
        response(
            "latin",
            b'<meta charset="latin-1">caf\xe9',
            "Content-Type: text/html; charset=x",
        ),
        response("plain", b"<b> as it is \xff", "Content-Type: text/plain"),
        response("long", long_text.encode()),
        response("empty", b""),
        response("forged", b"text", payload_digest=sha1(b"other")),
        response("image", b"\x89PNG", "Content-Type: image/png"),
        response("cut", b"half of it")[:-6],
        response("broken", b"\xff\xff", "Content-Encoding: gzip"),
        response(
            "halved", gzip.compress(b"kept, but lost", 0)[:20], "Content-Encoding: gzip"
        ),
        response(
            "members",
            compressed + gzip.compress(b" twice") + b"\r\n",
            "Content-Encoding: gzip",
        ),
        response("unended", b"4\r\nsome\r\n9\r\n mo", "Transfer-Encoding: chunked"),
        response("short", b"some", "Content-Length: 9"),
        response(
            "late",
            f"<!--{'x' * 9000}--><meta charset=windows-1251>мир".encode("cp1251"),
        ),
        response("unclosed", b"shown<script>never closed"),
        response("request", b"", kind="request"),
        b"\xff no record",
        None,
    ]
    actual = {}
    for row in derive_records(records(spark, sources), 1_000_000).toArrow().to_pylist():
        name = row["target_uri"] and row["target_uri"].rpartition("/")[2]
        text = parse_message(row["record"]).body.decode()
        is_text = row["warc_type"] == "conversion"
        actual[name] = (
            text if is_text else None,
            row["digests_verified"],
            row["problem"],
        )
    assert actual == {
        "chunked": ("zipped", True, None),
        "deflated": ("flat", True, None),
        "latin": ("café", True, None),
        "plain": ("<b> as it is \ufffd", True, "undecodable bytes"),
        "long": (long_text, True, None),
        "empty": ("", True, None),
        "forged": ("text", False, None),
        "image": (None, True, None),
        "cut": ("half", False, "block differs from its declared length"),
        "broken": (None, True, "damaged content encoding"),
        "halved": ("kept,", True, "content encoding is cut off"),
        "members": ("zipped twice", True, None),
        "unended": ("some mo", True, "payload is cut off"),
        "short": ("some", True, "payload is cut off"),
        "late": ("мир", True, None),
        "unclosed": ("shown", True, "markup never ends"),
        None: (None, None, "unreadable record"),
    }


def test_oversized_payload_is_split_into_continuation_records(spark):
    lines = [prose(seed, 300) for seed in range(40)]
    compressed = gzip.compress("<p>".join(lines).encode())
    source_df = records(spark, [response("big", compressed, "Content-Encoding: gzip")])
    derived_df = derive_records(source_df, segment_bytes=9000).filter(
        "warc_type != 'metadata'"
    )
    first, *continuations = (
        parse_message(row.record) for row in derived_df.sort("segment_number").collect()
    )
    text = b"".join(record.body for record in [first, *continuations])
    assert (
        text.decode() == "\n".join(lines)
        and first.by_name()["warc-type"] == "conversion"
    )
    for segment_number, record in enumerate(continuations, 2):
        assert record.by_name().items() >= {
            ("warc-type", "continuation"),
            ("warc-segment-number", str(segment_number)),
            ("warc-segment-origin-id", first.by_name()["warc-record-id"]),
        }
    assert continuations[-1].by_name()["warc-segment-total-length"] == str(len(text))


def test_text_from_adversarial_html_matches_stdlib_parser_for_any_chunk_size():
    fragments = [
        *[
            "word",
            " ",
            "\n",
            "é漢",
            "&amp;",
            "&#x41;",
            "1 < 2",
            "it's",
            '"',
            ">",
            "<p>",
            "</P >",
        ],
        *[
            "<br/>",
            "<svg><title/></svg>",
            "<script src=x />",
            "<b it's>",
            "<!DOCTYPE html>",
        ],
        '<a href="/x" onclick="if(a<b)go()">',
        "<img alt='<script>' title=\"<!-- > \">",
        '<script>if (a<b) w("<p>x</p>")</script>',
        "<STYLE>a > b {}</style >",
        "<title>gone</title>",
        "<!-- <script> a > b -->",
    ]
    rng = random.Random(0)
    for _ in range(400):
        markup = "".join(rng.choices(fragments, k=25))
        parser = VisibleTextParser()
        parser.feed(markup)
        parser.close()
        assert "".join(extract_page_text(markup).split()) == "".join(
            parser.text.split()
        )
        assert extract_page_text(markup, rng.randint(1, 30)) == extract_page_text(
            markup
        )


@pytest.mark.parametrize("compress", [False, True])
def test_warc_round_trip_preserves_bytes(spark, tmp_path, compress):
    raw_records = [
        response(n, bytes(range(256)) * n + b"\r\n\r\nWARC/1.0\r\n") for n in range(20)
    ]
    write_warc(
        records(spark, [*raw_records, None]),
        str(tmp_path / "out"),
        compress,
        records_per_file=2,
    )
    assert_rows(
        read_warc(spark, str(tmp_path / "out")).select("record"),
        [(r,) for r in raw_records],
    )
    expected = collect_rows(derive_records(records(spark, raw_records)))
    assert_rows(derive_from_archives(spark, str(tmp_path / "out")), expected)


def test_read_warc_tolerates_junk_bytes_and_truncated_files(spark, tmp_path):
    first = response("a", PAGE)
    second = response("b", PAGE)
    members = gzip.compress(first + b"\r\n\r\n") + gzip.compress(second)
    (tmp_path / "a.warc").write_bytes(
        b"junk\n" + first + b"\r\nmore junk\r\n" + second[:-9]
    )
    (tmp_path / "b.warc.gz").write_bytes(members[:-40])
    actual = collect_rows(
        read_warc(spark, str(tmp_path)).orderBy("file", "number").select("record")
    )
    assert actual == [(first,), (second[:-9],), (first,), (None,)]


def test_read_large_warc_preserves_bytes_and_record_order(spark, tmp_path):
    rng = random.Random(0)
    fragments = [b"\r", b"\n", b"\r\n", b"\r\n\r\n", b"WARC/1.0", b"\xff", b"\0"]
    sizes = [0, 1, 2, 3, 700_000, *range(0, 9000, 300)]
    expected = []
    for name in "abc":
        raw_records = [
            response(name, b"".join(rng.choices(fragments, k=size)))
            for size in [*sizes, 0]
        ]
        members = [
            gzip.compress(record + b"\r\n\r\n", 1) for record in [b"junk", *raw_records]
        ]
        (tmp_path / f"{name}.warc.gz").write_bytes(b"".join(members))
        expected += enumerate(raw_records)
    (tmp_path / "empty.warc.gz").write_bytes(gzip.compress(b""))
    with setting(spark, "spark.sql.files.minPartitionNum", 1):
        result_df = (
            read_large_warc(spark, str(tmp_path)).orderBy("file", "number").drop("file")
        )
        assert collect_rows(result_df) == expected


def test_read_large_warc_rejects_splittable_files(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(response("a", PAGE))
    with pytest.raises(PythonException, match="does not end in .gz"):
        read_large_warc(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "opening", ["<", "<a ", '<a href="', "<script>", "<!--", "<p '", "&"]
)
def test_unclosed_markup_takes_linear_time(opening):
    assert extract_page_text("kept" + opening * 100_000).startswith("kept")


def test_empty_table(spark):
    assert derive_records(records(spark, [])).isEmpty()
