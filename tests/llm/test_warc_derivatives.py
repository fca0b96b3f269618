"""Test the contents of derived WARC records and their write/read round trip.

All records and pages here are synthetic, including the corrupt ones.
"""

import base64
import gzip
import json
from hashlib import sha1

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from fareloom.llm.__main__ import main
from fareloom.llm.html_text import parse_page
from fareloom.llm.warc_derivatives import (
    build_derivatives,
    derive_records,
    read_archives,
    write_archives,
)
from fareloom.llm.warc_format import parse_record
from tests.llm.corpora import make_table
from tests.support import assert_same_rows, collect_rows, read_parquet_rows

PAGE = (
    """<!DOCTYPE html><html><head><meta charset="utf-8"><title>Caf&eacute;  menu</title>
<script src=app.js>var end = "</p>";</script><style>p {}</style></head><body><!-- <p>hidden -->
<h1>Tea &amp; <b>ca</b>ke</h1><p>1 < 2, see <A HREF='/more?a=1&amp;b' title="x > y">this
<i>page</i></a><br>WARC/1.1""".encode()
)


def digest(data):
    return f"sha1:{base64.b32encode(sha1(data).digest()).decode()}"


def make_response_record(
    body=PAGE,
    http_headers="Content-Type: text/html",
    number=1,
    kind="response",
    stated=None,
):
    block = (
        f"HTTP/1.1 200 OK\r\n{http_headers}\r\nVia: a\r\nVia: b,\r\n c\r\n\r\n".encode()
        + body
    )
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:test:{number}>\r\n"
        f"WARC-Date: 2024-05-01T10:00:00Z\r\nWARC-Target-URI: https://example.org/{number}\r\n"
        f"WARC-Block-Digest: {stated or digest(block)}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def test_derived_records_reference_response_and_preserve_headers():
    source = parse_record(make_response_record())
    derived = derive_records(make_response_record())
    metadata, conversion = (parse_record(row.record) for row in derived)
    for record, row in zip((metadata, conversion), derived, strict=True):
        assert record.get("WARC-Refers-To") == row.refers_to == "<urn:test:1>"
        assert record.get("WARC-Target-URI") == "https://example.org/1"
        assert record.get("WARC-Date") == "2024-05-01T10:00:00Z"
        assert (
            record.get("WARC-Block-Digest") == row.block_digest == digest(record.body)
        )
        assert (row.source_block_digest, row.source_intact) == (
            digest(source.body),
            True,
        )
    assert metadata.get("WARC-Concurrent-To") == conversion.get("WARC-Record-ID")
    assert (
        conversion.body.decode()
        == "Café menu\nTea & cake\n1 < 2, see this page\nWARC/1.1"
    )

    envelope = json.loads(metadata.body)["Envelope"]
    assert envelope["WARC-Header-Metadata"] == dict(source.fields)
    http_metadata = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert http_metadata["Headers"] == {
        "Content-Type": "text/html",
        "Via": ["a", "b, c"],
    }
    assert http_metadata["Entity-Digest"] == digest(PAGE)
    assert http_metadata["HTML-Metadata"]["Links"] == [
        {"path": "SCRIPT@/src", "url": "app.js"},
        {"path": "A@/href", "url": "/more?a=1&b", "text": "this page"},
    ]


@pytest.mark.parametrize(
    ("body", "http", "text"),
    [
        (b"<p>caf\xe9", "Content-Type: text/html; charset=ISO-8859-1", "café"),
        (b"<meta charset=latin-1>caf\xe9", "Server: none", "café"),
        (b"caf\xe9", "Content-Type: text/html; charset=no-such", "caf�"),
        (gzip.compress(b"<p>packed", mtime=0), "Content-Encoding: gzip", "packed"),
        (b"3\r\n<p>\r\n2;x\r\nin\r\n0\r\n\r\n", "Transfer-Encoding: chunked", "in"),
        (b"a <b>\n", "Content-Type: text/plain", "a <b>\n"),
        (b"", "Content-Type: text/html", ""),
    ],
)
def test_decodes_payload_using_declared_encoding(body, http, text):
    assert (
        parse_record(
            derive_records(make_response_record(body, http))[1].record
        ).body.decode()
        == text
    )


def test_handles_records_without_extractable_text():
    def summarize_derived(record):
        return [
            (row.warc_type, row.source_intact, row.problem)
            for row in derive_records(record)
        ]

    assert summarize_derived(make_response_record(kind="request")) == []
    assert summarize_derived(make_response_record()[:-50]) == [
        (None, None, "the block is cut short")
    ]
    image_record = make_response_record(
        b"\x89PNG", "Content-Type: image/png", stated=digest(b"other")
    )
    assert summarize_derived(image_record) == [("metadata", False, None)]
    invalid_gzip_record = make_response_record(b"\xff\xff", "Content-Encoding: gzip")
    assert summarize_derived(invalid_gzip_record) == [
        ("metadata", True, "the payload cannot be decompressed")
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.integers(0, len(make_response_record())), st.binary(max_size=6))
def test_tolerates_corruption_at_any_offset(offset, corrupt_bytes):
    record = make_response_record()
    for row in derive_records(
        record[:offset] + corrupt_bytes + record[offset + len(corrupt_bytes) :]
    ):
        assert row.problem or parse_record(row.record).get("WARC-Type") == row.warc_type


@pytest.mark.parametrize(
    "markup", ["<a ", "<!--", "<script>", '<a b="', "<", "<a href=x>y", "&#9"]
)
def test_parses_large_page_of_unclosed_markup_in_linear_time(markup):
    assert parse_page("start " + markup * 100_000).text.startswith("start")


def test_archives_round_trip_through_files(spark, tmp_path, output_dir):
    compressed = b"".join(
        gzip.compress(make_response_record(number=number)) for number in (1, 2)
    )
    (tmp_path / "a.warc.gz").write_bytes(compressed)
    (tmp_path / "b.warc").write_bytes(
        make_response_record(number=3) + make_response_record(number=4)[:-50]
    )
    records_df = read_archives(spark, f"{tmp_path}/*.warc*")
    assert collect_rows(records_df.select("problem").dropna()) == [
        ("the block is cut short",)
    ]

    derived_df = build_derivatives(records_df)
    write_archives(derived_df, output_dir)
    expected = [
        (row.record,)
        for n in (1, 2, 3)
        for row in derive_records(make_response_record(number=n))
    ]
    assert_same_rows(collect_rows(read_archives(spark, output_dir), "record"), expected)


@pytest.mark.usefixtures("spark")
def test_cli_converts_directory_and_fails_if_output_exists(tmp_path, output_dir):
    (tmp_path / "crawl.warc").write_bytes(make_response_record())
    args = ["archive_derivatives", "--data", str(tmp_path), "--output", output_dir]
    main(args)
    assert read_parquet_rows(output_dir, "warc_type") == [
        ("metadata",),
        ("conversion",),
    ]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(args)


def test_handles_nulls_duplicates_and_empty_input_with_key_name_collision(spark):
    rows = [
        (1, make_response_record(), "x"),
        (1, make_response_record(), "x"),
        (None, None, None),
        (2, b"", "x"),
    ]
    records_df = make_table(spark, rows, problem="int64", record="binary", key="string")
    derived_df = build_derivatives(records_df, key="problem")
    expected = [(1, "metadata", None), (1, "conversion", None)] * 2
    expected += [(None, None, "no record"), (2, None, "no record")]
    assert_same_rows(
        collect_rows(derived_df, "source_problem", "warc_type", "problem"), expected
    )
    assert build_derivatives(records_df.limit(0), key="key").isEmpty()
