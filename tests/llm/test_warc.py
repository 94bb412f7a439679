"""Tests for WARC read/write round trips and derivative records. All pages, valid and corrupt, are synthetic."""

import gzip
import hashlib
import json
import zlib
from collections import Counter

import pytest

from auditlens.llm.html_text import parse_html
from auditlens.llm.warc import (
    Message,
    build_record,
    compute_digest,
    read_warc,
    write_warc,
)
from auditlens.llm.warc_derivatives import build_derivatives

SAMPLE_HTML = """<!DOCTYPE html><html><head><meta charset="latin-1"><title>Café &amp; bar</title>
<script src=/t.js>var t = "</p>";</script><style>p {}</style></head>
<body><!-- <p>hidden</p> --><p>1 < 2, <b>see</b> <a title="a > b" href='/x?a=1&amp;b=2'>the <i>menu</i></a><br>Bye"""
EXPECTED_TEXT = "Café & bar\n1 < 2, see the menu\nBye"


def make_response_record(
    record_number, body, headers=b"Content-Type: text/html", **field_overrides
):
    block = b"HTTP/1.1 200 OK\r\n" + headers + b"\r\n\r\n" + body
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{record_number}>",
        "WARC-Date": "2026-01-02T03:04:05Z",
        "WARC-Target-URI": f"https://example.org/{record_number}",
        "WARC-Block-Digest": compute_digest(block),
        "WARC-Payload-Digest": "sha256:" + hashlib.sha256(body).hexdigest(),
    }
    return build_record((fields | field_overrides).items(), block)


def make_warc_df(spark, records):
    return spark.createDataFrame(
        [(record, "x") for record in records], "record binary, problem string"
    )


def test_parse_html_extracts_text_title_and_links():
    page = parse_html(SAMPLE_HTML)
    assert (page.text, page.title, page.metas) == (
        EXPECTED_TEXT,
        "Café & bar",
        [{"charset": "latin-1"}],
    )
    assert page.links == [
        {"path": "SCRIPT@/src", "url": "/t.js"},
        {"path": "A@/href", "url": "/x?a=1&b=2", "text": "the menu"},
    ]


def test_derivatives_are_cross_referenced_and_preserve_source_headers_and_digests(
    spark,
):
    source_record = make_response_record(
        1,
        SAMPLE_HTML.encode("latin-1"),
        b"Content-Type: text/html\r\nSet-Cookie: a\r\nSet-Cookie: b,\r\n c",
    )
    rows = build_derivatives(make_warc_df(spark, [source_record])).collect()
    metadata, conversion = (Message(bytes(row.record)) for row in rows)
    original = Message(source_record)
    for row, record, sibling in zip(
        rows, (metadata, conversion), (conversion, metadata), strict=True
    ):
        assert row.refers_to == record.get("WARC-Refers-To") == "<urn:test:1>"
        assert (
            record.get("WARC-Concurrent-To")
            == sibling.get("WARC-Record-ID")
            != row.record_id
        )
        assert (row.block_digest, record.declared_length) == (
            compute_digest(record.body),
            len(record.body),
        )
        assert record.get("WARC-Source-Payload-Digest") == original.get(
            "WARC-Payload-Digest"
        )
        assert (
            record.get("WARC-Date") == original.get("WARC-Date") and row.problem is None
        )
    envelope = json.loads(metadata.body)["Envelope"]
    assert list(map(tuple, envelope["WARC-Header-Metadata"])) == original.fields
    assert envelope["HTTP-Response-Metadata"]["Headers"][1:] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b, c"],
    ]
    assert conversion.body.decode() == EXPECTED_TEXT


def test_handles_encoded_corrupt_and_edge_case_records(spark):
    compressed = gzip.compress(b"<p>packed</p>")
    chunked = b"5\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    records = [
        make_response_record(
            1, chunked, b"Transfer-Encoding: chunked\r\nContent-Encoding: gzip"
        ),
        make_response_record(
            2, b"<p>as is", b"Content-Type: text/plain; charset=nonsense"
        ),
        make_response_record(
            3, b"\x89PNG", b"Content-Type: image/png\r\nX-Bytes: \xff"
        ),
        make_response_record(4, b"altered").replace(b"altered", b"ALTERED"),
        make_response_record(5, b"cut short")[:-6],
        make_response_record(6, b"not gzip", b"Content-Encoding: gzip"),
        make_response_record(7, gzip.compress(bytes(5000)), b"Content-Encoding: gzip"),
        *[make_response_record(8, b"", **{"WARC-Target-URI": None})] * 2,
        make_response_record(9, b"<p>long</p>" * 200_000),
        make_response_record(0, b"", **{"WARC-Type": "request"}),
        None,
        b"",
    ]
    rows = build_derivatives(
        make_warc_df(spark, records), max_inflated_bytes=1000
    ).collect()
    texts = [
        (row.refers_to[-2], Message(bytes(row.record)).body)
        for row in rows
        if row.warc_type == "conversion"
    ]
    expected = [
        b"packed",
        b"<p>as is",
        b"ALTERED",
        b"cut",
        b"",
        b"",
        b"\n".join([b"long"] * 200_000),
    ]
    assert texts == list(zip("1245889", expected, strict=True))
    assert [row.problem for row in rows if row.warc_type != "conversion"] == [
        *[None] * 3,
        *[
            "wrong block digest",
            "cut off",
            "cannot be decoded",
            "inflates beyond the limit",
        ],
        *[None] * 3,
        *["not a WARC record"] * 2,
    ]
    assert build_derivatives(make_warc_df(spark, [])).collect() == []


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_records_round_trip_byte_for_byte(spark, tmp_path, compression):
    nested_record = make_response_record(1, bytes(range(256)))
    blocks = [
        b"",
        b"\r\n\r\n",
        nested_record,
        nested_record + b"\r\n\r\n" + nested_record + b"\r\n\r\n",
        b"\r\n",
    ]
    records = [
        nested_record,
        *(build_record([("WARC-Type", "resource")], block) for block in blocks),
    ]
    write_warc(
        make_warc_df(spark, [*records, None, *records[::-1]]).coalesce(2),
        str(tmp_path / "out"),
        compression,
    )
    result_df = read_warc(spark, str(tmp_path / "out"))
    assert Counter(bytes(row.record) for row in result_df.collect()) == Counter(
        records * 2
    )


def test_reads_all_records_from_split_uncompressed_and_multi_member_gzip_files(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": 9000})
    records = [
        make_response_record(record_number, b"x" * record_number)
        for record_number in range(200)
    ]
    (tmp_path / "plain.warc").write_bytes(
        b"".join(record + b"\r\n\r\n" for record in records)
    )
    (tmp_path / "crawl.warc.gz").write_bytes(
        b"".join(gzip.compress(record + b"\r\n\r\n") for record in records)
    )
    assert Counter(
        bytes(row.record) for row in read_warc(spark, str(tmp_path)).collect()
    ) == Counter(records * 2)


def test_writes_one_gzip_member_per_record(spark, tmp_path):
    blocks = [b"", bytes(range(256)), b"long " * 3_500_000, b"last"]
    records = [build_record([("WARC-Type", "resource")], block) for block in blocks]
    write_warc(make_warc_df(spark, records).coalesce(1), str(tmp_path / "out"))

    (archive_path,) = (tmp_path / "out").glob("*.warc.gz")
    remaining_bytes = archive_path.read_bytes()
    members = []
    while remaining_bytes:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        members.append(decompressor.decompress(remaining_bytes))
        assert decompressor.eof
        remaining_bytes = decompressor.unused_data
    assert [member for member in members if member] == [
        record + b"\r\n\r\n" for record in records
    ]
    assert [
        row.record for row in read_warc(spark, str(archive_path)).collect()
    ] == records


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_warc(make_warc_df(spark, []), str(tmp_path / "out"))
    assert read_warc(spark, str(tmp_path / "out")).isEmpty()
