"""Tests for WARC processing. Records and pages are synthetic; some are deliberately corrupt."""

import base64
import gzip
import hashlib
import json
import random
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from closebell.llm.html_text import parse_page
from closebell.llm.warc import (
    build_derivatives,
    derive_records,
    read_archives,
    write_derivatives,
)
from closebell.llm.warc_files import read_file_records
from tests.llm.corpus import get_executed_plan

PAGE = """<!DOCTYPE html><html><head><meta charset="utf-8"><TITLE>Caf&eacute;</TITLE>
<style>p{margin:0}</style><script src='/t.js'>var t="</p>";</script></head>
<body><!-- <p>hidden --><h1>A <b>bold</b>ly  set
head</h1><p title="a > b">1 < 2 &amp; <a href="/x?a=1&amp;b=2">more</a><br>é"""


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def response(
    body, headers="Content-Type: text/html", status="200 OK", kind="response", number=1
):
    block = f"HTTP/1.1 {status}\r\n{headers}\r\n\r\n".encode() + body
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:test:{number}>\r\n"
        "WARC-Date: 2024-01-02T03:04:05Z\r\nWARC-Target-URI: http://a.test/\r\n"
        f"X-Note: folded\r\n  line\r\nWARC-Block-Digest: {sha1(block)}\r\n"
        f"WARC-Payload-Digest: {sha1(body)}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def unpack_record(record):
    warc_header, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(
        line.split(": ", 1) for line in warc_header.decode().split("\r\n")[1:]
    )
    block = rest[: int(fields["Content-Length"])]
    assert rest == block + b"\r\n\r\n" and fields["WARC-Block-Digest"] == sha1(block)
    return fields, block.decode()


def test_derivatives_preserve_content_and_reference_source_record():
    headers = "Content-Type: text/html\r\nSet-Cookie: a\r\nSet-Cookie: b"
    rows = build_derivatives(response(PAGE.encode(), headers))
    (metadata, metadata_json), (conversion, text) = (
        unpack_record(row["record"]) for row in rows
    )
    assert text == "A boldly set head\n1 < 2 & more\né"
    assert (metadata["WARC-Type"], conversion["WARC-Type"]) == (
        "metadata",
        "conversion",
    )
    assert metadata["WARC-Concurrent-To"] == conversion["WARC-Record-ID"]
    assert metadata["WARC-Record-ID"] != conversion["WARC-Record-ID"]
    for fields, row in zip((metadata, conversion), rows, strict=True):
        assert fields["WARC-Refers-To"] == row["refers_to"] == "<urn:test:1>"
        assert fields["WARC-Date"] == "2024-01-02T03:04:05Z"
        assert fields["WARC-Target-URI"] == "http://a.test/"
        assert row["source_intact"] and row["source_payload_digest"] == sha1(
            PAGE.encode()
        )
    envelope = json.loads(metadata_json)["Envelope"]
    assert envelope["WARC-Header-Metadata"]["X-Note"] == "folded line"
    http_metadata = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert http_metadata["Headers"] == {
        "Content-Type": "text/html",
        "Set-Cookie": ["a", "b"],
    }
    assert http_metadata["HTML-Metadata"] == {
        "Head": {"Title": "Café", "Metas": [{"charset": "utf-8"}]},
        "Links": [
            {"path": "SCRIPT@/src", "url": "/t.js"},
            {"path": "A@/href", "url": "/x?a=1&b=2"},
        ],
    }


@pytest.mark.parametrize(
    ("body", "headers"),
    [
        (b"<p>caf\xe9", "Content-Type: text/html; charset=ISO-8859-1"),
        (
            b"<meta charset='latin1'>caf\xe9",
            "Content-Type: text/html; charset=nonsense",
        ),
        ("café".encode("utf-16"), "Server: none"),
        ("café".encode(), "content-type: TEXT/PLAIN"),
        (gzip.compress("<p>café".encode()), "Content-Encoding: gzip"),
        (b"4\r\ncaf\xc3\r\n1;x=y\r\n\xa9\r\n0\r\n\r\n", "Transfer-Encoding: chunked"),
        ("café\n".encode(), "Transfer-Encoding: chunked"),
    ],
)
def test_bodies_are_decoded(body, headers):
    assert (
        unpack_record(build_derivatives(response(body, headers))[1]["record"])[1]
        == "café"
    )


@pytest.mark.parametrize(
    ("record", "expected"),
    [
        (response(b""), [("metadata", None), ("conversion", None)]),
        (response(b"gone", status="404 Not Found"), [("metadata", None)]),
        (response(b"\x89PNG", "Content-Type: image/png"), [("metadata", None)]),
        (
            response(b"\xff\xff", "Content-Encoding: gzip"),
            [("metadata", "body cannot be decompressed")],
        ),
        (response(b"x", kind="request"), []),
        (response(b"a longer body")[:-9], [(None, "block is cut short")]),
        (b"junk", [(None, "not a WARC record")]),
        (None, [(None, "not a WARC record")]),
    ],
)
def test_derivatives_have_expected_types_and_errors(record, expected):
    rows = build_derivatives(record)
    assert [(row.get("warc_type"), row.get("problem")) for row in rows] == expected


def test_modified_body_keeps_declared_digest_and_is_flagged():
    row = build_derivatives(response(b"true text").replace(b"true", b"fake"))[0]
    assert (row["source_intact"], row["source_payload_digest"]) == (
        False,
        sha1(b"true text"),
    )


@settings(max_examples=300, deadline=None)
@given(st.integers(0, 700), st.binary(min_size=1, max_size=9))
def test_corrupt_records_do_not_raise(offset, noise):
    record = response(PAGE.encode(), "Content-Type: text/html; charset=utf-8")
    for row in build_derivatives(
        record[:offset] + noise + record[offset + len(noise) :]
    ):
        assert row.get("record") or row["problem"]


@pytest.mark.parametrize(
    "unit", ["<", "<a ", "<a b='", "<!--", "<script>", "<title></title ", "&#9", "9"]
)
def test_pathological_markup_parses_in_linear_time(unit):
    start_time = time.process_time()
    parse_page("&#" + unit * 200_000)
    assert time.process_time() - start_time < 5


def test_handles_null_long_and_duplicate_records_without_shuffle(spark):
    long_body = b"word " * 1_000_000
    records = [
        (1, response(long_body)),
        (2, response(b"x")),
        (2, response(b"x")),
        (None, None),
    ]
    records_df = spark.createDataFrame(records, "n long, record binary").withColumn(
        "problem", F.lit(0)
    )
    derived_df = derive_records(records_df)
    rows = derived_df.collect()
    assert [row.n for row in rows] == [1, 1, 2, 2, 2, 2, None] and rows[2:4] == rows[
        4:6
    ]
    assert unpack_record(rows[1].record)[1] == long_body.decode().strip()
    assert rows[
        -1
    ].problem == "not a WARC record" and "Exchange" not in get_executed_plan(derived_df)
    assert get_executed_plan(derived_df).count("ArrowEvalPython") == 1
    assert derive_records(records_df.limit(0)).collect() == []


def test_derivatives_round_trip_through_warc_files(spark, tmp_path):
    texts = [PAGE, "x\r\n\r\nWARC/1.0\r\n\r\n", ""]
    records = [
        response(t.encode(), "Content-Type: text/plain", number=n)
        for n, t in enumerate(texts)
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc").write_bytes(response(b"", kind="warcinfo") + records[0])
    (tmp_path / "in/b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1:])))
    write_derivatives(
        derive_records(read_archives(spark, f"{tmp_path}/in")), f"{tmp_path}/out"
    )
    for index, warc_type in enumerate(["metadata", "conversion"]):
        stored_rows = read_archives(
            spark, f"{tmp_path}/out/warc_type={warc_type}"
        ).collect()
        expected = [build_derivatives(record)[index]["record"] for record in records]
        assert sorted(row.record for row in stored_rows) == sorted(expected)
    assert [unpack_record(record)[1] for record in expected] == texts


ARCHIVE_RECORDS = [
    response(body, number=n)
    for n, body in enumerate(
        [b"", random.Random(1).randbytes(40_000), b"a" * 900_000, b"end"]
    )
]


@pytest.mark.parametrize("member_size", [1000, 65_536, 10**9])
def test_gzip_members_need_not_align_with_record_boundaries(member_size):
    archive = b"".join(ARCHIVE_RECORDS)
    chunks = (
        archive[offset : offset + member_size]
        for offset in range(0, len(archive), member_size)
    )
    assert (
        list(read_file_records(pa.py_buffer(b"".join(map(gzip.compress, chunks)))))
        == ARCHIVE_RECORDS
    )


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.integers(0, len(ARCHIVE_RECORDS) - 1), st.floats(0, 0.999), st.booleans())
def test_corrupt_gzip_member_does_not_affect_other_records(
    corrupt_index, offset_fraction, truncate
):
    members = [gzip.compress(record, mtime=0) for record in ARCHIVE_RECORDS]
    original = members[corrupt_index]
    offset = 10 + int(offset_fraction * (len(original) - 10))
    members[corrupt_index] = original[:offset] + (
        b"" if truncate else bytes([original[offset] ^ 255]) + original[offset + 1 :]
    )
    actual = list(read_file_records(pa.py_buffer(b"".join(members))))
    intact_records = (
        ARCHIVE_RECORDS[:corrupt_index] + ARCHIVE_RECORDS[corrupt_index + 1 :]
    )
    assert [record for record in actual if record in intact_records] == intact_records
    assert None in actual or actual == ARCHIVE_RECORDS


def test_truncated_and_empty_files_do_not_fail_the_job(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        b"".join(map(gzip.compress, ARCHIVE_RECORDS))[:-30]
    )
    (tmp_path / "stub.warc.gz").write_bytes(gzip.compress(ARCHIVE_RECORDS[0])[:20])
    (tmp_path / "empty.warc.gz").write_bytes(gzip.compress(b""))
    rows = derive_records(read_archives(spark, str(tmp_path))).collect()
    corrupt_files = sorted(row.path.rpartition("/")[2] for row in rows if row.problem)
    assert corrupt_files == ["cut.warc.gz", "stub.warc.gz"]
    assert {row.refers_to for row in rows} == {
        None,
        *(f"<urn:test:{n}>" for n in range(3)),
    }
