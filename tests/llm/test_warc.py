"""Tests for writing, reading and assembling WARC archives. All pages and crawls are synthetic."""

import base64
import gzip
import hashlib
import io
import zlib
from datetime import UTC, datetime

import pytest

from tests.llm.corpora import sort_rows, collect_sorted, table, with_clashing_columns
from volmill.llm.warc import (
    archived_pages,
    assemble_captures,
    read_records,
    resolve_revisits,
)
from volmill.llm.warc_records import parse_records, record_member
from volmill.llm.warc_writer import write_archives
from volmill.sources.scratch import materialize

SCHEMA = "page_id long, url string, html string"
FAKE_WARC_RECORD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\0"
)


def load_captures(spark, folder):
    return assemble_captures(materialize(read_records(spark, str(folder))))


def load_pages(spark, folder):
    return resolve_revisits(materialize(archived_pages(load_captures(spark, folder))))


def make_warc_record(record_type, record_id, *concurrent_ids, block=b"", extra=""):
    concurrent_headers = "".join(
        f"WARC-Concurrent-To: <urn:{other_id}>\r\n" for other_id in concurrent_ids
    )
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: <urn:{record_id}>\r\n{concurrent_headers}{extra}"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    responses = [
        (1, "http://a.example/é x?q=%20#top", "<p>é\r\n</p>"),
        (2, "http://b.example/\r\nWARC-Type: request", FAKE_WARC_RECORD),
        (3, None, None),
        (4, "", "long " * 1_000_000),
        (None, "no scheme", "alone"),
    ]
    revisits = {
        (5, "http://c.example", ""): 3,
        (None, None, FAKE_WARC_RECORD): 2,
        responses[0]: 1,
        (3, "z", None): 3,
    }
    revisits |= {
        (page_id, "http://hot.example", responses[0][2]): 1
        for page_id in range(10, 200)
    }
    write_archives(
        with_clashing_columns(table(spark, [*revisits, *responses], SCHEMA)),
        str(tmp_path / "a b"),
    )

    def expected_row(page, record_type, refers_to):
        payload = (page[2] or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return *page[:2], record_type, refers_to, len(payload), digest, payload

    columns = [
        "page_id",
        "url",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    ]
    assert collect_sorted(load_pages(spark, tmp_path / "a b"), *columns) == sort_rows(
        [expected_row(page, "response", None) for page in responses]
        + [
            expected_row(page, "revisit", refers_to)
            for page, refers_to in revisits.items()
        ]
    )


def test_archives_use_one_gzip_member_per_record_and_deduplicate_payloads(
    spark, tmp_path
):
    htmls = enumerate(["large", "large", "x", "x"])
    pages = table(
        spark,
        [(page_id, "http://user@a.example/p?q", html) for page_id, html in htmls],
        SCHEMA,
    )
    write_archives(
        pages,
        str(tmp_path / "out"),
        min_revisit_bytes=2,
        captured_at=datetime(2025, 1, 2, tzinfo=UTC),
    )
    members = []
    for data in (path.read_bytes() for path in (tmp_path / "out").glob("*.warc.gz")):
        while data:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(data))
            data = decompressor.unused_data
            assert decompressor.eof
    for member in members:
        header, _, body = member.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and header.endswith(
            b"Content-Length: %d" % (len(body) - 4)
        )
    counts = {
        b"WARC-Date: 2025-01-02T00:00:00Z": 12,
        b"WARC-Type: revisit": 1,
        b"WARC-Type: response": 3,
        b"large": 1,
    }
    counts[b"GET /p?q HTTP/1.1\r\nHost: a.example\r\n"] = 4
    assert {
        text: sum(text in member for member in members) for text in counts
    } == counts


def test_captures_are_joined_by_ids_in_either_direction_and_across_files(
    spark, tmp_path
):
    content_type = "Content-Type: application/http;\r\n msgtype=response\r\n"
    first_records = [
        make_warc_record("warcinfo", "info"),
        make_warc_record("metadata", "m2", "q1"),
        make_warc_record("request", "q2"),
        make_warc_record(
            "response",
            "r1",
            block=b"HTTP/1.0 404 Not Found\nServer: x\n\ngone\n\n",
            extra=content_type,
        ),
        make_warc_record("request", "lost", "nowhere"),
    ]
    second_records = [
        make_warc_record("request", "q1", "r1"),
        make_warc_record("metadata", "m1", "r1", "r2"),
        make_warc_record(
            "revisit", "r2", "q2", extra="WARC-Refers-To: <urn:elsewhere>\r\n"
        ),
        make_warc_record("resource", "r3", block=b"plain"),
    ]
    (tmp_path / "first.warc").write_bytes(b"".join(first_records))
    for file_name in ("second.warc.gz", "copy of second.warc.gz"):
        (tmp_path / file_name).write_bytes(gzip.compress(b"".join(second_records)))
    (tmp_path / "index.cdx").write_text("no archive")
    captures = materialize(load_captures(spark, tmp_path))
    assert collect_sorted(
        captures, "capture_id", "payload", "requests.record_id", "metadata.record_id"
    ) == [
        ("urn:lost", None, ["urn:lost"], []),
        ("urn:r1", b"gone\n\n", ["urn:q1"], ["urn:m1", "urn:m2"]),
        ("urn:r2", b"", ["urn:q2"], []),
        ("urn:r3", b"plain", [], []),
    ]
    assert collect_sorted(
        resolve_revisits(archived_pages(captures)), "payload_bytes"
    ) == [(5,), (6,), (None,)]


@pytest.mark.usefixtures("either_file_access")
def test_corrupt_file_does_not_affect_other_files(spark, tmp_path):
    # Simulate a truncated download.
    first_member, second_member = (
        gzip.compress(make_warc_record("resource", record_id)) for record_id in "ab"
    )
    (tmp_path / "cut.warc.gz").write_bytes(first_member + second_member[:30])
    (tmp_path / "sound.warc").write_bytes(make_warc_record("resource", "c"))
    records = materialize(read_records(spark, str(tmp_path)))
    ((path,),) = collect_sorted(records.where("error IS NOT NULL"), "path")
    assert path.endswith("cut.warc.gz")
    assert collect_sorted(assemble_captures(records), "capture_id") == [
        ("urn:a",),
        ("urn:c",),
    ]


@pytest.mark.parametrize(
    "damaged",
    # Intentionally malformed records.
    [
        b"<html>",
        b"WARC/1.1\r\nWARC-Type: resou",
        b"WARC/1.1\r\n\r\n",
        b"WARC/1.1\r\nContent-Length: 99999999\r\n\r\nx",
    ],
)
def test_malformed_record_stops_parsing_with_error(damaged):
    valid_record, error_record = parse_records(
        io.BytesIO(make_warc_record("resource", "a") + damaged)
    )
    assert valid_record["is_intact"] is None and list(error_record) == ["error"]


def test_digest_mismatch_is_detected_and_large_member_ends_in_zero_byte():
    large_member = record_member({"WARC-Type": "resource"}, b"x" * 2**24)
    tampered = gzip.decompress(record_member({}, b"before")).replace(
        b"before", b"behind"
    )
    assert large_member[-1] == 0
    assert [
        next(parse_records(io.BytesIO(data)))["is_intact"]
        for data in (large_member, tampered)
    ] == [True, False]


def test_empty_or_missing_input_returns_no_rows(spark, tmp_path):
    write_archives(table(spark, [], SCHEMA), str(tmp_path / "none"))
    assert (
        load_pages(spark, tmp_path / "none").isEmpty()
        and read_records(spark, f"{tmp_path}/absent").isEmpty()
    )
