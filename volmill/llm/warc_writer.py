"""Write web pages to compressed WARC archives, deduplicating payloads.

Each page is written as a capture of three records: a response or revisit, a request, and JSON metadata with the page
id and URL. The last two reference the first through ``WARC-Concurrent-To``.
"""

import re
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volmill.llm.arrays import slice_batches
from volmill.llm.columns import MAX_ID
from volmill.llm.lookups import salted_join
from volmill.llm.warc_records import record_member, sha1_base32
from volmill.sources import files
from volmill.sources.scratch import ScratchSpace

SLICE_BYTES = 4 << 20
NO_URL = "about:blank"
# The standard WARC profile for a revisit whose payload is identical to that of an earlier record.
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HOST_AND_PATH = re.compile(r"(?:[^:/?#]*://(?:[^/?#]*@)?([^/?#]*))?/?([^#]*)")


def _escape_url(url: str | None) -> str:
    """Percent-encode whitespace, control and non-ASCII characters so that the URL cannot break a header."""
    return quote(url or NO_URL, safe=string.punctuation)


def _serialize_capture(page: dict, run_id: uuid.UUID, warc_date: str) -> bytes:
    """Serialize a page's three records. Ids are the run id with the page's serial number XORed into the low bits."""

    def make_record_id(serial: int, index: int = 0) -> str:
        digits = f"{run_id.int ^ (serial << 2 | index):032x}"
        return f"<urn:uuid:{digits[:8]}-{digits[8:12]}-{digits[12:16]}-{digits[16:20]}-{digits[20:]}>"

    def build_record(
        index: int,
        record_type: str,
        content_type: str,
        block: bytes,
        headers: dict[str, str],
    ) -> bytes:
        base_headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": make_record_id(page["serial"], index),
            "WARC-Date": warc_date,
        }
        return record_member(
            {
                **base_headers,
                "WARC-Target-URI": uri,
                **headers,
                "Content-Type": content_type,
            },
            block,
        )

    uri = _escape_url(page["url"])
    payload = page["payload"]
    original = page["original"]
    http_head = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    capture_type = "response"
    capture_headers = {"WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}"}
    if original:
        capture_type, payload = "revisit", b""
        capture_headers |= {
            "WARC-Profile": IDENTICAL_PAYLOAD,
            "WARC-Refers-To": make_record_id(original["serial"]),
            "WARC-Refers-To-Target-URI": _escape_url(original["url"]),
            "WARC-Refers-To-Date": warc_date,
        }
    request = "GET /{1} HTTP/1.1\r\nHost: {0}\r\n\r\n".format(
        *HOST_AND_PATH.match(uri).groups("")
    ).encode()
    companion_headers = {"WARC-Concurrent-To": make_record_id(page["serial"])}
    return (
        build_record(
            0,
            capture_type,
            "application/http; msgtype=response",
            http_head + payload,
            capture_headers,
        )
        + build_record(
            1,
            "request",
            "application/http; msgtype=request",
            request,
            companion_headers,
        )
        + build_record(
            2, "metadata", "application/json", page["note"].encode(), companion_headers
        )
    )


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Return each duplicate page's ``serial`` and its ``original``, the lowest-id page with the same payload."""
    sort_key = F.struct(
        F.coalesce("page_id", F.lit(MAX_ID)), F.isnull("page_id"), "url", "serial"
    )
    duplicate_groups = (
        pages.groupBy("content")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
    )
    originals = duplicate_groups.selectExpr(
        "content", "struct(first.serial, first.url) AS original"
    )
    duplicates = salted_join(
        pages.select("serial", "content"), originals, ["content"], "serial"
    )
    return duplicates.where("serial <> original.serial").drop("content")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write rows of ``page_id``, ``url`` and ``html`` to a new directory, as one ``*.warc.gz`` file per task.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as
    the response and the others as revisits. Null ids sort last, and ties go to the smaller URL. Every row produces a
    capture, including duplicate rows. Null html becomes an empty payload, and a missing URL becomes ``about:blank``.
    Each task needs memory for a few times its largest page.
    """
    spark, run_id = pages.sparkSession, uuid.uuid4()
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    typed = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "make_valid_utf8(string(url)) AS url",
        "binary(nvl(string(html), '')) AS payload",
    )

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "payload", SLICE_BYTES):
            # Drop the trailing zero byte, which Spark's text writer adds back as the line separator.
            yield pa.record_batch(
                {
                    "capture": [
                        _serialize_capture(page, run_id, warc_date)[:-1]
                        for page in batch.to_pylist()
                    ]
                }
            )

    with ScratchSpace(spark) as scratch:
        content_hash = F.when(
            F.length("payload") >= min_revisit_bytes, F.unhex(F.sha2("payload", 256))
        )
        staged = scratch.table(
            typed.withColumns(
                {"content": content_hash, "serial": F.monotonically_increasing_id()}
            )
        )
        joined = staged.join(
            scratch.table(_find_revisits(staged.where("content IS NOT NULL"))),
            "serial",
            "left",
        )
        with_metadata = joined.selectExpr(
            "serial",
            "url",
            "payload",
            "original",
            "to_json(struct(page_id, url)) AS note",
        )
        captures = with_metadata.mapInArrow(
            serialize_batches, "capture binary"
        ).selectExpr("string(capture)")
        captures.write.text(output_dir, compression="none", lineSep="\0")
    for path in files.glob_paths(spark, f"{files.literal(output_dir)}/part-*.txt"):
        files.move(spark, path, f"{path.removesuffix('.txt')}.warc.gz")
