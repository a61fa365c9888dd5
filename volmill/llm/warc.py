"""Read WARC archives and assemble their records into one nested row per capture.

The records of a capture reference each other through ``WARC-Concurrent-To``. They may not be adjacent, or even in the
same file, so they are joined on those ids without relying on record order.
"""

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, MapType

from volmill.llm.lookups import salted_join
from volmill.llm.warc_records import parse_records
from volmill.schemas import BOOL, LONG, TEXT, columns
from volmill.sources.file_sets import FileSet, FileOpener

BATCH_BYTES = 4 << 20
HEADER_BYTES = 1024
PARSED_SCHEMA = columns(
    record_no=LONG,
    headers=MapType(TEXT, TEXT),
    http_head=TEXT,
    payload=BinaryType(),
    payload_bytes=LONG,
    payload_digest=TEXT,
    is_intact=BOOL,
    error=TEXT,
)
# The primary record types of a capture, and the companion types attached to it.
CAPTURE_TYPES = ("response", "revisit", "resource")
COMPANION_TYPES = ("request", "metadata")


def _batches(open_file: FileOpener, keep_payloads: bool) -> Iterator[list[dict]]:
    rows, n_bytes = [], 0
    with open_file() as file:
        for record_no, record in enumerate(parse_records(file)):
            if (
                not keep_payloads
                and record.get("headers", {}).get("warc-type", "").lower()
                in CAPTURE_TYPES
            ):
                del record["payload"]
            rows.append(record | {"record_no": record_no})
            n_bytes += HEADER_BYTES + len(record.get("payload", ""))
            if n_bytes >= BATCH_BYTES:
                yield rows
                rows, n_bytes = [], 0
    yield rows


def _unbracketed_header(header: str) -> Column:
    return F.btrim(F.col("headers")[header], F.lit("<>"))


def read_records(
    spark: SparkSession, patterns: str | Sequence[str], keep_payloads: bool = True
) -> DataFrame:
    """Read the ``*.warc`` and ``*.warc.gz`` files at or below ``patterns`` into one row per record.

    Each row has the record's ``headers``, the ``http_head`` if its block is an HTTP message, and the remaining raw
    bytes as ``payload``. Size and digest are computed from the bytes read, and ``is_intact`` indicates whether the
    block matches its declared digest. A corrupt file yields the records before the corruption, followed by an
    ``error`` row. The result is empty if no files match.

    Each task streams its files one record at a time, so it needs memory for a few times the largest record. Disable
    ``keep_payloads`` when only the size and digest of each capture are needed, e.g. to build an index.
    """
    archives = FileSet(spark, patterns, "*.warc{,.gz}")
    return archives.open_each(
        archives.listing(),
        partial(_batches, keep_payloads=keep_payloads),
        PARSED_SCHEMA,
    ).select(
        "path",
        F.lower(F.col("headers")["warc-type"]).alias("record_type"),
        _unbracketed_header("warc-record-id").alias("record_id"),
        F.regexp_extract_all(
            F.col("headers")["warc-concurrent-to"], F.lit(r"[^<>\s]+"), 0
        ).alias("concurrent_to"),
        _unbracketed_header("warc-refers-to").alias("refers_to"),
        _unbracketed_header("warc-target-uri").alias("target_uri"),
        F.try_to_timestamp(F.col("headers")["warc-date"]).alias("captured_at"),
        *PARSED_SCHEMA.names,
    )


def _deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate by record id, since archives may be copied twice. A missing id falls back to path and position."""
    with_ids = records.withColumn(
        "record_id", F.coalesce("record_id", F.concat_ws("#", "path", "record_no"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("record_id").orderBy("path", "record_no")
    )
    return with_ids.withColumn("copy", row_number).where("copy = 1")


def _resolve_capture_ids(records: DataFrame) -> DataFrame:
    """Map each companion to a ``capture_id``, following links in either direction, directly or via one companion."""
    edges = records.select("record_id", F.explode("concurrent_to").alias("other"))
    links = edges.union(edges.select("other", "record_id"))
    captures = records.where(F.col("record_type").isin(*CAPTURE_TYPES)).selectExpr(
        "record_id AS other", "record_id capture_id"
    )
    direct = (
        links.join(captures, "other")
        .groupBy("record_id")
        .agg(F.min("capture_id").alias("capture_id"))
    )
    unmatched = links.join(direct, "record_id", "left_anti").join(
        captures, F.expr("record_id = capture_id"), "left_anti"
    )
    indirect = unmatched.join(direct.toDF("other", "capture_id"), "other")
    return direct.union(indirect.groupBy("record_id").agg(F.min("capture_id")))


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture, with its ``response`` and arrays of ``requests`` and ``metadata``.

    Expects the materialized output of ``read_records``. ``capture_id`` is the id of the response, revisit or resource
    record. Its ``payload`` is a top-level column, so it is pruned from queries that do not use it.

    Links are followed in either direction and through up to one intermediate record, e.g. when metadata references
    the request. A companion linked to several captures is assigned to the smallest id, and an unmatched companion
    becomes a row with a null response. Only the first record for each id is kept, and error rows are dropped.
    """
    common_cols = [
        "record_id",
        "record_type",
        "target_uri",
        "captured_at",
        "headers",
        "http_head",
        "is_intact",
    ]
    response = F.struct(
        *common_cols, "refers_to", "payload_bytes", "payload_digest", "path"
    ).alias("response")
    primary_records = _deduplicate_records(
        records.where(F.col("record_type").isin(*CAPTURE_TYPES))
    )

    def collect_records(record_type: str) -> Column:
        collected = F.collect_list(
            F.when(
                F.col("record_type") == record_type, F.struct(*common_cols, "payload")
            )
        )
        return F.array_sort(
            collected,
            lambda a, b: F.when(a["record_id"] < b["record_id"], -1).otherwise(1),
        )

    companions = (
        _deduplicate_records(records.where(F.col("record_type").isin(*COMPANION_TYPES)))
        .join(_resolve_capture_ids(records), "record_id", "left")
        .groupBy(F.coalesce("capture_id", "record_id").alias("capture_id"))
        .agg(
            collect_records("request").alias("requests"),
            collect_records("metadata").alias("metadata"),
        )
    )
    captures = primary_records.select(
        F.col("record_id").alias("capture_id"), response, "payload"
    )
    joined = captures.join(companions, "capture_id", "full")
    return joined.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("requests", "metadata")}
    )


def archived_pages(captures: DataFrame) -> DataFrame:
    """Flatten captures that have a response into pages, reading ``page_id`` and ``url`` from their JSON metadata.

    Without JSON metadata, the id is null and the URL falls back to the target URI. Revisit payloads are not resolved.
    """
    json_records = F.filter(
        "metadata",
        lambda record: record["headers"]["content-type"] == "application/json",
    )
    page_metadata = F.from_json(
        F.get(json_records, 0)["payload"].cast("string"), "page_id long, url string"
    )
    return (
        captures.where("response IS NOT NULL")
        .withColumn("note", page_metadata)
        .selectExpr(
            "capture_id",
            "note.page_id",
            "IF(note IS NULL, response.target_uri, note.url) AS url",
            *(
                f"response.{name}"
                for name in (
                    "record_type",
                    "refers_to",
                    "payload_bytes",
                    "payload_digest",
                )
            ),
            "payload",
        )
    )


def resolve_revisits(pages: DataFrame) -> DataFrame:
    """Fill in each revisit's payload from the original response and set ``refers_to`` to the original's page id.

    Expects the materialized output of ``archived_pages``. If the original is not in ``pages``, then ``refers_to``,
    the payload, and its size and digest are all null.
    """
    payload_cols = ["payload_bytes", "payload_digest", "payload"]
    originals = pages.where("record_type <> 'revisit'")
    payload_lookup = originals.selectExpr(
        "capture_id AS original", "page_id AS refers_to", *payload_cols
    )
    revisits = (
        pages.where("record_type = 'revisit'")
        .drop(*payload_cols)
        .withColumnRenamed("refers_to", "original")
    )
    resolved = salted_join(
        revisits, payload_lookup, ["original"], "capture_id", "left"
    ).drop("original")
    return originals.withColumn("refers_to", F.lit(None).cast("long")).unionByName(
        resolved
    )
