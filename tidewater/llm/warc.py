"""Web archives: writes captures as WARC records and assembles them again."""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads below this size are always stored in full.
REVISIT_BYTES = 100
#: Captures in one archive file at most; a file is read by one task.
FILE_CAPTURES = 5_000
_TEXT_COLUMNS = ("record_id", "type", "target_uri", "date", "concurrent_to", "refers_to", "head")
RECORD_SCHEMA = (", ".join(f"{c} string" for c in _TEXT_COLUMNS)
                 + ", payload binary, payload_bytes long, payload_digest string")
_LINE = "\r\n"


def _record(kind: Column | str, record_id: Column, block: Column, *headers: Column) -> Column:
    """Text of one record; headers that are null are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    lines = F.concat_ws(
        _LINE, F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind),
        F.concat(F.lit("WARC-Record-ID: "), record_id), *headers,
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return F.concat(lines, F.lit(_LINE * 2), block)


def _record_id(kind: str, number: Column) -> Column:
    digits = F.md5(F.concat(F.lit(kind), number.cast("string")))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(
        digits, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Writes ``pages(page_id, url, html)`` to gzipped archives in the new folder ``path``.

    Each row becomes a capture: a request, a response and a metadata record
    with the page's id.  Of rows with equal payloads of :data:`REVISIT_BYTES`
    or more, the one with the smallest id is stored and the others are revisit
    records that refer to it; a null id comes last, and among repeated ids the
    first row read.  A null html is an empty payload.  ``pages`` must give its
    rows in the same order each time it is read, as stored tables do.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(
        "page_id", F.regexp_replace("url", r"[\r\n]+", " ").alias("url"), payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"), F.monotonically_increasing_id().alias("number"))
    first = (rows.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest")
             .agg(F.min(F.struct(F.col("page_id").isNull(), "page_id", "number")).alias("first"),
                  F.count("*").alias("copies"))
             .where("copies > 1").select("digest", F.col("first.number").alias("stored")))
    rows = rows.join(first, "digest", "left")
    revisit = F.coalesce(F.col("stored") != F.col("number"), F.lit(False))
    own, uri = _record_id("response", F.col("number")), F.concat(F.lit("WARC-Target-URI: "), "url")
    date = F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"))
    together = F.concat(F.lit("WARC-Concurrent-To: "), own)
    http = F.lit(f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_LINE * 2}")
    response = _record(
        F.when(revisit, "revisit").otherwise("response"), own,
        F.when(revisit, http).otherwise(F.concat(http, "payload")), date, uri,
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id("response", F.col("stored")))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))
    target = F.coalesce(F.regexp_extract("url", r"^[a-z]+://[^/]+(/\S*)", 1), F.lit(""))
    request = _record(
        "request", _record_id("request", F.col("number")),
        F.concat(F.lit("GET "), F.when(target == "", "/").otherwise(target), F.lit(f" HTTP/1.1{_LINE * 2}")),
        date, uri, together, F.lit("Content-Type: application/http; msgtype=request"))
    metadata = _record(
        "metadata", _record_id("metadata", F.col("number")),
        F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(_LINE)),
        date, uri, together, F.lit("Content-Type: application/warc-fields"))
    end = F.lit(_LINE * 2)
    (rows.select(F.concat(request, end, response, end, metadata, F.lit(_LINE)).alias("value"))
     .write.option("lineSep", _LINE).option("compression", "gzip")
     .option("maxRecordsPerFile", FILE_CAPTURES).text(path))


class _Lines(io.RawIOBase):
    """The text that batches of lines were cut from, as a stream."""

    def __init__(self, batches: Iterator[pa.RecordBatch]):
        self.batches, self.rest = batches, memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, room: memoryview) -> int:
        while not self.rest:
            batch = next(self.batches, None)
            if batch is None:
                return 0
            self.rest = memoryview(b"\r\n".join([*batch[0].to_pylist(), b""]))
        size = min(len(room), len(self.rest))
        room[:size], self.rest = self.rest[:size], self.rest[size:]
        return size


def parse_records(archive: bytes | BinaryIO) -> Iterator[dict]:
    """Records of one archive in the shape of :data:`RECORD_SCHEMA`.

    The archive is an open stream, or bytes that may be gzipped.  It is
    unpacked record by record, never as a whole."""
    data = io.BytesIO(archive) if isinstance(archive, bytes) else archive
    if isinstance(archive, bytes) and archive[:2] == b"\x1f\x8b":
        data = io.BufferedReader(gzip.GzipFile(fileobj=data), 1 << 20)
    number = 0
    while first := data.readline():
        number += 1
        if not first.startswith(b"WARC/"):
            raise ValueError(f"record {number} doesn't start as a WARC record does")
        lines = []
        while (line := data.readline()) != b"\r\n":
            if not line:
                raise ValueError(f"record {number} is cut off")
            lines.append(line.decode("utf-8", "replace"))
        headers = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        size = int(headers["content-length"])
        block = data.read(size)
        if len(block) < size:
            raise ValueError(f"record {number} is cut off")
        data.read(4)
        head, payload = b"", block
        if headers.get("content-type", "").startswith("application/http"):
            head, _, payload = block.partition(b"\r\n\r\n")
        yield {
            "record_id": headers.get("warc-record-id"), "type": headers.get("warc-type"),
            "target_uri": headers.get("warc-target-uri"), "date": headers.get("warc-date"),
            "concurrent_to": headers.get("warc-concurrent-to"), "refers_to": headers.get("warc-refers-to"),
            "head": head.decode("utf-8", "replace"), "payload": payload, "payload_bytes": len(payload),
            "payload_digest": hashlib.sha256(payload).hexdigest()}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the gzipped archives in ``path``, one row each (see :data:`RECORD_SCHEMA`).

    Spark unpacks them line by line, so archives may have any size; a task
    holds some lines and records at a time.

    ``head`` holds the HTTP header; ``payload`` what follows it, or the whole
    block of other records.  Length and digest are those of the payload read.
    """
    kind = pa.schema([*((c, pa.string()) for c in _TEXT_COLUMNS), ("payload", pa.binary()),
                      ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for record in parse_records(io.BufferedReader(_Lines(batches), 1 << 20)):
            found.append(record)
            size += record["payload_bytes"] + 1_000
            if size > 16_000_000:
                yield pa.RecordBatch.from_pylist(found, kind)
                found, size = [], 0
        yield pa.RecordBatch.from_pylist(found, kind)

    return (spark.read.option("lineSep", _LINE).text(path).select(F.col("value").cast("binary"))
            .mapInArrow(records, RECORD_SCHEMA))


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row for each response or revisit record: ``(response, requests, metadata)``.

    Request and metadata records are joined to the response that they name as
    concurrent; those that name none are left out.  A response without such
    records has empty lists.
    """
    fields = F.struct(*RECORD_SCHEMA.replace(" string", "").replace(" binary", "").replace(" long", "").split(", "))
    small = F.struct("record_id", "target_uri", "date", "head", "payload")
    others = (records.where("type IN ('request', 'metadata') AND concurrent_to IS NOT NULL")
              .groupBy(F.col("concurrent_to").alias("capture"))
              .agg(F.collect_list(F.when(F.col("type") == "request", small)).alias("requests"),
                   F.collect_list(F.when(F.col("type") == "metadata", small)).alias("metadata")))
    responses = records.where("type IN ('response', 'revisit')").select(
        F.col("record_id").alias("capture"), fields.alias("response"))
    return responses.join(others, "capture", "left").select(
        "response", F.coalesce("requests", F.array()).alias("requests"),
        F.coalesce("metadata", F.array()).alias("metadata"))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Gives revisits the payload's length and digest, and the page, of the response they refer to.

    Takes ``(record_id, refers_to, page_id, payload_bytes, payload_digest)``
    and returns ``(page_id, payload_bytes, payload_digest, record_type,
    refers_to)``, where ``refers_to`` is a page's id, null for responses.
    """
    stored = captures.where("refers_to IS NULL").select(
        F.col("record_id").alias("refers_to"), F.col("page_id").alias("first_page"),
        F.col("payload_bytes").alias("first_bytes"), F.col("payload_digest").alias("first_digest"))
    return captures.join(stored, "refers_to", "left").select(
        "page_id", F.coalesce("first_bytes", "payload_bytes").alias("payload_bytes"),
        F.coalesce("first_digest", "payload_digest").alias("payload_digest"),
        F.when(F.col("refers_to").isNull(), "response").otherwise("revisit").alias("record_type"),
        F.col("first_page").alias("refers_to"))


def archived_pages(pages: DataFrame, path: str) -> DataFrame:
    """Writes ``pages`` to archives in ``path``, reads them back and lists what they hold.

    See :func:`write_archives` and :func:`resolve_revisits`.
    """
    write_archives(pages, path)
    # archives are read once, and of pages only length and digest go on
    records = read_archives(pages.sparkSession, path).withColumn(
        "payload", F.when(~F.col("type").isin("response", "revisit"), F.col("payload"))).checkpoint()
    captures = assemble_captures(records).select(
        "response.record_id", "response.refers_to", "response.payload_bytes", "response.payload_digest",
        F.regexp_extract(F.col("metadata")[0]["payload"].cast("string"), r"page-id: (-?\d+)", 1)
        .try_cast("long").alias("page_id"))
    return resolve_revisits(captures.checkpoint())
