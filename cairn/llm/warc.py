"""Web archives: writing captures as WARC records, reading them back, and storing repeated payloads once.

Archives are gzip files of records, written and read by Spark's text source, so
they may lie in any store Spark knows.  The text source ends every row with the
blank lines that end a WARC record, and reads an archive as a stream of lines
from which records are put together by their stated length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.session import scratch_path
from cairn.sources.tables import read_table

RECORD_SCHEMA = ("record_id string, type string, uri string, payload_digest string, payload_bytes bigint, "
                 "refers_to string, payload binary")

# Payload bytes that a reading task hands on at once.
BATCH_BYTES = 8_000_000

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
_HTTP_LENGTH = re.compile(rb"^content-length:\s*(\d+)\s*$", re.I | re.M)


def payload_digest(payload: Column) -> Column:
    """SHA-1 of the payload in upper-case base32, as web archives state it: four base32 digits per five hex digits."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, start, 5), 16, 32), 4, "0") for start in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(name: str, value: Column) -> Column:
    """One header line, or nothing for a null value; control characters can't end the line early."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\x00-\x1F\x7F]", "%20"), F.lit("\r\n")), F.lit(""))


def write_archives(records: DataFrame, path: str) -> None:
    """Write rows of ``RECORD_SCHEMA`` as WARC files; the digest and length are those of the full payload.

    A revisit is written without its payload.  The HTTP headers of both kinds
    state the payload's length.
    """
    head = F.concat(F.lit(_HTTP_HEAD), F.col("payload_bytes").cast("string"), F.lit("\r\n\r\n"))
    revisit = F.col("type") == "revisit"
    stored = F.when(~revisit, F.col("payload"))
    block = F.concat(head, F.coalesce(stored.cast("string"), F.lit("")))
    length = F.octet_length(head) + F.coalesce(F.octet_length(stored), F.lit(0))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), _header("WARC-Type", F.col("type")), _header("WARC-Record-ID", F.col("record_id")),
        _header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.col("uri")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        _header("WARC-Refers-To", F.col("refers_to")),
        _header("WARC-Profile", F.when(revisit, F.lit(_REVISIT_PROFILE))),
        _header("Content-Type", F.lit("application/http;msgtype=response")),
        _header("Content-Length", length.cast("string")), F.lit("\r\n"), block)
    (records.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))


def _records(lines: Iterator[tuple[str, bytes]]) -> Iterator[tuple[dict, bytes]]:
    """Headers and block of each record in a stream of ``(file, line)``; an unfinished record is an error."""
    headers, block, missing, current = None, [], None, None
    for file, line in lines:
        if file != current:
            if headers is not None:
                raise ValueError(f"{current} ends within a record")
            current = file
        if missing is not None:
            block.append(line)
            missing -= len(line) + 2
            if missing < 0:
                raise ValueError(f"{file} has a record whose length is wrong")
            if missing == 0:
                yield headers, b"\r\n".join(block)
                headers, block, missing = None, [], None
        elif headers is None:
            if line.startswith(b"WARC/"):
                headers = {}
            elif line:
                raise ValueError(f"{file} has text between records")
        elif line:
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        else:
            missing = int(headers["content-length"]) + 2
    if headers is not None:
        raise ValueError(f"{current} ends within a record")


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Rows of ``RECORD_SCHEMA`` from gzip WARC files.

    Revisits hold no payload; their length is the one that their HTTP headers
    state, or null.  With ``payloads`` off, payloads stay behind and only the
    headers' content is returned.
    """
    names = ["record_id", "type", "uri", "payload_digest", "payload_bytes", "refers_to", "payload"]
    types = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
    schema = pa.schema(list(zip(names, types)))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = ((file, line) for batch in batches
                 for file, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        rows, held = [], 0
        for headers, block in _records(lines):
            size = None
            if headers.get("content-type", "").startswith("application/http"):
                head, _, block = block.partition(b"\r\n\r\n")
                size = _HTTP_LENGTH.search(head)
            response = headers["warc-type"] != "revisit"
            rows.append((headers["warc-record-id"], headers["warc-type"], headers.get("warc-target-uri"),
                         headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                         len(block) if response else size and int(size[1]), headers.get("warc-refers-to"),
                         block if response and payloads else None))
            held += len(block) * payloads + 300
            if held > BATCH_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], schema=schema)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], schema=schema)

    lines = spark.read.option("lineSep", "\r\n").text(path)
    return lines.select("_metadata.file_path", F.col("value").cast("binary")).mapInArrow(parse, RECORD_SCHEMA)


def resolve_revisits(headers: DataFrame, order: Column, min_bytes: int = 0) -> DataFrame:
    """``(record_id, payload_digest, original)`` for every response whose payload a record later in ``order`` repeats.

    Only headers are shuffled.  The original of a digest is found by a grouped
    maximum, so a payload that makes up a large part of an archive is no burden
    to any task.  Payloads below ``min_bytes`` are left alone.
    """
    captures = headers.filter((F.col("type") == "response") & (F.col("payload_bytes") >= min_bytes))
    captures = captures.select("record_id", "payload_digest", order.alias("place"))
    originals = captures.groupBy("payload_digest").agg(F.max(F.struct("place", "record_id")).alias("last"))
    return (captures.join(originals, "payload_digest").filter(F.col("record_id") != F.col("last.record_id"))
            .select("record_id", "payload_digest", F.col("last.record_id").alias("original")).distinct())


def deduplicate_archives(spark: SparkSession, source: str, target: str, order: Column, min_bytes: int = 0) -> None:
    """Copy archives so that each payload is stored once, with fresh headers; its other captures become revisits.

    Payloads are moved once and never sorted: the small revisit rows that belong to them are hashed instead.
    """
    revisits = resolve_revisits(read_archives(spark, source, payloads=False), order, min_bytes)
    records = read_archives(spark, source).join(revisits.hint("shuffle_hash"), ["record_id", "payload_digest"], "left")
    repeated = F.col("original").isNotNull()
    write_archives(records.select(
        "record_id", F.when(repeated, F.lit("revisit")).otherwise(F.col("type")).alias("type"), "uri", "payload_digest", "payload_bytes",
        F.coalesce("original", "refers_to").alias("refers_to"), F.when(~repeated, F.col("payload")).alias("payload")), target)


def page_number(record_id: Column) -> Column:
    """The page id within a record id made by :func:`capture_records`; null for a page without one."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")


def capture_records(pages: DataFrame) -> DataFrame:
    """One response record per page; a null page is an empty payload."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    return pages.select(
        F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none")), F.lit(">")).alias("record_id"),
        F.lit("response").alias("type"), F.col("url").alias("uri"), payload_digest(payload).alias("payload_digest"),
        F.octet_length(payload).cast("bigint").alias("payload_bytes"), F.lit(None).cast("string").alias("refers_to"), payload.alias("payload"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, store each payload once, and report every record of the resulting archives."""
    captured, stored = scratch_path(spark, "captures"), scratch_path(spark, "archives")
    write_archives(capture_records(read_table(spark, data_dir, "pages")), captured)
    deduplicate_archives(spark, captured, stored, page_number(F.col("record_id")))
    return read_archives(spark, stored, payloads=False).select(
        page_number(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest",
        F.col("type").alias("record_type"), page_number(F.col("refers_to")).alias("refers_to"))
