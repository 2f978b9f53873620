"""Write web pages as deduplicated WARC archives, and read such archives.

Headers are matched by payload digest first; only the page chosen for a digest
is written with its payload, the others as revisit records that refer to it.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ = 1 << 20


def resolve_revisits(pages: DataFrame, *, page_id: str = "page_id", url: str = "url", html: str = "html",
                     least_bytes: int = 1000) -> DataFrame:
    """(page_id, url, html, payload_bytes, payload_digest, refers_to) of each page.

    ``refers_to`` is the largest page_id with the same payload of at least
    ``least_bytes``, and null for that page itself, for shorter payloads and
    for pages without an id.  A null page is an empty payload.
    """
    c = F.col
    x = pages.select(c(page_id).alias("page_id"), c(url).alias("url"), F.coalesce(html, F.lit("")).alias("html"))
    x = x.withColumns({"payload_bytes": F.octet_length("html").cast("long"), "payload_digest": F.sha1("html")})
    shared = x.where(c("payload_bytes") >= least_bytes).groupBy("payload_digest").agg(
        F.max("page_id").alias("refers_to"), F.count("payload_digest").alias("n")).where("n > 1").drop("n")
    return x.join(shared, "payload_digest", "left").withColumn(
        "refers_to", F.when(c("page_id") != c("refers_to"), c("refers_to")))


def write_archives(resolved: DataFrame, path: str, *, records_per_file: int = 20_000) -> None:
    """Write resolved pages as gzip-compressed WARC/1.1 files under ``path`` (which must not exist yet)."""
    c = F.col
    revisit = c("refers_to").isNotNull()
    name = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    line = lambda key, value: F.coalesce(F.concat(F.lit(f"{key}: "), value, F.lit("\r\n")), F.lit(""))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.coalesce(name(c("page_id")), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
        line("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                                        "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("WARC-Refers-To", name(c("refers_to"))), line("WARC-Profile", F.when(revisit, _PROFILE)),
        line("X-Payload-Length", c("payload_bytes").cast("string")),
        line("Content-Length", F.when(revisit, "0").otherwise(c("payload_bytes").cast("string"))),
        F.lit("\r\n"), F.when(revisit, "").otherwise(c("html")), F.lit("\r\n\r"))
    # the writer ends each value with a line feed, the last byte of a record
    record_rows = resolved.select(record.alias("value"))
    record_rows.write.option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path)


def _records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and content of each record, cut by Content-Length."""
    have = bytearray()

    def fill(n: int | None = None) -> int:
        """Read on until ``n`` bytes are there, or else the end of a header; its position."""
        while (len(have) < n) if n is not None else (b"\r\n\r\n" not in have):
            more = next(chunks, None)
            if more is None:
                return -1
            have.extend(more)
        return have.index(b"\r\n\r\n") if n is None else n

    while (end := fill()) >= 0:
        headers = dict(x.split(": ", 1) for x in have[:end].decode().split("\r\n")[1:])
        size = int(headers["Content-Length"])
        if fill(end + 4 + size + 4) < 0:
            raise ValueError("an archive ends within a record")
        yield headers, bytes(have[end + 4:end + 4 + size])
        del have[:end + 8 + size]


def _inflated(data: memoryview) -> Iterator[bytes]:
    """Decompress a file of one or more gzip members, a part at a time."""
    at, member = 0, zlib.decompressobj(31)
    while at < len(data) or member.unconsumed_tail:
        part = member.unconsumed_tail or data[at:at + _READ]
        at += 0 if member.unconsumed_tail else len(part)
        yield member.decompress(part, _READ * 4)
        if member.eof:
            at -= len(member.unused_data)
            member = zlib.decompressobj(31)


def _read_rows(batches) -> Iterator[pa.RecordBatch]:
    number = lambda x: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", x or "")) else None
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("refers_to", pa.int64()),
                        ("payload", pa.binary())])
    for batch in batches:
        for content in batch.column("content"):
            rows, held = [], 0
            for headers, payload in _records(_inflated(memoryview(content.as_buffer()))):
                revisit = headers["WARC-Type"] == "revisit"
                rows.append((number(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), headers["WARC-Type"],
                             headers["WARC-Payload-Digest"].removeprefix("sha1:"), int(headers["X-Payload-Length"]),
                             number(headers.get("WARC-Refers-To")), None if revisit else payload))
                held += len(payload)
                if held > 8 * _READ or len(rows) >= 5000:
                    yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record; ``payload`` is null for revisits, whose digest and length come from their header."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content").mapInArrow(
        _read_rows, "page_id long, url string, record_type string, payload_digest string, payload_bytes long, "
                    "refers_to long, payload binary")
