"""Write pages to WARC archives without repeating payloads, and read them back.

Of pages with equal payloads one becomes a response record; the others become
revisit records, which name the response and hold no payload.  Only headers
are grouped by payload digest.  Archives are gzipped WARC 1.1 text, written by
Spark to any storage it reaches, one record after the other.
"""

from __future__ import annotations

import gzip
import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.session import checkpoint_dir, materialize

#: Payloads below this many bytes are always written in full.
SMALLEST_REVISIT = 100
#: Rough size of an archive before compression; each is read back as a whole.
ARCHIVE_BYTES = 16 << 20
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

RECORD_SCHEMA = "page_id long, record_type string, url string, payload_digest string, payload_bytes long, refers_to long"


def header(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))


def write_archives(pages: DataFrame, path: str, captured: datetime | None = None) -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) into archives under ``path``.

    A null html is an empty payload.  Of payloads that are equal and hold
    ``SMALLEST_REVISIT`` bytes or more, that of the smallest ``page_id`` is the
    response and the others revisit it.  A null id comes after all others.
    Where rows repeat the smallest id, the smallest url decides, and of fully
    equal rows one is the response.  ``path`` must not exist yet.
    """
    contents = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce("html", F.lit("")).alias("html")
    ).withColumn("digest", F.sha2(F.encode("html", "utf-8"), 256))
    contents = contents.withColumn("size", F.octet_length("html").cast("long"))
    row = ["digest", "page_id", "url"]
    headers = materialize(
        contents.where(F.col("size") >= SMALLEST_REVISIT).groupBy(row).agg(F.count("*").alias("copies")), "payload-headers"
    )
    originals = (
        headers.groupBy("digest")
        .agg(F.min(F.struct(F.isnull("page_id"), "page_id", "url")).alias("original"), F.sum("copies").alias("copies"))
        .where("copies > 1")
        .select("digest", "original")
    )
    if headers.where("copies > 1").isEmpty():
        contents = contents.withColumn("copy", F.lit(1))
    else:
        # Equal rows are told apart by a number; their payload is moved once.
        equal = contents.groupBy(*row, "size").agg(F.first("html").alias("html"), F.count("*").cast("int").alias("copies"))
        contents = equal.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    joined = contents.join(originals, "digest", "left")
    first = F.col("page_id").eqNullSafe(F.col("original.page_id")) & F.col("url").eqNullSafe(F.col("original.url")) & (F.col("copy") == 1)
    revisit = F.col("original").isNotNull() & ~first
    body = F.concat(F.lit(HTTP_HEAD), F.when(revisit, F.lit("")).otherwise(F.col("html")))
    identity = F.md5(F.concat_ws(" ", F.lit(path), "page_id", "url", "digest", "copy"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        header("WARC-Record-ID", F.regexp_replace(identity, "(.{8})(.{4})(.{4})(.{4})(.{12})", "<urn:uuid:$1-$2-$3-$4-$5>")),
        header("WARC-Date", F.lit((captured or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ"))),
        header("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        header("WARC-Profile", F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        header("X-Page-Id", F.col("page_id")),
        header("X-Refers-To-Page-Id", F.when(revisit, F.col("original.page_id"))),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length(body)),
        F.lit("\r\n"),
        body,
    )
    # Each text row ends with the two line breaks that end a record.
    mean = pages.agg(F.avg(F.octet_length("html"))).first()[0] or 0
    rows = max(1, int(ARCHIVE_BYTES / (mean + 600)))
    joined.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", rows).text(path, compression="gzip")


def records(raw: bytes) -> Iterator[tuple[dict[str, str], memoryview]]:
    """Headers and payload of each record of an archive, by the lengths that the headers state."""
    at = 0
    while at < len(raw):
        head_end = raw.index(b"\r\n\r\n", at)
        lines = raw[at:head_end].decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        begin = head_end + 4
        end = begin + int(headers["Content-Length"])
        payload = raw.index(b"\r\n\r\n", begin) + 4
        yield headers, memoryview(raw)[payload:end]
        at = end + 4


def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = re.findall(r"(\w+) \w+", RECORD_SCHEMA)
    number = lambda text: None if text is None else int(text)
    for batch in batches:
        for content in batch.column("content"):
            rows = []
            for headers, payload in records(gzip.decompress(content.as_buffer())):
                revisit = headers["WARC-Type"] == "revisit"
                digest = headers["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest()
                size = None if revisit else len(payload)
                refers_to = number(headers.get("X-Refers-To-Page-Id"))
                rows.append((number(headers.get("X-Page-Id")), headers["WARC-Type"], headers.get("WARC-Target-URI"), digest, size, refers_to))
            table = pa.Table.from_pylist([dict(zip(names, row)) for row in rows], pa.schema(
                [(name, pa.string() if name in ("record_type", "url", "payload_digest") else pa.int64()) for name in names]
            ))
            yield from table.to_batches()


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``, with revisits resolved to their responses.

    ``payload_digest`` and ``payload_bytes`` are computed from the payload that
    was read; for a revisit they are those of the response it refers to.
    """
    archives = spark.read.format("binaryFile").load(path).select("content")
    found = archives.mapInArrow(parse_archives, RECORD_SCHEMA).checkpoint()
    revisits = found.where("record_type = 'revisit'").drop("payload_bytes")
    responses = found.where("record_type = 'response'")
    sizes = responses.groupBy("payload_digest").agg(F.max("payload_bytes").alias("payload_bytes"))
    return responses.unionByName(revisits.join(sizes, "payload_digest", "left"))


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to new archives in the session's checkpoint folder and read them back."""
    spark = pages.sparkSession
    path = posixpath.join(checkpoint_dir(spark).rstrip("/"), "web-archives", uuid.uuid4().hex)
    write_archives(pages, path)
    return read_archives(spark, path)
