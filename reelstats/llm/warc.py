"""WARC archives of web pages, written by Spark and read as a chunked table.

Writing: each page becomes a record of gzipped WARC 1.1 files. Pages with the
same payload are stored once; the others become ``revisit`` records that refer
to it. Reading: archives are streamed, and a record comes out as rows of one
chunk each, with the size and digest of the payload so far. So no record has to
fit in memory, and a record's last row tells its size and digest.
"""

from __future__ import annotations

import base64
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from reelstats.llm.common import stored
from reelstats.session import ship_package

CHUNK_BYTES = 1 << 20
# Rows handed to Spark at once.
BATCH_ROWS = 64
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Digits of base 32 as Spark's conv() writes them, and as RFC 4648 does.
CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

CHUNK_SCHEMA = T.StructType([
    T.StructField("record_id", T.StringType()),
    T.StructField("record_type", T.StringType()),
    T.StructField("target_uri", T.StringType()),
    T.StructField("refers_to", T.StringType()),
    T.StructField("declared_bytes", T.LongType()),
    T.StructField("declared_digest", T.StringType()),
    T.StructField("chunk_no", T.LongType()),
    T.StructField("chunk", T.BinaryType()),
    T.StructField("bytes_so_far", T.LongType()),
    T.StructField("digest_so_far", T.StringType()),
    T.StructField("last", T.BooleanType()),
])


def sha1_base32(payload: Column) -> Column:
    """SHA-1 of a binary column as 32 upper-case base-32 digits."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), CONV_DIGITS, BASE32_DIGITS)


def _header(*fields: tuple[str, Column]) -> Column:
    """Header lines; a field whose value is null is left out."""
    lines = [F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "), F.lit("\r\n"))
             for name, value in fields]
    return F.concat(*[F.coalesce(line, F.lit("")) for line in lines], F.lit("\r\n"))


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url",
                   payload: str = "html", least_bytes: int = 0) -> None:
    """Write one WARC record per page to gzipped archives in the new folder ``path``.

    Of pages with equal payloads of ``least_bytes`` or more, those with the
    largest id hold the payload (``response``) and the others refer to it
    (``revisit``). Null payloads are empty, null urls are left out. A page
    without an id gets a random record id and always holds its payload. Rows that
    repeat an id give a record each. An empty table gives archives without records.
    """
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    records = pages.select(F.col(page_id).cast("string").alias("id"), F.col(page_id).alias("rank"), F.col(url).alias("url"),
                           body.alias("payload"), sha1_base32(body).alias("digest"))
    # stored, the holders are no aggregate on the join's key, so that Spark can split the pages of a frequent payload
    holders = stored(records.groupBy("digest").agg(F.max("rank").alias("holder"), F.count(F.lit(1)).alias("pages"))
                     .where("pages > 1").drop("pages"), "payload-holders")
    repeats = F.coalesce((F.col("rank") < F.col("holder")) & (F.octet_length("payload") >= least_bytes), F.lit(False))
    found = records.join(holders, "digest", "left").withColumn("repeats", repeats)

    size = F.octet_length("payload").cast("string")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"),
                    _header(("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", size)))
    block = F.concat(http, F.when(F.col("repeats"), F.lit("")).otherwise(F.col("payload").cast("string")))
    record = F.concat(F.lit("WARC/1.1\r\n"), _header(
        ("WARC-Type", F.when(F.col("repeats"), "revisit").otherwise("response")),
        ("WARC-Record-ID", record_uri(F.coalesce("id", F.uuid()))),
        ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Refers-To", F.when(F.col("repeats"), record_uri(F.col("holder")))),
        ("WARC-Profile", F.when(F.col("repeats"), IDENTICAL_PAYLOAD)),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("Content-Type", F.lit("application/http;msgtype=response")),
        ("Content-Length", F.octet_length("block").cast("string"))), F.col("block"))
    # a record ends with two line breaks, which the text writer puts after each row
    (found.withColumn("block", block).select(record.alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))


def record_uri(page_id: Column) -> Column:
    """Record id of a page in an archive."""
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def page_of(uri: Column) -> Column:
    """Page id, as text, of a record id made by ``record_uri``."""
    return F.regexp_extract(uri, "^<urn:page:(.*)>$", 1)


def _fields(stream: io.BufferedReader) -> tuple[dict[str, str], int]:
    """Header fields up to the empty line, names in lower case, and their bytes."""
    fields, used = {}, 0
    while True:
        line = stream.readline()
        used += len(line)
        if line in (b"\r\n", b"\n", b""):
            return fields, used
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()


def _digest(running) -> str:
    return base64.b32encode(running.digest()).decode()


def record_chunks(stream: io.BufferedReader, chunk_bytes: int, with_payload: bool) -> Iterator[tuple]:
    """The records of one uncompressed archive as rows of ``CHUNK_SCHEMA``."""
    while True:
        line = stream.readline()
        if not line:
            return
        if not line.startswith(b"WARC/"):
            if line.strip():
                raise ValueError(f"not the beginning of a WARC record: {line[:80]!r}")
            continue
        fields, _ = _fields(stream)
        left = int(fields.get("content-length", 0))
        declared = None
        if fields.get("content-type", "").startswith("application/http"):
            status = stream.readline()
            http, used = _fields(stream)
            left -= len(status) + used
            declared = int(http["content-length"]) if http.get("content-length", "").isdigit() else None
        known = (fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-target-uri"),
                 fields.get("warc-refers-to"), declared,
                 fields.get("warc-payload-digest", "").removeprefix("sha1:") or None)
        running, done, number = hashlib.sha1(), 0, 0
        while True:
            chunk = stream.read(min(left, chunk_bytes))
            if left and not chunk:
                raise ValueError(f"record {known[0]} ends {left} bytes early")
            left -= len(chunk)
            done += len(chunk)
            running.update(chunk)
            yield (*known, number, chunk if with_payload else None, done, _digest(running), left == 0)
            number += 1
            if not left:
                break


def read_archives(spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES,
                  with_payload: bool = True) -> DataFrame:
    """The records of all archives in a folder, one row per chunk.

    Columns: ``record_id`` and ``chunk_no`` identify a row; ``record_type``,
    ``target_uri``, ``refers_to``; ``declared_bytes`` and ``declared_digest``
    of the full payload, which revisit records don't hold; ``chunk``;
    ``bytes_so_far`` and ``digest_so_far`` of the payload; ``last``. An empty
    payload is one empty chunk. ``with_payload=False`` leaves ``chunk`` null.
    Archives that end within a record are an error.
    """
    ship_package(spark)
    arrow = to_arrow_schema(CHUNK_SCHEMA)

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*rows), arrow)], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (name for b in batches for name in b.column(0).to_pylist()):
            store, inside = fs.FileSystem.from_uri(name)
            rows: list[tuple] = []
            with io.BufferedReader(store.open_input_stream(inside), CHUNK_BYTES) as stream:
                for row in record_chunks(stream, chunk_bytes, with_payload):
                    rows.append(row)
                    if len(rows) == BATCH_ROWS or with_payload and row[8] >= chunk_bytes:
                        yield batch(rows)
                        rows = []
            if rows:
                yield batch(rows)

    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
             .select(F.regexp_replace("path", "^file:/+", "file:///").alias("path")))
    return files.mapInArrow(run, CHUNK_SCHEMA)
