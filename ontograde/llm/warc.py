"""Web pages written to WARC archives and read back, one gzip member per record.

Spark's text writer stores the archives, so they land on any file system that Spark reaches, with
its usual protection against failed tasks. A gzip member ends with the top byte of its length, which
is zero below 16 MB; that byte is given to the writer as the line separator. A longer record is
followed by an empty member, so that it ends in zero as well.

A page whose payload equals that of another page is stored as a revisit record that refers to it.
The reader goes through an archive in order: it inflates a record piece by piece, frames it by its
content length and checks the payload's digest, and never holds more than one record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "record_key string, record_type string, target_uri string, refers_to string, "
    "payload_bytes long, payload_digest string, intact boolean"
)
_PIECE = 1 << 16


def digest(payload_sha1: bytes) -> str:
    return base64.b32encode(payload_sha1).decode()


def _record_id(key: str | None) -> str:
    return f"<urn:page:{quote(key or '', safe='')}>"


def _key(record_id: str | None) -> str | None:
    return unquote(record_id[len("<urn:page:"):-1]) or None if record_id else None


def record(key: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record as a gzip member that ends in a zero byte. `refers_to` is the key of the page
    with the same payload, which makes this a revisit record without its own copy."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    revisit = refers_to is not None
    block = http.encode() + (b"" if revisit else payload)
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(key),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{digest(hashlib.sha1(payload).digest())}",
        **({"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": _record_id(refers_to)} if revisit else {}),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    member = gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)
    return member if member[-1] == 0 else member + gzip.compress(b"", mtime=0)


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", records_per_archive: int = 4096) -> None:
    """Writes one record per row of `pages` to new archives in the folder `path`.

    Payloads are UTF-8; null is an empty payload. Of rows with equal payloads, the one with the
    smallest id is a response and the others revisit it (rows that repeat that id are responses
    too, and so is every row when the ids are null).
    """
    rows = pages.select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{url_col}`").cast("string").alias("url"),
        F.coalesce(F.col(f"`{payload_col}`").cast("string"), F.lit("")).alias("payload"),
    ).withColumn("digest", F.sha1(F.col("payload").cast("binary")))
    firsts = rows.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where(
        "first <> last").select("digest", "first")
    linked = rows.join(firsts, "digest", "left").select(
        F.col("id").cast("string"), "url", F.col("payload").cast("binary"),
        F.when(F.col("id").isNull() | (F.col("id") != F.col("first")), F.col("first")).cast("string"),
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                rows = zip(*(c.to_pylist() for c in batch.slice(low, 256).columns), strict=True)
                made = [record(*row, date)[:-1] for row in rows]
                yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], names=["member"])

    linked.mapInArrow(members, "member binary").select(F.col("member").cast("string")).write.option(
        "lineSep", "\0").option("maxRecordsPerFile", records_per_archive).text(path)


def _inflated(archive: memoryview) -> Iterator[Iterator[bytes]]:
    """The members of an archive, each as an iterator of its inflated pieces."""
    at = 0

    def pieces() -> Iterator[bytes]:
        nonlocal at
        member = zlib.decompressobj(wbits=31)
        while not member.eof:
            if at >= len(archive):
                raise EOFError("the archive ends inside a record")
            fed = archive[at:at + _PIECE]
            out = member.decompress(fed, _PIECE)
            at += len(fed) - len(member.unused_data if member.eof else member.unconsumed_tail)
            yield out

    while at < len(archive):
        yield pieces()


def _read_record(pieces: Iterator[bytes]) -> tuple | None:
    """The fields of RECORDS for one record; None for an empty member."""
    held = b""

    def headers() -> dict[str, str]:
        nonlocal held
        while b"\r\n\r\n" not in held:
            held += next(pieces)
        head, _, held = held.partition(b"\r\n\r\n")
        lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
        return {name.strip().lower(): value.strip() for name, _, value in lines}

    try:
        head = headers()
    except StopIteration:
        return None
    block = int(head["content-length"])
    while b"\r\n\r\n" not in held:
        held += next(pieces)
    inflated = len(held)
    http = headers()
    left = block - (inflated - len(held))
    sha1, payload = hashlib.sha1(), left
    while left > 0:
        sha1.update(held[:left])
        left -= len(held)
        held = next(pieces) if left > 0 else held[len(held) + left:]
    for piece in pieces:
        held += piece
    stated = head.get("warc-payload-digest", "").removeprefix("sha1:")
    revisit = head["warc-type"] == "revisit"
    intact = held == b"\r\n\r\n" and (revisit or stated == digest(sha1.digest()))
    return (_key(head.get("warc-record-id")), head["warc-type"], head.get("warc-target-uri"),
            _key(head.get("warc-refers-to")), int(http["content-length"]) if revisit else payload,
            stated if revisit else digest(sha1.digest()), intact)


def read_archive(archive: bytes | memoryview) -> Iterator[tuple]:
    """The records of one archive in order. Reading ends at damage: a record that is cut off or
    can't be inflated or framed gives a last row without key and with `intact` false."""
    try:
        for pieces in _inflated(memoryview(archive)):
            fields = _read_record(pieces)
            if fields:
                yield fields
    except (EOFError, StopIteration, KeyError, ValueError, zlib.error):
        yield None, None, None, None, None, None, False


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of all archives in a folder, with the columns of RECORDS: the size and
    digest are those of the full payload, also for revisits; `intact` tells whether the record is
    complete and its payload has the stated digest."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows = list(read_archive(memoryview(archive.as_buffer())))
                columns = list(zip(*rows, strict=True)) or [[]] * 7
                kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.bool_()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                    names=[f.split()[0] for f in RECORDS.split(", ")],
                )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(records, RECORDS)
