"""Write web pages as WARC archives and read such archives back, record by record.

Every record is a gzip member of its own, so an archive can be read from any record on. Spark's text
writer stores the members in portions: it ends every value with a separator, and as gzip ends a member with
its length in four bytes, the last of them zero below 16 MiB, that zero byte is the separator. Archives
therefore go to any file system Spark can write to, and a lost task leaves no partial file.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Records are written in portions of this many bytes, and an archive file has so many portions at most. A
# larger record counts as several, so only the last one of a file can go beyond their sum.
PORTION_BYTES = 4 << 20
PORTIONS_PER_FILE = 32
_CHUNK = 1 << 16
EMPTY_MEMBER = gzip.compress(b"", mtime=0)


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(key: str | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'page:{key}')}>"


def make_record(key: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member; with ``refers_to`` a revisit that leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_record_id(key)}",
        f"WARC-Date: {date}", f"WARC-Target-URI: {' '.join((url or 'about:blank').split())}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", f"WARC-Block-Digest: sha1:{payload_digest(block)}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if key is not None:
        headers.append(f"X-Page-Key: {key}")
    if refers_to is not None:
        headers += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: {_record_id(refers_to)}", f"X-Refers-To-Key: {refers_to}",
        ]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    member = packer.compress("\r\n".join(headers).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()
    return member + EMPTY_MEMBER if member[-1] else member  # 16 MiB or more: end in zero again


def _members(data: bytes | memoryview) -> Iterator[Iterator[bytes]]:
    """For each gzip member, its content in pieces as they are decompressed."""
    view, at = memoryview(data), 0

    def pieces(unpacker) -> Iterator[bytes]:
        nonlocal at
        while not unpacker.eof:
            if at >= len(view):
                raise ValueError("the archive ends within a record")
            chunk = view[at:at + _CHUNK]
            at += len(chunk)
            piece = unpacker.decompress(chunk)
            at -= len(unpacker.unused_data)
            if piece:
                yield piece

    while at < len(view):
        yield pieces(zlib.decompressobj(31))


def read_records(data: bytes | memoryview) -> Iterator[Record]:
    """All records of one archive in order.

    A record's block is as long as its Content-Length says. A record that is cut off, has no valid
    header or does not match one of its digests raises ``ValueError``.
    """
    for member in _members(data):
        content = b"".join(member)
        if not content:
            continue
        head, found, rest = content.partition(b"\r\n\r\n")
        lines = head.decode("utf-8", "replace").split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines[1:] if ": " in line)
        length = headers.get("Content-Length", "")
        if not found or not lines[0].startswith("WARC/") or not length.isdigit() or len(rest) != int(length) + 4:
            raise ValueError(f"a record of {len(content)} bytes has no valid header or length")
        block = rest[:int(length)]
        payload = block.partition(b"\r\n\r\n")[2]
        checks = [("WARC-Block-Digest", block)] + [("WARC-Payload-Digest", payload)] * (headers.get("WARC-Type") != "revisit")
        for name, content in checks:
            if name in headers and headers[name] != f"sha1:{payload_digest(content)}":
                raise ValueError(f"{headers.get('WARC-Record-ID')} does not match its {name}")
        yield Record(headers, block)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   least_bytes: int = 0, date: dt.datetime | None = None) -> None:
    """Write one record per row to new archive files in ``folder``, which must not exist yet.

    Of rows with equal payloads of at least ``least_bytes`` bytes, the one with the largest id is
    stored and the others refer to it. Rows that share that largest id are all stored, as are rows
    whose payload only has null ids. A null page is an empty payload.
    """
    stamp = (date or dt.datetime.now(dt.UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        F.col(id_col).alias("key"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html")
    ).withColumn("digest", F.sha1(F.encode("html", "UTF-8")))
    largest = rows.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(F.max("key").alias("stored"))
    refers = F.when(F.col("key").isNull() | (F.col("key") != F.col("stored")), F.col("stored"))
    linked = rows.join(largest, "digest", "left").select(
        F.col("key").cast("string"), "url", "html", refers.cast("string").alias("refers_to")
    )

    def portion(members: list[bytes]) -> pa.RecordBatch:
        data = b"".join(members)
        counted = [EMPTY_MEMBER[:-1]] * (len(data) // PORTION_BYTES - 1)
        return pa.RecordBatch.from_arrays([pa.array([data[:-1], *counted], pa.binary())], ["portion"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, size = [], 0
        for batch in batches:
            for key, url, html, refers_to in zip(*batch.columns):
                payload = html.as_py().encode("utf-8", "replace")
                members.append(make_record(key.as_py(), url.as_py(), payload, refers_to.as_py(), stamp))
                size += len(members[-1])
                if size >= PORTION_BYTES:
                    yield portion(members)
                    members, size = [], 0
        if members:
            yield portion(members)

    (
        linked.mapInArrow(run, "portion binary").select(F.col("portion").cast("string"))
        .write.option("lineSep", "\0").option("compression", "none").option("maxRecordsPerFile", PORTIONS_PER_FILE).text(folder)
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in ``folder``, digests verified.

    Columns: ``key``, ``url``, ``record_type``, ``payload`` (null for revisits), ``payload_bytes`` and
    ``payload_digest`` of the full payload, ``refers_to`` (the key of the stored record).
    """
    names = ["key", "url", "record_type", "payload", "payload_bytes", "payload_digest", "refers_to"]
    types = [pa.string(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string()]

    def row(record: Record) -> tuple:
        http, _, payload = record.block.partition(b"\r\n\r\n")
        length = next((int(x[16:]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length: ")), len(payload))
        kind = record.headers["WARC-Type"]
        return (
            record.headers.get("X-Page-Key"), record.headers.get("WARC-Target-URI"), kind, payload if kind == "response" else None,
            length, record.headers.get("WARC-Payload-Digest", "").removeprefix("sha1:"), record.headers.get("X-Refers-To-Key"),
        )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows = []
                for record in read_records(memoryview(archive.as_buffer())):
                    rows.append(row(record))
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    archives = spark.read.format("binaryFile").load(folder).select("content")
    return archives.mapInArrow(
        run, "key string, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to string"
    )
