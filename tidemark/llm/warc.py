"""WARC archives of web pages, written and read in chunks.

Pages with equal payloads are stored once: the one with the smallest id becomes a
``response`` record, the others ``revisit`` records that refer to it. Archives are
files of gzip members, one member per record, in a folder that all executors share.

Reading gives a table of chunks: record identifier, chunk number, bytes, and the
length and SHA-1 digest of the payload so far. A payload of any size passes through
in pieces of at most 256 KiB; no record is ever held whole.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.components import saved
from tidemark.session import fresh_dir
from tidemark.sources.tables import table_path

CHUNK_BYTES = 256 * 1024
RECORD_ID = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _digest(sha1) -> str:
    return base64.b32encode(sha1.digest()).decode()


def write_record(out: BinaryIO, page_id: int | None, url: str | None, payload: memoryview,
                 first_id: int | None, level: int = 1) -> None:
    """Append one gzip member with a page's record: a revisit if ``first_id`` names another page."""
    sha1 = hashlib.sha1(payload)
    revisit = first_id is not None and first_id != page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
               f"WARC-Record-ID: <{RECORD_ID}{'' if page_id is None else page_id}>",
               "WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http; msgtype=response",
               f"WARC-Payload-Digest: sha1:{_digest(sha1)}"]
    if url is not None:
        headers.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if revisit:
        headers += [f"WARC-Refers-To: <{RECORD_ID}{first_id}>", f"WARC-Profile: {REVISIT_PROFILE}"]
        payload = payload[:0]
    headers.append(f"Content-Length: {len(http) + len(payload)}")
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    out.write(packer.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + http))
    for at in range(0, len(payload), CHUNK_BYTES):
        out.write(packer.compress(payload[at:at + CHUNK_BYTES]))
    out.write(packer.compress(b"\r\n\r\n") + packer.flush())


def _inflated(source: BinaryIO) -> Iterator[bytes]:
    """The content of all gzip members of a file, at most ``CHUNK_BYTES`` at a time."""
    member = zlib.decompressobj(31)
    while data := source.read(CHUNK_BYTES):
        while data:
            if part := member.decompress(data, CHUNK_BYTES):
                yield part
            data = member.unconsumed_tail or member.unused_data
            if member.eof:
                member = zlib.decompressobj(31)
    if member.unconsumed_tail or not member.eof and (rest := member.flush()):
        yield rest


class _Bytes:
    """Reads lines and counted bytes from a stream of byte strings."""

    def __init__(self, parts: Iterator[bytes]):
        self.parts, self.held = parts, b""

    def head(self) -> dict[str, str]:
        """Header lines up to the next empty line; an empty result at the end of the stream."""
        while b"\r\n\r\n" not in self.held:
            part = next(self.parts, None)
            if part is None:
                if self.held.strip():
                    raise ValueError("the archive ends within a header")
                return {}
            self.held += part
        block, _, self.held = self.held.partition(b"\r\n\r\n")
        first, *lines = block.decode().split("\r\n")
        return {"": first} | {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}

    def take(self, size: int) -> Iterator[bytes]:
        while size:
            if not self.held:
                self.held = next(self.parts, b"")
                if not self.held:
                    raise ValueError("the archive ends within a record")
            part, self.held = self.held[:size], self.held[size:]
            size -= len(part)
            yield part


def read_chunks(source: BinaryIO) -> Iterator[tuple]:
    """Rows of the chunk table for one archive; the last chunk of a record is marked.

    Raises ``ValueError`` if the archive is cut off or a payload does not match its
    digest. Empty payloads and revisits are one empty chunk.
    """
    data = _Bytes(_inflated(source))
    while head := data.head():
        # A record's content is an HTTP header and, in a response, the payload that it announces.
        http = data.head()
        size = int(http["content-length"]) if head["warc-type"] == "response" else 0
        sha1, length, number = hashlib.sha1(), 0, 0
        record = head["warc-record-id"].strip("<>").removeprefix(RECORD_ID)
        refers = head.get("warc-refers-to", "").strip("<>").removeprefix(RECORD_ID)
        fixed = (int(record) if record else None, head["warc-type"], int(refers) if refers else None)
        for part in data.take(size) if size else [b""]:
            sha1.update(part)
            length += len(part)
            last = length == size
            if last and head["warc-type"] == "response" and f"sha1:{_digest(sha1)}" != head["warc-payload-digest"]:
                raise ValueError(f"record {record}: the payload does not match its digest")
            yield (*fixed, number, part, length, head["warc-payload-digest"].removeprefix("sha1:") if last else None, last)
            number += 1
        for _ in data.take(4):
            pass


def _written(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A name of its own for every attempt; only files of attempts that end well are listed.
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{base}/{name}", compression=None) as out:
            for batch in batches:
                for page, url, html, first in zip(*(batch.column(i) for i in range(4))):
                    write_record(out, page.as_py(), url.as_py(), memoryview(html.as_buffer() or b""), first.as_py())
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})
    return write


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", min_bytes: int = 0) -> DataFrame:
    """Write one archive per task below ``folder`` (a URI or path all executors share); returns their paths.

    Of pages with equal payloads of at least ``min_bytes``, that with the smallest id
    is stored and the others refer to it. A null payload is empty. Pages without an id
    are always stored, rows that repeat a page are written each, and other columns are
    ignored.
    """
    rows = pages.select(F.col(id_col).cast("bigint").alias("page"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("html"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("html")))
    shared = (rows.filter(F.length("html") >= min_bytes).groupBy("digest")
              .agg(F.min("page").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    known = rows.join(shared, "digest", "left").select(
        "page", "url", "html", F.when(F.length("html") >= min_bytes, F.col("first")).alias("first"))
    return saved(known.mapInArrow(_written(folder), "path string"), "archives")


CHUNKS = ("record_id bigint, record_type string, refers_to bigint, chunk int, data binary, "
          "payload_bytes bigint, payload_digest string, last boolean")


def read_archives(paths: DataFrame, with_data: bool = True) -> DataFrame:
    """The chunk table of the archives in column ``path``."""
    names = [c.split()[0] for c in CHUNKS.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(list(zip(names, (pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.binary(),
                                            pa.int64(), pa.string(), pa.bool_()))))
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                rows, size = [], 0
                with store.open_input_stream(name, compression=None) as source:
                    for row in read_chunks(source):
                        rows.append(row if with_data else (*row[:4], None, *row[5:]))
                        size += len(row[4]) if with_data else 0
                        if len(rows) == 4096 or size > 32 * CHUNK_BYTES:
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    count = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return paths.repartition(count, "path").mapInArrow(read, CHUNKS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and describe each page's record."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    paths = write_archives(pages, fresh_dir(spark, "warc"))
    records = saved(read_archives(paths, with_data=False).filter("last"), "records")
    stored = records.filter("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("stored_bytes")).dropDuplicates(["refers_to"])
    return records.join(stored, "refers_to", "left").select(
        F.col("record_id").alias("page_id"), F.coalesce("stored_bytes", "payload_bytes").alias("payload_bytes"),
        "payload_digest", "record_type", "refers_to")
