"""Web archives (WARC, one gzip member per record): writing pages, and reading in parallel.

An archive of any size is read in byte ranges. A task looks for the first gzip
header in its range that decodes to a WARC header, and from there follows the
members one by one. It returns the records that start in its range, and reads
past its end to finish the last one, so each record has one owner.

Tasks open files through pyarrow's file systems (local paths, hdfs, s3, gs).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.storage import stored

MAGIC = b"\x1f\x8b\x08"
RANGE = 32 << 20
BLOCK = 1 << 20
PROBE = 1 << 12
RECORD = "urn:page:"
FIELDS = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes bigint, payload binary"


def digest(payload: bytes) -> str:
    """SHA-1 in base32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id, url: str | None, payload: bytes, refers_to) -> bytes:
    """One gzip member: a response, or a revisit that keeps only the response's HTTP headers."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{RECORD}{'' if page_id is None else page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        "Content-Type: application/http;msgtype=response",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe="!#$%&'()*+,/:;=?@[]~"))
    if refers_to is None:
        block += payload
    else:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <{RECORD}{refers_to}>")
    head.append(f"Content-Length: {len(block)}")
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 4, mtime=0)


def with_first_copy(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """(page_id, url, payload, refers_to): refers_to is the smallest page with the same payload, if another.

    Payloads under `least_bytes` never refer to others. Only ids and digests are
    compared; payloads move once.
    """
    pages = pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    known = pages.where(F.octet_length("payload") >= least_bytes).select("page_id", "digest")
    first = known.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    again = known.join(first, "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()
    return pages.join(again, ["page_id", "digest"], "left").select("page_id", "url", "payload", "refers_to")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write `pages(page_id, url, html)` as archives in `folder`; returns their (path, bytes).

    Later copies of a payload become revisit records. A null html counts as
    empty. A task writes under a name of its own and then renames the file, so
    a repeated task replaces its file by an equal one.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = FileSystem.from_uri(folder)
        files.create_dir(base)
        name = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
        draft = f"{base}/.{name}-{uuid.uuid4().hex}"
        with files.open_output_stream(draft, compression=None) as out:
            for batch in batches:
                columns = (batch.column(c) for c in ("page_id", "url", "payload", "refers_to"))
                for row in zip(*columns, strict=True):
                    out.write(_record(*(x.as_py() for x in row)))
            size = out.tell()
        files.move(draft, f"{base}/{name}")
        if size:
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "bytes": [size]})

    return stored(with_first_copy(pages, least_bytes).mapInArrow(write, "path string, bytes bigint"), "archive-files")


class _Window:
    """Bytes of a file from a position on, read in blocks as they are needed."""

    def __init__(self, file, at: int):
        self.file, self.at, self.data = file, at, b""

    def more(self) -> bool:
        self.file.seek(self.at + len(self.data))
        block = self.file.read(BLOCK)
        self.data += block
        return bool(block)

    def skip(self, count: int) -> None:
        self.at, self.data = self.at + count, self.data[count:]


def _first_member(window: _Window, end: int) -> bool:
    """Move to the first member before `end` that decodes to a WARC header."""
    while window.at < end:
        found = window.data.find(MAGIC)
        if found < 0 or found + PROBE > len(window.data):
            if window.more():
                continue
            if found < 0:
                return False
        window.skip(found)
        try:
            if zlib.decompressobj(31).decompress(window.data[:PROBE], 5) == b"WARC/":
                return window.at < end
        except zlib.error:
            pass
        window.skip(1)
    return False


def _member(window: _Window) -> bytes | None:
    """The content of the member at the window's start, which moves behind it; None at the end of the file."""
    if not window.data and not window.more():
        return None
    inflate, parts = zlib.decompressobj(31), []
    while True:
        size = len(window.data)
        parts.append(inflate.decompress(window.data))
        window.skip(size - len(inflate.unused_data))
        if inflate.eof:
            return b"".join(parts)
        if not window.more():
            raise ValueError(f"the archive ends inside the record that ends after byte {window.at}")


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def parse(record: bytes) -> dict:
    """The record's columns; payload size and digest are those of the full payload, also for revisits."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    return {
        "record_id": fields["warc-record-id"].strip("<>"),
        "record_type": fields["warc-type"],
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:") if revisit else digest(payload),
        "payload_bytes": int(_fields(http)["content-length"]) if revisit else len(payload),
        "payload": None if revisit else payload,
    }


def read_archives(files: DataFrame, range_bytes: int = RANGE) -> DataFrame:
    """Every record of the archives in `files(path, bytes)`, read in ranges of `range_bytes`."""
    starts = F.explode(F.sequence(F.lit(0), F.col("bytes") - 1, F.lit(range_bytes).cast("bigint"))).alias("start")
    ranges = files.where("bytes > 0").select("path", starts)
    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = [f.split()[0] for f in FIELDS.split(", ")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = FileSystem.from_uri(row["path"])
                with system.open_input_file(path) as file:
                    window, end = _Window(file, row["start"]), row["start"] + range_bytes
                    found, size = [], 0
                    inside = _first_member(window, end)
                    while inside and (record := _member(window)) is not None:
                        found.append(parse(record))
                        size += len(record)
                        inside = window.at < end
                        if size > 1 << 24 or not inside:
                            yield _batch(found)
                            found, size = [], 0
                    if found:
                        yield _batch(found)

    def _batch(found: list[dict]) -> pa.RecordBatch:
        kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([r[n] for r in found], k) for n, k in zip(names, kinds, strict=True)], names)

    return ranges.repartition(parts, "path", "start").mapInArrow(scan, FIELDS)


def archived_pages(files: DataFrame) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of every archived page."""
    page = lambda column: F.expr(f"try_cast(substring({column}, {len(RECORD) + 1}) as bigint)")
    return read_archives(files).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
