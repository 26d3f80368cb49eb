"""Write pages as WARC archives and read archives back, record by record.

An archive is a file of gzip members, one for each record, so that a reader can
start at any record.  A page whose payload another page shares is written as a
``revisit`` record that points to the ``response`` holding it.

The reader works through an archive in chunks: it inflates one member at a time,
frames the record by its Content-Length and checks the payload against its
digest.  Its memory is bounded by the largest record, not by the archive.  An
archive must hold as many records as were written, and what a revisit states of
its payload must be true of the response it refers to.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.session import ensure_checkpoint_dir
from stratum.sources.tables import read_table

VERSION = b"WARC/1.1"
END = b"\r\n\r\n"
CHUNK = 1 << 20
#: Payloads of fewer bytes are stored again rather than referred to.
MIN_SHARED_BYTES = 1000
#: Pages do not state when they were fetched; records carry a fixed date.
DATE = "2026-01-01T00:00:00Z"

RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


class ArchiveError(ValueError):
    """An archive that is cut short, malformed or altered."""


def digest_name(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None = None) -> bytes:
    """One gzip member; a revisit of page ``refers_to`` keeps the HTTP header but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": DATE,
        "WARC-Payload-Digest": digest_name(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if url is not None:
        fields["WARC-Target-URI"] = " ".join(url.split())
    if refers_to is not None:
        fields |= {
            "WARC-Refers-To": f"<urn:page:{refers_to}>",
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items()).encode()
    deflate = zlib.compressobj(6, zlib.DEFLATED, 31)
    return deflate.compress(VERSION + b"\r\n" + head + b"\r\n" + block + END) + deflate.flush()


def members(file: BinaryIO) -> Iterator[bytes]:
    """Inflate the gzip members of a file one after another."""
    data, inflate, parts = b"", zlib.decompressobj(31), []
    while data := data or file.read(CHUNK):
        try:
            parts.append(inflate.decompress(data))
        except zlib.error as error:
            raise ArchiveError(f"not a gzip member: {error}") from error
        data = b""
        if inflate.eof:
            yield b"".join(parts)
            data, inflate, parts = inflate.unused_data, zlib.decompressobj(31), []
    if any(parts):
        raise ArchiveError("the archive ends within a record")


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode().split("\r\n")[1:] if line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(member: bytes) -> tuple:
    """A record as a row of ``RECORDS``; the payload of a revisit is null.

    Raises ``ArchiveError`` if lengths or the payload's digest do not agree.
    """
    head, found, rest = member.partition(END)
    fields = _fields(head)
    length = int(fields.get("content-length", -1))
    if not head.startswith(b"WARC/") or not found or rest[length:] != END or length < 0:
        raise ArchiveError("the record's length does not match its header")
    http, _, payload = rest[:length].partition(END)
    size, digest = int(_fields(http).get("content-length", 0)), fields["warc-payload-digest"]
    revisit = fields["warc-type"] == "revisit"
    if not revisit and (len(payload) != size or digest_name(payload) != digest):
        raise ArchiveError(f"the payload of {fields['warc-record-id']} does not match its digest")
    return (
        _page(fields["warc-record-id"]), fields.get("warc-target-uri"), fields["warc-type"], _page(fields.get("warc-refers-to")),
        size, base64.b32decode(digest.removeprefix("sha1:")).hex(), None if revisit else payload,
    )


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, payload binary) and return the archives' paths and record counts.

    Of pages with equal payloads of at least ``MIN_SHARED_BYTES`` bytes, the one
    with the largest id holds the payload and the others refer to it.  A null
    payload is empty; pages with a null id hold their own payload.  ``folder`` is
    a URI or path that all executors share.  A retried task writes a file of its
    own, and the returned table, which is stored, names only those of the tasks
    that counted.
    """
    spark = pages.sparkSession
    ensure_checkpoint_dir(spark)
    payload = F.coalesce("payload", F.lit(b""))
    keyed = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumn(
        "digest", F.when((F.octet_length("payload") >= MIN_SHARED_BYTES) & F.col("page_id").isNotNull(), F.sha1("payload"))
    )
    holders = (
        keyed.where("digest IS NOT NULL").groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("copies"))
        .where("copies > 1").drop("copies")
    )
    rows = keyed.join(holders, "digest", "left").select(
        "page_id", "url", "payload", F.when(F.col("holder") != F.col("page_id"), F.col("holder")).alias("refers_to")
    )

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, path = fs.FileSystem.from_uri(f"{folder}/{uuid.uuid4().hex}.warc.gz")
        count, out = 0, None
        for batch in batches:
            for row in zip(*(batch[name] for name in ("page_id", "url", "payload", "refers_to")), strict=True):
                if out is None:
                    target.create_dir(path.rpartition("/")[0])
                    out = target.open_output_stream(path, compression=None)
                out.write(record(*(value.as_py() for value in row)))
                count += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{path.rpartition('/')[2]}"], "records": [count]})

    return rows.mapInArrow(written, "path string, records long").checkpoint()


def check_revisits(records: DataFrame) -> None:
    """Raise ``ArchiveError`` unless each revisit refers to a response with the digest and length that it states."""
    revisit = F.col("record_type") == "revisit"
    holder = F.when(revisit, F.col("refers_to")).otherwise(F.col("page_id")).alias("holder")
    payloads = records.groupBy(holder, "payload_digest", "payload_bytes").agg(
        F.max(revisit).alias("referred"), F.max(~revisit & F.col("page_id").isNotNull()).alias("held")
    )
    wrong = payloads.where("referred AND NOT held").first()
    if wrong:
        raise ArchiveError(f"page {wrong.holder} does not hold the payload {wrong.payload_digest} that others refer to")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives in ``path``, each with its count in ``records``, as a row of ``RECORDS``.

    The archives are read once at the call, to check the revisits, and again for the rows.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
        ])
        for batch in batches:
            for path, expected in zip(batch["path"].to_pylist(), batch["records"].to_pylist(), strict=True):
                source, name = fs.FileSystem.from_uri(path)
                rows, size, count = [], 0, 0
                with source.open_input_stream(name, compression=None) as file:
                    for member in members(file):
                        rows.append(parse_record(member))
                        size += len(member)
                        count += 1
                        if size >= 16 * CHUNK:
                            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True), schema.types)), schema=schema)
                            rows, size = [], 0
                if count != expected:
                    raise ArchiveError(f"{path} has {count} records instead of {expected}")
                if rows:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True), schema.types)), schema=schema)

    spread = archives.select("path", "records").repartition(max(1, archives.count()), "path")
    records = spread.mapInArrow(read, RECORDS)
    check_revisits(records)
    return records


def archived_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write all pages as archives beside the checkpoints, read them back and report each record."""
    folder = f"{ensure_checkpoint_dir(spark)}/warc-{uuid.uuid4().hex}"
    pages = read_table(spark, table_dir, "pages").select("page_id", "url", F.encode("html", "UTF-8").alias("payload"))
    return read_archives(write_archives(pages, folder)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )
