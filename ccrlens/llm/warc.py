"""Writes web pages as compressed WARC archives, and reads them back.

Pages are sorted by page_id, so the same table always gives the same files.
Tasks write under temporary names; once their job has ended, the files that its
result lists get their final names, and a manifest of them completes the
archive. Files that lost or repeated tasks left behind are in no manifest.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ..sources.workspace import run_folder
from .tables import stored, table

#: Compressed bytes after which a file is closed and the next one begun.
FILE_BYTES = 1 << 30
#: Shorter payloads are stored each time they occur.
LEAST_REVISIT_BYTES = 100
#: Bytes of records that a reader hands on at once.
BATCH_BYTES = 4 << 20
#: Capture time of pages, which the table doesn't hold.
CAPTURED = "1970-01-01T00:00:00Z"

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long"
_FILE = "name string, temporary string, records long, bytes long"


def _place(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, and the folder's path there."""
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _member(kind: str, record_id: str, fields: dict[str, str | None], block: bytes) -> bytes:
    """One record, compressed by itself."""
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": CAPTURED,
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        **fields,
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    packer = zlib.compressobj(wbits=31)
    return packer.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def page_record(record_id: str, url: str | None, payload: bytes, first: int | None) -> bytes:
    """A response with its payload, or a revisit of the page ``first`` that holds the same one."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Target-URI": None if url is None else quote(url, safe=":/?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "WARC-Refers-To": None if first is None else f"<urn:page:{first}>",
        "WARC-Profile": None if first is None else _PROFILE,
        "Content-Type": "application/http; msgtype=response",
    }
    return _member("response" if first is None else "revisit", record_id, fields, http + (payload if first is None else b""))


class _Roller:
    """Writes records into files of bounded compressed size, under temporary names."""

    def __init__(self, folder: str, most: int) -> None:
        self.files, self.folder = _place(folder)
        self.most, self.part, self.count, self.stream = most, TaskContext.get().partitionId(), 0, None

    def add(self, record: bytes) -> Iterator[pa.RecordBatch]:
        if self.stream is None:
            self.name = f"pages-{self.part:06d}-{self.count:05d}.warc.gz"
            self.temporary = f"_temporary-{uuid.uuid4().hex}"
            self.files.create_dir(self.folder)
            self.stream = self.files.open_output_stream(f"{self.folder}/{self.temporary}", compression=None)
            about = {"WARC-Filename": self.name, "Content-Type": "application/warc-fields"}
            first = _member("warcinfo", f"urn:archive:{self.name}", about, b"format: WARC File Format 1.1\r\n")
            self.stream.write(first)
            self.records, self.size = 0, len(first)
        self.stream.write(record)
        self.records, self.size = self.records + 1, self.size + len(record)
        if self.size >= self.most:
            yield from self.close()

    def close(self) -> Iterator[pa.RecordBatch]:
        if self.stream is not None:
            self.stream.close()
            self.stream, self.count = None, self.count + 1
            yield pa.RecordBatch.from_pylist([{"name": self.name, "temporary": self.temporary, "records": self.records, "bytes": self.size}])


def _revisits(pages: DataFrame) -> DataFrame:
    """(page_id, digest, first) of the pages whose payload a page with a smaller page_id holds."""
    digests = pages.select("page_id", F.sha2("html", 256).alias("digest"), F.octet_length("html").alias("size"))
    digests = stored(digests.where(F.col("size") >= LEAST_REVISIT_BYTES).drop("size"), "page-digests")
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("pages"))
    return digests.join(firsts.where("pages > 1").drop("pages"), "digest").where("page_id > first").distinct()


def write_archives(pages: DataFrame, folder: str, most: int = FILE_BYTES) -> DataFrame:
    """Write one record for each row of ``pages`` into WARC files under ``folder``; returns the manifest.

    Of the rows with equal payloads, the one with the smallest page_id is a
    response and the others revisit it, unless the payload is shorter than
    LEAST_REVISIT_BYTES. A null html is an empty payload, and a null url leaves
    out the target. Rows without page_id are always responses. Repeated rows
    with the smallest page_id are all responses. Other columns are ignored.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string").alias("url"), html.alias("html"))
    revisits = stored(_revisits(pages), "revisits")
    # The decision on a page travels to the same partition and sorts before it, so that pages are moved only once.
    rows = pages.unionByName(revisits, allowMissingColumns=True).repartitionByRange("page_id")
    rows = rows.sortWithinPartitions("page_id", F.col("first").asc_nulls_last(), "url", "html")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roller = _Roller(folder, most)
        last, firsts, again = None, {}, 0
        for number, (page_id, url, html, digest, first) in enumerate(r for b in batches for r in zip(*(c.to_pylist() for c in b.columns), strict=True)):
            if page_id != last:
                last, firsts, again = page_id, {}, 0
            if html is None:
                firsts[digest] = first
                continue
            payload, again = html.encode(), again + 1
            if page_id is None:
                name = f"urn:page::{roller.part}-{number}"
            else:
                name = f"urn:page:{page_id}" + (f":{again}" if again > 1 else "")
            yield from roller.add(page_record(name, url, payload, firsts.get(hashlib.sha256(payload).hexdigest()) if firsts else None))
        yield from roller.close()

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _place(folder)
        for batch in batches:
            for row in batch.to_pylist():
                if files.get_file_info(f"{path}/{row['temporary']}").type != fs.FileType.NotFound:  # else a repeated task finds its work done
                    files.move(f"{path}/{row['temporary']}", f"{path}/{row['name']}")
            yield batch

    columns = rows.select("page_id", "url", "html", "digest", "first")
    written = stored(columns.mapInArrow(write, _FILE), "warc-files")
    written.mapInArrow(publish, _FILE).drop("temporary").write.parquet(f"{folder}/manifest")
    return manifest_of(pages.sparkSession, folder)


def manifest_of(spark: SparkSession, folder: str) -> DataFrame:
    """(name, records, bytes) of the files of a complete archive."""
    return spark.read.parquet(f"{folder}/manifest")


def _members(stream: pa.NativeFile) -> Iterator[bytes]:
    """The records of an archive file, one at a time."""
    data, unpack, parts = stream.read(1 << 20), zlib.decompressobj(wbits=31), []
    while data:
        parts.append(unpack.decompress(data))
        data = unpack.unused_data or stream.read(1 << 20)
        if unpack.eof:
            yield b"".join(parts)
            unpack, parts = zlib.decompressobj(wbits=31), []
    if parts:
        raise ValueError("the archive ends within a record")


def parse_record(record: bytes) -> dict[str, object] | None:
    """The page that a record stands for; None for records about the archive itself."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    if fields["WARC-Type"] not in ("response", "revisit"):
        return None
    block = block[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(next(x for x in http.split(b"\r\n") if x.startswith(b"Content-Length: ")).split()[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    whole = fields["WARC-Type"] == "response"
    if f"sha256:{hashlib.sha256(block).hexdigest()}" != fields["WARC-Block-Digest"] or whole and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"{fields['WARC-Record-ID']} doesn't match its digest")
    number = fields["WARC-Record-ID"].split(":")[2].rstrip(">")
    first = fields.get("WARC-Refers-To")
    return {
        "page_id": int(number) if number else None,
        "url": unquote(fields["WARC-Target-URI"]) if "WARC-Target-URI" in fields else None,
        "record_type": fields["WARC-Type"],
        "payload": payload if whole else None,
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": None if first is None else int(first.split(":")[2].rstrip(">")),
    }


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page record of the archive that ``write_archives`` left in ``folder``, checked against its digests.

    A revisit has no payload of its own, but the size and digest of the page it refers to.
    """
    manifest = manifest_of(spark, folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _place(folder)
        for name in (x for batch in batches for x in batch.column(0).to_pylist()):
            rows, size = [], 0
            with files.open_input_stream(f"{path}/{name}", compression=None) as stream:
                for record in _members(stream):
                    if row := parse_record(record):
                        rows.append(row)
                        size += len(record)
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = to_arrow_schema(StructType.fromDDL(_RECORD))
    return manifest.select("name").repartition(max(1, manifest.count())).mapInArrow(read, _RECORD)


def page_archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, and return what the archives say of each."""
    place = run_folder(spark, "warc")
    write_archives(table(spark, folder, "pages"), place)
    return read_archives(spark, place).drop("payload", "url")
