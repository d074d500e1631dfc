"""WARC archives as a Spark data source, read and written in parallel.

``register(spark)`` adds the format ``warc``. Each record is a gzip member of
its own. Reading plans one partition for each file, parses a record's headers
first and skips the payloads of records that filters rule out. Archives of other
programs are read too; where their records state no compressed length, skipped
payloads are inflated but not kept.
"""

from __future__ import annotations

import gzip
import io
import posixpath
import re
import struct
import sys
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, EqualTo, InputPartition, WriterCommitMessage

from starloom.llm.tables import read_table, stored
from starloom.runtime import new_run_dir

SCHEMA = "record_id string, record_type string, target_uri string, payload_digest string, refers_to string, " \
         "payload_bytes long, payload binary"
# Columns whose values stand in a record's WARC headers.
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To"}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "1970-01-01T00:00:00Z"  # the input has no capture time
REVISIT_BYTES = 100
BATCH_BYTES = 8 << 20
HEAD_BYTES = 4096  # inflated to see whether a record is wanted
# A gzip header with the extra field "sl": the member's length, compressed and not.
MEMBER = struct.Struct("<16sII")
MEMBER_START = b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H2sH", 12, b"sl", 8)
TRAILER = struct.Struct("<II")
CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n")


@dataclass
class ArchiveFile(InputPartition):
    path: str


@dataclass
class Written(WriterCommitMessage):
    temporary: str | None
    final: str | None


def one_line(value: str | None) -> str:
    return (value or "").replace("\r", " ").replace("\n", " ")


def gzip_member(data: bytes) -> bytes:
    """``data`` as a gzip member that states its own length, so that readers can pass over it."""
    deflate = zlib.compressobj(1, zlib.DEFLATED, -zlib.MAX_WBITS)
    body = deflate.compress(data) + deflate.flush()
    return (MEMBER.pack(MEMBER_START, MEMBER.size + len(body) + TRAILER.size, len(data)) + body
            + TRAILER.pack(zlib.crc32(data), len(data)))


def record(row) -> bytes:
    """A record as one gzip member: WARC headers, HTTP headers and, unless it is a revisit, the payload."""
    payload = bytes(row["payload"] or b"")
    http = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % row["payload_bytes"]
    block = http if row["record_type"] == "revisit" else http + payload
    head = {name: one_line(row[column]) for column, name in HEADERS.items() if row[column] is not None}
    head |= {"WARC-Date": DATE, "Content-Type": "application/http; msgtype=response"}
    if row["record_type"] == "revisit":
        head["WARC-Profile"] = REVISIT_PROFILE
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return gzip_member(f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n")


def parse_headers(stream: BinaryIO, limit: int = sys.maxsize) -> tuple[dict[str, str], int]:
    """The headers up to the next empty line, or to ``limit`` bytes on, and the number of bytes read.

    Lines that aren't UTF-8 are read as Latin-1; an indented line continues the one before it.
    """
    headers, name, size = {}, "", 0
    while line := stream.readline(limit - size):
        size += len(line)
        if not line.strip():
            break
        try:
            text = line.decode()
        except UnicodeDecodeError:
            text = line.decode("latin-1")
        if text[0] in " \t" and name:
            headers[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            headers[name] = value.strip()
    return headers, size


def joined_chunks(body: bytes) -> bytes:
    """The content of a chunked HTTP body; one that was stored without its chunk sizes stays as it is."""
    parts, at = [], 0
    while found := CHUNK_SIZE.match(body, at):
        size = int(found[1], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[found.end():found.end() + size])
        at = found.end() + size + 2
    return b"".join(parts) if parts and at >= len(body) else body


def header_values(head: dict[str, str]) -> dict[str, str | None]:
    return {column: head.get(name.lower()) for column, name in HEADERS.items()}


def matches(values: dict[str, str | None], wanted: dict[str, object]) -> bool:
    return all(values[column] == value for column, value in wanted.items())


def records(stream: BinaryIO, wanted: dict[str, object], payloads: bool) -> Iterator[tuple]:
    """The records whose header columns equal ``wanted``; the payloads of all others are skipped.

    The payload of an HTTP message is its body without chunk sizes; that of any
    other record is its whole block. A revisit has none, and its size is the one
    that its HTTP headers state, or NULL.
    """
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        head, _ = parse_headers(stream)
        values = header_values(head)
        left = int(head.get("content-length", 0))
        if not matches(values, wanted):
            stream.seek(left, 1)
            continue
        http = {}
        if head.get("content-type", "").lower().startswith("application/http"):
            left -= len(stream.readline(left))
            http, size = parse_headers(stream, left)
            left -= size
        chunked = "chunked" in http.get("transfer-encoding", "").lower()
        if values["record_type"] == "revisit":
            stated = http.get("content-length", "")
            stream.seek(left, 1)
            yield *values.values(), int(stated) if stated.isdecimal() else None, None
        elif payloads or chunked:
            payload = joined_chunks(stream.read(left)) if chunked else stream.read(left)
            yield *values.values(), len(payload), payload if payloads else None
        else:
            stream.seek(left, 1)
            yield *values.values(), left, None


def archive_streams(file: BinaryIO, wanted: dict[str, object]) -> Iterator[BinaryIO]:
    """The inflated content of an archive, a stream for each gzip member that states its length.

    Such a member is inflated only as far as its headers if ``wanted`` rules it
    out. From the first member that states no length, the rest is one stream.
    """
    while start := file.read(MEMBER.size):
        if not start.startswith(MEMBER_START) or len(start) < MEMBER.size:
            file.seek(-len(start), 1)
            yield gzip.open(file)
            return
        _, length, _ = MEMBER.unpack(start)
        data = start + file.read(length - len(start))
        inflate = zlib.decompressobj(zlib.MAX_WBITS | 16)
        text = inflate.decompress(data, HEAD_BYTES) if wanted else b""
        if b"\r\n\r\n" in text:
            head, _ = parse_headers(io.BytesIO(text[text.index(b"\n") + 1:]))
            if not matches(header_values(head), wanted):
                continue
        yield io.BytesIO(text + inflate.decompress(inflate.unconsumed_tail if wanted else data))


def file_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it; Hadoop's names for S3 are known too."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", path))


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.payloads = options.get("payloads", "true").lower() == "true"
        self.wanted: dict[str, object] = {}

    def pushFilters(self, filters):
        """Equality on a header column is checked before a payload is read; the rest is left to Spark."""
        for condition in filters:
            if isinstance(condition, EqualTo) and condition.attribute[0] in HEADERS and len(condition.attribute) == 1:
                self.wanted.setdefault(condition.attribute[0], condition.value)
            yield condition

    def partitions(self) -> list[ArchiveFile]:
        store, root = file_store(self.path)
        found = store.get_file_info(fs.FileSelector(root, allow_not_found=True))
        return [ArchiveFile(file.path) for file in found if file.path.endswith(".warc.gz")] or [ArchiveFile("")]

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        store, _ = file_store(self.path)
        schema = pa.schema([*((column, pa.string()) for column in HEADERS),
                            ("payload_bytes", pa.int64()), ("payload", pa.binary())])
        rows, size = [], 0
        with io.BufferedReader(store.open_input_file(partition.path), BATCH_BYTES) as file:
            for row in chain.from_iterable(records(stream, self.wanted, self.payloads)
                                           for stream in archive_streams(file, self.wanted)):
                rows.append(row)
                size += len(row[-1] or b"")
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), schema.types)), schema=schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), schema.types)), schema=schema)


class WarcWriter(DataSourceWriter):
    """One file for each task, renamed once the whole job has succeeded."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]

    def write(self, rows) -> Written:
        store, root = file_store(self.path)
        store.create_dir(root)
        name = uuid.uuid4().hex
        temporary = posixpath.join(root, f"{name}.tmp")
        with store.open_output_stream(temporary, compression=None) as file:
            for row in rows:
                file.write(record(row))
        return Written(temporary, posixpath.join(root, f"{name}.warc.gz"))

    def commit(self, messages) -> None:
        store, _ = file_store(self.path)
        for message in filter(None, messages):
            store.move(message.temporary, message.final)

    def abort(self, messages) -> None:
        store, _ = file_store(self.path)
        for message in filter(None, messages):
            store.delete_file(message.temporary)


class WarcDataSource(DataSource):
    """Options: ``path`` (a folder) and ``payloads`` (false: read headers only)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> DataSourceWriter:
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to the session and let filters reach it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def archive_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                    html_col: str = "html") -> DataFrame:
    """A record for each page; pages that repeat an earlier payload become revisits.

    Of the pages with equal payloads of at least REVISIT_BYTES, one with the
    smallest id is the response. NULL payloads count as empty and NULL ids as
    larger than any other; rows that repeat an id are records of their own, and
    all of them are responses if their id is the smallest.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("string").alias("record_id"), F.col(id_col).cast("long").alias("id"),
                        F.col(url_col).alias("target_uri"), payload.alias("payload"),
                        F.sha2(payload, 256).alias("payload_digest"),
                        F.octet_length(payload).cast("long").alias("payload_bytes"))
    repeated = (rows.where(F.col("payload_bytes") >= REVISIT_BYTES).groupBy("payload_digest")
                .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    # Stored, so that Spark can split the join where one payload has very many pages.
    joined = rows.join(stored(repeated, "repeated-payloads"), "payload_digest", "left")
    revisit = F.coalesce(~F.col("first").eqNullSafe(F.col("id")) & F.col("first").isNotNull(), F.lit(False))
    return joined.select(
        "record_id", F.when(revisit, "revisit").otherwise("response").alias("record_type"), "target_uri",
        "payload_digest", F.when(revisit, F.col("first").cast("string")).alias("refers_to"), "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives, read them back, and describe each record.

    A response is measured by the payload read; a revisit by its headers.
    """
    register(spark)
    path = new_run_dir(spark, "warc")
    pages = read_table(spark, folder, "pages")
    archive_records(pages).write.format("warc").mode("append").save(path)
    read = spark.read.format("warc").load(path)
    payload = F.col("payload")
    return read.select(
        F.col("record_id").cast("long").alias("page_id"),
        F.coalesce(F.octet_length(payload).cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2(payload, 256), "payload_digest").alias("payload_digest"),
        "record_type", F.col("refers_to").cast("long").alias("refers_to"))
