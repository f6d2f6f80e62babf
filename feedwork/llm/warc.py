"""Web archives (WARC files) as a Spark data source.

``spark.read.format("warc").load(folder)`` gives a row per record. Archives
are planned in partitions of whole files. A record's headers are parsed
first; filters on the record type and on header columns are applied to them,
and a payload is only decoded if its record passed and the ``payload`` column
was asked for (give the reader a schema without it to leave it out).

``frame.write.format("warc").save(folder)`` writes archives of a bounded size,
each record compressed by itself. The compressed length stands in the
record's gzip header, so that a reader can step over a payload without
decompressing it. Such files are ordinary .warc.gz files to other tools, and
files of other tools are read too.
"""

from __future__ import annotations

import base64
import binascii
import datetime as dt
import re
import struct
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition,
                                    IsNotNull, IsNull, Not, StringContains, StringEndsWith, StringStartsWith, WriterCommitMessage)
from pyspark.sql.types import StructType

from feedwork.session import new_run_dir
from feedwork.sources.tables import read_table

# Columns and the headers they come from.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload_bytes long, payload binary"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Equal payloads of at least so many bytes are stored once.
LEAST_SHARED_BYTES = 1000
# An archive is closed once it has so many bytes.
FILE_BYTES = 256 << 20
# Small archives are read by one task up to so many bytes, and handed on in such batches.
PARTITION_BYTES = 128 << 20
BATCH_BYTES = 8 << 20
CHUNK = 1 << 16
LISTING = "_archives"


def located(path: str) -> tuple[fs.FileSystem, str]:
    """A folder's file system, shared by all workers, and its path there."""
    if path.startswith("file:"):
        path = "file://" + path.removeprefix("file:").removeprefix("//")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def hex_digest(value: str | None) -> str | None:
    """A header's SHA-1 in lower-case hexadecimal digits; others as given."""
    digits = (value or "").removeprefix("sha1:")
    if len(digits) == 32:
        try:
            return base64.b32decode(digits.upper()).hex()
        except binascii.Error:
            return value
    return digits.lower() if re.fullmatch("[0-9A-Fa-f]{40}", digits) else value


# -- records ------------------------------------------------------------------

class Member:
    """A record that is a gzip member, decompressed only as far as it is read.

    ``behind`` is what was read of the file beyond it. With the member's length
    known, :meth:`skip` moves on without decompressing the rest.
    """

    def __init__(self, file, behind: bytes):
        self.file = file
        head = behind + file.read(max(0, CHUNK - len(behind)))
        self.start = file.tell() - len(head)
        self.size = member_size(head)
        self.decoder = zlib.decompressobj(31)
        self.left = head
        self.text = b""

    def more(self) -> bool:
        data = self.left or self.file.read(CHUNK)
        if self.decoder.eof or not data:
            return False
        self.text += self.decoder.decompress(data, CHUNK)
        self.left = self.decoder.unconsumed_tail or self.decoder.unused_data
        return True

    def take(self, n: int) -> bytes:
        parts, held = [self.text], len(self.text)
        self.text = b""
        while held < n and self.more():
            parts.append(self.text)
            held += len(self.text)
            self.text = b""
        data = b"".join(parts)
        self.text = data[n:]
        return data[:n]

    def skip(self) -> bytes:
        """Go to the next record; returns what has been read of it."""
        if self.size:
            self.file.seek(self.start + self.size)
            return b""
        while not self.decoder.eof and self.more():
            self.text = b""
        return self.left


def member_size(head: bytes) -> int | None:
    """The length in bytes that a gzip header states in its "sl" field."""
    if len(head) < 12 or not head[3] & 4:
        return None
    extra, at = head[12 : 12 + struct.unpack_from("<H", head, 10)[0]], 0
    while at + 4 <= len(extra):
        name, size = extra[at : at + 2], struct.unpack_from("<H", extra, at + 2)[0]
        if name == b"sl" and size == 8:
            return struct.unpack_from("<I", extra, at + 4)[0] or None
        at += 4 + size
    return None


class Plain:
    """A record of a file that isn't compressed."""

    def __init__(self, file, behind: bytes):
        self.file = file
        self.text = behind
        self.end: int | None = None

    def more(self) -> bool:
        data = self.file.read(CHUNK)
        self.text += data
        return bool(data)

    def take(self, n: int) -> bytes:
        if len(self.text) < n:
            self.text += self.file.read(n - len(self.text))
        data, self.text = self.text[:n], self.text[n:]
        return data

    def skip(self) -> bytes:
        if self.end is not None:
            self.file.seek(self.end)
            return b""
        return self.text


def fields(head: bytes) -> dict[str, str]:
    """Header lines by lower-case name; folded lines are joined."""
    lines = re.sub(rb"\r?\n[ \t]+", b" ", head).decode("utf-8", "replace").splitlines()
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}


def read_head(record: Member | Plain) -> bytes | None:
    """The record's lines up to the first empty one; null at the file's end."""
    while (end := re.search(rb"\r?\n\r?\n", record.text.lstrip(b"\r\n"))) is None:
        if not record.more():
            return None
    lead = len(record.text) - len(record.text.lstrip(b"\r\n"))
    return record.take(lead + end.end()).lstrip(b"\r\n")


def http_parts(block: bytes) -> tuple[dict[str, str], bytes]:
    """An HTTP message's headers and its body."""
    end = re.search(rb"\r?\n\r?\n", block)
    return (fields(block[: end.start()]), block[end.end() :]) if end else (fields(block), b"")


def records(file, compressed: bool, wanted, payloads: bool) -> Iterator[dict]:
    """The records of one archive that ``wanted`` accepts by their header
    columns, with payloads if asked for. An HTTP response's payload is its
    body; a revisit's length is the one its HTTP headers state."""
    behind = b""
    while True:
        if compressed and not behind and not (behind := file.read(CHUNK)):
            return
        record = (Member if compressed else Plain)(file, behind)
        head = read_head(record)
        if head is None:
            return
        named = fields(head)
        length = int(named.get("content-length", 0))
        if not compressed:
            record.end = file.tell() - len(record.text) + length
        row = {column: named.get(header.lower()) for column, header in HEADERS.items()}
        row["payload_digest"] = hex_digest(row["payload_digest"])
        if wanted(row):
            row |= {"payload": None, "payload_bytes": length}
            if "application/http" in named.get("content-type", ""):
                if payloads and row["record_type"] != "revisit":
                    row["payload"] = http_parts(record.take(length))[1]
                    row["payload_bytes"] = len(row["payload"])
                else:
                    start = read_head(record)
                    stated = fields(start or b"").get("content-length", "")
                    rest = length - len(start or b"")
                    row["payload_bytes"] = int(stated) if stated.isdigit() else None if row["record_type"] == "revisit" else rest
            elif payloads:
                row["payload"] = record.take(length)
            yield row
        behind = record.skip()


# -- reading ------------------------------------------------------------------

def as_test(given: Filter):
    """A filter on a header column as a function of the row, or null if it
    can't be answered from the headers."""
    if isinstance(given, Not):
        inner = as_test(given.child)
        # Like SQL, neither a comparison with null nor its negation holds.
        return inner and (lambda row: (isinstance(given.child, (IsNull, IsNotNull)) or row[given.child.attribute[0]] is not None) and not inner(row))
    if len(given.attribute) != 1 or given.attribute[0] not in HEADERS:
        return None
    column = given.attribute[0]
    known = {
        EqualTo: lambda value: value == given.value,
        In: lambda value: value in given.value,
        StringStartsWith: lambda value: value.startswith(given.value),
        StringEndsWith: lambda value: value.endswith(given.value),
        StringContains: lambda value: given.value in value,
        IsNotNull: lambda value: True,
    }.get(type(given))
    if isinstance(given, IsNull):
        return lambda row: row[column] is None
    return known and (lambda row: row[column] is not None and known(row[column]))


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path = path
        self.schema = schema
        self.filters: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for given in filters:
            if as_test(given):
                self.filters.append(given)
            else:
                yield given

    def partitions(self) -> list[InputPartition]:
        """Whole archives, small ones together. A folder that this source wrote
        lists its archives; of others all files named .warc or .warc.gz count."""
        system, folder = located(self.path)
        if system.get_file_info(f"{folder}/{LISTING}").type == fs.FileType.File:
            names = system.open_input_stream(f"{folder}/{LISTING}").read().decode().splitlines()
            found = system.get_file_info([f"{folder}/{name}" for name in names])
        else:
            one = system.get_file_info(folder)
            inside = [one] if one.is_file else system.get_file_info(fs.FileSelector(folder, recursive=True))
            found = [f for f in inside if f.is_file and f.path.endswith((".warc", ".warc.gz"))]
        groups, held = [], PARTITION_BYTES
        for file in sorted(found, key=lambda f: f.path):
            if held + file.size > PARTITION_BYTES:
                groups.append([])
                held = 0
            groups[-1].append(file.path)
            held += file.size
        return [InputPartition(group) for group in groups] or [InputPartition([])]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        system, _ = located(self.path)
        tests = [as_test(given) for given in self.filters]
        names = self.schema.names
        types = {name: pa.string() for name in HEADERS} | {"payload_bytes": pa.int64(), "payload": pa.binary()}
        held, size = [], 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([row[n] for row in held], types[n]) for n in names], names)

        for path in partition.value:
            with system.open_input_file(path) as file:
                for row in records(file, path.endswith(".gz"), lambda row: all(test(row) for test in tests), "payload" in names):
                    held.append(row)
                    size += len(row["payload"] or b"") + 200
                    if size >= BATCH_BYTES:
                        yield batch()
                        held, size = [], 0
        if held:
            yield batch()


# -- writing ------------------------------------------------------------------

def clean(value: str) -> str:
    """A header value without line breaks."""
    return re.sub(r"[\r\n]", lambda c: f"%{ord(c[0]):02X}", value)


def archived(row: dict) -> bytes:
    """A row as a gzip member. A revisit keeps the HTTP headers and leaves the
    payload out."""
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    revisit = row["record_type"] == "revisit"
    block = http if revisit else http + payload
    own = row | {"payload_digest": row["payload_digest"] and "sha1:" + base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()}
    lines = ["WARC/1.1", *(f"{header}: {clean(own[column])}" for column, header in HEADERS.items() if own[column] is not None)]
    lines += [f"WARC-Profile: {SAME_PAYLOAD}"] * revisit
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    text = "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    packer = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = packer.compress(text) + packer.flush()
    end = struct.pack("<II", zlib.crc32(text), len(text) % 2**32)
    size = 24 + len(body) + len(end)
    # Magic number, deflate, a field of its own; the field holds both lengths if they fit.
    extra = b"sl" + struct.pack("<HII", 8, size if size < 2**32 else 0, len(text) % 2**32)
    return b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H", len(extra)) + extra + body + end


class Written(WriterCommitMessage):
    def __init__(self, names: list[str]):
        self.names = names


class WarcWriter(DataSourceArrowWriter):
    """Every task writes archives under names of its own; those of tasks that
    were lost or repeated are never listed."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, folder = located(self.path)
        system.create_dir(folder, recursive=True)
        names, file = [], None
        for batch in iterator:
            for start in range(0, len(batch), 256):
                for row in batch.slice(start, 256).to_pylist():
                    if file is None or file.tell() >= FILE_BYTES:
                        if file:
                            file.close()
                        names.append(f"{uuid.uuid4().hex}.warc.gz")
                        file = system.open_output_stream(f"{folder}/{names[-1]}", compression=None)
                    file.write(archived(row))
        if file:
            file.close()
        return Written(names)

    def commit(self, messages: list[Written | None]) -> None:
        system, folder = located(self.path)
        system.create_dir(folder, recursive=True)
        with system.open_output_stream(f"{folder}/{LISTING}", compression=None) as file:
            file.write("".join(f"{name}\n" for message in messages if message for name in message.names).encode())


class WarcSource(DataSource):
    """The ``warc`` format."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def use_archives(spark: SparkSession) -> None:
    """Make the ``warc`` format known to a session."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


# -- archives of pages ----------------------------------------------------------

def page_records(pages: DataFrame, date: dt.datetime | None = None) -> DataFrame:
    """Rows for the ``warc`` format from page_id, url and html.

    Of pages with equal payloads of 1000 bytes or more, the one with the largest
    page_id is a response and the others revisit it. A null html is an empty
    payload. Pages without an id never stand for others; rows that repeat the
    largest id are responses each.
    """
    text = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    given = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), text.alias("payload"))
    given = given.withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "digest": F.sha1("payload")})
    # One row for each payload that several pages have, made without moving any payload.
    shared = given.filter(F.col("payload_bytes") >= LEAST_SHARED_BYTES).groupBy(F.col("digest").alias("same")).agg(
        F.max("page_id").alias("kept"), F.count("*").alias("pages")).filter("pages > 1 and kept is not null").drop("pages")
    revisit = F.coalesce(F.col("kept") != F.coalesce("page_id", F.lit(-1)), F.lit(False))
    name = lambda id: F.concat(F.lit("<urn:page:"), F.coalesce(id.cast("string"), F.lit("")), F.lit(">"))
    time = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    return given.join(shared, F.col("digest") == F.col("same"), "left").select(
        name(F.col("page_id")).alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"), F.lit(time).alias("date"), F.when(revisit, name(F.col("kept"))).alias("refers_to"),
        F.col("digest").alias("payload_digest"), "payload_bytes", F.when(~revisit, F.col("payload")).alias("payload"))


def archive_pages(pages: DataFrame, folder: str) -> None:
    """Write pages to archives in ``folder``."""
    use_archives(pages.sparkSession)
    page_records(pages).write.format("warc").mode("append").save(folder)


def page_id(record: str) -> Column:
    return F.regexp_extract(record, "<urn:page:(-?[0-9]*)>", 1).try_cast("long")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to archives and read back: the payload's length and
    digest, and which other page a revisit stands for. Responses' digests are
    made anew from their payloads; revisits are read without any payload."""
    folder = new_run_dir(spark, "page_archives")
    archive_pages(read_table(spark, tables_dir, "pages"), folder)
    responses = spark.read.format("warc").load(folder).filter("record_type = 'response'").withColumn("payload_digest", F.sha1("payload")).drop("payload")
    light = StructType([field for field in responses.schema if field.name != "payload"])
    revisits = spark.read.format("warc").schema(light).load(folder).filter("record_type = 'revisit'")
    return responses.unionByName(revisits).select(
        page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page_id("refers_to").alias("refers_to"))
