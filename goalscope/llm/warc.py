"""WARC archives as a Spark data source.

``write_pages`` stores pages as gzip-compressed WARC records and
``read_archives`` reads such files.  Each record is a gzip member of its own
whose header says how long the member is.  A reader therefore decompresses only
the start of a member, parses the record's header, and jumps to the next member
unless the header matches the filters and the payload is wanted.  Members of
other writers lack that length; they are decompressed to their end.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from goalscope.llm.tables import read_table
from goalscope.session import shared_output_dir

#: A new archive begins once one holds this many compressed bytes.
ARCHIVE_BYTES = 256 * 1024 * 1024
#: Small archives are read together up to this many bytes in one task.
TASK_BYTES = 64 * 1024 * 1024
#: Payloads shorter than this are stored again instead of referring to an equal one.
SHORTEST_REVISIT = 1000

RECORD_DDL = "record_type string, record_id string, target_uri string, refers_to string, payload_digest string, headers map<string,string>, payload binary"
#: Columns that are plain header fields, so a filter on them is decided before the payload is touched.
HEADER_FIELDS = {
    "record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest",
}
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PAGE_DDL = "page_id long, url string, payload binary, payload_sha1 string, refers_to long"


def page_record_id(page_id: int) -> str:
    """The same id for the same page in every run."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, str(page_id))}>"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def _member(data: bytes) -> bytes:
    """A gzip member with its own compressed length in the extra field ``SL``."""
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(data) + packer.flush()
    length = 10 + 2 + 8 + len(body) + 8
    extra = b"SL" + struct.pack("<HI", 4, length)
    return b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H", len(extra)) + extra + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


def _record(fields: dict[str, str | None], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{k}: {' '.join(str(v).split())}" for k, v in fields.items() if v is not None), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _page_record(page_id: int, url: str | None, payload: bytes, sha1: str, refers_to: int | None) -> bytes:
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": page_record_id(page_id),
        "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": url, "Page-ID": str(page_id), "WARC-Payload-Digest": f"sha1:{sha1}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is None:
        return _record(fields, HTTP_HEAD + payload)
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    return _record(fields | {"WARC-Profile": profile, "WARC-Refers-To": page_record_id(refers_to), "Refers-To-Page-ID": str(refers_to)}, HTTP_HEAD)


@dataclass
class Written(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Each attempt of a task writes files of its own; those of failed attempts never get their final name."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        system, folder = _open(self.path)
        system.create_dir(folder, recursive=True)
        names, out, size = [], None, 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    names.append(f"pages-{uuid.uuid4().hex}.warc.gz")
                    out, size = system.open_output_stream(f"{folder}/{names[-1]}.part", compression=None), 0
                    size += out.write(_member(_record({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": "1970-01-01T00:00:00Z", "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n")))
                size += out.write(_member(_page_record(row["page_id"], row["url"], row["payload"] or b"", row["payload_sha1"], row["refers_to"])))
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        return Written(names)

    def commit(self, messages: list[Written | None]) -> None:
        system, folder = _open(self.path)
        for name in (name for message in messages if message for name in message.names):
            system.move(f"{folder}/{name}.part", f"{folder}/{name}")

    def abort(self, messages: list[Written | None]) -> None:
        system, folder = _open(self.path)
        for name in (name for message in messages if message for name in message.names):
            system.delete_file(f"{folder}/{name}.part")


@dataclass
class Archives(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    """Tasks get whole archives, small ones together.  Equality filters on header fields are decided here."""

    def __init__(self, path: str, columns: list[str]):
        self.path, self.columns = path.rstrip("/"), columns
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for one in filters:
            name = one.attribute[0] if isinstance(one, EqualTo | In) and len(one.attribute) == 1 else None
            if name in HEADER_FIELDS:
                values = {one.value} if isinstance(one, EqualTo) else set(one.value)
                self.wanted[HEADER_FIELDS[name]] = self.wanted.get(HEADER_FIELDS[name], values) & values
            else:
                yield one

    def partitions(self) -> list[Archives]:
        system, folder = _open(self.path)
        found = system.get_file_info(fs.FileSelector(folder, recursive=True, allow_not_found=False))
        tasks, size = [Archives([])], 0
        for info in sorted((x for x in found if x.path.endswith((".warc.gz", ".warc"))), key=lambda x: x.path):
            if tasks[-1].paths and size + info.size > TASK_BYTES:
                tasks.append(Archives([]))
                size = 0
            tasks[-1].paths.append(info.path)
            size += info.size
        return tasks

    def read(self, partition: Archives) -> Iterator[pa.RecordBatch]:
        system, _ = _open(self.path)
        rows, size = [], 0
        for path in partition.paths:
            with system.open_input_file(path) as file:
                for headers, payload in records(file, self.wanted, "payload" in self.columns):
                    rows.append({name: headers.get(field) for name, field in HEADER_FIELDS.items()} | {"headers": list(headers.items()), "payload": payload})
                    size += len(payload or b"") + 1000
                    if size > 8_000_000:
                        yield self._batch(rows)
                        rows, size = [], 0
        if rows:
            yield self._batch(rows)

    def _batch(self, rows: list[dict]) -> pa.RecordBatch:
        kinds = {"headers": pa.map_(pa.string(), pa.string()), "payload": pa.binary()}
        return pa.RecordBatch.from_arrays([pa.array([row[c] for row in rows], kinds.get(c, pa.string())) for c in self.columns], self.columns)


def _parse_headers(head: bytes) -> dict[str, str]:
    return {k.strip(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:]) if k}


def _matches(headers: dict[str, str], wanted: dict[str, set]) -> bool:
    return all(headers.get(field) in values for field, values in wanted.items())


def _payload(headers: dict[str, str], block: bytes) -> bytes:
    """A record's payload: for HTTP messages what follows their own header."""
    return block.partition(b"\r\n\r\n")[2] if headers.get("Content-Type", "").startswith("application/http") else block


def records(file, wanted: dict[str, set], with_payload: bool) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Headers, and if asked for payloads, of an archive's records whose header fields have the wanted values."""
    size = file.size()
    compressed = file.read(2) == b"\x1f\x8b"
    at = 0
    while at < size:
        file.seek(at)
        start = file.read(4096)
        if compressed:
            own = struct.unpack("<I", start[16:20])[0] if start[3] == 4 and start[12:14] == b"SL" else None
            unpacker = zlib.decompressobj(31)
            data = unpacker.decompress(start)
            while b"\r\n\r\n" not in data and not unpacker.eof and (more := file.read(4096)):
                data += unpacker.decompress(more)
        else:
            data = start
            while b"\r\n\r\n" not in data and (more := file.read(4096)):
                data += more
        head, found, rest = data.partition(b"\r\n\r\n")
        if not found:
            if data.strip():
                raise ValueError("a WARC record has no complete header")
            return
        headers = _parse_headers(head)
        length = int(headers.get("Content-Length", 0))
        take = _matches(headers, wanted)
        if not compressed:
            at += len(head) + 4 + length + 4
            if take and with_payload and len(rest) < length:
                rest += file.read(length - len(rest))
        elif own and not (take and with_payload):
            at += own
        else:
            parts = [rest]
            while not unpacker.eof and (more := file.read(1 << 18)):
                parts.append(unpacker.decompress(more))
            if not unpacker.eof:
                raise ValueError("a WARC record ends in the middle of its gzip member")
            at = file.tell() - len(unpacker.unused_data)
            rest = b"".join(parts)
        if take:
            yield headers, _payload(headers, rest[:length]) if with_payload else None


class WarcSource(DataSource):
    """``spark.read.format("warc")`` and ``df.write.format("warc")``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD_DDL

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema.names)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def read_archives(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Records of all WARC files below ``path``, compressed or not.

    Without ``payload`` among ``columns``, payloads are not decoded.  Equality
    and IN filters on the header columns reach the reader.
    """
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    fields = dict(part.strip().split(" ", 1) for part in RECORD_DDL.split(", "))
    return spark.read.format("warc").schema(", ".join(f"{c} {fields[c]}" for c in columns or fields)).load(path)


def write_pages(pages: DataFrame, path: str) -> None:
    """Writes a WARC record for each row of ``pages`` (``page_id``, ``url``, ``html``).

    Of rows with equal payloads of at least SHORTEST_REVISIT bytes, the one with
    the largest ``page_id`` is stored as a response and the others as revisits of
    it; shorter payloads are always stored.  A null html is an empty payload, a
    null url leaves that header out, other columns are ignored.  ``page_id`` must
    be unique and not null: it names the record.
    """
    pages.sparkSession.dataSource.register(WarcSource)
    payload = F.encode(F.coalesce(F.col("html"), F.lit("")), "utf-8")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload")).withColumn("payload_sha1", F.sha1("payload"))
    # Counted before the shuffle, so a page copied very often is one row from each task.
    kept = rows.where(F.length("payload") >= SHORTEST_REVISIT).groupBy("payload_sha1").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
    repeated = rows.where(F.length("payload") >= SHORTEST_REVISIT).select("page_id", "payload_sha1").join(kept.where("n > 1"), "payload_sha1")
    revisits = repeated.where("page_id <> refers_to").select("page_id", "refers_to")
    joined = rows.join(revisits, "page_id", "left").select("page_id", "url", "payload", "payload_sha1", "refers_to")
    joined.write.format("warc").mode("append").save(path)


def resolve_revisits(spark: SparkSession, path: str) -> DataFrame:
    """Per archived page its record type and the size and SHA-1 of its full payload.

    A response's payload is read and hashed; a revisit takes both figures from
    the response it refers to.
    """
    page = lambda field: F.col("headers")[field].cast("long")
    responses = read_archives(spark, path, ["record_type", "headers", "payload"]).where("record_type = 'response'").select(
        page("Page-ID").alias("page_id"), F.length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"),
        "record_type", F.lit(None).cast("long").alias("refers_to"),
    )
    revisits = read_archives(spark, path, ["record_type", "headers"]).where("record_type = 'revisit'").select(
        page("Page-ID").alias("page_id"), "record_type", page("Refers-To-Page-ID").alias("refers_to")
    )
    full = responses.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    return responses.unionByName(revisits.join(full, "refers_to").select(*responses.columns))


def archive_pages(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Writes all pages as WARC archives and lists the records as read back."""
    path = path or shared_output_dir(spark, "warc")
    write_pages(read_table(spark, data_dir, "pages"), path)
    return resolve_revisits(spark, path)
