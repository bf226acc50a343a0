"""WARC archives as a Spark data source, and an archive of web pages without repeated payloads.

``spark.dataSource.register(WarcSource)`` makes the format ``warc`` known. Reading plans one
task for each group of files; conditions on the record type and other header columns are
checked as soon as a record's header is parsed, and the payload of a record that isn't wanted
is passed over undecoded. Writing gives every task its own files, and a list of the files of
successful tasks is written last, so that leftovers of lost tasks are never read.
"""

from __future__ import annotations

import gzip
import io
import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    In,
    InputPartition,
    WriterCommitMessage,
)

from newsloom.llm.storage import stored_table

HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type",
           "target_uri": "WARC-Target-URI", "refers_to": "WARC-Refers-To",
           "payload_digest": "WARC-Payload-Digest"}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload_bytes long, payload binary"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_LIST = "_files.json"
FILE_BYTES = 256 << 20
READ_BYTES = 128 << 20
LEAST_REVISIT_BYTES = 100


def _record(row: dict, date: str) -> bytes:
    """A record whose block is an HTTP response, or its header alone for a revisit."""
    payload = row["payload"] or b""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {row['payload_bytes']}\r\n\r\n").encode()
    lines = ["WARC/1.1", f"WARC-Date: {date}", "Content-Type: application/http; msgtype=response"]
    for name, header in HEADERS.items():
        if row[name] is not None:
            lines.append(f"{header}: " + " ".join(row[name].split()))
    if row["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {PROFILE}")
    lines.append(f"Content-Length: {len(http) + len(payload)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def _fields(stream: io.BufferedReader) -> dict[str, str]:
    """Header fields up to the next empty line, with names in lower case."""
    fields = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def read_records(stream: io.BufferedReader, wanted: dict[str, set], payloads: bool) -> Iterator[tuple]:
    """Records whose header columns have wanted values; other records are passed over."""
    while line := stream.readline():
        if not line.strip():
            continue
        header = _fields(stream)
        size = int(header.get("content-length", 0))
        row = {name: header.get(field.lower()) for name, field in HEADERS.items()}
        if any(row[name] not in values for name, values in wanted.items()):
            stream.seek(size, io.SEEK_CUR)
            continue
        end, length, payload = stream.tell() + size, size, None
        if header.get("content-type", "").startswith("application/http"):
            length = int(_fields(stream).get("content-length", end - stream.tell()))
        if payloads and row["record_type"] != "revisit":
            payload = stream.read(end - stream.tell())
        stream.seek(end)
        yield (*row.values(), length, payload)


@dataclass
class FileGroup(InputPartition):
    paths: list[str]


@dataclass
class Written(WriterCommitMessage):
    paths: list[str]


class WarcSource(DataSource):
    """Options: ``path``; ``payloads`` (``false`` leaves the payload column null)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("a WARC archive isn't overwritten; choose a new path")
        return WarcWriter(self.options["path"])


class WarcReader(DataSourceReader):
    def __init__(self, options):
        self.path = options["path"]
        self.payloads = options.get("payloads", "true").lower() != "false"
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters):
        for f in filters:
            name = f.attribute[0] if isinstance(f, EqualTo | In) and len(f.attribute) == 1 else None
            if name not in HEADERS:
                yield f
                continue
            values = {f.value} if isinstance(f, EqualTo) else set(f.value)
            self.wanted[name] = self.wanted.get(name, values) & (values - {None})

    def partitions(self):
        files, root = FileSystem.from_uri(self.path)
        listed = f"{root}/{FILE_LIST}"
        found = files.get_file_info(FileSelector(root))
        if any(f.path == listed for f in found):
            with files.open_input_stream(listed) as stream:
                names = set(json.loads(stream.read()))
            found = [f for f in found if f.base_name in names]
        groups, size = [[]], 0
        for f in sorted(found, key=lambda f: f.path):
            if f.type == FileType.File and f.base_name.endswith((".warc", ".warc.gz")):
                if groups[-1] and size + f.size > READ_BYTES:
                    groups.append([])
                    size = 0
                groups[-1].append(f.path)
                size += f.size
        return [FileGroup(paths) for paths in groups]

    def read(self, partition: FileGroup):
        files, _ = FileSystem.from_uri(self.path)
        for path in partition.paths:
            with files.open_input_file(path) as raw:
                plain = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw
                yield from read_records(io.BufferedReader(plain, 1 << 20), self.wanted,
                                        self.payloads)


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        files, root = FileSystem.from_uri(self.path)
        files.create_dir(root, recursive=True)
        names, out, size = [], None, 0
        date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None or size > FILE_BYTES:
                    if out:
                        out.close()
                    names.append(f"pages-{uuid.uuid4().hex}.warc.gz")
                    out, size = files.open_output_stream(f"{root}/{names[-1]}", compression=None), 0
                record = gzip.compress(_record(row, date), 5)
                out.write(record)
                size += len(record)
        if out:
            out.close()
        return Written(names)

    def commit(self, messages):
        files, root = FileSystem.from_uri(self.path)
        files.create_dir(root, recursive=True)
        with files.open_output_stream(f"{root}/{FILE_LIST}") as out:
            out.write(json.dumps([name for m in messages if m for name in m.paths]).encode())

    def abort(self, messages):
        files, root = FileSystem.from_uri(self.path)
        for name in [name for m in messages if m for name in m.paths]:
            files.delete_file(f"{root}/{name}")


def page_records(pages: DataFrame) -> DataFrame:
    """One WARC record for each row of ``pages`` (``page_id``, ``url``, ``html``).

    Of the pages with equal payloads of at least 100 bytes, the one with the
    smallest ``page_id`` is a response and the others revisit it, without a
    payload of their own. A null html is an empty payload. Rows that repeat the
    smallest id are responses too, as are pages without an id.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    rows = (pages.select("page_id", "url", payload.alias("payload"))
            .withColumns({"payload_bytes": F.octet_length("payload").cast("long"),
                          "payload_digest": F.sha2("payload", 256)}))
    page = ["page_id", "payload_digest"]
    # Copies of one page are told apart by id and digest alone; payloads are joined by page.
    digests = stored_table(rows.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES)
                           .select(page).distinct(), "page-digests")
    first = (digests.groupBy("payload_digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    revisits = digests.join(first, "payload_digest").where("page_id > first")
    revisit = F.col("first").isNotNull()
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    return (rows.join(revisits, page, "left")
            .select(urn("page_id").alias("record_id"),
                    F.when(revisit, "revisit").otherwise("response").alias("record_type"),
                    F.col("url").alias("target_uri"),
                    F.when(revisit, urn("first")).alias("refers_to"),
                    F.concat(F.lit("sha256:"), "payload_digest").alias("payload_digest"),
                    "payload_bytes", F.when(~revisit, F.col("payload")).alias("payload")))


def write_warc(records: DataFrame, path: str) -> None:
    """Write records with the columns of the ``warc`` format to a new folder."""
    records.sparkSession.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(path)


def read_warc(spark, path: str, payloads: bool = True) -> DataFrame:
    """The records of a folder of WARC files. Header conditions are checked while reading."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").option("payloads", str(payloads).lower()).load(path)
