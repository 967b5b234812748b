"""Read and write WARC archives as a Spark data source."""

from __future__ import annotations

import base64
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha1

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, WriterCommitMessage)

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary")
#: Header of each text column.
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
           "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
#: A gzip member that starts so holds its own size in the next eight bytes.
SIZED = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff\x0c\0SL\x08\0"
CHUNK, PARTITION_BYTES, FILE_BYTES = 1 << 15, 128 << 20, 1 << 30
BATCH_BYTES, BATCH_ROWS = 8 << 20, 10_000


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind a URI or a plain local path."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/") if path.startswith(("file:", "/")) else path
    return fs.FileSystem.from_uri(path)


def record_bytes(record: dict) -> bytes:
    """One WARC record as a gzip member; a revisit has the HTTP header but no payload."""
    payload = record["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if record["record_type"] == "revisit" else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {record['record_type']}", f"WARC-Record-ID: <{record['record_id']}>",
             f"WARC-Date: {record['date']}", "Content-Type: application/http; msgtype=response",
             f"WARC-Payload-Digest: sha1:{base64.b32encode(sha1(payload).digest()).decode()}"]
    if record["target_uri"]:
        lines.append("WARC-Target-URI: " + "".join(record["target_uri"].split()))
    if record["refers_to"]:
        lines += [f"WARC-Refers-To: <{record['refers_to']}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    whole = "\r\n".join([*lines, f"Content-Length: {len(body)}", "", ""]).encode() + body + b"\r\n\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    packed = packer.compress(whole) + packer.flush()
    size = len(SIZED) + 8 + len(packed) + 8
    return b"".join((SIZED, size.to_bytes(8, "little"), packed, zlib.crc32(whole).to_bytes(4, "little"),
                     (len(whole) & 0xFFFFFFFF).to_bytes(4, "little")))


class _Record:
    """A record's bytes, inflated only as far as they are asked for."""

    def __init__(self, file, start: int):
        file.seek(start)
        self.file, self.start, self.text, self.raw = file, start, b"", file.read(CHUNK)
        self.size = int.from_bytes(self.raw[16:24], "little") if self.raw.startswith(SIZED) else None
        self.gzip = zlib.decompressobj(31) if self.raw.startswith(b"\x1f\x8b") else None

    def more(self) -> bool:
        """Inflate one more piece; False if nothing follows it."""
        raw, self.raw = self.raw or self.file.read(CHUNK), b""
        if self.gzip is None:
            self.text += raw
        elif not self.gzip.eof:
            self.text += self.gzip.decompress(raw)
        return bool(raw) and not (self.gzip and self.gzip.eof)

    def until(self, length: int) -> bytes:
        """The first ``length`` bytes, or all if there are fewer."""
        pieces, have, going = [self.text], len(self.text), True
        while have < length and going:
            self.text = b""
            going = self.more()
            pieces.append(self.text)
            have += len(self.text)
        self.text = b"".join(pieces)
        return self.text[:length]

    def block_end(self, start: int) -> int:
        """Where the header that begins at ``start`` ends, or 0 if it does not."""
        going = True
        while (at := self.text.find(b"\r\n\r\n", start)) < 0 and going:
            going = self.more()
        return at + 4 if at >= 0 else 0

    def end(self, length: int) -> int:
        """Where the next record starts, given the length of this one."""
        if self.size:
            return self.start + self.size
        if self.gzip is None:
            return self.start + length + 4
        while not self.gzip.eof:
            self.text = b""
            if not self.more():
                break
        return self.file.tell() - len(self.gzip.unused_data)


def _fields(head: bytes) -> dict[str, str]:
    lines = (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, colon, v in lines if colon}


def read_records(file, size: int, wanted: dict[str, set], payloads: bool) -> Iterator[tuple]:
    """Records of one file whose header fields have the wanted values.

    Headers are parsed first.  The payload of a record that is not wanted is
    skipped by its stated size, or inflated and dropped where none is stated.
    """
    start = 0
    while start < size:
        record = _Record(file, start)
        head = record.block_end(0)
        if not head:
            return
        fields = _fields(record.text[:head])
        length = head + int(fields.get("content-length", 0))
        values = {c: fields[h].strip("<>").removeprefix("sha1:") if h in fields else None for c, h in HEADERS.items()}
        if all(values[c] in some for c, some in wanted.items()):
            begin, n = head, length - head
            if "application/http" in fields.get("content-type", ""):
                begin = record.block_end(head)
                n = int(_fields(record.text[head:begin]).get("content-length", length - begin))
            body = record.until(length)[begin:length] if payloads and values["record_type"] != "revisit" else None
            yield (*values.values(), n, body)
        start = record.end(length)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [*[pa.string()] * len(HEADERS), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], [*HEADERS, "payload_bytes", "payload"])


@dataclass
class Files(InputPartition):
    paths: list[tuple[str, int]]


class WarcReader(DataSourceReader):
    def __init__(self, options: dict):
        self.path, self.payloads, self.wanted = options["path"], options.get("payload", "true") == "true", {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take over equality and IN on header columns; Spark applies the rest."""
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[f.attribute[0]] = self.wanted.get(f.attribute[0], values) & values
            else:
                yield f

    def partitions(self) -> list[Files]:
        """Whole files, small ones together up to about 128 MB."""
        system, root = _open(self.path)
        found = [x for x in system.get_file_info(fs.FileSelector(root)) if x.is_file and x.base_name[0] not in "._"]
        packed = [Files([])]
        for x in sorted(found, key=lambda x: x.path):
            if packed[-1].paths and sum(n for _, n in packed[-1].paths) + x.size > PARTITION_BYTES:
                packed.append(Files([]))
            packed[-1].paths.append((x.path, x.size))
        return packed

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        """Records in batches whose payloads hold about 8 MB, or one longer payload."""
        system, _ = _open(self.path)
        rows, held = [], 0
        for path, size in partition.paths:
            with system.open_input_file(path) as file:
                for row in read_records(file, size, self.wanted, self.payloads):
                    rows.append(row)
                    held += len(row[-1] or b"")
                    if held > BATCH_BYTES or len(rows) == BATCH_ROWS:
                        yield _batch(rows)
                        rows, held = [], 0
        if rows:
            yield _batch(rows)


@dataclass
class Written(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Each task writes hidden files; a committed job shows those of its successful tasks."""

    def __init__(self, options: dict):
        self.path = options["path"]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, root = _open(self.path)
        system.create_dir(root, recursive=True)
        names, file, size = [], None, 0
        for batch in iterator:
            for i in range(len(batch)):
                if file is None:
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    file, size = system.open_output_stream(f"{root}/.{names[-1]}", compression=None), 0
                size += file.write(data := record_bytes(batch.slice(i, 1).to_pylist()[0])) or len(data)
                if size > FILE_BYTES:
                    file = file.close()
        if file is not None:
            file.close()
        return Written(names)

    def commit(self, messages: list[Written | None]) -> None:
        system, root = _open(self.path)
        for name in (n for m in messages if m for n in m.names):
            system.move(f"{root}/.{name}", f"{root}/{name}")


class WarcSource(DataSource):
    """Format ``warc``.  Option ``payload=false`` leaves payloads out."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options)


def mark_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add record_type and refers_to, the page_id of the equal payload that is kept.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the smallest
    page_id is the response and the others revisit it.  Shorter payloads, and
    pages without a page_id, are responses.  Rows that repeat the page_id of
    the response are responses too.
    """
    pages = pages.withColumn("__digest", F.sha2("payload", 256))
    first = pages.where(F.octet_length("payload") >= min_bytes).groupBy("__digest").agg(F.min("page_id").alias("__first"))
    return (pages.join(first, "__digest", "left")
            .withColumn("refers_to", F.when((F.octet_length("payload") >= min_bytes) & (F.col("page_id") != F.col("__first")), F.col("__first")))
            .withColumn("record_type", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit"))
            .drop("__digest", "__first"))


def write_warc(records: DataFrame, path: str) -> None:
    """Append records to the archives in a folder; see ``record_bytes`` for the columns."""
    records.sparkSession.dataSource.register(WarcSource)
    records.select("record_id", "record_type", "target_uri", "refers_to", "date", "payload").write.format("warc").mode("append").save(path)


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of all archives in a folder; equality filters on headers are pushed down."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def measured(records: DataFrame) -> DataFrame:
    """``records`` with payload_bytes and payload_digest taken from the payloads themselves.

    Records without a payload, such as revisits, keep what their headers state.
    """
    # Ten hexadecimal digits are eight of base 32, which conv() writes as 0-9 and A-V.
    code = F.sha1("payload")
    digits = F.concat(*(F.lpad(F.conv(F.substring(code, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)))
    digest = F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
    return records.withColumns({"payload_bytes": F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes"),
                                "payload_digest": F.coalesce(digest, "payload_digest")})
