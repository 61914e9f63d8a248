"""Web archives packed in ZIP files: writing them, and reading records in place.

A package is a ZIP file whose members are stored without compression::

    archive/data.warc.gz   WARC records, each a gzip member of its own
    indexes/index.cdxj     one line per record: page id, offset and length in the archive

Because members are stored as they are, a reader needs only the ZIP directory
at the end of the file to find the byte range of every record; nothing is
extracted.  Packages over 4 GB use the ZIP64 directory.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pitwall.llm.files import open_new, open_stored
from pitwall.sources.tables import stage, work_dir

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
_RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, date: str, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC/1.1 record.  A revisit names the record with the same payload and
    has no content of its own; the payload's length stands in an extension field."""
    kind = "response" if refers_to is None else "revisit"
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>", "WARC-Date": date,
              "WARC-Target-URI": None if url is None else url.replace("\r", "%0D").replace("\n", "%0A"),
              "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "X-Payload-Length": len(payload)}
    if refers_to is not None:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    block = b"" if kind == "revisit" else payload
    fields |= {"Content-Type": "text/html", "Content-Length": len(block)}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Fields of one WARC record, with lengths and digests taken from the stored payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    number = lambda urn: int(urn[10:-1]) if urn[10:-1] else None
    out = {"page_id": number(fields["WARC-Record-ID"]), "record_type": fields["WARC-Type"], "url": fields.get("WARC-Target-URI"), "refers_to": None, "payload": None}
    if out["record_type"] == "revisit":
        return out | {"refers_to": number(fields["WARC-Refers-To"]), "payload_bytes": int(fields["X-Payload-Length"]), "payload_digest": fields["WARC-Payload-Digest"][5:]}
    payload = rest[:int(fields["Content-Length"])]
    digest = payload_digest(payload)
    if digest != fields["WARC-Payload-Digest"][5:]:
        raise ValueError(f"page {out['page_id']}: the payload doesn't match its digest")
    return out | {"payload": payload, "payload_bytes": len(payload), "payload_digest": digest}


class PackageWriter:
    """Streams records into one package; only the index is held meanwhile."""

    def __init__(self, folder: str, date: str) -> None:
        self.path, self.out = open_new(folder, ".wacz")
        self.zip = zipfile.ZipFile(self.out, "w", zipfile.ZIP_STORED)
        self.member = self.zip.open(ARCHIVE, "w", force_zip64=True)
        self.date, self.size, self.index = date, 0, []

    def add(self, page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> None:
        data = gzip.compress(warc_record(page_id, url, self.date, payload, refers_to), compresslevel=1, mtime=0)
        self.member.write(data)
        self.index.append(json.dumps({"page": page_id, "offset": self.size, "length": len(data)}))
        self.size += len(data)

    def close(self) -> None:
        self.member.close()
        with self.zip.open(INDEX, "w", force_zip64=True) as index:
            index.write("\n".join(self.index).encode())
        self.zip.close()
        self.out.close()


class ZipDirectory:
    """Byte ranges of the members of a ZIP file, from its central directory.
    Reads the end of the file and the directory, never a member."""

    def __init__(self, file) -> None:
        self.file, size = file, file.size()
        tail_at = max(0, size - 65_557)  # end record of 22 bytes and a comment of up to 65,535
        tail = file.read_at(size - tail_at, tail_at)
        end = tail.rfind(b"PK\x05\x06")
        if end < 0:
            raise ValueError("no ZIP directory found")
        count, length, start = struct.unpack_from("<HII", tail, end + 10)
        if (count == 0xFFFF or 0xFFFFFFFF in (length, start)) and tail_at + end >= 20:
            mark, _, at, _ = struct.unpack("<4sIQI", file.read_at(20, tail_at + end - 20))
            if mark == b"PK\x06\x07":
                count, length, start = struct.unpack_from("<QQQ", file.read_at(56, at), 32)
        directory, at = file.read_at(length, start), 0
        self.members: dict[str, tuple[int, int, int]] = {}
        for _ in range(count):
            method, = struct.unpack_from("<H", directory, at + 10)
            packed, full, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, at + 20)
            header, = struct.unpack_from("<I", directory, at + 42)
            name = directory[at + 46:at + 46 + name_size].decode("utf-8")
            extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
            while len(extra) >= 4:
                kind, n = struct.unpack_from("<HH", extra)
                if kind == 1:  # 64-bit values, present only for fields that are full
                    wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                    full, packed, header = (next(wide) if x == 0xFFFFFFFF else x for x in (full, packed, header))
                extra = extra[4 + n:]
            self.members[name] = (method, header, packed)
            at += 46 + name_size + extra_size + comment_size

    def range_of(self, name: str) -> tuple[int, int]:
        """Where a stored member's bytes begin in the file, and how many there are."""
        method, header, size = self.members[name]
        if method != 0:
            raise ValueError(f"{name} is compressed; its records can't be read in place")
        name_size, extra_size = struct.unpack("<HH", self.file.read_at(4, header + 26))
        return header + 30 + name_size + extra_size, size


#: Packages are read by up to so many tasks, each reading several parts beyond that.
MOST_TASKS = 20_000


def write_packages(pages: DataFrame, folder: str | None = None, date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 0,
                   package_bytes: int = 64_000_000, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write one WARC record per page into packages of about ``package_bytes``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with
    the smallest id is a response and the others revisit it.  A null payload is
    empty.  Pages without an id are responses that nothing refers to, unless an
    equal payload has an id; rows that repeat the smallest id are responses too.
    Other columns are ignored.  Returns the packages: ``path``, ``records``."""
    folder = folder or work_dir(pages.sparkSession, "web-archives")
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("key", F.sha2("payload", 256))
    # Only payloads that occur again have an entry here.
    repeated = rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("key").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    rows = rows.join(repeated.select("key", "first"), "key", "left")
    rows = rows.select("page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        for batch in batches:
            for page_id, url, payload, refers_to in zip(*batch.columns):
                out = out or PackageWriter(folder, date)
                out.add(page_id.as_py(), url.as_py(), payload.as_py(), refers_to.as_py())
                if out.size >= package_bytes:
                    out.close()
                    yield pa.RecordBatch.from_pylist([{"path": out.path, "records": len(out.index)}])
                    out = None
        if out:
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": out.path, "records": len(out.index)}])

    return stage(rows.mapInArrow(write, "path string, records long"), "web-archive-list")


def read_packages(packages: DataFrame, with_payload: bool = True, records_at_once: int = 1000) -> DataFrame:
    """All records of the listed packages, read by byte range: ``page_id``,
    ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``, ``url``
    and, for responses, the ``payload``.  Long packages are read by several tasks."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(), "url": pa.string(), "payload": pa.binary()}
        schema = pa.schema([x for x in kinds.items() if with_payload or x[0] != "payload"])
        for batch in batches:
            for path, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                file = open_stored(path)
                directory = ZipDirectory(file)
                at, size = directory.range_of(INDEX)
                lines = [json.loads(x) for x in file.read_at(size, at).split(b"\n")[first:first + records_at_once]]
                start, _ = directory.range_of(ARCHIVE)
                # Neighbouring records are fetched together, a few megabytes at a time.
                while lines:
                    n, begin = 1, lines[0]["offset"]
                    while n < len(lines) and lines[n]["offset"] + lines[n]["length"] - begin <= 4_000_000:
                        n += 1
                    data = io.BytesIO(file.read_at(lines[n - 1]["offset"] + lines[n - 1]["length"] - begin, start + begin))
                    yield pa.RecordBatch.from_pylist([parse_record(zlib.decompress(data.read(x["length"]), 31)) for x in lines[:n]], schema=schema)
                    lines = lines[n:]

    parts = packages.select("path", F.explode(F.sequence(F.lit(0), F.col("records") - 1, F.lit(records_at_once))).alias("first"))
    schema = _RECORDS if with_payload else _RECORDS.removesuffix(", payload binary")
    # Few small rows stand for much to read: the number of tasks is given, so they aren't merged.
    tasks = max(1, min(packages.agg(F.sum(F.ceil(F.col("records") / records_at_once))).first()[0] or 0, MOST_TASKS))
    return parts.repartition(tasks, "path", "first").mapInArrow(read, schema)
