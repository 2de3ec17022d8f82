"""Web archives in ZIP packages: written by Spark tasks and read back by byte ranges.

A package holds ``archive/data.warc.gz``, with each record compressed by itself,
and ``indexes/index.cdxj``, which says where each record lies. Both members
are stored as they are, so a reader finds them from the ZIP directory and then
reads just the ranges it wants. Nothing is unpacked to disk.
"""

from __future__ import annotations

import base64
import gzip
import io
import json
import posixpath
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerline.llm.staging import bounded
from layerline.session import stored, work_dir

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Records are read in ranges of about this many bytes.
RANGE_BYTES = 8 << 20
RECORD_SCHEMA = "record_id string, record_type string, refers_to string, target_uri string, payload_sha1 string, payload binary"


class Member(NamedTuple):
    """A member of a ZIP file: where its bytes begin, how many there are and how they are packed (0: stored)."""

    start: int
    size: int
    method: int


def zip_members(file: BinaryIO, size: int) -> dict[str, Member]:
    """The members of a ZIP or ZIP64 file of ``size`` bytes, from its central directory."""
    tail_at = max(0, size - 65_557 - 20)  # the longest comment, the end record and the ZIP64 locator before it
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\5\6")
    while end >= 0 and end + 22 + int.from_bytes(tail[end + 20:end + 22], "little") != len(tail):
        end = tail.rfind(b"PK\5\6", 0, end)
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\6\7":
        file.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        count, length, start = struct.unpack_from("<QQQ", file.read(56), 32)
    file.seek(start)
    directory, at, found = file.read(length), 0, {}
    for _ in range(count):
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, unpacked, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        local = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46:at + 46 + n_name].decode("utf-8" if flags & 0x800 else "cp437")
        extra = directory[at + 46 + n_name:at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values, for those fields only that are full in the directory
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                unpacked, packed, local = (next(wide) if v == 0xFFFFFFFF else v for v in (unpacked, packed, local))
            extra = extra[4 + n:]
        file.seek(local + 26)
        n_name_here, n_extra_here = struct.unpack("<HH", file.read(4))
        found[name] = Member(local + 30 + n_name_here + n_extra_here, packed, method)
        at += 46 + n_name + n_extra + n_comment
    return found


def warc_record(record_id: str, kind: str, uri: str | None, date: str, sha1: bytes, refers_to: str | None, payload: bytes) -> bytes:
    """One WARC 1.1 record; a revisit has no payload but names the record that has it."""
    headers = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
               "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha1).decode()}", "Content-Type": "text/html"}
    if uri is not None:
        headers["WARC-Target-URI"] = "".join(uri.split())
    if kind == "revisit":
        headers |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": SAME_PAYLOAD}
        payload = b""
    headers["Content-Length"] = str(len(payload))
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()).encode() + b"\r\n" + payload + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """A record's headers, by lower-case name, and its block."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    return headers, rest[:int(headers["content-length"])]


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """The store of a path and the path there; without a scheme, the shared folder is mounted."""
    return fs.FileSystem.from_uri(uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and not uri.startswith("file://") else uri)


def write_archives(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a package per partition of ``records`` below ``folder``; returns their ``path``, ``bytes`` and ``records``.

    ``records`` has ``record_id`` (a URI), ``record_type`` (response or revisit),
    ``target_uri``, ``payload`` (binary; null counts as empty) and ``refers_to``.
    A task that is tried again writes a new file, and only files of tasks that
    succeeded are listed in the result.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _open(folder)
        store.create_dir(base, recursive=True)
        name, at, lines, stream = f"part-{uuid.uuid4().hex}.wacz", 0, [], None
        for batch in bounded(batches):
            if stream is None:
                stream = store.open_output_stream(posixpath.join(base, name))
                package = zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED)
                member = package.open(ARCHIVE, "w", force_zip64=True)
            for row in batch.to_pylist():
                payload = row["payload"] or b""
                packed = gzip.compress(warc_record(row["record_id"], row["record_type"], row["target_uri"], date, row["sha1"],
                                                   row["refers_to"], payload), 4, mtime=0)
                member.write(packed)
                place = {"url": row["target_uri"], "id": row["record_id"], "offset": at, "length": len(packed)}
                lines.append(json.dumps(place, ensure_ascii=False))
                at += len(packed)
        if stream is not None:
            member.close()
            package.writestr(INDEX, "\n".join(lines))
            package.close()
            size = stream.tell()
            stream.close()
            yield pa.record_batch([[f"{folder.rstrip('/')}/{name}"], [size], [len(lines)]], names=["path", "bytes", "records"])

    rows = records.select("record_id", "record_type", "target_uri", F.coalesce("payload", F.lit(b"")).alias("payload"), "refers_to")
    rows = rows.withColumn("sha1", F.unhex(F.sha1("payload")))
    # The list is written at once: computing it again would write the packages again.
    return stored(rows.mapInArrow(write, "path string, bytes long, records long"), "archive-list")


def index_archives(archives: DataFrame) -> DataFrame:
    """Where each record of the packages at ``path`` lies: ``path``, ``start`` and ``length`` in the package."""
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = _open(path)
                with store.open_input_file(name) as file:
                    members = zip_members(file, file.size())
                    if members[ARCHIVE].method:
                        raise ValueError(f"{path}: {ARCHIVE} is packed; records can't be read by range")
                    file.seek(members[INDEX].start)
                    index = file.read(members[INDEX].size)
                    if members[INDEX].method == zipfile.ZIP_DEFLATED:
                        index = zlib.decompress(index, -15)
                places = [json.loads(line) for line in io.BytesIO(index)]
                starts = pa.array([members[ARCHIVE].start + p["offset"] for p in places], pa.int64())
                yield pa.record_batch([pa.array([path] * len(places), pa.string()), starts,
                                       pa.array([p["length"] for p in places], pa.int64())], names=["path", "start", "length"])

    return archives.select("path").repartition("path").mapInArrow(locate, "path string, start long, length long")


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the packages at ``path``, with their payloads and the SHA-1 that their headers state (hex).

    Neighbouring records are read together, in ranges that Spark spreads over the tasks.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, end, offsets in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                store, name = _open(path)
                with store.open_input_file(name) as file:
                    data = file.read_at(end - start, start)
                rows = []
                for offset, length in ((o["start"] - start, o["length"]) for o in offsets):
                    headers, block = parse_record(gzip.decompress(data[offset:offset + length]))
                    sha1 = base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:")).hex()
                    rows.append((headers["warc-record-id"].strip("<>"), headers["warc-type"], headers.get("warc-refers-to", "").strip("<>") or None,
                                 headers.get("warc-target-uri"), sha1, block))
                names = ["record_id", "record_type", "refers_to", "target_uri", "payload_sha1", "payload"]
                kinds = [pa.string()] * 5 + [pa.binary()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    block = F.floor(F.col("start") / RANGE_BYTES)
    ranges = index_archives(archives).groupBy("path", block.alias("block")).agg(
        F.min("start").alias("start"), F.max(F.col("start") + F.col("length")).alias("end"),
        F.collect_list(F.struct("start", "length")).alias("offsets"))
    return ranges.select("path", "start", "end", "offsets").mapInArrow(read, RECORD_SCHEMA)


def archive_pages(pages: DataFrame, least_bytes: int = 1000, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html") -> DataFrame:
    """Write all pages to archives, each payload of ``least_bytes`` or more once, and return the records read back.

    Of equal payloads the page with the largest id has the response and the
    others revisit it. Null html is an empty payload; rows that repeat that
    largest id are responses too.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("target_uri"),
                        F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"))
    large = F.length("payload") >= least_bytes
    # Smaller payloads are told by their row, so that they spread over the tasks of the join and meet nothing there.
    rows = rows.withColumn("same", F.when(large, F.sha2("payload", 256)).otherwise(F.concat_ws(" ", F.lit("small"), "id", "target_uri")))
    repeated = (rows.where(large).groupBy("same").agg(F.max("id").alias("first"), F.count("*").alias("copies"))
                .where("copies > 1").select("same", "first"))
    uri = F.concat(F.lit("urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    again = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    records = rows.join(repeated, "same", "left").select(
        uri.alias("record_id"), F.when(again, "revisit").otherwise("response").alias("record_type"), "target_uri",
        "payload", F.when(again, F.concat(F.lit("urn:page:"), F.col("first").cast("string"))).alias("refers_to"))
    return read_archives(write_archives(records, work_dir(pages.sparkSession, "archives")))
