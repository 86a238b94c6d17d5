"""Web archives packaged as ZIP files: write pages as WARC records and read records in place.

A package holds its WARC file uncompressed (each record is a gzip member of its own) and a CDXJ index of the
records. Readers never unpack it: they read the ZIP directory at the end of the file, find where the members'
bytes lie, and then fetch single records by range. Paths may be in any store that ``pyarrow.fs`` opens.
"""

from __future__ import annotations

import gzip
import json
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote
from zipfile import ZIP_STORED, ZipFile, ZipInfo

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eltkit.session import job_dir, read_table

MIN_SHARED_BYTES = 100
WARC_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.cdxj"
TAIL_BYTES = 22 + 65535 + 20
RANGE_BYTES = 4 << 20


@dataclass(frozen=True)
class Member:
    """A file within a ZIP package: how it is stored and where its bytes lie."""

    name: str
    method: int
    start: int
    size: int


def members(file: BinaryIO, length: int) -> list[Member]:
    """Read the central directory of a ZIP file of ``length`` bytes, in the ZIP64 form where it has one."""
    first = max(0, length - TAIL_BYTES)
    file.seek(first)
    tail = file.read(length - first)
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("not a ZIP file: it has no end of central directory")
    count, size, start = struct.unpack_from("<HLL", tail, at + 10)
    if at >= 20 and tail[at - 20:at - 16] == b"PK\x06\x07":
        file.seek(struct.unpack_from("<Q", tail, at - 12)[0])
        count, size, start = struct.unpack_from("<32x3Q", file.read(56))
    file.seek(start)
    directory, at, found = file.read(size), 0, []
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, name_size, extra_size, comment_size = struct.unpack_from("<LLHHH", directory, at + 20)
        offset, = struct.unpack_from("<L", directory, at + 42)
        name = directory[at + 46:at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        at += 46 + name_size + extra_size + comment_size
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # ZIP64 sizes, in this order, for those that did not fit
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full, packed, offset = (next(wide) if x == 0xFFFFFFFF else x for x in (full, packed, offset))
            extra = extra[4 + n:]
        found.append((name, method, offset, packed))
    placed = []
    for name, method, offset, packed in found:
        file.seek(offset + 26)
        name_size, extra_size = struct.unpack("<HH", file.read(4))
        placed.append(Member(name, method, offset + 30 + name_size + extra_size, packed))
    return placed


def content(file: BinaryIO, member: Member) -> bytes:
    """A whole member, inflated if the package deflates it."""
    file.seek(member.start)
    data = file.read(member.size)
    return zlib.decompress(data, -15) if member.method == 8 else data


def as_uri(url: str) -> str:
    """The URL with white space, control characters and braces encoded, which URLs can't hold as they are."""
    return re.sub(r"[\s{}\x00-\x1f\x7f-\x9f]", lambda x: quote(x[0]), url)


def record(kind: str, name: str, url: str, digest: str, length: int, payload: bytes, refers_to: str | None) -> bytes:
    """A WARC response or revisit record as a gzip member. A revisit keeps the response's HTTP header, which
    tells the payload's length, and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    body = http + (payload if kind == "response" else b"")
    header = {
        "WARC-Type": kind, "WARC-Record-ID": f"<{name}>", "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http;msgtype=response", "Content-Length": len(body)}
    if kind == "revisit":
        header |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in header.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n", 6, mtime=0)


def parse(data: bytes) -> dict:
    """Name, type, url, digest, length, payload and reference of a record; payload is null for a revisit."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    header = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(header["Content-Length"])].partition(b"\r\n\r\n")
    sizes = [int(x[15:]) for x in http.decode().split("\r\n") if x.lower().startswith("content-length:")]
    whole = header["WARC-Type"] != "revisit"
    return {
        "name": header["WARC-Record-ID"].strip("<>"), "record_type": header["WARC-Type"], "url": header.get("WARC-Target-URI"),
        "payload_digest": header.get("WARC-Payload-Digest", "").removeprefix("sha256:"),
        "payload_bytes": len(payload) if whole else (sizes or [None])[0], "payload": payload if whole else None,
        "refers_to": header.get("WARC-Refers-To", "").strip("<>") or None}


def opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def write_packages(records: DataFrame, folder: str) -> DataFrame:
    """Write each partition of ``records`` as one package below ``folder`` and list the packages.

    ``records`` has ``name`` (a URI), ``url``, ``payload`` (binary), ``digest`` and ``refers_to`` (null for a
    response). Every attempt writes a file of its own, and the list, kept as a table, names only those of
    finished tasks, so a lost executor leaves no half-written package in it.
    """
    packages, listing = f"{folder}/packages", f"{folder}/listing"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = opened(packages)
        store.create_dir(root, recursive=True)
        path, index, count, at = f"{root}/{uuid.uuid4().hex}.wacz", [], 0, 0
        with store.open_output_stream(path) as out, ZipFile(out, "w", ZIP_STORED) as package:
            with package.open(ZipInfo(WARC_MEMBER), "w", force_zip64=True) as warc:
                for batch in batches:
                    for row in range(len(batch)):
                        x = {k: batch[k][row].as_py() for k in ("name", "url", "payload", "digest", "refers_to")}
                        x["url"] = as_uri(x["url"])
                        kind = "response" if x["refers_to"] is None else "revisit"
                        data = record(kind, x["name"], x["url"], x["digest"], len(x["payload"]), x["payload"], x["refers_to"])
                        warc.write(data)
                        index.append(f"{x['url']} 19700101000000 " + json.dumps({
                            "digest": f"sha256:{x['digest']}", "offset": at, "length": len(data), "filename": WARC_MEMBER}))
                        at, count = at + len(data), count + 1
            package.writestr(INDEX_MEMBER, "\n".join(sorted(index)))
        yield pa.RecordBatch.from_pydict({"path": [f"{packages}/{path.rsplit('/', 1)[1]}"], "records": [count]})

    records.mapInArrow(write, "path string, records long").write.parquet(listing)
    return records.sparkSession.read.parquet(listing)


def reading_tasks(packages: DataFrame) -> int:
    """Tasks for rows that are small but name much to read; with no number given, Spark would merge them."""
    return int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def record_ranges(packages: DataFrame) -> DataFrame:
    """``path``, ``start`` and ``length`` of every indexed record of the packages (column ``path``). Only records
    that lie in members stored without compression can be read in place, and others raise an error."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                store, name = opened(path)
                with store.open_input_file(name) as file:
                    found = {x.name: x for x in members(file, file.size())}
                    for index in (x for x in found.values() if x.name.startswith("indexes/") and ".cdx" in x.name):
                        lines = content(file, index)
                        lines = gzip.decompress(lines) if index.name.endswith(".gz") else lines
                        entries = [json.loads(x[x.index("{"):]) for x in lines.decode().splitlines() if "{" in x]
                        holders = [found[x["filename"]] if x["filename"] in found else found[f"archive/{x['filename']}"] for x in entries]
                        if any(x.method for x in holders):
                            raise ValueError(f"{path} compresses its archive, which then can't be read by range")
                        yield pa.RecordBatch.from_arrays([
                            pa.array([path] * len(entries), pa.string()),
                            pa.array([int(x["offset"]) + y.start for x, y in zip(entries, holders)], pa.int64()),
                            pa.array([int(x["length"]) for x in entries], pa.int64())], ["path", "start", "length"])

    return packages.select("path").repartition(reading_tasks(packages), "path").mapInArrow(read, "path string, start long, length long")


def read_records(packages: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the packages: ``name``, ``record_type``, ``url``, ``payload_digest``, ``payload_bytes``,
    ``payload`` and ``refers_to``. Stretches of about ``range_bytes`` of a package are read by different tasks,
    and records that follow each other are fetched together."""
    schema = pa.schema([("name", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("payload_digest", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("refers_to", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for batch in batches:
            rows = list(zip(*(batch[x].to_pylist() for x in ("path", "start", "length"))))
            at = 0
            while at < len(rows):
                end = at + 1
                while end < len(rows) and rows[end][0] == rows[at][0] and rows[end][1] == sum(rows[end - 1][1:]) \
                        and rows[end][1] - rows[at][1] < range_bytes:
                    end += 1
                if rows[at][0] != path:
                    path = rows[at][0]
                    store, name = opened(path)
                    file = store.open_input_file(name)
                first = rows[at][1]
                file.seek(first)
                data = file.read(sum(rows[end - 1][1:]) - first)
                yield pa.RecordBatch.from_pylist([parse(data[s - first:s - first + n]) for _, s, n in rows[at:end]], schema)
                at = end

    stretch = F.floor(F.col("start") / range_bytes)
    return record_ranges(packages).repartition(reading_tasks(packages), "path", stretch).sortWithinPartitions("path", "start").mapInArrow(
        read, "name string, record_type string, url string, payload_digest string, payload_bytes long, payload binary, refers_to string")


def page_records(pages: DataFrame, min_shared_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """Pages as records for ``write_packages``, named ``urn:page:ID``. Of pages with the same payload of at least
    ``min_shared_bytes`` that with the smallest id is a response and the others revisit it.

    A null html is an empty payload and a null url an empty one. Rows that repeat the smallest id are all
    responses, and so are pages without an id.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    shared = rows.where(F.length("payload") >= min_shared_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    name = lambda x: F.concat(F.lit("urn:page:"), F.coalesce(x.cast("string"), F.lit("")))
    return rows.join(shared.select("digest", "first"), "digest", "left").select(
        name(F.col("page_id")).alias("name"), "url", "payload", "digest",
        F.when(F.col("page_id") > F.col("first"), name(F.col("first"))).alias("refers_to"))


def page_archive_query(spark: SparkSession, root: str) -> DataFrame:
    """Archive every web page, read the packages back and describe the records found."""
    packages = write_packages(page_records(read_table(spark, root, "pages")), job_dir(spark, "web-archive"))
    page_id = lambda x: F.expr(f"cast(nullif(substring({x}, 10), '') as bigint)")
    return read_records(packages).select(
        page_id("name").alias("page_id"), F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"), "record_type",
        page_id("refers_to").alias("refers_to"), "url")
