"""Web pages as WARC records in ZIP packages, read back by ranges.

A package is a ZIP file whose members are stored without compression:
``archive/data.warc.gz`` with one gzip member per WARC record, and
``indexes/index.cdxj`` with the place of each record.  The reader parses the
package's central directory (also ZIP64), finds the stored members, and reads
runs of records straight out of the package; nothing is extracted.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.store import filesystem, new_folder, output_stream, stored
from tessera.plans.tables import table

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
# Compressed bytes after which a new package begins, and bytes of records read at a time.
PACKAGE_BYTES = 256 << 20
READ_BYTES = 1 << 20
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, html string"


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> tuple[bytes, str]:
    """A response, or a revisit of ``refers_to`` without the payload; and the payload's digest."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": name(page_id), "WARC-Date": date,
            "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response"}
    if url is not None:
        head["WARC-Target-URI"] = re.sub(r"[\x00-\x20%\x7f-\x9f]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url)
    if refers_to is not None:
        head |= {"WARC-Refers-To": name(refers_to), "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    block = HTTP_HEAD.format(len(payload)).encode() + (payload if refers_to is None else b"")
    head["Content-Length"] = str(len(block))
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", digest


def parse_record(record: bytes) -> dict:
    """A row of ``RECORD_SCHEMA`` from one uncompressed record; the payload's digest is checked."""
    top, _, rest = record.partition(b"\r\n\r\n")
    head = dict(line.split(": ", 1) for line in top.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(head["Content-Length"])].partition(b"\r\n\r\n")
    revisit = head["WARC-Type"] == "revisit"
    digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of {head['WARC-Record-ID']} is damaged")
    number = lambda key: int(found[1]) if (found := re.search(r":(-?\d+)>", head.get(key, ""))) else None
    url = head.get("WARC-Target-URI")
    return {"page_id": number("WARC-Record-ID"), "refers_to": number("WARC-Refers-To"), "record_type": head["WARC-Type"],
            "url": None if url is None else re.sub("(%[0-9A-F]{2})+", lambda m: bytes.fromhex(m[0].replace("%", "")).decode(), url),
            "payload_digest": digest, "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "html": None if revisit else payload.decode()}


def zip_members(file) -> dict[str, tuple[int, int]]:
    """Place and size in the package of each stored member, from the central directory."""
    total = file.size()
    tail_at = max(0, total - 65_557)
    tail = file.read_at(total - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP package: it has no end of central directory")
    size, at = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
        place = struct.unpack_from("<Q", tail, end - 12)[0]
        size, at = struct.unpack_from("<QQ", file.read_at(56, place), 40)
    directory, members, i = file.read_at(size, at), {}, 0
    while directory[i:i + 4] == b"PK\x01\x02":
        method, = struct.unpack_from("<H", directory, i + 10)
        packed, full, name, extra, comment = struct.unpack_from("<IIHHH", directory, i + 20)
        header, = struct.unpack_from("<I", directory, i + 42)
        more = directory[i + 46 + name:i + 46 + name + extra]
        while len(more) >= 4:
            kind, length = struct.unpack_from("<HH", more)
            if kind == 1:
                # Wide fields follow in this order, only for those that overflowed.
                wide = iter(struct.unpack_from(f"<{length // 8}Q", more, 4))
                full, packed, header = (next(wide) if x == 0xFFFFFFFF else x for x in (full, packed, header))
            more = more[4 + length:]
        if method == 0:
            own, local = struct.unpack("<HH", file.read_at(4, header + 26))
            members[directory[i + 46:i + 46 + name].decode()] = (header + 30 + own + local, packed)
        i += 46 + name + extra + comment
    return members


def write_packages(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write a record per row of ``pages (page_id, url, html)`` and return the paths of the packages.

    Of equal payloads of ``least_bytes`` or more, the one with the smallest
    ``page_id`` is a response and the others revisit it; smaller payloads are
    all responses.  A null ``html`` is an empty payload.  Rows that repeat the
    smallest ``page_id`` are responses too, and so are equal payloads that all
    lack one.  Tasks that are run again write new packages, and only those in
    the returned list count.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    firsts = stored(rows.groupBy("digest").agg(F.min("page_id").alias("response")), "payloads")
    marked = rows.join(firsts, "digest").select("page_id", "url", "html", F.when(
        (F.octet_length("html") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("response")), F.col("response")).alias("refers_to"))

    def write(batches):
        package = None
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "html", "refers_to"))):
                if package is None:
                    path = f"{folder}/pages-{uuid.uuid4().hex}.wacz"
                    out = output_stream(path)
                    package = zipfile.ZipFile(out, "w", zipfile.ZIP_STORED)
                    member, at, lines = package.open(ARCHIVE, "w", force_zip64=True), 0, []
                record, digest = warc_record(page_id, url, html.encode(), refers_to, date)
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                data = packer.compress(record) + packer.flush()
                member.write(data)
                lines.append(f"{page_id} {date[:10].replace('-', '')} " + json.dumps({"digest": digest, "offset": at, "length": len(data)}))
                at += len(data)
                if at >= PACKAGE_BYTES:
                    yield close(package, member, lines, out, path)
                    package = None
        if package is not None:
            yield close(package, member, lines, out, path)

    def close(package, member, lines, out, path):
        member.close()
        package.writestr(INDEX, "\n".join(lines))
        package.close()
        out.close()
        return pa.RecordBatch.from_arrays([pa.array([path]), pa.array([len(lines)], pa.int64())], names=["path", "records"])

    return stored(marked.mapInArrow(write, "path string, records long"), "packages")


def read_packages(packages: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the packages at ``packages (path)``, as ``RECORD_SCHEMA``.

    ``payloads=False`` leaves ``html`` null after checking it.  Revisits have
    the size and digest of the full payload and no ``html``.  A package
    without an index is read as one run.
    """
    def locate(batches):
        for batch in batches:
            for path in batch["path"].to_pylist():
                store, inner = filesystem(path)
                with store.open_input_file(inner) as file:
                    members = zip_members(file)
                    at, size = members[ARCHIVE]
                    runs = [(at, size)]
                    if INDEX in members:
                        place, length = members[INDEX]
                        runs, last = [], 0
                        for line in file.read_at(length, place).decode().split("\n"):
                            told = json.loads(line.split(" ", 2)[2])
                            end = told["offset"] + told["length"]
                            if end - last >= READ_BYTES or end == size:
                                runs.append((at + last, end - last))
                                last = end
                yield pa.RecordBatch.from_arrays([pa.array([path] * len(runs)), *(pa.array(x, pa.int64()) for x in zip(*runs))], names=["path", "at", "size"])

    def read(batches):
        for batch in batches:
            for path, at, size in zip(*(batch[c].to_pylist() for c in ("path", "at", "size"))):
                store, inner = filesystem(path)
                with store.open_input_file(inner) as file:
                    data = file.read_at(size, at)
                found = []
                while data:
                    unpacker = zlib.decompressobj(31)
                    found.append(parse_record(unpacker.decompress(data)))
                    data = unpacker.unused_data  # the records after this one
                    if not payloads:
                        found[-1]["html"] = None
                yield pa.RecordBatch.from_pylist(found, schema=fields)

    fields = pa.schema([(c, pa.int64() if t == "long" else pa.string()) for c, t in (x.split() for x in RECORD_SCHEMA.split(", "))])
    spark = packages.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return (packages.select("path").mapInArrow(locate, "path string, at long, size long").repartition(tasks)
            .mapInArrow(read, RECORD_SCHEMA))


def page_archive_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and report what the archives hold."""
    packages = write_packages(table(spark, data_dir, "pages"), new_folder(spark, "web-archives"))
    return read_packages(packages, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
