"""Web archives packed in ZIP files: writing them, and reading records by range without unpacking.

A package is a ZIP file with two stored (uncompressed) members: ``archive/data.warc.gz``, in which
each WARC record is a gzip member of its own, and ``indexes/index.cdxj`` with the place of every
record. A reader parses the ZIP's central directory, in its ZIP64 form where there is one, takes the
members' places from it and the records' places from the index, and then reads just the bytes of
each record. Reading is dealt out by stretches of the files, not by file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import time
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertape.llm.packing import as_uri
from tickertape.llm.texts import read_texts
from tickertape.session import run_folder, stored

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
STRETCH = 16 << 20  # bytes of a package that are read in a row by one task
READ_AHEAD = 1 << 20
SMALLEST_REVISIT = 1000  # payload bytes

RECORDS = ("record_id string, uri string, record_type string, refers_to string, payload_bytes long, "
           "payload_digest string, payload binary")


def sha1_label(hex_digest: str) -> str:
    return "sha1:" + base64.b32encode(bytes.fromhex(hex_digest)).decode()


def record(record_id: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record. A revisit repeats the HTTP header of its response and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
        "WARC-Target-URI": quote(uri, safe="%/:=&?~#+!$,;'@()*[]") if uri else None,
        "WARC-Refers-To": f"<{refers_to}>" if refers_to else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if refers_to else None,
        "WARC-Payload-Digest": sha1_label(digest), "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block)}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def parsed(data: bytes) -> tuple:
    """The fields of ``RECORDS`` of one WARC record of any type. A payload that its SHA-1 digest contradicts raises.

    The payload is what follows the HTTP header, or the whole block of a record that holds no HTTP message.
    """
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    kind, block = fields["WARC-Type"], block[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n") if fields.get("Content-Type", "").startswith("application/http") else (b"", b"", block)
    method, _, label = fields.get("WARC-Payload-Digest", "").partition(":")
    digest, n_bytes = hashlib.sha1(payload).hexdigest(), len(payload)
    stated = base64.b32decode(label).hex() if method == "sha1" else None
    if kind == "revisit":
        lengths = (int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
        digest, n_bytes = stated, next(lengths, None)
    elif stated not in (None, digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    refers_to = fields.get("WARC-Refers-To")
    return (fields["WARC-Record-ID"].strip("<>"), fields.get("WARC-Target-URI"), kind, refers_to and refers_to.strip("<>"),
            n_bytes, digest, None if kind == "revisit" else payload)


def write_packages(records: DataFrame, folder: str) -> DataFrame:
    """Writes ``record_id, uri, payload, digest, refers_to`` rows as packages below the URI ``folder``.

    Each task writes one package. Returns their ``path`` and ``n_bytes``; the list itself is stored, so
    a task that was run twice leaves an extra file that no list names.
    """
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        package, index, place = None, [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if package is None:
                    store, path = pyarrow.fs.FileSystem.from_uri(folder)
                    store.create_dir(path, recursive=True)
                    name, now = f"{uuid.uuid4().hex}.wacz", time.gmtime()
                    package = zipfile.ZipFile(store.open_output_stream(f"{path}/{name}"), "w", zipfile.ZIP_STORED)
                    data = package.open(zipfile.ZipInfo(DATA), "w", force_zip64=True)
                    date, stamp = time.strftime("%Y-%m-%dT%H:%M:%SZ", now), time.strftime("%Y%m%d%H%M%S", now)
                packer = zlib.compressobj(4, zlib.DEFLATED, 31)
                packed = packer.compress(record(**row, date=date)) + packer.flush()
                data.write(packed)
                entry = {"id": row["record_id"], "offset": place, "length": len(packed)}
                index.append(f"{quote(row['uri'] or '-')} {stamp} {json.dumps(entry)}\n")
                place += len(packed)
        if package is not None:
            data.close()
            with package.open(zipfile.ZipInfo(INDEX), "w", force_zip64=True) as member:
                for line in index:
                    member.write(line.encode())
            stream = package.fp
            package.close()
            stream.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "n_bytes": [place]})

    columns = records.select("record_id", "uri", "payload", "digest", "refers_to")
    return stored(columns.mapInArrow(write, "path string, n_bytes long"), "packages")


def members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Offset and size of each stored member's data, from the ZIP's central directory."""
    size = file.size()
    tail = file.read_at(min(size, 65_557), max(0, size - 65_557))  # the longest end record with its comment
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    count, length, start = struct.unpack_from("<HLL", tail, end + 10)
    if count == 0xFFFF or length == 0xFFFFFFFF or start == 0xFFFFFFFF:
        magic, _, at = struct.unpack("<4sLQ", file.read_at(16, size - len(tail) + end - 20))
        if magic != b"PK\x06\x07":
            raise ValueError("the ZIP64 end record is missing")
        count, length, start = struct.unpack_from("<QQQ", file.read_at(56, at), 32)
    directory, at, found = file.read_at(length, start), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, plain, name_size, extra_size, note_size = struct.unpack_from("<LLHHH", directory, at + 20)
        offset, = struct.unpack_from("<L", directory, at + 42)
        name = directory[at + 46:at + 46 + name_size].decode()
        extra, at = directory[at + 46 + name_size:][:extra_size], at + 46 + name_size + extra_size + note_size
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values stand here in this order, for the fields that are all ones
                values = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                plain = next(values) if plain == 0xFFFFFFFF else plain
                packed = next(values) if packed == 0xFFFFFFFF else packed
                offset = next(values) if offset == 0xFFFFFFFF else offset
            extra = extra[4 + n:]
        if method == 0:
            name_size, extra_size = struct.unpack("<HH", file.read_at(4, offset + 26))
            found[name] = offset + 30 + name_size + extra_size, plain
    return found


def opened(path: str) -> pa.NativeFile:
    store, inner = pyarrow.fs.FileSystem.from_uri(path)
    return store.open_input_file(inner)


def record_places(packages: DataFrame) -> DataFrame:
    """``path, offset, length`` of every record, from the indexes of the packages in ``path``.

    An entry names the archive member that holds its record, unless the package has only one.
    """
    def places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with opened(path) as file:
                    found = members(file)
                    starts = {name.rpartition("/")[2]: at for name, (at, _) in found.items() if name.startswith("archive/")}
                    for at, left in [place for name, place in found.items() if name.startswith("indexes/") and name.endswith((".cdxj", ".cdx"))]:
                        rest = b""
                        while left:
                            part = file.read_at(min(left, READ_AHEAD), at)
                            at, left = at + len(part), left - len(part)
                            *lines, rest = (rest + part).split(b"\n")
                            if not left:
                                lines.append(rest)  # the last line may have no end
                            entries = [json.loads(line[line.index(b"{"):]) for line in lines if b"{" in line]
                            start = [starts[e["filename"]] if "filename" in e else next(iter(starts.values())) for e in entries]
                            yield pa.RecordBatch.from_arrays(
                                [pa.array([path] * len(entries), pa.string()),
                                 pa.array([s + int(e["offset"]) for s, e in zip(start, entries)], pa.int64()),
                                 pa.array([int(e["length"]) for e in entries], pa.int64())], ["path", "offset", "length"])

    return packages.select("path").mapInArrow(places, "path string, offset long, length long")


def read_records(packages: DataFrame) -> DataFrame:
    """All records of the packages (``path, n_bytes``), with the columns of ``RECORDS``.

    A revisit has a null payload.
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file, held, start = None, None, b"", 0
        for batch in batches:
            rows, size = [], 0
            for place in batch.to_pylist():
                if place["path"] != path:
                    path, held = place["path"], b""
                    if file:
                        file.close()
                    file = opened(path)
                offset, length = place["offset"], place["length"]
                if not start <= offset <= offset + length <= start + len(held):
                    start, held = offset, file.read_at(max(length, READ_AHEAD), offset)
                rows.append(parsed(gzip.decompress(held[offset - start:offset - start + length])))
                size += rows[-1][4]
                if size > 16 * READ_AHEAD:
                    yield as_batch(rows)
                    rows, size = [], 0
            yield as_batch(rows)
        if file:
            file.close()

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
        names = ["record_id", "uri", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 7, types)], names)

    stretch = F.floor(F.col("offset") / STRETCH)
    size = packages.agg(F.count("*").alias("n"), F.sum("n_bytes").alias("n_bytes")).first()
    tasks = size.n + (size.n_bytes or 0) // STRETCH + 1
    dealt = record_places(packages).repartition(tasks, "path", stretch).sortWithinPartitions("path", "offset")
    return dealt.mapInArrow(read, RECORDS)


def archived(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Writes a record per page and returns the packages' paths.

    Of pages with equal payloads of at least ``SMALLEST_REVISIT`` bytes, that with the greatest id is
    stored and the others refer to it. A null html is an empty payload. Repeated rows give a record
    each; a null id is written as an empty one.
    """
    name = lambda column: F.concat(F.lit("urn:page:"), column.cast("string"))
    rows = pages.select(F.col(page_id).alias("id"), F.col(url).alias("uri"),
                        F.encode(F.coalesce(html, F.lit("")), "UTF-8").alias("payload")).withColumn("digest", F.sha1("payload"))
    copies = rows.where(F.octet_length("payload") >= SMALLEST_REVISIT).groupBy("digest").agg(
        F.count("*").alias("n"), F.max("id").alias("first")).where("n > 1").select("digest", "first")
    linked = rows.join(copies, "digest", "left").withColumn("first", F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")))
    return write_packages(linked.select(F.coalesce(name(F.col("id")), F.lit("urn:page:")).alias("record_id"), "uri", "payload",
                                        "digest", name(F.col("first")).alias("refers_to")), folder)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages and lists the records read back from the archives."""
    packages = archived(read_texts(spark, folder, "pages"), as_uri(run_folder(spark, "archives")))
    number = lambda column: F.expr(f"try_cast(substring({column}, 10) AS long)")
    return read_records(packages).select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                                         "record_type", number("refers_to").alias("refers_to"), "uri")
