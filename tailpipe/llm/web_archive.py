"""Web archives (WARC) with a two-level capture index.

Pages are written as gzip-compressed records, one member each, so that any record
can be read alone. A payload that several pages share is stored once: the page
with the largest id is its response, the others are revisits that refer to it.

Captures are sorted by their key, the URL with its host reversed
(``com,example,www)/path``), so that a domain's pages stand together. Sorted
captures lie in compressed blocks. Each index file ends with a sparse directory
of its blocks: the first key, the offset and the length of each. A lookup finds
the file by its range of keys, its block by binary search in the directory, the
capture by binary search in the block, and then reads the record's bytes alone.

Files are written by tasks and named after the attempt; only those that a
committed table names are ever read, so a repeated or lost task does no harm.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import struct
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Captures in a block of the index.
BLOCK_CAPTURES = 1024
#: From this size on, an archive file is closed and the next one begun.
FILE_BYTES = 1 << 30
#: Neighbouring records are read together up to this size.
READ_BYTES = 8 << 20
#: The last bytes of an index file: offset and length of its directory.
TRAILER, TRAILER_BYTES = "<QQ", 16

ADDRESS = re.compile(r"(?:[^/?#]*?://)?([^/?#]*)(.*)", re.DOTALL)
PRINTABLE = "".join(map(chr, range(33, 127)))


def url_key(url: str | None) -> str:
    """The key of a URL: its reversed host in lower case, then all that follows; white space and non-ASCII as %XX."""
    host, rest = ADDRESS.fullmatch(url or "").groups()
    return quote(f"{','.join(reversed(host.lower().split('.')))}){rest}", safe=PRINTABLE, errors="surrogatepass")


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path on it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", folder))


def _compress(data: bytes) -> bytes:
    """A gzip member that is the same in every run."""
    return zlib.compress(data, 6, wbits=31)


def _record(fields: dict[str, str | None], content: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}Content-Length: {len(content)}\r\n\r\n".encode() + content + b"\r\n\r\n"


def _page_name(page: str | None) -> str:
    return f"<urn:page:{quote(page or '', safe='')}>"


def _page_of(name: str | None) -> str | None:
    return unquote(name[len("<urn:page:") : -1]) or None if name else None


class _Archive:
    """The archive files that one task writes; a new one begins where the last is full."""

    def __init__(self, folder: str, captured: str, file_bytes: int):
        self.fs, self.folder = _file_system(folder)
        self.fs.create_dir(self.folder, recursive=True)
        self.captured, self.file_bytes, self.out = captured, file_bytes, None

    def add(self, record: bytes) -> tuple[str, int, int]:
        """Write a record; returns its file, offset and length."""
        if self.out is None or self.offset >= self.file_bytes:
            self.close()
            self.name, self.offset = f"{uuid.uuid4().hex}.warc.gz", 0
            self.out = self.fs.open_output_stream(f"{self.folder}/{self.name}", compression=None)
            info = {"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:file:{self.name}>", "WARC-Date": self.captured, "WARC-Filename": self.name}
            self.add(_record(info | {"Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
        packed, at = _compress(record), self.offset
        self.out.write(packed)
        self.offset += len(packed)
        return self.name, at, len(packed)

    def close(self) -> None:
        if self.out is not None:
            self.out.close()


CAPTURES = "key string, file string, offset bigint, length bigint"


def _write_records(folder: str, captured: str, file_bytes: int):
    """Write a response or revisit for each page; returns the captures."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = _Archive(folder, captured, file_bytes)
        for batch in batches:
            found = []
            for page, url, payload, digest, original in zip(*batch.columns):
                page, url, payload, original = page.as_py(), url.as_py(), payload.as_py(), original.as_py()
                head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
                fields = {
                    "WARC-Type": "revisit" if original is not None else "response",
                    "WARC-Record-ID": _page_name(page),
                    "WARC-Date": captured,
                    "WARC-Target-URI": url and quote(url, safe=PRINTABLE, errors="surrogatepass"),
                    "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest.as_py())).decode()}",
                    "Content-Type": "application/http; msgtype=response",
                }
                if original is not None:
                    fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                    fields["WARC-Refers-To"] = _page_name(original)
                found.append((url_key(url), *archive.add(_record(fields, head if original is not None else head + payload))))
            yield _captures(found)
        archive.close()

    return run


def _write_index(folder: str):
    """Write sorted captures as blocks and their directory; returns the file with its range of keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directory, block, out, offset, last = [], [], None, 0, ""
        name = f"{uuid.uuid4().hex}.index"

        def write_block():
            nonlocal offset
            packed = _compress(json.dumps(list(zip(*block))).encode())
            out.write(packed)
            directory.append((block[0][0], offset, len(packed)))
            offset += len(packed)
            block.clear()

        for batch in batches:
            for capture in zip(*(batch.column(c).to_pylist() for c in ("key", "file", "offset", "length"))):
                if out is None:
                    files, path = _file_system(folder)
                    files.create_dir(path, recursive=True)
                    out = files.open_output_stream(f"{path}/{name}", compression=None)
                block.append(capture)
                last = capture[0]
                if len(block) == BLOCK_CAPTURES:
                    write_block()
        if out is None:
            return
        if block:
            write_block()
        packed = _compress(json.dumps(list(zip(*directory))).encode())
        out.write(packed)
        out.write(struct.pack(TRAILER, offset, len(packed)))
        out.close()
        yield pa.record_batch([pa.array([name]), pa.array([directory[0][0]]), pa.array([last])], ["index", "first_key", "last_key"])

    return run


def write_archive(
    pages: DataFrame, folder: str, captured: str = "1970-01-01T00:00:00Z", revisits_from: int = 1000, file_bytes: int = FILE_BYTES,
    id_column: str = "page_id", url_column: str = "url", payload_column: str = "html",
) -> None:
    """Write every page to WARC files in ``folder`` and index them.

    Of pages with equal payloads of at least ``revisits_from`` bytes, the one
    with the largest id is a response, the others are revisits of it; if several
    rows have that id, all are responses. Null payloads are empty, null ids
    rank below others, null URLs share the key of an empty one. Repeated rows
    are records of their own, other columns are ignored, and an empty table
    gives an empty archive. ``captured`` is the date of all records.
    ``folder`` is a new one on storage that all executors share.
    """
    spark, folder = pages.sparkSession, folder.rstrip("/")
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit("").cast("binary"))
    pages = pages.select(F.col(id_column).alias("page"), F.col(url_column).alias("url"), payload.alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    shared = pages.filter(F.octet_length("payload") >= revisits_from).groupBy(F.col("digest").alias("of")).agg(F.max("page").alias("original"), F.count("*").alias("n"))
    # As a table of known size it is broadcast if small; if not, Spark splits the join of a payload that very many pages share.
    shared.filter("n > 1").select("of", "original").write.parquet(f"{folder}/shared")
    shared = spark.read.schema(shared.select("of", "original").schema).parquet(f"{folder}/shared")
    original = F.when(~F.col("original").eqNullSafe(F.col("page")), F.col("original"))
    records = pages.join(shared, F.col("digest") == F.col("of"), "left").select(
        F.col("page").cast("string").alias("page"), "url", "payload", "digest", original.cast("string").alias("original")
    )
    records.mapInArrow(_write_records(f"{folder}/records", captured, file_bytes), CAPTURES).write.parquet(f"{folder}/captures")
    captures = spark.read.schema(CAPTURES).parquet(f"{folder}/captures")
    order = ("key", "file", "offset")
    captures.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _write_index(f"{folder}/index"), "index string, first_key string, last_key string"
    ).write.parquet(f"{folder}/index_files")


class _IndexFile:
    """An index file of which only the directory and one block are held."""

    def __init__(self, files: fs.FileSystem, path: str):
        self.file = files.open_input_file(path)
        end = self.file.size() - TRAILER_BYTES
        at, length = struct.unpack(TRAILER, self.file.read_at(TRAILER_BYTES, end))
        self.firsts, self.offsets, self.lengths = self._read(at, length)
        self.held, self.block = None, None

    def _read(self, at: int, length: int) -> list[list]:
        return json.loads(zlib.decompress(self.file.read_at(length, at), wbits=31))

    def captures(self, key: str) -> Iterator[tuple[str, str, int, int]]:
        """All captures with ``key``, which may fill several blocks."""
        number = max(0, bisect_left(self.firsts, key) - 1)
        while number < len(self.firsts) and self.firsts[number] <= key:
            if self.held != number:
                self.held, self.block = number, self._read(self.offsets[number], self.lengths[number])
            keys, *places = self.block
            for i in range(bisect_left(keys, key), bisect_right(keys, key)):
                yield key, *(column[i] for column in places)
            number += 1


def _look_up(folder: str):
    """The captures of each key in its index file; keys come in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _file_system(folder)
        name, index, found = None, None, []
        for batch in batches:
            for asked, key in zip(batch.column("index").to_pylist(), batch.column("key").to_pylist()):
                if asked != name:
                    name, index = asked, _IndexFile(files, f"{path}/{asked}")
                for capture in index.captures(key):
                    found.append(capture)
                    if len(found) == 10_000:
                        yield _captures(found)
                        found = []
        yield _captures(found)

    return run


def _captures(rows: list[tuple[str, str, int, int]]) -> pa.RecordBatch:
    kinds = (pa.string(), pa.string(), pa.int64(), pa.int64())
    columns = list(zip(*rows)) or [()] * 4
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], ["key", "file", "offset", "length"])


def find_captures(spark: SparkSession, folder: str, urls: DataFrame, url_column: str = "url") -> DataFrame:
    """Captures (``key``, ``file``, ``offset``, ``length``) of all ``urls`` in the archive; repeated URLs are looked up once."""
    folder = folder.rstrip("/")

    # One row per index file, of which there are as many as tasks that wrote them; a key lies in one or in neighbours.
    index = spark.read.schema("index string, first_key string, last_key string").parquet(f"{folder}/index_files")
    rows = sorted((r.first_key, r.last_key, r["index"]) for r in index.collect())
    firsts, lasts, names = ([r[i] for r in rows] for i in range(3))

    def places(batches):
        for batch in batches:
            keys = [url_key(u) for u in batch.column(0).to_pylist()]
            found = [(names[i], key) for key in keys for i in range(bisect_left(lasts, key), bisect_right(firsts, key))]
            yield pa.record_batch([pa.array([f[i] for f in found], pa.string()) for i in (0, 1)], ["index", "key"])

    placed = urls.select(url_column).distinct().mapInArrow(places, "index string, key string").distinct()
    return placed.repartition("index").sortWithinPartitions("index", "key").mapInArrow(_look_up(f"{folder}/index"), CAPTURES)


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def _parse(record: bytes, with_payload: bool) -> tuple:
    """What ``read_records`` returns of a record; the payload's length and digest are those of the bytes read."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    size = int(_fields(http)["Content-Length"])
    if fields["WARC-Type"] == "response" and (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return (
        _page_of(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"], size, digest,
        _page_of(fields.get("WARC-Refers-To")), payload if with_payload and fields["WARC-Type"] == "response" else None,
    )


def _read_records(folder: str, with_payload: bool):
    """Records of captures that come sorted by file and offset; neighbours are read together."""
    kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.binary()]
    names = ["page", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _file_system(folder)
        name, file = None, None
        for batch in batches:
            places = list(zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))))
            at = 0
            while at < len(places):
                asked, first, length = places[at]
                if asked != name:
                    name, file = asked, files.open_input_file(f"{path}/{asked}")
                end, after = first + length, at + 1
                while after < len(places) and places[after][:2] == (name, end) and end - first < READ_BYTES:
                    end, after = end + places[after][2], after + 1
                data = file.read_at(end - first, first)
                rows = [_parse(zlib.decompress(data[o - first : o - first + n], wbits=31), with_payload) for _, o, n in places[at:after]]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
                at = after

    return run


def read_records(captures: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of ``captures``, read from the archive by their places.

    Returns ``page`` (the id as text), ``url``, ``record_type`` (response or
    revisit), ``payload_bytes`` and ``payload_digest`` (SHA-1) of the full payload,
    ``refers_to`` (the page that holds a revisit's payload) and, unless left out,
    the ``payload`` of responses. A response whose payload does not match its
    digest raises an error.
    """
    schema = "page string, url string, record_type string, payload_bytes bigint, payload_digest string, refers_to string, payload binary"
    # Captures are small but stand for large records, so their tasks are as many as the session's setting, not joined by size.
    tasks = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stretch = F.floor(F.col("offset") / READ_BYTES)
    placed = captures.repartition(tasks, "file", stretch).sortWithinPartitions("file", "offset")
    records = placed.mapInArrow(_read_records(f"{folder.rstrip('/')}/records", with_payload), schema)
    return records if with_payload else records.drop("payload")
