"""Web archives with a two-level capture index.

Pages are written as WARC records, each a gzip member of its own. Between records stands one empty gzip
member: any WARC reader skips it, and here it marks where records start. The index sorts captures by
their URL with the host reversed ("com,example)/path") and packs them into compressed blocks; a sparse
directory holds the first and last key of each block. A lookup sorts the wanted keys, finds their blocks in the
directory, searches these by bisection and reads only the bytes of the captures it wants, in one task per archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.fs as fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.llm.storage import stored

SEPARATOR = bytes.fromhex("1f8b08000000000000ff0300") + bytes(8)  # an empty gzip member
BLOCK_CAPTURES = 3_000
ARCHIVE_RECORDS = 5_000
READ_BYTES = 4 * 1024 * 1024
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_ENTRY = "key string, path string, offset long, length long"
_CAPTURE = ("record string, url string, kind string, refers_to string, digest string, payload_bytes long, payload string")


def payload_digest(payload: F.Column) -> F.Column:
    """The base32 SHA-1 of a text in UTF-8."""
    sha = F.sha1(payload)
    letters = []
    for start in range(1, 41, 5):
        bits = F.conv(F.substring(sha, start, 5), 16, 10).cast("int")
        letters += [F.substring(F.lit(_BASE32), F.shiftright(bits, shift).bitwiseAND(31) + 1, F.lit(1)) for shift in (15, 10, 5, 0)]
    return F.concat(*letters)


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   revisit_bytes: int = 0) -> None:
    """Write one record per page to new archives in the folder ``path``.

    Of the pages with equal payloads of at least ``revisit_bytes`` bytes the one with the least id is a
    response with the payload, the others are revisits that name it; smaller payloads are always written.
    A null page is an empty payload, a null id or URL an empty one. Several rows with the least id are all
    responses, and so are equal payloads without any id.
    """
    rows = pages.select(F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("order"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", payload_digest(F.col("html")))
    first = stored(rows.groupBy("digest").agg(F.min("order").alias("first")), "payloads")
    again = (F.octet_length("html") >= revisit_bytes) & ~F.col("order").eqNullSafe(F.col("first"))
    records = rows.join(first, "digest").withColumns({
        "size": F.octet_length("html").cast("long"), "refers_to": F.when(again, F.col("first").cast("string"))})
    records = records.withColumn("html", F.when(~again, F.col("html"))).select(
        "id", "url", "digest", "size", "refers_to", "html",
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"))
    # The text writer puts out the bytes of a record as they are, and the separator after each.
    records.mapInArrow(_record_batches, "record binary").select(F.col("record").cast("string")).write.option(
        "lineSep", SEPARATOR.decode("latin-1")).option("encoding", "ISO-8859-1").option(
        "maxRecordsPerFile", ARCHIVE_RECORDS).text(path)


def _record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), 500):
            yield pa.record_batch([pa.array([_record(**r) for r in batch.slice(first, 500).to_pylist()], pa.binary())], names=["record"])


def _record(id: str | None, url: str | None, digest: str, size: int, refers_to: str | None, html: str | None, date: str) -> bytes:
    clean = re.sub(r"[\x00-\x20%\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if html is None else 'response'}", f"WARC-Record-ID: <urn:page:{id or ''}>",
             f"WARC-Date: {date}", f"WARC-Target-URI: {clean}", f"WARC-Payload-Digest: sha1:{digest}"]
    if html is None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{refers_to}>"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (html or "").encode()
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return gzip.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n", 5, mtime=0)


def parse_record(data: bytes) -> dict:
    """The fields and payload of one compressed record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"\r\nContent-Length: (\d+)", http)[1])
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    number = lambda name: fields[name][len("<urn:page:"):-1] or None if name in fields else None
    return {"record": number("WARC-Record-ID"), "url": unquote(fields["WARC-Target-URI"]), "kind": kind,
            "refers_to": number("WARC-Refers-To"), "digest": digest, "payload_bytes": size,
            "payload": payload.decode() if kind == "response" else None}


def url_key(url: str) -> str:
    """The sort key of a URL: the host's parts in reverse, then the rest; scheme and letter case of the host don't count."""
    host, slash, rest = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*://", "", url).partition("/")
    return ",".join(reversed(host.lower().split("."))) + ")" + slash + rest


def write_index(spark: SparkSession, archives: str, path: str, block_captures: int = BLOCK_CAPTURES) -> None:
    """Index all records of the archives: compressed blocks in ``path``/blocks, their keys in ``path``/directory."""
    # Only names: the tasks read the archives piece by piece.
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(archives).select("path")
    entries = files.mapInArrow(_entry_batches, _ENTRY)
    # The place ends the order, so that captures of one URL can fill several partitions.
    order = ["key", "path", "offset"]
    blocks = entries.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        lambda batches: _block_batches(batches, block_captures), "first string, last string, captures long, block binary")
    # Blocks are numbered in the order of their keys.
    blocks.withColumn("id", F.monotonically_increasing_id()).write.parquet(f"{path}/blocks")
    spark.read.parquet(f"{path}/blocks").select("first", "last", "id").write.parquet(f"{path}/directory")


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path if ":" in path else f"file:{path}"))


def _records(path: str, read_bytes: int = READ_BYTES) -> Iterator[tuple[int, bytes]]:
    """Where each compressed record of an archive starts, and its bytes."""
    store, name = _open(path)
    with store.open_input_stream(name) as archive:
        offset, rest = 0, b""
        while piece := archive.read(read_bytes):
            # Only the end of what was there before can hold part of a separator.
            seen = max(0, len(rest) - len(SEPARATOR) + 1)
            rest += piece
            begin, end = 0, rest.find(SEPARATOR, seen)
            while end >= 0:
                yield offset + begin, rest[begin:end]
                begin = end + len(SEPARATOR)
                end = rest.find(SEPARATOR, begin)
            offset, rest = offset + begin, rest[begin:]


def _entry_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("key", pa.string()), ("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
    for batch in batches:
        for path in batch.column("path").to_pylist():
            rows = []
            for offset, data in _records(path):
                head = zlib.decompressobj(31).decompress(data, 4096).split(b"\r\n\r\n")[0]
                url = re.search(rb"\r\nWARC-Target-URI: (.*?)(\r\n|$)", head)
                if url is None or not url[2]:  # a very long address
                    url = re.search(rb"\r\nWARC-Target-URI: (.*?)\r\n", gzip.decompress(data))
                rows.append({"key": url_key(unquote(url[1].decode())), "path": path, "offset": offset, "length": len(data)})
            yield pa.RecordBatch.from_pylist(rows, schema)


def _block_batches(batches: Iterator[pa.RecordBatch], captures: int) -> Iterator[pa.RecordBatch]:
    rows: list[list] = []

    def block() -> pa.RecordBatch:
        data = zlib.compress("\n".join(map(json.dumps, rows)).encode(), 6)
        return pa.record_batch([pa.array([v]) for v in (rows[0][0], rows[-1][0], len(rows), data)], names=["first", "last", "captures", "block"])

    for batch in batches:
        for row in batch.to_pylist():
            rows.append([row["key"], row["path"], row["offset"], row["length"]])
            if len(rows) == captures:
                yield block()
                rows = []
    if rows:
        yield block()


def find_captures(spark: SparkSession, index: str, urls: DataFrame, url_col: str = "url") -> DataFrame:
    """Every capture of the given URLs, once, read from its byte range. A null URL is an empty one.

    The tasks open the directory and the archives themselves, so these have to lie where pyarrow can open them: a
    shared folder, HDFS or an object store. Each reads only the part of the directory that its own keys fall in.
    """
    @F.arrow_udf("string")
    def key(column: pa.Array) -> pa.Array:
        return pa.array([url_key(u or "") for u in column.to_pylist()], pa.string())
    keys = urls.select(key(url_col).alias("key")).distinct().repartitionByRange("key").sortWithinPartitions("key")
    wanted = keys.mapInArrow(lambda batches: _directory_batches(batches, f"{index}/directory"), "id long, key string")
    blocks = spark.read.parquet(f"{index}/blocks").select("id", "block")
    found = stored(blocks.join(wanted.groupBy("id").agg(F.sort_array(F.collect_list("key")).alias("keys")), "id").mapInArrow(
        _bisected, "path string, offset long, length long"), "captures")
    # Archives have at most ARCHIVE_RECORDS captures. A fixed number of tasks, since their work isn't seen in the size of the ranges.
    archives = max(1, found.select("path").distinct().count())
    return found.repartition(archives, "path").sortWithinPartitions("path", "offset").mapInArrow(_range_batches, _CAPTURE)


def _directory_batches(batches: Iterator[pa.RecordBatch], directory: str) -> Iterator[pa.RecordBatch]:
    """The blocks that can hold each of the sorted keys."""
    store, name = _open(directory)
    part = ds.dataset(name, filesystem=store, format="parquet")
    for batch in batches:
        keys = batch.column("key").to_pylist()
        if not keys:
            continue
        near = part.to_table(filter=(ds.field("first") <= keys[-1]) & (ds.field("last") >= keys[0])).sort_by("id")
        first, last, ids = (near.column(c).to_pylist() for c in ("first", "last", "id"))
        for k in keys:  # a key with very many captures fills several blocks
            held = ids[bisect_left(last, k):bisect_right(first, k)]
            if held:
                yield pa.record_batch([pa.array(held, pa.int64()), pa.array([k] * len(held))], names=["id", "key"])


def _bisected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The places of the wanted keys in each block."""
    for batch in batches:
        for block, keys in zip(batch.column("block"), batch.column("keys").to_pylist()):
            rows = [json.loads(line) for line in zlib.decompress(block.as_py()).split(b"\n")]
            at, found = 0, []
            for k in keys:
                at = bisect_left(rows, k, lo=at, key=lambda r: r[0])
                while at < len(rows) and rows[at][0] == k:
                    found.append(rows[at][1:])
                    at += 1
            if found:
                yield pa.record_batch([pa.array(c) for c in zip(*found)], names=["path", "offset", "length"])


def _range_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in _CAPTURE.split(", ")]
    schema = pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.string()) for n in names])
    known, archive = None, None
    for batch in batches:
        rows = []
        for path, offset, length in zip(*(batch.column(c).to_pylist() for c in ("path", "offset", "length"))):
            if path != known:
                store, name = _open(path)
                known, archive = path, store.open_input_file(name)
            rows.append(parse_record(archive.read_at(length, offset)))
            if len(rows) == 500:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, schema)
