r"""WARC archives of web pages and a two-level index of their captures.

Each task writes archives of gzip members, one for each record.  Pages with
equal payloads are stored once; later ones are ``revisit`` records.  The
captures are sorted by a key that starts with the reversed host and written in
compressed blocks.  A sparse directory keeps the first key of every block, so a
look-up searches the directory, reads one block by its byte range, searches the
block, and then reads just the record.
"""

from __future__ import annotations

import gzip
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbandit.session import delete_at_exit, materialize, shared_dir, ship_package

BLOCK_CAPTURES = 1000
TASK_CAPTURES = 4000
CAPTURE_DATE = "2024-01-01T00:00:00Z"
CAPTURE = "key string, archive string, offset bigint, length bigint"
DIRECTORY = "first_key string, last_key string, file string, offset bigint, length bigint"


@dataclass(frozen=True)
class CaptureIndex:
    """Folder of the sorted blocks, and the table of their first keys."""

    directory: DataFrame
    directory_path: str


def capture_key(url: Column, page_id: Column) -> Column:
    """``com,example,www)/path`` and the page id, so that the pages of a host lie together."""
    url = F.coalesce(url, F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#\s]*)", 1))
    path = F.regexp_replace(F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#\s]*", ""), r"\s", "%20")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), path, F.lit(" "),
                    F.coalesce(page_id.cast("string"), F.lit("-")))


def _open(uri: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri)


def _record(url: str | None, page_id: int | None, payload: bytes, first: int | None, revisit: bool) -> bytes:
    import base64
    import hashlib

    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {name(page_id)}",
             f"WARC-Date: {CAPTURE_DATE}", "WARC-Target-URI: " + "".join((url or "").split()),
             "WARC-Payload-Digest: sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()]
    if revisit:
        lines += [f"WARC-Refers-To: {name(first)}",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}", "", ""]
    return "\r\n".join(lines).encode() + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write one record for each row of ``pages`` below ``folder``; returns the captures' keys and places.

    Of equal payloads (null counts as empty) the one with the smallest id is a
    response and the others revisit it; repeated rows of that id are responses too.
    """
    ship_package(pages.sparkSession)
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"),
                        F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload")).withColumn("digest", F.sha2("payload", 256))
    firsts = rows.groupBy("digest").agg(F.min("page_id").alias("first"))
    records = rows.join(firsts, "digest").select(
        "url", "page_id", "payload", "first", (~F.col("page_id").eqNullSafe(F.col("first"))).alias("revisit"),
        capture_key(F.col("url"), F.col("page_id")).alias("key"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import uuid

        # A name of its own for each attempt: what a failed one leaves is never referred to.
        system, path = _open(f"{folder}/{uuid.uuid4().hex}.warc.gz")
        out, offset = None, 0
        for batch in batches:
            if out is None:
                system.create_dir(path.rsplit("/", 1)[0], recursive=True)
                out = system.open_output_stream(path, compression=None)
            places = []
            for i in range(batch.num_rows):
                data = gzip.compress(_record(*(batch.column(c)[i].as_py() for c in range(5))), 6, mtime=0)
                out.write(data)
                places.append((offset, len(data)))
                offset += len(data)
            yield pa.RecordBatch.from_arrays([batch.column(5), pa.array([path.rsplit("/", 1)[1]] * len(places), pa.string()), *(
                pa.array([p[k] for p in places], pa.int64()) for k in (0, 1))], names=["key", "archive", "offset", "length"])
        if out is not None:
            out.close()

    return materialize(records.mapInArrow(write, CAPTURE))


def build_index(captures: DataFrame, folder: str, block_captures: int = BLOCK_CAPTURES) -> CaptureIndex:
    """Sort ``captures`` by key into compressed blocks below ``folder`` and keep the directory of the blocks."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import uuid

        system, path = _open(f"{folder}/{uuid.uuid4().hex}.cdx.gz")
        out, offset, lines, blocks = None, 0, [], []

        def flush(n: int) -> None:
            nonlocal offset
            data = gzip.compress("\n".join("\t".join(map(str, x)) for x in lines[:n]).encode(), 6, mtime=0)
            out.write(data)
            blocks.append((lines[0][0], lines[n - 1][0], path.rsplit("/", 1)[1], offset, len(data)))
            offset += len(data)
            del lines[:n]

        for batch in batches:
            if out is None:
                system.create_dir(path.rsplit("/", 1)[0], recursive=True)
                out = system.open_output_stream(path, compression=None)
            lines += zip(*(c.to_pylist() for c in batch.columns))
            while len(lines) > block_captures:
                flush(block_captures)
        if lines:
            flush(len(lines))
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_pylist([dict(zip(("first_key", "last_key", "file", "offset", "length"), b)) for b in blocks], schema=pa.schema(
            [("first_key", pa.string()), ("last_key", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]))

    spark = captures.sparkSession
    blocks = captures.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(write, DIRECTORY)
    path = f"{folder}/directory"
    blocks.write.parquet(path)
    return CaptureIndex(spark.read.parquet(path), path)


def read_captures(index: CaptureIndex, keys: DataFrame, blocks: str, archives: str) -> DataFrame:
    """Records of the captures named in column ``key`` of ``keys``, read back through the index.

    A key that the index lacks gives no row; one with several captures gives each.
    """
    path = index.directory_path

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.compute as pc
        import pyarrow.dataset as ds

        system, _ = _open(f"{blocks}/x")
        root, archive_root = (_open(f"{folder}/x")[1][:-2] for folder in (blocks, archives))
        block_key, entries, opened = None, [], {}

        def read_range(name: str, offset: int, length: int) -> bytes:
            if name not in opened:
                if len(opened) >= 64:
                    opened.pop(next(iter(opened))).close()
                opened[name] = system.open_input_file(name)
            opened[name].seek(offset)
            return gzip.decompress(opened[name].read(length))

        for batch in batches:
            wanted = batch.column(0).to_pylist()
            if not wanted:
                continue
            # The keys come sorted, so only a stretch of the directory is needed.
            stretch = ds.dataset(_open(path)[1], filesystem=system, format="parquet").to_table(
                filter=(pc.field("last_key") >= wanted[0]) & (pc.field("first_key") <= wanted[-1])).sort_by("first_key").to_pylist()
            last_keys = [b["last_key"] for b in stretch]
            found = []
            for key in wanted:
                at = bisect_left(last_keys, key)
                while at < len(stretch) and stretch[at]["first_key"] <= key:
                    block = stretch[at]
                    if (block["file"], block["offset"]) != block_key:
                        block_key = (block["file"], block["offset"])
                        text = read_range(f"{root}/{block['file']}", block["offset"], block["length"]).decode()
                        entries = [line.split("\t") for line in text.split("\n")]
                    low, high = (search(entries, key, key=lambda e: e[0]) for search in (bisect_left, bisect_right))
                    for _, archive, offset, length in entries[low:high]:
                        found.append({"key": key, **parse_record(read_range(f"{archive_root}/{archive}", int(offset), int(length)))})
                    at += 1
            yield pa.RecordBatch.from_pylist(found, schema=RECORD)
        for file in opened.values():
            file.close()

    # Keys are small, so that Spark would merge their partitions; the records behind them aren't.
    tasks = max(1, -(-keys.count() // TASK_CAPTURES))
    ordered = keys.select("key").distinct().repartitionByRange(tasks, "key").sortWithinPartitions("key")
    return ordered.mapInArrow(read, "key string, page_id bigint, record_type string, payload_digest string, "
                                    "payload_bytes bigint, refers_to bigint, payload binary")


RECORD = pa.schema([("key", pa.string()), ("page_id", pa.int64()), ("record_type", pa.string()), ("payload_digest", pa.string()),
                    ("payload_bytes", pa.int64()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def parse_record(record: bytes) -> dict:
    """Fields of one WARC record; the payload of a revisit is null, its size comes from the stored HTTP header."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
    http, _, body = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    number = lambda name: int(name[10:-1]) if name and name[10:-1] else None
    revisit = fields["WARC-Type"] == "revisit"
    return {"page_id": number(fields["WARC-Record-ID"]), "record_type": fields["WARC-Type"],
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "payload_bytes": size,
            "refers_to": number(fields.get("WARC-Refers-To")), "payload": None if revisit else body}


def archived_pages(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Every page written to WARC archives and read back through the capture index."""
    if folder is None:
        folder = shared_dir(spark, "web_archive")
        delete_at_exit(spark, folder)
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    captures = write_archives(pages, f"{folder}/archives")
    index = build_index(captures, f"{folder}/index")
    return read_captures(index, captures, f"{folder}/index", f"{folder}/archives").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
