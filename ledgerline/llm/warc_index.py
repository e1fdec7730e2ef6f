"""WARC archives with a two-level capture index.

Captures are sorted by reversed-host URL key. Each write task makes one archive
of compressed records and one index file, in which the sorted entries lie in
compressed blocks of 3,000 lines; a sparse directory holds the first key of
every block. A lookup searches the directory, reads one block, searches that,
and reads one record. Files go through Arrow's file systems, so the folder may
be any that executors share: ``file:``, ``s3:``, ``gs:`` or ``hdfs:``.
"""

from __future__ import annotations

import base64
import gzip
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ledgerline.llm.batches import slices
from ledgerline.session import ship_library

BLOCK_LINES = 3000
GZIP_LEVEL = 6
READ_ROWS = 500
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def capture_key(url: Column, identity: Column) -> Column:
    """``com,example,www)/path 0000000000000000042``: sorts captures by domain, then path, then identity."""
    clean = F.regexp_replace(F.coalesce(url, F.lit("")), r"[\x00-\x20\x7f]", "%20")
    host = F.lower(F.regexp_extract(clean, r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    path = F.regexp_replace(clean, r"^[^:/?#]+://[^/?#]*", "")
    surt = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), path)
    return F.concat(surt, F.lit(" "), F.lpad(F.coalesce(identity.cast("string"), F.lit("")), 20, "0"))


def record(kind: str, url: str, identity: object, payload: bytes, digest: str, refers_to: object, date: str) -> bytes:
    """One WARC record; a revisit has the size and digest of its payload but not the payload."""
    body = HTTP_HEAD + (payload if kind == "response" else b"")
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:capture:{identity}>", f"WARC-Date: {date}", f"WARC-Target-URI: {url}", f"WARC-Payload-Digest: sha1:{digest}", f"X-Payload-Length: {len(payload)}"]
    if kind == "revisit":
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:capture:{refers_to}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def _with_origins(rows: Iterator[dict]) -> Iterator[dict]:
    """Pages in order; those that follow the mark of a revisit get its origin."""
    mark: dict = {}
    for row in rows:
        if row["place"] == 0:
            mark = row
        elif mark and (mark["key"], mark["sha"]) == (row["key"], row["sha"]):
            yield row | {"origin": mark["origin"]}
        else:
            yield row


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of one uncompressed record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]


def write_archives(pages: DataFrame, path: str, payload: str = "html", url: str = "url", key: str = "page_id", date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row; null payloads are empty.

    Of rows with equal payloads the one with the largest ``key`` holds it and
    the others revisit that one. Files of failed or repeated tasks are never
    listed in the directory and so never read.
    """
    ship_library(pages.sparkSession)
    clean_url = F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"[\x00-\x20\x7f]", "%20")
    content = F.coalesce(F.col(payload), F.lit(""))
    rows = pages.select(
        capture_key(F.col(url), F.col(key)).alias("key"), F.sha1(content).alias("sha"), F.lit(1).alias("place"),
        F.col(key).alias("id"), clean_url.alias("url"), content.alias("payload"), F.lit(None).cast(pages.schema[key].dataType).alias("origin"),
    )
    # Revisits are found on narrow rows, then sorted in just before their page, so payloads are shuffled once.
    narrow = rows.select("key", "sha", "id")
    origins = narrow.groupBy("sha").agg(F.max("id").alias("origin"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = narrow.join(origins, "sha").where("id != origin").select("key", "sha", F.lit(0).alias("place"), "origin").distinct()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        rows = _with_origins(row for part in slices(batches, "payload") for row in part.to_pylist())
        row = next(rows, None)
        if row is None:
            return
        store.create_dir(folder)
        name, first = uuid.uuid4().hex, row["key"]
        directory: list[tuple[str, int, int]] = []
        lines: list[str] = []
        archive_at = index_at = 0
        with store.open_output_stream(f"{folder}/{name}.warc.gz", compression=None) as archive, store.open_output_stream(f"{folder}/{name}.index", compression=None) as index:
            while row is not None:
                digest = base64.b32encode(bytes.fromhex(row["sha"])).decode()
                kind = "response" if row["origin"] is None else "revisit"
                data = gzip.compress(record(kind, row["url"], row["id"], row["payload"].encode(), digest, row["origin"], date), GZIP_LEVEL, mtime=0)
                archive.write(data)
                lines.append(f"{row['key']}\t{archive_at}\t{len(data)}")
                archive_at += len(data)
                row = next(rows, None)
                if len(lines) == BLOCK_LINES or row is None:
                    block = zlib.compress("\n".join(lines).encode())
                    directory.append((lines[0].partition("\t")[0], index_at, len(block)))
                    index.write(block)
                    index_at += len(block)
                    lines.clear()
        with store.open_output_stream(f"{folder}/{name}.directory", compression=None) as out:
            out.write(zlib.compress(json.dumps(directory).encode()))
        yield pa.RecordBatch.from_pylist([{"file": name, "first": first}])

    ordered = rows.unionByName(revisits, allowMissingColumns=True).repartitionByRange("key").sortWithinPartitions("key", "sha", "place")
    ordered.mapInArrow(write, "file string, first string").write.parquet(f"{path}/parts")


class Reader:
    """Reads records by key; keeps the last directory, block and archive open for sorted lookups."""

    def __init__(self, path: str, firsts: list[bytes], files: list[str]):
        self.store, self.folder = fs.FileSystem.from_uri(path)
        self.firsts, self.files = firsts, files
        self.directory = lru_cache(4)(self._directory)
        self.block = lru_cache(4)(self._block)
        self.open = lru_cache(4)(lambda name: self.store.open_input_file(f"{self.folder}/{name}"))

    def _directory(self, file: str) -> tuple[list[bytes], list[int], list[int]]:
        with self.store.open_input_file(f"{self.folder}/{file}.directory") as source:
            rows = json.loads(zlib.decompress(source.read()))
        return [k.encode() for k, _, _ in rows], [at for _, at, _ in rows], [size for _, _, size in rows]

    def _block(self, file: str, at: int) -> tuple[list[bytes], list[tuple[int, int]]]:
        _, starts, sizes = self.directory(file)
        index = self.open(f"{file}.index")
        index.seek(starts[at])
        lines = [x.split(b"\t") for x in zlib.decompress(index.read(sizes[at])).split(b"\n")]
        return [x[0] for x in lines], [(int(x[1]), int(x[2])) for x in lines]

    def find(self, key: bytes) -> bytes | None:
        """The uncompressed record under a key."""
        part = bisect_right(self.firsts, key) - 1
        if part < 0:
            return None
        file = self.files[part]
        keys, entries = self.block(file, max(0, bisect_right(self.directory(file)[0], key) - 1))
        at = bisect_left(keys, key)
        if at == len(keys) or keys[at] != key:
            return None
        archive = self.open(f"{file}.warc.gz")
        archive.seek(entries[at][0])
        return gzip.decompress(archive.read(entries[at][1]))


def read_captures(spark: SparkSession, path: str, captures: DataFrame, url: str = "url", key: str = "page_id") -> DataFrame:
    """Look up one record per row of ``captures`` and return its ``key``, ``payload_bytes``,
    ``payload_digest``, ``record_type``, ``refers_to`` and own ``payload`` (null for a revisit).

    Rows that the archives lack are left out.
    """
    ship_library(spark)
    parts = sorted((r["first"].encode(), r["file"]) for r in spark.read.parquet(f"{path}/parts").collect())  # one row per archive
    kind = captures.schema[key].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(path, [first for first, _ in parts], [file for _, file in parts])
        for part in batches:
            for at in range(0, part.num_rows, READ_ROWS):
                rows = []
                for identity, place in zip(*(c.to_pylist() for c in part.slice(at, READ_ROWS).columns)):
                    if (data := reader.find(place.encode())) is not None:
                        headers, payload = parse_record(data)
                        origin = re.sub("^<urn:capture:|>$", "", headers.get("WARC-Refers-To", "")) or None
                        kind_, digest = headers["WARC-Type"], headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        rows.append((identity, int(headers["X-Payload-Length"]), digest, kind_, origin, payload if kind_ == "response" else None))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, types)]
                yield pa.RecordBatch.from_arrays(columns, [key, "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])

    types = [to_arrow_type(captures.schema[key].dataType), pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary()]
    places = captures.select(F.col(key), capture_key(F.col(url), F.col(key)).alias("_place"))
    ordered = places.repartitionByRange("_place").sortWithinPartitions("_place")
    found = ordered.mapInArrow(read, f"`{key}` {kind}, payload_bytes long, payload_digest string, record_type string, refers_to string, payload binary")
    return found.withColumn("refers_to", F.col("refers_to").cast(kind))
