"""WARC archives of web pages with a two-level capture index.

Tasks write gzip members, one for each record, and return where each lies. The
index sorts captures by URL with the host reversed, so that a site's pages
stand together, and packs the lines into compressed blocks. Beside each index
file lies its sparse directory: the first key and place of every block. A
reader searches the index files' first keys, then one directory, then one
block, each by halving, and fetches only that block and that record.

Archives and index live in the shared work folder and are opened through
``pyarrow.fs``, so it may be a mounted folder or an object store. Every attempt
of a task writes files of its own and only those of finished tasks are listed,
so lost executors and repeated tasks do no harm.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huarache.llm.skew import lookup, written
from huarache.llm.text import id_text
from huarache.llm.url_filter import split_url
from huarache.session import new_run_dir

SHORTEST_SHARED = 100
LINES_PER_BLOCK = 1000
CAPTURED = "2000-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


@dataclass(frozen=True)
class CaptureIndex:
    """An index of captures: its folder and the first key of every index file, in order."""

    root: str
    first_keys: tuple[str, ...]
    files: tuple[str, ...]

    def fetch(self, keys: DataFrame) -> DataFrame:
        """The captures with the keys in ``keys(key)``, read back from the archives; unknown keys give no row.

        Keys are sorted first, so each task reads neighbouring blocks and
        each block once. A key asked for repeatedly is answered once.
        """
        index = self

        def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            reader, last = _Reader(index), None
            for batch in batches:
                found = []
                for key in batch["key"]:
                    if key != last:
                        found += map(reader.record, reader.places(key))
                    last = key
                yield pd.DataFrame(found, columns=[c.split()[0] for c in CAPTURE.split(", ")], dtype=object).astype({"page_id": "Int64", "refers_to": "Int64"})

        return keys.select("key").repartitionByRange("key").sortWithinPartitions("key").mapInPandas(read, CAPTURE)


def archived(pages: DataFrame, captured: str = CAPTURED) -> CaptureIndex:
    """Write a record for every row of ``pages`` and index the archives.

    The payload is the html in UTF-8 (null: empty). Of equal payloads of at
    least ``SHORTEST_SHARED`` bytes that with the smallest page_id is kept as a
    response and the others are revisits of it. Rows without a page_id, and
    rows that repeat one with the same payload, are written like any other; the
    former always as responses.
    """
    spark = pages.sparkSession
    root = new_run_dir(spark, "web-archive")
    html = F.coalesce("html", F.lit(""))
    full = pages.select(F.col("page_id").cast("long"), F.coalesce("url", F.lit("")).alias("url"), html.alias("html")).withColumn(
        "digest", F.sha2("html", 256)
    )
    shared = written(full.where((F.octet_length("html") >= SHORTEST_SHARED) & F.col("page_id").isNotNull()).select("page_id", "digest"), "payloads")
    first = shared.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = lookup(shared, written(first, "first-payloads"), "digest").where("page_id > refers_to").distinct()
    records = full.join(revisits, ["page_id", "digest"], "left").select(
        capture_key().alias("key"), id_text("page_id"), "url", "html", "digest", id_text("refers_to")
    )
    captures = written(
        records.mapInPandas(lambda batches: _write_records(batches, root, captured), "key string, file string, offset long, length long"), "captures"
    )
    ordered = captures.repartitionByRange("key").sortWithinPartitions("key")
    # One row for each index file.
    files = ordered.mapInPandas(lambda batches: _write_index(batches, root), "first_key string, file string").collect()
    files.sort(key=lambda r: r.first_key)
    return CaptureIndex(root, tuple(r.first_key for r in files), tuple(r.file for r in files))


def round_trips(pages: DataFrame) -> DataFrame:
    """Archive all of ``pages`` and read every capture back.

    ``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` for every
    row, with the size and SHA-256 of the full payload, also for revisits.
    """
    index = archived(pages)
    return index.fetch(pages.select(F.col("page_id").cast("long"), F.coalesce("url", F.lit("")).alias("url")).select(capture_key().alias("key")))


def capture_key() -> Column:
    """The sort key of a page: host reversed, the URL, then the page_id."""
    host, _ = split_url(F.col("url"))
    return F.concat_ws(" ", F.array_join(F.reverse(F.split(host, r"\.")), ","), F.col("url"), F.coalesce(F.col("page_id").cast("string"), F.lit("-")))


def _file_system(root: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it; Spark's name for S3 is known by another one here."""
    scheme, colon, rest = root.partition(":")
    return fs.FileSystem.from_uri("s3:" + rest if colon and scheme in ("s3a", "s3n") else root)


def _write_records(batches: Iterator[pd.DataFrame], root: str, captured: str) -> Iterator[pd.DataFrame]:
    store, folder = _file_system(root)
    store.create_dir(f"{folder}/archives")
    name, out, offset = f"archives/{uuid.uuid4().hex}.warc.gz", None, 0
    for batch in batches:
        out = out or store.open_output_stream(f"{folder}/{name}", compression=None)
        places = []
        for row in batch.itertuples(index=False):
            member = _record(row, captured)
            out.write(member)
            places.append((row.key, name, offset, len(member)))
            offset += len(member)
        yield pd.DataFrame(places, columns=["key", "file", "offset", "length"])
    if out:
        out.close()


def _record(row, captured: str) -> bytes:
    payload = row.html.encode()
    revisit = row.refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{row.page_id or ''}>",
        f"WARC-Date: {captured}",
        f"WARC-Target-URI: {quote(row.url, safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha256:{row.digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{row.refers_to}>"]
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _write_index(batches: Iterator[pd.DataFrame], root: str) -> Iterator[pd.DataFrame]:
    store, folder = _file_system(root)
    store.create_dir(f"{folder}/index")
    name, lines, directory, offset = f"index/{uuid.uuid4().hex}", [], [], 0
    out = None

    def flush() -> None:
        nonlocal lines, offset
        packed = zlib.compress(json.dumps(lines).encode(), 1)
        out.write(packed)
        directory.append((lines[0][0], offset, len(packed)))
        lines, offset = [], offset + len(packed)

    for batch in batches:
        out = out or store.open_output_stream(f"{folder}/{name}", compression=None)
        for line in zip(*(batch[c].tolist() for c in ("key", "file", "offset", "length"))):
            lines.append(line)
            if len(lines) == LINES_PER_BLOCK:
                flush()
    if lines:
        flush()
    if out:
        out.close()
    if directory:
        with store.open_output_stream(f"{folder}/{name}.directory", compression=None) as file:
            file.write(zlib.compress(json.dumps(directory).encode()))
        yield pd.DataFrame({"first_key": [directory[0][0]], "file": [name]})


class _Reader:
    """Finds and reads records; keeps the last few files, directories and blocks."""

    def __init__(self, index: CaptureIndex):
        self._index = index
        self._store, self._folder = _file_system(index.root)
        self._open = lru_cache(64)(lambda name: self._store.open_input_file(f"{self._folder}/{name}"))
        self._directory = lru_cache(4)(self._read_directory)
        self._block = lru_cache(4)(self._read_block)

    def places(self, key: str) -> list[tuple[str, int, int]]:
        """File, offset and length of every record with the key."""
        found = []
        # Equal keys share an index file but can run on over several blocks.
        part = bisect_right(self._index.first_keys, key) - 1
        if part < 0:
            return found
        firsts, blocks = self._directory(self._index.files[part])
        at = bisect_right(firsts, key) - 1
        while at >= 0:
            keys, places = self._block(self._index.files[part], *blocks[at])
            end = bisect_right(keys, key)
            start = end
            while start and keys[start - 1] == key:
                start -= 1
            found += places[start:end]
            if start or not end:
                break
            at -= 1
        return found

    def record(self, place: tuple[str, int, int]) -> tuple:
        name, offset, length = place
        raw = zlib.decompress(self._open(name).read_at(length, offset), wbits=31)
        head, _, rest = raw.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        http, _, body = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
        page_id = _page(fields["WARC-Record-ID"])
        if fields["WARC-Type"] == "revisit":
            size = int(http.rpartition(b": ")[2])
            return page_id, size, fields["WARC-Payload-Digest"].partition(":")[2], "revisit", _page(fields["WARC-Refers-To"])
        return page_id, len(body), hashlib.sha256(body).hexdigest(), "response", None

    def _read_directory(self, name: str) -> tuple[list[str], list[tuple[int, int]]]:
        with self._store.open_input_stream(f"{self._folder}/{name}.directory", compression=None) as file:
            rows = json.loads(zlib.decompress(file.read()))
        return [r[0] for r in rows], [(r[1], r[2]) for r in rows]

    def _read_block(self, name: str, offset: int, length: int) -> tuple[list[str], list[tuple[str, int, int]]]:
        lines = json.loads(zlib.decompress(self._open(name).read_at(length, offset)))
        return [line[0] for line in lines], [tuple(line[1:]) for line in lines]


def _page(urn: str) -> int | None:
    number = urn.rpartition(":")[2].rstrip(">")
    return int(number) if number else None
