"""WARC archives of web pages and a two-level index to read them back.

Archives hold one gzip member per record, so a record can be read alone.  The
index sorts captures by reversed-host URL keys into compressed blocks; a sparse
directory keeps each block's first key.  A lookup searches the directory, reads
one block, searches it, and reads the record's byte range.

Tasks reach the archive folder through ``pyarrow.fs``, so it may be a shared
mount or any object store or HDFS that pyarrow opens.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemart.llm.tables import written
from quotemart.session import work_folder

#: Payloads shorter than this are stored again instead of referring to an earlier copy.
REVISIT_BYTES = 1000
#: Captures in an index block, and blocks the directory may hold; larger indexes get larger blocks.
BLOCK_LINES, DIRECTORY_BLOCKS = 3000, 100_000
#: Bytes after which a task starts a new archive file.
ARCHIVE_BYTES = 1_000_000_000

_CAPTURE = "key string, id long, file string, start long, length long"


def url_key(url: str) -> str:
    """``com,example,www)/path?query`` for ``http://www.example.com/path?query``: pages of a domain sort together."""
    url = " ".join(url.split())
    try:
        parts = urlsplit(url)
        host, port = parts.hostname or "", f":{parts.port}" if parts.port else ""
    except ValueError:
        return url
    return ",".join(reversed(host.split("."))) + port + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def _folder(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def record(page_id: int, url: str, payload: bytes, digest: str, size: int, original: int | None) -> bytes:
    """One compressed WARC record; with ``original``, a revisit that refers to that page's response."""
    fields = [("WARC-Type", "response" if original is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{page_id}>"),
              ("WARC-Target-URI", re.sub(r"[\r\n]+", " ", url)), ("WARC-Date", "1970-01-01T00:00:00Z"),
              ("WARC-Payload-Digest", f"sha1:{digest}"), ("Payload-Length", size), ("Content-Type", "application/http;msgtype=response")]
    if original is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{original}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + payload
    head = "".join(f"{k}: {v}\r\n" for k, v in [*fields, ("Content-Length", len(block))])
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", compresslevel=2, mtime=0)


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of one compressed record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per page (``id``, ``url``, ``html``, ``digest``, ``original``); one index row per record.

    A repeated task writes files of its own; only those of the task that
    succeeded are in the index.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _folder(folder)
        out, name, at = None, "", 0
        for batch in batches:
            captures = []
            for row in batch.to_pylist():
                if out is None or at >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    store.create_dir(path)
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                payload = (row["html"] or "").encode()
                data = record(row["id"], row["url"], b"" if row["original"] is not None else payload, row["digest"], len(payload), row["original"])
                out.write(data)
                captures.append((url_key(row["url"]), row["id"], name, at, len(data)))
                at += len(data)
            if captures:
                yield pa.RecordBatch.from_arrays([pa.array(list(x)) for x in zip(*captures)], ["key", "id", "file", "start", "length"])
        if out is not None:
            out.close()

    return pages.select("id", "url", "html", "digest", "original").mapInArrow(run, _CAPTURE)


def write_index(captures: DataFrame, folder: str) -> list[tuple[str, int, str, int, int]]:
    """Write the sorted index blocks; returns the directory: first key and id, file, start and length of each block.

    The directory has at most about ``DIRECTORY_BLOCKS`` rows for any number of captures.
    """
    lines = max(BLOCK_LINES, captures.count() // DIRECTORY_BLOCKS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _folder(folder)
        out, name, at, waiting = None, f"{uuid.uuid4().hex}.index", 0, []

        def flush():
            nonlocal out, at
            if out is None:
                store.create_dir(path)
                out = store.open_output_stream(f"{path}/{name}", compression=None)
            data = zlib.compress("\n".join("\t".join(map(str, row)) for row in waiting).encode())
            out.write(data)
            entry = pa.RecordBatch.from_arrays([pa.array([x]) for x in (*waiting[0][:2], name, at, len(data))],
                                               ["key", "id", "file", "start", "length"])
            at += len(data)
            waiting.clear()
            return entry

        for batch in batches:
            for key, *rest in zip(*(c.to_pylist() for c in batch.columns)):
                waiting.append((key, *rest))
                if len(waiting) >= lines:
                    yield flush()
        if waiting:
            yield flush()
        if out is not None:
            out.close()

    blocks = captures.repartitionByRange("key", "id").sortWithinPartitions("key", "id").mapInArrow(run, _CAPTURE)
    return sorted(tuple(row) for row in blocks.collect())


def find_captures(wanted: DataFrame, directory: list[tuple[str, int, str, int, int]], folder: str) -> DataFrame:
    """Archive positions of the wanted pages (``id``, ``url``), looked up in key order so that a task reads each block once."""
    shared = wanted.sparkSession.sparkContext.broadcast(([(k, i) for k, i, *_ in directory], [tuple(x[2:]) for x in directory]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _folder(folder)
        firsts, places = shared.value
        loaded, rows, keys = -1, [], []
        for batch in batches:
            found = []
            for name in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for number in range(max(0, bisect_left(firsts, name) - 1), bisect_right(firsts, name)):
                    if number != loaded:
                        file, start, length = places[number]
                        with store.open_input_file(f"{path}/{file}") as source:
                            rows = [line.split("\t") for line in zlib.decompress(source.read_at(length, start)).decode().split("\n")]
                        keys, loaded = [(r[0], int(r[1])) for r in rows], number
                    found += [(*name, rows[n][2], int(rows[n][3]), int(rows[n][4])) for n in range(bisect_left(keys, name), bisect_right(keys, name))]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(list(x)) for x in zip(*found)], ["key", "id", "file", "start", "length"])

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([url_key(u) for u in batch.column(1).to_pylist()], pa.string()), batch.column(0)], ["key", "id"])

    asked = wanted.select("id", "url").mapInArrow(keys_of, "key string, id long").distinct()
    return asked.repartitionByRange("key", "id").sortWithinPartitions("key", "id").mapInArrow(run, _CAPTURE)


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """The records at the given positions, read in file order: ``id``, ``url``, ``type``, ``original``, ``bytes``, ``digest`` and ``payload``.

    Size and digest are taken from the payload itself; of a revisit, which has none, from its header.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _folder(folder)
        source, opened = None, None
        for batch in batches:
            rows, held = [], 0
            for file, start, length in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if file != opened:
                    source, opened = store.open_input_file(f"{path}/{file}"), file
                fields, payload = parse_record(source.read_at(length, start))
                original = fields.get("WARC-Refers-To")
                size, digest = ((len(payload), hashlib.sha1(payload).hexdigest()) if original is None
                                else (int(fields["Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:")))
                rows.append((int(fields["WARC-Record-ID"][10:-1]), fields["WARC-Target-URI"], fields["WARC-Type"],
                             None if original is None else int(original[10:-1]), size, digest, payload))
                held += len(payload)
                if held > 16_000_000:
                    yield _records(rows)
                    rows, held = [], 0
            if rows:
                yield _records(rows)

    placed = captures.select("file", "start", "length").repartitionByRange("file", "start").sortWithinPartitions("file", "start")
    return placed.mapInArrow(run, "id long, url string, type string, original long, bytes long, digest string, payload binary")


def _records(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(list(x), kind) for x, kind in zip(zip(*rows), kinds)],
                                      ["id", "url", "type", "original", "bytes", "digest", "payload"])


def archive_pages(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
                  folder: str | None = None) -> DataFrame:
    """Archive all pages, index the archives, and look every page up again.

    Returns ``id_column``, ``payload_bytes``, ``payload_digest`` (hex SHA-1),
    ``record_type`` and ``refers_to``.  Of equal payloads of at least
    ``REVISIT_BYTES`` bytes, the one with the largest id is stored; the others
    refer to it.  Null html and url count as empty.  Rows with a null id are left
    out, and rows that repeat an id with the same url are read back together;
    other columns are ignored.  ``folder`` defaults to a new one below the
    session's checkpoint folder.
    """
    folder = folder or work_folder(pages.sparkSession, "archives")
    named = pages.select(F.col(id_column).cast("long").alias("id"), F.coalesce(url_column, F.lit("")).alias("url"),
                         F.coalesce(html_column, F.lit("")).alias("html")).where("id is not null").withColumn("digest", F.sha1("html"))
    copies = (named.where(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest")
              .agg(F.max("id").alias("newest"), F.count(F.lit(1)).alias("copies")).where("copies > 1").select("digest", "newest"))
    stored = named.join(copies, "digest", "left").withColumn("original", F.when(F.col("id") != F.col("newest"), F.col("newest")))
    captures = written(write_archives(stored, folder), "captures")
    directory = write_index(captures, folder)

    found = read_records(find_captures(named, directory, folder), folder)
    return found.select(F.col("id").alias(id_column), F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
                        F.col("type").alias("record_type"), F.col("original").alias("refers_to"))
