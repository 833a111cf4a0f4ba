"""Exact duplicates found by exchanging compressed fingerprints instead of texts.

1. Every task hashes its texts, sorts the hashes and sends each owner (a range
   of the hash space) its distinct hashes, Golomb-coded: about 5 bytes a text.
2. An owner answers each sender with a bitmap of the hashes that others sent too.
3. Only texts marked there, or repeated within one task, are shuffled and
   compared byte by byte.

Texts are equal when they are identical after lower-casing A-Z.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemart.llm import golomb
from quotemart.llm.tables import id_and_text, written

_BLOCKS = "part long, owner int, codes binary, repeats binary, ids binary, digests binary"
#: Texts whose fingerprints a task gathers before it sends them.
BLOCK_ROWS = 1_000_000


def _fingerprint_blocks(owners: int):
    def blocks(ids: list[np.ndarray], digests: list[bytes], number: int) -> pa.RecordBatch:
        id_array, raw = np.concatenate(ids), np.frombuffer(b"".join(digests), dtype=np.uint8).reshape(-1, 32)
        hashes = raw[:, :8].copy().view(">u8").ravel().astype(np.uint64)
        order = np.argsort(hashes, kind="stable")
        hashes, id_array, raw = hashes[order], id_array[order], raw[order]
        owner = ((hashes >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)).astype(np.int64)
        cuts = np.searchsorted(owner, np.arange(owners + 1))
        rows = []
        for k in np.flatnonzero(np.diff(cuts)):
            a, b = cuts[k], cuts[k + 1]
            distinct, repeats = np.unique(hashes[a:b], return_counts=True)
            rows.append({"part": TaskContext.get().partitionId() * 2**20 + number, "owner": int(k),
                         "codes": golomb.encode(distinct), "repeats": repeats.astype("<u4").tobytes(),
                         "ids": id_array[a:b].astype("<i8").tobytes(), "digests": raw[a:b].tobytes()})
        return pa.RecordBatch.from_pylist(rows, schema=pa.schema([
            ("part", pa.int64()), ("owner", pa.int32()), ("codes", pa.binary()), ("repeats", pa.binary()),
            ("ids", pa.binary()), ("digests", pa.binary())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, digests, number = [], [], 0
        for batch in batches:
            if batch.num_rows:
                ids.append(batch.column(0).to_numpy(zero_copy_only=False))
                digests += [hashlib.sha256(x.lower()).digest() for x in batch.column(1).cast(pa.large_binary()).to_pylist()]
            if len(digests) >= BLOCK_ROWS:
                yield blocks(ids, digests, number)
                ids, digests, number = [], [], number + 1
        if digests:
            yield blocks(ids, digests, number)

    return run


def _answer(table: pa.Table) -> pa.Table:
    """One owner's bitmaps: for every sender, which of its hashes another one sent too."""
    sent = [golomb.decode(x) for x in table.column("codes").to_pylist()]
    every = np.sort(np.concatenate(sent))
    shared = np.unique(every[1:][every[1:] == every[:-1]])
    found = [np.packbits(np.isin(x, shared, assume_unique=True)).tobytes() for x in sent]
    return pa.table({"part": table.column("part"), "owner": table.column("owner"), "bitmap": pa.array(found, pa.binary())})


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text again, marked as a suspect if its hash occurs elsewhere."""
    for batch in batches:
        for row in batch.to_pylist():
            repeats = np.frombuffer(row["repeats"], dtype="<u4")
            marked = np.unpackbits(np.frombuffer(row["bitmap"], dtype=np.uint8), count=len(repeats)).astype(bool)
            ids = np.frombuffer(row["ids"], dtype="<i8")
            digests = pa.Array.from_buffers(pa.binary(32), len(ids), [None, pa.py_buffer(row["digests"])]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(ids), digests, pa.array(np.repeat(marked | (repeats > 1), repeats))],
                                             ["id", "digest", "suspect"])


def _lowered(column: str) -> Column:
    return F.translate(F.coalesce(column, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def text_digest(column: str) -> Column:
    """Hex digest of a text column, the same for all texts that count as equal."""
    return F.sha2(_lowered(column), 256)


def exact_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document with the one that stays of its group of equal texts.

    Returns ``id_column``, ``keep_id`` (largest id of the group), ``group_size``,
    ``kept`` and ``text_sha256`` (hex digest of the lower-cased text).  A null
    text counts as empty, and all empty texts are equal.  Rows with a null id
    are left out.  Rows that repeat an id count one by one in ``group_size`` and
    get the same verdict.  Other columns are ignored; an empty table gives an
    empty result.
    """
    spark = documents.sparkSession
    texts = id_and_text(documents, id_column, text_column)
    owners = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = written(texts.mapInArrow(_fingerprint_blocks(owners), _BLOCKS), "fingerprint-blocks")
    answers = (blocks.select("part", "owner", "codes").groupBy("owner")
               .applyInArrow(_answer, "part long, owner int, bitmap binary"))
    rows = written(blocks.drop("codes").join(answers, ["part", "owner"])
                   .mapInArrow(_unpack, "id long, digest binary, suspect boolean"), "fingerprints")

    # Texts meet the suspects by a sorted join at every size: what is shuffled grows evenly with the input.
    suspects = rows.where("suspect").select("id").distinct().hint("merge")
    groups = (texts.join(suspects, "id", "left_semi").groupBy(_lowered("text").alias("text"))
              .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .where("group_size > 1")
              .select(F.unhex(F.sha2("text", 256)).alias("digest"), "keep_id", "group_size"))
    return (rows.join(groups, "digest", "left")
            .select(F.col("id").alias(id_column), F.coalesce("keep_id", "id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    (F.coalesce("keep_id", "id") == F.col("id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
