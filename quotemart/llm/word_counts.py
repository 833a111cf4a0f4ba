"""How common the words of each text are in all other texts, for a vocabulary without limits.

Each word belongs to one of many owners.  Blocks of texts tell the owners which
texts hold their words and how often; an owner adds up a word's occurrences and
answers with one sum per text of each block.  Texts do not move, and a very
frequent word counts once per text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemart.llm.words import Words, text_chunks

#: Words of a block; a task's temporary arrays take about 60 bytes for each.
BLOCK_WORDS = 2_000_000
#: Logarithms are rounded to this part of a bit, so that sums do not depend on the order of adding.
_STEPS = 1024

_BLOCK = "owner int, block long, n_texts int, words binary, spread binary, texts binary, counts binary, keys binary"
_ANSWER = "block long, sums binary, keys binary"


def _packed(values: np.ndarray) -> bytes:
    """Unsigned integers in as few bytes each as the largest needs."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0)))).tobytes()


def _unpacked(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(data, dtype=f"<u{len(data) // count}").astype(np.int64)


def _blocks(owners: int):
    def block(number: int, hashes: np.ndarray, text_of: np.ndarray, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        words, word_of = np.unique(hashes, return_inverse=True)
        pairs, counts = np.unique(word_of * len(keys) + text_of, return_counts=True)
        pair_word, pair_text = np.divmod(pairs, len(keys))
        spread = np.bincount(pair_word, minlength=len(words))
        owner = ((words >> np.uint64(32)) * np.uint64(owners)) >> np.uint64(32)
        cuts = np.searchsorted(owner, np.arange(owners + 1, dtype=np.uint64))
        pair_cuts = np.concatenate([[0], np.cumsum(spread)])[cuts]
        rest = keys.tobytes()
        for k in np.flatnonzero(np.diff(cuts)):
            own, held = slice(cuts[k], cuts[k + 1]), slice(pair_cuts[k], pair_cuts[k + 1])
            yield pa.RecordBatch.from_pylist([{
                "owner": int(k), "block": number, "n_texts": len(keys), "words": words[own].tobytes(), "spread": _packed(spread[own]),
                "texts": _packed(pair_text[held]), "counts": _packed(counts[held]), "keys": rest}], _arrow_schema())
            rest = None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        hashes, text_of, keys, n_words, n_texts = [], [], [], 0, 0
        for batch in batches:
            marks = np.stack([batch.column(i).to_numpy() for i in range(2)], axis=1)
            for begin, chunk in text_chunks(batch.column(2)):
                words = Words(chunk)
                hashes.append(words.hashes)
                text_of.append(n_texts + np.repeat(np.arange(len(chunk)), np.diff(words.first)))
                keys.append(marks[begin:begin + len(chunk)])
                n_words, n_texts = n_words + len(words.hashes), n_texts + len(chunk)
                if n_words >= BLOCK_WORDS:
                    yield from block(number, *map(np.concatenate, (hashes, text_of, keys)))
                    number += 1
                    hashes, text_of, keys, n_words, n_texts = [], [], [], 0, 0
        if n_words:
            yield from block(number, *map(np.concatenate, (hashes, text_of, keys)))

    return run


def _arrow_schema() -> pa.Schema:
    return pa.schema([("owner", pa.int32()), ("block", pa.int64()), ("n_texts", pa.int32()),
                      *((x, pa.binary()) for x in ("words", "spread", "texts", "counts", "keys"))])


def _answers(table: pa.Table) -> pa.Table:
    """For one owner's words: what they add to the sum of each text of each block."""
    blocks = table.to_pylist()
    words = [np.frombuffer(b["words"], dtype="<u8") for b in blocks]
    spreads = [_unpacked(b["spread"], len(w)) for b, w in zip(blocks, words)]
    counts = [_unpacked(b["counts"], int(s.sum())) for b, s in zip(blocks, spreads)]
    _, word_of = np.unique(np.concatenate(words), return_inverse=True)
    in_block = np.concatenate([np.add.reduceat(c, np.cumsum(s) - s) for c, s in zip(counts, spreads)])
    everywhere = np.bincount(word_of, in_block).astype(np.int64)[word_of]
    sums, at = [], 0
    for b, s, c in zip(blocks, spreads, counts):
        elsewhere = np.repeat(everywhere[at:at + len(s)], s) - c
        at += len(s)
        steps = np.rint(np.log2(1 + elsewhere) * _STEPS) * c
        sums.append(_packed(np.bincount(_unpacked(b["texts"], len(c)), steps, minlength=b["n_texts"]).astype(np.int64)))
    return pa.table({"block": table.column("block"), "sums": pa.array(sums, pa.binary()), "keys": table.column("keys")})


def _per_text(table: pa.Table) -> pa.Table:
    """The texts of one block with their sums over all owners."""
    keys = np.frombuffer(next(x for x in table.column("keys").to_pylist() if x is not None), dtype="<i8").reshape(-1, 2)
    total = np.zeros(len(keys), dtype=np.int64)
    for sums in table.column("sums").to_pylist():
        total += _unpacked(sums, len(keys))
    return pa.table({"id": keys[:, 0].copy(), "mark": keys[:, 1].copy(), "log_counts": total / _STEPS})


def word_log_counts(texts: DataFrame) -> DataFrame:
    """``id``, ``mark`` and ``log_counts``: the sum, over a text's words, of log2(1 + occurrences in all other texts).

    ``texts`` has the longs ``id`` and ``mark``, which together stand for one
    text, and ``text``.  Rows that repeat all three give one row, and count as
    other texts of each other.  Texts without words are left out where a whole
    block has none.
    """
    owners = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    answers = texts.select("id", "mark", "text").mapInArrow(_blocks(owners), _BLOCK).groupBy("owner").applyInArrow(_answers, _ANSWER)
    return (answers.groupBy("block").applyInArrow(_per_text, "id long, mark long, log_counts double")
            .groupBy("id", "mark").agg(F.max("log_counts").alias("log_counts")))
