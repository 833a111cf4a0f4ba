"""Spelling variants: frequent words with the rarer words that are one edit away.

A word is a point: how often it has each letter.  One inserted or deleted letter
moves it by 1, one replaced letter by 1 up and 1 down.  So the words near a given one
lie within a small box around it, which a k-d tree over the points finds without
comparing all words: a query follows a branch only while the splits passed so far
allow at most one letter more and one less.  What the tree finds is verified letter
by letter.

The upper part of the tree deals words to tasks: a word is stored in one cell and
looked up in every cell its box touches.  Within a cell, every length has its own
tree, searched by words that are as long, one shorter and one longer.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemart.llm.tables import written

#: Words that a cell holds on average, and words of a leaf inside a cell.
CELL_WORDS, LEAF_WORDS = 15_000, 24
#: Words that decide where the upper part of the tree is split; all words are dealt out by it.
SPLIT_SAMPLE = 50_000
#: Distinct words a task gathers before it sends their counts.
HELD_WORDS = 500_000

#: Each letter's dimension: a-z have their own, the letters from U+00C0 on share 38.
_DIMENSION = np.array([c - 97 if 97 <= c < 123 else 26 + c % 38 for c in range(256)])
_DIMENSIONS = 64


def _counted_words(min_letters: int):
    letters = re.compile(rb"[a-z\xc0-\xff]{%d,}" % min_letters)

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([x.decode("latin-1") for x in counts], pa.string()), pa.array(list(counts.values()), pa.int64())],
                                          ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(letters.findall(text.encode("latin-1", "replace").lower()))
                if len(counts) >= HELD_WORDS:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    return run


def letter_counts(words: list[bytes]) -> np.ndarray:
    """How often each word has each letter."""
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    at = np.repeat(np.arange(len(words)), lengths) * _DIMENSIONS + _DIMENSION[np.frombuffer(b"".join(words), dtype=np.uint8)]
    return np.minimum(np.bincount(at, minlength=len(words) * _DIMENSIONS), 255).reshape(-1, _DIMENSIONS).astype(np.uint8)


class Tree:
    """A k-d tree: inner nodes split at a letter's count, leaves hold the indexes of their points."""

    def __init__(self, points: np.ndarray, leaf_size: int, index: np.ndarray | None = None):
        self.index = np.arange(len(points)) if index is None else index
        self.low = None
        here = points[self.index]
        if len(here) <= leaf_size:
            return
        below = np.array([(here <= s).mean(axis=0) for s in range(4)])
        self.split, self.letter = (int(x) for x in np.unravel_index(np.argmin(np.abs(below - 0.5)), below.shape))
        if not 0 < below[self.split, self.letter] < 1:
            return
        is_low = here[:, self.letter] <= self.split
        self.low, self.high = Tree(points, leaf_size, self.index[is_low]), Tree(points, leaf_size, self.index[~is_low])
        self.index = None

    def leaves(self) -> list[Tree]:
        """All leaves, from the lowest to the highest."""
        return [self] if self.low is None else self.low.leaves() + self.high.leaves()

    def search(self, queries: np.ndarray, more: int = 1, less: int = 1) -> Iterator[tuple[Tree, np.ndarray]]:
        """Every leaf with the queries that may have points there with up to ``more`` letters more and ``less`` letters less."""
        start = np.arange(len(queries))
        yield from self._search(queries, start, np.full(len(queries), more, dtype=np.int16), np.full(len(queries), less, dtype=np.int16), {})

    def _search(self, queries, at, more, less, box):
        """``more`` and ``less`` are what the splits passed so far have left; ``box`` has the bounds of letters split before."""
        if not len(at):
            return
        if self.low is None:
            yield self, at
            return
        counts = queries[at, self.letter].astype(np.int16)
        floor, ceiling = box.get(self.letter, (0, 255))
        more_high = more + np.maximum(floor - counts, 0) - np.maximum(self.split + 1 - counts, 0)
        less_low = less + np.maximum(counts - ceiling, 0) - np.maximum(counts - self.split, 0)
        low, high = less_low >= 0, more_high >= 0
        yield from self.low._search(queries, at[low], more[low], less_low[low], box | {self.letter: (floor, self.split)})
        yield from self.high._search(queries, at[high], more_high[high], less[high], box | {self.letter: (self.split + 1, ceiling)})


def _unary(counts: np.ndarray) -> np.ndarray:
    """64 bits of a word's letters; one letter more or less changes at most one bit."""
    bits = np.zeros(len(counts), dtype=np.uint64)
    for letter in range(_DIMENSIONS):
        bits |= (counts[:, letter] & 1).astype(np.uint64) << np.uint64(letter)
    return bits


def one_edit_apart(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which words of ``left`` become those of ``right`` by one edit; both are letter tables, ``right`` as wide or one wider."""
    width = left.shape[1]
    if right.shape[1] == width:
        return (left != right).sum(axis=1) == 1
    before = np.logical_and.accumulate(left == right[:, :width], axis=1).sum(axis=1)
    behind = np.logical_and.accumulate((left == right[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return before + behind >= width


def near_pairs(queries: list[bytes], points: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of a query and a point that are one edit apart."""
    found = [(np.zeros(0, dtype=np.int64),) * 2]
    tables = [{}, {}]
    for words, by_length in zip((queries, points), tables):
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            here = [words[i] for i in at.tolist()]
            counts = letter_counts(here)
            by_length[int(length)] = at, counts, _unary(counts), np.frombuffer(b"".join(here), dtype=np.uint8).reshape(-1, length)
    for length, (point_at, counts, point_bits, point_letters) in tables[1].items():
        tree = Tree(counts, LEAF_WORDS)
        for change in (-1, 0, 1):
            if length - change not in tables[0]:
                continue
            query_at, query_counts, query_bits, query_letters = tables[0][length - change]
            for leaf, at in tree.search(query_counts, int(change >= 0), int(change <= 0)):
                close = np.bitwise_count(query_bits[at][:, None] ^ point_bits[leaf.index][None, :]) <= 2
                q, p = np.nonzero(close)
                q, p = at[q], leaf.index[p]
                pair = (query_letters[q], point_letters[p])
                same = one_edit_apart(*(pair if change >= 0 else pair[::-1]))
                found.append((query_at[q[same]], point_at[p[same]]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _dealt(tree: Tree):
    """Rows of words for their own cell, and for every cell that may hold words near them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = {id(leaf): i for i, leaf in enumerate(tree.leaves())}
        for batch in batches:
            counts = letter_counts([x.encode("latin-1") for x in batch.column(0).to_pylist()])
            for stored, reach in ((True, 0), (False, 1)):
                for leaf, at in tree.search(counts, reach, reach):
                    rows = batch.take(pa.array(at))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), cells[id(leaf)], dtype=np.int32)), pa.array(np.full(len(at), stored)),
                                                      *rows.columns], ["cell", "stored", "word", "n"])
    return run


def _near_in_cell(table: pa.Table) -> pa.Table:
    """For each word looked up here: how many near words the cell stores, and the most frequent of them."""
    stored = table.column("stored").to_numpy()
    words, n = np.array(table.column("word").to_pylist(), dtype=object), table.column("n").to_numpy()
    order = np.argsort(words[stored].astype(str), kind="stable")
    points, point_n = words[stored][order], n[stored][order]
    queries = words[~stored]
    q, p = near_pairs(*([x.encode("latin-1") for x in side] for side in (queries, points)))
    order = np.lexsort((p, -point_n[p], q))
    q, p = q[order], p[order]
    first = np.flatnonzero(np.diff(q, prepend=-1))
    return pa.table({"word": pa.array(queries[q[first]], pa.string()), "near": np.diff(np.append(first, len(q))),
                     "best": pa.array(points[p[first]], pa.string()), "best_n": point_n[p[first]]})


def word_counts(texts: DataFrame, text_column: str = "text", min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and ``n`` of all words of the texts: runs of letters up to U+00FF, with A-Z lower-cased."""
    text = texts.select(F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    return (text.mapInArrow(_counted_words(min_letters), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def spelling_variants(documents: DataFrame, text_column: str = "text", min_letters: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Every word with the frequent word it may be a misspelling of.

    Words have at least ``min_letters`` letters and occur at least ``min_count``
    times.  Two are near if one inserted, deleted or replaced letter turns one
    into the other.  ``form`` is the near word found most often (of equal ones
    the first in code-point order) if it occurs at least ``ratio`` times as
    often, else null; ``root`` is where following the forms ends.  Also returns
    ``n``, ``n_near`` (number of near words) and ``form_n``.  Null texts have no
    words, repeated rows count as often as they occur, other columns are
    ignored, and a table without such words gives an empty result.
    """
    spark = documents.sparkSession
    words = written(word_counts(documents, text_column, min_letters, min_count), "word-counts")
    size = words.agg(F.count(F.lit(1)).alias("words"), F.max("n").alias("most")).first()
    sample = [x.word.encode("latin-1") for x in words.orderBy(F.xxhash64("word"), "word").limit(SPLIT_SAMPLE).select("word").collect()]
    tree = Tree(letter_counts(sample), max(1, len(sample) * CELL_WORDS // max(1, size.words)))

    near = (words.mapInArrow(_dealt(tree), "cell int, stored boolean, word string, n long").groupBy("cell")
            .applyInArrow(_near_in_cell, "word string, near long, best string, best_n long")
            .groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct((-F.col("best_n")).alias("rank"), "best")).alias("best")))
    result = written(words.join(near, "word", "left")
                     .withColumn("is_variant", F.coalesce(-F.col("best.rank") >= ratio * F.col("n"), F.lit(False)))
                     .select("word", F.when(F.col("is_variant"), F.col("best.best")).alias("form"), "n",
                             F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("is_variant"), -F.col("best.rank")).alias("form_n")), "spelling-forms")

    steps = written(result.where("form is not null").select("word", F.col("form").alias("root")), "spelling-steps")
    longest = 0
    while ratio ** longest <= (size.most or 0):
        longest += 1
    for _ in range(longest.bit_length()):
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = written(steps.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "spelling-steps")
    return (result.join(steps, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
