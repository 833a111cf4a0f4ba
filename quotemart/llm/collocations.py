"""Phrases whose words occur together more often than apart, from a weighted de Bruijn graph.

The nodes of the graph are runs of ``longest - 1`` words, and an edge is a run of
``longest`` words that leads from its first words to its last ones.  Only edges are
counted: every word of a text begins exactly one, and where a piece of text ends
too early, end marks fill the edge up.  A shorter phrase occurs as often as the
edges that begin with it, so its count is the flow of its node, end marks included.

Tasks send each owner (a range of node hashes) its edges as sorted arrays in which
edges with a common beginning store it once.  An owner adds them up and returns
phrases that are frequent enough, and partial flows of single words.
Where frequent edges follow one another without branching, they form one path:
a fixed wording that is longer than its phrases.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemart.llm.tables import written
from quotemart.llm.words import Words, mix, text_chunks
from quotemart.operators.components import connected_components

#: Bytes that end a piece, besides line breaks.
_MARKS = bytes.maketrans(b".,;:!?", b"\n" * 6)
#: Edges a task gathers before it sends them.
BLOCK_EDGES = 2_000_000
_END = np.uint64(0)


def _language_hash(lang: str) -> np.uint64:
    return np.frombuffer(hashlib.blake2b(lang.encode(), digest_size=8).digest(), dtype="<u8")[0]


def _words(texts: list[bytes]) -> Words:
    return Words([x.lower().translate(_MARKS) for x in texts])


def edges_of(texts: list[bytes], langs: list[str], longest: int) -> np.ndarray:
    """One row for each word: the language's hash and the hashes of ``longest`` words from there on, end marks behind a piece."""
    words = _words(texts)
    breaks = np.cumsum((words.buffer >= 10) & (words.buffer <= 13))
    piece = np.concatenate([breaks[words.starts], np.full(longest, -1)])
    hashes = np.concatenate([words.hashes, np.zeros(longest, dtype=np.uint64)])
    n = len(words.starts)
    names = {x: _language_hash(x) for x in set(langs)}
    rows = np.empty((longest + 1, n), dtype=np.uint64)
    rows[0] = np.repeat(np.array([names[x] for x in langs], dtype=np.uint64), np.diff(words.first))
    for k in range(longest):
        rows[k + 1] = np.where(piece[k:n + k] == piece[:n], hashes[k:n + k], _END)
    return rows


def added_up(edges: np.ndarray, weights: np.ndarray, major: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct edges in order (by ``major`` first) with the sums of their weights."""
    keys = list(edges[::-1]) + ([] if major is None else [major])
    order = np.lexsort(keys)
    edges = edges[:, order]
    starts = np.flatnonzero(_changes(edges, len(edges)))
    return edges[:, starts], np.add.reduceat(weights[order], starts) if len(starts) else weights[:0]


def _changes(edges: np.ndarray, length: int) -> np.ndarray:
    """Where the first ``length`` hashes differ from those of the edge before."""
    changed = np.zeros(edges.shape[1], dtype=bool)
    changed[:1] = True
    for row in edges[:length]:
        changed[1:] |= row[1:] != row[:-1]
    return changed


def packed(edges: np.ndarray, weights: np.ndarray) -> bytes:
    """Sorted edges as bytes; a hash is stored only where it or one before it changes."""
    parts = [weights.astype("<u4").tobytes()]
    for length in range(1, len(edges) + 1):
        changed = _changes(edges, length)
        parts += [np.packbits(changed).tobytes(), edges[length - 1][changed].tobytes()]
    return np.array([edges.shape[1]], dtype="<i8").tobytes() + b"".join(parts)


def unpacked(data: bytes, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The edges and weights behind :func:`packed`, with ``depth`` hashes each."""
    n, at = int(np.frombuffer(data, dtype="<i8", count=1)[0]), 8
    weights = np.frombuffer(data, dtype="<u4", count=n, offset=at).astype(np.int64)
    at += 4 * n
    edges = np.empty((depth, n), dtype=np.uint64)
    for row in edges:
        changed = np.unpackbits(np.frombuffer(data, dtype=np.uint8, count=-(-n // 8), offset=at), count=n)
        at += -(-n // 8)
        stored = int(changed.sum())
        row[:] = np.frombuffer(data, dtype="<u8", count=stored, offset=at)[np.cumsum(changed, dtype=np.int64) - 1]
        at += 8 * stored
    return edges, weights


def _edge_blocks(longest: int, owners: int):
    def blocks(found: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        edges = np.concatenate(found, axis=1)
        owner = (mix(mix(edges[1], 1) + edges[2] + edges[0]) >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)
        edges, weights = added_up(edges, np.ones(edges.shape[1], dtype=np.int64), owner)
        owner = (mix(mix(edges[1], 1) + edges[2] + edges[0]) >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)
        cuts = np.searchsorted(owner, np.arange(owners + 1, dtype=np.uint64))
        for k in np.flatnonzero(np.diff(cuts)):
            part = slice(cuts[k], cuts[k + 1])
            yield pa.RecordBatch.from_arrays([pa.array([int(k)], pa.int32()), pa.array([packed(edges[:, part], weights[part])], pa.binary())],
                                             ["owner", "edges"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for begin, texts in text_chunks(batch.column(1)):
                found.append(edges_of(texts, langs[begin:begin + len(texts)], longest))
                held += found[-1].shape[1]
                if held >= BLOCK_EDGES:
                    yield from blocks(found)
                    found, held = [], 0
        if held:
            yield from blocks(found)

    return run


def _flows(longest: int, least: int):
    """Phrases of one owner: whole counts from two words on, and parts of the counts of single words and languages."""
    def run(table: pa.Table) -> pa.Table:
        parts = [unpacked(x, longest + 1) for x in table.column("edges").to_pylist()]
        edges, weights = added_up(np.concatenate([e for e, _ in parts], axis=1), np.concatenate([w for _, w in parts]))
        phrases, flows = [], []
        for length in range(1, longest + 2):
            starts = np.flatnonzero(_changes(edges, length))
            flow = np.add.reduceat(weights, starts)
            keep = (edges[length - 1][starts] != _END) & ((flow >= least) | (length <= 2))
            hashes = np.ascontiguousarray(edges[:length, starts[keep]].T).view(np.int64).ravel()
            phrases.append(pa.ListArray.from_arrays(np.arange(0, len(hashes) + 1, length, dtype=np.int32), hashes))
            flows.append(flow[keep])
        return pa.table({"phrase": pa.chunked_array(phrases), "flow": np.concatenate(flows)})
    return run


def _spelt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each batch with their hashes."""
    for batch in batches:
        for _, texts in text_chunks(batch.column(0)):
            words = _words(texts)
            hashes, first = np.unique(words.hashes, return_index=True)
            raw = words.buffer.tobytes()
            spelt = [raw[a:b].decode("utf-8", "replace") for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(spelt, pa.string())], ["word_hash", "word"])


def phrase_flows(texts: DataFrame, longest: int, least: int) -> DataFrame:
    """``phrase`` (hashes of the language and up to ``longest`` words) with its count ``f``.

    Holds all languages (as empty phrases) and all phrases and words found at
    least ``least`` times.  ``texts`` has the columns ``lang`` and ``text``.
    """
    owners = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = written(texts.mapInArrow(_edge_blocks(longest, owners), "owner int, edges binary").groupBy("owner")
                    .applyInArrow(_flows(longest, least), "phrase array<long>, flow long"), "phrase-flows")
    short = (parts.where("size(phrase) <= 2").groupBy("phrase").agg(F.sum("flow").alias("f"))
             .where(f"size(phrase) = 1 or f >= {least}"))
    return written(short.unionByName(parts.where("size(phrase) > 2").withColumnRenamed("flow", "f")), "phrase-counts")


def fixed_wordings(counts: DataFrame, longest: int) -> DataFrame:
    """``phrase`` of every frequent edge with ``wording_words``, the length of the unbranched path it lies on."""
    edges = counts.where(f"size(phrase) = {longest + 1}").select(
        "phrase", F.xxhash64("phrase").alias("edge"), F.slice("phrase", 1, longest).alias("source"),
        F.concat(F.slice("phrase", 1, 1), F.slice("phrase", 3, longest - 1)).alias("target"))
    into = edges.groupBy(F.col("target").alias("node")).agg(F.min("edge").alias("a"), F.count(F.lit(1)).alias("ways_in"))
    out = edges.groupBy(F.col("source").alias("node")).agg(F.min("edge").alias("b"), F.count(F.lit(1)).alias("ways_out"))
    paths = connected_components(into.join(out, "node").where("ways_in = 1 and ways_out = 1"))
    lengths = paths.groupBy("component").agg(F.count(F.lit(1)).alias("edges"))
    return (edges.join(paths.join(lengths, "component").select(F.col("id").alias("edge"), "edges"), "edge", "left")
            .select("phrase", (F.coalesce("edges", F.lit(1)) + longest - 1).alias("wording_words")))


def scored_phrases(counts: DataFrame, longest: int, least: int, inside_percent: int) -> DataFrame:
    """Candidates with the counts ``a``, ``l`` and ``r`` of their weakest cut, and its ``score``.

    A cut scores ``1000000 * a * a / (l * r)``, rounded down; the products are
    decimals of 38 digits.  Candidates inside a longer phrase that is found at
    least ``inside_percent`` % as often are left out.
    """
    phrases = counts.where("size(phrase) > 2")
    cuts = phrases.where(f"f >= {least}").select("phrase", F.col("f").alias("a"), F.explode(F.expr("sequence(1, size(phrase) - 2)")).alias("k"))
    cuts = cuts.select("phrase", "a", "k", F.slice("phrase", F.lit(1), F.col("k") + 1).alias("first"),
                       F.concat(F.slice("phrase", 1, 1), F.expr("slice(phrase, k + 2, size(phrase))")).alias("rest"))
    wide = "cast({} as decimal(19, 0))"
    score = F.expr(f"cast((cast(1000000 as decimal(7, 0)) * ({wide.format('a')} * {wide.format('a')})) div ({wide.format('l')} * {wide.format('r')}) as long)")
    weakest = (cuts.join(counts.select(F.col("phrase").alias("first"), F.col("f").alias("l")), "first")
               .join(counts.select(F.col("phrase").alias("rest"), F.col("f").alias("r")), "rest")
               .withColumn("score", score)
               .groupBy("phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inner = (phrases.where("size(phrase) > 3").withColumnRenamed("f", "longer")
             .withColumn("length", F.explode(F.expr("sequence(2, size(phrase) - 2)")))
             .withColumn("at", F.explode(F.expr("sequence(2, size(phrase) - length + 1)")))
             .select(F.concat(F.slice("phrase", 1, 1), F.expr("slice(phrase, at, length)")).alias("phrase"), "longer")
             .groupBy("phrase").agg(F.max("longer").alias("longer")))
    return (weakest.join(inner, "phrase", "left").where(f"longer is null or 100 * longer < {inside_percent} * a")
            .select("phrase", "a", "cut.l", "cut.r", "cut.score"))


def collocations(documents: DataFrame, text_column: str = "text", lang_column: str = "lang", longest: int = 3, least: int = 10,
                 top: int = 2000, inside_percent: int = 50) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words in each language, strongest first.

    Texts are cut at ``.,;:!?`` and line breaks into pieces, and these at spaces
    and tabs into words; A-Z are lower-cased.  Phrases found fewer than
    ``least`` times do not count.  Returns ``lang``, ``rank``, ``phrase``, its
    count ``a``, the counts ``l`` and ``r`` of the two parts at its weakest cut,
    the language's number of words ``n``, the ``score``, and ``wording_words``:
    how many words the fixed wording has that a phrase of ``longest`` words lies
    on, or the phrase's own number of words.  Equal scores are ordered by count,
    then by phrase.  Null texts are empty, and a null language counts as ``und``.
    Repeated rows count as often as they occur, other columns are ignored, and
    tables without frequent phrases give an empty result.
    """
    texts = documents.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"),
                             F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    counts = phrase_flows(texts, longest, least)
    languages = texts.select("lang").distinct()
    named = languages.mapInArrow(_named_languages, "lang string, lang_hash long")
    totals = counts.where("size(phrase) = 1").select(F.col("phrase")[0].alias("lang_hash"), F.col("f").alias("n")).join(named, "lang_hash")

    strongest = Window.partitionBy("lang_hash").orderBy(F.desc("score"), F.desc("a"))
    leading = written(scored_phrases(counts, longest, least, inside_percent).withColumn("lang_hash", F.col("phrase")[0])
                      .withColumn("place", F.rank().over(strongest)).where(f"place <= {top}").drop("place"), "leading-phrases")
    needed = leading.select(F.explode(F.expr("slice(phrase, 2, size(phrase))")).alias("word_hash")).distinct()
    spelt = (texts.select("text").mapInArrow(_spelt, "word_hash long, word string")
             .groupBy("word_hash").agg(F.min("word").alias("word")).join(needed, "word_hash"))
    named_phrases = (leading.select("phrase", F.posexplode(F.expr("slice(phrase, 2, size(phrase))")).alias("at", "word_hash"))
                     .join(spelt, "word_hash").groupBy("phrase")
                     .agg(F.expr("concat_ws(' ', transform(array_sort(collect_list(struct(at, word))), x -> x.word))").alias("spelling")))
    in_order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "spelling")
    return (leading.join(named_phrases, "phrase").join(fixed_wordings(counts, longest), "phrase", "left").join(totals, "lang_hash")
            .withColumn("rank", F.row_number().over(in_order).cast("long")).where(f"rank <= {top}")
            .select("lang", "rank", F.col("spelling").alias("phrase"), "a", "l", "r", "n", "score",
                    F.coalesce("wording_words", F.size("phrase") - 1).cast("long").alias("wording_words")))


def _named_languages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = batch.column(0).to_pylist()
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array([_language_hash(x) for x in langs], dtype=np.uint64).view(np.int64))],
                                         ["lang", "lang_hash"])
