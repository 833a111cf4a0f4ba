"""Quality rules: repetition counts, and perplexity bands of each language.

A character n-gram model per language, counted over all documents, gives each
sentence its perplexity under the language that fits it best, so texts that mix
languages look as usual as others.  The distribution in each language sets the
bands: texts far below are mechanical (repeated capitals or symbols), texts far
above are noise.  Letters alone cannot tell invented words that are spelt like
real ones, so all words of all documents are counted as well, and documents
whose words are far rarer or far more common elsewhere than usual are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemart.llm.char_model import best_bits_per_character, fit_models
from quotemart.llm.tables import written
from quotemart.llm.word_counts import word_log_counts
from quotemart.llm.words import Words, mix, prefix_sums, span_hashes, text_chunks

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[[ord(x) for x in "#*$%&|<>"]] = True

#: Bands in standard deviations (from quartiles) of a language's bits per character and log counts of words.
LOWER, UPPER = 5.0, 5.0
#: Bits by which a one-character text may leave the bands; falls with the root of the length.
SHORT_TEXT_BITS = 1.0

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _per_text(flags: np.ndarray, begins: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags)])
    return sums[begins[1:]] - sums[begins[:-1]]


def _repeated(values: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(occurs twice or more in its group, is not the first occurrence) for each value."""
    keys = values ^ mix(groups, 11)
    _, first, inverse, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    return counts[inverse] > 1, first[inverse] != np.arange(len(keys))


def measure(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The counts named in ``MEASURES`` for each text."""
    words = Words(texts)
    n_words = np.diff(words.first)
    text_of = np.repeat(np.arange(len(texts)), n_words)
    leads = (words.buffer & 0xC0) != 0x80
    spaces = np.zeros(len(words.buffer) + 1, dtype=np.int64)
    np.cumsum(leads, out=spaces[1:])
    word_chars = _per_text(spaces[words.ends] - spaces[words.starts], words.first)

    ends = np.flatnonzero(words.buffer == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    has_word = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[has_word], ends[has_word]
    line_text = np.searchsorted(words.offsets, starts, side="right") - 1
    _, again = _repeated(span_hashes(prefix_sums(words.buffer), starts, ends), line_text)

    h, covered = words.hashes, np.zeros(len(words.hashes), dtype=bool)
    if len(h) > 2:
        windows = mix(mix(h[:-2]) * np.uint64(3) + mix(h[1:-1], 1) * np.uint64(5) + h[2:])
        inside = np.flatnonzero(text_of[:-2] == text_of[2:])
        twice, _ = _repeated(windows[inside], text_of[inside])
        for i in range(3):
            covered[inside[twice] + i] = True
    return {"n_words": n_words, "word_chars": word_chars, "n_symbols": _per_text(_SYMBOLS[words.buffer], words.offsets),
            "n_dup_lines": np.bincount(line_text[again], minlength=len(texts)), "n_repeat_words": _per_text(covered, words.first)}


def _key(id_column: str, text_column: str, language_column: str) -> list[F.Column]:
    """``id``, and ``mark`` that tells apart different rows with the same id."""
    return [F.col(id_column).cast("long").alias("id"),
            F.xxhash64(F.coalesce(F.col(text_column), F.lit("")), F.coalesce(F.col(language_column), F.lit(""))).alias("mark")]


def _judged(documents: DataFrame, id_column: str, text_column: str, language_column: str) -> DataFrame:
    """The columns of :func:`quality_verdicts`, with ``id`` and ``mark`` as the key."""
    spark = documents.sparkSession
    texts = documents.select(*_key(id_column, text_column, language_column), F.coalesce(F.col(language_column), F.lit("")).alias("language"),
                             F.coalesce(F.col(text_column), F.lit("")).alias("text")).where("id is not null")
    models = spark.sparkContext.broadcast(fit_models(texts, "language"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, chunk in text_chunks(batch.column(3)):
                bits, counts = best_bits_per_character(models.value.values(), chunk), measure(chunk)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(begin, len(chunk)) for i in range(3)), pa.array(bits), pa.array([len(x) for x in chunk], pa.int64()),
                     *(pa.array(counts[x].astype(np.int64)) for x in MEASURES)],
                    ["id", "mark", "language", "bits", "bytes", *MEASURES])

    measured = texts.mapInArrow(run, "id long, mark long, language string, bits double, bytes long, " + ", ".join(f"{x} long" for x in MEASURES))
    scored = written(measured.join(word_log_counts(texts), ["id", "mark"], "left")
                     .withColumn("log_count", F.coalesce(F.col("log_counts") / F.greatest("n_words", F.lit(1)), F.lit(0.0)))
                     .withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")), "quality-measures")
    quartiles = (scored.where("not base_failed").groupBy("language")
                 .agg(*(F.percentile_approx(x, [0.25, 0.5, 0.75], 10_000).alias(f"{x}_quartiles") for x in ("bits", "log_count"))))

    def within(score: str, size: str) -> F.Column:
        q = F.col(f"{score}_quartiles")
        spread = F.greatest((q[2] - q[0]) / 1.349, F.lit(0.01))
        slack = F.lit(SHORT_TEXT_BITS) / F.sqrt(F.greatest(size, F.lit(1)))
        return F.col(score).between(q[1] - LOWER * spread - slack, q[1] + UPPER * spread + slack)

    usual = within("bits", "bytes") & within("log_count", "n_words")
    return (scored.join(F.broadcast(quartiles), "language", "left")
            .select("id", "mark", *MEASURES, "base_failed", (~F.col("base_failed") & F.coalesce(usual, F.lit(True))).alias("kept"),
                    F.col("bits").alias("bits_per_character"), F.col("log_count").alias("word_log_count")))


def quality_verdicts(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """``id_column``, the counts of ``MEASURES``, ``base_failed``, ``kept``, ``bits_per_character`` and ``word_log_count``.

    A document fails the base rules with under 50 words, or with more than half
    of its words in three-word runs that occur twice.  Others are kept when
    both their perplexity and how common their words are (the mean log2 of one
    plus a word's occurrences in other documents) lie within their language's
    bands.  A null text has no words; a null language is a language of its own.
    Rows with a null id are left out, rows that repeat an id are judged one by
    one, other columns are ignored, and an empty table gives an empty result.
    """
    return _judged(documents, id_column, text_column, language_column).drop("mark").withColumnRenamed("id", id_column)


def accepted_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """The whole rows that :func:`quality_verdicts` keeps.

    Only the keys of rejected rows are joined to the documents, so texts stay
    where they are as long as these keys fit a broadcast.
    """
    rejected = _judged(documents, id_column, text_column, language_column).where("not kept").select("id", "mark")
    keyed = documents.select(F.struct(*documents.columns).alias("document"), *_key(id_column, text_column, language_column))
    return keyed.where("id is not null").join(rejected, ["id", "mark"], "left_anti").select("document.*")
