"""Near-duplicate headlines by word-set Jaccard similarity.

Headlines are lower-cased, every run of characters that are neither letters
nor digits becomes one space, and the words form a set.  Pairs with Jaccard
similarity of at least ``threshold`` are found exactly with prefix
filtering: words are ordered globally from rarest to most common, and two
sets can only reach the threshold if their first ``|x| - ceil(t |x|) + 1``
words share one.  Candidates therefore meet on rare words, a length filter
drops pairs whose sizes are too far apart, and each candidate is verified
with its exact similarity.  Adaptive execution splits a word shared by very
many headlines across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


NON_WORD = r"[^\p{L}\p{Nd}]+"
MIN_WORDS = 3
THRESHOLD = 0.9


def normalized_headline(title) -> Column:
    t = F.col(title) if isinstance(title, str) else title
    return F.trim(F.regexp_replace(F.lower(t), NON_WORD, " "))


def headline_words(raw_news: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Distinct normalised headlines with their distinct words."""
    heads = (raw_news.where(F.col("title").isNotNull())
             .select(normalized_headline("title").alias("headline")).distinct())
    return (heads.withColumn("words", F.array_distinct(F.split("headline", " ")))
            .where(F.size("words") >= min_words))


# Slack for floating-point products: it can only lengthen prefixes and widen
# the length filter, never drop a qualifying pair.
EPS = 1e-9


def _prefix_length(size: Column, threshold: float) -> Column:
    return size - F.ceil(size * F.lit(threshold) - EPS) + 1


def near_duplicate_headlines(raw_news: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Pairs of different headlines with word-set Jaccard similarity of at least ``threshold``."""
    heads = headline_words(raw_news)
    tokens = heads.select("headline", F.explode("words").alias("word"))
    freq = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    # The vocabulary is far smaller than the token stream; shipping it (after
    # a size check) keeps common words from becoming hot join keys.
    ranked = (tokens.join(freq, "word")
              .groupBy("headline")
              .agg(F.array_sort(F.collect_list(F.struct("df", "word"))).alias("_ranked")))
    ranked = ranked.withColumns({"words": F.transform("_ranked", lambda x: x["word"]),
                                 "n": F.size("_ranked")})
    prefixes = ranked.select("headline", "words", "n",
                             F.explode(F.slice("words", 1, _prefix_length(F.col("n"), threshold)))
                             .alias("word"))
    a, b = prefixes.alias("a"), prefixes.alias("b")
    candidates = (a.join(b, (F.col("a.word") == F.col("b.word"))
                         & (F.col("a.headline") < F.col("b.headline"))
                         & (F.col("b.n") >= F.col("a.n") * threshold - EPS)
                         & (F.col("a.n") >= F.col("b.n") * threshold - EPS))
                  .select(F.col("a.headline").alias("headline_a"), F.col("b.headline").alias("headline_b"),
                          F.col("a.words").alias("wa"), F.col("b.words").alias("wb"))
                  .dropDuplicates(["headline_a", "headline_b"]))
    similarity = (F.size(F.array_intersect("wa", "wb")).cast("double")
                  / F.size(F.array_union("wa", "wb")))
    return (candidates.select("headline_a", "headline_b", similarity.alias("similarity"))
            .where(F.col("similarity") >= threshold))
