"""Tagging headlines with the coins whose lookup names they contain.

A name matches when it is a plain substring of the lower-cased headline, so
``ore`` matches "more".  Comparing every headline with every name is a
nested loop of headlines x names.  Instead each headline is cut into its
distinct substrings of ``GRAM`` characters, each name is keyed by its first
``GRAM`` characters, and the two are equi-joined; ``contains`` then confirms
the candidates.  Every true match shares the name's first gram with the
headline, so no match is lost.  Names shorter than ``GRAM`` are keyed by the
whole name and meet the headline substrings of their own length.

The name side follows the asset universe, not the news volume; adaptive
execution broadcasts it while it is small in bytes, and otherwise splits a hot
gram.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemart.operators.lookup import SYMBOL_LOOKUP_SQL

GRAM = 3


def _substrings(text: F.Column, size: int) -> F.Column:
    """All substrings of ``size`` characters; empty for shorter text."""
    n = F.length(text) - size + 1
    return F.when(n >= 1, F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                                      lambda i: F.substring(text, i, size))
                  ).otherwise(F.array().cast("array<string>"))


def usable_names(lookup: DataFrame) -> DataFrame:
    """Lookup rows that can match: a non-NULL, non-empty name."""
    return (lookup.select("coin_id", "coin_name")
            .where(F.col("coin_name").isNotNull() & (F.length("coin_name") > 0)))


def find_names(rows: DataFrame, text_col: str, lookup: DataFrame) -> DataFrame:
    """Each row of ``rows`` once per lookup coin whose name occurs in ``text_col``.

    Adds ``coin_id`` and ``coin_name``; rows naming no coin disappear.
    """
    names = (usable_names(lookup)
             .withColumn("_key", F.substring("coin_name", 1, GRAM)))
    short = names.agg(F.collect_set(F.when(F.length("coin_name") < GRAM, F.length("coin_name")))).first()[0]
    sizes = [GRAM] + sorted(int(s) for s in short)
    text = F.col(text_col)
    grams = F.array_distinct(F.flatten(F.array(*[_substrings(text, s) for s in sizes])))
    exploded = rows.withColumn("_key", F.explode(grams))
    return (exploded.join(names, "_key")
            .where(F.col(text_col).contains(F.col("coin_name")))
            .drop("_key"))


def tag_headlines(raw_news: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every coin named in every distinct trimmed headline, with its row count.

    Headlines are counted first (repeated and syndicated rows fold into
    ``mentions`` on the map side), so the matching runs once per distinct
    headline.
    """
    titles = (raw_news.where(F.col("title").isNotNull())
              .select(F.trim("title").alias("title"))
              .groupBy("title").agg(F.count(F.lit(1)).alias("mentions"))
              .withColumn("_text", F.lower("title")))
    return (find_names(titles, "_text", lookup)
            .select("title", "coin_id", "coin_name", "mentions"))


TAG_HEADLINES_SQL = f"""
SELECT t.title, l.coin_id, l.coin_name, t.mentions
FROM (SELECT trim(title, ' ') AS title, count(*) AS mentions
      FROM news_articles WHERE title IS NOT NULL GROUP BY 1) t
JOIN ({SYMBOL_LOOKUP_SQL}) l
  ON l.coin_name IS NOT NULL AND l.coin_name <> '' AND contains(lower(t.title), l.coin_name)
"""
