"""Raw to staging: the symbol lookup, staged quotes and staged news.

Staged quotes hold one cleaned quote per coin and instant; staged news hold one
row per coin named in a headline and publication instant.  ``coin_id`` is the
lower-cased ticker, so unrelated assets sharing a ticker merge, and
``market_cap`` carries the provider's fully diluted valuation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemart.functions.numbers import to_double
from quotemart.functions.text import clean_text, non_empty, norm_key
from quotemart.functions.time import parse_instant, parse_local_time, utc_day
from quotemart.operators.lookup import SYMBOL_LOOKUP_SQL, symbol_lookup
from quotemart.operators.tagging import find_names

QUOTE_COLUMNS = ["coin_id", "name", "symbol", "price", "market_cap", "volume", "high_24h",
                 "low_24h", "circulating_supply", "total_supply", "max_supply", "ath",
                 "timestamp", "date"]
NEWS_COLUMNS = ["coin_id", "title", "source", "published_at", "date"]


def typed_quotes(raw_quotes: DataFrame) -> DataFrame:
    """Per-row normalisation of raw quotes, before any row is dropped.

    Keeps the raw crawl day as ``crawl_date``.
    """
    return raw_quotes.select(
        norm_key("symbol").alias("coin_id"),
        clean_text("name").alias("name"),
        norm_key("symbol").alias("symbol"),
        to_double("price").alias("price"),
        to_double("fully_diluted_valuation").alias("market_cap"),
        to_double("total_volume").alias("volume"),
        to_double("high_24h").alias("high_24h"),
        to_double("low_24h").alias("low_24h"),
        to_double("circulating_supply").alias("circulating_supply"),
        to_double("total_supply").alias("total_supply"),
        to_double("max_supply").alias("max_supply"),
        to_double("ath").alias("ath"),
        parse_local_time("time_key").alias("timestamp"),
        F.col("date").alias("crawl_date"),
    )


def valid_quote() -> F.Column:
    """The staging filters: ticker, name and time present; price zero or more (NaN passes)."""
    return (F.col("coin_id").isNotNull() & F.col("name").isNotNull()
            & F.col("timestamp").isNotNull() & (F.col("price") >= 0))


def valid_quotes(raw_quotes: DataFrame) -> DataFrame:
    """Quotes that pass the staging filters, repeats kept, with their ``date``."""
    return (typed_quotes(raw_quotes).where(valid_quote())
            .withColumn("date", utc_day("timestamp")))


def quote_survivor_order() -> list:
    """Which of several quotes of one coin and instant is kept.

    Highest market cap, volume and price, then smallest name, then the other
    columns ascending; NULLs always last.
    """
    return [F.col("market_cap").desc_nulls_last(), F.col("volume").desc_nulls_last(),
            F.col("price").desc_nulls_last(), F.col("name").asc_nulls_last(),
            F.col("symbol").asc_nulls_last(), F.col("high_24h").asc_nulls_last(),
            F.col("low_24h").asc_nulls_last(), F.col("circulating_supply").asc_nulls_last(),
            F.col("total_supply").asc_nulls_last(), F.col("max_supply").asc_nulls_last(),
            F.col("ath").asc_nulls_last(), F.col("date").asc_nulls_last()]


def quote_survivors(quotes: DataFrame) -> DataFrame:
    """One row per (coin_id, timestamp) by the survivor rule.

    A top-1 window: Spark inserts a partial group limit before the shuffle, so
    repeated batches are thinned on the map side.  Applying it again to its
    own output plus new rows gives the survivors of all rows seen.
    """
    w = Window.partitionBy("coin_id", "timestamp").orderBy(*quote_survivor_order())
    return (quotes.select(*QUOTE_COLUMNS)
            .withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1)
            .select(*QUOTE_COLUMNS))


def stage_quotes(raw_quotes: DataFrame) -> DataFrame:
    """Staged quotes: valid rows, one per (coin_id, timestamp) by the survivor rule."""
    return quote_survivors(valid_quotes(raw_quotes))


def typed_news(raw_news: DataFrame) -> DataFrame:
    """Per-row normalisation of raw news: match text, title, source and instant."""
    return raw_news.select(
        F.lower(clean_text("title")).alias("text"),
        clean_text("title").alias("title"),
        clean_text("domain").alias("source"),
        parse_instant("published").alias("published_at"),
    )


def stage_news(raw_news: DataFrame, lookup: DataFrame) -> DataFrame:
    """Staged news: one row per (coin_id, title, published_at), smallest source kept.

    The coins a headline names depend on its title alone, so repeated and
    syndicated rows are first folded to one row per (title, published_at)
    with the smallest source (combined on the map side), and only those
    distinct headline instants are tagged; no deduplication is left after
    the match.
    """
    headlines = (typed_news(raw_news)
                 .where(F.col("title").isNotNull() & F.col("published_at").isNotNull())
                 .groupBy("title", "published_at").agg(F.min("source").alias("source"))
                 .withColumn("text", F.lower("title")))
    return (find_names(headlines, "text", lookup)
            .withColumn("date", utc_day("published_at"))
            .select(*NEWS_COLUMNS))


def news_survivors(news: DataFrame) -> DataFrame:
    """One row per (coin_id, title, published_at) with the smallest source, NULL last.

    Applying it again to its own output plus new rows gives the survivors of
    all rows seen.
    """
    return (news.groupBy("coin_id", "title", "published_at")
            .agg(F.min("source").alias("source"))
            .withColumn("date", utc_day("published_at"))
            .select(*NEWS_COLUMNS))


# Reference SQL (DuckDB) for the staging steps, over the raw tables registered
# as views under their own names.  Later queries build on these as CTEs.

TYPED_QUOTES_SQL = """
SELECT lower(trim(symbol, ' ')) AS coin_id, trim(name, ' ') AS name,
       lower(trim(symbol, ' ')) AS symbol,
       TRY_CAST(price AS DOUBLE) AS price,
       TRY_CAST(fully_diluted_valuation AS DOUBLE) AS market_cap,
       TRY_CAST(total_volume AS DOUBLE) AS volume,
       TRY_CAST(high_24h AS DOUBLE) AS high_24h,
       TRY_CAST(low_24h AS DOUBLE) AS low_24h,
       TRY_CAST(circulating_supply AS DOUBLE) AS circulating_supply,
       TRY_CAST(total_supply AS DOUBLE) AS total_supply,
       TRY_CAST(max_supply AS DOUBLE) AS max_supply,
       TRY_CAST(ath AS DOUBLE) AS ath,
       TRY_CAST(time_key AS TIMESTAMP) AS "timestamp",
       date AS crawl_date
FROM coin_quotes
"""

VALID_QUOTES_SQL = f"""
SELECT *, CAST("timestamp" AS DATE) AS date
FROM ({TYPED_QUOTES_SQL}) t
WHERE coin_id IS NOT NULL AND name IS NOT NULL AND "timestamp" IS NOT NULL AND price >= 0
"""

STAGED_QUOTES_SQL = f"""
SELECT coin_id, name, symbol, price, market_cap, volume, high_24h, low_24h,
       circulating_supply, total_supply, max_supply, ath, "timestamp", date
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY coin_id, "timestamp"
      ORDER BY market_cap DESC NULLS LAST, volume DESC NULLS LAST, price DESC NULLS LAST,
               name ASC NULLS LAST, symbol ASC NULLS LAST, high_24h ASC NULLS LAST,
               low_24h ASC NULLS LAST, circulating_supply ASC NULLS LAST,
               total_supply ASC NULLS LAST, max_supply ASC NULLS LAST, ath ASC NULLS LAST,
               date ASC NULLS LAST) AS rn
  FROM ({VALID_QUOTES_SQL}) v
) r
WHERE rn = 1
"""

TYPED_NEWS_SQL = """
SELECT lower(trim(title, ' ')) AS text, trim(title, ' ') AS title, trim(domain, ' ') AS source,
       CAST(TRY_CAST(published AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS published_at
FROM news_articles
"""

TAGGED_NEWS_SQL = f"""
SELECT l.coin_id, n.title, n.source, n.published_at
FROM ({TYPED_NEWS_SQL}) n
JOIN ({SYMBOL_LOOKUP_SQL}) l
  ON l.coin_name IS NOT NULL AND contains(n.text, l.coin_name)
WHERE n.title IS NOT NULL AND n.published_at IS NOT NULL
"""

STAGED_NEWS_SQL = f"""
SELECT coin_id, title, min(source) AS source, published_at,
       CAST(published_at AS DATE) AS date
FROM ({TAGGED_NEWS_SQL}) t
GROUP BY coin_id, title, published_at
"""

STAGE_MARKET_SQL = STAGED_QUOTES_SQL
STAGE_NEWS_SQL = f"SELECT coin_id, title, source, published_at, date FROM ({STAGED_NEWS_SQL}) s"
