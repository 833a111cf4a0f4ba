"""The daily market fact and the news-count facts.

Facts carry surrogate keys only.  Dimensions are small (coins, days, outlets)
and are broadcast after a size check, so the fact side is never shuffled for
a join; the only shuffles are the daily pick and the counting, both combined
on the map side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemart.operators.dimensions import DIM_COIN_SQL, DIM_DATE_SQL, DIM_SOURCE_SQL, active
from quotemart.operators.staging import STAGED_NEWS_SQL, STAGED_QUOTES_SQL

FACT_MARKET_COLUMNS = ["date_sk", "coin_sk", "price", "volume", "market_cap"]
FACT_NEWS_DAILY_COLUMNS = ["date_sk", "coin_sk", "source_sk", "news_count"]
FACT_NEWS_INSTANT_COLUMNS = ["date_sk", "coin_sk", "source_sk", "published_at", "news_count"]


@dataclass
class DimensionKeys:
    """Natural-to-surrogate key lookups, each size-checked once for broadcast."""

    coin: DataFrame
    date: DataFrame
    source: DataFrame | None = None


def dimension_keys(dim_coin: DataFrame, dim_date: DataFrame,
                   dim_source: DataFrame | None = None) -> DimensionKeys:
    """Key lookups of the active coins, the calendar and the sources."""
    return DimensionKeys(
        active(dim_coin).select("coin_id", "coin_sk"),
        dim_date.select("date", "date_sk"),
        None if dim_source is None else dim_source.select("source", "source_sk"))


def daily_last_quotes(staged_quotes: DataFrame) -> DataFrame:
    """Per (coin_id, date): the quote with the latest timestamp, no averaging."""
    return (staged_quotes.groupBy("coin_id", "date")
            .agg(F.max_by(F.struct("price", "volume", "market_cap", "timestamp"), "timestamp")
                 .alias("_q"))
            .select("coin_id", "date", "_q.price", "_q.volume", "_q.market_cap", "_q.timestamp"))


def fact_market(staged_quotes: DataFrame, dim_coin: DataFrame, dim_date: DataFrame,
                keys: DimensionKeys | None = None) -> DataFrame:
    """One row per (date_sk, coin_sk): the day's last price, volume and market cap."""
    keys = keys or dimension_keys(dim_coin, dim_date)
    return (daily_last_quotes(staged_quotes)
            .join(keys.coin, "coin_id").join(keys.date, "date")
            .select(*FACT_MARKET_COLUMNS))


def counted_news(staged_news: DataFrame, dim_coin: DataFrame, dim_date: DataFrame,
                 dim_source: DataFrame, keys: DimensionKeys | None = None) -> DataFrame:
    """Staged news rows whose coin, day and source are dimension members.

    The source join is an equality, so NULL-source rows never count even
    though NULL has a member.
    """
    keys = keys or dimension_keys(dim_coin, dim_date, dim_source)
    return (staged_news.join(keys.coin, "coin_id").join(keys.date, "date").join(keys.source, "source")
            .select("date_sk", "coin_sk", "source_sk", "published_at"))


def fact_news_daily(staged_news: DataFrame, dim_coin: DataFrame, dim_date: DataFrame,
                    dim_source: DataFrame, keys: DimensionKeys | None = None) -> DataFrame:
    """Counted headlines per (date_sk, coin_sk, source_sk); no zero rows."""
    return (counted_news(staged_news, dim_coin, dim_date, dim_source, keys)
            .groupBy("date_sk", "coin_sk", "source_sk")
            .agg(F.count(F.lit(1)).alias("news_count")))


def fact_news_instant(staged_news: DataFrame, dim_coin: DataFrame, dim_date: DataFrame,
                      dim_source: DataFrame, keys: DimensionKeys | None = None) -> DataFrame:
    """Counted headlines per day, coin, source and publication instant."""
    return (counted_news(staged_news, dim_coin, dim_date, dim_source, keys)
            .groupBy("date_sk", "coin_sk", "source_sk", "published_at")
            .agg(F.count(F.lit(1)).alias("news_count")))


def daily_from_instant(instant: DataFrame) -> DataFrame:
    """Summing the instant grain over ``published_at`` gives the daily grain."""
    return (instant.groupBy("date_sk", "coin_sk", "source_sk")
            .agg(F.sum("news_count").alias("news_count")))


def coin_day_answer(fact_market_df: DataFrame, fact_news_daily_df: DataFrame,
                    dim_coin: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Last price and headline count per coin and day, with natural keys.

    One row per market fact row; ``news_count`` sums the outlets and is NULL
    when the coin had no counted headline that day.
    """
    news = (fact_news_daily_df.groupBy("date_sk", "coin_sk")
            .agg(F.sum("news_count").alias("news_count")))
    coins = dim_coin.select("coin_sk", "coin_id", "name")
    dates = dim_date.select("date_sk", "date")
    return (fact_market_df.join(news, ["date_sk", "coin_sk"], "left")
            .join(coins, "coin_sk").join(dates, "date_sk")
            .select("coin_id", "name", "date", "price", "volume", "market_cap",
                    F.col("news_count").cast("long").alias("news_count")))


# Reference SQL (DuckDB) over the raw tables.

DAILY_LAST_QUOTES_SQL = f"""
SELECT coin_id, date, price, volume, market_cap, "timestamp"
FROM (SELECT *, row_number() OVER (PARTITION BY coin_id, date ORDER BY "timestamp" DESC) AS rn
      FROM ({STAGED_QUOTES_SQL}) q) r
WHERE rn = 1
"""

FACT_MARKET_SQL = f"""
SELECT d.date_sk, c.coin_sk, q.price, q.volume, q.market_cap
FROM ({DAILY_LAST_QUOTES_SQL}) q
JOIN ({DIM_COIN_SQL}) c ON c.coin_id = q.coin_id AND c.is_active
JOIN ({DIM_DATE_SQL}) d ON d.date = q.date
"""

COUNTED_NEWS_SQL = f"""
SELECT d.date_sk, c.coin_sk, s.source_sk, n.published_at
FROM ({STAGED_NEWS_SQL}) n
JOIN ({DIM_COIN_SQL}) c ON c.coin_id = n.coin_id AND c.is_active
JOIN ({DIM_DATE_SQL}) d ON d.date = n.date
JOIN ({DIM_SOURCE_SQL}) s ON s.source = n.source
"""

FACT_NEWS_DAILY_SQL = f"""
SELECT date_sk, coin_sk, source_sk, count(*) AS news_count
FROM ({COUNTED_NEWS_SQL}) n GROUP BY date_sk, coin_sk, source_sk
"""

FACT_NEWS_INSTANT_SQL = f"""
SELECT date_sk, coin_sk, source_sk, published_at, count(*) AS news_count
FROM ({COUNTED_NEWS_SQL}) n GROUP BY date_sk, coin_sk, source_sk, published_at
"""

REFRESH_WAREHOUSE_SQL = f"""
SELECT c.coin_id, c.name, d.date, f.price, f.volume, f.market_cap, n.news_count
FROM ({FACT_MARKET_SQL}) f
LEFT JOIN (SELECT date_sk, coin_sk, CAST(sum(news_count) AS BIGINT) AS news_count
           FROM ({FACT_NEWS_DAILY_SQL}) x GROUP BY date_sk, coin_sk) n
  ON n.date_sk = f.date_sk AND n.coin_sk = f.coin_sk
JOIN ({DIM_COIN_SQL}) c ON c.coin_sk = f.coin_sk
JOIN ({DIM_DATE_SQL}) d ON d.date_sk = f.date_sk
"""

NEWS_DAILY_BY_NAME_SQL = f"""
SELECT d.date, c.coin_id, s.source, f.news_count
FROM ({FACT_NEWS_DAILY_SQL}) f JOIN ({DIM_COIN_SQL}) c USING (coin_sk)
JOIN ({DIM_DATE_SQL}) d USING (date_sk) JOIN ({DIM_SOURCE_SQL}) s USING (source_sk)
"""
