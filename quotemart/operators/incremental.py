"""High-water marks and incremental fact loads.

The market mark is the last *day* already loaded, found through the date
dimension, so it stays right even when a backfilled day has a high key.  The
news mark is the latest publication instant loaded.  Marks are collected to
the driver as one scalar before staging is read, so the increment filter is a
literal that prunes staged day partitions.  Marks are strict: a quote on a
loaded day or a headline at or before the mark is never appended; the reload
of recent days recovers such late rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemart.operators import facts


def market_mark_frame(target: DataFrame | None, dim_date: DataFrame) -> DataFrame:
    """One row: the largest date whose ``date_sk`` occurs in the loaded market fact."""
    if target is None:
        return dim_date.sparkSession.range(1).select(F.lit(None).cast("date").alias("mark"))
    loaded = target.select("date_sk").distinct()
    return (dim_date.join(loaded, "date_sk", "left_semi")
            .agg(F.max("date").alias("mark")))


def news_mark_frame(target: DataFrame | None, spark=None) -> DataFrame:
    """One row: the largest ``published_at`` in the loaded instant news fact."""
    if target is None:
        return spark.range(1).select(F.lit(None).cast("timestamp").alias("mark"))
    return target.agg(F.max("published_at").alias("mark"))


def collect_mark(mark_frame: DataFrame):
    """The mark as a Python value (None when nothing is loaded)."""
    return mark_frame.first()["mark"]


def market_increment(staged_quotes: DataFrame, mark: _dt.date | None, dim_coin: DataFrame,
                     dim_date: DataFrame) -> DataFrame:
    """Market fact rows for staged days strictly after ``mark`` (all days without one)."""
    if mark is not None:
        staged_quotes = staged_quotes.where(F.col("date") > F.lit(mark))
    return facts.fact_market(staged_quotes, dim_coin, dim_date)


def news_increment(staged_news: DataFrame, mark: _dt.datetime | None, dim_coin: DataFrame,
                   dim_date: DataFrame, dim_source: DataFrame) -> DataFrame:
    """Instant-grain news counts for headlines strictly after ``mark``.

    The extra ``date`` bound is implied by the instant bound and lets the scan
    skip every staged day before the mark's day.
    """
    if mark is not None:
        staged_news = staged_news.where((F.col("date") >= F.lit(mark).cast("date"))
                                        & (F.col("published_at") > F.lit(mark)))
    return facts.fact_news_instant(staged_news, dim_coin, dim_date, dim_source)


def reload_window(dim_date: DataFrame, mark: _dt.date | None, recent_days: int) -> DataFrame:
    """``date_sk`` of the ``recent_days`` latest dates on or before the mark, and every later date."""
    if mark is None:
        return dim_date.select("date_sk")
    before = (dim_date.where(F.col("date") <= F.lit(mark))
              .orderBy(F.col("date").desc()).limit(recent_days).select("date_sk"))
    after = dim_date.where(F.col("date") > F.lit(mark)).select("date_sk")
    return before.unionByName(after)


# Reference SQL (DuckDB).  The loaded target is a stand-in: the market fact
# built from staged quotes dated on or before 2026-03-15, or the instant news
# fact restricted to headlines published on or before 2026-03-15T12:00:00Z,
# with dimensions built over all staged data.

TARGET_MARKET_SQL = f"""
SELECT f.* FROM ({facts.FACT_MARKET_SQL}) f
JOIN ({facts.DIM_DATE_SQL}) d ON d.date_sk = f.date_sk
WHERE d.date <= DATE '2026-03-15'
"""

MARKET_HIGH_WATER_MARK_SQL = f"""
SELECT max(d.date) AS mark
FROM ({facts.DIM_DATE_SQL}) d
WHERE d.date_sk IN (SELECT date_sk FROM ({TARGET_MARKET_SQL}) t)
"""

TARGET_NEWS_SQL = f"""
SELECT * FROM ({facts.FACT_NEWS_INSTANT_SQL}) f
WHERE published_at <= TIMESTAMP '2026-03-15 12:00:00'
"""

NEWS_HIGH_WATER_MARK_SQL = f"SELECT max(published_at) AS mark FROM ({TARGET_NEWS_SQL}) t"

INCREMENTAL_FACT_MARKET_SQL = f"""
SELECT f.date_sk, f.coin_sk, f.price, f.volume, f.market_cap
FROM ({facts.FACT_MARKET_SQL}) f
JOIN ({facts.DIM_DATE_SQL}) d ON d.date_sk = f.date_sk
CROSS JOIN ({MARKET_HIGH_WATER_MARK_SQL}) m
WHERE m.mark IS NULL OR d.date > m.mark
"""

INCREMENTAL_FACT_NEWS_SQL = f"""
SELECT f.date_sk, f.coin_sk, f.source_sk, f.published_at, f.news_count
FROM ({facts.FACT_NEWS_INSTANT_SQL}) f
CROSS JOIN ({NEWS_HIGH_WATER_MARK_SQL}) m
WHERE m.mark IS NULL OR f.published_at > m.mark
"""

RELOAD_WINDOW_SQL = f"""
SELECT date_sk FROM (
  SELECT d.date_sk, d.date, m.mark,
         row_number() OVER (ORDER BY CASE WHEN d.date <= m.mark THEN d.date END DESC NULLS LAST) AS recent
  FROM ({facts.DIM_DATE_SQL}) d CROSS JOIN ({MARKET_HIGH_WATER_MARK_SQL}) m) w
WHERE mark IS NULL OR date > mark OR (date <= mark AND recent <= 3)
"""

RELOAD_RECENT_MARKET_DAYS_SQL = f"""
SELECT t.date_sk, t.coin_sk, t.price, t.volume, t.market_cap
FROM ({TARGET_MARKET_SQL}) t
WHERE t.date_sk NOT IN (SELECT date_sk FROM ({RELOAD_WINDOW_SQL}) w)
UNION ALL
SELECT f.date_sk, f.coin_sk, f.price, f.volume, f.market_cap
FROM ({facts.FACT_MARKET_SQL}) f
WHERE f.date_sk IN (SELECT date_sk FROM ({RELOAD_WINDOW_SQL}) w)
"""

RELOAD_NEWS_WINDOW_SQL = f"""
SELECT date_sk FROM (
  SELECT d.date_sk, d.date, CAST(m.mark AS DATE) AS mark_day,
         row_number() OVER (ORDER BY CASE WHEN d.date <= CAST(m.mark AS DATE) THEN d.date END
                            DESC NULLS LAST) AS recent
  FROM ({facts.DIM_DATE_SQL}) d CROSS JOIN ({NEWS_HIGH_WATER_MARK_SQL}) m) w
WHERE mark_day IS NULL OR date > mark_day OR (date <= mark_day AND recent <= 3)
"""

RELOAD_RECENT_NEWS_DAYS_SQL = f"""
SELECT t.date_sk, t.coin_sk, t.source_sk, t.published_at, t.news_count
FROM ({TARGET_NEWS_SQL}) t
WHERE t.date_sk NOT IN (SELECT date_sk FROM ({RELOAD_NEWS_WINDOW_SQL}) w)
UNION ALL
SELECT f.date_sk, f.coin_sk, f.source_sk, f.published_at, f.news_count
FROM ({facts.FACT_NEWS_INSTANT_SQL}) f
WHERE f.date_sk IN (SELECT date_sk FROM ({RELOAD_NEWS_WINDOW_SQL}) w)
"""
