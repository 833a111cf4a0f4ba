"""Coin history: type-2 versions of coin names and the latest quote per coin.

A version is a maximal run of consecutive quotes (by timestamp) with the same
name; a name that returns later opens a new version.  Runs are found with the
bucketed scans of :mod:`quotemart.operators.sequences`, so a ticker shared by
many assets never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemart.operators import sequences
from quotemart.operators.dimensions import DIM_COIN_COLUMNS
from quotemart.operators.keys import assign_dense_keys
from quotemart.operators.staging import STAGED_QUOTES_SQL

LATEST_QUOTE_COLUMNS = ["coin_id", "name", "price", "market_cap", "volume", "timestamp"]


def scd2_dim_coin(staged_quotes: DataFrame) -> DataFrame:
    """One row per name version with validity ``[start_date, end_date)``; the last is active."""
    def same(prev, cur):
        return prev == cur

    versions = sequences.runs(staged_quotes.select("coin_id", "timestamp", "name", "symbol"),
                              ["coin_id"], "timestamp", "name", same, carry=["symbol"])
    versions = versions.select("coin_id", "name", "symbol", F.col("start").alias("start_date"))
    with_next = sequences.neighbour(versions, ["coin_id"], "start_date", ["start_date"], "_next",
                                    direction="next")
    dated = with_next.select("coin_id", "name", "symbol", "start_date",
                             F.col("_next.start_date").alias("end_date"))
    numbered, _ = assign_dense_keys(dated, ["coin_id", "start_date"], "coin_sk")
    return (numbered.withColumn("is_active", F.col("end_date").isNull())
            .select(*DIM_COIN_COLUMNS))


def _latest_order() -> list:
    """Latest timestamp first; equal instants resolved like staging resolves them."""
    return [F.col("timestamp").desc(), F.col("market_cap").desc_nulls_last(),
            F.col("volume").desc_nulls_last(), F.col("price").desc_nulls_last(),
            F.col("name").asc_nulls_last()]


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """The latest quote of every coin among ``quotes``.

    A top-1 window per coin: Spark applies the group limit on the map side
    before the shuffle, so each task sends at most one row per coin.
    """
    w = Window.partitionBy("coin_id").orderBy(*_latest_order())
    return (quotes.select(*LATEST_QUOTE_COLUMNS)
            .withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def upsert_latest(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """The keyed latest-quote table after applying ``updates``.

    A stored row is replaced only by a later quote of the same coin, so the
    result does not depend on the order in which updates arrive.
    """
    return latest_quotes(stored.select(*LATEST_QUOTE_COLUMNS)
                         .unionByName(updates.select(*LATEST_QUOTE_COLUMNS)))


SCD2_DIM_COIN_SQL = f"""
WITH q AS ({STAGED_QUOTES_SQL}),
marked AS (
  SELECT coin_id, "timestamp", name, symbol,
         CASE WHEN lag(name) OVER w IS NULL OR lag(name) OVER w <> name THEN 1 ELSE 0 END AS is_start
  FROM q WINDOW w AS (PARTITION BY coin_id ORDER BY "timestamp")),
grouped AS (
  SELECT *, sum(is_start) OVER (PARTITION BY coin_id ORDER BY "timestamp"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v FROM marked),
versions AS (
  SELECT coin_id, v, arg_min(name, "timestamp") AS name, arg_min(symbol, "timestamp") AS symbol,
         min("timestamp") AS start_date
  FROM grouped GROUP BY coin_id, v)
SELECT CAST(row_number() OVER (ORDER BY coin_id, start_date) AS INTEGER) AS coin_sk, coin_id, name,
       symbol, start_date,
       lead(start_date) OVER (PARTITION BY coin_id ORDER BY start_date) AS end_date,
       lead(start_date) OVER (PARTITION BY coin_id ORDER BY start_date) IS NULL AS is_active
FROM versions
"""

LATEST_QUOTE_PER_COIN_SQL = f"""
SELECT coin_id, name, price, market_cap, volume, "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY "timestamp" DESC) AS rn
  FROM ({STAGED_QUOTES_SQL}) q) r
WHERE rn = 1
"""
