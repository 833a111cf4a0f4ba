"""The coin, date and source dimensions.

Each dimension numbers its natural keys densely from 1 in ascending order
(NULL first).  A full build renumbers from scratch; the ``merge_*`` upserts
keep every existing key and number new members after the largest one, so
facts already loaded keep pointing at the right member.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemart.functions.time import weekday_name
from quotemart.operators.keys import assign_dense_keys
from quotemart.operators.staging import STAGED_NEWS_SQL, STAGED_QUOTES_SQL

DIM_COIN_COLUMNS = ["coin_sk", "coin_id", "name", "symbol", "start_date", "end_date", "is_active"]
DIM_DATE_COLUMNS = ["date", "date_sk", "day", "month", "year", "quarter", "weekday"]
DIM_SOURCE_COLUMNS = ["source_sk", "source"]


def _as_of(as_of) -> Column:
    """The validity start: a given instant, or the current time when None."""
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of).cast("timestamp")


def latest_coin_names(staged_quotes: DataFrame) -> DataFrame:
    """Per coin: name and symbol of its latest-timestamp quote.

    ``max_by`` is combined on the map side, so a hot ticker is reduced to one
    row per task before the shuffle.
    """
    return (staged_quotes.groupBy("coin_id")
            .agg(F.max_by(F.struct("name", "symbol"), "timestamp").alias("_latest"))
            .select("coin_id", "_latest.name", "_latest.symbol"))


def _stamp_open(df: DataFrame, as_of) -> DataFrame:
    return df.withColumns({"start_date": _as_of(as_of),
                           "end_date": F.lit(None).cast("timestamp"),
                           "is_active": F.lit(True)})


def dim_coin(staged_quotes: DataFrame, as_of=None) -> DataFrame:
    """One open, active member per staged coin, keyed 1..N by ``coin_id``."""
    numbered, _ = assign_dense_keys(latest_coin_names(staged_quotes), ["coin_id"], "coin_sk")
    return _stamp_open(numbered, as_of).select(*DIM_COIN_COLUMNS)


def calendar(dates: DataFrame) -> DataFrame:
    """Calendar parts of a keyed ``date`` column."""
    d = F.col("date")
    return dates.select(
        "date", "date_sk",
        F.dayofmonth(d).alias("day"), F.month(d).alias("month"), F.year(d).alias("year"),
        F.quarter(d).alias("quarter"), weekday_name(d).alias("weekday"))


def staged_dates(staged_quotes: DataFrame, staged_news: DataFrame) -> DataFrame:
    """Days that occur in staged quotes or staged news, once each."""
    return staged_quotes.select("date").unionByName(staged_news.select("date")).distinct()


def dim_date(staged_quotes: DataFrame, staged_news: DataFrame) -> DataFrame:
    """Days seen in either staged table, keyed 1..N in date order; gaps stay gaps."""
    numbered, _ = assign_dense_keys(staged_dates(staged_quotes, staged_news), ["date"], "date_sk")
    return calendar(numbered).select(*DIM_DATE_COLUMNS)


def dim_source(staged_news: DataFrame) -> DataFrame:
    """Distinct outlet domains of tagged news, NULL first, keyed 1..N."""
    numbered, _ = assign_dense_keys(staged_news.select("source").distinct(), ["source"], "source_sk")
    return numbered.select(*DIM_SOURCE_COLUMNS)


def active(dim: DataFrame) -> DataFrame:
    """Current members of a dimension."""
    return dim.where(F.col("is_active"))


def _new_members(candidates: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Candidate keys not yet in ``existing``; a NULL key counts as a value."""
    return candidates.join(existing.select(key), candidates[key].eqNullSafe(existing[key]),
                           "left_anti")


def _next_key(existing: DataFrame, key_col: str) -> int:
    top = existing.agg(F.max(key_col)).first()[0]
    return (top or 0) + 1


def merge_dim_coin(existing: DataFrame, staged_quotes: DataFrame, as_of=None) -> DataFrame:
    """Upsert staged coins: existing members keep ``coin_sk`` and ``start_date``.

    New coins are numbered after the largest key in ``coin_id`` order and
    start at ``as_of``; name and symbol are refreshed from the latest quote.
    """
    latest = latest_coin_names(staged_quotes)
    e, l = existing.alias("e"), latest.alias("l")
    kept = (e.join(l, F.col("e.coin_id") == F.col("l.coin_id"), "left")
            .select(F.col("e.coin_sk").alias("coin_sk"), F.col("e.coin_id").alias("coin_id"),
                    F.coalesce("l.name", "e.name").alias("name"),
                    F.coalesce("l.symbol", "e.symbol").alias("symbol"),
                    F.col("e.start_date").alias("start_date"), F.col("e.end_date").alias("end_date"),
                    F.col("e.is_active").alias("is_active")))
    fresh = _new_members(latest, existing, "coin_id")
    numbered, _ = assign_dense_keys(fresh, ["coin_id"], "coin_sk", start=_next_key(existing, "coin_sk"))
    added = _stamp_open(numbered, as_of).select(*DIM_COIN_COLUMNS)
    return kept.select(*DIM_COIN_COLUMNS).unionByName(added)


def merge_dim_date(existing: DataFrame, staged_quotes: DataFrame, staged_news: DataFrame) -> DataFrame:
    """Upsert newly seen days after the largest ``date_sk``; existing days keep theirs."""
    fresh = _new_members(staged_dates(staged_quotes, staged_news), existing, "date")
    numbered, _ = assign_dense_keys(fresh, ["date"], "date_sk", start=_next_key(existing, "date_sk"))
    return existing.select(*DIM_DATE_COLUMNS).unionByName(calendar(numbered).select(*DIM_DATE_COLUMNS))


def merge_dim_source(existing: DataFrame, staged_news: DataFrame) -> DataFrame:
    """Upsert newly seen sources after the largest ``source_sk``, NULL first among them."""
    fresh = _new_members(staged_news.select("source").distinct(), existing, "source")
    numbered, _ = assign_dense_keys(fresh, ["source"], "source_sk",
                                    start=_next_key(existing, "source_sk"))
    return existing.select(*DIM_SOURCE_COLUMNS).unionByName(numbered.select(*DIM_SOURCE_COLUMNS))


# Reference SQL (DuckDB) over the raw tables, with the as_of instant of
# 2026-04-01T00:00:00Z used by the dimension reports.

DIM_COIN_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY coin_id) AS INTEGER) AS coin_sk, coin_id, name, symbol,
       TIMESTAMP '2026-04-01 00:00:00' AS start_date, CAST(NULL AS TIMESTAMP) AS end_date,
       TRUE AS is_active
FROM (SELECT coin_id, name, symbol,
             row_number() OVER (PARTITION BY coin_id ORDER BY "timestamp" DESC) AS rn
      FROM ({STAGED_QUOTES_SQL}) q) l
WHERE rn = 1
"""

DIM_DATE_SQL = f"""
SELECT date, CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS date_sk,
       CAST(day(date) AS INTEGER) AS day, CAST(month(date) AS INTEGER) AS month,
       CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
       strftime(date, '%a') AS weekday
FROM (SELECT date FROM ({STAGED_QUOTES_SQL}) q UNION SELECT date FROM ({STAGED_NEWS_SQL}) n) d
"""

DIM_SOURCE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY source NULLS FIRST) AS INTEGER) AS source_sk, source
FROM (SELECT DISTINCT source FROM ({STAGED_NEWS_SQL}) n) s
"""

# Merges into a stand-in existing dimension built from staged rows dated on or
# before 2026-03-15 (coins stamped 2026-03-16T00:00:00Z), with all staged rows
# merged in and new coins stamped 2026-04-01T00:00:00Z.

_EXISTING_COIN_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY coin_id) AS INTEGER) AS coin_sk, coin_id
FROM (SELECT DISTINCT coin_id FROM ({STAGED_QUOTES_SQL}) q WHERE date <= DATE '2026-03-15') c
"""

MERGE_DIM_COIN_SQL = f"""
WITH latest AS (
  SELECT coin_id, name, symbol FROM (
    SELECT coin_id, name, symbol,
           row_number() OVER (PARTITION BY coin_id ORDER BY "timestamp" DESC) AS rn
    FROM ({STAGED_QUOTES_SQL}) q) l WHERE rn = 1),
existing AS ({_EXISTING_COIN_SQL}),
top AS (SELECT coalesce(max(coin_sk), 0) AS top FROM existing)
SELECT e.coin_sk, l.coin_id, l.name, l.symbol, TIMESTAMP '2026-03-16 00:00:00' AS start_date,
       CAST(NULL AS TIMESTAMP) AS end_date, TRUE AS is_active
FROM latest l JOIN existing e ON e.coin_id = l.coin_id
UNION ALL
SELECT CAST(top.top + row_number() OVER (ORDER BY l.coin_id) AS INTEGER), l.coin_id, l.name,
       l.symbol, TIMESTAMP '2026-04-01 00:00:00', CAST(NULL AS TIMESTAMP), TRUE
FROM latest l CROSS JOIN top
WHERE l.coin_id NOT IN (SELECT coin_id FROM existing)
"""

_ALL_DATES_SQL = f"""
SELECT date FROM ({STAGED_QUOTES_SQL}) q UNION SELECT date FROM ({STAGED_NEWS_SQL}) n
"""

MERGE_DIM_DATE_SQL = f"""
WITH all_dates AS ({_ALL_DATES_SQL}),
existing AS (SELECT date, row_number() OVER (ORDER BY date) AS sk
             FROM all_dates WHERE date <= DATE '2026-03-15'),
top AS (SELECT coalesce(max(sk), 0) AS top FROM existing),
keyed AS (
  SELECT date, sk FROM existing
  UNION ALL
  SELECT a.date, top.top + row_number() OVER (ORDER BY a.date)
  FROM all_dates a CROSS JOIN top WHERE a.date > DATE '2026-03-15')
SELECT date, CAST(sk AS INTEGER) AS date_sk,
       CAST(day(date) AS INTEGER) AS day, CAST(month(date) AS INTEGER) AS month,
       CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
       strftime(date, '%a') AS weekday
FROM keyed
"""

MERGE_DIM_SOURCE_SQL = f"""
WITH staged AS ({STAGED_NEWS_SQL}),
existing AS (SELECT source, row_number() OVER (ORDER BY source NULLS FIRST) AS sk
             FROM (SELECT DISTINCT source FROM staged WHERE date <= DATE '2026-03-15') s),
top AS (SELECT coalesce(max(sk), 0) AS top FROM existing),
fresh AS (SELECT DISTINCT source FROM staged s
          WHERE NOT EXISTS (SELECT 1 FROM existing e WHERE e.source IS NOT DISTINCT FROM s.source))
SELECT CAST(sk AS INTEGER) AS source_sk, source FROM existing
UNION ALL
SELECT CAST(top.top + row_number() OVER (ORDER BY f.source NULLS FIRST) AS INTEGER), f.source
FROM fresh f CROSS JOIN top
"""
