"""What each crawl day brought: changed facts, silent coins and bad rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemart.functions.text import norm_key
from quotemart.functions.time import hours_between, own_offset_day, parse_instant, parse_local_time, utc_day
from quotemart.operators.payloads import CATALOG_ELEMENTS_SQL, is_json_array, parse_asset_catalog
from quotemart.operators.quality import quote_rejection
from quotemart.operators.staging import TYPED_QUOTES_SQL, VALID_QUOTES_SQL, valid_quotes


def market_fact_changes(raw_quotes: DataFrame) -> DataFrame:
    """Coin-days that each crawl day's files added to the daily market fact or corrected in it.

    A coin-day's fact is its best quote so far: the latest one, and of several at
    that instant the one staging keeps.  Each crawl day's best quote is found
    first, which combines before the shuffle, so the running best only passes
    one row per coin, day and crawl day.
    """
    best = F.max(F.struct("timestamp", "market_cap", "volume", "price"))
    daily = valid_quotes(raw_quotes).groupBy("coin_id", "date", "crawl_date").agg(best.alias("_best"))
    order = Window.partitionBy("coin_id", "date").orderBy("crawl_date")
    known = (daily.withColumn("_now", F.max("_best").over(order))
             .withColumn("_before", F.lag("_now").over(order)))
    values = ["price", "volume", "market_cap"]
    same = reduce(Column.__and__, (F.col(f"_now.{v}").eqNullSafe(F.col(f"_before.{v}")) for v in values))
    return (known.where(F.col("_before").isNull() | ~same)
            .select("crawl_date", "coin_id", "date",
                    F.when(F.col("_before").isNull(), "insert").otherwise("update").alias("change"),
                    *(F.col(f"_now.{v}").alias(v) for v in values),
                    *(F.col(f"_before.{v}").alias(f"old_{v}") for v in values)))


def stale_quote_feed(raw_quotes: DataFrame, catalog_responses: DataFrame, max_hours: float = 24.0) -> DataFrame:
    """Listed coins whose newest quote is over ``max_hours`` old at the end of a crawl day.

    A day uses the latest readable asset list fetched before its end, and only
    quotes crawled by then.  Coins never quoted so far do not appear.  The
    lists are placed in a window over one row per day; the running newest quote
    passes at most two rows per coin and day.
    """
    fetched = catalog_responses.withColumn("date", utc_day("fetched_at"))
    lists = (fetched.where(is_json_array("body")).groupBy("date")
             .agg(F.max(F.struct("fetched_at", "response_id")).alias("_list")))
    days = raw_quotes.select("date").unionByName(fetched.select("date")).distinct()
    in_force = (days.join(lists, "date", "left")
                .select("date", F.last("_list.response_id", ignorenulls=True).over(Window.orderBy("date")).alias("response_id")))
    used = catalog_responses.join(in_force.select("response_id").distinct(), "response_id", "left_semi")
    listed = (parse_asset_catalog(used).select("response_id", norm_key("symbol").alias("coin_id"))
              .where(F.col("coin_id").isNotNull()).distinct())

    wanted = in_force.join(listed, "response_id").select("coin_id", "date", F.lit(None).cast("timestamp").alias("quoted_at"), F.lit(True).alias("_listed"))
    quoted = (valid_quotes(raw_quotes).groupBy("coin_id", F.col("crawl_date").alias("date")).agg(F.max("timestamp").alias("quoted_at"))
              .withColumn("_listed", F.lit(False)))
    day_end = F.date_add("date", 1).cast("timestamp")
    return (wanted.unionByName(quoted)
            .withColumn("last_quote", F.max("quoted_at").over(Window.partitionBy("coin_id").orderBy("date")))
            .where("_listed").select("date", "coin_id", "last_quote", hours_between(day_end, "last_quote").alias("hours_old"))
            .where(F.col("hours_old") > max_hours))


ANSWER_VALUES = ["price", "volume", "market_cap", "news_count"]


def reconcile_answers(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Coin-days on which a warehouse's answer differs from the one expected.

    ``difference`` is ``missing`` where only the expected answer has the
    coin-day, ``extra`` where only the stored one has it, and ``changed`` where
    a value differs.  NULL equals NULL and NaN equals NaN.
    """
    sides = [rows.select("coin_id", "date", F.struct(*ANSWER_VALUES).alias(name))
             for name, rows in (("_stored", stored), ("_expected", expected))]
    difference = (F.when(F.col("_stored").isNull(), "missing").when(F.col("_expected").isNull(), "extra")
                  .when(~F.col("_stored").eqNullSafe(F.col("_expected")), "changed"))
    return (sides[0].join(sides[1], ["coin_id", "date"], "full").withColumn("difference", difference)
            .where("difference is not null")
            .select("coin_id", "date", "difference",
                    *(F.col(f"_{side}.{v}").alias(f"{side}_{v}") for v in ANSWER_VALUES for side in ("stored", "expected"))))


def _fingerprint(columns: list[str]) -> list[Column]:
    """128 bits that equal rows share; a NULL differs from every text."""
    parts = [x for c in columns for x in (F.col(c).isNull(), F.col(c))]
    return [F.xxhash64(*parts).alias("_a"), F.xxhash64(F.lit(1), *parts).alias("_b")]


def _checked(rows: DataFrame, name: str, rejected: Column, late: Column, max_share: float) -> DataFrame:
    """One row per crawl day and check of one table, in a single pass over it."""
    flags = {"rejected": rejected, "late": late}
    same = (rows.select("date", *_fingerprint(rows.columns), *(F.coalesce(c, F.lit(False)).alias(n) for n, c in flags.items()))
            .groupBy("date", "_a", "_b", *flags).agg(F.count(F.lit(1)).alias("_n")))
    failed = {n: F.coalesce(F.sum(F.when(F.col(n), F.col("_n"))), F.lit(0)) for n in flags} | {"repeated": F.sum(F.col("_n") - 1)}
    daily = same.groupBy("date").agg(F.sum("_n").alias("rows"), *(c.cast("long").alias(n) for n, c in failed.items()))
    checks = F.explode(F.array(*(F.struct(F.lit(n).alias("check"), F.col(n).alias("failed")) for n in failed)))
    share = F.col("_c.failed") / F.col("rows")
    return (daily.select("date", "rows", checks.alias("_c"))
            .select(F.lit(name).alias("table_name"), "date", "_c.check", "rows", "_c.failed", share.alias("share"), (share <= max_share).alias("passed")))


def check_daily_load(raw_quotes: DataFrame, raw_news: DataFrame, max_share: float = 0.05) -> DataFrame:
    """Rejected, late and repeated rows of each crawl day, with a verdict per table and check.

    Repeated rows are all but the first of those that are equal in every
    column.  A row may fail several checks, and every check has a row for every
    crawl day, also when nothing fails.
    """
    quote_day = utc_day(parse_local_time("time_key"))
    quotes = _checked(raw_quotes, "coin_quotes", quote_rejection().isNotNull(),
                      quote_rejection().isNull() & (quote_day < F.col("date")), max_share)
    readable = parse_instant("published").isNotNull()
    news = _checked(raw_news, "news_articles", F.col("title").isNull() | ~readable,
                    readable & (F.datediff("date", own_offset_day("published")) > 1), max_share)
    return quotes.unionByName(news)


# Reference SQL (DuckDB) over the raw tables.  The fact as of every crawl day is
# compared with that of the crawl day before.

MARKET_FACT_CHANGES_SQL = f"""
WITH v AS ({VALID_QUOTES_SQL}), days AS (SELECT DISTINCT date AS day FROM coin_quotes),
best AS (
  SELECT day, coin_id, date, price, volume, market_cap
  FROM (SELECT d.day, v.*, row_number() OVER (PARTITION BY d.day, coin_id, v.date
                 ORDER BY "timestamp" DESC, market_cap DESC NULLS LAST, volume DESC NULLS LAST, price DESC NULLS LAST) AS rn
        FROM days d JOIN v ON v.crawl_date <= d.day) r WHERE rn = 1),
pairs AS (SELECT day, lag(day) OVER (ORDER BY day) AS before FROM days)
SELECT b.day AS crawl_date, b.coin_id, b.date, CASE WHEN o.coin_id IS NULL THEN 'insert' ELSE 'update' END AS change,
       b.price, b.volume, b.market_cap, o.price AS old_price, o.volume AS old_volume, o.market_cap AS old_market_cap
FROM best b JOIN pairs p ON p.day = b.day
LEFT JOIN best o ON o.day = p.before AND o.coin_id = b.coin_id AND o.date = b.date
WHERE o.coin_id IS NULL OR b.price IS DISTINCT FROM o.price OR b.volume IS DISTINCT FROM o.volume
   OR b.market_cap IS DISTINCT FROM o.market_cap
"""

STALE_QUOTE_FEED_SQL = f"""
WITH days AS (SELECT date AS day FROM coin_quotes UNION SELECT CAST(fetched_at AS DATE) FROM catalog_responses),
lists AS (
  SELECT day, response_id
  FROM (SELECT d.day, c.response_id, row_number() OVER (PARTITION BY d.day ORDER BY c.fetched_at DESC, c.response_id DESC) AS rn
        FROM days d JOIN catalog_responses c ON c.fetched_at < d.day + INTERVAL 1 DAY
        WHERE CASE WHEN json_valid(c.body) THEN json_type(c.body) = 'ARRAY' ELSE FALSE END) r WHERE rn = 1),
listed AS (SELECT DISTINCT l.day, lower(trim(e->>'symbol', ' ')) AS coin_id
           FROM lists l JOIN ({CATALOG_ELEMENTS_SQL}) c USING (response_id) WHERE e->>'symbol' IS NOT NULL),
newest AS (SELECT l.day, l.coin_id, max(q."timestamp") AS last_quote
           FROM listed l JOIN ({VALID_QUOTES_SQL}) q ON q.coin_id = l.coin_id AND q.crawl_date <= l.day GROUP BY 1, 2)
SELECT day AS date, coin_id, last_quote,
       (epoch_us(CAST(day + INTERVAL 1 DAY AS TIMESTAMP)) - epoch_us(last_quote)) / 3600000000.0 AS hours_old
FROM newest WHERE last_quote < day + INTERVAL 1 DAY - INTERVAL 24 HOUR
"""

CHECK_DAILY_LOAD_SQL = f"""
WITH q AS (SELECT crawl_date AS date, count(*) AS rows,
             count(*) FILTER (coin_id IS NULL OR name IS NULL OR "timestamp" IS NULL OR price IS NULL OR price < 0) AS rejected,
             count(*) FILTER (coin_id IS NOT NULL AND name IS NOT NULL AND price >= 0 AND CAST("timestamp" AS DATE) < crawl_date) AS late
           FROM ({TYPED_QUOTES_SQL}) t GROUP BY 1),
n AS (SELECT date, count(*) AS rows,
        count(*) FILTER (title IS NULL OR TRY_CAST(published AS TIMESTAMPTZ) IS NULL) AS rejected,
        count(*) FILTER (TRY_CAST(published AS TIMESTAMPTZ) IS NOT NULL AND date - TRY_CAST(published[:10] AS DATE) > 1) AS late
      FROM news_articles GROUP BY 1),
same AS (SELECT 'coin_quotes' AS table_name, date, count(*) AS kinds FROM (SELECT DISTINCT * FROM coin_quotes) GROUP BY 2
         UNION ALL SELECT 'news_articles', date, count(*) FROM (SELECT DISTINCT * FROM news_articles) GROUP BY 2),
daily AS (SELECT 'coin_quotes' AS table_name, * FROM q UNION ALL SELECT 'news_articles', * FROM n),
checks AS (
  SELECT table_name, date, 'rejected' AS "check", rows, rejected AS failed FROM daily
  UNION ALL SELECT table_name, date, 'late', rows, late FROM daily
  UNION ALL SELECT table_name, date, 'repeated', rows, rows - kinds FROM daily JOIN same USING (table_name, date))
SELECT table_name, date, "check", rows, failed, failed / rows AS share, failed / rows <= 0.05 AS passed FROM checks
"""
