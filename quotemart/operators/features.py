"""A modelling table of coin-days that holds only what was known on each day.

Every feature is built from versions: a coin-day's price with the crawl days
between which it was the known one.  Instead of rebuilding the facts for every
day, a version is handed to the later days that may use it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemart.functions.numbers import is_number, nan_to_null
from quotemart.functions.text import clean_text
from quotemart.functions.time import parse_instant, utc_day
from quotemart.operators.lookup import SYMBOL_LOOKUP_SQL
from quotemart.operators.monitoring import market_fact_changes
from quotemart.operators.staging import VALID_QUOTES_SQL
from quotemart.operators.tagging import find_names

#: Days before a coin-day that its trailing features look at.
TRAILING_DAYS = 7


def _ratio(value: str, divisor: str) -> Column:
    """The ratio of two prices, or NULL where one is missing or NaN, or the divisor is 0."""
    return F.when(is_number(value) & is_number(divisor) & (F.col(divisor) != 0), F.col(value) / F.col(divisor))


def _later_days(known_from: Column, known_until: Column) -> Column:
    """One row for each of the days after ``date`` that look back at it and on which the row is the known one."""
    first, last = F.greatest(F.date_add("date", 1), known_from), F.least(F.date_add("date", TRAILING_DAYS), F.date_sub(known_until, 1))
    return F.explode(F.when(first <= last, F.sequence(first, last)))


def _known_headlines(raw_news: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per coin and day, its headlines of the days before that had been crawled by then."""
    headlines = (raw_news.select(clean_text("title").alias("title"), parse_instant("published").alias("published_at"), "date")
                 .where(F.col("title").isNotNull() & F.col("published_at").isNotNull())
                 .groupBy("title", "published_at").agg(F.min("date").alias("crawled")).withColumn("text", F.lower("title")))
    daily = (find_names(headlines, "text", lookup)
             .groupBy("coin_id", utc_day("published_at").alias("date"), "crawled").agg(F.count(F.lit(1)).alias("n")))
    return (daily.select("coin_id", _later_days(F.col("crawled"), F.lit(None).cast("date")).alias("day"), "n")
            .groupBy("coin_id", F.col("day").alias("date")).agg(F.sum("n").alias("headlines")))


def coin_day_features(raw_quotes: DataFrame, raw_news: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per coin and day: price, volume, price change, price against its trailing mean, headlines, and the next price change.

    Rows crawled after a day change only its two target columns, ``next_date``
    and ``next_change``.  Days whose quotes all arrived later have no row.
    """
    versions = Window.partitionBy("coin_id", "date").orderBy("crawl_date")
    facts = (market_fact_changes(raw_quotes)
             .select("coin_id", "date", "price", "volume", F.col("crawl_date").alias("known_from"),
                     F.lead("crawl_date").over(versions).alias("known_until"), (F.col("change") == "insert").alias("is_first"))
             .checkpoint(eager=True))
    known = (F.col("known_from") <= F.col("date")) & (F.col("known_until").isNull() | (F.col("known_until") > F.col("date")))
    rows = facts.where(known).select("coin_id", "date", "price", "volume")

    # The latest earlier day of which a quote had arrived: a running maximum over days as they became known.
    arrived = facts.where("is_first").select("coin_id", F.greatest(F.date_add("date", 1), "known_from").alias("day"), F.col("date").alias("earlier"))
    so_far = Window.partitionBy("coin_id").orderBy("day")
    before = (arrived.unionByName(rows.select("coin_id", F.col("date").alias("day")), allowMissingColumns=True)
              .withColumn("prev_date", F.max("earlier").over(so_far)).where("earlier is null and prev_date is not null")
              .select("coin_id", F.col("day").alias("date"), "prev_date"))
    prices = facts.select("coin_id", F.col("date").alias("prev_date"), F.col("price").alias("prev_price"), "known_from", "known_until")
    before = before.join(prices, ["coin_id", "prev_date"]).where(known).select("coin_id", "date", "prev_price")

    trailing = (facts.select("coin_id", _later_days(F.col("known_from"), F.col("known_until")).alias("day"), nan_to_null("price").alias("price"))
                .groupBy("coin_id", F.col("day").alias("date")).agg(F.avg("price").alias("week_price")))
    following = Window.partitionBy("coin_id").orderBy("date")
    target = (facts.where("known_until is null")
              .select("coin_id", "date", F.lead("date").over(following).alias("next_date"), F.lead("price").over(following).alias("next_price")))
    keys = ["coin_id", "date"]
    return (rows.join(before, keys, "left").join(trailing, keys, "left").join(target, keys, "left")
            .join(_known_headlines(raw_news, lookup), keys, "left")
            .select(*keys, "price", "volume", (_ratio("price", "prev_price") - 1).alias("change"), _ratio("price", "week_price").alias("week_ratio"),
                    F.coalesce("headlines", F.lit(0)).cast("long").alias("headlines"), "next_date", (_ratio("next_price", "price") - 1).alias("next_change")))


# Reference SQL (DuckDB): the daily facts rebuilt for every day from what had been crawled by then.

COIN_DAY_FEATURES_SQL = f"""
WITH v AS MATERIALIZED ({VALID_QUOTES_SQL}), days AS (SELECT DISTINCT date AS day FROM v),
ranked AS (
  SELECT d.day, v.coin_id, v.date, v.price, v.volume, row_number() OVER (PARTITION BY d.day, coin_id, v.date
           ORDER BY "timestamp" DESC, market_cap DESC NULLS LAST, volume DESC NULLS LAST, price DESC NULLS LAST) AS rn
  FROM (SELECT day FROM days UNION ALL SELECT DATE '9999-01-01') d JOIN v ON v.crawl_date <= d.day),
known AS MATERIALIZED (SELECT *, lag(price) OVER w AS prev_price, lead(date) OVER w AS next_date, lead(price) OVER w AS next_price
                       FROM ranked WHERE rn = 1 WINDOW w AS (PARTITION BY day, coin_id ORDER BY date)),
rows AS (SELECT * FROM known WHERE day = date),
week AS (SELECT r.coin_id, r.date, avg(k.price) AS mean
         FROM rows r JOIN known k ON k.day = r.day AND k.coin_id = r.coin_id AND k.date BETWEEN r.date - 7 AND r.date - 1
         WHERE NOT isnan(k.price) GROUP BY 1, 2),
tagged AS (SELECT l.coin_id, n.title, n.at, min(n.date) AS crawled
           FROM (SELECT trim(title, ' ') AS title, CAST(TRY_CAST(published AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS at, date
                 FROM news_articles) n JOIN ({SYMBOL_LOOKUP_SQL}) l ON contains(lower(n.title), l.coin_name)
           WHERE n.at IS NOT NULL GROUP BY 1, 2, 3),
news AS (SELECT r.coin_id, r.date, count(*) AS headlines
         FROM rows r JOIN tagged t ON t.coin_id = r.coin_id AND t.crawled <= r.date AND CAST(t.at AS DATE) BETWEEN r.date - 7 AND r.date - 1
         GROUP BY 1, 2)
SELECT r.coin_id, r.date, r.price, r.volume,
       CASE WHEN NOT isnan(r.price) AND NOT isnan(r.prev_price) AND r.prev_price <> 0 THEN r.price / r.prev_price - 1 END AS change,
       CASE WHEN NOT isnan(r.price) AND w.mean <> 0 THEN r.price / w.mean END AS week_ratio,
       coalesce(n.headlines, 0) AS headlines, f.next_date,
       CASE WHEN NOT isnan(r.price) AND NOT isnan(f.next_price) AND r.price <> 0 THEN f.next_price / r.price - 1 END AS next_change
FROM rows r LEFT JOIN week w USING (coin_id, date) LEFT JOIN news n USING (coin_id, date)
JOIN known f ON f.day = DATE '9999-01-01' AND f.coin_id = r.coin_id AND f.date = r.date
"""
