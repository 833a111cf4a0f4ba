"""Data-quality reports: what staging drops, merges or cannot load.

Quarantines keep every dropped raw row with the first rule it fails, so the
rows passing the filters plus the quarantined rows are exactly the raw rows.
The other reports point at the places where staging makes a choice: tickers
shared by several assets, syndicated copies, competing quotes for one
instant, late files, and headlines that never reach the news fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemart.functions.numbers import is_number, to_double
from quotemart.functions.text import clean_text, norm_key, non_empty, sorted_distinct
from quotemart.functions.time import own_offset_day, parse_instant, parse_local_time
from quotemart.operators import staging, tagging
from quotemart.operators.dimensions import DIM_COIN_SQL, active
from quotemart.operators.lookup import SYMBOL_LOOKUP_SQL
from quotemart.operators.staging import STAGED_NEWS_SQL, STAGED_QUOTES_SQL, VALID_QUOTES_SQL

RAW_QUOTE_COLUMNS = ["symbol", "name", "price", "fully_diluted_valuation", "total_volume",
                     "high_24h", "low_24h", "circulating_supply", "total_supply", "max_supply",
                     "ath", "time_key", "date"]
RAW_NEWS_COLUMNS = ["domain", "title", "url", "content", "published", "source", "date"]


def quote_rejection() -> Column:
    """The first staging rule that a raw quote row fails, or NULL."""
    price = to_double("price")
    return (F.when(norm_key("symbol").isNull(), "no_coin_id")
            .when(clean_text("name").isNull(), "no_name")
            .when(parse_local_time("time_key").isNull(), "bad_time_key")
            .when(price.isNull() | (price < 0), "bad_price"))


def rejected_quotes(raw_quotes: DataFrame) -> DataFrame:
    """Raw quote rows the staging filters drop, with the first failed rule."""
    return (raw_quotes.select(*RAW_QUOTE_COLUMNS, quote_rejection().alias("reason"))
            .where(F.col("reason").isNotNull()))


def rejected_news(raw_news: DataFrame, lookup: DataFrame) -> DataFrame:
    """Raw news rows that stage no headline: no title, no readable time, or no coin named.

    Matching runs once per distinct headline text; rows are then checked
    against the set of texts that named a coin.
    """
    rows = raw_news.select(*RAW_NEWS_COLUMNS, F.lower(clean_text("title")).alias("_text"),
                           parse_instant("published").alias("_at"))
    early = (F.when(F.col("title").isNull(), "no_title")
             .when(F.col("_at").isNull(), "no_published"))
    failed = rows.where(early.isNotNull()).select(*RAW_NEWS_COLUMNS, early.alias("reason"))
    candidates = rows.where(early.isNull())
    texts = candidates.select("_text").distinct()
    matched = tagging.find_names(texts, "_text", lookup).select("_text").distinct()
    unmatched = (candidates.join(matched, "_text", "left_anti")
                 .select(*RAW_NEWS_COLUMNS, F.lit("no_match").alias("reason")))
    return failed.unionByName(unmatched)


def late_quotes(raw_quotes: DataFrame) -> DataFrame:
    """Valid quotes whose file landed in a crawl day after the quote's own day."""
    valid = staging.valid_quotes(raw_quotes)
    return (valid.where(F.col("crawl_date") > F.col("date"))
            .select("coin_id", "timestamp", F.col("date").alias("quote_date"), "crawl_date")
            .distinct()
            .withColumn("days_late", F.datediff("crawl_date", "quote_date").cast("int")))


def late_news(raw_news: DataFrame) -> DataFrame:
    """Articles crawled more than one day after their own publication day.

    Where one instant is written with different offsets, the earliest day counts.
    """
    rows = raw_news.select("url", parse_instant("published").alias("published_at"),
                           own_offset_day("published").alias("own_date"),
                           F.col("date").alias("crawl_date"))
    gap = F.datediff("crawl_date", "own_date")
    return (rows.where(F.col("url").isNotNull() & F.col("published_at").isNotNull())
            .groupBy("url", "published_at", "crawl_date").agg(F.min("own_date").alias("own_date"))
            .where(gap > 1)
            .select("url", "published_at", "own_date", "crawl_date", (gap - 1).cast("int").alias("days_late")))


def ticker_collisions(raw_quotes: DataFrame) -> DataFrame:
    """Tickers that stand for more than one asset name on one day."""
    return (staging.valid_quotes(raw_quotes)
            .groupBy("coin_id", "date")
            .agg(F.count_distinct("name").alias("names"), sorted_distinct("name").alias("name_list"),
                 F.count(F.lit(1)).alias("quotes"))
            .where(F.col("names") > 1))


def syndicated_headlines(raw_news: DataFrame) -> DataFrame:
    """Headlines published at the same instant by more than one outlet."""
    rows = (raw_news.select(clean_text("title").alias("title"),
                            parse_instant("published").alias("published_at"),
                            clean_text("domain").alias("domain"))
            .where(F.col("title").isNotNull() & F.col("published_at").isNotNull()))
    return (rows.groupBy("title", "published_at")
            .agg(F.count_distinct("domain").alias("outlets"), sorted_distinct("domain").alias("domains"))
            .where(F.col("outlets") > 1))


def news_lost_in_joins(staged_news: DataFrame, dim_coin: DataFrame) -> DataFrame:
    """Staged headlines the news fact does not count, with the reason."""
    members = active(dim_coin).select("coin_id").withColumn("_member", F.lit(True))
    reason = (F.when(F.col("_member").isNull(), "no_quote")
              .when(F.col("source").isNull(), "null_source"))
    return (staged_news.join(members, "coin_id", "left")
            .select(*staging.NEWS_COLUMNS, reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def conflicting_quotes(raw_quotes: DataFrame) -> DataFrame:
    """Coin instants with several different valid quotes, where staging picks one."""
    version = F.struct("name", "price", "market_cap", "volume", "high_24h", "low_24h",
                       "circulating_supply", "total_supply", "max_supply", "ath")
    return (staging.valid_quotes(raw_quotes)
            .groupBy("coin_id", "timestamp")
            .agg(F.count_distinct(version).alias("versions"), F.count(F.lit(1)).alias("rows"))
            .where(F.col("versions") > 1))


SUPPLY_RULES = [("circulating_above_total", "circulating_supply", "total_supply"),
                ("total_above_max", "total_supply", "max_supply"),
                ("circulating_above_max", "circulating_supply", "max_supply")]


def supply_inconsistencies(staged_quotes: DataFrame) -> DataFrame:
    """Staged quotes whose supply figures contradict each other, one row per rule."""
    checks = F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.col(a).alias("left_value"),
                 F.col(b).alias("right_value"),
                 (is_number(a) & is_number(b) & (F.col(a) > F.col(b))).alias("violated"))
        for rule, a, b in SUPPLY_RULES])
    return (staged_quotes.select("coin_id", "timestamp",
                                 F.filter(checks, lambda c: c["violated"]).alias("_v"))
            .select("coin_id", "timestamp", F.inline("_v"))
            .drop("violated"))


def price_outside_daily_range(staged_quotes: DataFrame) -> DataFrame:
    """Staged quotes priced outside their own 24-hour low and high."""
    issue = (F.when(F.col("low_24h") > F.col("high_24h"), "low_above_high")
             .when(F.col("price") < F.col("low_24h"), "below_low")
             .when(F.col("price") > F.col("high_24h"), "above_high"))
    return (staged_quotes.where(is_number("price") & is_number("low_24h") & is_number("high_24h"))
            .select("coin_id", "timestamp", "price", "low_24h", "high_24h", issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def symbol_aliases_lost(symbols: DataFrame, staged_quotes: DataFrame) -> DataFrame:
    """Tickers whose lookup lists several names, only the smallest being kept."""
    names = (symbols.select(norm_key("coin_id").alias("coin_id"),
                            non_empty(norm_key("coin_name")).alias("coin_name"))
             .where(F.col("coin_id").isNotNull() & F.col("coin_name").isNotNull()))
    grouped = (names.groupBy("coin_id").agg(sorted_distinct("coin_name").alias("_names"))
               .where(F.size("_names") > 1))
    quoted = staged_quotes.select("coin_id").distinct().withColumn("quoted", F.lit(True))
    return (grouped.join(quoted, "coin_id", "left")
            .select("coin_id", F.element_at("_names", 1).alias("kept_name"),
                    F.slice("_names", 2, F.size("_names")).alias("lost_names"),
                    F.coalesce("quoted", F.lit(False)).alias("quoted")))


# Reference SQL (DuckDB) over the raw tables.

_RAW_QUOTE_LIST = ", ".join(RAW_QUOTE_COLUMNS)
_RAW_NEWS_LIST = ", ".join(RAW_NEWS_COLUMNS)

REJECTED_QUOTES_SQL = f"""
SELECT * FROM (
  SELECT {_RAW_QUOTE_LIST},
         CASE WHEN trim(symbol, ' ') IS NULL THEN 'no_coin_id'
              WHEN trim(name, ' ') IS NULL THEN 'no_name'
              WHEN TRY_CAST(time_key AS TIMESTAMP) IS NULL THEN 'bad_time_key'
              WHEN TRY_CAST(price AS DOUBLE) IS NULL OR TRY_CAST(price AS DOUBLE) < 0 THEN 'bad_price'
         END AS reason
  FROM coin_quotes) r
WHERE reason IS NOT NULL
"""

REJECTED_NEWS_SQL = f"""
WITH rows AS (
  SELECT {_RAW_NEWS_LIST}, lower(trim(title, ' ')) AS text,
         TRY_CAST(published AS TIMESTAMPTZ) AS pub_at FROM news_articles),
lookup AS ({SYMBOL_LOOKUP_SQL})
SELECT {_RAW_NEWS_LIST},
       CASE WHEN title IS NULL THEN 'no_title' WHEN pub_at IS NULL THEN 'no_published'
            ELSE 'no_match' END AS reason
FROM rows r
WHERE title IS NULL OR pub_at IS NULL
   OR NOT EXISTS (SELECT 1 FROM lookup l WHERE l.coin_name IS NOT NULL AND l.coin_name <> ''
                  AND contains(r.text, l.coin_name))
"""

LATE_QUOTES_SQL = f"""
SELECT DISTINCT coin_id, "timestamp", date AS quote_date, crawl_date,
       CAST(date_diff('day', date, crawl_date) AS INTEGER) AS days_late
FROM ({VALID_QUOTES_SQL}) v WHERE crawl_date > date
"""

LATE_NEWS_SQL = """
SELECT url, published_at, min(own_date) AS own_date, crawl_date,
       CAST(date_diff('day', min(own_date), crawl_date) - 1 AS INTEGER) AS days_late
FROM (SELECT url,
             CAST(TRY_CAST(published AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS published_at,
             TRY_CAST(substr(published, 1, 10) AS DATE) AS own_date, date AS crawl_date
      FROM news_articles) n
WHERE url IS NOT NULL AND published_at IS NOT NULL
GROUP BY url, published_at, crawl_date HAVING date_diff('day', min(own_date), crawl_date) > 1
"""

TICKER_COLLISIONS_SQL = f"""
SELECT coin_id, date, count(DISTINCT name) AS names,
       list_sort(list(DISTINCT name)) AS name_list, count(*) AS quotes
FROM ({VALID_QUOTES_SQL}) v GROUP BY coin_id, date HAVING count(DISTINCT name) > 1
"""

SYNDICATED_HEADLINES_SQL = """
SELECT title, published_at, count(DISTINCT domain) AS outlets,
       list_sort(list(DISTINCT domain) FILTER (WHERE domain IS NOT NULL)) AS domains
FROM (SELECT trim(title, ' ') AS title, trim(domain, ' ') AS domain,
             CAST(TRY_CAST(published AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS published_at
      FROM news_articles) n
WHERE title IS NOT NULL AND published_at IS NOT NULL
GROUP BY title, published_at HAVING count(DISTINCT domain) > 1
"""

NEWS_LOST_IN_JOINS_SQL = f"""
SELECT n.coin_id, n.title, n.source, n.published_at, n.date,
       CASE WHEN c.coin_id IS NULL THEN 'no_quote' ELSE 'null_source' END AS reason
FROM ({STAGED_NEWS_SQL}) n
LEFT JOIN ({DIM_COIN_SQL}) c ON c.coin_id = n.coin_id AND c.is_active
WHERE c.coin_id IS NULL OR n.source IS NULL
"""

CONFLICTING_QUOTES_SQL = f"""
SELECT coin_id, "timestamp",
       count(DISTINCT (name, price, market_cap, volume, high_24h, low_24h, circulating_supply,
                       total_supply, max_supply, ath)) AS versions,
       count(*) AS rows
FROM ({VALID_QUOTES_SQL}) v GROUP BY coin_id, "timestamp"
HAVING count(DISTINCT (name, price, market_cap, volume, high_24h, low_24h, circulating_supply,
                       total_supply, max_supply, ath)) > 1
"""

SUPPLY_INCONSISTENCIES_SQL = f"""
WITH q AS ({STAGED_QUOTES_SQL})
SELECT coin_id, "timestamp", 'circulating_above_total' AS rule,
       circulating_supply AS left_value, total_supply AS right_value
FROM q WHERE NOT isnan(circulating_supply) AND NOT isnan(total_supply)
         AND circulating_supply > total_supply
UNION ALL
SELECT coin_id, "timestamp", 'total_above_max', total_supply, max_supply
FROM q WHERE NOT isnan(total_supply) AND NOT isnan(max_supply) AND total_supply > max_supply
UNION ALL
SELECT coin_id, "timestamp", 'circulating_above_max', circulating_supply, max_supply
FROM q WHERE NOT isnan(circulating_supply) AND NOT isnan(max_supply)
         AND circulating_supply > max_supply
"""

PRICE_OUTSIDE_DAILY_RANGE_SQL = f"""
SELECT * FROM (
  SELECT coin_id, "timestamp", price, low_24h, high_24h,
         CASE WHEN low_24h > high_24h THEN 'low_above_high' WHEN price < low_24h THEN 'below_low'
              WHEN price > high_24h THEN 'above_high' END AS issue
  FROM ({STAGED_QUOTES_SQL}) q
  WHERE price IS NOT NULL AND NOT isnan(price) AND low_24h IS NOT NULL AND NOT isnan(low_24h)
    AND high_24h IS NOT NULL AND NOT isnan(high_24h)) x
WHERE issue IS NOT NULL
"""

SYMBOL_ALIASES_LOST_SQL = f"""
SELECT g.coin_id, g.names[1] AS kept_name, g.names[2:] AS lost_names,
       g.coin_id IN (SELECT coin_id FROM ({STAGED_QUOTES_SQL}) q) AS quoted
FROM (SELECT coin_id, list_sort(list(DISTINCT coin_name)) AS names
      FROM (SELECT lower(trim(coin_id, ' ')) AS coin_id, lower(trim(coin_name, ' ')) AS coin_name
            FROM coin_symbols) s
      WHERE coin_id IS NOT NULL AND coin_name IS NOT NULL AND coin_name <> ''
      GROUP BY coin_id HAVING count(DISTINCT coin_name) > 1) g
"""
