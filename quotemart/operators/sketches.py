"""Approximate counts and quantiles with bounded memory per task.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``) with a
1% relative standard deviation.  A sketch can still be off by one for a
handful of values (two values in one register), so groups whose estimate is
small are recounted exactly from their own rows, which are few by
definition; large groups keep the fixed-size sketch.  Quantiles use the
Greenwald-Khanna sketch of ``percentile_approx``, which returns values that
occur in the group.  Heavy hitters come from a frequent-items sketch with a
fixed number of counters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemart.functions.numbers import is_number
from quotemart.functions.text import norm_key
from quotemart.operators.staging import STAGED_NEWS_SQL, STAGED_QUOTES_SQL

RSD = 0.01
QUANTILE_ACCURACY = 10_000
# Groups estimated below this many distinct values are recounted exactly.
EXACT_BELOW = 64
# Counters of the frequent-items sketch: counts err by at most about rows / TRACKED_COINS.
TRACKED_COINS = 50_000


def approx_distinct(df: DataFrame, groups: list[str], value: str, out: str) -> DataFrame:
    """Distinct ``value`` count per group: a sketch, exact for small groups.

    A NULL group key is a group of its own.
    """
    estimates = (df.groupBy(*groups).agg(F.approx_count_distinct(value, RSD).alias("_est"))
                 .persist())
    small = estimates.where(F.col("_est") < EXACT_BELOW).select(*groups)
    on = [df[g].eqNullSafe(small[g]) for g in groups]
    exact = (df.join(small, on, "left_semi").where(F.col(value).isNotNull())
             .select(*groups, value).distinct()
             .groupBy(*groups).agg(F.count(F.lit(1)).alias("_exact")))
    on = [estimates[g].eqNullSafe(exact[g]) for g in groups]
    return (estimates.join(exact, on, "left")
            .select(*[estimates[g] for g in groups],
                    F.coalesce("_exact", F.when(F.col("_est") < EXACT_BELOW, F.lit(0)),
                               "_est").cast("long").alias(out)))


def approx_distinct_coins_per_source(staged_news: DataFrame) -> DataFrame:
    """Estimated distinct coins per outlet and day (NULL outlet is a group)."""
    return approx_distinct(staged_news.select("source", "date", "coin_id"), ["source", "date"],
                           "coin_id", "coins")


def approx_distinct_headlines(raw_news: DataFrame) -> DataFrame:
    """Estimated distinct headlines (lower-cased, trimmed) per crawl day."""
    heads = (raw_news.where(F.col("title").isNotNull())
             .select("date", norm_key("title").alias("headline")))
    return approx_distinct(heads, ["date"], "headline", "titles")


def approx_daily_price_quantiles(staged_quotes: DataFrame) -> DataFrame:
    """Exact quote count with approximate median and 90th percentile per coin and day."""
    q = (staged_quotes.where(is_number("price"))
         .groupBy("coin_id", "date")
         .agg(F.count(F.lit(1)).alias("quotes"),
              F.percentile_approx("price", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q")))
    return q.select("coin_id", "date", "quotes", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def heavy_hitter_coins(staged_news: DataFrame, share: float = 0.01) -> DataFrame:
    """Coins with at least ``share`` of all staged headline rows, with their row count."""
    top = staged_news.agg(F.expr(f"approx_top_k(coin_id, {int(1 / share)}, {TRACKED_COINS})").alias("top"),
                          F.count(F.lit(1)).alias("_n"))
    return (top.select(F.explode("top").alias("_t"), "_n")
            .select(F.col("_t.item").alias("coin_id"), F.col("_t.count").alias("headlines"), "_n")
            .where(F.col("headlines") >= F.col("_n") * share).drop("_n"))


# Exact reference SQL (DuckDB); the approximate jobs are checked against these
# within their error bounds.

EXACT_DISTINCT_COINS_PER_SOURCE_SQL = f"""
SELECT source, date, count(DISTINCT coin_id) AS coins FROM ({STAGED_NEWS_SQL}) n GROUP BY source, date
"""

EXACT_DISTINCT_HEADLINES_SQL = """
SELECT date, count(DISTINCT lower(trim(title, ' '))) AS titles
FROM news_articles WHERE title IS NOT NULL GROUP BY date
"""

EXACT_COIN_HEADLINES_SQL = f"""
SELECT coin_id, count(*) AS headlines, sum(count(*)) OVER () AS total
FROM ({STAGED_NEWS_SQL}) n GROUP BY coin_id
"""

SORTED_DAILY_PRICES_SQL = f"""
SELECT coin_id, date, list_sort(list(price)) AS prices
FROM ({STAGED_QUOTES_SQL}) q WHERE NOT isnan(price) GROUP BY coin_id, date
"""
