"""Market and news analytics over the staged tables.

Per-coin windows here run over *daily* rows (one per coin and day), whose
count per coin is bounded by the number of days, and per-day windows run over
one row per coin; raw quote volume never reaches a window partition.  Runs of
frozen prices use the bucketed scans of :mod:`quotemart.operators.sequences`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemart.functions.numbers import is_number, nan_to_null
from quotemart.functions.time import WEEKDAYS, hours_between, weekday_name
from quotemart.operators import sequences
from quotemart.operators.facts import DAILY_LAST_QUOTES_SQL, REFRESH_WAREHOUSE_SQL, daily_last_quotes
from quotemart.operators.lookup import SYMBOL_LOOKUP_SQL
from quotemart.operators.staging import STAGED_NEWS_SQL, STAGED_QUOTES_SQL, TYPED_NEWS_SQL, typed_news
from quotemart.operators.tagging import find_names
from quotemart.session import checkpoint_root


def daily_ohlc(staged_quotes: DataFrame) -> DataFrame:
    """Open, high, low, close and quote count per coin and day.

    Open and close are the first and last prices as they are (NaN included);
    high and low skip NaN.
    """
    clean = nan_to_null("price")
    return (staged_quotes.groupBy("coin_id", "date")
            .agg(F.min_by("price", "timestamp").alias("open"), F.max(clean).alias("high"),
                 F.min(clean).alias("low"), F.max_by("price", "timestamp").alias("close"),
                 F.count(F.lit(1)).alias("quotes")))


def _ratio_change(new, old):
    """new / old - 1, NULL when either is NULL or NaN or old is 0."""
    return F.when(is_number(new) & is_number(old) & (old != 0), new / old - 1)


def daily_price_change(staged_quotes: DataFrame) -> DataFrame:
    """Change of each coin's daily last price against its previous quoted day."""
    w = Window.partitionBy("coin_id").orderBy("date")
    daily = daily_last_quotes(staged_quotes).select("coin_id", "date", "price")
    return (daily.withColumns({"prev_date": F.lag("date").over(w),
                               "prev_price": F.lag("price").over(w)})
            .where(F.col("prev_date").isNotNull())
            .select("coin_id", "date", "prev_date", "price", "prev_price",
                    _ratio_change(F.col("price"), F.col("prev_price")).alias("change")))


def moving_average_price(staged_quotes: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day mean of daily last prices over calendar dates."""
    w = (Window.partitionBy("coin_id").orderBy(F.unix_date("date"))
         .rangeBetween(-(days - 1), 0))
    clean = nan_to_null("price")
    return (daily_last_quotes(staged_quotes)
            .select("coin_id", "date", F.avg(clean).over(w).alias("avg_7d"),
                    F.count(clean).over(w).cast("int").alias("days_used")))


def market_cap_rank_daily(staged_quotes: DataFrame) -> DataFrame:
    """Rank of each coin's daily market cap among the day's coins (ties share a rank)."""
    w = Window.partitionBy("date").orderBy(F.col("market_cap").desc())
    return (daily_last_quotes(staged_quotes).where(is_number("market_cap"))
            .select("coin_id", "date", "market_cap", F.rank().over(w).cast("int").alias("rank")))


def volume_share_daily(staged_quotes: DataFrame) -> DataFrame:
    """Each coin's share of the day's summed daily volume (NaN counts as NULL)."""
    daily = daily_last_quotes(staged_quotes).select("coin_id", "date",
                                                    nan_to_null("volume").alias("volume"))
    total = F.sum("volume").over(Window.partitionBy("date"))
    return daily.select("coin_id", "date", "volume",
                        F.when(F.col("volume").isNotNull() & (total != 0),
                               F.col("volume") / total).alias("share"))


def quote_coverage_gaps(staged_quotes: DataFrame) -> DataFrame:
    """Per coin: first and last quoted day, quoted days and days missing between."""
    return (staged_quotes.groupBy("coin_id")
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.count_distinct("date").alias("days_quoted"))
            .withColumn("missing_days",
                        (F.datediff("last_date", "first_date") + 1 - F.col("days_quoted")).cast("long")))


def stale_prices(staged_quotes: DataFrame, min_len: int = 3) -> DataFrame:
    """Runs of at least ``min_len`` consecutive quotes with an unchanged price.

    NaN equals nothing, so a NaN quote always breaks a run.
    """
    def same(prev, cur):
        return (prev == cur) & ~F.isnan(prev) & ~F.isnan(cur)

    r = sequences.runs(staged_quotes.select("coin_id", "timestamp", "price"),
                       ["coin_id"], "timestamp", "price", same)
    return (r.where(F.col("length") >= min_len)
            .select("coin_id", F.col("start").alias("start_ts"), F.col("end").alias("end_ts"),
                    "price", F.col("length").alias("quotes")))


def top_coins_by_headlines(staged_news: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most mentioned coins per day; ties go to the smaller coin_id."""
    counts = staged_news.groupBy("date", "coin_id").agg(F.count(F.lit(1)).alias("headlines"))
    w = Window.partitionBy("date").orderBy(F.col("headlines").desc(), F.col("coin_id").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("date", "rank", "coin_id", "headlines"))


def source_daily_counts(staged_news: DataFrame) -> DataFrame:
    """Per outlet and day: staged rows, distinct coins and distinct titles."""
    return (staged_news.groupBy("source", "date")
            .agg(F.count(F.lit(1)).alias("headlines"), F.count_distinct("coin_id").alias("coins"),
                 F.count_distinct("title").alias("titles")))


def headline_counts_by_weekday(staged_news: DataFrame) -> DataFrame:
    """Staged rows per coin and UTC weekday, pivoted Mon..Sun, with the total."""
    pivot = (staged_news.withColumn("_wd", weekday_name("date"))
             .groupBy("coin_id").pivot("_wd", WEEKDAYS).count())
    counts = [F.coalesce(F.col(d), F.lit(0)).cast("long").alias(d.lower()) for d in WEEKDAYS]
    out = pivot.select("coin_id", *counts)
    return out.withColumn("total", sum((F.col(d.lower()) for d in WEEKDAYS), F.lit(0)).cast("long"))


def coin_first_mention(staged_news: DataFrame, staged_quotes: DataFrame) -> DataFrame:
    """First mention of each coin in the news and hours until (or since) its first quote."""
    mentions = staged_news.groupBy("coin_id").agg(F.min("published_at").alias("first_mention"))
    quotes = staged_quotes.groupBy("coin_id").agg(F.min("timestamp").alias("first_quote"))
    return (mentions.join(quotes, "coin_id", "left")
            .select("coin_id", "first_mention", "first_quote",
                    hours_between("first_quote", "first_mention").alias("lead_hours")))


def coin_news_volume_anomalies(staged_news: DataFrame, min_headlines: int = 3,
                               ratio: float = 3.0, days: int = 7) -> DataFrame:
    """Coin-days with a burst of headlines against the coin's trailing average.

    ``baseline`` is the mean daily headline count over the ``days`` calendar
    days before, days without headlines counting as zero.  A coin-day is
    reported when it has at least ``min_headlines`` and either no headline in
    the trailing window or at least ``ratio`` times the baseline.
    """
    daily = staged_news.groupBy("coin_id", "date").agg(F.count(F.lit(1)).alias("headlines"))
    w = Window.partitionBy("coin_id").orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    baseline = F.coalesce(F.sum("headlines").over(w), F.lit(0)) / F.lit(float(days))
    return (daily.withColumn("baseline", baseline)
            .withColumn("ratio", F.when(F.col("baseline") > 0, F.col("headlines") / F.col("baseline")))
            .where((F.col("headlines") >= min_headlines)
                   & (F.col("ratio").isNull() | (F.col("ratio") >= ratio)))
            .select("coin_id", "date", "headlines", "baseline", "ratio"))


def headline_price_reaction(coin_days: DataFrame) -> DataFrame:
    """Each coin-day's headline count next to the price move to its next quoted day.

    ``coin_days`` holds the coin-day answer of the warehouse refresh.
    """
    w = Window.partitionBy("coin_id").orderBy("date")
    return (coin_days.select("coin_id", "date", "news_count", "price",
                             F.lead("date").over(w).alias("next_date"),
                             F.lead("price").over(w).alias("next_price"))
            .where(F.col("news_count").isNotNull())
            .withColumn("change", _ratio_change(F.col("next_price"), F.col("price"))))


def coin_co_mentions(staged_news: DataFrame) -> DataFrame:
    """Pairs of coins named in common headlines, and how much more often than chance.

    Pairs are formed within one headline, so their number is bounded by the
    names a headline can hold.  ``lift`` is 1 for coins that meet by chance.
    """
    named = staged_news.groupBy("title", "published_at").agg(F.sort_array(F.collect_set("coin_id")).alias("coins"))
    each = named.select(F.explode("coins").alias("coin")).groupBy("coin").agg(F.count(F.lit(1)).alias("n"))
    pairs = (named.select("coins", F.posexplode("coins").alias("place", "coin_a"))
             .select("coin_a", F.explode(F.expr("slice(coins, place + 2, size(coins))")).alias("coin_b"))
             .groupBy("coin_a", "coin_b").agg(F.count(F.lit(1)).alias("together")))
    headlines = named.agg(F.count(F.lit(1))).scalar()
    return (pairs.join(each.select(F.col("coin").alias("coin_a"), F.col("n").alias("headlines_a")), "coin_a")
            .join(each.select(F.col("coin").alias("coin_b"), F.col("n").alias("headlines_b")), "coin_b")
            .select("coin_a", "coin_b", "together", "headlines_a", "headlines_b",
                    (F.col("together") * headlines / (F.col("headlines_a") * F.col("headlines_b"))).alias("lift")))


def market_overview_daily(staged_quotes: DataFrame, staged_news: DataFrame) -> DataFrame:
    """The whole market per quoted day: value, volume, rising and falling coins, median change and headlines."""
    market = (daily_last_quotes(staged_quotes).groupBy("date")
              .agg(F.count(F.lit(1)).alias("coins"), F.sum(nan_to_null("market_cap")).alias("market_cap"),
                   F.sum(nan_to_null("volume")).alias("volume")))
    moves = (daily_price_change(staged_quotes).groupBy("date")
             .agg(F.count_if(F.col("change") > 0).alias("rising"), F.count_if(F.col("change") < 0).alias("falling"),
                  F.count_if(F.col("change") == 0).alias("unchanged"), F.median("change").alias("median_change")))
    news = (staged_news.select("date", "title", "published_at").distinct()
            .groupBy("date").agg(F.count(F.lit(1)).alias("headlines")))
    return (market.join(moves, "date", "left").join(news, "date", "left")
            .na.fill(0, ["rising", "falling", "unchanged", "headlines"])
            .select("date", "coins", "market_cap", "volume", "rising", "falling", "unchanged", "median_change", "headlines"))


def news_price_lead_lag(staged_quotes: DataFrame, staged_news: DataFrame, max_lag: int = 3) -> DataFrame:
    """Correlation of daily price changes with headline counts up to ``max_lag`` days earlier or later.

    A positive lag compares a change with earlier headlines.  Days without
    headlines count as 0 between the first and the last day of any news.  Every
    coin with a headline and a change has a row for each lag; the correlation is
    NULL below three days or if either series never changes.
    """
    checkpoint_root(staged_news.sparkSession)
    counts = (staged_news.groupBy("coin_id", F.col("date").alias("news_date")).agg(F.count(F.lit(1)).alias("_news")).checkpoint())
    first, last = counts.agg(F.min("news_date"), F.max("news_date")).first()
    lags = F.explode(F.array(*(F.lit(x) for x in range(-max_lag, max_lag + 1))))
    changes = (daily_price_change(staged_quotes).where(F.col("change").isNotNull())
               .join(counts.select("coin_id").distinct(), "coin_id", "left_semi")
               .select("coin_id", "date", "change", lags.alias("lag"))
               .withColumn("news_date", F.expr("date_sub(date, lag)")))
    news = F.when(F.col("news_date").between(F.lit(first), F.lit(last)), F.coalesce("_news", F.lit(0)).cast("double"))
    pairs = (changes.join(counts, ["coin_id", "news_date"], "left").withColumn("news", news)
             .withColumn("change", F.when(F.col("news").isNotNull(), F.col("change"))))
    varies = (F.min("news") < F.max("news")) & (F.min("change") < F.max("change"))
    correlation = F.try_divide(F.covar_pop("change", "news"), F.stddev_pop("change") * F.stddev_pop("news"))
    return (pairs.groupBy("coin_id", "lag")
            .agg(F.count("news").alias("days"), F.when(varies & (F.count("news") >= 3), F.round(correlation, 6)).alias("correlation")))


def outlet_coin_coverage(raw_news: DataFrame, lookup: DataFrame, staged_quotes: DataFrame) -> DataFrame:
    """Per outlet, its share of all headlines and the share of quoted coins that these name.

    A syndicated headline counts for every outlet that ran it.  Names are looked
    for once in each distinct title; outlets and coins then meet as distinct
    pairs, which combine before the shuffle.
    """
    checkpoint_root(raw_news.sparkSession)
    headlines = (typed_news(raw_news).where(F.col("title").isNotNull() & F.col("published_at").isNotNull())
                 .select("source", "title", "published_at").distinct().checkpoint())
    quoted = staged_quotes.select("coin_id").distinct().checkpoint()
    total, coins = headlines.count(), quoted.count()
    named = (find_names(headlines.select("title").distinct().withColumn("text", F.lower("title")), "text", lookup)
             .select("title", "coin_id").join(quoted, "coin_id", "left_semi"))
    found = (headlines.select("source", "title").distinct().join(named, "title").select("source", "coin_id").distinct()
             .groupBy(F.col("source").alias("_source")).agg(F.count(F.lit(1)).alias("_coins")))
    published = headlines.groupBy("source").agg(F.count(F.lit(1)).alias("headlines"))
    number = F.coalesce("_coins", F.lit(0)).cast("long")
    return (published.join(found, published["source"].eqNullSafe(found["_source"]), "left")
            .select("source", "headlines", (F.col("headlines") / F.lit(total)).alias("headline_share"), number.alias("coins"),
                    (F.when(F.lit(coins) > 0, number / F.lit(coins))).alias("coin_share")))


# Reference SQL (DuckDB) over the raw tables.

DAILY_OHLC_SQL = f"""
SELECT coin_id, date,
       arg_min(price, "timestamp") AS open,
       max(CASE WHEN NOT isnan(price) THEN price END) AS high,
       min(CASE WHEN NOT isnan(price) THEN price END) AS low,
       arg_max(price, "timestamp") AS close,
       count(*) AS quotes
FROM ({STAGED_QUOTES_SQL}) q GROUP BY coin_id, date
"""

DAILY_PRICE_CHANGE_SQL = f"""
SELECT coin_id, date, prev_date, price, prev_price,
       CASE WHEN price IS NOT NULL AND NOT isnan(price) AND prev_price IS NOT NULL
                 AND NOT isnan(prev_price) AND prev_price <> 0
            THEN price / prev_price - 1 END AS change
FROM (SELECT coin_id, date, price,
             lag(date) OVER (PARTITION BY coin_id ORDER BY date) AS prev_date,
             lag(price) OVER (PARTITION BY coin_id ORDER BY date) AS prev_price
      FROM ({DAILY_LAST_QUOTES_SQL}) d) x
WHERE prev_date IS NOT NULL
"""

MOVING_AVERAGE_PRICE_SQL = f"""
SELECT a.coin_id, a.date,
       avg(CASE WHEN NOT isnan(b.price) THEN b.price END) AS avg_7d,
       CAST(count(CASE WHEN NOT isnan(b.price) THEN b.price END) AS INTEGER) AS days_used
FROM ({DAILY_LAST_QUOTES_SQL}) a
JOIN ({DAILY_LAST_QUOTES_SQL}) b
  ON b.coin_id = a.coin_id AND b.date BETWEEN a.date - INTERVAL 6 DAY AND a.date
GROUP BY a.coin_id, a.date
"""

MARKET_CAP_RANK_DAILY_SQL = f"""
SELECT coin_id, date, market_cap,
       CAST(rank() OVER (PARTITION BY date ORDER BY market_cap DESC) AS INTEGER) AS rank
FROM ({DAILY_LAST_QUOTES_SQL}) d
WHERE market_cap IS NOT NULL AND NOT isnan(market_cap)
"""

VOLUME_SHARE_DAILY_SQL = f"""
SELECT coin_id, date, volume,
       CASE WHEN volume IS NOT NULL AND sum(volume) OVER (PARTITION BY date) <> 0
            THEN volume / sum(volume) OVER (PARTITION BY date) END AS share
FROM (SELECT coin_id, date, CASE WHEN NOT isnan(volume) THEN volume END AS volume
      FROM ({DAILY_LAST_QUOTES_SQL}) d) x
"""

QUOTE_COVERAGE_GAPS_SQL = f"""
SELECT coin_id, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) AS days_quoted,
       CAST(date_diff('day', min(date), max(date)) + 1 - count(DISTINCT date) AS BIGINT) AS missing_days
FROM ({STAGED_QUOTES_SQL}) q GROUP BY coin_id
"""

STALE_PRICES_SQL = f"""
WITH marked AS (
  SELECT coin_id, "timestamp", price,
         CASE WHEN lag(price) OVER w IS NULL OR isnan(price) OR isnan(lag(price) OVER w)
                   OR lag(price) OVER w <> price THEN 1 ELSE 0 END AS is_start
  FROM ({STAGED_QUOTES_SQL}) q
  WINDOW w AS (PARTITION BY coin_id ORDER BY "timestamp")),
grouped AS (
  SELECT *, sum(is_start) OVER (PARTITION BY coin_id ORDER BY "timestamp"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
  FROM marked)
SELECT coin_id, min("timestamp") AS start_ts, max("timestamp") AS end_ts,
       arg_min(price, "timestamp") AS price, count(*) AS quotes
FROM grouped GROUP BY coin_id, run_id HAVING count(*) >= 3
"""

TOP_COINS_BY_HEADLINES_SQL = f"""
SELECT date, CAST(rank AS INTEGER) AS rank, coin_id, headlines FROM (
  SELECT date, coin_id, headlines,
         row_number() OVER (PARTITION BY date ORDER BY headlines DESC, coin_id ASC) AS rank
  FROM (SELECT date, coin_id, count(*) AS headlines FROM ({STAGED_NEWS_SQL}) n
        GROUP BY date, coin_id) c) r
WHERE rank <= 10
"""

SOURCE_DAILY_COUNTS_SQL = f"""
SELECT source, date, count(*) AS headlines, count(DISTINCT coin_id) AS coins,
       count(DISTINCT title) AS titles
FROM ({STAGED_NEWS_SQL}) n GROUP BY source, date
"""

HEADLINE_COUNTS_BY_WEEKDAY_SQL = f"""
SELECT coin_id,
       count(*) FILTER (WHERE strftime(date, '%a') = 'Mon') AS mon,
       count(*) FILTER (WHERE strftime(date, '%a') = 'Tue') AS tue,
       count(*) FILTER (WHERE strftime(date, '%a') = 'Wed') AS wed,
       count(*) FILTER (WHERE strftime(date, '%a') = 'Thu') AS thu,
       count(*) FILTER (WHERE strftime(date, '%a') = 'Fri') AS fri,
       count(*) FILTER (WHERE strftime(date, '%a') = 'Sat') AS sat,
       count(*) FILTER (WHERE strftime(date, '%a') = 'Sun') AS sun,
       count(*) AS total
FROM ({STAGED_NEWS_SQL}) n GROUP BY coin_id
"""

COIN_FIRST_MENTION_SQL = f"""
SELECT m.coin_id, m.first_mention, q.first_quote,
       (epoch_us(q.first_quote) - epoch_us(m.first_mention)) / 3600000000.0 AS lead_hours
FROM (SELECT coin_id, min(published_at) AS first_mention FROM ({STAGED_NEWS_SQL}) n GROUP BY coin_id) m
LEFT JOIN (SELECT coin_id, min("timestamp") AS first_quote FROM ({STAGED_QUOTES_SQL}) s
           GROUP BY coin_id) q ON q.coin_id = m.coin_id
"""

HEADLINE_PRICE_REACTION_SQL = f"""
SELECT coin_id, date, news_count, price, next_date, next_price,
       CASE WHEN price IS NOT NULL AND NOT isnan(price) AND price <> 0 AND next_price IS NOT NULL
                 AND NOT isnan(next_price) THEN next_price / price - 1 END AS change
FROM (SELECT coin_id, date, news_count, price,
             lead(date) OVER (PARTITION BY coin_id ORDER BY date) AS next_date,
             lead(price) OVER (PARTITION BY coin_id ORDER BY date) AS next_price
      FROM ({REFRESH_WAREHOUSE_SQL}) r) x
WHERE news_count IS NOT NULL
"""

COIN_NEWS_VOLUME_ANOMALIES_SQL = f"""
WITH daily AS (SELECT coin_id, date, count(*) AS headlines FROM ({STAGED_NEWS_SQL}) n GROUP BY 1, 2),
scored AS (
  SELECT a.coin_id, a.date, a.headlines,
         coalesce(sum(b.headlines), 0) / 7.0 AS baseline
  FROM daily a LEFT JOIN daily b
    ON b.coin_id = a.coin_id AND b.date BETWEEN a.date - INTERVAL 7 DAY AND a.date - INTERVAL 1 DAY
  GROUP BY 1, 2, 3)
SELECT coin_id, date, headlines, baseline,
       CASE WHEN baseline > 0 THEN headlines / baseline END AS ratio
FROM scored
WHERE headlines >= 3 AND (baseline = 0 OR headlines / baseline >= 3.0)
"""

COIN_CO_MENTIONS_SQL = f"""
WITH named AS (SELECT DISTINCT title, published_at, coin_id FROM ({STAGED_NEWS_SQL}) n),
each AS (SELECT coin_id, count(*) AS n FROM named GROUP BY coin_id),
pairs AS (SELECT a.coin_id AS coin_a, b.coin_id AS coin_b, count(*) AS together
          FROM named a JOIN named b ON a.title = b.title AND a.published_at = b.published_at AND a.coin_id < b.coin_id
          GROUP BY ALL)
SELECT coin_a, coin_b, together, a.n AS headlines_a, b.n AS headlines_b,
       together * (SELECT count(*) FROM (SELECT DISTINCT title, published_at FROM named)) / (a.n * b.n) AS lift
FROM pairs JOIN each a ON a.coin_id = coin_a JOIN each b ON b.coin_id = coin_b
"""

MARKET_OVERVIEW_DAILY_SQL = f"""
WITH moves AS (SELECT date, count(*) FILTER (change > 0) AS rising, count(*) FILTER (change < 0) AS falling,
                      count(*) FILTER (change = 0) AS unchanged, median(change) AS median_change
               FROM ({DAILY_PRICE_CHANGE_SQL}) c GROUP BY date),
news AS (SELECT date, count(*) AS headlines
         FROM (SELECT DISTINCT date, title, published_at FROM ({STAGED_NEWS_SQL}) s) n GROUP BY date),
market AS (SELECT date, count(*) AS coins, sum(market_cap) FILTER (NOT isnan(market_cap)) AS market_cap,
                  sum(volume) FILTER (NOT isnan(volume)) AS volume
           FROM ({DAILY_LAST_QUOTES_SQL}) q GROUP BY date)
SELECT date, coins, market_cap, volume, coalesce(rising, 0) AS rising, coalesce(falling, 0) AS falling,
       coalesce(unchanged, 0) AS unchanged, median_change, coalesce(headlines, 0) AS headlines
FROM market LEFT JOIN moves USING (date) LEFT JOIN news USING (date)
"""

NEWS_PRICE_LEAD_LAG_SQL = f"""
WITH news AS (SELECT coin_id, date, count(*) AS headlines FROM ({STAGED_NEWS_SQL}) n GROUP BY 1, 2),
bounds AS (SELECT min(date) AS first, max(date) AS last FROM news),
changes AS (SELECT coin_id, date, change FROM ({DAILY_PRICE_CHANGE_SQL}) c
            WHERE change IS NOT NULL AND coin_id IN (SELECT coin_id FROM news)),
pairs AS (
  SELECT c.coin_id, lag, CASE WHEN c.date - lag BETWEEN b.first AND b.last THEN c.change END AS change,
         CASE WHEN c.date - lag BETWEEN b.first AND b.last THEN CAST(coalesce(n.headlines, 0) AS DOUBLE) END AS headlines
  FROM changes c CROSS JOIN (SELECT CAST(x AS INTEGER) AS lag FROM range(-3, 4) r(x)) CROSS JOIN bounds b
  LEFT JOIN news n ON n.coin_id = c.coin_id AND n.date = c.date - lag)
SELECT coin_id, lag, count(headlines) AS days,
       CASE WHEN count(headlines) >= 3 AND min(headlines) < max(headlines) AND min(change) < max(change)
            THEN round(corr(change, headlines), 6) END AS correlation
FROM pairs GROUP BY 1, 2
"""

OUTLET_COIN_COVERAGE_SQL = f"""
WITH h AS (SELECT DISTINCT source, title, text, published_at FROM ({TYPED_NEWS_SQL}) t WHERE title IS NOT NULL AND published_at IS NOT NULL),
quoted AS (SELECT DISTINCT coin_id FROM ({STAGED_QUOTES_SQL}) q),
found AS (SELECT h.source, count(DISTINCT l.coin_id) AS coins
          FROM h JOIN ({SYMBOL_LOOKUP_SQL}) l ON l.coin_name <> '' AND contains(h.text, l.coin_name)
          WHERE l.coin_id IN (SELECT coin_id FROM quoted) GROUP BY 1)
SELECT o.source, o.headlines, o.headlines / (SELECT count(*) FROM h) AS headline_share, coalesce(f.coins, 0) AS coins,
       coalesce(f.coins, 0) / nullif((SELECT count(*) FROM quoted), 0) AS coin_share
FROM (SELECT source, count(*) AS headlines FROM h GROUP BY 1) o LEFT JOIN found f ON f.source IS NOT DISTINCT FROM o.source
"""
