"""Continuous staging and derived tables from raw files as they arrive.

Raw quote and news files land under ``date=YYYY-MM-DD`` crawl-day folders of
a landing folder and are read as a file stream with an explicit schema, one
or more files per micro-batch, oldest first.  Every micro-batch is applied
with ``foreachBatch``:

1. the batch is staged by the batch rules, then merged with the stored
   staged rows of the same partitions (days; for quotes, days and hours) by
   the same survivor rule, so a better row arriving later replaces the
   earlier survivor;
2. tables derived from staging are recomputed for the days the batch
   touched and replace only those days' partitions.

Both steps are idempotent, so a micro-batch replayed after a failure or a
restart changes nothing, and the checkpoint guarantees each file is taken
once.  No watermark drops late files: a day is recomputed whenever a file
for it arrives, however late.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemart import schemas
from quotemart.functions.numbers import is_number
from quotemart.operators import facts, history, staging
from quotemart.plans.warehouse import Warehouse
from quotemart.session import use_utc


def raw_stream(spark: SparkSession, landing_dir: str, schema, fmt: str = "json",
               files_per_batch: int | None = 1) -> DataFrame:
    """Raw rows of files arriving under ``landing_dir``, oldest files first."""
    reader = spark.readStream.schema(schema).format(fmt).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.load(landing_dir)


STAGED_QUOTES_TABLE = "stream/staged_quotes"


def with_hour(quotes: DataFrame) -> DataFrame:
    return quotes.withColumn("hour", F.hour("timestamp"))


def staged_quotes_of_stream(wh: Warehouse) -> DataFrame:
    """The staged quotes a stream keeps, without its hour partition column."""
    return wh.read_or_empty(STAGED_QUOTES_TABLE).select(*staging.QUOTE_COLUMNS)


def upsert_staged_quotes(wh: Warehouse, raw_batch: DataFrame) -> list[_dt.date]:
    """Merge one batch of raw quotes into the stream's staged quotes; returns the days touched.

    Only the (day, hour) partitions holding the batch's instants are rewritten.
    """
    fresh = with_hour(staging.stage_quotes(raw_batch)).persist()
    touched = wh.merge_partitions(STAGED_QUOTES_TABLE, fresh, lambda rows: with_hour(staging.quote_survivors(rows)))
    fresh.unpersist()
    return sorted({day for day, _ in touched})


def upsert_staged_news(wh: Warehouse, raw_batch: DataFrame, lookup: DataFrame) -> list[_dt.date]:
    """Tag one batch of raw news and merge it into the staged news; returns the days touched."""
    fresh = staging.stage_news(raw_batch, lookup).persist()
    touched = wh.merge_partitions("staged/news", fresh, staging.news_survivors)
    fresh.unpersist()
    return [day for day, in touched]


def hourly_headlines(staged_news: DataFrame) -> DataFrame:
    """Staged headline rows per coin in tumbling UTC hours of publication."""
    w = F.window("published_at", "1 hour")
    return (staged_news.groupBy("coin_id", w.alias("w")).agg(F.count(F.lit(1)).alias("headlines"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "coin_id", "headlines", F.to_date("w.start").alias("date")))


def quote_windows(staged_quotes: DataFrame) -> DataFrame:
    """Quote count and price range per coin in 1-hour windows starting every 15 minutes.

    NaN prices are left out.
    """
    w = F.window("timestamp", "1 hour", "15 minutes")
    return (staged_quotes.where(is_number("price"))
            .groupBy("coin_id", w.alias("w"))
            .agg(F.count(F.lit(1)).alias("quotes"), F.min("price").alias("min_price"),
                 F.max("price").alias("max_price"))
            .select("coin_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "quotes", "min_price", "max_price", F.to_date("w.start").alias("date")))


def price_move_alerts(windows: DataFrame, threshold: float = 0.10) -> DataFrame:
    """Windows with two or more quotes whose price range is at least ``threshold``."""
    moved = F.when(F.col("min_price") > 0, F.col("max_price") / F.col("min_price") - 1 >= threshold)
    return (windows.where((F.col("quotes") >= 2) & F.coalesce(moved, F.lit(False)))
            .select("coin_id", "window_start", "window_end", "quotes", "min_price", "max_price"))


def _shift(days, delta):
    return sorted({d + _dt.timedelta(days=delta) for d in days})


def refresh_hourly_headlines(wh: Warehouse, days) -> None:
    staged = wh.read("staged/news").where(F.col("date").isin(days))
    wh.replace_partitions("stream/hourly_headlines", hourly_headlines(staged))


def refresh_quote_windows(wh: Warehouse, days) -> None:
    """Windows starting on a touched day or the day before, from the rows they cover."""
    starts = sorted(set(days) | set(_shift(days, -1)))
    covered = sorted(set(starts) | set(_shift(starts, 1)))
    staged = staged_quotes_of_stream(wh).where(F.col("date").isin(covered))
    wh.replace_partitions("stream/quote_windows",
                          quote_windows(staged).where(F.col("date").isin(starts)))


def refresh_news_instant(wh: Warehouse, days, dim_coin, dim_date, dim_source) -> None:
    staged = wh.read("staged/news").where(F.col("date").isin(days))
    wh.replace_partitions("fact_news_instant",
                          facts.fact_news_instant(staged, dim_coin, dim_date, dim_source)
                          .select(*facts.FACT_NEWS_INSTANT_COLUMNS))


def _run(stream: DataFrame, apply_batch, checkpoint_dir: str, available_now: bool = True):
    writer = (stream.writeStream.foreachBatch(apply_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stream_stage_market(spark: SparkSession, landing_dir: str, wh: Warehouse, checkpoint_dir: str,
                        fmt: str = "json", available_now: bool = True,
                        files_per_batch: int | None = 1):
    """Keep the stream's staged quotes equal to batch staging of every raw quote file seen."""
    use_utc(spark)
    return _run(raw_stream(spark, landing_dir, schemas.RAW_QUOTES, fmt, files_per_batch),
                lambda batch, _id: upsert_staged_quotes(wh, batch), checkpoint_dir, available_now)


def stream_stage_news(spark: SparkSession, landing_dir: str, lookup: DataFrame, wh: Warehouse,
                      checkpoint_dir: str, fmt: str = "json", available_now: bool = True,
                      files_per_batch: int | None = 1):
    """Keep ``staged/news`` equal to batch news staging of every raw news file seen."""
    use_utc(spark)
    return _run(raw_stream(spark, landing_dir, schemas.RAW_NEWS, fmt, files_per_batch),
                lambda batch, _id: upsert_staged_news(wh, batch, lookup), checkpoint_dir, available_now)


def stream_hourly_headline_counts(spark: SparkSession, landing_dir: str, lookup: DataFrame,
                                  wh: Warehouse, checkpoint_dir: str, fmt: str = "json",
                                  available_now: bool = True, files_per_batch: int | None = 1):
    """Maintain hourly headline counts per coin as news files arrive."""
    use_utc(spark)

    def apply(batch, _id):
        days = upsert_staged_news(wh, batch, lookup)
        if days:
            refresh_hourly_headlines(wh, days)

    return _run(raw_stream(spark, landing_dir, schemas.RAW_NEWS, fmt, files_per_batch),
                apply, checkpoint_dir, available_now)


def stream_fact_news_instant(spark: SparkSession, landing_dir: str, lookup: DataFrame, wh: Warehouse,
                             checkpoint_dir: str, dims: tuple[DataFrame, DataFrame, DataFrame],
                             fmt: str = "json", available_now: bool = True,
                             files_per_batch: int | None = 1):
    """Maintain the instant-grain news fact as news files arrive.

    ``dims`` are the coin, date and source dimensions the counts are keyed by.
    """
    use_utc(spark)
    dim_coin, dim_date, dim_source = dims

    def apply(batch, _id):
        days = upsert_staged_news(wh, batch, lookup)
        if days:
            refresh_news_instant(wh, days, dim_coin, dim_date, dim_source)

    return _run(raw_stream(spark, landing_dir, schemas.RAW_NEWS, fmt, files_per_batch),
                apply, checkpoint_dir, available_now)


def stream_latest_quote(spark: SparkSession, landing_dir: str, wh: Warehouse, checkpoint_dir: str,
                        fmt: str = "json", available_now: bool = True,
                        files_per_batch: int | None = 1):
    """Upsert each batch's staged quotes into the keyed latest-quote table."""
    use_utc(spark)

    def apply(batch, _id):
        history_rows = staging.stage_quotes(batch)
        stored = wh.read_or_empty("latest_quote")
        wh.overwrite("latest_quote", history.upsert_latest(stored, history_rows))

    return _run(raw_stream(spark, landing_dir, schemas.RAW_QUOTES, fmt, files_per_batch),
                apply, checkpoint_dir, available_now)


def stream_price_move_alerts(spark: SparkSession, landing_dir: str, wh: Warehouse, checkpoint_dir: str,
                             fmt: str = "json", available_now: bool = True,
                             files_per_batch: int | None = 1):
    """Maintain sliding-window price ranges per coin as quote files arrive."""
    use_utc(spark)

    def apply(batch, _id):
        days = upsert_staged_quotes(wh, batch)
        if days:
            refresh_quote_windows(wh, days)

    return _run(raw_stream(spark, landing_dir, schemas.RAW_QUOTES, fmt, files_per_batch),
                apply, checkpoint_dir, available_now)


# Reference SQL (DuckDB) for the final state of the window streams.

HOURLY_HEADLINE_COUNTS_SQL = f"""
SELECT date_trunc('hour', published_at) AS window_start,
       date_trunc('hour', published_at) + INTERVAL 1 HOUR AS window_end,
       coin_id, count(*) AS headlines
FROM ({staging.STAGED_NEWS_SQL}) n GROUP BY 1, 2, 3
"""

PRICE_MOVE_ALERTS_SQL = f"""
WITH q AS (SELECT coin_id, "timestamp", price FROM ({staging.STAGED_QUOTES_SQL}) s WHERE NOT isnan(price)),
placed AS (
  SELECT coin_id, price,
         time_bucket(INTERVAL 15 MINUTE, "timestamp") - k * INTERVAL 15 MINUTE AS window_start
  FROM q, range(0, 4) r(k)),
w AS (SELECT coin_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
             count(*) AS quotes, min(price) AS min_price, max(price) AS max_price
      FROM placed GROUP BY 1, 2, 3)
SELECT coin_id, window_start, window_end, quotes, min_price, max_price
FROM w WHERE quotes >= 2 AND min_price > 0 AND max_price / min_price - 1 >= 0.10
"""
