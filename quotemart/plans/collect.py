"""Collecting raw inputs from fetched payloads.

The market snapshot turns each run's market responses into raw quote rows and
appends them as JSON lines under the fetch day; earlier snapshots stay.  The
daily news job turns fetched feeds and pages into each crawl day's raw news
and replaces exactly the crawl days it ran for; a day whose runs kept no
entry is written empty, so a rerun never leaves stale rows behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotemart.operators import feeds, payloads
from quotemart.plans.warehouse import Warehouse, refresh_warehouse
from quotemart.session import use_utc
from quotemart.sources.files import append_jsonl_by_day, replace_jsonl_days
from quotemart.sources.tables import RawFiles, RawTables
from quotemart.sources.versions import subfolders

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("pos", T.IntegerType()),
    T.StructField("symbol", T.StringType()), T.StructField("name", T.StringType()),
    *[T.StructField(c, T.DoubleType()) for c in
      ["price", "fully_diluted_valuation", "total_volume", "high_24h", "low_24h",
       "circulating_supply", "total_supply", "max_supply", "ath"]],
    T.StructField("time_key", T.StringType()), T.StructField("date", T.DateType())])

DAILY_NEWS_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("entry_pos", T.IntegerType()),
    *[T.StructField(c, T.StringType()) for c in
      ["domain", "title", "url", "content", "published", "source"]],
    T.StructField("date", T.DateType())])


def collect_market_snapshot(market_responses: DataFrame, raw_quotes_dir: str) -> None:
    """Append one run's raw quote rows as JSON lines under ``date=<fetch day>``."""
    append_jsonl_by_day(payloads.market_snapshot_rows(market_responses), raw_quotes_dir)


def read_snapshots(spark: SparkSession, raw_quotes_dir: str) -> DataFrame:
    """All snapshot rows written so far, every crawl day."""
    return spark.read.schema(SNAPSHOT_SCHEMA).json(raw_quotes_dir).select(*SNAPSHOT_SCHEMA.names)


def collect_daily_news(feed_documents: DataFrame, article_pages: DataFrame, raw_news_dir: str) -> None:
    """Write each crawl day's raw news, replacing only the days that ran.

    Days with kept entries are replaced by dynamic partition overwrite; days
    that ran but kept nothing are overwritten with an empty file set.
    """
    spark = feed_documents.sparkSession
    rows = feeds.daily_news(feed_documents, article_pages).persist()
    replace_jsonl_days(rows, raw_news_dir)
    ran = feed_documents.select(F.to_date("fetched_at").alias("date")).distinct()
    empty_days = [r["date"] for r in ran.join(rows.select("date").distinct(), "date", "left_anti").collect()]
    empty = spark.createDataFrame([], T.StructType(DAILY_NEWS_SCHEMA.fields[:-1]))
    for day in empty_days:
        (empty.write.mode("overwrite").option("ignoreNullFields", "false")
         .json(f"{raw_news_dir.rstrip('/')}/date={day.isoformat()}"))
    rows.unpersist()


def read_daily_news(spark: SparkSession, raw_news_dir: str) -> DataFrame:
    """All raw news written so far, every crawl day."""
    return spark.read.schema(DAILY_NEWS_SCHEMA).json(raw_news_dir).select(*DAILY_NEWS_SCHEMA.names)


def recover_missed_news(feed_documents: DataFrame, article_pages: DataFrame, raw_news_dir: str) -> DataFrame:
    """Add the articles that the daily runs missed to the raw news under their dates; returns those added.

    Rows already there stay.  A rerun adds nothing, also after a run that was
    interrupted, since what it had added is part of the raw news.
    """
    spark = feed_documents.sparkSession
    missed = feeds.missed_news(feed_documents, article_pages, read_daily_news(spark, raw_news_dir)).checkpoint(eager=True)
    append_jsonl_by_day(missed, raw_news_dir)
    return missed.drop("fetch_id", "entry_pos")


class CollectedFiles(RawFiles):
    """Raw quotes and news as collected under one folder, with the ticker lookup of the raw tables."""

    def __init__(self, raw: RawTables, folder: str):
        super().__init__(raw.spark, folder)
        self.coin_symbols = raw.coin_symbols


def collect_new_snapshots(market_responses: DataFrame, raw_quotes_dir: str) -> None:
    """Append the quotes of the responses that no snapshot in the folder holds yet."""
    spark = market_responses.sparkSession
    if subfolders(spark, raw_quotes_dir, 1):
        known = read_snapshots(spark, raw_quotes_dir).select("response_id").distinct()
        market_responses = market_responses.join(known, "response_id", "left_anti")
    collect_market_snapshot(market_responses, raw_quotes_dir)


def refresh_from_payloads(raw: RawTables, raw_files_dir: str, wh: Warehouse, as_of=None) -> DataFrame:
    """Fetched responses, feeds and pages to raw files, and these to a warehouse version; returns the coin-day answer.

    Each response is collected once, however often this runs, and each crawl
    day's news is replaced, so a rerun gives the same tables.
    """
    use_utc(raw.spark)
    files = CollectedFiles(raw, raw_files_dir)
    collect_new_snapshots(raw.market_responses(), f"{files.folder}/coins")
    collect_daily_news(raw.feed_documents(), raw.article_pages(), f"{files.folder}/news")
    return refresh_warehouse(files, wh, as_of)
