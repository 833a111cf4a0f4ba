"""Reading the raw input tables of the warehouse from one folder.

Each table is read with its explicit schema, so no inference pass runs and a
column's type never depends on what one file happens to contain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemart import schemas
from quotemart.sources.files import scan_headerless_csv, scan_jsonl

RAW_SCHEMAS = {
    "coin_quotes": schemas.RAW_QUOTES,
    "news_articles": schemas.RAW_NEWS,
    "coin_symbols": schemas.SYMBOLS,
    "watch_list": schemas.WATCH_LIST,
    "catalog_responses": schemas.CATALOG_RESPONSES,
    "market_responses": schemas.MARKET_RESPONSES,
    "feed_documents": schemas.FEED_DOCUMENTS,
    "article_pages": schemas.ARTICLE_PAGES,
}


class RawTables:
    """The raw tables kept as ``<folder>/<name>.parquet``.

    With ``crawled_until``, quotes and news are those that had been crawled by
    the end of that day.
    """

    def __init__(self, spark: SparkSession, folder: str, crawled_until: str | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.crawled_until = crawled_until

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(RAW_SCHEMAS[name]).parquet(self.path(name))

    def _crawled(self, name: str) -> DataFrame:
        rows = self.read(name)
        return rows if self.crawled_until is None else rows.where(F.col("date") <= F.lit(self.crawled_until).cast("date"))

    def coin_quotes(self) -> DataFrame:
        return self._crawled("coin_quotes")

    def news_articles(self) -> DataFrame:
        return self._crawled("news_articles")

    def coin_symbols(self) -> DataFrame:
        return self.read("coin_symbols")

    def watch_list(self) -> DataFrame:
        return self.read("watch_list")

    def catalog_responses(self) -> DataFrame:
        return self.read("catalog_responses")

    def market_responses(self) -> DataFrame:
        return self.read("market_responses")

    def feed_documents(self) -> DataFrame:
        return self.read("feed_documents")

    def article_pages(self) -> DataFrame:
        return self.read("article_pages")


class RawFiles:
    """Raw inputs in the crawler's file layout under one folder.

    ``coins/date=YYYY-MM-DD/*.jsonl`` and ``news/date=YYYY-MM-DD/*.jsonl`` hold
    one JSON object per quote or article under the crawl day, and
    ``symbols.txt`` is the headerless ``ticker,name`` lookup.  Every day of
    each tree is read, with the crawl day recovered from the folder names.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def coin_quotes(self) -> DataFrame:
        return scan_jsonl(self.spark, f"{self.folder}/coins", schemas.RAW_QUOTES).select(
            *schemas.RAW_QUOTES.names)

    def news_articles(self) -> DataFrame:
        return scan_jsonl(self.spark, f"{self.folder}/news", schemas.RAW_NEWS).select(
            *schemas.RAW_NEWS.names)

    def coin_symbols(self) -> DataFrame:
        return scan_headerless_csv(self.spark, f"{self.folder}/symbols.txt", ["coin_id", "coin_name"])


def write_raw_files(tables: RawTables, folder: str) -> None:
    """Lay raw tables out as the crawler's files: JSON lines per crawl day and the CSV lookup."""
    folder = folder.rstrip("/")
    for name, sub in (("coin_quotes", "coins"), ("news_articles", "news")):
        (tables.read(name).repartition("date").write.mode("overwrite").partitionBy("date")
         .json(f"{folder}/{sub}"))
    (tables.coin_symbols().coalesce(1).write.mode("overwrite")
     .option("header", "false").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(f"{folder}/symbols.txt"))
