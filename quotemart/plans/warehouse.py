"""The warehouse layout and the full daily refresh.

Layout under one root folder (local, HDFS or object store)::

    staged/quotes   Parquet, partitioned by date
    staged/news     Parquet, partitioned by date
    dim_coin, dim_date, dim_source
    fact_market, fact_news_daily, fact_news_instant
    versions        which folders of these tables each version consists of

A full refresh stages the raw tables, then writes the three dimensions and the
three facts, each from what the step before wrote, and publishes all of them as
one version.  Until then readers keep the version before.  Running it twice with
the same input and ``as_of`` gives identical tables.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemart import schemas
from quotemart.operators import dimensions, facts, history, staging
from quotemart.operators.lookup import symbol_lookup
from quotemart.session import use_utc
from quotemart.sources.files import write_parquet, write_partitioned_parquet
from quotemart.sources.tables import RawTables
from quotemart.sources.versions import VersionLog, subfolders

TABLE_SCHEMAS = {
    "staged/quotes": schemas.STAGED_QUOTES,
    "staged/news": schemas.STAGED_NEWS,
    "dim_coin": schemas.DIM_COIN,
    "dim_date": schemas.DIM_DATE,
    "dim_source": schemas.DIM_SOURCE,
    "fact_market": schemas.FACT_MARKET,
    "fact_news_daily": schemas.FACT_NEWS_DAILY,
    "fact_news_instant": schemas.FACT_NEWS_INSTANT,
    "latest_quote": schemas.LATEST_QUOTE,
    "stream/hourly_headlines": schemas.HOURLY_HEADLINES,
    "stream/quote_windows": schemas.QUOTE_WINDOWS,
    "stream/staged_quotes": schemas.STREAM_STAGED_QUOTES,
}


# Tables stored with one folder per value of a column.  Facts are kept per date
# key so that reloading recent days rewrites only those days.
PARTITION_COLUMNS = {"staged/quotes": "date", "staged/news": "date", "fact_market": "date_sk",
                     "fact_news_daily": "date_sk", "fact_news_instant": "date_sk", "stream/hourly_headlines": "date",
                     "stream/quote_windows": "date", "stream/staged_quotes": ("date", "hour")}


class Warehouse:
    """Staged tables, dimensions and facts kept as Parquet under ``root``, in versions.

    Each write goes to a folder of its own and publishes a new version; writes
    inside :meth:`changes` publish one version together.  Readers get the
    current version, and :meth:`snapshot` holds on to one while others publish.
    Folders of earlier versions stay until you remove them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log = VersionLog(spark, f"{self.root}/versions")
        self._held: dict | None = None
        self._is_draft = False

    # Versions

    def _entry(self) -> dict:
        return self._held or self._log.last() or {"number": 0, "version": 0, "newest": 0, "tables": {}, "notes": {}}

    def version(self) -> int:
        """The number of the version that this warehouse reads; 0 before the first."""
        return self._entry()["version"]

    def versions(self) -> range:
        """All published versions."""
        return range(1, self._entry()["newest"] + 1)

    def snapshot(self, version: int | None = None) -> Warehouse:
        """The current or an earlier version, for reading: it stays the same whatever is published later."""
        held = Warehouse(self.spark, self.root)
        held._held = self._entry() if version is None else self._log.version(version)
        return held

    def make_current(self, version: int) -> None:
        """Let readers get an earlier version again; no table changes."""
        last = self._entry()
        self._log.add(self._log.version(version) | {"newest": last["newest"]}, last["number"])

    @contextmanager
    def changes(self) -> Iterator[Warehouse]:
        """A warehouse whose writes appear to others together at the end, or not at all after an error.

        It reads its own writes.  If another writer publishes meanwhile, the end raises an error.
        """
        if self._is_draft:
            yield self
            return
        draft = Warehouse(self.spark, self.root)
        draft._held = json.loads(json.dumps(self._entry()))
        draft._is_draft = True
        yield draft
        entry, number = draft._held, draft._held["number"]
        self._log.add(entry | {"version": entry["newest"] + 1, "newest": entry["newest"] + 1}, number)

    def note(self, name: str) -> str | None:
        """A text stored with the version, or None."""
        return self._entry()["notes"].get(name)

    def set_note(self, name: str, text: str | None) -> None:
        with self.changes() as draft:
            draft._held["notes"][name] = text

    # Reading

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        return table in self._entry()["tables"]

    def folders(self, table: str) -> list[str]:
        """The folders that hold the table's rows."""
        return [f"{self.path(table)}/load={load['id']}" + (f"/{part}" if part else "")
                for load in self._entry()["tables"][table]
                for part in ([""] if load["whole"] else load["partitions"])]

    def read(self, table: str) -> DataFrame:
        schema = TABLE_SCHEMAS[table]
        if not self.exists(table):
            raise ValueError(f"{self.root} has no table {table}")
        folders = self.folders(table)
        if not folders:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema).option("basePath", self.path(table)).parquet(*folders)
                .select(*schema.names))

    def read_or_empty(self, table: str) -> DataFrame:
        """The table, or an empty one with its schema when it was never written."""
        return self.read(table) if self.exists(table) else self.spark.createDataFrame([], TABLE_SCHEMAS[table])

    def read_if_exists(self, table: str) -> DataFrame | None:
        """The table, or None when it was never written."""
        return self.read(table) if self.exists(table) else None

    def partition_columns(self, table: str) -> list[str]:
        part = PARTITION_COLUMNS.get(table)
        return [] if part is None else ([part] if isinstance(part, str) else list(part))

    # Writing

    def _written(self, table: str, df: DataFrame) -> dict:
        """Write rows to a new folder that no version holds yet; returns what the log says about it."""
        load, columns = f"w{uuid.uuid4().hex[:12]}", self.partition_columns(table)
        folder = f"{self.path(table)}/load={load}"
        if not columns:
            write_parquet(df, folder, "errorifexists")
            return {"id": load, "whole": True, "partitions": [""]}
        write_partitioned_parquet(df, folder, *columns)
        found = subfolders(self.spark, folder, len(columns))
        return {"id": load, "whole": bool(found), "partitions": found}

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Replace the whole table; ``df`` may read the table itself."""
        with self.changes() as draft:
            draft._held["tables"][table] = [self._written(table, df)]

    def append(self, table: str, df: DataFrame) -> None:
        """Add rows; the table is created when absent."""
        with self.changes() as draft:
            draft._held["tables"].setdefault(table, []).append(self._written(table, df))

    def replace_partitions(self, table: str, df: DataFrame, also: Iterable = ()) -> None:
        """Replace the partitions that ``df`` has rows for, and clear those of the values in ``also``; others stay.

        ``df`` may read the table itself.
        """
        with self.changes() as draft:
            fresh = self._written(table, df)
            column = self.partition_columns(table)[0]
            replaced = {*fresh["partitions"], *(f"{column}={value}" for value in also)}
            kept = []
            for load in draft._held["tables"].get(table, []):
                left = [x for x in load["partitions"] if x not in replaced]
                if left:
                    kept.append(load | {"partitions": left, "whole": load["whole"] and len(left) == len(load["partitions"])})
            draft._held["tables"][table] = [*kept, fresh]

    def merge_partitions(self, table: str, fresh: DataFrame, survivors: Callable[[DataFrame], DataFrame]) -> list[tuple]:
        """Re-apply ``survivors`` to the stored and fresh rows of the partitions that ``fresh`` touches; returns these."""
        columns = self.partition_columns(table)
        touched = sorted(tuple(r) for r in fresh.select(*columns).distinct().collect() if r[0] is not None)
        if touched:
            stored = self.read_or_empty(table)
            same = (reduce(Column.__and__, (F.col(c) == F.lit(x) for c, x in zip(columns, values))) for values in touched)
            stored = stored.where(reduce(Column.__or__, same))
            self.replace_partitions(table, survivors(stored.unionByName(fresh.select(*stored.columns))))
        return touched


def stage_raw(raw: RawTables, wh: Warehouse) -> None:
    """Raw quotes and news to the staged tables, each replaced whole."""
    lookup = symbol_lookup(raw.coin_symbols())
    with wh.changes() as new:
        new.overwrite("staged/quotes", staging.stage_quotes(raw.coin_quotes()))
        new.overwrite("staged/news", staging.stage_news(raw.news_articles(), lookup))
        new.set_note(CRAWLED_THROUGH, last_crawl_day(raw))


CRAWLED_THROUGH = "crawled_through"


def last_crawl_day(raw: RawTables) -> str | None:
    """The last crawl day of which the raw tables hold rows."""
    days = raw.coin_quotes().select("date").unionByName(raw.news_articles().select("date"))
    return days.agg(F.max("date").cast("string")).first()[0]


def build_dimensions(wh: Warehouse, as_of=None) -> None:
    """Rebuild dim_coin, dim_date and dim_source from staging and overwrite them."""
    quotes, news = wh.read("staged/quotes"), wh.read("staged/news")
    with wh.changes() as new:
        new.overwrite("dim_coin", dimensions.dim_coin(quotes, as_of))
        new.overwrite("dim_date", dimensions.dim_date(quotes, news))
        new.overwrite("dim_source", dimensions.dim_source(news))


def build_facts(wh: Warehouse) -> None:
    """Rebuild the three facts from all of staging and the current dimensions.

    A full build overwrites; it never appends to an earlier build.
    """
    quotes, news = wh.read("staged/quotes"), wh.read("staged/news")
    coin, date, source = wh.read("dim_coin"), wh.read("dim_date"), wh.read("dim_source")
    keys = facts.dimension_keys(coin, date, source)
    with wh.changes() as new:
        new.overwrite("fact_market", facts.fact_market(quotes, coin, date, keys))
        new.overwrite("fact_news_instant", facts.fact_news_instant(news, coin, date, source, keys))
        new.overwrite("fact_news_daily", facts.daily_from_instant(new.read("fact_news_instant")))


def answer(wh: Warehouse) -> DataFrame:
    """Last price and headline count per coin and day from the tables of one version."""
    wh = wh.snapshot()
    return facts.coin_day_answer(wh.read("fact_market"), wh.read("fact_news_daily"),
                                 wh.read("dim_coin"), wh.read("dim_date"))


def refresh_warehouse(raw: RawTables, wh: Warehouse, as_of=None) -> DataFrame:
    """Raw tables to staging, dimensions and facts, published as one version.

    One ``as_of`` stamps every dimension row.  Returns the coin-day answer
    read back from the written facts.
    """
    use_utc(wh.spark)
    with wh.changes() as new:
        stage_raw(raw, new)
        build_dimensions(new, as_of)
        build_facts(new)
    return answer(wh)


def published_answers(wh: Warehouse) -> DataFrame:
    """The coin-day answer of every version, with ``version`` and whether readers get it by default."""
    rows = [answer(wh.snapshot(v)).select(F.lit(v).alias("version"), F.lit(v == wh.version()).alias("is_current"), "*")
            for v in wh.versions()]
    return reduce(DataFrame.unionByName, rows)


def upsert_latest_quotes(wh: Warehouse, updates: DataFrame) -> None:
    """Apply staged quotes to the keyed latest-quote table (created when absent)."""
    stored = wh.read_or_empty("latest_quote")
    wh.overwrite("latest_quote", history.upsert_latest(stored, updates))
