"""Runnable jobs over a folder of raw tables: ``job(spark, tables_dir) -> DataFrame``.

Each job reads the raw tables it needs from ``tables_dir`` (one
``<name>.parquet`` per table), runs the operators and returns the result.
Jobs whose purpose is to write tables do so under a fresh folder inside the
session's checkpoint folder and return what they wrote, read back.  Report
parameters (``as_of``, load cutoffs, window sizes) have fixed defaults, so a
rerun over the same tables gives the same result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemart.operators import (aliases, analytics, articles, attribution, comovement, dimensions, facts, features, feeds, history,
                                 incremental, monitoring, payloads, quality, similarity, sketches, staging, tagging)
from quotemart.operators.lookup import symbol_lookup
from quotemart.plans import collect, jdbc_load
from quotemart.plans import incremental as inc_plan
from quotemart.plans import warehouse as wh_plan
from quotemart.session import use_utc, work_folder
from quotemart.sources.files import write_partitioned_parquet
from quotemart.sources.jdbc import JdbcWarehouse
from quotemart.sources.tables import RawTables

# The as_of instant that stamps dimension rows in the default reports.
REPORT_AS_OF = "2026-04-01 00:00:00"


def _raw(spark: SparkSession, tables_dir: str) -> RawTables:
    use_utc(spark)
    return RawTables(spark, tables_dir)


def _staged_quotes(raw: RawTables) -> DataFrame:
    return staging.stage_quotes(raw.coin_quotes())


def _staged_news(raw: RawTables) -> DataFrame:
    return staging.stage_news(raw.news_articles(), symbol_lookup(raw.coin_symbols()))


def _dims(raw: RawTables, as_of=REPORT_AS_OF, with_source: bool = True):
    # Staging feeds the dimensions and the facts; checkpointing it once keeps
    # every later branch from recomputing it and cuts the lineage.
    quotes = _staged_quotes(raw).checkpoint(eager=True)
    news = _staged_news(raw).checkpoint(eager=True)
    source = dimensions.dim_source(news) if with_source else None
    return (quotes, news, dimensions.dim_coin(quotes, as_of),
            dimensions.dim_date(quotes, news), source)


def _stored(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    """Overwrite a warehouse table with the rows and return it as read back."""
    wh = wh_plan.Warehouse(spark, work_folder(spark, table.replace("_", "-")))
    wh.overwrite(table, rows)
    return wh.read(table).select(*rows.columns)


def symbol_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised ticker-to-name lookup, one name per ticker."""
    return symbol_lookup(_raw(spark, tables_dir).coin_symbols())


def stage_market_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage raw quotes, replace the staged quote table and return it."""
    raw = _raw(spark, tables_dir)
    wh = wh_plan.Warehouse(spark, work_folder(spark, "stage-market"))
    wh.overwrite("staged/quotes", _staged_quotes(raw))
    return wh.read("staged/quotes").select(*staging.QUOTE_COLUMNS)


def stage_news_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag and stage raw news, replace the staged news table and return it."""
    raw = _raw(spark, tables_dir)
    wh = wh_plan.Warehouse(spark, work_folder(spark, "stage-news"))
    wh.overwrite("staged/news", _staged_news(raw))
    return wh.read("staged/news").select(*staging.NEWS_COLUMNS)


def tag_headlines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every coin named in every distinct headline, with the headline's row count."""
    raw = _raw(spark, tables_dir)
    return tagging.tag_headlines(raw.news_articles(), symbol_lookup(raw.coin_symbols()))


def dim_coin_job(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The coin dimension built from staged quotes."""
    return _stored(spark, "dim_coin", dimensions.dim_coin(_staged_quotes(_raw(spark, tables_dir)), as_of))


def dim_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date dimension built from staged quotes and news."""
    raw = _raw(spark, tables_dir)
    return _stored(spark, "dim_date", dimensions.dim_date(_staged_quotes(raw), _staged_news(raw)))


def dim_source_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The source dimension built from staged news."""
    return _stored(spark, "dim_source", dimensions.dim_source(_staged_news(_raw(spark, tables_dir))))


def fact_market_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily market fact from all staged quotes."""
    quotes, _, coin, date, _ = _dims(_raw(spark, tables_dir), with_source=False)
    return _stored(spark, "fact_market", facts.fact_market(quotes, coin, date))


def fact_news_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted headlines per day, coin and source."""
    _, news, coin, date, source = _dims(_raw(spark, tables_dir))
    return _stored(spark, "fact_news_daily", facts.fact_news_daily(news, coin, date, source))


def fact_news_instant_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted headlines per day, coin, source and publication instant."""
    _, news, coin, date, source = _dims(_raw(spark, tables_dir))
    return _stored(spark, "fact_news_instant", facts.fact_news_instant(news, coin, date, source))


def refresh_warehouse_job(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF,
                          warehouse_dir: str | None = None) -> DataFrame:
    """The whole daily refresh into a warehouse folder; returns the coin-day answer."""
    raw = _raw(spark, tables_dir)
    wh = wh_plan.Warehouse(spark, warehouse_dir or work_folder(spark, "warehouse"))
    return wh_plan.refresh_warehouse(raw, wh, as_of)


def build_dimensions_job(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Stage, then rebuild and overwrite the three dimensions; returns dim_coin."""
    raw = _raw(spark, tables_dir)
    wh = wh_plan.Warehouse(spark, work_folder(spark, "warehouse"))
    wh_plan.stage_raw(raw, wh)
    wh_plan.build_dimensions(wh, as_of)
    return wh.read("dim_coin")


def build_facts_job(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Stage, build dimensions, then rebuild and overwrite the facts; returns fact_market."""
    raw = _raw(spark, tables_dir)
    wh = wh_plan.Warehouse(spark, work_folder(spark, "warehouse"))
    wh_plan.stage_raw(raw, wh)
    wh_plan.build_dimensions(wh, as_of)
    wh_plan.build_facts(wh)
    return wh.read("fact_market")


# Incremental loads against a stand-in loaded warehouse: staging and the
# dimensions cover all raw rows, while the loaded facts stop at a cutoff.

MARKET_CUTOFF = "2026-03-15"
NEWS_CUTOFF = "2026-03-15 12:00:00"
EXISTING_AS_OF = "2026-03-16 00:00:00"


def _staged_warehouse(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> wh_plan.Warehouse:
    """A fresh warehouse folder with staging and dimensions built over all raw rows."""
    raw = _raw(spark, tables_dir)
    wh = wh_plan.Warehouse(spark, work_folder(spark, "warehouse"))
    wh_plan.stage_raw(raw, wh)
    wh_plan.build_dimensions(wh, as_of)
    return wh


def _load_market_through(wh: wh_plan.Warehouse, cutoff: str) -> None:
    quotes = wh.read("staged/quotes").where(F.col("date") <= F.lit(cutoff).cast("date"))
    wh.overwrite("fact_market", facts.fact_market(quotes, wh.read("dim_coin"), wh.read("dim_date")))


def _load_news_through(wh: wh_plan.Warehouse, cutoff: str) -> None:
    instant = facts.fact_news_instant(wh.read("staged/news"), wh.read("dim_coin"),
                                      wh.read("dim_date"), wh.read("dim_source"))
    wh.overwrite("fact_news_instant",
                 instant.where(F.col("published_at") <= F.lit(cutoff).cast("timestamp")))


def market_high_water_mark_job(spark: SparkSession, tables_dir: str,
                               cutoff: str = MARKET_CUTOFF) -> DataFrame:
    """The last market day loaded into a market fact loaded through ``cutoff``."""
    wh = _staged_warehouse(spark, tables_dir)
    _load_market_through(wh, cutoff)
    return incremental.market_mark_frame(wh.read_if_exists("fact_market"), wh.read("dim_date"))


def news_high_water_mark_job(spark: SparkSession, tables_dir: str,
                             cutoff: str = NEWS_CUTOFF) -> DataFrame:
    """The latest instant loaded into a news fact loaded through ``cutoff``."""
    wh = _staged_warehouse(spark, tables_dir)
    _load_news_through(wh, cutoff)
    return incremental.news_mark_frame(wh.read_if_exists("fact_news_instant"), spark)


def incremental_fact_market_job(spark: SparkSession, tables_dir: str,
                                cutoff: str = MARKET_CUTOFF) -> DataFrame:
    """Market rows appended after the mark of a fact loaded through ``cutoff``."""
    wh = _staged_warehouse(spark, tables_dir)
    _load_market_through(wh, cutoff)
    return inc_plan.load_market_increment(wh)


def incremental_fact_news_job(spark: SparkSession, tables_dir: str,
                              cutoff: str = NEWS_CUTOFF) -> DataFrame:
    """News counts appended after the mark of a fact loaded through ``cutoff``."""
    wh = _staged_warehouse(spark, tables_dir)
    _load_news_through(wh, cutoff)
    return inc_plan.load_news_increment(wh)


def incremental_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member upserts, marks, then both increments into an empty fact set; returns the market fact."""
    wh = _staged_warehouse(spark, tables_dir)
    inc_plan.incremental_load(wh, REPORT_AS_OF)
    return wh.read("fact_market")


def update_existing_warehouse_job(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None,
                                  cutoff: str = MARKET_CUTOFF, as_of=REPORT_AS_OF) -> DataFrame:
    """Update the warehouse in ``warehouse_dir`` with all new raw rows; returns the coin-day answer.

    Without a folder, a warehouse built from the files crawled through
    ``cutoff`` is updated.
    """
    raw = _raw(spark, tables_dir)
    wh = wh_plan.Warehouse(spark, warehouse_dir or work_folder(spark, "warehouse"))
    if warehouse_dir is None:
        wh_plan.refresh_warehouse(RawTables(spark, tables_dir, cutoff), wh, EXISTING_AS_OF)
    return inc_plan.update_warehouse(raw, wh, as_of)


# Crawl days after which the default history publishes a version; None for all files.
PUBLISHED_AFTER = ("2026-03-15", "2026-03-22", None)


def publish_warehouse_versions_job(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None,
                                   crawled_until=PUBLISHED_AFTER, as_of=REPORT_AS_OF) -> DataFrame:
    """Refresh a warehouse once for each crawl day given; returns the answer of every version."""
    use_utc(spark)
    wh = wh_plan.Warehouse(spark, warehouse_dir or work_folder(spark, "warehouse"))
    for day in crawled_until:
        wh_plan.refresh_warehouse(RawTables(spark, tables_dir, day), wh, as_of)
    return wh_plan.published_answers(wh)


def reload_recent_market_days_job(spark: SparkSession, tables_dir: str,
                                  cutoff: str = MARKET_CUTOFF, recent_days: int = 3) -> DataFrame:
    """Reload the latest ``recent_days`` loaded days and all later days of the market fact."""
    wh = _staged_warehouse(spark, tables_dir)
    _load_market_through(wh, cutoff)
    return inc_plan.reload_recent_market_days(wh, recent_days)


def _existing_dimensions(spark: SparkSession, tables_dir: str, cutoff: str):
    """A warehouse whose dimensions were built from staged rows up to ``cutoff``."""
    raw = _raw(spark, tables_dir)
    wh = wh_plan.Warehouse(spark, work_folder(spark, "warehouse"))
    wh_plan.stage_raw(raw, wh)
    day = F.lit(cutoff).cast("date")
    quotes = wh.read("staged/quotes").where(F.col("date") <= day)
    news = wh.read("staged/news").where(F.col("date") <= day)
    wh.overwrite("dim_coin", dimensions.dim_coin(quotes, EXISTING_AS_OF))
    wh.overwrite("dim_date", dimensions.dim_date(quotes, news))
    wh.overwrite("dim_source", dimensions.dim_source(news))
    return wh


def merge_dim_coin_job(spark: SparkSession, tables_dir: str, cutoff: str = MARKET_CUTOFF,
                       as_of=REPORT_AS_OF) -> DataFrame:
    """Upsert all staged coins into a coin dimension built up to ``cutoff``."""
    wh = _existing_dimensions(spark, tables_dir, cutoff)
    wh.overwrite("dim_coin", dimensions.merge_dim_coin(wh.read("dim_coin"), wh.read("staged/quotes"), as_of))
    return wh.read("dim_coin")


def merge_dim_date_job(spark: SparkSession, tables_dir: str, cutoff: str = MARKET_CUTOFF) -> DataFrame:
    """Upsert all staged days into a date dimension built up to ``cutoff``."""
    wh = _existing_dimensions(spark, tables_dir, cutoff)
    wh.overwrite("dim_date", dimensions.merge_dim_date(wh.read("dim_date"), wh.read("staged/quotes"),
                                                     wh.read("staged/news")))
    return wh.read("dim_date")


def merge_dim_source_job(spark: SparkSession, tables_dir: str, cutoff: str = MARKET_CUTOFF) -> DataFrame:
    """Upsert all staged sources into a source dimension built up to ``cutoff``."""
    wh = _existing_dimensions(spark, tables_dir, cutoff)
    wh.overwrite("dim_source", dimensions.merge_dim_source(wh.read("dim_source"), wh.read("staged/news")))
    return wh.read("dim_source")


# Analytics over staged quotes and news.

def daily_ohlc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open, high, low, close and quote count per coin and day."""
    return analytics.daily_ohlc(_staged_quotes(_raw(spark, tables_dir)))


def daily_price_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day change of each coin's daily last price."""
    return analytics.daily_price_change(_staged_quotes(_raw(spark, tables_dir)))


def moving_average_price_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day trailing average of daily last prices."""
    return analytics.moving_average_price(_staged_quotes(_raw(spark, tables_dir)))


def market_cap_rank_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rank of coins by market cap."""
    return analytics.market_cap_rank_daily(_staged_quotes(_raw(spark, tables_dir)))


def volume_share_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each coin's share of the day's traded volume."""
    return analytics.volume_share_daily(_staged_quotes(_raw(spark, tables_dir)))


def quote_coverage_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per coin, the quoted span and the days missing inside it."""
    return analytics.quote_coverage_gaps(_staged_quotes(_raw(spark, tables_dir)))


def stale_prices_job(spark: SparkSession, tables_dir: str, min_len: int = 3) -> DataFrame:
    """Runs of unchanged prices, a sign of a frozen feed."""
    return analytics.stale_prices(_staged_quotes(_raw(spark, tables_dir)), min_len)


def top_coins_by_headlines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most mentioned coins per day."""
    return analytics.top_coins_by_headlines(_staged_news(_raw(spark, tables_dir)))


def source_daily_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per outlet and day: headlines, distinct coins and distinct titles."""
    return analytics.source_daily_counts(_staged_news(_raw(spark, tables_dir)))


def headline_counts_by_weekday_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline rows per coin pivoted by weekday."""
    return analytics.headline_counts_by_weekday(_staged_news(_raw(spark, tables_dir)))


def coin_news_volume_anomalies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coin-days with a burst of headlines against the trailing week."""
    return analytics.coin_news_volume_anomalies(_staged_news(_raw(spark, tables_dir)))


def coin_co_mentions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of coins named in common headlines, against chance."""
    return analytics.coin_co_mentions(_staged_news(_raw(spark, tables_dir)))


def market_overview_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole market per day."""
    raw = _raw(spark, tables_dir)
    return analytics.market_overview_daily(_staged_quotes(raw), _staged_news(raw))


def coin_first_mention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First news mention of each coin against its first quote."""
    raw = _raw(spark, tables_dir)
    return analytics.coin_first_mention(_staged_news(raw), _staged_quotes(raw))


def _coin_days(raw: RawTables) -> DataFrame:
    quotes, news, coin, date, source = _dims(raw)
    return facts.coin_day_answer(facts.fact_market(quotes, coin, date),
                                 facts.fact_news_daily(news, coin, date, source), coin, date)


def headline_price_reaction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline counts against the price move to the next quoted day."""
    return analytics.headline_price_reaction(_coin_days(_raw(spark, tables_dir)))


# Data-quality reports.

def _quarantine(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Write rejected rows partitioned by crawl date and return them read back."""
    path = f"{work_folder(spark, 'quarantine')}/{name}"
    write_partitioned_parquet(rows, path, "date")
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def rejected_quotes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of raw quote rows that staging drops, with the failed rule."""
    rows = quality.rejected_quotes(_raw(spark, tables_dir).coin_quotes())
    return _quarantine(spark, "rejected_quotes", rows)


def rejected_news_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of raw news rows that stage no headline, with the reason."""
    raw = _raw(spark, tables_dir)
    rows = quality.rejected_news(raw.news_articles(), symbol_lookup(raw.coin_symbols()))
    return _quarantine(spark, "rejected_news", rows)


def late_quotes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid quotes filed under a crawl day after their own day."""
    return quality.late_quotes(_raw(spark, tables_dir).coin_quotes())


def late_news_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles crawled more than a day after publication."""
    return quality.late_news(_raw(spark, tables_dir).news_articles())


def ticker_collisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers naming several assets on one day."""
    return quality.ticker_collisions(_raw(spark, tables_dir).coin_quotes())


def syndicated_headlines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headlines published at one instant by several outlets."""
    return quality.syndicated_headlines(_raw(spark, tables_dir).news_articles())


def news_lost_in_joins_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged headlines the news fact cannot count."""
    raw = _raw(spark, tables_dir)
    quotes, news = _staged_quotes(raw), _staged_news(raw)
    return quality.news_lost_in_joins(news, dimensions.dim_coin(quotes, REPORT_AS_OF))


def conflicting_quotes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coin instants with competing valid quotes."""
    return quality.conflicting_quotes(_raw(spark, tables_dir).coin_quotes())


def supply_inconsistencies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged quotes with contradictory supply figures."""
    return quality.supply_inconsistencies(_staged_quotes(_raw(spark, tables_dir)))


def price_outside_daily_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged quotes priced outside their 24-hour range."""
    return quality.price_outside_daily_range(_staged_quotes(_raw(spark, tables_dir)))


def symbol_aliases_lost_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup names lost when each ticker keeps one name."""
    raw = _raw(spark, tables_dir)
    return quality.symbol_aliases_lost(raw.coin_symbols(), _staged_quotes(raw))


# Ingestion of fetched payloads.

def parse_asset_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asset-list responses to one row per listed asset."""
    return payloads.parse_asset_catalog(_raw(spark, tables_dir).catalog_responses())


def parse_market_payload_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market responses to typed rows, one per asset element."""
    return payloads.parse_market_payload(_raw(spark, tables_dir).market_responses())


def batch_asset_ids_job(spark: SparkSession, tables_dir: str, size: int = 250) -> DataFrame:
    """Market request batches for each catalogue."""
    raw = _raw(spark, tables_dir)
    return payloads.batch_asset_ids(raw.catalog_responses(), raw.watch_list(), size)


def catalog_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assets added, removed or renamed between consecutive asset lists."""
    return payloads.catalog_changes(_raw(spark, tables_dir).catalog_responses())


def watch_list_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watched assets checked against the latest asset list."""
    raw = _raw(spark, tables_dir)
    return payloads.watch_list_coverage(raw.watch_list(), raw.catalog_responses())


def collect_market_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append raw quote snapshots from market responses; returns the written rows."""
    raw = _raw(spark, tables_dir)
    out = f"{work_folder(spark, 'raw')}/coins"
    collect.collect_market_snapshot(raw.market_responses(), out)
    return collect.read_snapshots(spark, out)


def parse_feed_entries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten entries of each readable feed document."""
    return feeds.parse_feed_entries(_raw(spark, tables_dir).feed_documents())


def extract_article_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main article text of each fetched page."""
    return articles.extract_article_text(_raw(spark, tables_dir).article_pages())


def url_authority_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authority of every article and page URL."""
    raw = _raw(spark, tables_dir)
    return articles.url_authorities(raw.news_articles(), raw.article_pages())


def feed_health_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: unreadable documents and entries without link or date."""
    return feeds.feed_health(_raw(spark, tables_dir).feed_documents())


def page_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: linked articles with a fetched page and extractable text."""
    raw = _raw(spark, tables_dir)
    return feeds.page_coverage(raw.feed_documents(), raw.article_pages())


def collect_daily_news_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each crawl day's raw news from feeds and pages; returns the written rows."""
    raw = _raw(spark, tables_dir)
    out = f"{work_folder(spark, 'raw')}/news"
    collect.collect_daily_news(raw.feed_documents(), raw.article_pages(), out)
    return collect.read_daily_news(spark, out)


# Coin history and the latest quote.

def scd2_dim_coin_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coin dimension with one version per run of the same name."""
    return history.scd2_dim_coin(_staged_quotes(_raw(spark, tables_dir)))


def latest_quote_per_coin_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert all staged quotes into a fresh latest-quote table and return it."""
    raw = _raw(spark, tables_dir)
    wh = wh_plan.Warehouse(spark, work_folder(spark, "warehouse"))
    wh_plan.upsert_latest_quotes(wh, _staged_quotes(raw))
    return wh.read("latest_quote")


# Approximate counts, alias groups and near-duplicate headlines.

def approx_distinct_coins_per_source_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct coins per outlet and day."""
    return sketches.approx_distinct_coins_per_source(_staged_news(_raw(spark, tables_dir)))


def approx_distinct_headlines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct headlines per crawl day."""
    return sketches.approx_distinct_headlines(_raw(spark, tables_dir).news_articles())


def approx_daily_price_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily median and 90th percentile price per coin."""
    return sketches.approx_daily_price_quantiles(_staged_quotes(_raw(spark, tables_dir)))


def approx_heavy_hitter_coins_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coins with at least one percent of all staged headline rows."""
    return sketches.heavy_hitter_coins(_staged_news(_raw(spark, tables_dir)))


def coin_alias_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider ids grouped by shared tickers or names."""
    return aliases.coin_alias_groups(payloads.parse_market_payload(_raw(spark, tables_dir).market_responses()))


def near_duplicate_headlines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of nearly identical headlines."""
    return similarity.near_duplicate_headlines(_raw(spark, tables_dir).news_articles())


def _loaded_database(spark: SparkSession, tables_dir: str, url: str | None, properties: dict | None,
                     nan_as_null: bool) -> JdbcWarehouse:
    """Stage the raw tables and load them into the database.

    Without a URL an in-memory Derby database private to this Spark process is
    used (it has no NaN, so NaN measures are stored as NULL); on a cluster
    pass the warehouse database's URL and credentials.
    """
    wh = wh_plan.Warehouse(spark, work_folder(spark, "warehouse"))
    wh_plan.stage_raw(_raw(spark, tables_dir), wh)
    if url is None:
        url, nan_as_null = f"jdbc:derby:memory:quotemart_{uuid.uuid4().hex[:10]};create=true", True
        properties = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    db = JdbcWarehouse(spark, url, properties or {}, nan_as_null=nan_as_null)
    jdbc_load.load_into_database(wh, db, REPORT_AS_OF)
    return db


def load_warehouse_jdbc_job(spark: SparkSession, tables_dir: str, url: str | None = None,
                            properties: dict | None = None, nan_as_null: bool = False) -> DataFrame:
    """Load dimensions and facts into a database and answer from what it holds."""
    return jdbc_load.answer_from_database(_loaded_database(spark, tables_dir, url, properties, nan_as_null))


def load_news_daily_jdbc_job(spark: SparkSession, tables_dir: str, url: str | None = None,
                             properties: dict | None = None, nan_as_null: bool = False) -> DataFrame:
    """Load the warehouse into a database and return its daily headline counts by coin, day and outlet."""
    return jdbc_load.daily_news_from_database(_loaded_database(spark, tables_dir, url, properties, nan_as_null))


def reload_recent_news_days_job(spark: SparkSession, tables_dir: str, cutoff: str = NEWS_CUTOFF,
                                recent_days: int = 3) -> DataFrame:
    """Recount the latest ``recent_days`` loaded days and all later days of the news fact."""
    wh = _staged_warehouse(spark, tables_dir)
    _load_news_through(wh, cutoff)
    return inc_plan.reload_recent_news_days(wh, recent_days)


def feed_latency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, the delay between publication and first fetch of its entries."""
    return feeds.feed_latency(_raw(spark, tables_dir).feed_documents())


# What each crawl day brought.

def market_fact_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coin-days that each crawl day added to the market fact or corrected."""
    return monitoring.market_fact_changes(_raw(spark, tables_dir).coin_quotes())


def stale_quote_feed_job(spark: SparkSession, tables_dir: str, max_hours: float = 24.0) -> DataFrame:
    """Listed coins without a recent quote at the end of each crawl day."""
    raw = _raw(spark, tables_dir)
    return monitoring.stale_quote_feed(raw.coin_quotes(), raw.catalog_responses(), max_hours)


def check_daily_load_job(spark: SparkSession, tables_dir: str, max_share: float = 0.05) -> DataFrame:
    """Rejected, late and repeated raw rows of each crawl day, with a verdict per check."""
    raw = _raw(spark, tables_dir)
    return monitoring.check_daily_load(raw.coin_quotes(), raw.news_articles(), max_share)


def news_price_lead_lag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each coin's headlines come before or after its price moves."""
    raw = _raw(spark, tables_dir)
    return analytics.news_price_lead_lag(_staged_quotes(raw), _staged_news(raw))


def outlet_coin_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How broad each outlet is: its share of headlines and of the quoted coins."""
    raw = _raw(spark, tables_dir)
    return analytics.outlet_coin_coverage(raw.news_articles(), symbol_lookup(raw.coin_symbols()), _staged_quotes(raw))


def reconcile_warehouse_job(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Coin-days on which the warehouse in ``warehouse_dir`` differs from a full rebuild; it stays unchanged.

    Without a folder, one that :func:`update_existing_warehouse_job` brought up to date is compared.
    """
    stored = (update_existing_warehouse_job(spark, tables_dir) if warehouse_dir is None
              else wh_plan.answer(wh_plan.Warehouse(spark, warehouse_dir)))
    return monitoring.reconcile_answers(stored, refresh_warehouse_job(spark, tables_dir))


def assign_quotes_to_assets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The provider asset of each stored quote, where ticker and name leave only one."""
    raw = _raw(spark, tables_dir)
    return attribution.assign_quotes_to_assets(raw.coin_quotes(), raw.catalog_responses())


def false_coin_tags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per coin, headlines that hold its name only inside other words."""
    raw = _raw(spark, tables_dir)
    return attribution.false_coin_tags(_staged_news(raw), symbol_lookup(raw.coin_symbols()))


def coins_moving_together_job(spark: SparkSession, tables_dir: str, min_days: int = 10, partners: int = 10) -> DataFrame:
    """For each coin, the coins whose daily price changes follow its own most closely."""
    return comovement.coins_moving_together(_staged_quotes(_raw(spark, tables_dir)), min_days, partners)


def coin_day_features_job(spark: SparkSession, tables_dir: str, features_dir: str | None = None) -> DataFrame:
    """Write what was known of each coin at the end of each day, with its next price change, partitioned by date."""
    raw = _raw(spark, tables_dir)
    rows = features.coin_day_features(raw.coin_quotes(), raw.news_articles(), symbol_lookup(raw.coin_symbols()))
    path = features_dir or work_folder(spark, "coin-day-features")
    write_partitioned_parquet(rows, path, "date")
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def recover_missed_news_job(spark: SparkSession, tables_dir: str, raw_news_dir: str | None = None) -> DataFrame:
    """Articles that the daily news runs missed, added to the raw news in ``raw_news_dir``.

    Without a folder, the daily runs' raw news are collected first.
    """
    raw = _raw(spark, tables_dir)
    if raw_news_dir is None:
        raw_news_dir = work_folder(spark, "raw-news")
        collect.collect_daily_news(raw.feed_documents(), raw.article_pages(), raw_news_dir)
    return collect.recover_missed_news(raw.feed_documents(), raw.article_pages(), raw_news_dir)


def refresh_from_payloads_job(spark: SparkSession, tables_dir: str, raw_files_dir: str | None = None,
                              warehouse_dir: str | None = None, as_of=REPORT_AS_OF) -> DataFrame:
    """Collect all fetched payloads as raw files and refresh a warehouse from them."""
    wh = wh_plan.Warehouse(spark, warehouse_dir or work_folder(spark, "warehouse"))
    return collect.refresh_from_payloads(_raw(spark, tables_dir), raw_files_dir or work_folder(spark, "raw"), wh, as_of)
