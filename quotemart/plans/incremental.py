"""Incremental loads into an existing warehouse.

Each load reads its high-water mark from the loaded fact first, then reads
only the staged days past it, and appends only when the increment is
non-empty, so a rerun appends nothing.  Dimension merges keep existing keys
and number new members after the largest.
"""

from __future__ import annotations

from datetime import timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemart.operators import dimensions, facts, incremental, staging
from quotemart.operators.lookup import symbol_lookup
from quotemart.plans.warehouse import CRAWLED_THROUGH, Warehouse, answer, last_crawl_day, stage_raw
from quotemart.session import use_utc
from quotemart.sources.tables import RawTables


def market_mark(wh: Warehouse):
    """Last loaded market day, or None when the fact is missing or empty."""
    target = wh.read_if_exists("fact_market")
    return incremental.collect_mark(incremental.market_mark_frame(target, wh.read("dim_date")))


def news_mark(wh: Warehouse):
    """Latest loaded publication instant, or None when the fact is missing or empty."""
    target = wh.read_if_exists("fact_news_instant")
    return incremental.collect_mark(incremental.news_mark_frame(target, wh.spark))


def _append_if_nonempty(wh: Warehouse, table: str, increment: DataFrame) -> DataFrame:
    """Append a persisted increment unless it is empty; returns the increment."""
    increment = increment.persist()
    if not increment.isEmpty():
        wh.append(table, increment)
    return increment


def load_market_increment(wh: Warehouse) -> DataFrame:
    """Append market fact rows for staged days after the mark; returns them."""
    mark = market_mark(wh)
    increment = incremental.market_increment(wh.read("staged/quotes"), mark,
                                             wh.read("dim_coin"), wh.read("dim_date"))
    return _append_if_nonempty(wh, "fact_market", increment.select(*facts.FACT_MARKET_COLUMNS))


def load_news_increment(wh: Warehouse) -> DataFrame:
    """Append instant-grain news counts published after the mark and recount their days; returns the instants."""
    mark = news_mark(wh)
    increment = incremental.news_increment(wh.read("staged/news"), mark, wh.read("dim_coin"),
                                           wh.read("dim_date"), wh.read("dim_source"))
    with wh.changes() as new:
        added = _append_if_nonempty(new, "fact_news_instant", increment.select(*facts.FACT_NEWS_INSTANT_COLUMNS))
        _recount_daily_news(new, [r.date_sk for r in added.select("date_sk").distinct().collect()])
    return added


def _recount_daily_news(wh: Warehouse, date_keys: list[int]) -> None:
    """Sum the instant news fact again for some days of the daily one."""
    if date_keys or not wh.exists("fact_news_daily"):
        days = wh.read_or_empty("fact_news_instant").where(F.col("date_sk").isin(date_keys))
        wh.replace_partitions("fact_news_daily", facts.daily_from_instant(days), also=date_keys)


def incremental_load(wh: Warehouse, as_of=None, merge_members: bool = True) -> tuple[DataFrame, DataFrame]:
    """Upsert new dimension members, then both increments, market first.

    Existing surrogate keys never change, so facts already loaded keep
    pointing at the right members.  Returns the appended rows of each fact.
    """
    with wh.changes() as new:
        if merge_members:
            merge_dimensions(new, as_of)
        return load_market_increment(new), load_news_increment(new)


def stage_new_raw(raw: RawTables, wh: Warehouse) -> None:
    """Merge the crawl days since the last staging into the staged tables.

    The last staged crawl day is read again, because it may have been staged
    while files still arrived; staging a row twice changes nothing.
    """
    through = wh.note(CRAWLED_THROUGH)
    if through is None:
        return stage_raw(raw, wh)
    quotes, news = (rows.where(F.col("date") >= F.lit(through).cast("date")) for rows in (raw.coin_quotes(), raw.news_articles()))
    with wh.changes() as new:
        new.merge_partitions("staged/quotes", staging.stage_quotes(quotes), staging.quote_survivors)
        new.merge_partitions("staged/news", staging.stage_news(news, symbol_lookup(raw.coin_symbols())), staging.news_survivors)
        new.set_note(CRAWLED_THROUGH, max(through, last_crawl_day(raw) or through))


def update_warehouse(raw: RawTables, wh: Warehouse, as_of=None) -> DataFrame:
    """Bring a warehouse up to date with newly crawled files; returns the coin-day answer.

    Stages the new crawl days, merges the dimensions (stored keys keep their
    meaning), appends market days and headlines past the loaded marks, and
    recounts the daily news of the days that gained headlines.  Everything is
    published as one version.  Without an earlier version all tables are built;
    a rerun without new files appends nothing.
    """
    use_utc(wh.spark)
    with wh.changes() as new:
        stage_new_raw(raw, new)
        incremental_load(new, as_of)
    return answer(wh)


def reload_recent_market_days(wh: Warehouse, recent_days: int = 3) -> DataFrame:
    """Rebuild the market fact for the latest loaded days and every later day.

    Rows of the reloaded days are recomputed from all staged quotes, late
    files included, and replace those days' partitions; earlier days are not
    touched.  The write reads staging and dimensions only.  Returns the fact.
    """
    mark = market_mark(wh)
    dim_date = wh.read("dim_date")
    window = incremental.reload_window(dim_date, mark, recent_days)
    rebuilt = (facts.fact_market(wh.read("staged/quotes"), wh.read("dim_coin"), dim_date)
               .join(window, "date_sk", "left_semi")
               .select(*facts.FACT_MARKET_COLUMNS))
    wh.replace_partitions("fact_market", rebuilt, also=[r.date_sk for r in window.collect()])
    return wh.read("fact_market")


def merge_dimensions(wh: Warehouse, as_of=None) -> None:
    """Upsert staged members into the three dimensions, keeping existing keys.

    New members are written before any fact that uses them.
    """
    quotes, news = wh.read("staged/quotes"), wh.read("staged/news")
    with wh.changes() as new:
        new.overwrite("dim_coin", dimensions.merge_dim_coin(wh.read_or_empty("dim_coin"), quotes, as_of))
        new.overwrite("dim_date", dimensions.merge_dim_date(wh.read_or_empty("dim_date"), quotes, news))
        new.overwrite("dim_source", dimensions.merge_dim_source(wh.read_or_empty("dim_source"), news))


def reload_recent_news_days(wh: Warehouse, recent_days: int = 3) -> DataFrame:
    """Recount the instant news fact for the latest loaded days and every later day.

    The window is the ``recent_days`` latest calendar days on or before the
    UTC day of the news mark, plus all later days.  Their rows are recounted
    from all staged news, late files included, and replace those days'
    partitions; earlier days are not touched.  Returns the fact.
    """
    mark = news_mark(wh)
    dim_date = wh.read("dim_date")
    marked_day = None if mark is None else mark.astimezone(timezone.utc).date()
    window = incremental.reload_window(dim_date, marked_day, recent_days)
    rebuilt = (facts.fact_news_instant(wh.read("staged/news"), wh.read("dim_coin"), dim_date,
                                       wh.read("dim_source"))
               .join(window, "date_sk", "left_semi")
               .select(*facts.FACT_NEWS_INSTANT_COLUMNS))
    reloaded = [r.date_sk for r in window.collect()]
    with wh.changes() as new:
        new.replace_partitions("fact_news_instant", rebuilt, also=reloaded)
        _recount_daily_news(new, reloaded)
    return wh.read("fact_news_instant")
