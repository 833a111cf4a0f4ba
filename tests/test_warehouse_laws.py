"""Incremental loads, merges and reloads obey their laws on the fixture."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quotemart import schemas
from quotemart.operators import dimensions, facts, staging
from quotemart.operators.lookup import symbol_lookup
from quotemart.plans import incremental as inc
from quotemart.plans import warehouse as wp
from quotemart.session import work_folder
from tests.fixtures import RAW_QUOTES, frames

AS_OF = "2024-04-03 00:00:00"
T, D = dt.datetime, dt.date


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def staged_warehouse(spark, quotes_raw=None):
    q, n, s = frames(spark)
    wh = wp.Warehouse(spark, work_folder(spark, "test-warehouse"))
    wh.overwrite("staged/quotes", staging.stage_quotes(quotes_raw if quotes_raw is not None else q))
    wh.overwrite("staged/news", staging.stage_news(n, symbol_lookup(s)))
    wp.build_dimensions(wh, AS_OF)
    return wh


def test_market_increment_after_first_day_then_nothing(spark):
    wh = staged_warehouse(spark)
    first_day = wh.read("staged/quotes").where(F.col("date") <= F.lit("2024-03-31").cast("date"))
    wh.overwrite("fact_market", facts.fact_market(first_day, wh.read("dim_coin"), wh.read("dim_date")))
    assert inc.market_mark(wh) == D(2024, 3, 31)
    appended = inc.load_market_increment(wh)
    assert rows(appended, facts.FACT_MARKET_COLUMNS) == [(2, 1, 11.0, 7.0, 1100.0)]
    assert inc.load_market_increment(wh).count() == 0
    full = facts.fact_market(wh.read("staged/quotes"), wh.read("dim_coin"), wh.read("dim_date"))
    assert rows(wh.read("fact_market"), facts.FACT_MARKET_COLUMNS) == rows(full, facts.FACT_MARKET_COLUMNS)


def test_news_increment_after_mark(spark):
    wh = staged_warehouse(spark)
    instant = facts.fact_news_instant(wh.read("staged/news"), wh.read("dim_coin"), wh.read("dim_date"),
                                      wh.read("dim_source"))
    wh.overwrite("fact_news_instant", instant.where(F.col("published_at") <= F.lit("2024-03-31 09:00:00")))
    appended = inc.load_news_increment(wh)
    assert rows(appended, facts.FACT_NEWS_INSTANT_COLUMNS) == [
        (1, 1, 2, T(2024, 3, 31, 18), 1), (3, 2, 3, T(2024, 4, 2, 9), 1)]
    assert inc.load_news_increment(wh).count() == 0


def test_missing_target_loads_everything(spark):
    wh = staged_warehouse(spark)
    assert inc.market_mark(wh) is None and inc.news_mark(wh) is None
    market, news = inc.incremental_load(wh)
    full = facts.fact_market(wh.read("staged/quotes"), wh.read("dim_coin"), wh.read("dim_date"))
    assert rows(market, facts.FACT_MARKET_COLUMNS) == rows(full, facts.FACT_MARKET_COLUMNS)
    assert news.count() == 4


def test_new_coin_keeps_existing_keys_incrementally_but_renumbers_in_full(spark):
    wh = staged_warehouse(spark)
    late = list(RAW_QUOTES) + [("aab", "Late", "1", "1", "1", None, None, None, None, None, None,
                                "2024-04-02T08:00:00", D(2024, 4, 2))]
    quotes = staging.stage_quotes(spark.createDataFrame(late, schemas.RAW_QUOTES))
    merged = dimensions.merge_dim_coin(wh.read("dim_coin"), quotes, "2024-04-04 00:00:00")
    assert rows(merged, ["coin_id", "coin_sk", "start_date"]) == [
        ("aaa", 1, T(2024, 4, 3)), ("aab", 3, T(2024, 4, 4)), ("bbb", 2, T(2024, 4, 3))]
    rebuilt = dimensions.dim_coin(quotes, AS_OF)
    assert rows(rebuilt, ["coin_id", "coin_sk"]) == [("aaa", 1), ("aab", 2), ("bbb", 3)]
    assert rows(dimensions.merge_dim_coin(merged, quotes, "2024-04-05 00:00:00"),
                ["coin_id", "coin_sk", "start_date"]) == rows(merged, ["coin_id", "coin_sk", "start_date"])


def test_merge_into_empty_dimension_equals_full_build(spark):
    wh = staged_warehouse(spark)
    quotes, news = wh.read("staged/quotes"), wh.read("staged/news")
    empty_coin = spark.createDataFrame([], schemas.DIM_COIN)
    cols = ["coin_sk", "coin_id", "name", "symbol", "start_date", "end_date", "is_active"]
    assert rows(dimensions.merge_dim_coin(empty_coin, quotes, AS_OF), cols) == rows(wh.read("dim_coin"), cols)
    empty_date = spark.createDataFrame([], schemas.DIM_DATE)
    assert rows(dimensions.merge_dim_date(empty_date, quotes, news), wh.read("dim_date").columns) == rows(
        wh.read("dim_date"), wh.read("dim_date").columns)
    empty_source = spark.createDataFrame([], schemas.DIM_SOURCE)
    assert sorted(dimensions.merge_dim_source(empty_source, news).collect(), key=str) == sorted(
        wh.read("dim_source").collect(), key=str)


def test_reload_recent_days_recovers_a_late_quote(spark):
    wh = staged_warehouse(spark)
    wp.build_facts(wh)
    before = rows(wh.read("fact_market"), facts.FACT_MARKET_COLUMNS)
    # A late file brings a later quote for 31 March.
    late = list(RAW_QUOTES) + [("aaa", "Alpha", "13", "1300", "9", None, None, None, None, None, None,
                                "2024-03-31T22:00:00", D(2024, 4, 2))]
    wh.overwrite("staged/quotes", staging.stage_quotes(spark.createDataFrame(late, schemas.RAW_QUOTES)))
    assert inc.load_market_increment(wh).count() == 0
    reloaded = rows(inc.reload_recent_market_days(wh, recent_days=1), facts.FACT_MARKET_COLUMNS)
    assert reloaded == before
    reloaded = rows(inc.reload_recent_market_days(wh, recent_days=2), facts.FACT_MARKET_COLUMNS)
    assert (1, 1, 13.0, 9.0, 1300.0) in reloaded and (1, 1, 12.0, 6.0, 1200.0) not in reloaded
    again = rows(inc.reload_recent_market_days(wh, recent_days=2), facts.FACT_MARKET_COLUMNS)
    assert again == reloaded


def test_full_refresh_twice_leaves_tables_identical(spark, tmp_path):
    q, n, s = frames(spark)

    class Raw:
        def coin_quotes(self):
            return q

        def news_articles(self):
            return n

        def coin_symbols(self):
            return s

    wh = wp.Warehouse(spark, work_folder(spark, "test-refresh"))
    first = rows(wp.refresh_warehouse(Raw(), wh, AS_OF), ["coin_id", "date", "price", "news_count"])
    tables = {t: rows(wh.read(t), wh.read(t).columns) for t in wp.TABLE_SCHEMAS
              if wh.exists(t) and t != "latest_quote"}
    second = rows(wp.refresh_warehouse(Raw(), wh, AS_OF), ["coin_id", "date", "price", "news_count"])
    assert first == second
    assert tables == {t: rows(wh.read(t), wh.read(t).columns) for t in tables}


def test_merging_dimensions_keeps_keys_and_is_idempotent(spark):
    wh = staged_warehouse(spark)
    before = {t: rows(wh.read(t), wh.read(t).columns) for t in ("dim_coin", "dim_date", "dim_source")}
    inc.merge_dimensions(wh, "2024-04-09 00:00:00")
    assert {t: rows(wh.read(t), wh.read(t).columns) for t in before} == before
    late = list(RAW_QUOTES) + [("aab", "Late", "1", "1", "1", None, None, None, None, None, None,
                                "2024-04-05T08:00:00", D(2024, 4, 5))]
    wh.overwrite("staged/quotes", staging.stage_quotes(spark.createDataFrame(late, schemas.RAW_QUOTES)))
    market, _ = inc.incremental_load(wh, "2024-04-09 00:00:00")
    coins = rows(wh.read("dim_coin"), ["coin_id", "coin_sk"])
    assert coins == [("aaa", 1), ("aab", 3), ("bbb", 2)]
    assert rows(wh.read("dim_date"), ["date", "date_sk"])[-1] == (D(2024, 4, 5), 4)
    assert (4, 3, 1.0, 1.0, 1.0) in rows(market, facts.FACT_MARKET_COLUMNS)


def test_unreadable_target_is_an_error_not_a_missing_mark(spark):
    import os

    import pytest

    wh = staged_warehouse(spark)
    wp.build_facts(wh)
    # Made-up corruption: a file that is not Parquet inside the loaded fact.
    folder = wh.folders("fact_market")[0]
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    part = sorted(d for d in os.listdir(local) if d.startswith("date_sk="))[0]
    with open(os.path.join(local, part, "part-corrupt.parquet"), "w") as f:
        f.write("not parquet")
    with pytest.raises(Exception):
        inc.market_mark(wh)
