"""The warehouse on a small hand-written fixture, row by row."""

from __future__ import annotations

import datetime as dt

import pytest

from quotemart.operators import dimensions, facts, staging
from quotemart.operators.lookup import symbol_lookup
from tests.fixtures import frames

AS_OF = "2024-04-03 00:00:00"
T = dt.datetime
D = dt.date


@pytest.fixture(scope="module")
def built(spark):
    quotes_raw, news_raw, symbols = frames(spark)
    lookup = symbol_lookup(symbols)
    quotes = staging.stage_quotes(quotes_raw).persist()
    news = staging.stage_news(news_raw, lookup).persist()
    coin = dimensions.dim_coin(quotes, AS_OF).persist()
    date = dimensions.dim_date(quotes, news).persist()
    source = dimensions.dim_source(news).persist()
    return {"lookup": lookup, "quotes": quotes, "news": news, "coin": coin, "date": date,
            "source": source}


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_lookup_keeps_one_name_per_ticker(built):
    assert rows(built["lookup"], "coin_id", "coin_name") == [
        ("aaa", "alpha"), ("bbb", "ore"), ("ccc", "gamma")]


def test_staged_quotes_drop_invalid_rows_and_repeats(built):
    got = rows(built["quotes"], "coin_id", "name", "price", "market_cap", "timestamp", "date")
    assert got == [
        ("aaa", "Alpha", 10.0, 1000.0, T(2024, 3, 31, 8), D(2024, 3, 31)),
        ("aaa", "Alpha", 12.0, 1200.0, T(2024, 3, 31, 20), D(2024, 3, 31)),
        ("aaa", "Alpha Two", 11.0, 1100.0, T(2024, 4, 1, 8), D(2024, 4, 1)),
        ("bbb", "Ore", 0.0, None, T(2024, 3, 31, 8), D(2024, 3, 31)),
    ]


def test_staged_news_tags_substrings_and_collapses_syndication(built):
    got = rows(built["news"], "coin_id", "title", "source", "published_at", "date")
    assert got == [
        ("aaa", "ALPHA dips", "a.example", T(2024, 3, 31, 18), D(2024, 3, 31)),
        ("aaa", "Alpha and Ore rise", "a.example", T(2024, 3, 31, 9), D(2024, 3, 31)),
        ("aaa", "Alpha stalls", None, T(2024, 4, 1, 10), D(2024, 4, 1)),
        ("bbb", "Alpha and Ore rise", "a.example", T(2024, 3, 31, 9), D(2024, 3, 31)),
        ("bbb", "More rules ahead", "b.example", T(2024, 4, 2, 9), D(2024, 4, 2)),
        ("ccc", "Gamma lists", "b.example", T(2024, 4, 1, 9), D(2024, 4, 1)),
    ]


def test_dimensions(built):
    assert rows(built["coin"], "coin_sk", "coin_id", "name", "is_active") == [
        (1, "aaa", "Alpha Two", True), (2, "bbb", "Ore", True)]
    assert rows(built["date"], "date_sk", "date", "quarter", "weekday") == [
        (1, D(2024, 3, 31), 1, "Sun"), (2, D(2024, 4, 1), 2, "Mon"), (3, D(2024, 4, 2), 2, "Tue")]
    assert sorted(rows(built["source"], "source_sk", "source")) == [
        (1, None), (2, "a.example"), (3, "b.example")]
    assert {r["start_date"] for r in built["coin"].collect()} == {T(2024, 4, 3)}


def test_facts(built):
    b = built
    market = facts.fact_market(b["quotes"], b["coin"], b["date"])
    assert rows(market, *facts.FACT_MARKET_COLUMNS) == [
        (1, 1, 12.0, 6.0, 1200.0), (1, 2, 0.0, 1.0, None), (2, 1, 11.0, 7.0, 1100.0)]
    daily = facts.fact_news_daily(b["news"], b["coin"], b["date"], b["source"])
    assert rows(daily, *facts.FACT_NEWS_DAILY_COLUMNS) == [(1, 1, 2, 2), (1, 2, 2, 1), (3, 2, 3, 1)]
    instant = facts.fact_news_instant(b["news"], b["coin"], b["date"], b["source"])
    assert rows(instant, *facts.FACT_NEWS_INSTANT_COLUMNS) == [
        (1, 1, 2, T(2024, 3, 31, 9), 1), (1, 1, 2, T(2024, 3, 31, 18), 1),
        (1, 2, 2, T(2024, 3, 31, 9), 1), (3, 2, 3, T(2024, 4, 2, 9), 1)]
    assert rows(facts.daily_from_instant(instant), *facts.FACT_NEWS_DAILY_COLUMNS) == rows(
        daily, *facts.FACT_NEWS_DAILY_COLUMNS)


def test_coin_day_answer(built):
    b = built
    answer = facts.coin_day_answer(facts.fact_market(b["quotes"], b["coin"], b["date"]),
                                   facts.fact_news_daily(b["news"], b["coin"], b["date"], b["source"]),
                                   b["coin"], b["date"])
    assert rows(answer, "coin_id", "date", "price", "news_count") == [
        ("aaa", D(2024, 3, 31), 12.0, 2), ("aaa", D(2024, 4, 1), 11.0, None),
        ("bbb", D(2024, 3, 31), 0.0, 1)]


def test_dense_keys_do_not_depend_on_the_partitions(spark):
    from quotemart.operators.keys import assign_dense_keys

    keys = spark.range(0, 5000).selectExpr("cast(id * 7919 % 5003 as string) as k").distinct()
    small, n_small = assign_dense_keys(keys, ["k"], "sk")
    large, n_large = assign_dense_keys(keys, ["k"], "sk", partitions=7, start=5)
    assert n_small == n_large == 5000
    a = sorted((r.k, r.sk) for r in small.collect())
    b = sorted((r.k, r.sk - 4) for r in large.collect())
    assert a == b and sorted(sk for _, sk in a) == list(range(1, 5001))
