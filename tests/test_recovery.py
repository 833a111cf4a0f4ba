"""Finding and mending what daily runs missed: articles, and coin-days of a stored warehouse."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from quotemart import jobs
from quotemart.operators import comovement, monitoring
from quotemart.operators.analytics import daily_price_change
from quotemart.plans import collect
from quotemart.plans.warehouse import Warehouse, refresh_warehouse
from quotemart.session import work_folder
from quotemart.sources.tables import RawTables
from tests import feed_reference as ref
from tests.compare import _rows
from tests.conftest import tables

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(tables(f))]


def _missed(folder):
    """The missed articles by a plain loop over all documents."""
    docs = pd.read_parquet(os.path.join(tables(folder), "feed_documents.parquet"))
    pages = pd.read_parquet(os.path.join(tables(folder), "article_pages.parquet"))
    texts = {u: ref.article_text(h) for u, h in zip(pages.url, pages.html)}
    latest, kept, found = docs.fetched_at.max().date(), set(), {}
    for fetch_id, feed, at, body in sorted(zip(docs.fetch_id, docs.feed_url, docs.fetched_at, docs.body), key=lambda d: (d[2], d[0])):
        seen = set()
        for pos, (title, url, date_text) in enumerate(ref.document_entries(body) or [], start=1):
            published, offset = ref.parse_date(date_text)
            if url is None or published is None:
                continue
            day = (published + dt.timedelta(minutes=offset or 0)).date()
            if pos <= 10 and day == at.date() - dt.timedelta(days=1):
                kept.add((feed, url))
            if day < latest and url not in seen:
                seen.add(url)
                found[feed, url] = (ref.authority(url), title, url, texts.get(url), feed, day + dt.timedelta(days=1))
    return [row for key, row in found.items() if key not in kept]


@pytest.mark.parametrize("folder", FOLDERS)
def test_missed_articles_match_a_plain_loop_and_are_added_once(spark, folder):
    raw, news_dir = RawTables(spark, tables(folder)), work_folder(spark, "raw-news")
    collect.collect_daily_news(raw.feed_documents(), raw.article_pages(), news_dir)
    before = collect.read_daily_news(spark, news_dir).count()
    added = jobs.recover_missed_news_job(spark, tables(folder), news_dir)
    assert added.columns == ["domain", "title", "url", "content", "published", "source", "date"]
    got = [tuple(r) for r in added.drop("published").collect()]
    assert _rows(got) == _rows(_missed(folder)) and got
    assert collect.read_daily_news(spark, news_dir).count() == before + len(got)
    assert jobs.recover_missed_news_job(spark, tables(folder), news_dir).count() == 0


def test_reconciliation_names_every_difference(spark):
    columns = "coin_id string, date date, price double, volume double, market_cap double, news_count long"
    day, nan = dt.date(2024, 3, 1), float("nan")
    stored = [("same", day, nan, None, 1.0, None), ("changed", day, 1.0, 2.0, 3.0, None), ("extra", day, 1.0, 1.0, 1.0, 1)]
    expected = [("same", day, nan, None, 1.0, None), ("changed", day, 1.0, 2.0, 3.0, 4), ("missing", day, None, 1.0, 1.0, 1)]
    found = monitoring.reconcile_answers(spark.createDataFrame(stored, columns), spark.createDataFrame(expected, columns))
    rows = {r.coin_id: r for r in found.collect()}
    assert {k: r.difference for k, r in rows.items()} == {k: k for k in ("changed", "extra", "missing")}
    assert rows["changed"].stored_news_count is None and rows["changed"].expected_news_count == 4
    assert rows["extra"].expected_volume is None and rows["missing"].stored_volume is None


def test_replacing_reconciled_days_gives_the_expected_answer(spark):
    folder, warehouse = tables("sf0.001"), work_folder(spark, "warehouse")
    keys, values = ["coin_id", "date"], monitoring.ANSWER_VALUES
    expected = jobs.refresh_warehouse_job(spark, folder, warehouse_dir=warehouse).select(*keys, *values)
    assert jobs.reconcile_warehouse_job(spark, folder, warehouse).count() == 0

    # A warehouse that knows only the files crawled until the middle of the month.
    old = Warehouse(spark, work_folder(spark, "warehouse"))
    stored = refresh_warehouse(RawTables(spark, folder, "2026-03-15"), old, jobs.REPORT_AS_OF).select(*keys, *values)
    found = jobs.reconcile_warehouse_job(spark, folder, old.root).persist()
    mended = (stored.join(found, keys, "left_anti")
              .unionByName(found.where("difference <> 'extra'").selectExpr(*keys, *(f"expected_{v} AS {v}" for v in values))))
    assert found.count() and monitoring.reconcile_answers(mended, expected).count() == 0
    assert list(old.versions()) == [old.version()]


@pytest.mark.parametrize("block_coins", [500, 4])
def test_close_coins_match_a_comparison_of_all_pairs(spark, monkeypatch, block_coins):
    """Made-up prices of 14 coins; one grows evenly, one leaps, and days are missing."""
    monkeypatch.setattr(comovement, "BLOCK_COINS", block_coins)
    random, first, rows = np.random.default_rng(7), dt.date(2024, 3, 1), []
    for coin in range(14):
        for day in range(18):
            price = 2.0**day if coin == 0 else 1e6 if (coin, day) == (1, 3) else float(random.uniform(1, 3))
            if coin == 0 or random.random() < 0.95:
                at = first + dt.timedelta(days=day)
                rows.append((f"c{coin}", at, dt.datetime(at.year, at.month, at.day), price, 1.0, 1.0))
    quotes = spark.createDataFrame(rows, "coin_id string, date date, timestamp timestamp, price double, market_cap double, volume double")
    changes = {}
    for r in daily_price_change(quotes).collect():
        changes.setdefault(r.coin_id, {})[r.date, r.prev_date] = r.change
    expected = []
    for a, x in changes.items():
        pairs = []
        for b, y in changes.items():
            shared = sorted(x.keys() & y.keys())
            if a != b and len(shared) >= 10 and "c0" not in (a, b):
                pairs.append((-round(float(np.corrcoef([x[d] for d in shared], [y[d] for d in shared])[0, 1]), 6), b, len(shared)))
        expected += [(a, rank, b, -c, n) for rank, (c, b, n) in enumerate(sorted(pairs)[:10], start=1)]
    got = comovement.coins_moving_together(quotes).collect()
    assert _rows([tuple(r) for r in got]) == _rows(expected) and len(expected) > 50
