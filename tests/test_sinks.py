"""Raw JSON-lines sinks: appended snapshots and replaced news days."""

from __future__ import annotations

import datetime as dt
import glob
import os

from quotemart import schemas
from quotemart.plans import collect
from quotemart.session import work_folder

T = dt.datetime


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_snapshots_append_with_explicit_nulls_and_plain_unicode(spark):
    # Made-up market response with a non-ASCII name and a missing max_supply.
    body = '[{"id":"l-men","symbol":"lmen","name":"Lúmen","current_price":0.02,"total_volume":5}]'
    responses = spark.createDataFrame([(1, T(2024, 1, 3, 6, 0, 0, 123456), body)], schemas.MARKET_RESPONSES)
    out = f"{work_folder(spark, 'sink-test')}/coins"
    collect.collect_market_snapshot(responses, out)
    collect.collect_market_snapshot(responses, out)
    rows = collect.read_snapshots(spark, out).collect()
    assert len(rows) == 2
    assert {(r.name, r.price, r.max_supply, r.time_key, r.date) for r in rows} == {
        ("Lúmen", 0.02, None, "2024-01-03T06:00:00.123456", dt.date(2024, 1, 3))}
    files = glob.glob(os.path.join(_local(out), "date=2024-01-03", "*.json"))
    text = "".join(open(f, encoding="utf-8").read() for f in files)
    assert '"max_supply":null' in text and "Lúmen" in text and "\\u" not in text


def _feed(day_items):
    items = "".join(f"<item><title>{t}</title><link>https://ex.com/{t}</link><pubDate>{d}</pubDate></item>"
                    for t, d in day_items)
    return f'<rss version="2.0"><channel>{items}</channel></rss>'


def test_daily_news_replaces_only_its_days_and_empty_runs_clear(spark):
    pages = spark.createDataFrame([], schemas.ARTICLE_PAGES)
    out = f"{work_folder(spark, 'sink-test')}/news"
    first = spark.createDataFrame([
        (1, "f", T(2024, 1, 3, 6), _feed([("a", "Tue, 02 Jan 2024 10:00:00 GMT")])),
        (2, "f", T(2024, 1, 4, 6), _feed([("b", "Wed, 03 Jan 2024 10:00:00 GMT")])),
    ], schemas.FEED_DOCUMENTS)
    collect.collect_daily_news(first, pages, out)
    assert sorted((r.title, r.date) for r in collect.read_daily_news(spark, out).collect()) == [
        ("a", dt.date(2024, 1, 3)), ("b", dt.date(2024, 1, 4))]
    # A rerun for 4 January whose feed keeps no entry from the day before.
    rerun = spark.createDataFrame([(3, "f", T(2024, 1, 4, 7), _feed([("c", "Mon, 01 Jan 2024 10:00:00 GMT")]))],
                                  schemas.FEED_DOCUMENTS)
    collect.collect_daily_news(rerun, pages, out)
    assert sorted((r.title, r.date) for r in collect.read_daily_news(spark, out).collect()) == [
        ("a", dt.date(2024, 1, 3))]
