"""Feed parsing and article extraction against plain-Python oracles."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from quotemart import jobs
from tests import feed_reference as ref
from tests.compare import _rows
from tests.conftest import tables

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(tables(f))]


def _docs(folder):
    return pd.read_parquet(os.path.join(tables(folder), "feed_documents.parquet"))


def _pages(folder):
    return pd.read_parquet(os.path.join(tables(folder), "article_pages.parquet"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_feed_entries_matches_stdlib_parser(spark, folder):
    docs = _docs(folder)
    expected = ref.feed_entries(zip(docs.fetch_id, docs.feed_url, docs.body))
    got = jobs.parse_feed_entries_job(spark, tables(folder))
    assert got.columns == ["fetch_id", "entry_pos", "source", "title", "url", "published_at",
                           "offset_minutes"]
    assert _rows([tuple(r) for r in got.collect()]) == _rows(expected)
    assert len(expected) > 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_extract_article_text_matches_html_parser(spark, folder):
    pages = _pages(folder)
    expected = [(u, ref.article_text(h)) for u, h in zip(pages.url, pages.html)]
    got = jobs.extract_article_text_job(spark, tables(folder))
    assert got.columns == ["url", "text"]
    assert _rows([tuple(r) for r in got.collect()]) == _rows(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_feed_health_counts(spark, folder):
    docs = _docs(folder)
    expected = {}
    for url, body in zip(docs.feed_url, docs.body):
        e = expected.setdefault(url, [0, 0, 0, 0, 0, 0])
        e[0] += 1
        entries = ref.document_entries(body)
        if entries is None:
            e[1] += 1
            continue
        for pos, (_, link, date_text) in enumerate(entries, start=1):
            e[2] += 1
            e[3] += link is None
            e[4] += ref.parse_date(date_text)[0] is None
            e[5] += pos > 10
    got = {r["feed_url"]: list(r)[1:] for r in jobs.feed_health_job(spark, tables(folder)).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_page_coverage_counts(spark, folder):
    docs, pages = _docs(folder), _pages(folder)
    texts = {u: ref.article_text(h) for u, h in zip(pages.url, pages.html)}
    per_feed = {}
    for fetch_id, pos, source, title, url, at, off in ref.feed_entries(zip(docs.fetch_id, docs.feed_url, docs.body)):
        f = per_feed.setdefault(source, {"entries": 0, "urls": set()})
        f["entries"] += 1
        if url is not None:
            f["urls"].add(url)
    expected = {k: [v["entries"], len(v["urls"]), sum(u in texts for u in v["urls"]),
                    sum(texts.get(u) is not None for u in v["urls"])] for k, v in per_feed.items()}
    got = {r["feed_url"]: list(r)[1:] for r in jobs.page_coverage_job(spark, tables(folder)).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_collect_daily_news_rows(spark, folder):
    docs, pages = _docs(folder), _pages(folder)
    page_map = dict(zip(pages.url, pages.html))
    expected = ref.daily_news(zip(docs.fetch_id, docs.feed_url, docs.fetched_at, docs.body), page_map)
    got = jobs.collect_daily_news_job(spark, tables(folder))
    assert got.columns == ["fetch_id", "entry_pos", "domain", "title", "url", "content", "published",
                           "source", "date"]
    assert _rows([tuple(r) for r in got.collect()]) == _rows(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_feed_latency(spark, folder):
    docs = _docs(folder)
    fetched = dict(zip(docs.fetch_id, docs.fetched_at))
    seen = {}
    for fetch_id, pos, source, title, url, at, off in ref.feed_entries(zip(docs.fetch_id, docs.feed_url, docs.body)):
        if url is None or at is None:
            continue
        f = fetched[fetch_id].tz_convert("UTC").tz_localize(None).to_pydatetime()
        p, first = seen.get((source, url), (at, f))
        seen[(source, url)] = (min(p, at), min(first, f))
    per_feed = {}
    for (source, _), (p, f) in seen.items():
        per_feed.setdefault(source, []).append((f - p).total_seconds() / 3600)
    got = {r.feed_url: r for r in jobs.feed_latency_job(spark, tables(folder)).collect()}
    assert got.keys() == per_feed.keys()
    for feed, hours in per_feed.items():
        r = got[feed]
        assert r.entries == len(hours) and r.late_entries == sum(h > 24 for h in hours)
        assert abs(r.avg_latency_hours - sum(hours) / len(hours)) < 1e-6
        assert abs(r.max_latency_hours - max(hours)) < 1e-6
