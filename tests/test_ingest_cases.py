"""Payload, feed, date and URL edge cases on small made-up inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quotemart import schemas
from quotemart.functions.time import local_iso_with_offset, parse_feed_time
from quotemart.functions.urls import url_authority
from quotemart.operators import payloads

T = dt.datetime
FETCHED = T(2024, 1, 3, 6, 0)


def test_market_payload_skips_bad_bodies_and_keeps_missing_keys_null(spark):
    bodies = [(1, FETCHED, "[]"),
              (2, FETCHED, '{"status":{"error_code":429}}'),
              (3, FETCHED, "<html><body>bad gateway</body></html>"),
              (4, FETCHED, '[{"id":"a","symbol":"a","current_price":1.5'),
              (5, FETCHED, '[{"id":"b","symbol":"B","name":"Bee","current_price":2,"market_cap_rank":3,'
                           '"last_updated":"2024-01-03T05:59:00Z"}]')]
    df = spark.createDataFrame(bodies, schemas.MARKET_RESPONSES)
    got = payloads.parse_market_payload(df).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.response_id, r.pos, r.id, r.symbol, r.current_price, r.market_cap_rank, r.max_supply) == (
        5, 1, "b", "B", 2.0, 3, None)
    assert r.last_updated == T(2024, 1, 3, 5, 59)


def test_batches_put_watched_ids_first(spark):
    catalog = spark.createDataFrame(
        [(7, FETCHED, '[{"id":"a"},{"id":"b"},{"id":"c"},{"id":"d"},{"id":"e"}]')], schemas.CATALOG_RESPONSES)
    watch = spark.createDataFrame([(1, "d"), (2, "x"), (3, "a")], schemas.WATCH_LIST)
    got = sorted(tuple(r) for r in payloads.batch_asset_ids(catalog, watch, size=2).collect())
    assert got == [(7, 0, 1, "d", "d,a"), (7, 0, 2, "a", "d,a"), (7, 1, 1, "b", "b,c"),
                   (7, 1, 2, "c", "b,c"), (7, 2, 1, "e", "e")]


def _rss(items):
    body = "".join(f"<item><title>t{i}</title><link>https://ex.com/{i}</link>"
                   f"<pubDate>Tue, 02 Jan 2024 0{i % 10}:00:00 GMT</pubDate></item>" for i in items)
    return f'<?xml version="1.0"?><rss version="2.0"><channel><title>F</title>{body}</channel></rss>'


def test_feed_dates_and_offsets(spark):
    texts = ["Tue, 02 Jan 2024 01:30:00 +0700", "2024-01-02T01:30:00", "02 Jan 2024 01:30:00 GMT",
             "2024-01-02T01:30:00-05:00", "not a date", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", parse_feed_time("t").alias("p")).select(
        "t", "p.published_at", "p.offset_minutes",
        local_iso_with_offset("p.published_at", "p.offset_minutes").alias("iso"))
    got = {r.t: (r.published_at, r.offset_minutes, r.iso) for r in df.collect()}
    assert got["Tue, 02 Jan 2024 01:30:00 +0700"] == (T(2024, 1, 1, 18, 30), 420, "2024-01-02T01:30:00+07:00")
    assert got["2024-01-02T01:30:00"] == (T(2024, 1, 2, 1, 30), 0, "2024-01-02T01:30:00+00:00")
    assert got["02 Jan 2024 01:30:00 GMT"] == (T(2024, 1, 2, 1, 30), 0, "2024-01-02T01:30:00+00:00")
    assert got["2024-01-02T01:30:00-05:00"] == (T(2024, 1, 2, 6, 30), -300, "2024-01-02T01:30:00-05:00")
    assert got["not a date"] == (None, None, None)
    assert got[None] == (None, None, None)


def test_url_authority(spark):
    urls = ["https://WWW.Ex.com:8443/a", "https://ex.com/a b", "ex.com/a", "//host?q", None]
    got = {r.u: r.a for r in spark.createDataFrame([(u,) for u in urls], "u string")
           .select("u", url_authority("u").alias("a")).collect()}
    assert got == {"https://WWW.Ex.com:8443/a": "WWW.Ex.com:8443", "https://ex.com/a b": "ex.com",
                   "ex.com/a": "", "//host?q": "host", None: None}


def test_article_text_ignores_scripts_and_decodes_entities(spark):
    html = ("<html><nav>menu</nav><script>var a='<article>';</script><article><h1>Title</h1>"
            "<script>document.write('</p>hidden')</script><p>One &amp; two&#8217;s&nbsp;way<p>unclosed"
            "<!-- note --><style>p{}</style></article><footer>foot</footer></html>")
    pages = spark.createDataFrame([("u1", html), ("u2", "<html><p>no article</p></html>")], schemas.ARTICLE_PAGES)
    from quotemart.operators.articles import extract_article_text
    got = {r.url: r.text for r in extract_article_text(pages).collect()}
    assert got == {"u1": "Title One & two’s way unclosed", "u2": None}
