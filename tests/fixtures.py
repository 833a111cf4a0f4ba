"""A small hand-written warehouse input with the awkward rows staging must handle.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from quotemart import schemas

D = dt.date


def _quote(symbol, name, price, fdv, volume, time_key, crawl=D(2024, 3, 31)):
    return (symbol, name, price, fdv, volume, None, None, None, None, None, None, time_key, crawl)


RAW_QUOTES = [
    _quote(" AAA ", " Alpha ", "10", "1000", "5", "2024-03-31T08:00:00"),
    _quote("aaa", "Alpha", "10", "1000", "5", "2024-03-31T08:00:00"),
    _quote("aaa", "Alpha", "12", "1200", "6", "2024-03-31T20:00:00"),
    _quote("aaa", "Alpha Two", "11", "1100", "7", "2024-04-01T08:00:00", D(2024, 4, 1)),
    _quote("bbb", "Ore", "0", None, "1", "2024-03-31T08:00:00"),
    _quote("ccc", "Gamma", "-1", "1", "1", "2024-03-31T08:00:00"),
    _quote("ccc", "Gamma", None, "1", "1", "2024-03-31T09:00:00"),
    _quote("ccc", "Gamma", "x", "1", "1", "2024-03-31T10:00:00"),
    _quote(None, "Delta", "1", "1", "1", "2024-03-31T08:00:00"),
    _quote("ddd", None, "1", "1", "1", "2024-03-31T08:00:00"),
    _quote("ddd", "Delta", "1", "1", "1", "n/a"),
]

SYMBOLS = [(" AAA ", " ALPHA "), ("aaa", "zeta"), ("bbb", "Ore"), ("ccc", "Gamma")]


def _news(domain, title, published, crawl=D(2024, 4, 2)):
    return (domain, title, f"https://{domain}/x" if domain else None, "body", published,
            "https://feed.example/rss", crawl)


RAW_NEWS = [
    _news("a.example", "Alpha and Ore rise", "2024-03-31T09:00:00+00:00"),
    _news("b.example", "Alpha and Ore rise", "2024-03-31T09:00:00+00:00"),
    _news("a.example", "ALPHA dips", "2024-04-01T01:00:00+07:00"),
    _news("b.example", "More rules ahead", "2024-04-02T09:00:00+00:00"),
    _news("b.example", "Gamma lists", "2024-04-01T09:00:00+00:00"),
    _news(None, "Alpha stalls", "2024-04-01T10:00:00+00:00"),
    _news("a.example", "Quiet day", "2024-04-01T11:00:00+00:00"),
    _news("a.example", "Alpha undated", None),
    _news("a.example", None, "2024-04-01T12:00:00+00:00"),
]


def frames(spark):
    """(raw quotes, raw news, symbols) DataFrames of the fixture."""
    return (spark.createDataFrame(RAW_QUOTES, schemas.RAW_QUOTES),
            spark.createDataFrame(RAW_NEWS, schemas.RAW_NEWS),
            spark.createDataFrame(SYMBOLS, schemas.SYMBOLS))
