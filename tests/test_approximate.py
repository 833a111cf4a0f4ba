"""Approximate jobs within their error bounds, alias groups and near duplicates."""

from __future__ import annotations

import itertools
import math
import os
import re
import unicodedata

import pytest

from quotemart import jobs
from quotemart.operators import payloads, sketches
from tests.compare import duck
from tests.conftest import tables

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(tables(f))]


def _within(est, exact):
    return est == exact if exact < 10 else abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_coins_per_source_within_bounds(spark, folder):
    exact = {(r[0], r[1]): r[2] for r in duck(tables(folder)).sql(
        sketches.EXACT_DISTINCT_COINS_PER_SOURCE_SQL).fetchall()}
    got = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_coins_per_source_job(spark, tables(folder)).collect()}
    assert got.keys() == exact.keys()
    assert all(_within(got[k], exact[k]) for k in exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_headlines_within_bounds(spark, folder):
    exact = dict(duck(tables(folder)).sql(sketches.EXACT_DISTINCT_HEADLINES_SQL).fetchall())
    got = {r[0]: r[1] for r in jobs.approx_distinct_headlines_job(spark, tables(folder)).collect()}
    assert got.keys() == exact.keys()
    assert all(_within(got[k], exact[k]) for k in exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_price_quantiles_are_group_prices_near_their_rank(spark, folder):
    groups = {(r[0], r[1]): r[2] for r in duck(tables(folder)).sql(sketches.SORTED_DAILY_PRICES_SQL).fetchall()}
    got = jobs.approx_daily_price_quantiles_job(spark, tables(folder)).collect()
    assert {(r["coin_id"], r["date"]) for r in got} == groups.keys()
    for r in got:
        prices = groups[(r["coin_id"], r["date"])]
        n = len(prices)
        assert r["quotes"] == n
        for value, p in ((r["p50"], 0.5), (r["p90"], 0.9)):
            target, slack = math.ceil(p * n), max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(prices) if v == value]
            assert ranks and min(abs(i - target) for i in ranks) <= slack


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters_meet_the_bounds(spark, folder):
    rows = duck(tables(folder)).sql(sketches.EXACT_COIN_HEADLINES_SQL).fetchall()
    exact = {r[0]: r[1] for r in rows}
    total = rows[0][2]
    got = {r[0]: r[1] for r in jobs.approx_heavy_hitter_coins_job(spark, tables(folder)).collect()}
    assert {c for c, n in exact.items() if n >= 0.01 * total} <= got.keys()
    assert all(exact[c] >= 0.005 * total and abs(got[c] - exact[c]) <= 0.005 * total for c in got)


def _union_find_groups(elements):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    hubs = {}
    for eid, symbol, name in elements:
        find(eid)
        for hub in (("s", symbol.strip(" ").lower()) if symbol is not None else None,
                    ("n", name.strip(" ").lower()) if name is not None else None):
            if hub is None:
                continue
            if hub in hubs:
                a, b = find(hubs[hub]), find(eid)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                hubs[hub] = eid
    members = {}
    for x in parent:
        members.setdefault(find(x), []).append(x)
    return {x: (min(m, key=lambda s: s.encode()), len(m)) for m in members.values() for x in m}


@pytest.mark.parametrize("folder", FOLDERS)
def test_alias_groups_match_union_find(spark, folder):
    elements = duck(tables(folder)).sql(
        f"SELECT id, symbol, name FROM ({payloads.PARSE_MARKET_PAYLOAD_SQL}) p WHERE id IS NOT NULL").fetchall()
    expected = _union_find_groups(elements)
    got = {r["id"]: (r["group_id"], r["group_size"]) for r in jobs.coin_alias_groups_job(spark, tables(folder)).collect()}
    assert got == expected
    assert any(size > 1 for _, size in expected.values())


def _normalize(title):
    chars = [c if (c.isalpha() or unicodedata.category(c) == "Nd") else " " for c in title.lower()]
    return re.sub(" +", " ", "".join(chars)).strip(" ")


@pytest.mark.parametrize("folder", FOLDERS)
def test_near_duplicates_match_all_pairs(spark, folder):
    titles = [r[0] for r in duck(tables(folder)).sql(
        "SELECT title FROM news_articles WHERE title IS NOT NULL").fetchall()]
    heads = {}
    for t in titles:
        h = _normalize(t)
        words = set(h.split(" ")) - {""}
        if len(words) >= 3:
            heads[h] = words
    expected = {}
    for a, b in itertools.combinations(sorted(heads), 2):
        j = len(heads[a] & heads[b]) / len(heads[a] | heads[b])
        if j >= 0.9:
            expected[(a, b)] = j
    got = {(r[0], r[1]): r[2] for r in jobs.near_duplicate_headlines_job(spark, tables(folder)).collect()}
    assert set(got) == set(expected)
    assert all(abs(got[k] - expected[k]) < 1e-12 for k in got)


def test_small_groups_are_exact_and_large_ones_close(spark):
    from quotemart.operators.sketches import approx_distinct

    small = [(g, v) for g in range(200) for v in range(g % 10 + 1)]
    large = [(1000, v) for v in range(20000)]
    df = spark.createDataFrame(small + large + [(None, 1), (None, 2)], "g int, v int")
    got = {r.g: r.n for r in approx_distinct(df, ["g"], "v", "n").collect()}
    assert all(got[g] == g % 10 + 1 for g in range(200))
    assert got[None] == 2 and abs(got[1000] - 20000) <= 0.05 * 20000
    assert df.select("g").distinct().count() == len(got)
