"""Parsers on hand-written inputs that real feeds and providers send now and then; all are made up for the test."""

import datetime as dt

from quotemart.functions.html import article_text
from quotemart.functions.numbers import to_double
from quotemart.functions.time import parse_feed_time, parse_instant, parse_local_time
from quotemart.operators.aliases import connected_ids
from quotemart.operators.payloads import catalog_changes, parse_asset_catalog, parse_market_payload, watch_list_coverage

AT = dt.datetime(2026, 3, 1)


def responses(spark, bodies):
    return spark.createDataFrame([(i, AT + dt.timedelta(days=i), b) for i, b in enumerate(bodies)],
                                 "response_id long, fetched_at timestamp, body string")


def asset(name):
    return f'{{"id":"{name}","symbol":"{name}","name":"{name}"}}'


def test_only_whole_json_arrays_count(spark):
    bodies = [f"\n\t[{asset('a')}]", f"[{asset('b')}]<html>", asset("c"), f"[{asset('d')}", "[]", "", None, f"[{asset('e')}] "]
    assert {r.id for r in parse_asset_catalog(responses(spark, bodies)).collect()} == {"a", "e"}


def test_an_empty_catalogue_removes_its_assets(spark):
    catalogues = responses(spark, [f"[{asset('a')}]", "[]", f"[{asset('a')}]", "[]"])
    assert sorted((r.response_id, r.id, r.change) for r in catalog_changes(catalogues).collect()) == [(1, "a", "removed"), (2, "a", "added"), (3, "a", "removed")]
    watched = spark.createDataFrame([(1, "a")], "pos int, id string")
    assert [r.listed for r in watch_list_coverage(watched, catalogues).collect()] == [False]


def test_tags_with_quoted_brackets(spark):
    pages = spark.createDataFrame([('<article><p><img alt="a > b">text<b title=it\'s>!</b></p></article>',)], "html string")
    assert pages.select(article_text("html")).first()[0] == "text !"


def test_only_whole_times_and_numbers_parse(spark):
    rows = spark.createDataFrame([(x,) for x in ["10:30", "2026", "2026-03-01", "2026-03-01T10:30:00", "2026-03-01 10:30", "2026-03-01T10:30:00+02:00", "12d", "1.5e3", "NaN", ""]], "t string")
    got = {r.t: r for r in rows.select("t", parse_local_time("t").isNotNull().alias("local"), parse_instant("t").isNotNull().alias("instant"),
                                       to_double("t").isNotNull().alias("number")).collect()}
    assert {t for t, r in got.items() if r.local} == {"2026-03-01T10:30:00", "2026-03-01 10:30"}
    assert {t for t, r in got.items() if r.instant} == {"2026-03-01T10:30:00+02:00"}
    assert {t for t, r in got.items() if r.number} == {"2026", "1.5e3", "NaN"}


def test_a_long_chain_of_aliases_is_one_group(spark):
    links = spark.createDataFrame([(f"id{i:04}", f"hub{i + k}") for i in range(250) for k in (0, 1)] + [("other", "alone")], "id string, hub string")
    groups = {r.id: r.group_id for r in connected_ids(links, links.select("id")).collect()}
    assert groups.pop("other") == "other" and len(groups) == 250 and set(groups.values()) == {"id0000"}


def test_times_without_seconds(spark):
    texts = {"2026-03-01T10:30Z": dt.datetime(2026, 3, 1, 10, 30), "2026-03-01 10:30+02:00": dt.datetime(2026, 3, 1, 8, 30),
             "2026-03-01T10:30:05Z": dt.datetime(2026, 3, 1, 10, 30, 5), "2026-03-01T10Z": None, "2026-03-01T10:3Z": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_instant("t"), parse_feed_time("t")["published_at"]).collect()
    assert {r[0]: r[1] for r in rows} == texts == {r[0]: r[2] for r in rows}


def test_elements_that_are_no_objects_leave_the_others_alone(spark):
    got = sorted(parse_asset_catalog(responses(spark, [f'["x", {asset("f")}, null, [1], 5]'])).collect(), key=lambda r: r.pos)
    assert [(r.pos, r.id) for r in got] == [(1, None), (2, "f"), (3, None), (4, None), (5, None)]


def test_numbers_in_quotes(spark):
    body = '[{"id":"a","current_price":"12.5","market_cap_rank":"7","ath":"","total_volume":"1e3","low_24h":2}]'
    r = parse_market_payload(responses(spark, [body])).first()
    assert (r.current_price, r.market_cap_rank, r.ath, r.total_volume, r.low_24h) == (12.5, 7, None, 1000.0, 2.0)


def test_articles_within_articles(spark):
    pages = {"<article>a<article>b</article>c</article>d": "a b c", '<article title="a > b">text</article>x': "text",
             "<article>a<ARTICLE class='x>y'>b</ARTICLE>c": "a b c", "<article>a</article><article>b</article>": "a",
             "<article-list>no</article-list>": None, "</article><article>a</article>": "a"}
    got = spark.createDataFrame([(p,) for p in pages], "p string").select("p", article_text("p")).collect()
    assert {r[0]: r[1] for r in got} == pages
