"""Versions of a warehouse: complete or absent, unchanged once published, and updated in place."""

from __future__ import annotations

import duckdb
import pytest

from quotemart import jobs
from quotemart.operators import dimensions, facts
from quotemart.plans import incremental as inc
from quotemart.plans import warehouse as wp
from quotemart.session import work_folder
from quotemart.sources.tables import RawTables
from tests.conftest import tables

AS_OF = "2026-04-01 00:00:00"


def contents(wh):
    """Rows of every table of a version."""
    return {t: sorted(map(repr, wh.read(t).collect())) for t in wp.TABLE_SCHEMAS if wh.exists(t)}


def in_duckdb(folder, until=None):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("coin_quotes", "news_articles", "coin_symbols"):
        crawled = f"WHERE date <= DATE '{until}'" if until and name != "coin_symbols" else ""
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet' {crawled}")
    return con


MARKET = f"""SELECT c.coin_id, d.date, f.price, f.volume, f.market_cap FROM ({facts.FACT_MARKET_SQL}) f
             JOIN ({dimensions.DIM_COIN_SQL}) c USING (coin_sk) JOIN ({dimensions.DIM_DATE_SQL}) d USING (date_sk)"""
NEWS = f"""SELECT c.coin_id, d.date, f.published_at, f.news_count FROM ({facts.FACT_NEWS_INSTANT_SQL}) f
           JOIN ({dimensions.DIM_COIN_SQL}) c USING (coin_sk) JOIN ({dimensions.DIM_DATE_SQL}) d USING (date_sk)"""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_update_appends_what_is_newer(spark, folder):
    """Old rows as the old files gave them, newer days and headlines as all files give them."""
    old, new = in_duckdb(tables(folder), jobs.MARKET_CUTOFF), in_duckdb(tables(folder))
    market = old.sql(MARKET).fetchall()
    market += [r for r in new.sql(MARKET).fetchall() if r[1] > max(x[1] for x in market)]
    news = old.sql(NEWS).fetchall()
    news += [r for r in new.sql(NEWS).fetchall() if r[2] > max(x[2] for x in news)]
    counts = {}
    for coin, day, _, count in news:
        counts[coin, day] = counts.get((coin, day), 0) + count
    names = dict(new.sql(f"SELECT coin_id, name FROM ({dimensions.DIM_COIN_SQL})").fetchall())
    wanted = sorted(repr((r[0], names[r[0]], *r[1:], counts.get(r[:2]))) for r in market)
    got = jobs.update_existing_warehouse_job(spark, tables(folder))
    assert sorted(repr(tuple(r)) for r in got.collect()) == wanted


def test_updates_keep_keys_and_repeat_without_change(spark):
    raw, early = RawTables(spark, tables("odd")), RawTables(spark, tables("odd"), "2026-03-15")
    wh = wp.Warehouse(spark, work_folder(spark, "versions"))
    first = inc.update_warehouse(early, wh, AS_OF)
    rebuilt = wp.refresh_warehouse(early, wp.Warehouse(spark, work_folder(spark, "versions")), AS_OF)
    assert sorted(map(repr, first.collect())) == sorted(map(repr, rebuilt.collect()))
    before = wh.snapshot()
    inc.update_warehouse(raw, wh, AS_OF)
    for table, key in (("dim_coin", "coin_id"), ("dim_date", "date"), ("dim_source", "source")):
        column = table[4:] + "_sk"
        old, new = ({r[key]: r[column] for r in w.read(table).collect()} for w in (before, wh))
        assert len(new) >= len(old) and old == {k: new[k] for k in old}
    for table in ("fact_market", "fact_news_instant"):
        assert before.read(table).exceptAll(wh.read(table)).isEmpty() and wh.read(table).count() > before.read(table).count()
    daily = facts.daily_from_instant(wh.read("fact_news_instant")).select(*facts.FACT_NEWS_DAILY_COLUMNS)
    assert sorted(daily.collect()) == sorted(wh.read("fact_news_daily").select(*facts.FACT_NEWS_DAILY_COLUMNS).collect())
    after = contents(wh)
    inc.update_warehouse(raw, wh, AS_OF)
    assert contents(wh) == after


def test_interrupted_refresh_leaves_the_version_before(spark, monkeypatch):
    raw = RawTables(spark, tables("sf0.001"))
    wh = wp.Warehouse(spark, work_folder(spark, "versions"))
    wp.refresh_warehouse(RawTables(spark, tables("sf0.001"), "2026-03-15"), wh, AS_OF)
    before = contents(wh)

    def stops(*_):
        raise RuntimeError("made up for this test")

    for step in ("build_dimensions", "build_facts"):
        with monkeypatch.context() as patch:
            patch.setattr(wp, step, stops)
            with pytest.raises(RuntimeError):
                wp.refresh_warehouse(raw, wh, AS_OF)
        assert wh.version() == 1 and contents(wh) == before


def test_earlier_versions_stay_and_can_return(spark):
    wh = wp.Warehouse(spark, work_folder(spark, "versions"))
    row = spark.createDataFrame([(1, "a"), (2, None)], "source_sk int, source string")
    wh.overwrite("dim_source", row)
    held = wh.snapshot()
    wh.overwrite("dim_source", wh.read("dim_source").where("source_sk = 2"))
    wh.append("dim_source", spark.createDataFrame([(3, "c")], "source_sk int, source string"))
    assert [r[0] for r in sorted(wh.read("dim_source").collect())] == [2, 3]
    assert held.read("dim_source").count() == 2 and held.version() == 1 and list(wh.versions()) == [1, 2, 3]
    wh.make_current(1)
    assert sorted(r[0] for r in wh.read("dim_source").collect()) == [1, 2] and list(wh.versions()) == [1, 2, 3]
    wh.overwrite("dim_source", row.limit(0))
    assert wh.version() == 4 and wh.read("dim_source").count() == 0 and wh.snapshot(3).read("dim_source").count() == 2


def test_two_writers_cannot_publish_the_same_version(spark):
    folder = work_folder(spark, "versions")
    row = spark.createDataFrame([(1, "a")], "source_sk int, source string")
    with pytest.raises(Exception, match="exists"):
        with wp.Warehouse(spark, folder).changes() as slow:
            slow.overwrite("dim_source", row)
            wp.Warehouse(spark, folder).overwrite("dim_source", row)
    assert wp.Warehouse(spark, folder).version() == 1


def test_replaced_partitions(spark):
    wh = wp.Warehouse(spark, work_folder(spark, "versions"))
    frame = lambda *days: spark.createDataFrame([(d, 1, 1.0, 1.0, float(p)) for d, p in days], wp.TABLE_SCHEMAS["fact_market"])
    wh.overwrite("fact_market", frame((1, 1), (2, 1), (3, 1)))
    wh.replace_partitions("fact_market", frame((2, 2)), also=[3])
    assert sorted((r.date_sk, r.market_cap) for r in wh.read("fact_market").collect()) == [(1, 1.0), (2, 2.0)]


def test_published_history(spark):
    got = jobs.publish_warehouse_versions_job(spark, tables("sf0.001"))
    rows = got.collect()
    assert {(r.version, r.is_current) for r in rows} == {(1, False), (2, False), (3, True)}
    for version, until in enumerate(jobs.PUBLISHED_AFTER, 1):
        wanted = in_duckdb(tables("sf0.001"), until).sql(facts.REFRESH_WAREHOUSE_SQL).fetchall()
        assert sorted(repr(tuple(r)[2:]) for r in rows if r.version == version) == sorted(map(repr, wanted))
