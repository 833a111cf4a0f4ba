"""Physical plans: no nested loops, no Python on the warehouse path, pruned scans."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from quotemart import jobs
from quotemart.operators import facts, incremental, staging
from quotemart.operators.lookup import symbol_lookup
from quotemart.plans import warehouse as wp
from quotemart.session import work_folder
from quotemart.sources.tables import RawTables
from tests.conftest import tables


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_tagging_is_an_equi_join_without_python(spark):
    raw = RawTables(spark, tables("sf0.01"))
    p = plan(staging.stage_news(raw.news_articles(), symbol_lookup(raw.coin_symbols())))
    assert "BroadcastHashJoin" in p
    for bad in ("CartesianProduct", "NestedLoopJoin", "EvalPython"):
        assert bad not in p


def test_warehouse_plans_stay_in_the_jvm(spark):
    folder = tables("sf0.01")
    for job in (jobs.fact_market_job, jobs.fact_news_instant_job, jobs.dim_coin_job, jobs.dim_date_job,
                jobs.stage_market_job, jobs.refresh_warehouse_job):
        p = plan(job(spark, folder))
        assert "EvalPython" not in p and "CartesianProduct" not in p, job.__name__


def test_staging_scans_read_only_needed_columns(spark):
    raw = RawTables(spark, tables("sf0.01"))
    p = plan(staging.stage_quotes(raw.coin_quotes()))
    assert "ReadSchema: struct<symbol:string,name:string,price:string" in p
    assert "date:date" not in p.split("ReadSchema:")[1].split("\n")[0]
    assert "WindowGroupLimit" in p
    p = plan(jobs.late_news_job(spark, tables("sf0.01")))
    assert "ReadSchema: struct<url:string,published:string,date:date>" in p


def test_market_increment_prunes_staged_days(spark):
    q = staging.stage_quotes(RawTables(spark, tables("sf0.01")).coin_quotes())
    wh = wp.Warehouse(spark, work_folder(spark, "plan-test"))
    wh.overwrite("staged/quotes", q)
    increment = incremental.market_increment(
        wh.read("staged/quotes"), dt.date(2026, 3, 15),
        spark.createDataFrame([], "coin_sk int, coin_id string, is_active boolean"),
        spark.createDataFrame([], "date date, date_sk int"))
    p = plan(increment.select(*facts.FACT_MARKET_COLUMNS))
    assert "PartitionFilters: [isnotnull(date" in p and "(date#" in p and "> 2026-03-15" in p
