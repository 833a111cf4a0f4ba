"""From fetched payloads to a warehouse and back to the payloads."""

from __future__ import annotations

import json

import duckdb

from quotemart.plans import collect
from quotemart.plans.warehouse import Warehouse
from quotemart.session import work_folder
from quotemart.sources.tables import RawTables
from tests.conftest import tables


def test_refresh_from_payloads_repeats_itself(spark):
    raw, folder = RawTables(spark, tables("sf0.001")), work_folder(spark, "raw")
    wh = Warehouse(spark, work_folder(spark, "warehouse"))
    first = sorted(map(repr, collect.refresh_from_payloads(raw, folder, wh, "2026-04-01 00:00:00").collect()))
    snapshots = collect.read_snapshots(spark, f"{folder}/coins").count()
    again = collect.refresh_from_payloads(raw, folder, wh, "2026-04-01 00:00:00").collect()
    assert sorted(map(repr, again)) == first and first
    assert collect.read_snapshots(spark, f"{folder}/coins").count() == snapshots

    responses = duckdb.sql(f"SELECT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE), body FROM '{tables('sf0.001')}/market_responses.parquet'").fetchall()
    fetched = set()
    for day, body in responses:
        try:
            elements = json.loads(body)
        except ValueError:
            continue
        if isinstance(elements, list):
            fetched |= {(day, (x["symbol"] or "").strip().lower(), x["current_price"]) for x in elements if x["current_price"] is not None}
    assert {(r.date, r.coin_id, r.price) for r in again} <= fetched
