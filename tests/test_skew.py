"""A hot ticker: runs crossing bucket edges, against the reference SQL.

One made-up ticker holds a third of all rows, quoted every 10 minutes for
two days; its prices and names repeat in runs that cross hour boundaries and
midnight.  Other tickers are quoted hourly.
"""

from __future__ import annotations

import datetime as dt

import duckdb
import pandas as pd

from quotemart import schemas
from quotemart.operators import analytics, history, staging
from tests.compare import assert_same


def _rows():
    start = dt.datetime(2024, 3, 30, 22, 0)
    rows = []
    for i in range(288):
        t = start + dt.timedelta(minutes=10 * i)
        price = str(100 + (i // 7) % 3)            # runs of 7 quotes cross hour edges
        name = "Vexium" if (i // 13) % 2 == 0 else "Wrapped Vexium"
        if i % 50 == 49:
            price = "NaN"
        rows.append(("VEX", name, price, "1", "1", None, None, None, None, None, None,
                     t.isoformat(), t.date()))
    for c in range(12):
        for h in range(48):
            t = start + dt.timedelta(hours=h)
            rows.append((f"c{c}", f"Coin {c}", str(1 + (h // 5) % 2), "1", "1", None, None, None, None,
                         None, None, t.isoformat(), t.date()))
    return rows


def _duck(rows):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    frame = pd.DataFrame(rows, columns=schemas.RAW_QUOTES.names)
    con.register("coin_quotes_frame", frame)
    con.execute("CREATE VIEW coin_quotes AS SELECT * FROM coin_quotes_frame")
    return con


def test_runs_across_bucket_edges_match_sql(spark):
    rows = _rows()
    raw = spark.createDataFrame(rows, schemas.RAW_QUOTES).repartition(5)
    con = _duck(rows)
    staged = staging.stage_quotes(raw)
    assert_same(analytics.stale_prices(staged), con, analytics.STALE_PRICES_SQL)
    assert_same(history.scd2_dim_coin(staged), con, history.SCD2_DIM_COIN_SQL)
