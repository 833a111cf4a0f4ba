"""Reports from a refreshed warehouse equal the reports computed from raw rows."""

from __future__ import annotations

from quotemart import jobs
from quotemart.plans import reports
from quotemart.plans import warehouse as wp
from quotemart.session import work_folder
from quotemart.sources.tables import RawTables
from tests.compare import _rows
from tests.conftest import tables


def test_reports_from_the_warehouse_match_raw_jobs(spark):
    folder = tables("odd")
    wh = wp.Warehouse(spark, work_folder(spark, "reports"))
    wp.refresh_warehouse(RawTables(spark, folder), wh, jobs.REPORT_AS_OF)
    written = reports.write_reports(wh)
    for name in ("daily_ohlc", "top_coins_by_headlines", "news_lost_in_joins", "coin_news_volume_anomalies"):
        assert name in written
        got = spark.read.parquet(wh.path(f"reports/{name}"))
        expected = getattr(jobs, f"{name}_job")(spark, folder)
        assert got.columns == expected.columns
        assert _rows([tuple(r) for r in got.collect()]) == _rows([tuple(r) for r in expected.collect()]), name
