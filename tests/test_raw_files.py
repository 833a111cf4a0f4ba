"""The refresh reads the crawler's file layout the same as the raw tables."""

from __future__ import annotations

from quotemart.plans import warehouse as wp
from quotemart.session import work_folder
from quotemart.sources.tables import RawFiles, RawTables, write_raw_files
from tests.compare import _rows
from tests.conftest import tables


def test_refresh_from_files_equals_refresh_from_tables(spark):
    raw = RawTables(spark, tables("odd"))
    folder = work_folder(spark, "raw-files")
    write_raw_files(raw, folder)
    files = RawFiles(spark, folder)
    for name in ("coin_quotes", "news_articles", "coin_symbols"):
        a, b = getattr(files, name)(), raw.read(name)
        assert a.columns == b.columns
        assert _rows([tuple(r) for r in a.collect()]) == _rows([tuple(r) for r in b.collect()]), name
    as_of = "2026-04-01 00:00:00"
    from_files = wp.refresh_warehouse(files, wp.Warehouse(spark, work_folder(spark, "wh")), as_of)
    from_tables = wp.refresh_warehouse(raw, wp.Warehouse(spark, work_folder(spark, "wh")), as_of)
    assert _rows([tuple(r) for r in from_files.collect()]) == _rows([tuple(r) for r in from_tables.collect()])
