"""Comparing a Spark result with DuckDB reference SQL over the same raw tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

RAW_TABLES = ["coin_quotes", "news_articles", "coin_symbols", "watch_list", "catalog_responses",
              "market_responses", "feed_documents", "article_pages"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 9) if abs(v) < 1e6 else float(f"{v:.12g}"))
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        return ("list", tuple(_norm(x) for x in list(v)))
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return ("ts", v.to_pydatetime().isoformat())
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            v = v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("num", float(v))
    return ("s", str(v))


def _rows(records) -> list:
    return sorted(tuple(_norm(x) for x in r) for r in records)


def spark_rows(df) -> tuple[list[str], list]:
    return df.columns, _rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> tuple[list[str], list]:
    rel = con.sql(sql)
    return rel.columns, _rows(rel.fetchall())


DUCK_TYPES = {"VARCHAR": "string", "DOUBLE": "double", "BIGINT": "bigint", "INTEGER": "int",
              "DATE": "date", "TIMESTAMP": "timestamp", "BOOLEAN": "boolean",
              "VARCHAR[]": "array<string>"}


def assert_same_types(df, con, sql: str) -> None:
    rel = con.sql(sql)
    want = [DUCK_TYPES.get(str(t), str(t)) for t in rel.types]
    got = [f.dataType.simpleString() for f in df.schema.fields]
    assert got == want, list(zip(df.columns, got, want))


def assert_same(df, con, sql: str, columns: list[str] | None = None) -> None:
    assert_same_types(df, con, sql)
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    if columns is not None:
        assert s_cols == columns
    if s_rows != d_rows:
        s_set, d_set = set(s_rows), set(d_rows)
        only_s = sorted(s_set - d_set)[:5]
        only_d = sorted(d_set - s_set)[:5]
        raise AssertionError(f"{len(s_rows)} spark rows vs {len(d_rows)} reference rows; "
                             f"only spark: {only_s}; only reference: {only_d}")
