"""Explicit schemas of every raw input, staged table, dimension and fact.

Raw measures are read as text: market providers send JSON numbers that the
snapshot files keep verbatim, and malformed values must become NULL at cast
time rather than fail the read.
"""

from pyspark.sql import types as T

S, D, I, L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()
TS, DT, B = T.TimestampType(), T.DateType(), T.BooleanType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MEASURES = ["price", "fully_diluted_valuation", "total_volume", "high_24h", "low_24h",
            "circulating_supply", "total_supply", "max_supply", "ath"]

RAW_QUOTES = _struct(("symbol", S), ("name", S), *[(m, S) for m in MEASURES],
                     ("time_key", S), ("date", DT))

RAW_NEWS = _struct(("domain", S), ("title", S), ("url", S), ("content", S),
                   ("published", S), ("source", S), ("date", DT))

SYMBOLS = _struct(("coin_id", S), ("coin_name", S))

WATCH_LIST = _struct(("pos", I), ("id", S))

CATALOG_RESPONSES = _struct(("response_id", L), ("fetched_at", TS), ("body", S))

MARKET_RESPONSES = _struct(("response_id", L), ("fetched_at", TS), ("body", S))

FEED_DOCUMENTS = _struct(("fetch_id", L), ("feed_url", S), ("fetched_at", TS), ("body", S))

ARTICLE_PAGES = _struct(("url", S), ("html", S))

STAGED_QUOTES = _struct(("coin_id", S), ("name", S), ("symbol", S), ("price", D),
                        ("market_cap", D), ("volume", D), ("high_24h", D), ("low_24h", D),
                        ("circulating_supply", D), ("total_supply", D), ("max_supply", D),
                        ("ath", D), ("timestamp", TS), ("date", DT))

STAGED_NEWS = _struct(("coin_id", S), ("title", S), ("source", S), ("published_at", TS),
                      ("date", DT))

DIM_COIN = _struct(("coin_sk", I), ("coin_id", S), ("name", S), ("symbol", S),
                   ("start_date", TS), ("end_date", TS), ("is_active", B))

DIM_DATE = _struct(("date", DT), ("date_sk", I), ("day", I), ("month", I), ("year", I),
                   ("quarter", I), ("weekday", S))

DIM_SOURCE = _struct(("source_sk", I), ("source", S))

FACT_MARKET = _struct(("date_sk", I), ("coin_sk", I), ("price", D), ("volume", D),
                      ("market_cap", D))

FACT_NEWS_DAILY = _struct(("date_sk", I), ("coin_sk", I), ("source_sk", I), ("news_count", L))

FACT_NEWS_INSTANT = _struct(("date_sk", I), ("coin_sk", I), ("source_sk", I),
                            ("published_at", TS), ("news_count", L))

LATEST_QUOTE = _struct(("coin_id", S), ("name", S), ("price", D), ("market_cap", D), ("volume", D),
                       ("timestamp", TS))

# Staged quotes kept by a stream: also partitioned by UTC hour, so a late file
# rewrites only the hours it touches.
STREAM_STAGED_QUOTES = T.StructType(STAGED_QUOTES.fields + [T.StructField("hour", I, True)])

HOURLY_HEADLINES = _struct(("window_start", TS), ("window_end", TS), ("coin_id", S), ("headlines", L),
                           ("date", DT))

QUOTE_WINDOWS = _struct(("coin_id", S), ("window_start", TS), ("window_end", TS), ("quotes", L),
                        ("min_price", D), ("max_price", D), ("date", DT))

# Columns of a raw quote row as the snapshot collector writes it.
SNAPSHOT_QUOTES = _struct(("symbol", S), ("name", S), *[(m, D) for m in MEASURES],
                          ("time_key", S))
