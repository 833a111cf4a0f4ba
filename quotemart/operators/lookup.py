"""The ticker-to-name lookup used to find coins in headlines.

It arrives as a headerless two-column CSV of ticker and name.  Tickers and
names are lower-cased and trimmed, and each ticker keeps one name, the
smallest non-empty one; its other names are lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemart.functions.text import non_empty, norm_key


def symbol_lookup(symbols: DataFrame) -> DataFrame:
    """One name per ticker: the smallest non-empty normalised name, NULL if none.

    Other names of the same ticker are dropped.
    """
    return (symbols
            .select(norm_key("coin_id").alias("coin_id"), norm_key("coin_name").alias("coin_name"))
            .where(F.col("coin_id").isNotNull())
            .groupBy("coin_id")
            .agg(F.min(non_empty("coin_name")).alias("coin_name")))


SYMBOL_LOOKUP_SQL = """
SELECT coin_id, min(CASE WHEN coin_name <> '' THEN coin_name END) AS coin_name
FROM (SELECT lower(trim(coin_id, ' ')) AS coin_id, lower(trim(coin_name, ' ')) AS coin_name
      FROM coin_symbols) s
WHERE coin_id IS NOT NULL
GROUP BY coin_id
"""
