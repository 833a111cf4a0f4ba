"""Coins whose daily price changes follow each other.

Joining every coin with every other one by date would shuffle a row per pair and
day.  Instead coins are dealt into blocks, and each pair of blocks is compared in
one task with a few matrix products; it returns only the closest partners of each
coin.  A task holds two blocks of at most about ``BLOCK_COINS`` coins, each with
one number per day.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemart.operators.analytics import DAILY_PRICE_CHANGE_SQL, daily_price_change

#: Coins of one block on average.
BLOCK_COINS = 500


def _matrix(coins: list[dict], steps: dict) -> tuple[np.ndarray, np.ndarray]:
    """Changes less each coin's median, which single leaps do not move, with 0 where it has none, and where it has one; a column per step."""
    values, known = np.zeros((len(coins), len(steps))), np.zeros((len(coins), len(steps)))
    for i, coin in enumerate(coins):
        at = [steps[s["date"], s["prev_date"]] for s in coin["steps"]]
        changes = np.array([s["change"] for s in coin["steps"]])
        values[i, at], known[i, at] = changes - np.median(changes), 1
    return values, known


def _correlation(x: np.ndarray, y: np.ndarray) -> float:
    """Correlation of two series, or NaN if one of them never changes."""
    if x.min() == x.max() or y.min() == y.max():
        return np.nan
    x, y = x - x.mean(), y - y.mean()
    return (x @ y) / np.sqrt((x @ x) * (y @ y))


def _closest(min_days: int, partners: int):
    schema = pa.schema([("coin_id", pa.string()), ("partner_id", pa.string()), ("correlation", pa.float64()), ("days", pa.int64())])

    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        coins = [r for r in rows if not r["is_partner"]]
        # In the order of their ids, which a stable sort keeps among equal correlations.
        others = sorted((r for r in rows if r["is_partner"]), key=lambda r: r["coin_id"])
        if not coins or not others:
            return schema.empty_table()
        steps = {s: i for i, s in enumerate(sorted({(s["date"], s["prev_date"]) for r in rows for s in r["steps"]}))}
        (x, in_x), (y, in_y) = _matrix(coins, steps), _matrix(others, steps)
        days = in_x @ in_y.T
        sum_x, sum_y, squares_x, squares_y = x @ in_y.T, in_x @ y.T, days * (x**2 @ in_y.T), days * (in_x @ (y**2).T)
        spread_x, spread_y = squares_x - sum_x**2, squares_y - sum_y**2
        same = np.array([r["coin_id"] for r in coins])[:, None] == np.array([r["coin_id"] for r in others])[None, :]
        enough = (days >= min_days) & ~same
        with np.errstate(divide="ignore", invalid="ignore"):
            related = (days * (x @ y.T) - sum_x * sum_y) / np.sqrt(spread_x * spread_y)
        # Sums lose digits where changes hardly vary; those pairs are computed one by one.
        for i, j in np.argwhere(enough & ((spread_x <= 1e-6 * squares_x) | (spread_y <= 1e-6 * squares_y))):
            shared = (in_x[i] > 0) & (in_y[j] > 0)
            related[i, j] = _correlation(x[i, shared], y[j, shared])
        counts = enough & ~np.isnan(related)
        related = np.round(np.clip(related, -1, 1), 6) + 0.0
        out = []
        for i, coin in enumerate(coins):
            order = np.argsort(np.where(counts[i], -related[i], np.inf), kind="stable")[:partners]
            out += [(coin["coin_id"], others[j]["coin_id"], float(related[i, j]), int(days[i, j])) for j in order if counts[i, j]]
        return pa.Table.from_pylist([dict(zip(schema.names, r)) for r in out], schema=schema)

    return run


def coins_moving_together(staged_quotes: DataFrame, min_days: int = 10, partners: int = 10) -> DataFrame:
    """The coins whose daily price changes correlate most with each coin's own, best first.

    Two coins are compared over the dates on which both changed since the same
    earlier date; pairs with fewer than ``min_days`` such dates, or with a coin
    that changed by the same ratio on all of them, do not count.
    """
    changes = (daily_price_change(staged_quotes)
               .where(F.col("change").isNotNull() & (F.abs("change") < float("inf"))))
    coins = (changes.groupBy("coin_id").agg(F.collect_list(F.struct("date", "prev_date", "change")).alias("steps"))
             .checkpoint(eager=True))
    blocks = 1 + coins.count() // BLOCK_COINS
    dealt = (coins.withColumn("_block", F.pmod(F.xxhash64("coin_id"), F.lit(blocks)))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>"))))
    own = dealt.select(F.col("_block").alias("a"), F.col("_other").alias("b"), F.lit(False).alias("is_partner"), "coin_id", "steps")
    partner = dealt.select(F.col("_other").alias("a"), F.col("_block").alias("b"), F.lit(True).alias("is_partner"), "coin_id", "steps")
    found = (own.unionByName(partner).groupBy("a", "b")
             .applyInArrow(_closest(min_days, partners), "coin_id string, partner_id string, correlation double, days long"))
    best = Window.partitionBy("coin_id").orderBy(F.desc("correlation"), "partner_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= partners)
            .select("coin_id", "rank", "partner_id", "correlation", "days"))


# Reference SQL (DuckDB): every pair of coins joined by date.

COINS_MOVING_TOGETHER_SQL = f"""
WITH c AS MATERIALIZED (SELECT coin_id, date, prev_date, change FROM ({DAILY_PRICE_CHANGE_SQL}) d WHERE change IS NOT NULL AND isfinite(change)),
pairs AS (
  SELECT a.coin_id, b.coin_id AS partner_id, round(corr(a.change, b.change), 6) AS correlation, count(*) AS days
  FROM c a JOIN c b ON b.date = a.date AND b.prev_date = a.prev_date AND b.coin_id <> a.coin_id
  GROUP BY 1, 2
  HAVING count(*) >= 10 AND min(a.change) < max(a.change) AND min(b.change) < max(b.change))
SELECT coin_id, CAST(row_number() OVER (PARTITION BY coin_id ORDER BY correlation DESC, partner_id) AS INT) AS rank,
       partner_id, correlation, days
FROM pairs QUALIFY rank <= 10
"""
