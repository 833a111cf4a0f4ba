"""Ordered scans over each key's sequence without one task per key.

A window partitioned by a coin sorts that coin's whole history in one task,
and one ticker can hold a large share of all quotes.  These helpers split
each key's sequence into time buckets (an hour by default): neighbours and
running maxima are found with windows inside a (key, bucket), and a summary
with one row per (key, bucket) carries the value across bucket edges.  The
summary is small (keys x buckets) and the row side is never regrouped by key
alone.  ``order_col`` must be unique within a key.

Each scan reads its input twice (rows and summary), so :func:`runs`
checkpoints its narrowed input and the marked rows: upstream work runs once
and lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemart.session import checkpoint_root

BUCKET = "hour"


def _bucket(order_col: str, unit: str) -> Column:
    return F.date_trunc(unit, F.col(order_col))


def neighbour(df: DataFrame, keys: list[str], order_col: str, value_cols: list[str],
              out_col: str, direction: str = "previous", unit: str = BUCKET) -> DataFrame:
    """Adds ``out_col``: a struct of ``value_cols`` of the previous (or next) row of the key.

    NULL when the row has no such neighbour.
    """
    values = F.struct(*value_cols)
    part = [*keys, "_bucket"]
    rows = df.withColumn("_bucket", _bucket(order_col, unit))
    in_bucket = Window.partitionBy(*part).orderBy(order_col)
    across = Window.partitionBy(*keys).orderBy("_bucket")
    if direction == "previous":
        rows = rows.withColumn("_near", F.lag(values).over(in_bucket))
        edge = (rows.groupBy(*part).agg(F.max_by(values, order_col).alias("_edge"))
                .withColumn("_outer", F.lag("_edge").over(across)))
    else:
        rows = rows.withColumn("_near", F.lead(values).over(in_bucket))
        edge = (rows.groupBy(*part).agg(F.min_by(values, order_col).alias("_edge"))
                .withColumn("_outer", F.lead("_edge").over(across)))
    return (rows.join(edge.select(*part, "_outer"), part)
            .withColumn(out_col, F.coalesce("_near", "_outer"))
            .drop("_near", "_outer", "_bucket"))


def running_max(df: DataFrame, keys: list[str], order_col: str, value_col: str, out_col: str,
                unit: str = BUCKET) -> DataFrame:
    """Adds ``out_col``: the maximum of ``value_col`` over the key's rows up to this one."""
    part = [*keys, "_bucket"]
    rows = df.withColumn("_bucket", _bucket(order_col, unit))
    upto = (Window.partitionBy(*part).orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = (Window.partitionBy(*keys).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_near", F.max(value_col).over(upto))
    edge = (rows.groupBy(*part).agg(F.max(value_col).alias("_edge"))
            .withColumn("_outer", F.max("_edge").over(before)))
    return (rows.join(edge.select(*part, "_outer"), part)
            .withColumn(out_col, F.greatest("_near", "_outer"))
            .drop("_near", "_outer", "_bucket"))


def runs(df: DataFrame, keys: list[str], order_col: str, value_col: str, same,
         carry: list[str] | None = None) -> DataFrame:
    """Maximal runs of consecutive rows of a key whose values are ``same``.

    ``same(previous, current)`` compares two value columns.  One row per run:
    the keys, ``start`` and ``end`` (first and last ``order_col``), ``length``,
    and ``value_col`` plus ``carry`` columns from the run's first row.
    """
    carry = carry or []
    checkpoint_root(df.sparkSession)
    df = df.select(*keys, order_col, value_col, *carry).checkpoint(eager=True)
    marked = neighbour(df, keys, order_col, [value_col], "_prev")
    is_start = F.col("_prev").isNull() | ~same(F.col("_prev")[value_col], F.col(value_col))
    marked = marked.withColumn("_start_at", F.when(is_start, F.col(order_col))).checkpoint(eager=True)
    keyed = running_max(marked, keys, order_col, "_start_at", "start")
    first = F.struct(*[value_col, *carry])
    return (keyed.groupBy(*keys, "start")
            .agg(F.max(order_col).alias("end"), F.count(F.lit(1)).alias("length"),
                 F.min_by(first, order_col).alias("_first"))
            .select(*keys, "start", "end", "length",
                    *[F.col(f"_first.{c}").alias(c) for c in [value_col, *carry]]))
