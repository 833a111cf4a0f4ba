"""Dense surrogate keys 1..N in natural-key order.

Distinct keys are range-partitioned, sorted and checkpointed reliably; each
partition is numbered locally from its row position, and the cumulative counts
of the earlier partitions are added.  No step holds more than one range
partition, and the checkpoint keeps row positions stable across retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemart.session import checkpoint_root


def _orderings(order_by: list) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]


def assign_dense_keys(keys: DataFrame, order_by: list, key_col: str, *,
                      start: Column | int = 1,
                      partitions: int | None = None) -> tuple[DataFrame, int]:
    """Number distinct ``keys`` rows ``start, start + 1, ...`` by ``order_by``.

    ``order_by`` names columns (ascending, NULL first) or gives sort columns.
    Returns the numbered DataFrame and its row count.
    """
    orderings = _orderings(order_by)
    start_col = start if isinstance(start, Column) else F.lit(start)
    checkpoint_root(keys.sparkSession)
    parts = partitions or int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (keys.repartitionByRange(parts, *orderings)
              .sortWithinPartitions(*orderings)
              .checkpoint(eager=True)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.col("_pid").cast("long"), 33)))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    numbered = (ranged.join(F.broadcast(offsets), "_pid")
                .withColumn(key_col, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")
                                      + start_col).cast("int"))
                .drop("_pid", "_local", "_offset"))
    return numbered, ranged.count()
