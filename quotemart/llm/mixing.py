"""Interleaving sources by target weights with Pfair scheduling.

Each source's documents are cut into blocks of equal text size.  A source with
the share ``w`` of the mixture may place its block ``k`` from slot ``k / w`` on
and must place it before slot ``(k + 1) / w``; every slot takes the released
block with the earliest deadline.  At any slot each source is then less than one
block away from its share, as long as it has documents left.

Shares are exact and the schedule does not repeat, so this holds for any number
of blocks and sources.  It is worked out on the driver from the sources' weights
and sizes, in some microseconds and 20 bytes for each block.
"""

from __future__ import annotations

import heapq
import math
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemart.llm.tables import written

#: Characters of text in a block.
BLOCK_CHARS = 100_000
#: Documents that are numbered in one group.
GROUP_ROWS = 10_000

#: Slots are numbered below this.
_LAST_SLOT = 2**62


def block_slots(weights: list[float], blocks: list[int]) -> tuple[array, array, array]:
    """Source, number within the source and slot of every block, by slot.

    ``weights`` and ``blocks`` have the weight and the number of blocks of each
    source.  Sources without a positive weight follow after all others, in equal
    parts; so do those with too little weight to number their slots.
    """
    picks, numbers, slots = array("i"), array("q"), array("q")
    ratios = [w.as_integer_ratio() if 0 < w < math.inf else (0, 1) for w in weights]
    common = max((d for _, d in ratios), default=1)
    units = [n * (common // d) for n, d in ratios]
    whole = sum(units)
    weighted = [i for i, u in enumerate(units) if u and blocks[i] * whole // u < _LAST_SLOT]
    others = sorted(set(range(len(units))) - set(weighted))
    slot = 0
    for group, shares in ((weighted, units), (others, [1] * len(units))):
        first, whole, done = slot, sum(shares[i] for i in group), [0] * len(units)
        waiting, released = [(first, i) for i in group if blocks[i]], []
        while waiting or released:
            if not released:
                slot = max(slot, waiting[0][0])
            while waiting and waiting[0][0] <= slot:
                _, i = heapq.heappop(waiting)
                heapq.heappush(released, (-(-(done[i] + 1) * whole // shares[i]), i))
            _, i = heapq.heappop(released)
            picks.append(i)
            numbers.append(done[i])
            slots.append(slot)
            done[i] += 1
            slot += 1
            if done[i] < blocks[i]:
                heapq.heappush(waiting, (first + done[i] * whole // shares[i], i))
    return picks, numbers, slots


def tempered_weights(sized: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Weights that flatten the sources' sizes: each source's characters to the power ``exponent``."""
    return sized.groupBy("source").agg(F.pow(F.sum("size") + 1.0, F.lit(exponent)).alias("weight"))


def mixed_order(documents: DataFrame, weights: DataFrame | None = None, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The place of every document in the mixture.

    Returns ``id_column``, ``source``, ``block`` (number within the source),
    ``slot`` and ``place`` (characters of the source before the document);
    reading by slot and place gives the mixture.  ``weights`` has columns
    ``source`` and ``weight``; without it, sources weigh the square root of their
    size.  Every document occurs once: when a source ends, its slots stay free.
    Sources without weight follow after the others, and null is a source of its
    own.  A null text has no size.  Rows with a null id are left out, rows that
    repeat an id are placed one by one, and other columns are ignored.
    """
    sized = written(documents.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(source_column), F.lit("")).alias("source"),
                                     F.coalesce(F.length(text_column), F.lit(0)).cast("long").alias("size")).where("id is not null"), "text-sizes")
    if weights is None:
        weights = tempered_weights(sized)
    weights = weights.groupBy(F.coalesce("source", F.lit("")).alias("source")).agg(F.sum(F.col("weight").cast("double")).alias("weight"))
    totals = (sized.groupBy("source").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("chars"))
              .join(weights, "source", "left").na.fill(0.0, ["weight"]).orderBy("source").collect())
    spark = documents.sparkSession
    sources = spark.createDataFrame(pa.table({"source": pa.array([r.source for r in totals], pa.string()), "number": pa.array(range(len(totals)), pa.int32()),
                                              "groups": pa.array([-(-r.n // GROUP_ROWS) for r in totals], pa.int64())}))
    scheduled = block_slots([r.weight for r in totals], [r.chars // block_chars + 1 for r in totals])
    slots = written(spark.createDataFrame(pa.table(dict(zip(("number", "block", "slot"), map(np.asarray, scheduled))))), "mixture-slots")

    # One row per source: broadcasting them keeps a large source from being dealt to one task.
    grouped = sized.join(F.broadcast(sources), "source").withColumn("part", F.pmod(F.xxhash64("id"), "groups"))
    parts = grouped.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("source", "part", F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("source", "part").orderBy("id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (grouped.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0))).join(parts, ["source", "part"])
              .withColumn("place", F.col("start") + F.col("ahead")).withColumn("block", F.expr(f"place div {int(block_chars)}")))

    return placed.join(slots, ["number", "block"]).select(F.col("id").alias(id_column), "source", "block", "slot", "place")
