"""Shards of nearly equal bytes from groups of equal texts, by Karmarkar-Karp differencing.

Equal texts stay together, so a group is indivisible.  Differencing works on
*partial partitions*: a few sets of groups, one for each shard, with their sums.
The two whose sums spread most are combined again and again, the largest sum of
one with the smallest of the other, until one partition is left.

Spark sums the bytes of every group.  Groups above a small share of all bytes
enter the differencing one by one, of which there can only be a few thousand; the
others enter in bundles dealt by hash, each about as small as that share.  So what
the differencing sees has a fixed bound, whatever the size of the input.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemart.llm.tables import written

#: Bundles per shard.  With ``s`` shards, at most ``2 * s * BUNDLES`` sums reach the driver.
BUNDLES = 1000
_GROUP = ["text_hash", "text_crc32", "size"]


def differenced(sizes: list[int], shards: int) -> list[int]:
    """The shard of every size, by Karmarkar-Karp differencing.

    A partial partition holds ``shards`` (sum, members) in descending order of
    the sums; members form a tree of pairs, so that combining takes no copying.
    """
    partitions = [(-size, i, [(size, i)] + [(0, None)] * (shards - 1)) for i, size in enumerate(sizes)]
    heapq.heapify(partitions)
    for number in range(len(sizes), 2 * len(sizes) - 1):
        _, _, first = heapq.heappop(partitions)
        _, _, second = heapq.heappop(partitions)
        joined = sorted(((a + b, x if y is None else y if x is None else (x, y))
                         for (a, x), (b, y) in zip(first, reversed(second))), key=lambda entry: -entry[0])
        heapq.heappush(partitions, (joined[-1][0] - joined[0][0], number, joined))
    place = [0] * len(sizes)
    for shard, (_, members) in enumerate(partitions[0][2] if partitions else []):
        open_members = [members]
        while open_members:
            member = open_members.pop()
            if isinstance(member, tuple):
                open_members += member
            elif member is not None:
                place[member] = shard
    return place


def balanced_shards(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shards: int = 8) -> DataFrame:
    """Every document with its shard; shards have nearly equal bytes and equal texts share one.

    Returns ``id_column``, ``size`` (UTF-8 bytes of the text plus 1),
    ``text_crc32``, ``shard`` from 0 and ``slot``, which numbers the rows of a
    shard from 0 without gaps.  A null text counts as empty.  All rows are
    placed, also those without an id or with a repeated one.  Other columns are
    ignored; an empty table gives an empty result.  A group larger than a
    shard's share fills a shard alone.
    """
    spark = documents.sparkSession
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = written(documents.select(
        F.col(id_column).alias("id"), (F.octet_length(text) + F.lit(1).cast("long")).alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"), F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")), "shard-rows")

    bundles = shards * BUNDLES
    total = rows.agg(F.sum("size")).first()[0] or 0
    large = F.col("bytes") * F.lit(bundles).cast("decimal(10)") >= F.lit(total)
    items = (rows.groupBy(*_GROUP).agg(F.sum("size").alias("bytes"))
             .select(F.when(~large, F.expr(f"pmod(text_hash, {bundles})")).alias("bundle"),
                     *(F.when(large, F.col(x)).alias(x) for x in _GROUP), "bytes")
             .groupBy("bundle", *_GROUP).agg(F.sum("bytes").alias("bytes"))
             .orderBy("bundle", *_GROUP).collect())
    placed = list(zip(items, differenced([x.bytes for x in items], shards)))
    of_group = spark.createDataFrame([(x.text_hash, x.text_crc32, x.size, s) for x, s in placed if x.bundle is None],
                                     "text_hash long, text_crc32 long, size long, group_shard int")
    of_bundle = spark.createDataFrame([(x.bundle, s) for x, s in placed if x.bundle is not None], "bundle long, bundle_shard int")
    rows = (rows.withColumn("bundle", F.expr(f"pmod(text_hash, {bundles})"))
            .join(F.broadcast(of_group), _GROUP, "left").join(F.broadcast(of_bundle), "bundle", "left")
            .withColumn("shard", F.coalesce("group_shard", "bundle_shard")))
    return (_with_slots(rows)
            .select(F.col("id").alias(id_column), "size", "text_crc32", "shard", "slot"))


def _with_slots(rows: DataFrame) -> DataFrame:
    """Rows of a shard numbered from 0: first those of the first part, then those of the next."""
    counts = rows.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("rows"))
    before = counts.select("shard", "part", (F.sum("rows").over(Window.partitionBy("shard").orderBy("part")) - F.col("rows")).alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("place"))
    return rows.withColumn("within", within).join(before, ["shard", "part"]).withColumn("slot", F.col("before") + F.col("within") - 1)
