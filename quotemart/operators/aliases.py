"""Provider asset ids linked through shared tickers or names.

Every lower-cased, trimmed symbol and name links the ids listed with it to the
smallest of them; the groups are the connected components of these links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemart.functions.text import norm_key
from quotemart.operators.components import connected_components


def alias_links(market_elements: DataFrame) -> DataFrame:
    """Distinct (id, hub) links from parsed market elements with an id."""
    rows = market_elements.where(F.col("id").isNotNull())
    by_symbol = rows.select("id", F.concat(F.lit("s:"), norm_key("symbol")).alias("hub"))
    by_name = rows.select("id", F.concat(F.lit("n:"), norm_key("name")).alias("hub"))
    return by_symbol.unionByName(by_name).where(F.col("hub").isNotNull()).distinct()


def connected_ids(links: DataFrame, ids: DataFrame) -> DataFrame:
    """``id`` and ``group_id`` (smallest id of its component) for every id."""
    hubs = links.groupBy("hub").agg(F.min("id").alias("first"))
    groups = connected_components(links.join(hubs, "hub"), "id", "first")
    return (ids.select("id").distinct().join(groups, "id", "left")
            .select("id", F.coalesce("component", "id").alias("group_id")))


def coin_alias_groups(market_elements: DataFrame) -> DataFrame:
    """Each provider id with its group's smallest id and the group's size."""
    ids = market_elements.where(F.col("id").isNotNull()).select("id")
    groups = connected_ids(alias_links(market_elements), ids)
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select("id", "group_id", "group_size")
