"""Fetched API responses: asset catalogues and market batches.

Each response is one row whose ``body`` holds a JSON array.  Only bodies that
are JSON arrays contribute: rate-limit objects, HTML error pages and truncated
bodies give no rows and never fail the job (``from_json`` would otherwise wrap
a lone object into a one-element array).  Elements are exploded with their
1-based position, so list order survives the distributed parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemart.functions.numbers import to_double
from quotemart.functions.time import parse_instant

CATALOG_ELEMENT = "struct<id: string, symbol: string, name: string>"

MARKET_NUMBERS = ["current_price", "market_cap", "fully_diluted_valuation", "total_volume",
                  "high_24h", "low_24h", "circulating_supply", "total_supply", "max_supply", "ath"]
# Numbers are read as text, because some providers put them in quotes.
MARKET_ELEMENT = ("struct<id: string, symbol: string, name: string, "
                  + ", ".join(f"{n}: string" for n in [*MARKET_NUMBERS, "market_cap_rank"]) + ", last_updated: string>")
MARKET_COLUMNS = ["response_id", "fetched_at", "pos", "id", "symbol", "name", "current_price",
                  "market_cap", "market_cap_rank", "fully_diluted_valuation", "total_volume",
                  "high_24h", "low_24h", "circulating_supply", "total_supply", "max_supply",
                  "ath", "last_updated"]


def is_json_array(body: str) -> F.Column:
    """Whether the whole text is one JSON array; as the only element of another array, text after it is an error."""
    return (F.json_array_length(body).isNotNull()
            & (F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1))


def _array_elements(responses: DataFrame, element_schema: str, keep: list[str]) -> DataFrame:
    """One row per element of JSON-array bodies, with ``pos`` from 1.

    The array is split before its elements are read, so that one that is no
    object gives a row of NULLs and leaves the others alone.
    """
    return (responses.where(is_json_array("body"))
            .select(*keep, F.posexplode(F.from_json("body", "array<string>")).alias("_i", "_text"))
            .select(*keep, (F.col("_i") + 1).cast("int").alias("pos"), F.from_json("_text", element_schema).alias("_e"))
            .select(*keep, "pos", "_e.*"))


def parse_asset_catalog(catalog_responses: DataFrame) -> DataFrame:
    """Asset-list responses to one row per listed asset, in list order."""
    return _array_elements(catalog_responses, CATALOG_ELEMENT, ["response_id", "fetched_at"])


def parse_market_payload(market_responses: DataFrame) -> DataFrame:
    """Market responses to typed rows, one per asset element."""
    rows = _array_elements(market_responses, MARKET_ELEMENT, ["response_id", "fetched_at"])
    typed = {n: to_double(n) for n in MARKET_NUMBERS}
    rank = F.col("market_cap_rank").try_cast("bigint")
    return rows.withColumns(typed | {"market_cap_rank": rank, "last_updated": parse_instant("last_updated")}).select(*MARKET_COLUMNS)


SNAPSHOT_COLUMNS = ["response_id", "pos", "symbol", "name", "price", "fully_diluted_valuation",
                    "total_volume", "high_24h", "low_24h", "circulating_supply", "total_supply",
                    "max_supply", "ath", "time_key", "date"]


def market_snapshot_rows(market_responses: DataFrame) -> DataFrame:
    """Raw quote rows as the snapshot collector writes them, one per market element.

    ``time_key`` is the fetch time in UTC and ``date`` the UTC fetch day.
    """
    rows = parse_market_payload(market_responses)
    return rows.select(
        "response_id", "pos", "symbol", "name", F.col("current_price").alias("price"),
        "fully_diluted_valuation", "total_volume", "high_24h", "low_24h", "circulating_supply",
        "total_supply", "max_supply", "ath",
        F.date_format("fetched_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("time_key"),
        F.to_date("fetched_at").alias("date"))


def batch_asset_ids(catalog_responses: DataFrame, watch_list: DataFrame, size: int = 250) -> DataFrame:
    """Market request batches per catalogue: watched assets first, then batches of ``size``.

    Batch 0 holds the watched ids that the catalogue lists, in watch-list
    order (an id watched twice appears twice).  The other catalogue ids keep
    catalogue order and fill batches 1, 2, ... of ``size``.  Each batch's ids
    are joined by commas in order, as one request would send them.
    """
    catalog = parse_asset_catalog(catalog_responses).select("response_id", "pos", "id")
    listed = catalog.select("response_id", "id").distinct()
    watched = watch_list.select(F.col("pos").alias("watch_pos"), "id")
    priority = (watched.join(listed, "id")
                .withColumn("seq", F.row_number().over(
                    Window.partitionBy("response_id").orderBy("watch_pos")))
                .select("response_id", F.lit(0).alias("batch"), "seq", "id"))
    others = (catalog.join(priority.select("response_id", "id").distinct(),
                           ["response_id", "id"], "left_anti")
              .withColumn("_n", F.row_number().over(Window.partitionBy("response_id").orderBy("pos")) - 1)
              .select("response_id", (F.floor(F.col("_n") / size) + 1).cast("int").alias("batch"),
                      (F.col("_n") % size + 1).cast("int").alias("seq"), "id"))
    placed = priority.withColumn("seq", F.col("seq").cast("int")).unionByName(others)
    ids = (placed.groupBy("response_id", "batch")
           .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("seq", "id"))),
                                         lambda x: x["id"]), ",").alias("batch_ids")))
    return placed.join(ids, ["response_id", "batch"]).select("response_id", "batch", "seq", "id", "batch_ids")


def _counted_catalogues(catalog_responses: DataFrame) -> DataFrame:
    """Responses whose body is a JSON array, with their previous and next such response."""
    order = Window.orderBy("fetched_at", "response_id")
    counted = catalog_responses.where(is_json_array("body"))
    return counted.select("response_id", "fetched_at",
                          F.lag("response_id").over(order).alias("prev_response_id"))


def catalog_changes(catalog_responses: DataFrame) -> DataFrame:
    """Assets added, removed or renamed between consecutive asset-list responses.

    Responses are ordered by fetch time then id; the window runs over one row
    per response, never over the listed assets.  An id listed twice in one
    response counts with its first element.
    """
    elements = parse_asset_catalog(catalog_responses)
    first = (elements.groupBy("response_id", "id")
             .agg(F.min_by("name", "pos").alias("name")))
    pairs = _counted_catalogues(catalog_responses).where(F.col("prev_response_id").isNotNull())
    now = (first.join(pairs.select("response_id"), "response_id")
           .select(F.col("response_id").alias("pair"), "id", F.col("name").alias("new_name"),
                   F.lit(True).alias("_now")))
    before = (first.join(pairs.select(F.col("prev_response_id").alias("response_id"),
                                      F.col("response_id").alias("pair")), "response_id")
              .select("pair", "id", F.col("name").alias("old_name"), F.lit(True).alias("_before")))
    change = (F.when(F.col("_before").isNull(), "added")
              .when(F.col("_now").isNull(), "removed")
              .when(~F.col("old_name").eqNullSafe(F.col("new_name")), "renamed"))
    return (now.join(before, ["pair", "id"], "full")
            .withColumn("change", change).where(F.col("change").isNotNull())
            .join(pairs.select(F.col("response_id").alias("pair"), "fetched_at"), "pair")
            .select(F.col("pair").alias("response_id"), "fetched_at", "id", "change",
                    "old_name", "new_name"))


def watch_list_coverage(watch_list: DataFrame, catalog_responses: DataFrame) -> DataFrame:
    """Each watched asset checked against the latest asset list."""
    elements = parse_asset_catalog(catalog_responses)
    latest = (catalog_responses.where(is_json_array("body"))
              .agg(F.max(F.struct("fetched_at", "response_id")).alias("_l")).select("_l.response_id"))
    listed = (elements.join(latest, "response_id").select("id").distinct()
              .withColumn("listed", F.lit(True)))
    by_id = Window.partitionBy("id")
    return (watch_list.join(listed, "id", "left")
            .select("pos", "id", F.coalesce("listed", F.lit(False)).alias("listed"),
                    F.min("pos").over(by_id).alias("first_pos"),
                    (F.count(F.lit(1)).over(by_id) > 1).alias("repeated")))


# Reference SQL (DuckDB) over the raw tables.  Fetch times are returned as
# UTC wall-clock TIMESTAMP values, like Spark's timestamps in a UTC session.

def _elements_sql(table: str) -> str:
    return f"""
SELECT response_id, fetched_at, CAST(pos AS INTEGER) AS pos, e
FROM (SELECT response_id, CAST(fetched_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS fetched_at,
             unnest(CAST(json_extract(body, '$[*]') AS JSON[])) AS e,
             unnest(range(1, CAST(json_array_length(body) AS BIGINT) + 1)) AS pos
      FROM {table}
      WHERE json_valid(body) AND json_type(body) = 'ARRAY') x
"""


CATALOG_ELEMENTS_SQL = _elements_sql("catalog_responses")
MARKET_ELEMENTS_SQL = _elements_sql("market_responses")

PARSE_ASSET_CATALOG_SQL = f"""
SELECT response_id, fetched_at, pos, e->>'id' AS id, e->>'symbol' AS symbol, e->>'name' AS name
FROM ({CATALOG_ELEMENTS_SQL}) c
"""

PARSE_MARKET_PAYLOAD_SQL = f"""
SELECT response_id, fetched_at, pos, e->>'id' AS id, e->>'symbol' AS symbol, e->>'name' AS name,
       TRY_CAST(e->>'current_price' AS DOUBLE) AS current_price,
       TRY_CAST(e->>'market_cap' AS DOUBLE) AS market_cap,
       TRY_CAST(e->>'market_cap_rank' AS BIGINT) AS market_cap_rank,
       TRY_CAST(e->>'fully_diluted_valuation' AS DOUBLE) AS fully_diluted_valuation,
       TRY_CAST(e->>'total_volume' AS DOUBLE) AS total_volume,
       TRY_CAST(e->>'high_24h' AS DOUBLE) AS high_24h,
       TRY_CAST(e->>'low_24h' AS DOUBLE) AS low_24h,
       TRY_CAST(e->>'circulating_supply' AS DOUBLE) AS circulating_supply,
       TRY_CAST(e->>'total_supply' AS DOUBLE) AS total_supply,
       TRY_CAST(e->>'max_supply' AS DOUBLE) AS max_supply,
       TRY_CAST(e->>'ath' AS DOUBLE) AS ath,
       CAST(TRY_CAST(e->>'last_updated' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_updated
FROM ({MARKET_ELEMENTS_SQL}) m
"""

COLLECT_MARKET_SNAPSHOT_SQL = f"""
SELECT response_id, pos, symbol, name, current_price AS price, fully_diluted_valuation,
       total_volume, high_24h, low_24h, circulating_supply, total_supply, max_supply, ath,
       strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f') AS time_key,
       CAST(fetched_at AS DATE) AS date
FROM ({PARSE_MARKET_PAYLOAD_SQL}) p
"""

BATCH_ASSET_IDS_SQL = f"""
WITH cat AS (SELECT response_id, pos, e->>'id' AS id FROM ({CATALOG_ELEMENTS_SQL}) c),
pri AS (
  SELECT r.response_id, 0 AS batch,
         row_number() OVER (PARTITION BY r.response_id ORDER BY w.pos) AS seq, w.id
  FROM (SELECT DISTINCT response_id FROM cat) r
  JOIN watch_list w ON EXISTS (SELECT 1 FROM cat c WHERE c.response_id = r.response_id AND c.id = w.id)),
oth AS (
  SELECT response_id, id, row_number() OVER (PARTITION BY response_id ORDER BY pos) - 1 AS n
  FROM cat c
  WHERE NOT EXISTS (SELECT 1 FROM pri p WHERE p.response_id = c.response_id AND p.id = c.id)),
placed AS (
  SELECT response_id, CAST(batch AS INTEGER) AS batch, CAST(seq AS INTEGER) AS seq, id FROM pri
  UNION ALL
  SELECT response_id, CAST(n // 250 + 1 AS INTEGER), CAST(n % 250 + 1 AS INTEGER), id FROM oth)
SELECT p.response_id, p.batch, p.seq, p.id,
       string_agg(p.id, ',' ORDER BY p.seq) OVER (PARTITION BY p.response_id, p.batch) AS batch_ids
FROM placed p
"""

CATALOG_CHANGES_SQL = f"""
WITH el AS (SELECT response_id, fetched_at, pos, e->>'id' AS id, e->>'name' AS name
            FROM ({CATALOG_ELEMENTS_SQL}) c),
firsts AS (SELECT response_id, id, name FROM (
             SELECT *, row_number() OVER (PARTITION BY response_id, id ORDER BY pos) AS rn FROM el) x
           WHERE rn = 1),
resp AS (SELECT response_id, fetched_at,
                lag(response_id) OVER (ORDER BY fetched_at, response_id) AS prev_id
         FROM (SELECT DISTINCT response_id, fetched_at FROM el) r),
pairs AS (SELECT * FROM resp WHERE prev_id IS NOT NULL),
now_ids AS (SELECT p.response_id AS pair, f.id, f.name FROM pairs p
            JOIN firsts f ON f.response_id = p.response_id),
before_ids AS (SELECT p.response_id AS pair, f.id, f.name FROM pairs p
               JOIN firsts f ON f.response_id = p.prev_id),
changed AS (
  SELECT coalesce(n.pair, b.pair) AS pair, coalesce(n.id, b.id) AS id,
         CASE WHEN b.pair IS NULL THEN 'added' WHEN n.pair IS NULL THEN 'removed'
              WHEN n.name IS DISTINCT FROM b.name THEN 'renamed' END AS change,
         b.name AS old_name, n.name AS new_name
  FROM now_ids n FULL JOIN before_ids b ON n.pair = b.pair AND n.id = b.id)
SELECT c.pair AS response_id, p.fetched_at, c.id, c.change, c.old_name, c.new_name
FROM changed c JOIN pairs p ON p.response_id = c.pair
WHERE c.change IS NOT NULL
"""

WATCH_LIST_COVERAGE_SQL = f"""
WITH el AS (SELECT response_id, fetched_at, e->>'id' AS id FROM ({CATALOG_ELEMENTS_SQL}) c),
latest AS (SELECT response_id FROM el ORDER BY fetched_at DESC, response_id DESC LIMIT 1)
SELECT pos, id, id IN (SELECT id FROM el WHERE response_id IN (SELECT response_id FROM latest)) AS listed,
       min(pos) OVER (PARTITION BY id) AS first_pos, count(*) OVER (PARTITION BY id) > 1 AS repeated
FROM watch_list
"""
