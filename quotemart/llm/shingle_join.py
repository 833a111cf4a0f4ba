"""Similar documents by Jaccard similarity of word shingles, with PartEnum signatures.

Sets are grouped in bands of nearly equal size.  Two sets of one band that are
similar enough differ in at most ``d`` shingles.  The shingle domain is cut by
hash into parts, and the hash of a set's shingles in one part is a signature:

* with ``d + 1`` parts, ``d`` differences leave at least one part untouched, so
  similar sets always share a signature;
* where those parts would hold too few shingles to tell unrelated sets apart,
  larger parts of several independent cuts are enumerated, as many as leave a
  chance below ``MISS`` that all of them are touched.

Signatures travel Golomb-coded to owners of hash ranges, which report those that
different sets share.  Within such a bucket, every set is compared with the most
connected one, its hub.  Two sets that the hub does not join can only be similar
if they differ from it in the same shingles, so only those that share enough of
these differences are compared; every reported link is verified on whole sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemart.llm import golomb
from quotemart.llm.tables import briefly_written, free_finished_shuffles, id_and_text, possibly_among, written
from quotemart.llm.words import Words, mix, shingle_hashes, text_chunks
from quotemart.operators.components import connected_components

#: Largest size of a band over its smallest.
BAND_RATIO = 1.25
#: Parts with fewer shingles than this on average would match by chance.
MIN_PART, SAMPLED_PART = 5.5, 8
#: Chance to miss a pair exactly at the threshold where larger parts are enumerated.
MISS = 1e-5
#: Signatures a task gathers before it sends them, and about as many as one owner receives.
BLOCK_SIGNATURES = 2_000_000
#: Typical signatures of one text, for choosing the number of owners.
SIGNATURES_PER_TEXT = 150


@lru_cache(maxsize=4096)
def _band(number: int, percent: int) -> tuple[int, int, int, int]:
    """(smallest size, largest size, parts of a cut, parts enumerated) of a band of set sizes."""
    low = 1 if number == 0 else _band(number - 1, percent)[1] + 1
    high = max(low, int(low * BAND_RATIO))
    differences = 2 * high * (100 - percent) // (100 + percent)
    if differences == 0:
        return low, high, 1, 1
    if low / (differences + 1) >= MIN_PART:
        return low, high, differences + 1, differences + 1
    parts = max(2, low // SAMPLED_PART)
    untouched = (1 - 1 / parts) ** differences
    return low, high, parts, math.ceil(math.log(MISS) / math.log(1 - untouched))


def _bands_of(size: int, percent: int) -> list[int]:
    """The band of a set, and later ones that hold larger sets similar enough."""
    number = 0
    while _band(number, percent)[1] < size:
        number += 1
    bands = [number]
    while _band(bands[-1] + 1, percent)[0] * percent <= 100 * size:
        bands.append(bands[-1] + 1)
    return bands


@lru_cache(maxsize=65536)
def _plan(size: int, percent: int) -> list[tuple[int, int, int]]:
    return [(b, *_band(b, percent)[2:]) for b in _bands_of(size, percent)]


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of one set, given as distinct sorted shingle hashes."""
    out = []
    for band, parts, wanted in _plan(len(shingles), percent):
        for cut in range(-(-wanted // parts)):
            mixed = np.sort(mix(shingles, cut + 1))
            sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(mixed, 77))])
            part = (mixed >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            take = np.arange(min(parts, wanted - cut * parts) + 1)
            edges = np.searchsorted(part, take.astype(np.uint64))
            name = np.uint64((band << 40) + (cut << 32)) + take[:-1].astype(np.uint64)
            out.append(mix(sums[edges[1:]] - sums[edges[:-1]] + mix(name, 5)))
    return np.concatenate(out)


def _sketch(width: int, percent: int, owners: int):
    """Rows of documents (owner null) and blocks of signatures for owners."""
    schema = pa.schema([("id", pa.int64()), ("set_id", pa.int64()), ("size", pa.int64()), ("owner", pa.int32()),
                        ("codes", pa.binary()), ("members", pa.binary()), ("sets", pa.binary())])

    def blocks(found: list[np.ndarray], sets: list[int]) -> pa.RecordBatch:
        """Each signature once, with its first set; the sets of those that repeat here come as shared right away."""
        names, first = np.unique(np.array(sets, dtype=np.int64), return_index=True)
        codes = np.concatenate([found[i] for i in first])
        member = np.repeat(np.arange(len(names), dtype=np.uint32), [len(found[i]) for i in first])
        order = np.argsort(codes, kind="stable")
        codes, member = codes[order], member[order]
        starts = np.concatenate([[True], codes[1:] != codes[:-1]])
        repeated = ~starts | np.concatenate([~starts[1:], [False]])
        rows = [{"owner": -1, "codes": codes[repeated].tobytes(), "members": member[repeated].tobytes(), "sets": names.tobytes()}]
        codes, member = codes[starts], member[starts]
        owner = ((codes >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)).astype(np.int64)
        cuts = np.searchsorted(owner, np.arange(owners + 1))
        for k in np.flatnonzero(np.diff(cuts)):
            a, b = cuts[k], cuts[k + 1]
            used, local = np.unique(member[a:b], return_inverse=True)
            rows.append({"owner": int(k), "codes": golomb.encode(codes[a:b]),
                         "members": local.astype("<u4").tobytes(), "sets": names[used].tobytes()})
        return pa.RecordBatch.from_pylist(rows, schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, sets, held = [], [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for begin, texts in text_chunks(batch.column(1)):
                names, sizes = np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts), dtype=np.int64)
                for i, shingles in enumerate(shingle_sets(texts, width)):
                    if len(shingles):
                        names[i], sizes[i] = set_name(shingles), len(shingles)
                        found.append(signatures(shingles, percent))
                        sets.append(names[i])
                        held += len(found[-1])
                nothing = pa.nulls(len(texts), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(ids[begin:begin + len(texts)]), pa.array(names), pa.array(sizes),
                                                  pa.nulls(len(texts), pa.int32()), nothing, nothing, nothing], schema=schema)
                if held >= BLOCK_SIGNATURES:
                    yield blocks(found, sets)
                    found, sets, held = [], [], 0
        if found:
            yield blocks(found, sets)

    return run


def shingle_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    """Distinct sorted shingle hashes of each text, with A-Z lower-cased."""
    hashes, begins = shingle_hashes(Words([t.lower() for t in texts]), width)
    for a, b in zip(begins[:-1], begins[1:]):
        yield np.unique(hashes[a:b])


def set_name(shingles: np.ndarray) -> int:
    """A hash of the whole set; equal sets have equal names."""
    return int(mix(np.array([np.sum(mix(shingles, 3)) + np.uint64(len(shingles))], dtype=np.uint64)).view(np.int64)[0])


def _shared_in_range(table: pa.Table) -> pa.Table:
    """Signatures of one owner that two different sets share."""
    codes = np.concatenate([golomb.decode(x) for x in table.column("codes").to_pylist()])
    sets = np.concatenate([np.frombuffer(s, dtype="<i8")[np.frombuffer(m, dtype="<u4")]
                           for m, s in zip(table.column("members").to_pylist(), table.column("sets").to_pylist())])
    order = np.argsort(codes, kind="stable")
    codes, sets = codes[order], sets[order]
    same = codes[1:] == codes[:-1]
    shared = np.concatenate([[False], same]) | np.concatenate([same, [False]])
    return pa.table({"signature": codes[shared].view(np.int64), "set_id": sets[shared]})


def _shared_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for codes, members, sets in zip(*(batch.column(i).to_pylist() for i in range(3))):
            named = np.frombuffer(sets, dtype="<i8")[np.frombuffer(members, dtype="<u4")]
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(codes, dtype="<i8")), pa.array(named)], ["signature", "set_id"])


def _whole_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in text_chunks(batch.column(1)):
                sets = list(shingle_sets(texts, width))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, len(texts)), pa.array([set_name(s) for s in sets], pa.int64()),
                                                  pa.array([s.tobytes() for s in sets], pa.binary())], ["id", "set_id", "shingles"])
    return run


def _verified(percent: int):
    """Similar pairs, judged by how both sets differ from one hub: what only one of them does is their own difference."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for sizes, x, y in zip(*(batch.column(c).to_pylist() for c in ("sizes", "differences_a", "differences_b"))):
                both = np.sort(np.concatenate([np.frombuffer(x, dtype="<u8"), np.frombuffer(y, dtype="<u8")]))
                apart = len(both) - 2 * int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * (sizes - apart) >= percent * (sizes + apart))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _suspect_sets(texts: DataFrame, suspects: DataFrame, pairs: DataFrame, width: int) -> DataFrame:
    """Shingles of every suspect set with the ``hubs`` it is compared with, and whether it ``is_hub`` itself.

    Shingles are taken where the texts are, so that no text moves.
    """
    roles = (pairs.select(F.col("a").alias("set_id"), F.col("b").alias("hub"))
             .unionByName(pairs.select(F.col("b").alias("set_id"), F.lit(None).cast("long").alias("hub")))
             .groupBy("set_id").agg(F.collect_set("hub").alias("hubs"), F.max(F.col("hub").isNull()).alias("is_hub"))
             .join(suspects.select("set_id", "id"), "set_id"))
    found = (possibly_among(texts, suspects, ["id"]).select("id", "text")
             .mapInArrow(_whole_sets(width), "id long, set_id long, shingles binary"))
    # A sorted join at every size, so that what is shuffled grows evenly with the input.
    return (possibly_among(found, suspects, ["id", "set_id"]).join(roles.hint("merge"), ["id", "set_id"])
            .select("set_id", "hubs", "is_hub", "shingles"))


def _with_hubs(whole: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets and their hubs with the shingles of both."""
    hubs = whole.where("is_hub").select(F.col("set_id").alias("b"), F.col("shingles").alias("shingles_b"))
    return (whole.select(F.col("set_id").alias("a"), F.explode("hubs").alias("b"), F.col("shingles").alias("shingles_a"))
            .join(hubs.hint("merge"), "b").select("a", "b", "shingles_a", "shingles_b"))


def _compared_with_hub(percent: int):
    """How each set ``a`` differs from its hub ``b``: shingles only it has, then those only the hub has.

    With ``x`` and ``y`` differences, ``c`` of them in common, two sets differ
    in ``x + y - 2c`` shingles.  If the hub is not similar to one of them, a link
    needs ``c`` of at least ``percent * x / (100 + percent)``, and at least a
    200th of the ``excess`` below, for either set.  Ordered alike, the first
    common difference then has ``c - 1`` more behind it, so the search for it in
    ``first_differences`` ends where that is no longer possible (``reach``, if
    the other set is the one that is not similar to the hub).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                own, hub = np.frombuffer(a, dtype="<u8"), np.frombuffer(b, dtype="<u8")
                differences = np.concatenate([np.setdiff1d(own, hub, assume_unique=True), np.setdiff1d(hub, own, assume_unique=True)])
                gap = len(differences)
                excess = gap * (100 + percent) - (100 - percent) * (len(own) + len(hub))
                least = max(1, -(-excess // 200))
                reach = gap + 1 - max(least, -(-percent * gap // (100 + percent)))
                rows.append((excess <= 0, len(own), gap, reach, differences.view(np.int64)[:reach if excess <= 0 else gap + 1 - least],
                             differences.tobytes()))
            alike, size, gap, reach, first, differences = zip(*rows) if rows else ([],) * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(alike, pa.bool_()), pa.array(size, pa.int64()), pa.array(gap, pa.int64()),
                 pa.array(reach, pa.int64()), pa.array(first, pa.list_(pa.int64())), pa.array(differences, pa.binary())],
                ["a", "b", "alike", "size", "gap", "reach", "first_differences", "differences"])
    return run


def similar_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      width: int = 5, percent: int = 80) -> DataFrame:
    """Every document with its group of documents linked by similar word shingles.

    A document's set holds its distinct runs of ``width`` words, A-Z lower-cased;
    with fewer words, all of them as one.  Two documents link when their sets
    share at least ``percent`` of their union.  Returns ``id_column``,
    ``n_shingles`` and ``component_id``, the smallest id reachable by links.
    Null and empty texts have no shingles and link with nothing.  Rows with a
    null id are left out; rows that repeat an id are returned as often as they
    occur.  Other columns are ignored; an empty table gives an empty result.
    """
    texts = id_and_text(documents, id_column, text_column)
    owners = 1 + texts.count() * SIGNATURES_PER_TEXT // BLOCK_SIGNATURES
    sketches = texts.mapInArrow(_sketch(width, percent, owners), "id long, set_id long, size long, owner int, codes binary, "
                                "members binary, sets binary")
    with briefly_written(sketches, "shingle-sketches") as sketch:
        rows = written(sketch.where("owner is null").select("id", "set_id", "size"), "shingle-set-names")
        members = written(_shared_signatures(sketch), "shared-signatures")
    sets = rows.where("size > 0").groupBy("set_id").agg(F.min("id").alias("id"), F.first("size").alias("size"))
    suspects = written(members.groupBy("set_id").agg(F.sum("sharers").alias("weight")).join(sets, "set_id"), "similar-suspects")

    weighted = members.select("signature", "set_id").join(suspects.select("set_id", "weight"), "set_id")
    hubs = weighted.groupBy("signature").agg(F.max_by("set_id", F.struct("weight", "set_id")).alias("b"))
    first_pairs = written(weighted.join(hubs, "signature").where("set_id <> b").select(F.col("set_id").alias("a"), "b").distinct(), "hub-pairs")
    with briefly_written(_suspect_sets(texts, suspects, first_pairs, width), "shingle-sets") as whole:
        compared = written(_with_hubs(whole).mapInArrow(
            _compared_with_hub(percent), "a long, b long, alike boolean, size long, gap long, reach long, first_differences array<long>, "
            "differences binary"), "hub-differences")
    links = compared.where("alike").select("a", "b")
    groups = connected_components(links).select(F.col("id").alias("set_id"), "component")
    # Finding the pairs and fetching their differences are written apart, so that the shuffles of one are gone before the next begins.
    with briefly_written(_open_sets(compared, groups), "open-sets") as open_sets:
        open_pairs = written(_open_pairs(open_sets, percent), "open-pairs")
    rest = _with_differences(open_pairs, compared)
    links = links.unionByName(written(rest.mapInArrow(_verified(percent), "a long, b long"), "similar-links"))
    free_finished_shuffles(documents.sparkSession)

    first_ids = suspects.select("set_id", "id")
    named = (links.join(first_ids.withColumnsRenamed({"set_id": "a", "id": "id_a"}), "a")
             .join(first_ids.withColumnsRenamed({"set_id": "b", "id": "id_b"}), "b"))
    groups = (connected_components(named, "id_a", "id_b").join(first_ids, "id").select("set_id", "component"))
    groups = sets.join(groups, "set_id", "left").select("set_id", F.coalesce("component", "id").alias("component_id"))
    return (rows.join(groups, "set_id", "left")
            .select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")))


def _shared_signatures(sketch: DataFrame) -> DataFrame:
    """Signatures that several sets share, with each of these sets and their number as ``sharers``."""
    shared = "signature long, set_id long"
    across = (sketch.where("owner >= 0").select("owner", "codes", "members", "sets").groupBy("owner")
              .applyInArrow(_shared_in_range, shared))
    within = sketch.where("owner = -1").select("codes", "members", "sets").mapInArrow(_shared_in_task, shared)
    members = across.unionByName(within).distinct()
    return members.join(members.groupBy("signature").agg(F.count(F.lit(1)).alias("sharers")).where("sharers > 1"), "signature")


def _open_sets(compared: DataFrame, groups: DataFrame) -> DataFrame:
    """Sets with their ``component`` and first differences from hubs whose sets are in different groups."""
    grouped = (compared.drop("differences").withColumnRenamed("a", "set_id").join(groups, "set_id", "left")
               .withColumn("component", F.coalesce("component", "set_id")))
    open_hubs = (grouped.groupBy("b").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                 .where("low < high").select("b"))
    return grouped.join(open_hubs, "b")


def _open_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of one ``hub`` that are in different groups and share enough of their differences from it to be similar."""
    left = (sets.select("b", "set_id", "component", "alike", "size", "gap", "reach", F.posexplode("first_differences").alias("place", "shingle"))
            .withColumn("key", F.xxhash64("b", "shingle")))
    # Most differences are a set's own; only those that several sets of a hub have need to meet.
    common = written(left.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key"), "common-differences")
    left = possibly_among(left, common, ["key"]).drop("key")
    right = left.where("not alike").select("b", "shingle", *(F.col(x).alias(f"other_{x}") for x in ("set_id", "component", "size", "gap", "place")))
    possible = F.expr(f"2 * {100 + percent} * least(gap - place, other_gap - other_place)"
                      f" >= {100 + percent} * (gap + other_gap) - {100 - percent} * (size + other_size)")
    return (left.where("place < reach").join(right, ["b", "shingle"])
            .where(possible & F.expr("component <> other_component and (alike or set_id < other_set_id)"))
            .groupBy(F.least("set_id", "other_set_id").alias("a"), F.greatest("set_id", "other_set_id").alias("b"))
            .agg(F.min("b").alias("hub")))


def _with_differences(pairs: DataFrame, compared: DataFrame) -> DataFrame:
    """The pairs (a, b) with the sum of their ``sizes`` and how each differs from their hub."""
    compared = possibly_among(compared, pairs.select("a", F.col("hub").alias("b")).union(pairs.select("b", "hub")), ["a", "b"])
    left, right = (compared.select(F.col("a").alias(x), F.col("b").alias("hub"), F.col("size").alias(f"size_{x}"),
                                   F.col("differences").alias(f"differences_{x}")) for x in "ab")
    return (pairs.join(left, ["a", "hub"]).join(right, ["b", "hub"])
            .select("a", "b", (F.col("size_a") + F.col("size_b")).alias("sizes"), "differences_a", "differences_b"))
