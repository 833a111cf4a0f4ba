"""A training corpus from raw documents: rules, duplicates, mixture, token ids.

Each stage takes the documents its predecessor kept and returns those it keeps,
with their columns unchanged; the mixture adds its order, and the last one
returns piece ids in that order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemart.llm.exact_dedup import exact_duplicates, text_digest
from quotemart.llm.mixing import mixed_order
from quotemart.llm.pieces import encode_documents
from quotemart.llm.quality import accepted_documents
from quotemart.llm.queries import model_file
from quotemart.llm.shingle_join import similar_documents
from quotemart.llm.tables import read_table, written


def drop_rejected(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules; each row is judged by itself, also where ids repeat."""
    return accepted_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts, also where rows repeat an id."""
    kept = exact_duplicates(docs).where("kept").select("doc_id", F.col("text_sha256").alias(DIGEST)).distinct()
    return _one_of_each(docs, kept, ["doc_id", DIGEST])


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group linked by five-word shingles, of which linked texts share 80 %.

    The ids that stay are written first, so that the search's shuffles are gone
    before the texts move.
    """
    first = written(similar_documents(docs, width=5, percent=80).where("doc_id = component_id").select("doc_id").distinct(), "near-copies-kept")
    return _one_of_each(docs, first, ["doc_id"])


#: Column for a text's digest; no column of the documents has this name.
DIGEST = "_digest_of_lower_cased_text"


def _one_of_each(docs: DataFrame, kept: DataFrame, keys: list[str]) -> DataFrame:
    """The documents whose ``keys`` are kept, one row for each id and lower-cased text.

    A sorted join moves each text once, and its partitions serve the search for
    repeated rows as well.
    """
    return (docs.withColumn(DIGEST, text_digest("text")).join(kept.hint("merge"), keys, "left_semi")
            .dropDuplicates(["doc_id", DIGEST]).select(docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with their place in the mixture as the columns ``slot`` and ``place``.

    The next stage puts the texts in this order, so they are not sorted here.
    """
    order = mixed_order(docs).groupBy("doc_id").agg(F.min(F.struct("slot", "place")).alias("first")).select("doc_id", "first.*")
    return docs.drop("slot", "place").join(order.hint("merge"), "doc_id")


def in_order(docs: DataFrame) -> DataFrame:
    """Partition after partition, row after row in the order of the mixture."""
    return docs.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of every document, in the order of the mixture."""
    return encode_documents(in_order(docs), model_file(), other_columns=ORDER[:2])


#: Columns that give the order of the mixture.
ORDER = ("slot", "place", "doc_id")

STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", drop_rejected),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mixture", mix_sources),
    ("piece ids", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read back.

    The piece ids come in the order of the mixture.
    """
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs.orderBy(*ORDER)
