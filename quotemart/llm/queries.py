"""The operators of this package applied to whole tables.

Every function takes the session and the folder of Parquet tables and returns
the operator's full result with production parameters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemart.llm.collocations import collocations
from quotemart.llm.exact_dedup import exact_duplicates
from quotemart.llm.extraction import extract_pages
from quotemart.llm.mixing import mixed_order
from quotemart.llm.personal_data import personal_data
from quotemart.llm.pieces import encode_documents
from quotemart.llm.quality import quality_verdicts
from quotemart.llm.sharding import balanced_shards
from quotemart.llm.shingle_join import similar_documents
from quotemart.llm.tables import read_table, written
from quotemart.llm.toxicity import toxicity_scores
from quotemart.llm.warc import archive_pages


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with the copy of its text that stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with its group of nearly equal texts: 90 % of the three-word shingles in common."""
    return similar_documents(read_table(spark, tables_dir, "documents"), width=3, percent=90)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of each document and whether it stays."""
    return quality_verdicts(read_table(spark, tables_dir, "documents"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place in a mixture that flattens the sources' sizes."""
    return mixed_order(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    return extract_pages(read_table(spark, tables_dir, "pages"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each web page as it comes back from its WARC archive."""
    return archive_pages(read_table(spark, tables_dir, "pages"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity score, learnt from three quarters of the labels."""
    return toxicity_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal data in each document."""
    return personal_data(read_table(spark, tables_dir, "documents"))


def model_file() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SentencePiece ids."""
    return encode_documents(read_table(spark, tables_dir, "documents"), model_file())


def strongest_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(read_table(spark, tables_dir, "documents"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place in one of eight shards of equal bytes.

    The shards follow the ``bytes`` law, so adding a shard deals all documents anew
    and ``grown_shard`` stays null.
    """
    return (balanced_shards(read_table(spark, tables_dir, "documents"), shards=8)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")))
