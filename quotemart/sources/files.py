"""File scans and sinks: partitioned JSON lines, headerless CSV and Parquet.

Raw quotes and news land as JSON lines under ``date=YYYY-MM-DD`` crawl-day
folders; staged tables are Parquet partitioned by event day; the symbol
lookup is a headerless two-column CSV.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_jsonl(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every crawl day of a partitioned JSON-lines tree, with an explicit schema.

    The ``date`` partition column is recovered from the folder names.
    """
    return (spark.read.schema(schema)
            .option("mode", "PERMISSIVE")
            .option("recursiveFileLookup", "false")
            .json(path))


def scan_headerless_csv(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """A headerless CSV whose columns are named by position, all as text."""
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
    return spark.read.schema(schema).option("header", "false").csv(path)


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table; an explicit schema also reads an empty partitioned table."""
    return spark.read.schema(schema).parquet(path)


def write_partitioned_parquet(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Replace a whole table with one folder per value of the partition columns.

    Rows are rebalanced by the partition columns first, so each day is written
    by few tasks instead of every task writing a file into every day; adaptive
    execution splits a large day over several tasks and files.
    """
    cols = partition_cols or ("date",)
    (df.hint("rebalance", *cols)
       .write.mode("overwrite").partitionBy(*cols).parquet(path))


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def append_jsonl_by_day(df: DataFrame, path: str, day_col: str = "date") -> None:
    """Append rows as JSON lines under ``date=`` folders; earlier files stay.

    NULL fields are written explicitly and non-ASCII text is not escaped.
    """
    (df.write.mode("append").partitionBy(day_col)
       .option("ignoreNullFields", "false").json(path))


def replace_jsonl_days(df: DataFrame, path: str, day_col: str = "date") -> None:
    """Replace only the crawl-day folders present in ``df``; other days stay.

    Dynamic partition overwrite replaces exactly the partitions written.
    """
    (df.write.mode("overwrite").partitionBy(day_col)
       .option("partitionOverwriteMode", "dynamic")
       .option("ignoreNullFields", "false").json(path))
