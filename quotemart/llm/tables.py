"""Reading text tables and cutting lineage with written tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemart.session import work_folder

#: Bits for each key in the bitmap of ``possibly_among``, and the most it has.
BITS_PER_KEY, MOST_BITS = 16, 1 << 27


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of the folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def id_and_text(frame: DataFrame, id_column: str, text_column: str, other_columns: Sequence[str] = ()) -> DataFrame:
    """``id`` as a long, ``text`` with null as the empty text, and other columns; rows without an id are left out."""
    return frame.select(F.col(id_column).cast("long").alias("id"),
                        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"), *other_columns).where("id is not null")


def written(frame: DataFrame, name: str) -> DataFrame:
    """The frame written below the shared checkpoint folder and read back.

    Later steps start from the files, so a lost executor repeats only its own
    tasks.  The files stay until the checkpoint folder is cleaned, because the
    returned frame is read lazily.
    """
    return _written_to(work_folder(frame.sparkSession, name), frame)


@contextmanager
def briefly_written(frame: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like :func:`written`, for large tables of one step: the files are removed when the block ends.

    Whatever reads the frame has to run within the block.
    """
    spark = frame.sparkSession
    folder = work_folder(spark, name)
    try:
        yield _written_to(folder, frame)
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _written_to(folder: str, frame: DataFrame) -> DataFrame:
    free_finished_shuffles(frame.sparkSession)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def free_finished_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of steps that nothing refers to any more.

    Its cleaner learns of them when the driver collects garbage, which a driver
    with little to do puts off while the executors' disks fill up.
    """
    spark.sparkContext._jvm.System.gc()


def possibly_among(frame: DataFrame, keys: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows whose ``columns`` are among ``keys``, and about one in ``BITS_PER_KEY`` of the others.

    Every executor gets a bitmap of the keys' hashes, so a join with the keys
    afterwards moves few rows that it drops.  The bitmap's size is bounded; with
    more keys than it is made for, more of the other rows stay.
    """
    bits = max(64, min(BITS_PER_KEY * keys.count(), MOST_BITS))
    place = F.pmod(F.xxhash64(*columns), F.lit(bits))
    bitmap = (keys.select((place / 64).cast("long").alias("_word"), (place % 64).cast("int").alias("_bit"))
              .groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits")))
    return (frame.withColumn("_word", (place / 64).cast("long")).join(F.broadcast(bitmap), "_word")
            .where(F.getbit("_bits", (place % 64).cast("int")) == 1).select(frame.columns))
