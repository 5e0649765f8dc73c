"""Scans of the text tables and the helpers that several operators share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promorank.session import ensure_checkpoint_dir, work_dir


#: Python gets rows in batches of about so many bytes. Counted in rows alone, a batch of long texts takes much memory.
BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Bound the batches that Python gets by their size, unless the session has a limit of its own."""
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if limit not in spark.conf.getAll:
        spark.conf.set(limit, str(BATCH_BYTES))


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` with the columns it was written with."""
    bound_batches(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def whole_text(column: str) -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def settle(df: DataFrame) -> DataFrame:
    """Write a table that several later steps read to the shared checkpoint folder.

    Later steps read the files instead of repeating the work, and an executor
    that is lost afterwards takes none of them with it. Columns get identities of their
    own, so the result can be joined with the tables that it was made from.
    """
    ensure_checkpoint_dir(df.sparkSession)
    kept = df.select(*(F.col(f"`{c}`").alias(c) for c in df.columns)).checkpoint()
    free_shuffles(df.sparkSession)
    return kept


def stored(df: DataFrame) -> DataFrame:
    """Like ``settle``, but kept as compressed columns: for tables of many short rows, which take far less room so."""
    path = work_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    free_shuffles(df.sparkSession)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_meanwhile(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``stored``, for a large table that is needed for a few steps only; its files go at the end of the block."""
    spark, path = df.sparkSession, work_dir(df.sparkSession, "meanwhile")
    try:
        df.write.parquet(path)
        free_shuffles(spark)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps now.

    It does so when the driver's garbage collector finds that no table needs them. The driver
    may not collect for half an hour, while every step leaves a copy of its rows on disk.
    """
    spark.sparkContext._jvm.System.gc()


def small_table(df: DataFrame, most: int = 50_000) -> DataFrame:
    """Mark a settled table for broadcast if it has at most so many rows; else joins shuffle it."""
    return F.broadcast(df) if df.count() <= most else df


def ship_file(spark: SparkSession, name: str, data: bytes) -> str:
    """Send a small file to every executor, present and future; tasks find it with ``SparkFiles.get(name)``.

    The file is kept in the shared checkpoint folder, from which executors fetch it.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{work_dir(spark, 'shipped')}/{name}")
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = store.create(path)
    out.write(bytearray(data))
    out.close()
    spark.sparkContext.addFile(path.makeQualified(store.getUri(), store.getWorkingDirectory()).toString())
    return name
