"""Sinks: date-partitioned outputs, the run log and the model store.

Each daily output is a Parquet dataset partitioned by its date column. A job
replaces exactly one date by overwriting that date's directory, so a rerun
is idempotent and an empty result still clears stale rows of the date.
"""

from __future__ import annotations

import datetime as dt
import json
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promorank.sources.tables import SCHEMAS


def partition_path(base: str, column: str, value) -> str:
    return f"{base.rstrip('/')}/{column}={value}"


def write_partition(df: DataFrame, base: str, column: str, value) -> str:
    """Replace the ``column=value`` partition of the dataset at ``base`` with ``df``."""
    path = partition_path(base, column, value)
    df.drop(column).write.mode("overwrite").parquet(path)
    return path


def read_partition(spark: SparkSession, base: str, column: str, value, schema: T.StructType) -> DataFrame:
    """Read one partition written by ``write_partition``, adding the partition column back."""
    data_schema = T.StructType([f for f in schema.fields if f.name != column])
    path = partition_path(base, column, value)
    df = spark.read.schema(data_schema).parquet(path)
    return df.withColumn(column, F.lit(value).cast(schema[column].dataType)).select(*schema.fieldNames())


def read_dataset(spark: SparkSession, base: str, schema: T.StructType) -> DataFrame:
    """Read a whole partitioned dataset with a declared schema (partition columns included)."""
    return spark.read.schema(schema).option("basePath", base).parquet(base)


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder matches a path, which may hold wildcards. Storage errors are raised."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return found is not None and len(found) > 0


def partition_exists(spark: SparkSession, base: str, column: str, value) -> bool:
    """True when a completed write of the partition exists (its _SUCCESS marker)."""
    return path_exists(spark, partition_path(base, column, value) + "/_SUCCESS")


RUN_LOG_SCHEMA = SCHEMAS["run_log"]


class RunLog:
    """Append-only step log: ``started``, then ``completed`` or ``failed`` with duration.

    Rows are appended as small Parquet files under ``path``; run ids are
    microsecond timestamps, so concurrent writers never collide and the log
    order is the id order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _append(self, run_date: dt.date, step: str, status: str, duration, metadata) -> None:
        row = (time.time_ns() // 1000, run_date, step, status, duration, metadata)
        # Literals need no Python worker, which would take longer than the write.
        (self.spark.range(0, 1, 1, 1)
         .select(*[F.lit(value).cast(f.dataType).alias(f.name) for value, f in zip(row, RUN_LOG_SCHEMA.fields)])
         .write.mode("append").parquet(self.path))

    def read(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], RUN_LOG_SCHEMA)
        return self.spark.read.schema(RUN_LOG_SCHEMA).parquet(self.path)

    def run_step(self, run_date: dt.date, step: str, fn):
        """Run ``fn()``; log start and end. ``fn`` returns a JSON-able result."""
        self._append(run_date, step, "started", None, None)
        t0 = time.perf_counter()
        try:
            result = fn()
        except Exception as exc:
            self._append(run_date, step, "failed", time.perf_counter() - t0, str(exc))
            raise
        meta = json.dumps(result, default=str) if result is not None else None
        self._append(run_date, step, "completed", time.perf_counter() - t0, meta)
        return result

    def is_finished(self, run_date: dt.date, steps: list[str]) -> bool:
        """Whether the latest run of ``run_date`` went through all ``steps``.

        Only the newest row of each step counts, and each step has to be newer than
        the one before it: a rerun that failed or stopped midway leaves the date unfinished.
        """
        newest = (self.read().filter((F.col("run_date") == F.lit(run_date)) & F.col("step").isin(*steps))
                  .groupBy("step").agg(F.max(F.struct("run_id", "status")).alias("row")).collect())
        rows = {r["step"]: r["row"] for r in newest}
        ids = [rows[s]["run_id"] for s in steps if s in rows and rows[s]["status"] == "completed"]
        return len(ids) == len(steps) and ids == sorted(ids)


def append_facts(batch: DataFrame, base: str, id_col: str, date_col: str) -> DataFrame:
    """Append ``batch`` to the fact dataset at ``base``, partitioned by ``date_col``.

    New rows get ids ``max(existing id) + 1`` onwards (from 1 for an empty or
    missing dataset), dense and unique, assigned without a global sort: the
    batch is checkpointed so its partitioning is fixed, a running sum of the row
    counts per partition gives each partition its offset, and a row's id is its
    partition's offset plus its position inside the partition.
    Returns the appended rows as written.
    """
    spark = batch.sparkSession
    start = 0
    if path_exists(spark, base):
        start = spark.read.option("basePath", base).parquet(base).agg(F.max(id_col)).first()[0] or 0
    fixed = batch.drop(id_col).checkpoint(eager=True).withColumn("_part", F.spark_partition_id())
    # One row per partition, summed up in a single small task.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (fixed.groupBy("_part").count()
               .select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset")))
    position = F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), 33)
    with_ids = (fixed.withColumn("_position", position).join(F.broadcast(offsets), "_part")
                .withColumn(id_col, (F.lit(start) + F.col("_offset") + F.col("_position") + 1).cast("long")))
    with_ids = with_ids.select(*[c for c in batch.columns])
    with_ids.write.mode("append").partitionBy(date_col).parquet(base)
    return with_ids
