"""Structured Streaming ingest that keeps daily totals current as rows arrive.

Both jobs read Parquet files landing in a folder, in arrival (``created_at``)
order, and keep a small aggregate per calendar day in the state store:

* ``order_line_totals``: order lines joined to their order (a static table),
  counted per order date;
* ``event_funnel``: impressions and redemptions counted per event date.

Repeated deliveries of a row are identical copies, so de-duplication keys on
the row id together with its ``created_at`` (as the session-zone timestamp
the watermark needs); the watermark on it
(the longest lateness the sources allow) lets Spark drop de-duplication
state once no copy can still arrive. The per-day aggregate has one state row
per calendar day whatever the volume.

Each trigger writes the whole (small) table of daily totals through
``foreachBatch`` into a folder named by the batch id, so a batch replayed
after a restart rewrites the same folder; readers take the newest complete
batch. The checkpoint folder carries the offsets and state, so a restart
resumes without counting a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from promorank.sources.tables import SCHEMAS

ORDER_LINE_LATENESS = "10 days"
EVENT_LATENESS = "8 days"

ORDER_TOTALS_SCHEMA = T.StructType([
    T.StructField("order_date", T.DateType()), T.StructField("lines", T.LongType()),
    T.StructField("units", T.LongType()), T.StructField("net_amount", T.DoubleType())])
FUNNEL_SCHEMA = T.StructType([
    T.StructField("event_date", T.DateType()), T.StructField("impressions", T.LongType()),
    T.StructField("redemptions", T.LongType()), T.StructField("rate", T.DoubleType())])


def read_landing(spark: SparkSession, folder: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """A streaming scan of Parquet files of ``table`` landing in ``folder``, oldest first."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return reader.parquet(folder)


def order_line_totals(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Streaming per-order-date totals of distinct lines whose order exists."""
    deduped = (lines.withColumn("arrived", F.col("created_at").cast("timestamp"))
               .withWatermark("arrived", ORDER_LINE_LATENESS)
               .dropDuplicates(["order_item_id", "arrived"]))
    headers = orders.select("order_id", F.to_date("order_timestamp").alias("order_date"))
    joined = deduped.join(headers, "order_id")
    return joined.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity").cast("long")).alias("units"),
        F.sum(((F.col("unit_price") - F.col("discount_amount")) * F.col("quantity"))
              .cast("decimal(28,6)")).alias("net_amount"))


def event_funnel(impressions: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Streaming per-event-date counts of distinct impressions and redemptions."""
    imp = impressions.select(F.lit("i").alias("kind"), F.col("impression_id").alias("event_id"),
                             F.to_date("shown_timestamp").alias("event_date"),
                             F.col("created_at").cast("timestamp").alias("arrived"))
    red = redemptions.select(F.lit("r").alias("kind"), F.col("redemption_id").alias("event_id"),
                             F.to_date("redeemed_timestamp").alias("event_date"),
                             F.col("created_at").cast("timestamp").alias("arrived"))
    events = (imp.unionByName(red).withWatermark("arrived", EVENT_LATENESS)
              .dropDuplicates(["kind", "event_id", "arrived"]))
    return events.groupBy("event_date").agg(
        F.count_if(F.col("kind") == "i").alias("impressions"),
        F.count_if(F.col("kind") == "r").alias("redemptions"))


def _snapshot_writer(sink: str):
    """Write each trigger's totals to its own folder; drop this run's older folders once a newer one is complete.

    Only folders written by this writer in this run are removed, so a reader
    always finds the newest complete batch and the sink stays small in a
    long-running stream.
    """
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        path = f"{sink.rstrip('/')}/batch={batch_id:012d}"
        batch.coalesce(1).write.mode("overwrite").parquet(path)
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for old in [p for p in written if p != path]:
            target = jvm.org.apache.hadoop.fs.Path(old)
            target.getFileSystem(conf).delete(target, True)
        written[:] = [path]
    return write


def start_totals(result: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                 name: str | None = None) -> StreamingQuery:
    """Start writing the complete per-day table of ``result`` into ``sink`` on every trigger."""
    writer = (result.writeStream.outputMode("complete")
              .foreachBatch(_snapshot_writer(sink))
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest_totals(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """The newest complete batch written to ``sink`` (empty when none is written yet)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(sink)
    fs = path.getFileSystem(conf)
    done = []
    if fs.exists(path):
        for status in fs.listStatus(path):
            p = status.getPath()
            if p.getName().startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
                done.append(p.toString())
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(sorted(done)[-1])


def read_order_totals(spark: SparkSession, sink: str) -> DataFrame:
    raw = T.StructType([T.StructField("order_date", T.DateType()), T.StructField("lines", T.LongType()),
                        T.StructField("units", T.LongType()),
                        T.StructField("net_amount", T.DecimalType(38, 6))])
    return latest_totals(spark, sink, raw).select(
        "order_date", "lines", "units", F.col("net_amount").cast("double").alias("net_amount"))


def read_funnel(spark: SparkSession, sink: str) -> DataFrame:
    raw = T.StructType([T.StructField("event_date", T.DateType()), T.StructField("impressions", T.LongType()),
                        T.StructField("redemptions", T.LongType())])
    return latest_totals(spark, sink, raw).select(
        "event_date", "impressions", "redemptions",
        (F.col("redemptions") / F.greatest(F.col("impressions"), F.lit(1))).cast("double").alias("rate"))


def order_line_stream(spark: SparkSession, lines_source: str, orders: DataFrame, state_dir: str,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Process every order-line file landed in ``lines_source`` and return the daily totals.

    ``state_dir`` holds the checkpoint and the written totals; running again
    with the same folder resumes after the last processed file.
    """
    lines = read_landing(spark, lines_source, "order_items", files_per_trigger)
    sink = f"{state_dir.rstrip('/')}/totals"
    query = start_totals(order_line_totals(lines, orders), sink, f"{state_dir.rstrip('/')}/checkpoint")
    query.awaitTermination()
    return read_order_totals(spark, sink)


def funnel_stream(spark: SparkSession, impressions_source: str, redemptions_source: str, state_dir: str,
                  files_per_trigger: int | None = None) -> DataFrame:
    """Process every impression and redemption file landed so far and return the daily funnel."""
    imp = read_landing(spark, impressions_source, "impressions", files_per_trigger)
    red = read_landing(spark, redemptions_source, "redemptions", files_per_trigger)
    sink = f"{state_dir.rstrip('/')}/totals"
    query = start_totals(event_funnel(imp, red), sink, f"{state_dir.rstrip('/')}/checkpoint")
    query.awaitTermination()
    return read_funnel(spark, sink)
