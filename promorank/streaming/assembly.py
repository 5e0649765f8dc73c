"""Whole orders put together from headers and lines that arrive in any order.

Headers and lines are two streams of Parquet files. They are read as one stream of
parts, and Spark's state store keeps what has arrived of each order: lines wait there
until their header lands, and a header waits for its lines, for as long as it takes.
Parts may be delivered again at any time, so the identifiers of all parts are kept too.
The state therefore grows with the orders; on a large deployment it belongs in the
RocksDB state store.

Every trigger writes the orders that changed into a folder named by the batch. A batch
that is repeated after a stop writes the same folder again. The newest row of an order
is its present state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from promorank.streaming.counters import read_landing

#: What is known of an order after a batch, as it is written.
PROGRESS = ("order_id long, lines long, amount decimal(38,6), headers long, num_items long, total_amount double, "
            "latest timestamp_ntz, batch long")


def order_progress(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """What has arrived of each order; works on streams and on tables alike.

    Lines count once per ``order_item_id`` and headers once per ``order_id``. Parts without
    an ``order_id`` belong to no order and are left out.
    """
    amount = ((F.col("unit_price") - F.col("discount_amount")) * F.col("quantity")).cast("decimal(28,6)")
    parts = lines.select("order_id", F.col("order_item_id").alias("line_id"), amount.alias("amount"),
                         F.lit(None).cast("long").alias("num_items"), F.lit(None).cast("double").alias("total_amount"),
                         "created_at", F.lit(False).alias("header"))
    parts = parts.unionByName(headers.select(
        "order_id", F.lit(None).cast("long").alias("line_id"), F.lit(None).cast("decimal(28,6)").alias("amount"),
        F.col("num_items").cast("long").alias("num_items"), "total_amount", "created_at", F.lit(True).alias("header")))
    return (parts.filter("order_id is not null").dropDuplicates(["order_id", "line_id", "header"])
            .groupBy("order_id").agg(
                F.count_if(~F.col("header")).alias("lines"), F.sum("amount").alias("amount"),
                F.count_if("header").alias("headers"), F.max("num_items").alias("num_items"),
                F.max("total_amount").alias("total_amount"), F.max("created_at").alias("latest")))


def order_status(progress: DataFrame) -> DataFrame:
    """One row per order: its lines and amount, what it lacks, and when it was complete.

    ``status`` is ``no_header``, ``missing_lines``, ``complete`` or ``extra_lines``.
    ``total_matches`` tells whether the header's total is the sum of the lines.
    """
    status = (F.when(F.col("headers") == 0, "no_header").when(F.col("lines") < F.col("num_items"), "missing_lines")
              .when(F.col("lines") > F.col("num_items"), "extra_lines").otherwise("complete"))
    rows = progress.withColumn("status", status).withColumn(
        "net_amount", F.round(F.coalesce("amount", F.lit(0)), 2).cast("double"))
    return rows.select(
        "order_id", "lines", "net_amount", "status",
        F.when(F.col("status") == "complete", F.col("latest")).alias("completed_at"),
        F.when(F.col("headers") > 0, F.abs(F.col("total_amount") - F.col("net_amount")) < 0.005).alias("total_matches"))


def start_assembly(progress: DataFrame, state_dir: str) -> StreamingQuery:
    """Process all files that have landed, and write the orders that each batch changes."""
    def write(batch: DataFrame, number: int) -> None:
        (batch.withColumn("batch", F.lit(number).cast("long"))
         .write.mode("overwrite").parquet(f"{state_dir}/orders/of_batch={number:012d}"))

    return (progress.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start())


def assembled_orders(spark: SparkSession, state_dir: str) -> DataFrame:
    """The present state of every order that any batch has written."""
    written = spark.read.schema(PROGRESS).option("recursiveFileLookup", "true").parquet(f"{state_dir}/orders")
    columns = [c for c in written.columns if c not in ("order_id", "batch")]
    newest = written.groupBy("order_id").agg(F.max_by(F.struct(*columns), "batch").alias("x"))
    return order_status(newest.select("order_id", "x.*"))


def order_assembly_stream(spark: SparkSession, headers_source: str, lines_source: str, state_dir: str,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Take in every header and line file that has landed and return the state of all orders.

    Running again with the same ``state_dir`` goes on after the last finished batch.
    """
    state_dir = state_dir.rstrip("/")
    headers = read_landing(spark, headers_source, "store_orders", files_per_trigger)
    lines = read_landing(spark, lines_source, "order_items", files_per_trigger)
    start_assembly(order_progress(headers, lines), state_dir).awaitTermination()
    return assembled_orders(spark, state_dir)
