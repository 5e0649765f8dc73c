"""Facts loaded batch by batch as they arrive, without rewriting what is stored.

A batch is what arrived in a range of days. It stores its clean rows by day in a folder of
its own, so earlier batches keep their files, and a batch that is run again only replaces
what it wrote itself. Rows that can't be used go to quarantine with their reason. An order
line whose order hasn't arrived waits: each later batch joins the waiting lines with the
orders that it brings. An order arrives once, so a line is released once.

A batch is finished when its rows are in the ledger. They are written last, so a batch
that stopped midway is simply run again.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promorank.functions.columns import midnight
from promorank.sources import quality
from promorank.sources.sinks import partition_exists, partition_path, path_exists, write_partition
from promorank.sources.tables import Tables

LEDGER_SCHEMA = "source string, batch_date date, received long, added long, waiting long, days_touched long"
HEADER_COLUMNS = ["order_id", "customer_id", "order_timestamp"]
LINE_COLUMNS = ["order_item_id", "order_id", "product_id", "quantity", "unit_price", "is_promo", "discount_amount"]
SOURCES = {"order_items": "order_item_id", "impressions": "impression_id", "redemptions": "redemption_id",
           "store_orders": "order_id"}


class FactStore:
    """Order lines and events under one folder, filled by ``load`` one batch after the other."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _part(self, name: str, batch: dt.date) -> str:
        return partition_path(f"{self.path}/{name}", "batch_date", batch)

    def _stored(self, name: str, inside: str = "") -> DataFrame | None:
        """All batches of a dataset, or of one of its parts, without what no batch has written yet."""
        base = f"{self.path}/{name}"
        if not path_exists(self.spark, f"{base}/batch_date=*{inside}"):
            return None
        return self.spark.read.option("basePath", base).parquet(f"{base}/batch_date=*{inside}")

    def clean(self, name: str, columns: list[str], day_col: str) -> DataFrame | None:
        """The stored clean rows of ``order_lines`` or ``events``."""
        rows = self._stored(name, "/quality=clean")
        return None if rows is None else rows.withColumn(day_col, F.col(day_col).cast("date")).select(*columns)

    def ledger(self) -> DataFrame:
        """One row per source and finished batch."""
        rows = self._stored("ledger")
        if rows is None:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return rows.select(*[F.col(c.split()[0]).cast(c.split()[1]) for c in LEDGER_SCHEMA.split(", ")])

    def is_finished(self, batch: dt.date) -> bool:
        return partition_exists(self.spark, f"{self.path}/ledger", "batch_date", batch)

    def load(self, t: Tables, batch: dt.date, arrived: Column, received: dict[str, int]) -> None:
        """Store the rows of all four fact tables for which ``arrived`` holds, unless the batch is finished.

        ``received`` tells how many distinct rows each source has in the batch. Batches are
        loaded in the order of their dates.
        """
        if self.is_finished(batch):
            return
        waiting_before = self.ledger().filter("source = 'order_items'").agg(F.max_by("waiting", "batch_date")).first()[0] or 0

        def load_events() -> None:
            events = quality.classify_events(t.impressions.filter(arrived), t.redemptions.filter(arrived), t.customers,
                                             t.offers)
            quality.write_classified(events, self._part("events", batch), "event_date")

        with ThreadPoolExecutor(2) as pool:  # neither needs the other, and most batches are small
            here = inheritable_thread_target(self.spark)
            for step in [pool.submit(here(load_events)), pool.submit(here(lambda: self._load_lines(t, batch, arrived)))]:
                step.result()
        stored = self._counts(batch)
        # Every line of the batch is stored once; what else is stored had waited.
        rows, _, _, new_waiting = stored.get("order_items", (0, 0, 0, 0))
        released = rows - received.get("order_items", 0)
        waiting = {"order_items": waiting_before + new_waiting - released}
        done = []
        for source in ("order_items", "impressions", "redemptions"):
            _, added, days, _ = stored.get(source, (0, 0, 0, 0))
            done.append((source, received.get(source, 0), added, waiting.get(source, 0), days))
        ledger = self.spark.createDataFrame(done, "source string, received long, added long, waiting long, days_touched long")
        write_partition(ledger.coalesce(1), f"{self.path}/ledger", "batch_date", batch)

    def _load_lines(self, t: Tables, batch: dt.date, arrived: Column) -> None:
        """Judge the new lines whose order is known, and the waiting ones whose order is new."""
        headers = t.orders.filter(arrived).dropDuplicates(["order_id"]).select(*HEADER_COLUMNS)
        headers.write.mode("overwrite").parquet(self._part("orders", batch))
        new = t.items.filter(arrived).select(*LINE_COLUMNS)
        low, high = new.agg(F.min("order_id"), F.max("order_id")).first()
        known = self._stored("orders").filter((F.col("batch_date") <= F.lit(batch)) & F.col("order_id").between(low, high))
        judged = [quality.classify_order_lines(new, known, t.products)]
        waiting = self._stored("order_lines", "/quality=waiting")
        if waiting is not None:
            waiting = waiting.filter(F.col("batch_date") < F.lit(batch)).select(*LINE_COLUMNS)
            brought = self.spark.read.parquet(self._part("orders", batch))
            judged.append(quality.classify_order_lines(waiting.join(brought.select("order_id"), "order_id", "left_semi"),
                                                       brought, t.products))
        quality.write_classified(reduce(DataFrame.unionByName, judged), self._part("order_lines", batch), "order_date",
                                 waiting="orphan_order")

    def _counts(self, batch: dt.date) -> dict[str, tuple]:
        """Per source what a batch has stored: all rows, clean ones, their days, and waiting ones."""
        parts = []
        for name, source, day in (("order_lines", F.lit("order_items"), "order_date"),
                                  ("events", F.concat("kind", F.lit("s")), "event_date")):
            if path_exists(self.spark, f"{self._part(name, batch)}/quality=*"):
                parts.append(self.spark.read.parquet(self._part(name, batch))
                             .select(source.alias("source"), "quality", F.col(day).cast("date").alias("day")))
        if not parts:
            return {}
        clean = F.col("quality") == "clean"
        found = (reduce(DataFrame.unionByName, parts).groupBy("source")
                 .agg(F.count(F.lit(1)), F.count_if(clean), F.count_distinct(F.when(clean, F.col("day"))),
                      F.count_if(F.col("quality") == "waiting")))
        return {r[0]: tuple(r[1:]) for r in found.collect()}


def arrival_dates(t: Tables, first: dt.date) -> dict[dt.date, dict[str, int]]:
    """How many distinct rows of each source arrived on each date; all before ``first`` count for the day before it."""
    day = F.greatest(F.to_date("created_at"), F.lit(first - dt.timedelta(days=1)))
    ids = [getattr(t, name).select(F.lit(name).alias("source"), day.alias("day"), F.col(key).alias("id"))
           for name, key in SOURCES.items()]
    found: dict[dt.date, dict[str, int]] = {}
    for row in reduce(DataFrame.unionByName, ids).groupBy("source", "day").agg(F.count_distinct("id").alias("n")).collect():
        found.setdefault(row.day, {})[row.source] = row.n
    return dict(sorted(found.items()))


def arrived_on(batch: dt.date, first: dt.date) -> Column:
    """Whether a row belongs to a batch, as a range of ``created_at`` that the scan can filter by."""
    before_end = F.col("created_at") < midnight(batch + dt.timedelta(days=1))
    return before_end if batch < first else before_end & (F.col("created_at") >= midnight(batch))

