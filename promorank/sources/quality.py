"""Data quality: integrity checks and validated ingestion of facts.

Ingestion classifies each row once and writes clean and quarantined rows in a
single pass to one dataset partitioned by ``quality`` and day, so the source is
scanned once and a rerun (overwrite) reproduces exactly the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promorank.functions.joins import in_even_parts

REQUIRED = {
    "customers": ["business_name", "business_type", "business_subtype", "card_number", "card_issue_date",
                  "home_store_id", "join_date"],
    "products": ["name", "category", "tier1_price"],
    "offers": ["product_id", "offer_type", "discount_value", "start_date", "end_date"],
    "store_orders": ["customer_id", "store_id", "order_timestamp", "total_amount", "total_quantity", "num_items"],
    "order_items": ["order_id", "product_id", "quantity", "unit_price"],
    "impressions": ["customer_id", "offer_id", "shown_timestamp"],
    "redemptions": ["customer_id", "offer_id", "redeemed_timestamp", "order_id"],
}

REFERENCES = {"customer_id": "customers", "product_id": "products", "order_id": "store_orders",
              "offer_id": "offers"}


def integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Violation counts per (table, check, column): duplicate keys, NULLs, orphans, bad intervals.

    Each table is scanned by one aggregate for its NULL and key counts; each
    reference check is an anti-join counted per table. Zero counts are kept.
    """
    parts = []
    for name, required in REQUIRED.items():
        df = tables[name]
        key = df.columns[0]
        aggs = [(F.count(F.col(key)) - F.count_distinct(F.col(key))).alias(f"duplicate_key|{key}")]
        aggs += [F.count_if(F.col(c).isNull()).alias(f"null|{c}") for c in required]
        if name == "offers":
            aggs.append(F.count_if(F.col("end_date") < F.col("start_date")).alias("bad_interval|end_date"))
        row = df.agg(*aggs)
        longf = row.unpivot([], row.columns, "check_col", "violations")
        parts.append(longf.select(F.lit(name).alias("table_name"),
                                  F.split("check_col", r"\|").getItem(0).alias("check_name"),
                                  F.split("check_col", r"\|").getItem(1).alias("column_name"),
                                  F.col("violations").cast("long")))
        for col, target in REFERENCES.items():
            if col in df.columns and target != name:
                ref = tables[target].select(F.col(col).alias("_ref"))
                orphans = (df.select(col).filter(F.col(col).isNotNull())
                           .join(ref, F.col(col) == F.col("_ref"), "left_anti")
                           .agg(F.count(F.lit(1)).cast("long").alias("violations")))
                parts.append(orphans.select(F.lit(name).alias("table_name"), F.lit("orphan").alias("check_name"),
                                            F.lit(col).alias("column_name"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def classify_order_lines(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with their order's customer and date and a quarantine reason (NULL when clean).

    Reasons, first that applies: orphan_order, unknown_product, bad_quantity.
    Identical repeated lines count once.
    """
    o = orders.select("order_id", "customer_id", F.to_date("order_timestamp").alias("order_date"),
                      F.lit(True).alias("_order"))
    p = products.select("product_id", F.lit(True).alias("_product"))
    j = (in_even_parts(items, "order_id").join(o, "order_id", "left").dropDuplicates(["order_id", "order_item_id"])
         .join(p, "product_id", "left"))
    reason = (F.when(F.col("_order").isNull(), "orphan_order")
              .when(F.col("_product").isNull(), "unknown_product")
              .when(F.col("quantity") <= 0, "bad_quantity"))
    return j.withColumn("reason", reason).select(
        "order_item_id", "order_id", "customer_id", "order_date", "product_id", "quantity", "unit_price",
        "is_promo", "discount_amount", "reason")


ORDER_FACT_COLUMNS = ["order_item_id", "order_id", "customer_id", "order_date", "product_id", "quantity",
                      "unit_price", "is_promo", "discount_amount"]


def classify_events(impressions: DataFrame, redemptions: DataFrame, customers: DataFrame,
                    offers: DataFrame) -> DataFrame:
    """Impressions and redemptions as one event table with a quarantine reason (NULL when clean)."""
    imp = impressions.select(F.lit("impression").alias("kind"), F.col("impression_id").alias("event_id"),
                             "customer_id", "offer_id", F.col("shown_timestamp").alias("event_time"), "channel")
    red = redemptions.select(F.lit("redemption").alias("kind"), F.col("redemption_id").alias("event_id"),
                             "customer_id", "offer_id", F.col("redeemed_timestamp").alias("event_time"), "channel")
    ev = in_even_parts(imp.unionByName(red), "kind", "event_id").dropDuplicates(["kind", "event_id"])
    c = customers.select("customer_id", F.lit(True).alias("_customer"))
    o = offers.select("offer_id", F.lit(True).alias("_offer"))
    j = ev.join(c, "customer_id", "left").join(o, "offer_id", "left")
    reason = (F.when(F.col("_customer").isNull(), "unknown_customer")
              .when(F.col("_offer").isNull(), "unknown_offer"))
    return j.select("kind", "event_id", "customer_id", "offer_id", "event_time",
                    F.to_date("event_time").alias("event_date"), "channel", reason.alias("reason"))


EVENT_FACT_COLUMNS = ["kind", "event_id", "customer_id", "offer_id", "event_time", "event_date", "channel"]


def write_classified(df: DataFrame, path: str, day_col: str, days_only: bool = False,
                     waiting: str | None = None) -> None:
    """Write clean and quarantined rows in one pass, partitioned by quality and day.

    The rows are rebalanced on (quality, day) before the write: adaptive
    execution splits a day holding a large share of the rows over several
    tasks and merges small days, so each day gets a few files of the advisory
    size instead of one file per task per day, and no task owns a hot day. With
    ``days_only`` just the days among the rows are replaced, otherwise everything. Rows
    with the reason ``waiting`` are set apart from quarantine.
    """
    quality = F.when(F.col("reason").isNull(), "clean")
    if waiting:
        quality = quality.when(F.col("reason") == waiting, "waiting")
    (df.withColumn("quality", quality.otherwise("quarantine"))
     .hint("rebalance", "quality", day_col)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if days_only else "static")
     .partitionBy("quality", day_col).parquet(path))


def read_clean(spark: SparkSession, path: str, columns: list[str], day_col: str) -> DataFrame:
    """The clean rows of a classified dataset (partition-pruned read)."""
    df = spark.read.option("basePath", path).parquet(f"{path}/quality=clean")
    return df.withColumn(day_col, F.col(day_col).cast("date")).select(*columns)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantined rows of a classified dataset with their reason."""
    return spark.read.option("basePath", path).parquet(f"{path}/quality=quarantine")


def quarantine_summary(lines: DataFrame, events: DataFrame) -> DataFrame:
    """Rejected rows per source table, reason and day, from classified lines and events.

    ``lines`` comes from ``classify_order_lines`` (day: the order date, NULL for
    a line without an order), ``events`` from ``classify_events`` (day: the
    event date). Counts aggregate map-side per (source, reason, day).
    """
    bad_lines = (lines.filter(F.col("reason").isNotNull())
                 .select(F.lit("order_items").alias("source"), "reason", F.col("order_date").alias("day")))
    bad_events = (events.filter(F.col("reason").isNotNull())
                  .select(F.when(F.col("kind") == "impression", "impressions").otherwise("redemptions")
                          .alias("source"), "reason", F.col("event_date").alias("day")))
    return (bad_lines.unionByName(bad_events).groupBy("source", "reason", "day")
            .agg(F.count(F.lit(1)).alias("rows")))
