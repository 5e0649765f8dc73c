"""Base relations the features, retrieval and reports are built on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promorank.functions.columns import midnight
from promorank.functions.joins import in_even_parts


def purchase_lines(items: DataFrame, orders: DataFrame, products: DataFrame,
                   product_cols: tuple[str, ...] = ("category",),
                   order_cols: tuple[str, ...] = ("customer_id", "order_timestamp")) -> DataFrame:
    """Order lines with their order's customer and time and their product's columns.

    Identical repeated lines count once; lines whose order or product is
    missing are dropped. The line table is joined to its orders first and the
    repeats are collapsed on (order_id, order_item_id) afterwards: the join's
    hash partitioning on ``order_id`` already co-locates copies, so the
    de-duplication needs no shuffle of its own. Many lines are dealt out to as
    many more tasks, so that none holds more of them in memory. The catalog is a bounded
    dimension that Spark broadcasts when its measured size allows.
    """
    o = orders.select("order_id", *[c for c in order_cols if c != "order_id"])
    p = products.select("product_id", *[c for c in product_cols if c != "product_id"])
    return (in_even_parts(items, "order_id").join(o, "order_id")
            .dropDuplicates(["order_id", "order_item_id"])
            .join(p, "product_id"))


def in_window(ts_col: str, day: dt.date, days: int | None):
    """``day - days < ts <= day`` at midnight; ``days=None`` keeps all history up to it."""
    ref = midnight(day)
    cond = F.col(ts_col) <= ref
    if days is not None:
        cond = cond & (F.col(ts_col) > ref - F.expr(f"INTERVAL {int(days)} DAYS"))
    return cond


def on_day(ts_col: str, day: dt.date):
    """Timestamps of one calendar day, as a range that the Parquet scan can filter by."""
    return (F.col(ts_col) >= midnight(day)) & (F.col(ts_col) < midnight(day + dt.timedelta(days=1)))


def active_offers(offers: DataFrame, products: DataFrame, day: dt.date) -> DataFrame:
    """Offers valid on ``day`` (both ends included) with their product's columns."""
    d = F.lit(day)
    act = offers.filter((F.col("start_date") <= d) & (F.col("end_date") >= d))
    prod = products.select("product_id", "category", "tier1_price", "margin", "is_own_brand")
    return (act.join(prod, "product_id")
            .withColumn("effective_margin", F.col("tier1_price") * F.col("margin")))


# Offer scope columns and the customer attribute each one restricts.
SCOPES = [
    ("business_type_scope", "business_type"),
    ("business_subtype_scope", "business_subtype"),
    ("loyalty_tier_scope", "loyalty_tier"),
    ("store_scope", "home_store"),
]


def expand_with(df: DataFrame, bounded: DataFrame) -> DataFrame:
    """Pair every row of ``df`` with every row of a small, bounded table.

    The bounded side (a calendar, the category taxonomy, a day's active offers)
    is gathered into one array and attached through a one-row equi-join that
    Spark broadcasts; an ``explode`` then yields the pairs next to each row, so
    ``df`` is streamed once and never shuffled for it.
    """
    rows = bounded.agg(F.collect_list(F.struct(*bounded.columns)).alias("_rows"), F.lit(1).alias("_k"))
    return (df.withColumn("_k", F.lit(1)).join(rows, "_k")
            .select(*df.columns, F.explode("_rows").alias("_r"))
            .select(*df.columns, *[F.col(f"_r.{c}").alias(c) for c in bounded.columns]))
