"""Large tables are dealt out so that no task holds many of their rows, with unchanged results (made-up data)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from promorank.functions import joins
from promorank.operators.relations import purchase_lines
from promorank.sources.quality import classify_events, classify_order_lines


@pytest.fixture()
def small_tasks(monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 500)


@pytest.fixture()
def sales(spark):
    """20,000 lines of 5,000 orders, of which every tenth line is stored twice."""
    line = spark.range(20_000).select(
        F.col("id").alias("order_item_id"), (F.col("id") % 5000).alias("order_id"), (F.col("id") % 7).alias("product_id"),
        F.lit(1).alias("quantity"), F.lit(2.0).alias("unit_price"), F.lit(False).alias("is_promo"),
        F.lit(0.0).alias("discount_amount"))
    orders = spark.range(5000).select(F.col("id").alias("order_id"), (F.col("id") % 90).alias("customer_id"),
                                      F.lit(dt.datetime(2026, 1, 5)).alias("order_timestamp"))
    products = spark.range(7).select(F.col("id").alias("product_id"), F.lit("dairy").alias("category"))
    return line.unionByName(line.filter("order_item_id % 10 = 0")), orders, products


def largest_task(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_purchase_lines_stay_small_per_task(spark, small_tasks, sales):
    lines = purchase_lines(*sales)
    assert lines.count() == lines.select("order_item_id").distinct().count() == 20_000
    assert largest_task(lines) < 1000


def test_classified_lines_stay_small_per_task(spark, small_tasks, sales):
    lines = classify_order_lines(*sales)
    assert lines.count() == lines.filter("reason is null").count() == 20_000
    assert largest_task(lines) < 1000


def test_classified_events_stay_small_per_task(spark, small_tasks):
    shown = spark.range(20_000).select(
        F.col("id").alias("impression_id"), (F.col("id") % 90).alias("customer_id"), (F.col("id") % 7).alias("offer_id"),
        F.lit(dt.datetime(2026, 1, 5)).alias("shown_timestamp"), F.lit("app").alias("channel"))
    used = shown.filter("impression_id < 100").withColumnsRenamed(
        {"impression_id": "redemption_id", "shown_timestamp": "redeemed_timestamp"})
    customers = spark.range(90).select(F.col("id").alias("customer_id"))
    offers = spark.range(7).select(F.col("id").alias("offer_id"))
    events = classify_events(shown.unionByName(shown.limit(50)), used, customers, offers)
    assert events.count() == 20_100
    assert largest_task(events) < 1000


def test_small_tables_are_not_dealt_out(spark, sales):
    assert joins.in_even_parts(sales[0], "order_id") is sales[0]
