"""Results stay exact when one key holds a third of all rows (made-up data)."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F
from promorank.operators.recommendations import rank_within_customer
from promorank.operators.rules import attribute_to_order


def test_top_n_with_a_hot_customer(spark):
    day = dt.date(2026, 1, 10)
    rows = spark.range(30_000).select(
        F.lit(day).alias("run_date"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 997 + 2).cast("long").alias("customer_id"),
        (F.col("id") + 7_000_000).alias("offer_id"),
        (F.pmod(F.xxhash64("id"), F.lit(1000)) / 1000.0).alias("score"),
        F.lit("category_affinity").alias("strategy")).repartition(16)
    got = rank_within_customer(rows, 10).toPandas()
    pdf = rows.toPandas().sort_values(["customer_id", "score", "offer_id"], ascending=[True, False, True])
    pdf["rank"] = pdf.groupby("customer_id").cumcount() + 1
    want = pdf[pdf["rank"] <= 10]
    key = ["customer_id", "rank"]
    assert got.sort_values(key)[key + ["offer_id"]].values.tolist() == \
        want.sort_values(key)[key + ["offer_id"]].values.tolist()
    assert (got.customer_id == 1).sum() == 10


def test_attribution_with_a_hot_customer(spark):
    t0 = dt.datetime(2026, 1, 1)
    orders = spark.range(6000).select(
        (F.col("id") + 1).alias("order_id"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 40 + 2).cast("long").alias("customer_id"),
        (F.lit(t0) + F.make_interval(hours=(F.col("id") * 7 % 2000).cast("int"))).alias("order_timestamp"))
    reds = spark.range(900).select(
        F.col("id").alias("redemption_id"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 45 + 2).cast("long").alias("customer_id"),
        (F.lit(t0) + F.make_interval(hours=(F.col("id") * 11 % 2300).cast("int"))).alias("redeemed_timestamp"),
        F.lit(0).cast("long").alias("order_id"))
    got = {r.redemption_id: r.attributed_order_id for r in attribute_to_order(reds, orders).collect()}
    op = orders.toPandas()
    for r in reds.toPandas().itertuples():
        mine = op[op.customer_id == r.customer_id]
        start = pd.Timestamp(r.redeemed_timestamp.date())
        after = mine[mine.order_timestamp >= start].sort_values(["order_timestamp", "order_id"])
        if len(after):
            want = after.iloc[0].order_id
        elif len(mine):
            want = mine.sort_values(["order_timestamp", "order_id"]).iloc[-1].order_id
        else:
            want = None
        assert got[r.redemption_id] == want
