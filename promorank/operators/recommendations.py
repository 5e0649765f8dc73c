"""Ranking scored candidates into per-customer recommendation lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_within_customer(scored: DataFrame, n: int) -> DataFrame:
    """Number each customer's rows by score descending, then offer_id; keep ranks 1..n.

    The window is partitioned by customer and each partition holds at most one
    customer's candidate list, which retrieval bounds; Spark evaluates the
    ``rank <= n`` filter as a per-group limit before the full sort.
    """
    w = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), F.col("offer_id").asc())
    return (scored.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= n)
            .withColumn("rank", F.col("rank").cast("int")))


def recommendations_of(scores: DataFrame, day: dt.date, n: int = 10) -> DataFrame:
    """A run date's top-n recommendations from a scored table, identical repeats counted once."""
    rows = (scores.filter(F.col("run_date") == F.lit(day))
            .dropDuplicates(["run_date", "customer_id", "offer_id"]))
    return rank_within_customer(rows, n)


def rank_within_date(scores: DataFrame, n: int) -> DataFrame:
    """The top-n recommendations of every run date, identical repeats counted once."""
    w = Window.partitionBy("run_date", "customer_id").orderBy(F.col("score").desc(), F.col("offer_id"))
    return (scores.dropDuplicates(["run_date", "customer_id", "offer_id"])
            .withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n))


def strategy_mix(scores: DataFrame, n: int = 10) -> DataFrame:
    """Per run date and retrieval strategy: candidates, top-``n`` recommendations and their shares.

    Identical repeated score rows count once. Ranking is per (run date,
    customer), bounded by the candidate pool; the shares divide by the date's
    totals over the handful of strategies.
    """
    rows = scores.dropDuplicates(["run_date", "customer_id", "offer_id"])
    w = Window.partitionBy("run_date", "customer_id").orderBy(F.col("score").desc(), F.col("offer_id"))
    ranked = rows.withColumn("_rank", F.row_number().over(w))
    agg = ranked.groupBy("run_date", "strategy").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_if(F.col("_rank") <= n).alias("recommended"),
        F.avg("score").alias("mean_score"))
    per_date = Window.partitionBy("run_date")
    return agg.select(
        "run_date", "strategy", "candidates",
        (F.col("candidates") / F.sum("candidates").over(per_date)).alias("candidate_share"),
        "recommended",
        F.coalesce(F.try_divide(F.col("recommended").cast("double"), F.sum("recommended").over(per_date)),
                   F.lit(0.0)).alias("recommended_share"),
        "mean_score")
