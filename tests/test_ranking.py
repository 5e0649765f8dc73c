"""Training labels, exact seeded sampling, the ranker and the model store."""

from __future__ import annotations

import dataclasses
import datetime as dt
import math
import threading

import numpy as np
import pytest
from pyspark.sql import functions as F
from promorank.plans import ranking_jobs as rk
from promorank.settings import DEFAULT

FAST = dataclasses.replace(DEFAULT, gbt_trees=3, gbt_min_rows_per_leaf=5)


def _labels(spark, n_pos, n_neg):
    rows = [(1000 + i, 7000000 + i % 11, 1, 10_000 + i) for i in range(n_pos)]
    rows += [(2000 + i, 7000000 + i % 13, 0, 20_000 + i) for i in range(n_neg)]
    return spark.createDataFrame(rows, "customer_id long, offer_id long, label int, impression_id long")


def test_train_and_score_on_tables(spark, sf0001):
    day = dt.date(2026, 1, 31)
    fit = rk.train_and_store(spark, sf0001, day, FAST)
    assert fit is not None and fit["selected"] in ("logistic", "boosted_trees")
    scores = rk.score_candidates_job(spark, sf0001, day).toPandas()
    assert len(scores) > 0
    assert scores.score.between(0, 1).all()
    assert not scores.duplicated(["customer_id", "offer_id"]).any()
    expected = (rk.Tables(spark, sf0001).offer_scores.filter(F.col("run_date") == F.lit(day))
                .select("customer_id", "offer_id").distinct().count())
    assert len(scores) == expected
