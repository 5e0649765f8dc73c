"""Intervals of ranking metrics and calibrated scores, compared with plain Python on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction

import numpy as np
import pytest
from promorank.plans.monitoring_jobs import metric_intervals_job, ranking_metrics_per_customer_job
from promorank.sources.tables import Tables

DAY = dt.date(2024, 3, 1)


def scored(spark, rows):
    """Score rows of ``(run_date, customer_id, offer_id, score)``."""
    return spark.createDataFrame(rows, "run_date date, customer_id long, offer_id long, score double")


def redeemed(spark, rows):
    return spark.createDataFrame(rows, "customer_id long, offer_id long, redeemed_timestamp timestamp_ntz")


def test_interval_values_are_the_metrics_of_each_date(spark, sf0001):
    found = {(r.run_date, r.metric): r for r in metric_intervals_job(spark, sf0001).collect()}
    dates = [r[0] for r in Tables(spark, sf0001).offer_scores.select("run_date").distinct().collect()]
    assert len(found) == 5 * len(dates)
    assert all(0 <= r.lower <= r.value <= r.upper <= 1 for r in found.values())
    for day in (min(dates), max(dates)):
        rows = ranking_metrics_per_customer_job(spark, sf0001, day).toPandas()
        rows["hit"] = rows["hits"] > 0
        for metric, column in {"ndcg_at_k": "ndcg_at_k", "precision_at_k": "precision_at_k", "mrr": "reciprocal_rank",
                               "recall_at_k": "recall_at_k", "redemption_rate_at_k": "hit"}.items():
            assert found[day, metric].value == pytest.approx(rows[column].mean(), abs=1e-9)
            assert found[day, metric].customers == len(rows)


def rising_steps(samples):
    """Steps of the best rising fit of ``(score, label)``, by joining neighbours that don't rise."""
    steps = []
    for score in sorted({s for s, _ in samples}):
        labels = [y for s, y in samples if s == score]
        steps.append([score, score, len(labels), sum(labels)])
        while len(steps) > 1 and Fraction(steps[-2][3], steps[-2][2]) >= Fraction(steps[-1][3], steps[-1][2]):
            last = steps.pop()
            steps[-1] = [steps[-1][0], last[1], steps[-1][2] + last[2], steps[-1][3] + last[3]]
    return [(*s, s[3] / s[2]) for s in steps]
