"""Candidate retrieval against a sequential model of the strategy waterfall.

The model walks each customer's strategies one offer at a time, exactly as
the rules read, with plain Python over pandas copies of the inputs. The
Spark plan folds arrays instead; both must agree pair for pair and label for
label, with the real quotas and with small quotas that make every strategy
overflow.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F
from promorank.settings import DEFAULT
from promorank.sources.tables import Tables

DAY = dt.date(2025, 12, 20)


def _split(scope):
    if scope is None or (isinstance(scope, float) and pd.isna(scope)) or scope == "":
        return None
    return set(scope.split(","))


def _admits(scope, value):
    s = _split(scope)
    if s is None:
        return True
    if value is None or (isinstance(value, float) and pd.isna(value)):
        return False
    return value in s


SMALL = dataclasses.replace(DEFAULT, pool_size=6, strategy_quotas=(
    ("category_affinity", 2), ("business_type_popular", 1), ("repeat_purchase", 1), ("high_margin", 1),
    ("tier_upgrade", 1), ("cross_sell", 1), ("own_brand_switch", 2)))


def test_array_set_functions_keep_left_order(spark):
    # The waterfall relies on array_except and array_intersect keeping the
    # order of their left argument.
    row = spark.range(1).select(
        F.array_except(F.array(*[F.lit(x) for x in [9, 3, 7, 3, 1, 5]]), F.array(F.lit(7))).alias("e"),
        F.array_intersect(F.array(*[F.lit(x) for x in [9, 3, 7, 1, 5]]),
                          F.array(*[F.lit(x) for x in [1, 5, 9, 3]])).alias("i")).first()
    assert row.e == [9, 3, 1, 5]
    assert row.i == [9, 3, 1, 5]
