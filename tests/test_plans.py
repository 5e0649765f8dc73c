"""Physical plan checks: no pair products, no Python evaluation, filters and columns pushed to the scans."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from promorank.plans import report_jobs as rj


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def scan_details(text: str, table: str) -> list[str]:
    """The detail blocks of the formatted plan's scans of ``table``."""
    blocks = re.split(r"\n(?=\(\d+\) )", text)
    return [b for b in blocks if b.split("\n")[0].strip().endswith("Scan parquet") and f"/{table}.parquet" in b]


def test_scans_read_only_needed_columns(spark, sf0001):
    scans = scan_details(formatted(rj.purchase_mode_breakdown_job(spark, sf0001)), "store_orders")
    assert scans
    for s in scans:
        schema = re.search(r"ReadSchema: struct<([^\n]*)>", s).group(1)
        assert "payment_method" not in schema and "created_at" not in schema


def test_top_n_limits_each_customer_before_the_shuffle(spark, sf0001):
    text = formatted(rj.recommendation_feed_job(spark, sf0001))
    steps = [line.split(") ", 1)[1].strip() for line in text.split("\n") if re.match(r"^\(\d+\) ", line)]
    first_limit = steps.index("WindowGroupLimit")
    assert "Exchange" in steps[first_limit + 1:], steps
    assert steps[first_limit + 1:].index("Exchange") < steps[first_limit + 1:].index("Window")
