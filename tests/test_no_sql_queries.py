"""Queries without a SQL statement, checked against brute-force Python, exact bounds or invariants.

Inputs are small rows built here, with odd rows (unknown subtypes and
offers, NULL consents, missing margins) mixed in; all values are made up.
"""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from pyspark.sql import functions as F

from promorank.operators import rules
from promorank.operators.lookups import customer_sample
from promorank.plans import rule_jobs as bj
from promorank.plans import source_jobs as sj
from promorank.settings import CATEGORY_WEIGHTS, SEASONS, SUBTYPE_CATEGORY_AFFINITY, SUBTYPE_PROFILES, \
    WEEKDAY_MULTIPLIERS

from conftest import run_sql


def test_heuristic_propensity_matches_formula(spark):
    customers = spark.createDataFrame(
        [(1, "restaurant"), (2, "office"), (3, "no_such_subtype")], "customer_id long, business_subtype string")
    products = spark.createDataFrame(
        [(10, "meat_poultry", 20.0), (11, "office_supplies", 4.0)],
        "product_id long, category string, tier1_price double")
    offers = spark.createDataFrame(
        [(100, 10, "percentage", 15.0), (101, 11, "fixed_amount", 1.0), (102, 11, "mystery", 3.0)],
        "offer_id long, product_id long, offer_type string, discount_value double")
    pairs = spark.createDataFrame([(c, o) for c in (1, 2, 3, 4) for o in (100, 101, 102, 999)],
                                  "customer_id long, offer_id long")
    tops = spark.createDataFrame([(1, "meat_poultry"), (2, "office_supplies")], "customer_id long, category string")
    bought = spark.createDataFrame([(1, 10), (3, 11)], "customer_id long, product_id long")
    got = rules.heuristic_propensity(pairs, customers, offers, products, tops, bought).toPandas()

    depth = {100: 0.15, 101: min(1.0, 1.0 / 4.0), 102: 0.2}
    cat = {100: "meat_poultry", 101: "office_supplies", 102: "office_supplies"}
    prod = {100: 10, 101: 11, 102: 11}
    sub = {1: "restaurant", 2: "office", 3: "no_such_subtype"}
    expected = {}
    for c in (1, 2, 3, 4):
        prof = SUBTYPE_PROFILES.get(sub.get(c))
        promo, sens = (prof[1], prof[2]) if prof else (0.5, 0.5)
        for o in (100, 101, 102):
            top = (c, cat[o]) in {(1, "meat_poultry"), (2, "office_supplies")}
            b = (c, prod[o]) in {(1, 10), (3, 11)}
            d = depth[o]
            s = 0.05 * (3.0 if top else 0.7) * (0.5 + 1.5 * promo) * (0.5 + 2 * d) * (2.0 if b else 0.8) \
                * (0.5 + 2 * sens * d)
            expected[(c, o)] = min(0.6, s)
    assert len(got) == len(expected)
    for r in got.itertuples():
        assert math.isclose(r.propensity, expected[(r.customer_id, r.offer_id)], rel_tol=1e-9)


def test_visit_propensity_matches_formula(spark):
    customers = spark.createDataFrame(
        [(1, "horeca", "restaurant"), (2, "SCO ", "office"), (3, "trader", "unknown_subtype"), (4, None, "office")],
        "customer_id long, business_type string, business_subtype string")
    first, last = dt.date(2025, 12, 8), dt.date(2025, 12, 28)
    got = rules.visit_propensity(customers, rules.calendar_frame(spark, first, last)).toPandas()
    rows = {}
    for c, t, s in [(1, "horeca", "restaurant"), (2, "sco", "office"), (3, "trader", None), (4, None, "office")]:
        d = first
        while d <= last:
            doy = d.timetuple().tm_yday
            season = max([m for lo, hi, m in SEASONS if lo <= doy <= hi], default=1.0)
            season = max(season, 1.0)
            weekly = SUBTYPE_PROFILES[s][0] if s else 1.0
            weekday = WEEKDAY_MULTIPLIERS[t][d.weekday()] if t else 1.0
            rows[(c, d)] = min(1.0, weekly / 7 * weekday * season * 0.6)
            d += dt.timedelta(days=1)
    assert len(got) == len(rows)
    for r in got.itertuples():
        assert math.isclose(r.visit_probability, rows[(r.customer_id, r.visit_date)], rel_tol=1e-9)


def test_expected_category_mix_matches_formula(spark):
    customers = spark.createDataFrame([(1, "cafe_bar"), (2, "unknown_subtype")],
                                      "customer_id long, business_subtype string")
    got = rules.expected_category_mix(customers).toPandas()
    total = sum(w for _, w in CATEGORY_WEIGHTS)
    for cid, sub in [(1, "cafe_bar"), (2, "unknown_subtype")]:
        aff = dict(SUBTYPE_CATEGORY_AFFINITY.get(sub, []))
        raw = {c: max(0.001, w / total * aff.get(c, 1.0)) for c, w in CATEGORY_WEIGHTS}
        s = sum(raw.values())
        mine = got[got.customer_id == cid].set_index("category").share
        assert len(mine) == len(CATEGORY_WEIGHTS)
        for c, v in raw.items():
            assert math.isclose(mine[c], v / s, rel_tol=1e-9)
        assert math.isclose(mine.sum(), 1.0, rel_tol=1e-9)


def test_select_promo_products_quotas(spark, sf001):
    out = bj.select_promo_products_job(spark, sf001, n=50).toPandas()
    products = spark.read.parquet(f"{sf001}/products.parquet").toPandas()
    sizes = products.groupby("category").size()
    assert len(out) == min(50, len(products))
    assert not out.product_id.duplicated().any()
    per = out[["product_id"]].merge(products[["product_id", "category"]], on="product_id").groupby("category").size()
    for cat, size in sizes.items():
        assert per.get(cat, 0) >= min(2, size)
        assert per.get(cat, 0) <= size
    assert bj.select_promo_products_job(spark, sf001, n=10).count() == 10
    again = bj.select_promo_products_job(spark, sf001, n=50).toPandas()
    assert sorted(again.product_id) == sorted(out.product_id)


def test_customer_sample_is_reproducible_and_uniform_in_size(spark, sf001):
    customers = spark.read.parquet(f"{sf001}/customers.parquet")
    a = customer_sample(customers, 20, None, 42).toPandas()
    b = customer_sample(customers.repartition(7), 20, None, 42).toPandas()
    c = customer_sample(customers, 20, None, 43).toPandas()
    assert len(a) == 20 and not a.customer_id.duplicated().any()
    assert sorted(a.customer_id) == sorted(b.customer_id)
    assert sorted(a.customer_id) != sorted(c.customer_id)
    only = customer_sample(customers, 10_000, "sco", 1).toPandas()
    assert len(only) == customers.filter(F.col("business_type") == "sco").count()


def test_offer_reach_is_within_its_error_bound(spark, sf001):
    got = sj.offer_reach_approx_job(spark, sf001).toPandas().set_index("offer_id")
    exact = run_sql(sf001, """
        WITH i AS (SELECT offer_id, count(DISTINCT customer_id) AS n FROM impressions GROUP BY ALL),
        r AS (SELECT offer_id, count(DISTINCT customer_id) AS n FROM redemptions GROUP BY ALL)
        SELECT coalesce(i.offer_id, r.offer_id) AS offer_id, coalesce(i.n, 0) AS reached,
               coalesce(r.n, 0) AS redeemers
        FROM i FULL OUTER JOIN r ON i.offer_id = r.offer_id""").set_index("offer_id")
    assert set(got.index) == set(exact.index)
    for oid, row in exact.iterrows():
        for col in ("reached", "redeemers"):
            assert abs(got.loc[oid, col] - row[col]) <= max(0.05 * row[col], 5)
