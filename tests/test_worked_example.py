"""A worked example with values derived by hand from the definitions.

Two customers, three products, four orders and three offers around the run
date 2024-01-22; every value below was computed on paper. All rows are made
up for the test.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from promorank.plans import ranking_jobs as rk
from promorank.plans import rule_jobs as bj
from promorank.sources.tables import SCHEMAS

DAY = dt.date(2024, 1, 22)
T = dt.datetime


def _rows(name, rows):
    cols = SCHEMAS[name].fieldNames()
    return [tuple(r.get(c) for c in cols) for r in rows]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("worked")
    loaded = T(2024, 1, 23)
    tables = {
        "customers": [
            dict(customer_id=1, business_name="Bistro Unu", business_type="horeca", business_subtype="restaurant",
                 card_number="C1", card_issue_date=dt.date(2020, 1, 1), home_store_id=1,
                 join_date=dt.date(2020, 1, 1), loyalty_tier="star", email_consent=True),
            dict(customer_id=2, business_name="Birou Doi", business_type="sco", business_subtype="office",
                 card_number="C2", card_issue_date=dt.date(2020, 1, 1), home_store_id=11,
                 join_date=dt.date(2020, 1, 1), loyalty_tier="classic")],
        "products": [
            dict(product_id=1, name="beef", category="meat_poultry", is_own_brand=False, tier1_price=20.0,
                 tier2_price=18.0, tier2_min_qty=3, tier3_price=15.0, tier3_min_qty=10, margin=0.10,
                 unit_type="kg", pack_size=1, is_daily_price=False),
            dict(product_id=2, name="coffee", category="coffee_tea", is_own_brand=True, tier1_price=10.0,
                 tier2_price=9.0, tier2_min_qty=6, tier3_price=8.0, tier3_min_qty=24, margin=None,
                 unit_type="pc", pack_size=1, is_daily_price=False),
            dict(product_id=3, name="paper", category="office_supplies", is_own_brand=False, tier1_price=5.0,
                 margin=0.20, unit_type="pc", pack_size=1, is_daily_price=False)],
        "store_orders": [
            dict(order_id=1, customer_id=1, store_id=1, order_timestamp=T(2023, 10, 24), total_amount=5.0,
                 total_quantity=1, num_items=1, purchase_mode="business", created_at=loaded),
            dict(order_id=2, customer_id=1, store_id=1, order_timestamp=T(2024, 1, 8, 12), total_amount=198.6,
                 total_quantity=16, num_items=2, purchase_mode="business", created_at=loaded),
            dict(order_id=3, customer_id=1, store_id=1, order_timestamp=T(2024, 1, 15, 12), total_amount=20.0,
                 total_quantity=1, num_items=1, purchase_mode="individual", created_at=loaded),
            dict(order_id=4, customer_id=1, store_id=1, order_timestamp=T(2024, 1, 22, 9), total_amount=10.0,
                 total_quantity=1, num_items=1, purchase_mode="business", created_at=loaded)],
        "order_items": [
            dict(order_item_id=1, order_id=1, product_id=3, quantity=1, unit_price=5.0, tier_applied=1,
                 tier_savings=0.0, is_promo=False, discount_amount=0.0, created_at=loaded),
            dict(order_item_id=2, order_id=2, product_id=1, quantity=10, unit_price=15.0, tier_applied=3,
                 tier_savings=5.0, is_promo=False, discount_amount=0.0, created_at=loaded),
            dict(order_item_id=3, order_id=2, product_id=2, quantity=6, unit_price=9.0, tier_applied=2,
                 tier_savings=1.0, is_promo=True, discount_amount=0.9, offer_id=2, created_at=loaded),
            dict(order_item_id=4, order_id=3, product_id=1, quantity=1, unit_price=20.0, tier_applied=1,
                 tier_savings=0.0, is_promo=False, discount_amount=0.0, created_at=loaded),
            dict(order_item_id=5, order_id=4, product_id=2, quantity=1, unit_price=10.0, tier_applied=1,
                 tier_savings=0.0, is_promo=False, discount_amount=0.0, created_at=loaded)],
        "offers": [
            dict(offer_id=1, product_id=1, offer_type="percentage", discount_value=20.0,
                 start_date=dt.date(2024, 1, 10), end_date=dt.date(2024, 1, 22), campaign_type="personalized",
                 business_type_scope="horeca"),
            dict(offer_id=2, product_id=2, offer_type="fixed_amount", discount_value=2.5,
                 start_date=dt.date(2024, 1, 1), end_date=dt.date(2024, 1, 31), campaign_type="weekly_catalog",
                 store_scope="1,2"),
            dict(offer_id=3, product_id=3, offer_type="bundle", discount_value=10.0,
                 start_date=dt.date(2024, 1, 1), end_date=dt.date(2024, 1, 31), campaign_type="seasonal")],
        "impressions": [
            dict(impression_id=1, customer_id=1, offer_id=1, shown_timestamp=T(2024, 1, 10, 12), created_at=loaded),
            dict(impression_id=2, customer_id=1, offer_id=1, shown_timestamp=T(2024, 1, 16, 12), created_at=loaded),
            dict(impression_id=3, customer_id=1, offer_id=1, shown_timestamp=T(2024, 1, 22, 10), created_at=loaded),
            dict(impression_id=4, customer_id=1, offer_id=2, shown_timestamp=T(2024, 1, 1, 12), created_at=loaded),
            dict(impression_id=5, customer_id=2, offer_id=3, shown_timestamp=T(2024, 1, 5, 12), created_at=loaded)],
        "redemptions": [
            dict(redemption_id=1, customer_id=1, offer_id=1, order_id=3, redeemed_timestamp=T(2024, 1, 15, 12),
                 created_at=loaded),
            dict(redemption_id=2, customer_id=1, offer_id=2, order_id=2, redeemed_timestamp=T(2024, 1, 8, 12),
                 created_at=loaded)],
        "offer_scores": [
            dict(run_date=DAY, customer_id=c, offer_id=o, score=0.5, strategy="category_affinity")
            for c, o in [(1, 1), (1, 3), (2, 1)]],
        "drift_log": [],
        "run_log": [],
    }
    for name, rows in tables.items():
        spark.createDataFrame(_rows(name, rows), SCHEMAS[name]).coalesce(1).write.parquet(
            str(folder / f"{name}.parquet"))
    return str(folder)


def close(a, b, tol=1e-4):
    return a is not None and math.isclose(a, b, abs_tol=tol)


def test_retrieval(spark, root):
    pool = rk.candidate_pool_job(spark, root, DAY).toPandas()
    got = {(r.customer_id, r.offer_id): r.strategy for r in pool.itertuples()}
    assert got == {(1, 1): "category_affinity", (1, 2): "category_affinity", (2, 3): "category_affinity",
                   (1, 3): "repeat_purchase"}


def test_labels(spark, root):
    labels = rk.label_impressions_job(spark, root, DAY).toPandas()
    assert set(zip(labels.customer_id, labels.offer_id, labels.label)) == {(1, 1, 1), (1, 1, 0), (2, 3, 0),
                                                                           (1, 2, 1)}


def test_heuristic_propensity(spark, root):
    f = bj.heuristic_propensity_job(spark, root, DAY).toPandas().set_index(["customer_id", "offer_id"])
    assert close(f.loc[(1, 1), "propensity"], 0.16065, 1e-9)
