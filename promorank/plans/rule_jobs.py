"""Business-rule jobs over a folder of source tables, with their DuckDB statements."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promorank.operators import rules
from promorank.operators.recommendations import recommendations_of
from promorank.operators.relations import on_day, purchase_lines
from promorank.operators.reports import customer_category_profile
from promorank.plans.dates import latest_run_date, next_run_date
from promorank.plans.feature_jobs import NEXT_RUN_DATE_SQL
from promorank.sources.tables import Tables

TIER_COLS = ("category", "tier1_price", "tier2_price", "tier2_min_qty", "tier3_price", "tier3_min_qty")
PROMO_PRODUCTS = 50
VISIT_DAYS = 7


def price_order_lines_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    lines = purchase_lines(t.items, t.orders, t.products, product_cols=TIER_COLS,
                           order_cols=("customer_id", "order_timestamp", "purchase_mode"))
    return rules.price_order_lines(lines)


def order_total_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    # Dealt by order first, repeated lines and totals are both found without another shuffle.
    lines = (t.items.repartition("order_id").dropDuplicates(["order_id", "order_item_id"])
             .join(t.products.select("product_id", "tier1_price"), "product_id"))
    return rules.order_totals(t.orders, lines)


def redemption_cost_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rules.redemption_cost(t.distinct("redemptions"), t.offers, t.products)


def attribute_to_order_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rules.attribute_to_order(t.distinct("redemptions"), t.orders)


def _top_categories(t: Tables, n: int) -> DataFrame:
    lines = purchase_lines(t.items, t.orders, t.products).join(
        t.customers.select("customer_id"), "customer_id", "left_semi")
    return customer_category_profile(lines, n).select("customer_id", "category")


def exposure_weights_job(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    t = Tables(spark, root)
    day = day or next_run_date(t.orders)
    d = F.lit(day)
    active = (t.offers.filter((F.col("start_date") <= d) & (F.col("end_date") >= d))
              .join(t.products.select("product_id", "category"), "product_id")
              .select("offer_id", "category", "business_type_scope", "store_scope"))
    return rules.exposure_weights(t.customers, active, _top_categories(t, 5))


def delivery_plan_job(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Deliveries of the latest run strictly before ``day`` (default: the day after the latest run)."""
    t = Tables(spark, root)
    scores = t.offer_scores if day is None else t.offer_scores.filter(F.col("run_date") < F.lit(day))
    prior = latest_run_date(scores)
    if prior is None:
        return rules.delivery_plan(recommendations_of(scores.limit(0), dt.date.min), t.customers)
    return rules.delivery_plan(recommendations_of(scores, prior), t.customers)


def daily_activity_summary_job(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """One day's activity; by default the calendar date of the latest order."""
    t = Tables(spark, root)
    day = day or (next_run_date(t.orders) - dt.timedelta(days=1))
    lines = purchase_lines(t.items, t.orders.filter(on_day("order_timestamp", day)), t.products)
    return rules.daily_activity_summary(t.orders, lines, t.customers, t.impressions, t.redemptions, day)


def reprice_catalog_job(spark: SparkSession, root: str, tier_rules: DataFrame | None = None,
                        own_brand_factor: float = 1.0) -> DataFrame:
    return rules.reprice_catalog(Tables(spark, root).products, tier_rules, own_brand_factor)


def heuristic_propensity_job(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Model-free propensity of the latest scored run's candidate pairs."""
    t = Tables(spark, root)
    day = day or latest_run_date(t.offer_scores)
    pairs = t.offer_scores.filter(F.col("run_date") == F.lit(day)).select("customer_id", "offer_id").distinct()
    lines = purchase_lines(t.items, t.orders, t.products)
    bought = lines.select("customer_id", "product_id").distinct()
    return rules.heuristic_propensity(pairs, t.customers, t.offers, t.products, _top_categories(t, 5), bought)


def visit_propensity_job(spark: SparkSession, root: str, first: dt.date | None = None,
                         days: int = VISIT_DAYS) -> DataFrame:
    """Visit probabilities for every customer over the week starting at the next run date."""
    t = Tables(spark, root)
    first = first or next_run_date(t.orders)
    cal = rules.calendar_frame(spark, first, first + dt.timedelta(days=days - 1))
    return rules.visit_propensity(t.customers, cal)


def expected_category_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return rules.expected_category_mix(Tables(spark, root).customers)


def select_promo_products_job(spark: SparkSession, root: str, n: int = PROMO_PRODUCTS) -> DataFrame:
    return rules.select_promo_products(Tables(spark, root).products, n)


# --- DuckDB statements ---------------------------------------------------------------------

PRICE_ORDER_LINES_SQL = """
WITH l AS (SELECT li.order_item_id, li.quantity, li.unit_price, o.purchase_mode, p.*
           FROM (SELECT DISTINCT * FROM order_items) li JOIN store_orders o USING (order_id)
           JOIN products p ON p.product_id = li.product_id),
t AS (SELECT *, CASE WHEN purchase_mode = 'individual' THEN 1
          WHEN tier3_price IS NOT NULL AND tier3_min_qty IS NOT NULL AND quantity >= tier3_min_qty THEN 3
          WHEN tier2_price IS NOT NULL AND tier2_min_qty IS NOT NULL AND quantity >= tier2_min_qty THEN 2
          ELSE 1 END AS tier FROM l),
e AS (SELECT *, round(greatest(0.5, CASE tier WHEN 3 THEN tier3_price WHEN 2 THEN tier2_price
                                             ELSE tier1_price END), 2) AS price FROM t)
SELECT order_item_id, tier::INTEGER AS expected_tier, price AS expected_unit_price,
       greatest(0.0, tier1_price - price) AS expected_tier_savings, round(unit_price, 2) = price AS price_matches
FROM e
"""

ORDER_TOTAL_RECONCILIATION_SQL = """
WITH l AS (SELECT li.*, p.tier1_price FROM (SELECT DISTINCT * FROM order_items) li
           JOIN products p USING (product_id)),
a AS (SELECT order_id, round(sum(((unit_price - discount_amount) * quantity)::DECIMAL(24, 6)), 2)::DOUBLE AS lt,
             round(sum((tier1_price * quantity)::DECIMAL(24, 6)), 2)::DOUBLE AS t1,
             sum(quantity) AS q, count(*) AS n FROM l GROUP BY order_id)
SELECT o.order_id, coalesce(a.lt, 0.0) AS line_total, coalesce(a.t1, 0.0) AS tier1_total,
       coalesce(a.q, 0)::BIGINT AS line_quantity, coalesce(a.n, 0)::BIGINT AS line_count,
       abs(o.total_amount - coalesce(a.lt, 0.0)) < 0.005 AS total_matches,
       o.num_items = coalesce(a.n, 0) AS count_matches
FROM store_orders o LEFT JOIN a USING (order_id)
"""

REDEMPTION_COST_SQL = """
SELECT r.redemption_id, o.offer_type,
  round(CASE WHEN o.offer_type IN ('percentage', 'volume_bonus') THEN p.tier1_price * o.discount_value / 100.0
             WHEN o.offer_type = 'fixed_amount' THEN least(o.discount_value, p.tier1_price)
             WHEN o.offer_type = 'buy_x_get_y' THEN p.tier1_price
             WHEN o.offer_type = 'bundle' THEN o.discount_value ELSE 0.0 END::DECIMAL(20, 8), 2)::DOUBLE AS cost,
  r.discount_amount_applied AS stored
FROM (SELECT DISTINCT * FROM redemptions) r JOIN offers o USING (offer_id) JOIN products p USING (product_id)
"""

ATTRIBUTE_TO_ORDER_SQL = """
WITH r AS (SELECT DISTINCT * FROM redemptions),
nxt AS (SELECT r.redemption_id, arg_min(o.order_id, (o.order_timestamp, o.order_id)) AS oid
        FROM r JOIN store_orders o ON o.customer_id = r.customer_id
         AND o.order_timestamp >= CAST(CAST(r.redeemed_timestamp AS DATE) AS TIMESTAMP)
        GROUP BY r.redemption_id),
lst AS (SELECT customer_id, arg_max(order_id, (order_timestamp, order_id)) AS oid FROM store_orders
        GROUP BY customer_id)
SELECT r.redemption_id, r.customer_id, coalesce(nxt.oid, lst.oid) AS attributed_order_id,
       coalesce(coalesce(nxt.oid, lst.oid) = r.order_id, false) AS matches_stored
FROM r LEFT JOIN nxt USING (redemption_id) LEFT JOIN lst ON lst.customer_id = r.customer_id
"""


def _top5_sql() -> str:
    return """(SELECT customer_id, category FROM (
  SELECT customer_id, category, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, category) AS rk
  FROM (SELECT o.customer_id, p.category, count(*) AS n
        FROM (SELECT DISTINCT * FROM order_items) li JOIN store_orders o USING (order_id)
        JOIN products p ON p.product_id = li.product_id
        WHERE o.customer_id IN (SELECT customer_id FROM customers) GROUP BY ALL)) WHERE rk <= 5)"""


EXPOSURE_WEIGHTS_SQL = f"""
WITH a AS (SELECT o.offer_id, p.category, o.business_type_scope AS bts, o.store_scope AS ss
           FROM offers o JOIN products p USING (product_id)
           WHERE o.start_date <= {NEXT_RUN_DATE_SQL} AND o.end_date >= {NEXT_RUN_DATE_SQL}),
top AS {_top5_sql()},
raw AS (SELECT c.customer_id, a.offer_id,
   (CASE WHEN EXISTS (SELECT 1 FROM top WHERE top.customer_id = c.customer_id AND top.category = a.category)
         THEN 3.0 ELSE 1.0 END)
 * (CASE WHEN a.bts IS NOT NULL AND a.bts <> ''
          AND NOT coalesce(list_contains(string_split(a.bts, ','), c.business_type), false) THEN 0.0 ELSE 1.0 END)
 * (CASE WHEN a.ss IS NOT NULL AND a.ss <> ''
          AND NOT coalesce(list_contains(string_split(a.ss, ','), CAST(c.home_store_id AS VARCHAR)), false)
         THEN 0.3 ELSE 1.0 END) AS w
 FROM customers c CROSS JOIN a),
s AS (SELECT customer_id, sum(w) AS total FROM raw GROUP BY ALL)
SELECT raw.customer_id, raw.offer_id, raw.w / s.total AS weight
FROM raw JOIN s USING (customer_id) WHERE s.total > 0 AND raw.w > 0
"""

DELIVERY_PLAN_SQL = """
WITH r AS (SELECT * FROM (
  SELECT s.*, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, offer_id)::INTEGER AS rank
  FROM (SELECT DISTINCT * FROM offer_scores WHERE run_date = (
        SELECT max(run_date) FROM offer_scores WHERE run_date < (SELECT max(run_date) + 1 FROM offer_scores))) s)
  WHERE rank <= 10),
ch AS (SELECT customer_id, 'email' AS channel, 0.30 AS w FROM customers WHERE email_consent
       UNION ALL SELECT customer_id, 'sms', 0.15 FROM customers WHERE sms_consent
       UNION ALL SELECT customer_id, 'app', 0.25 FROM customers WHERE app_registered),
tot AS (SELECT customer_id, sum(w) AS t FROM ch GROUP BY ALL)
SELECT r.run_date, r.customer_id, r.offer_id, r.rank, ch.channel, ch.w / tot.t AS channel_weight
FROM r JOIN customers c USING (customer_id) LEFT JOIN ch ON ch.customer_id = r.customer_id
LEFT JOIN tot ON tot.customer_id = r.customer_id
"""

DAILY_ACTIVITY_SUMMARY_SQL = f"""
WITH p AS (SELECT {NEXT_RUN_DATE_SQL} - 1 AS d),
o AS (SELECT DISTINCT so.* FROM store_orders so, p WHERE CAST(so.order_timestamp AS DATE) = p.d),
oc AS (SELECT o.*, c.business_type FROM o LEFT JOIN customers c USING (customer_id)),
li AS (SELECT DISTINCT li.order_item_id, pr.category
       FROM (SELECT DISTINCT * FROM order_items) li JOIN o USING (order_id) JOIN products pr USING (product_id)),
tc AS (SELECT category FROM li GROUP BY category ORDER BY count(*) DESC, category LIMIT 1),
x AS (SELECT (SELECT count(*) FROM o) AS orders,
  (SELECT count(DISTINCT impression_id) FROM impressions, p WHERE CAST(shown_timestamp AS DATE) = p.d) AS impressions,
  (SELECT count(DISTINCT redemption_id) FROM redemptions, p WHERE CAST(redeemed_timestamp AS DATE) = p.d)
    AS redemptions,
  (SELECT count(*) FROM oc WHERE business_type = 'horeca') AS horeca_orders,
  (SELECT count(*) FROM oc WHERE business_type = 'trader') AS trader_orders,
  (SELECT count(*) FROM oc WHERE business_type = 'sco') AS sco_orders,
  (SELECT count(*) FROM oc WHERE business_type = 'freelancer') AS freelancer_orders,
  (SELECT round(avg(num_items), 1) FROM o) AS mean_basket,
  (SELECT category FROM tc) AS top_category)
SELECT orders, impressions, redemptions, round(redemptions / greatest(impressions, 1), 4) AS rate,
       horeca_orders, trader_orders, sco_orders, freelancer_orders, mean_basket, top_category FROM x
"""

REPRICE_CATALOG_SQL = """
WITH b AS (SELECT product_id, round(tier1_price, 2) AS t1 FROM products)
SELECT product_id, t1 AS new_tier1, round(t1::DECIMAL(20, 2) * 0.95, 2)::DOUBLE AS new_tier2, 5 AS tier2_qty,
       round(t1::DECIMAL(20, 2) * 0.90, 2)::DOUBLE AS new_tier3, 20 AS tier3_qty FROM b
"""
