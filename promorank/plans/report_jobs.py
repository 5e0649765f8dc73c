"""Report and lookup jobs over a folder of source tables, with their DuckDB statements.

Dates default as in the feature jobs: the next run date (day after the latest
order) for customer and offer reports, and the latest scored run date for
reports over recommendations.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from promorank.operators import lookups, reports
from promorank.operators.customer_features import customer_line_features, customer_order_features
from promorank.operators.offer_features import offer_features
from promorank.operators.recommendations import recommendations_of, strategy_mix
from promorank.operators.relations import purchase_lines
from promorank.plans.dates import latest_run_date, next_run_date
from promorank.plans.feature_jobs import (LATEST_SCORE_DATE_SQL,
                                          customer_line_features_sql, customer_order_features_sql,
                                          offer_features_sql)
from promorank.plans.warehouse import report_tables
from promorank.sources.tables import Tables

DEFAULT_SEARCH_TEXT = "srl"


def _recs(t: Tables, day: dt.date | None = None, n: int = 10):
    day = day or latest_run_date(t.offer_scores)
    return recommendations_of(t.offer_scores, day, n), day


def _all_lines(t: Tables) -> DataFrame:
    return purchase_lines(t.items, t.orders, t.products)


# --- lookups -------------------------------------------------------------------------------

def recommendation_feed_job(spark: SparkSession, root: str, day: dt.date | None = None,
                            category: str | None = None, own_runs: bool = False) -> DataFrame:
    t = report_tables(spark, root, own_runs)
    recs, _ = _recs(t, day)
    return lookups.recommendation_feed(recs, t.customers, t.offers, t.products, category)


def recommendation_explain_job(spark: SparkSession, root: str, own_runs: bool = False) -> DataFrame:
    t = report_tables(spark, root, own_runs)
    recs, _ = _recs(t)
    return lookups.recommendation_explain(recs, t.offers)


def recommended_customers_job(spark: SparkSession, root: str, n: int = 200, own_runs: bool = False) -> DataFrame:
    t = report_tables(spark, root, own_runs)
    return lookups.recommended_customers(t.offer_scores, t.customers, n)


def customer_sample_job(spark: SparkSession, root: str, n: int = 20, business_type: str | None = None,
                        seed: int = 42) -> DataFrame:
    return lookups.customer_sample(Tables(spark, root).customers, n, business_type, seed)


def customer_search_job(spark: SparkSession, root: str, text: str = DEFAULT_SEARCH_TEXT,
                        n: int = 20) -> DataFrame:
    return lookups.customer_search(Tables(spark, root).customers, text, n)


def product_tier_ladder_job(spark: SparkSession, root: str) -> DataFrame:
    return lookups.product_tier_ladder(Tables(spark, root).products)


def offer_shelf_price_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return lookups.offer_shelf_price(t.offers, t.products)


def catalog_labels_job(spark: SparkSession, root: str) -> DataFrame:
    return lookups.catalog_labels(Tables(spark, root).products)


def latest_step_result_job(spark: SparkSession, root: str, own_runs: bool = False) -> DataFrame:
    return lookups.latest_step_result(report_tables(spark, root, own_runs).run_log)


def metrics_history_job(spark: SparkSession, root: str, n: int = 30, own_runs: bool = False) -> DataFrame:
    return lookups.metrics_history(report_tables(spark, root, own_runs).run_log, n)


def recent_runs_job(spark: SparkSession, root: str, n: int = 10, own_runs: bool = False) -> DataFrame:
    return lookups.recent_runs(report_tables(spark, root, own_runs).run_log, n)


def run_health_job(spark: SparkSession, root: str, own_runs: bool = False) -> DataFrame:
    return lookups.run_health(report_tables(spark, root, own_runs).run_log)


STATS_TABLES = ["customers", "products", "offers", "store_orders", "order_items", "impressions",
                "redemptions", "offer_scores", "drift_log", "run_log"]


def table_stats_job(spark: SparkSession, root: str, own_runs: bool = False) -> DataFrame:
    t = report_tables(spark, root, own_runs)
    return lookups.table_stats({name: getattr(t, name) for name in STATS_TABLES}, t.offer_scores)


# --- reports -------------------------------------------------------------------------------

def customer_kpis_job(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    t = Tables(spark, root)
    day = day or next_run_date(t.orders)
    return reports.customer_kpis(customer_order_features(t.customers, t.orders, day),
                                 customer_line_features(t.customers, t.orders, t.items, t.products, day))


def segment_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.segment_distribution(Tables(spark, root).customers)


def tier_ratio_by_segment_job(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    t = Tables(spark, root)
    day = day or next_run_date(t.orders)
    lf = customer_line_features(t.customers, t.orders, t.items, t.products, day)
    return reports.tier_ratio_by_segment(lf, t.customers)


def category_share_by_segment_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.category_share_by_segment(_all_lines(t), t.customers)


def purchase_mode_breakdown_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.purchase_mode_breakdown(t.orders, t.customers)


def _offer_features(t: Tables, day: dt.date | None):
    day = day or next_run_date(t.orders)
    return offer_features(t.offers, t.products, t.impressions, t.redemptions, t.customers, day)


def offer_kpis_job(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    return reports.offer_kpis(_offer_features(Tables(spark, root), day))


def redemption_rate_by_category_job(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    return reports.redemption_rate_by_category(_offer_features(Tables(spark, root), day))


def daily_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.daily_funnel(t.impressions, t.redemptions)


def top_offers_job(spark: SparkSession, root: str, day: dt.date | None = None, n: int = 10) -> DataFrame:
    return reports.top_offers(_offer_features(Tables(spark, root), day), n)


def customer_category_profile_job(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    t = Tables(spark, root)
    lines = _all_lines(t).join(t.customers.select("customer_id"), "customer_id", "left_semi")
    return reports.customer_category_profile(lines, n)


def recommendation_diversity_job(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    t = Tables(spark, root)
    recs, _ = _recs(t, day)
    return reports.recommendation_diversity(recs, t.offers, t.products)


def offer_coverage_job(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    t = Tables(spark, root)
    recs, day = _recs(t, day)
    return reports.offer_coverage(recs, t.offers, day)


def popularity_bias_job(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    t = Tables(spark, root)
    recs, day = _recs(t, day)
    feats = offer_features(t.offers, t.products, t.impressions, t.redemptions, t.customers, day)
    return reports.popularity_bias(recs, feats)


def dataset_profile_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.dataset_profile(t.customers, t.orders, t.items)


# --- DuckDB statements ---------------------------------------------------------------------

def recs_sql(day_sql: str = LATEST_SCORE_DATE_SQL, n: int = 10) -> str:
    """A run date's top-n recommendations from offer_scores."""
    return f"""SELECT * FROM (
  SELECT s.*, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, offer_id)::INTEGER AS rank
  FROM (SELECT DISTINCT * FROM offer_scores WHERE run_date = {day_sql}) s) WHERE rank <= {n}"""


LINES_SQL = """SELECT o.customer_id, pr.category, li.*
  FROM (SELECT DISTINCT * FROM order_items) li JOIN store_orders o USING (order_id)
  JOIN products pr USING (product_id)"""

RECOMMENDATION_FEED_SQL = f"""
WITH r AS ({recs_sql()})
SELECT r.run_date, r.customer_id, r.offer_id, r.rank, round(r.score, 4) AS score, c.business_name,
       c.business_type, o.offer_type, o.discount_value, o.end_date, p.name AS product_name, p.category,
       p.brand, p.tier1_price
FROM r JOIN offers o USING (offer_id) JOIN products p ON p.product_id = o.product_id
LEFT JOIN customers c ON c.customer_id = r.customer_id
"""

RECOMMENDATION_EXPLAIN_SQL = f"""
WITH r AS ({recs_sql()})
SELECT r.customer_id, r.offer_id, r.rank, r.score, r.strategy,
  CASE WHEN r.score > 0.8 THEN 'high_score' WHEN o.campaign_type = 'personalized' THEN 'personalized'
       WHEN o.campaign_type = 'weekly_catalog' THEN 'weekly_catalog' ELSE 'popular' END AS reason
FROM r JOIN offers o USING (offer_id)
"""

RECOMMENDED_CUSTOMERS_SQL = """
SELECT customer_id, business_name, business_type, business_subtype, loyalty_tier FROM customers
WHERE customer_id IN (SELECT customer_id FROM offer_scores) ORDER BY customer_id LIMIT 200
"""

CUSTOMER_SEARCH_SQL = f"""
SELECT row_number() OVER (ORDER BY business_name, customer_id)::INTEGER AS position, * FROM (
  SELECT customer_id, business_name, business_type FROM customers
  WHERE translate(business_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        LIKE '%{DEFAULT_SEARCH_TEXT}%'
  ORDER BY business_name, customer_id LIMIT 20)
"""

PRODUCT_TIER_LADDER_SQL = """
SELECT product_id, 1 AS tier, tier1_price AS price, 1 AS min_qty, 0 AS saving_pct FROM products
UNION ALL
SELECT product_id, 2, tier2_price, tier2_min_qty, round(100 * (1 - tier2_price / tier1_price))::INTEGER
FROM products WHERE tier2_price IS NOT NULL AND tier2_min_qty IS NOT NULL
UNION ALL
SELECT product_id, 3, tier3_price, tier3_min_qty, round(100 * (1 - tier3_price / tier1_price))::INTEGER
FROM products WHERE tier3_price IS NOT NULL AND tier3_min_qty IS NOT NULL
"""

OFFER_SHELF_PRICE_SQL = """
WITH c AS (SELECT o.offer_id, p.tier1_price AS base,
             CASE WHEN o.offer_type = 'percentage' THEN p.tier1_price * (1 - o.discount_value / 100.0)
                  WHEN o.offer_type = 'fixed_amount' THEN p.tier1_price - o.discount_value END AS cand
           FROM offers o JOIN products p USING (product_id)),
pp AS (SELECT offer_id, base, CASE WHEN cand > 0 AND cand < base THEN cand END AS promo FROM c)
SELECT offer_id, base AS base_price, promo AS promo_price, coalesce(promo, base) AS shelf_price,
       round(100 * (1 - promo / base))::INTEGER AS badge_pct, coalesce(promo, base) / 1.19 AS net_price
FROM pp
"""

CATALOG_LABELS_SQL = """
WITH b AS (SELECT product_id, brand,
  replace(coalesce(subcategory, category), '_', ' ') AS kind,
  CASE WHEN brand IS NULL THEN NULL
       WHEN contains(brand, 'Casa Verdal') THEN 'Casa Verdal'
       WHEN contains(brand, 'Ulmora') THEN 'Ulmora'
       WHEN contains(brand, 'Pro Bucatar') THEN 'Pro Bucatar'
       WHEN contains(brand, 'Dornis') THEN 'Dornis'
       WHEN contains(brand, 'Linea Zori') THEN 'Linea Zori'
       WHEN regexp_matches(brand, 'brand_[0-9]+$') THEN 'Brand ' || regexp_extract(brand, 'brand_([0-9]+)$', 1)
       ELSE array_to_string(list_transform(string_split(replace(brand, '_', ' '), ' '),
                                           lambda w: upper(w[1:1]) || w[2:]), ' ') END AS brand_label
  FROM products)
SELECT product_id, brand_label, CASE WHEN brand_label IS NULL THEN kind ELSE brand_label || ' ' || kind END
  AS label FROM b
"""

def _meta(field: str, typ: str) -> str:
    return (f"CASE WHEN json_valid(metadata) AND json_type(metadata) = 'OBJECT' "
            f"THEN TRY_CAST(json_extract(metadata, '$.{field}') AS {typ}) END AS {field}")


LATEST_STEP_RESULT_SQL = f"""
WITH done AS (SELECT * FROM run_log WHERE status = 'completed'),
ev AS (SELECT 'evaluate' AS step, * EXCLUDE (step) FROM done WHERE step = 'evaluate'
       ORDER BY run_date DESC, run_id DESC LIMIT 1),
bh AS (SELECT 'behavior' AS step, * EXCLUDE (step) FROM done WHERE step = 'behavior'
       ORDER BY run_id DESC LIMIT 1),
x AS (SELECT * FROM ev UNION ALL SELECT * FROM bh)
SELECT step, run_id, run_date, {_meta('ndcg_at_k', 'DOUBLE')}, {_meta('redemption_rate_at_k', 'DOUBLE')},
       {_meta('n_customers_evaluated', 'BIGINT')}, {_meta('orders', 'BIGINT')},
       {_meta('impressions', 'BIGINT')}, {_meta('redemptions', 'BIGINT')}
FROM x
"""

METRICS_HISTORY_SQL = f"""
SELECT run_id, run_date, {_meta('ndcg_at_k', 'DOUBLE')}, {_meta('precision_at_k', 'DOUBLE')},
       {_meta('recall_at_k', 'DOUBLE')}, {_meta('mrr', 'DOUBLE')}, {_meta('redemption_rate_at_k', 'DOUBLE')},
       {_meta('k', 'INTEGER')}
FROM run_log WHERE step = 'evaluate' AND status = 'completed' AND json_valid(metadata)
  AND json_type(metadata) = 'OBJECT'
ORDER BY run_date, run_id LIMIT 30
"""

RECENT_RUNS_SQL = "SELECT * FROM run_log WHERE status <> 'started' ORDER BY run_id DESC LIMIT 10"

RUN_HEALTH_SQL = """
SELECT run_date, sum(coalesce(duration_seconds, 0.0)) AS total_seconds,
  CASE WHEN bool_or(status = 'failed') THEN 'failed'
       WHEN count(DISTINCT step) FILTER (WHERE status = 'completed') = 6 THEN 'complete'
       ELSE 'partial' END AS status,
  count(DISTINCT step) FILTER (WHERE status = 'completed') AS steps_finished
FROM run_log
WHERE status IN ('completed', 'failed')
  AND step IN ('features', 'model', 'candidates', 'scoring', 'drift', 'evaluate')
GROUP BY run_date
"""

TABLE_STATS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
    f"(SELECT max(run_date) FROM offer_scores) AS latest_run_date" for t in STATS_TABLES)

CUSTOMER_KPIS_SQL = f"""
WITH o AS ({customer_order_features_sql()}), l AS ({customer_line_features_sql()})
SELECT count(*) AS customers, avg(o.frequency) AS mean_frequency, avg(o.avg_basket_size) AS mean_basket_size,
       avg(l.promo_affinity) AS mean_promo_affinity
FROM o JOIN l USING (customer_id)
"""

SEGMENT_DISTRIBUTION_SQL = """
SELECT 'type' AS grouping, business_type, NULL::VARCHAR AS subgroup, count(*) AS customers
FROM customers GROUP BY business_type
UNION ALL
SELECT 'type_tier', business_type, loyalty_tier, count(*) FROM customers GROUP BY business_type, loyalty_tier
UNION ALL
SELECT * FROM (SELECT 'subtype', NULL::VARCHAR, business_subtype, count(*) AS n FROM customers
               GROUP BY business_subtype ORDER BY n DESC, business_subtype LIMIT 15)
"""

TIER_RATIO_BY_SEGMENT_SQL = f"""
WITH l AS ({customer_line_features_sql()}),
a AS (SELECT c.business_type, avg(tier2_purchase_ratio) AS tier2, avg(tier3_purchase_ratio) AS tier3
      FROM l JOIN customers c USING (customer_id) GROUP BY c.business_type)
SELECT business_type, 'tier2' AS tier, tier2 AS mean_ratio FROM a
UNION ALL SELECT business_type, 'tier3', tier3 FROM a
"""

CATEGORY_SHARE_BY_SEGMENT_SQL = f"""
WITH l AS (SELECT l.category, c.business_type FROM ({LINES_SQL}) l JOIN customers c USING (customer_id)),
n AS (SELECT category, business_type, count(*) AS n FROM l GROUP BY ALL),
t AS (SELECT business_type, count(*) AS total FROM l GROUP BY ALL),
g AS (SELECT DISTINCT category FROM l)
SELECT g.category, t.business_type, 100.0 * coalesce(n.n, 0) / t.total AS pct
FROM g CROSS JOIN t LEFT JOIN n ON n.category = g.category AND n.business_type = t.business_type
"""

PURCHASE_MODE_BREAKDOWN_SQL = """
WITH j AS (SELECT o.*, c.business_type FROM store_orders o JOIN customers c USING (customer_id))
SELECT purchase_mode, business_type, count(*) AS orders, avg(total_amount) AS mean_amount,
       avg(num_items) AS mean_items FROM j GROUP BY ALL
UNION ALL
SELECT purchase_mode, NULL, count(*), avg(total_amount), avg(num_items) FROM j GROUP BY purchase_mode
"""

OFFER_KPIS_SQL = f"""
WITH f AS ({offer_features_sql()})
SELECT offer_type, count(*) AS offers, avg(discount_depth) AS mean_depth,
       avg(historical_redemption_rate) AS mean_rate FROM f GROUP BY offer_type
UNION ALL
SELECT NULL, count(*), avg(discount_depth), avg(historical_redemption_rate) FROM f
"""

REDEMPTION_RATE_BY_CATEGORY_SQL = f"""
WITH f AS ({offer_features_sql()}),
a AS (SELECT category, avg(historical_redemption_rate) AS mean_rate, count(*) AS offers FROM f GROUP BY ALL)
SELECT category, mean_rate, offers,
       row_number() OVER (ORDER BY mean_rate, category)::INTEGER AS position FROM a
"""

DAILY_FUNNEL_SQL = """
WITH i AS (SELECT CAST(shown_timestamp AS DATE) AS d, count(*) AS n FROM impressions GROUP BY ALL),
r AS (SELECT CAST(redeemed_timestamp AS DATE) AS d, count(*) AS n FROM redemptions GROUP BY ALL)
SELECT coalesce(i.d, r.d) AS event_date, coalesce(i.n, 0) AS impressions, coalesce(r.n, 0) AS redemptions
FROM i FULL OUTER JOIN r ON i.d = r.d
"""

TOP_OFFERS_SQL = f"""
WITH f AS ({offer_features_sql()})
SELECT row_number() OVER (ORDER BY historical_redemption_rate DESC, offer_id)::INTEGER AS position, offer_id,
       historical_redemption_rate, discount_depth, total_impressions, total_redemptions
FROM f ORDER BY historical_redemption_rate DESC, offer_id LIMIT 10
"""

CUSTOMER_CATEGORY_PROFILE_SQL = f"""
WITH l AS (SELECT * FROM ({LINES_SQL}) WHERE customer_id IN (SELECT customer_id FROM customers)),
n AS (SELECT customer_id, category, count(*) AS lines FROM l GROUP BY ALL)
SELECT * FROM (SELECT customer_id, category, lines,
  row_number() OVER (PARTITION BY customer_id ORDER BY lines DESC, category)::INTEGER AS rank FROM n)
WHERE rank <= 10
"""

RECOMMENDATION_DIVERSITY_SQL = f"""
WITH r AS ({recs_sql()}),
per AS (SELECT r.customer_id, count(DISTINCT p.category) AS categories
        FROM r JOIN offers o USING (offer_id) JOIN products p ON p.product_id = o.product_id
        GROUP BY r.customer_id)
SELECT categories, count(*) AS customers, (SELECT avg(categories) FROM per) AS mean_categories,
       (SELECT min(categories) FROM per) AS min_categories, (SELECT max(categories) FROM per) AS max_categories
FROM per GROUP BY categories
"""

OFFER_COVERAGE_SQL = f"""
WITH r AS ({recs_sql()}),
a AS (SELECT count(*) AS n FROM offers WHERE start_date <= {LATEST_SCORE_DATE_SQL}
      AND end_date >= {LATEST_SCORE_DATE_SQL})
SELECT (SELECT count(DISTINCT offer_id) FROM r) AS recommended_offers, a.n AS active_offers,
       (SELECT count(DISTINCT offer_id) FROM r) / greatest(a.n, 1) AS coverage FROM a
"""

POPULARITY_BIAS_SQL = f"""
WITH r AS ({recs_sql()}), f AS ({offer_features_sql(LATEST_SCORE_DATE_SQL)}),
t AS (SELECT offer_id, count(*) AS times_recommended FROM r GROUP BY ALL)
SELECT row_number() OVER (ORDER BY times_recommended DESC, t.offer_id)::INTEGER AS position, t.offer_id,
       times_recommended, f.total_impressions, f.historical_redemption_rate
FROM t LEFT JOIN f USING (offer_id) ORDER BY times_recommended DESC, t.offer_id LIMIT 15
"""

DATASET_PROFILE_SQL = """
SELECT 'business_type' AS dimension, business_type AS value, count(*) AS rows FROM customers GROUP BY ALL
UNION ALL SELECT 'purchase_mode', purchase_mode, count(*) FROM store_orders GROUP BY ALL
UNION ALL SELECT 'tier_applied', CAST(tier_applied AS VARCHAR), count(*) FROM order_items GROUP BY ALL
"""


def strategy_mix_job(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """How much each retrieval strategy contributes to candidates and to the top ``n``, per run date."""
    return strategy_mix(Tables(spark, root).offer_scores, n)


STRATEGY_MIX_SQL = """
WITH s AS (SELECT DISTINCT * FROM offer_scores),
r AS (SELECT *, row_number() OVER (PARTITION BY run_date, customer_id ORDER BY score DESC, offer_id) AS rk FROM s),
a AS (SELECT run_date, strategy, count(*) AS candidates, count(*) FILTER (WHERE rk <= 10) AS recommended,
             avg(score) AS mean_score FROM r GROUP BY ALL)
SELECT run_date, strategy, candidates, candidates / sum(candidates) OVER (PARTITION BY run_date) AS candidate_share,
       recommended,
       coalesce(recommended / nullif(sum(recommended) OVER (PARTITION BY run_date), 0), 0.0) AS recommended_share,
       mean_score
FROM a
"""


def campaign_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    """Impressions, redemptions, redemption rate and discount given per offer campaign type."""
    t = Tables(spark, root)
    return reports.campaign_funnel(t.offers, t.impressions, t.redemptions)


CAMPAIGN_FUNNEL_SQL = """
WITH i AS (SELECT offer_id, count(DISTINCT impression_id) AS imp FROM impressions GROUP BY ALL),
r AS (SELECT offer_id, count(*) AS red, sum(coalesce(discount_amount_applied, 0)) AS disc
      FROM (SELECT DISTINCT redemption_id, offer_id, discount_amount_applied FROM redemptions) GROUP BY ALL)
SELECT o.campaign_type, count(*) AS offers, coalesce(sum(i.imp), 0)::BIGINT AS impressions,
       coalesce(sum(r.red), 0)::BIGINT AS redemptions,
       coalesce(sum(r.red), 0) / greatest(coalesce(sum(i.imp), 0), 1) AS rate,
       round(coalesce(sum(r.disc), 0), 2) AS discount_given
FROM offers o LEFT JOIN i USING (offer_id) LEFT JOIN r USING (offer_id)
GROUP BY o.campaign_type
"""


def channel_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    """Impressions, redemptions, redemption rate and discount given per recorded channel."""
    t = Tables(spark, root)
    return reports.channel_funnel(t.impressions, t.redemptions)


CHANNEL_FUNNEL_SQL = """
WITH i AS (SELECT channel, count(DISTINCT impression_id) AS n FROM impressions GROUP BY ALL),
r AS (SELECT channel, count(*) AS n, sum(coalesce(discount_amount_applied, 0)) AS disc
      FROM (SELECT DISTINCT redemption_id, channel, discount_amount_applied FROM redemptions) GROUP BY ALL)
SELECT coalesce(i.channel, r.channel) AS channel, coalesce(i.n, 0)::BIGINT AS impressions,
       coalesce(r.n, 0)::BIGINT AS redemptions, coalesce(r.n, 0) / greatest(coalesce(i.n, 0), 1) AS rate,
       round(coalesce(r.disc, 0), 2) AS discount_given
FROM i FULL OUTER JOIN r ON i.channel IS NOT DISTINCT FROM r.channel
"""
