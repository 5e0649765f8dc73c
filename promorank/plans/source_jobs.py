"""Ingestion and data-quality jobs over a folder of source tables, with their DuckDB statements."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promorank.functions.columns import midnight
from promorank.plans.warehouse import output_path
from promorank.sources import quality
from promorank.sources.arrivals import FactStore, arrival_dates, arrived_on
from promorank.sources.tables import Tables

#: Everything that arrived before this date is loaded as one batch, and each later day as one.
FIRST_DAILY_BATCH = dt.date(2026, 1, 26)
INTEGRITY_TABLES = ["customers", "products", "offers", "store_orders", "order_items", "impressions",
                    "redemptions"]


def integrity_report_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.integrity_report({name: getattr(t, name) for name in INTEGRITY_TABLES})


def days_between(ts_col: str, first: dt.date, last: dt.date) -> F.Column:
    """Timestamps from the start of one day to the end of another, as a range the scan can filter by."""
    return (F.col(ts_col) >= midnight(first)) & (F.col(ts_col) < midnight(last + dt.timedelta(days=1)))


def load_order_facts_job(spark: SparkSession, root: str, first: dt.date | None = None,
                         last: dt.date | None = None) -> DataFrame:
    """Validate order lines, store clean and quarantined lines by day, return the stored clean lines.

    With ``first`` (and ``last``, the same day by default) only the order days in
    between are read and replaced. Lines without an order have no day, so only a full load stores them.
    """
    t = Tables(spark, root)
    path = output_path(spark, root, "order_facts")
    if first is None:
        quality.write_classified(quality.classify_order_lines(t.items, t.orders, t.products), path, "order_date")
    else:
        orders = t.orders.filter(days_between("order_timestamp", first, last or first))
        lines = quality.classify_order_lines(t.items, orders, t.products).filter("order_date IS NOT NULL")
        quality.write_classified(lines, path, "order_date", days_only=True)
    return quality.read_clean(spark, path, quality.ORDER_FACT_COLUMNS, "order_date")


def load_event_facts_job(spark: SparkSession, root: str, first: dt.date | None = None,
                         last: dt.date | None = None) -> DataFrame:
    """Validate impressions and redemptions, store clean and quarantined events by day, return clean ones.

    With ``first`` (and ``last``, the same day by default) only the days in between are read and replaced.
    """
    t = Tables(spark, root)
    path = output_path(spark, root, "event_facts")
    impressions, redemptions = t.impressions, t.redemptions
    if first is not None:
        impressions = impressions.filter(days_between("shown_timestamp", first, last or first))
        redemptions = redemptions.filter(days_between("redeemed_timestamp", first, last or first))
    classified = quality.classify_events(impressions, redemptions, t.customers, t.offers)
    quality.write_classified(classified, path, "event_date", days_only=first is not None)
    return quality.read_clean(spark, path, quality.EVENT_FACT_COLUMNS, "event_date")


def fact_store(spark: SparkSession, root: str, first: dt.date = FIRST_DAILY_BATCH) -> FactStore:
    """The facts that ``incremental_fact_load_job`` has stored."""
    return FactStore(spark, output_path(spark, root, f"arrived_facts_from_{first}"))


def incremental_fact_load_job(spark: SparkSession, root: str, first: dt.date = FIRST_DAILY_BATCH,
                              last: dt.date | None = None) -> DataFrame:
    """Load what has arrived, batch by batch, up to ``last``; return the ledger of all batches.

    Finished batches are skipped, so a later call goes on where this one ended or stopped.
    """
    t, store = Tables(spark, root), fact_store(spark, root, first)
    for batch, received in arrival_dates(t, first).items():
        if last is None or batch <= last:
            store.load(t, batch, arrived_on(batch, first), received)
    return store.ledger()


def quarantine_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """How many order lines and events ingestion would reject, per reason and day."""
    t = Tables(spark, root)
    lines = quality.classify_order_lines(t.items, t.orders, t.products)
    events = quality.classify_events(t.impressions, t.redemptions, t.customers, t.offers)
    return quality.quarantine_summary(lines, events)


def offer_reach_approx_job(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers reached and redeeming per offer (HyperLogLog++ sketches)."""
    t = Tables(spark, root)
    reached = t.impressions.groupBy("offer_id").agg(F.approx_count_distinct("customer_id", rsd).alias("reached"))
    redeemers = t.redemptions.groupBy("offer_id").agg(
        F.approx_count_distinct("customer_id", rsd).alias("redeemers"))
    return (reached.join(redeemers, "offer_id", "full")
            .select("offer_id", F.coalesce("reached", F.lit(0)).cast("long").alias("reached"),
                    F.coalesce("redeemers", F.lit(0)).cast("long").alias("redeemers")))


# --- DuckDB statements ---------------------------------------------------------------------

_KEYS = {"customers": "customer_id", "products": "product_id", "offers": "offer_id",
         "store_orders": "order_id", "order_items": "order_item_id", "impressions": "impression_id",
         "redemptions": "redemption_id"}
_REFS = {"offers": ["product_id"], "store_orders": ["customer_id"],
         "order_items": ["order_id", "product_id", "offer_id"], "impressions": ["customer_id", "offer_id"],
         "redemptions": ["customer_id", "offer_id", "order_id"]}


def _check(table: str, check: str, column: str, expr: str, source: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{check}' AS check_name, '{column}' AS column_name, "
            f"({expr})::BIGINT AS violations FROM {source}")


def _integrity_sql() -> str:
    parts = []
    for name, cols in quality.REQUIRED.items():
        key = _KEYS[name]
        parts.append(_check(name, "duplicate_key", key, f"count({key}) - count(DISTINCT {key})", name))
        parts += [_check(name, "null", c, f"count(*) FILTER (WHERE {c} IS NULL)", name) for c in cols]
        for c in _REFS.get(name, []):
            target = quality.REFERENCES[c]
            parts.append(_check(name, "orphan", c, "count(*)",
                                f"{name} x WHERE x.{c} IS NOT NULL AND NOT EXISTS "
                                f"(SELECT 1 FROM {target} y WHERE y.{c} = x.{c})"))
    parts.append(_check("offers", "bad_interval", "end_date", "count(*) FILTER (WHERE end_date < start_date)",
                        "offers"))
    return "\nUNION ALL ".join(parts)


INTEGRITY_REPORT_SQL = _integrity_sql()

LOAD_ORDER_FACTS_SQL = """
SELECT li.order_item_id, li.order_id, o.customer_id, CAST(o.order_timestamp AS DATE) AS order_date,
       li.product_id, li.quantity, li.unit_price, li.is_promo, li.discount_amount
FROM (SELECT DISTINCT * FROM order_items) li JOIN store_orders o USING (order_id)
WHERE li.product_id IN (SELECT product_id FROM products) AND li.quantity > 0
"""

LOAD_EVENT_FACTS_SQL = """
WITH ev AS (SELECT DISTINCT 'impression' AS kind, impression_id AS event_id, customer_id, offer_id,
                   shown_timestamp AS event_time, channel FROM impressions
            UNION ALL
            SELECT DISTINCT 'redemption', redemption_id, customer_id, offer_id, redeemed_timestamp, channel
            FROM redemptions)
SELECT kind, event_id, customer_id, offer_id, event_time, CAST(event_time AS DATE) AS event_date, channel
FROM ev WHERE customer_id IN (SELECT customer_id FROM customers) AND offer_id IN (SELECT offer_id FROM offers)
"""

OFFER_REACH_APPROX_SQL = """
WITH i AS (SELECT offer_id, count(DISTINCT customer_id) AS n FROM impressions GROUP BY ALL),
r AS (SELECT offer_id, count(DISTINCT customer_id) AS n FROM redemptions GROUP BY ALL)
SELECT coalesce(i.offer_id, r.offer_id) AS offer_id, coalesce(i.n, 0) AS reached, coalesce(r.n, 0) AS redeemers
FROM i FULL OUTER JOIN r ON i.offer_id = r.offer_id
"""

QUARANTINE_SUMMARY_SQL = """
WITH li AS (SELECT DISTINCT * FROM order_items),
l AS (SELECT CASE WHEN o.order_id IS NULL THEN 'orphan_order'
                  WHEN p.product_id IS NULL THEN 'unknown_product'
                  WHEN li.quantity <= 0 THEN 'bad_quantity' END AS reason,
             CAST(o.order_timestamp AS DATE) AS day
      FROM li LEFT JOIN store_orders o USING (order_id) LEFT JOIN products p ON p.product_id = li.product_id),
ev AS (SELECT DISTINCT 'impressions' AS source, impression_id AS id, customer_id, offer_id,
              CAST(shown_timestamp AS DATE) AS day FROM impressions
       UNION ALL
       SELECT DISTINCT 'redemptions', redemption_id, customer_id, offer_id, CAST(redeemed_timestamp AS DATE)
       FROM redemptions),
e AS (SELECT ev.source, CASE WHEN c.customer_id IS NULL THEN 'unknown_customer'
                             WHEN f.offer_id IS NULL THEN 'unknown_offer' END AS reason, ev.day
      FROM ev LEFT JOIN customers c USING (customer_id) LEFT JOIN offers f ON f.offer_id = ev.offer_id)
SELECT 'order_items' AS source, reason, day, count(*) AS rows FROM l WHERE reason IS NOT NULL GROUP BY ALL
UNION ALL
SELECT source, reason, day, count(*) AS rows FROM e WHERE reason IS NOT NULL GROUP BY ALL
"""

INCREMENTAL_FACT_LOAD_SQL = f"""
WITH a AS (SELECT DATE '{FIRST_DAILY_BATCH}' - 1 AS d),
o AS (SELECT DISTINCT order_id, CAST(order_timestamp AS DATE) AS day, greatest(CAST(created_at AS DATE), a.d) AS b
      FROM store_orders, a),
l AS (SELECT DISTINCT li.order_item_id AS id, greatest(CAST(li.created_at AS DATE), a.d) AS b, o.b AS known, o.day,
             li.quantity > 0 AND p.product_id IS NOT NULL AS good
      FROM a, order_items li LEFT JOIN o USING (order_id)
      LEFT JOIN (SELECT DISTINCT product_id FROM products) p ON p.product_id = li.product_id),
e AS (SELECT DISTINCT 'impressions' AS source, impression_id AS id, greatest(CAST(created_at AS DATE), a.d) AS b,
             CAST(shown_timestamp AS DATE) AS day, customer_id, offer_id FROM impressions, a
      UNION ALL
      SELECT DISTINCT 'redemptions', redemption_id, greatest(CAST(created_at AS DATE), a.d),
             CAST(redeemed_timestamp AS DATE), customer_id, offer_id FROM redemptions, a),
g AS (SELECT source, id, b, day, customer_id IN (SELECT customer_id FROM customers)
             AND offer_id IN (SELECT offer_id FROM offers) AS good FROM e),
batches AS (SELECT b FROM o UNION SELECT b FROM l UNION SELECT b FROM e)
SELECT 'order_items' AS source, b AS batch_date, (SELECT count(*) FROM l WHERE l.b = batches.b) AS received,
       (SELECT count(*) FROM l WHERE good AND greatest(l.b, known) = batches.b AND known IS NOT NULL) AS added,
       (SELECT count(*) FROM l WHERE l.b <= batches.b AND (known IS NULL OR known > batches.b)) AS waiting,
       (SELECT count(DISTINCT day) FROM l WHERE good AND greatest(l.b, known) = batches.b AND known IS NOT NULL)
         AS days_touched
FROM batches
UNION ALL
SELECT s.source, batches.b, (SELECT count(*) FROM g WHERE g.source = s.source AND g.b = batches.b),
       (SELECT count(*) FROM g WHERE good AND g.source = s.source AND g.b = batches.b), 0,
       (SELECT count(DISTINCT day) FROM g WHERE good AND g.source = s.source AND g.b = batches.b)
FROM batches, (VALUES ('impressions'), ('redemptions')) s(source)
"""
