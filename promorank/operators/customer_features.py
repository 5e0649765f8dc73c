"""Behavioural customer features over the 90 days before a run date.

Two fused aggregates replace a separate scan per feature: one at order grain
(recency, frequency, spend, basket shape, business share, weekday) and one at
(customer, category) grain (promotion, tier, freshness, entropy, top
categories). Both aggregate before any join, so a customer with a huge order
history is collapsed by map-side partial aggregation instead of landing whole
in one task. Every customer gets a row; those without window activity take
fixed defaults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promorank.functions.columns import fractional_days, midnight, weekday_sunday0
from promorank.operators.relations import in_window, purchase_lines
from promorank.settings import BUSINESS_TYPE_CODES, DEFAULT, FRESH_CATEGORIES, Settings

ORDER_FEATURES = ["recency_days", "frequency", "monetary", "avg_basket_size", "avg_basket_quantity",
                  "avg_order_value", "business_order_ratio", "preferred_shopping_day",
                  "days_between_visits_avg"]
LINE_FEATURES = ["promo_affinity", "avg_discount_depth", "tier2_purchase_ratio", "tier3_purchase_ratio",
                 "avg_tier_savings_pct", "fresh_category_ratio", "category_entropy", "top_3_categories"]

NO_ORDER_RECENCY = 999.0


def customer_order_features(customers: DataFrame, orders: DataFrame, day: dt.date,
                            settings: Settings = DEFAULT, visit_gap: str = "recency") -> DataFrame:
    """Order-grain features per customer for run date ``day`` (window ends at its midnight).

    ``days_between_visits_avg`` is by default recency over (frequency - 1), as
    the ranking features were defined; ``visit_gap="span"`` gives the mean gap
    between visits, (last - first) / (frequency - 1), in fractional days.
    """
    ref = midnight(day)
    window = orders.filter(in_window("order_timestamp", day, settings.feature_window_days))
    agg = (window.groupBy("customer_id").agg(
        F.max("order_timestamp").alias("_last"),
        F.min("order_timestamp").alias("_first"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum(F.col("total_amount").cast("decimal(20,2)")).alias("_monetary"),
        F.avg("num_items").alias("avg_basket_size"),
        F.avg("total_quantity").alias("avg_basket_quantity"),
        F.avg(F.when(F.col("purchase_mode") == "business", 1.0).otherwise(0.0))
         .alias("business_order_ratio"),
        F.mode(weekday_sunday0(F.col("order_timestamp")), True).alias("preferred_shopping_day"),
    ))
    out = customers.select("customer_id").join(agg, "customer_id", "left")
    has = F.col("frequency").isNotNull()
    recency = F.when(has, fractional_days(ref, F.col("_last"))).otherwise(NO_ORDER_RECENCY)
    freq = F.coalesce(F.col("frequency"), F.lit(0)).cast("long")
    monetary = F.coalesce(F.col("_monetary").cast("double"), F.lit(0.0))
    return (out.select(
        "customer_id",
        recency.alias("recency_days"),
        freq.alias("frequency"),
        monetary.alias("monetary"),
        F.coalesce("avg_basket_size", F.lit(0.0)).alias("avg_basket_size"),
        F.coalesce("avg_basket_quantity", F.lit(0.0)).alias("avg_basket_quantity"),
        F.when(has, F.col("_monetary").cast("double") / F.col("frequency")).otherwise(0.0)
         .alias("avg_order_value"),
        F.coalesce("business_order_ratio", F.lit(1.0)).alias("business_order_ratio"),
        F.col("preferred_shopping_day").cast("int").alias("preferred_shopping_day"),
        F.when(freq >= 2, (fractional_days(F.col("_last"), F.col("_first")) if visit_gap == "span" else recency)
               / (freq - 1)).alias("days_between_visits_avg"),
        F.lit(day).alias("reference_date"),
    ))


def category_line_counts(lines: DataFrame) -> DataFrame:
    """Per (customer, category): line count and the partial sums the line features need."""
    fresh = F.col("category").isin(*FRESH_CATEGORIES)
    promo = F.col("is_promo")
    depth = F.col("discount_amount") / F.greatest(F.col("unit_price"), F.lit(0.01))
    savings = F.when(F.col("tier_savings") > 0,
                     F.col("tier_savings") / F.greatest(F.col("unit_price") + F.col("tier_savings"),
                                                        F.lit(0.01))).otherwise(0.0)
    return lines.groupBy("customer_id", "category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(promo).alias("promo_lines"),
        F.sum(F.when(promo, depth)).alias("promo_depth_sum"),
        F.count_if(F.col("tier_applied") == 2).alias("tier2_lines"),
        F.count_if(F.col("tier_applied") == 3).alias("tier3_lines"),
        F.sum(savings).alias("savings_sum"),
        F.max(fresh.cast("int")).alias("is_fresh"),
    )


def line_features_from_counts(counts: DataFrame) -> DataFrame:
    """Customer line features from the (customer, category) partial sums."""
    n = F.col("n")
    cat_sort = F.array_sort(F.collect_list(F.struct((-F.col("lines")).alias("neg"),
                                                    F.col("category").alias("category"))))
    agg = counts.groupBy("customer_id").agg(
        F.sum("lines").alias("n"),
        F.sum("promo_lines").alias("promo"),
        F.sum("promo_depth_sum").alias("depth_sum"),
        F.sum("tier2_lines").alias("t2"),
        F.sum("tier3_lines").alias("t3"),
        F.sum("savings_sum").alias("sav"),
        F.sum(F.col("lines") * F.col("is_fresh")).alias("fresh"),
        F.sum(F.col("lines") * F.log2(F.col("lines"))).alias("clogc"),
        cat_sort.alias("_cats"),
    )
    return agg.select(
        "customer_id",
        (F.col("promo") / n).alias("promo_affinity"),
        F.coalesce(F.try_divide(F.col("depth_sum"), F.col("promo")), F.lit(0.0)).alias("avg_discount_depth"),
        (F.col("t2") / n).alias("tier2_purchase_ratio"),
        (F.col("t3") / n).alias("tier3_purchase_ratio"),
        (F.col("sav") / n).alias("avg_tier_savings_pct"),
        (F.col("fresh") / n).alias("fresh_category_ratio"),
        F.greatest(F.lit(0.0), F.log2(n) - F.col("clogc") / n).alias("category_entropy"),
        F.transform(F.slice(F.col("_cats"), 1, 3), lambda s: s["category"]).alias("top_3_categories"),
    )


def customer_line_features(customers: DataFrame, orders: DataFrame, items: DataFrame,
                           products: DataFrame, day: dt.date, settings: Settings = DEFAULT) -> DataFrame:
    """Line-grain features per customer over the feature window before ``day``."""
    win_orders = orders.filter(in_window("order_timestamp", day, settings.feature_window_days))
    lines = purchase_lines(items, win_orders, products)
    feats = line_features_from_counts(category_line_counts(lines))
    out = customers.select("customer_id").join(feats, "customer_id", "left")
    zero = [c for c in LINE_FEATURES if c != "top_3_categories"]
    return out.select(
        "customer_id",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in zero],
        F.coalesce(F.col("top_3_categories"), F.array().cast("array<string>")).alias("top_3_categories"),
    )


def business_type_code(col: F.Column) -> F.Column:
    """Ordinal code of a business type; unknown types are 0."""
    expr = F.lit(0)
    for name, code in BUSINESS_TYPE_CODES.items():
        expr = F.when(col == name, F.lit(code)).otherwise(expr) if code else expr
    return expr.cast("int")


def customer_features(customers: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame,
                      day: dt.date, settings: Settings = DEFAULT) -> DataFrame:
    """The full customer snapshot for ``day``: order and line features plus segment."""
    order_f = customer_order_features(customers, orders, day, settings)
    line_f = customer_line_features(customers, orders, items, products, day, settings)
    seg = customers.select("customer_id", "loyalty_tier", "business_type", "business_subtype")
    return (seg.join(order_f, "customer_id").join(line_f, "customer_id")
            .withColumn("business_type_encoded", business_type_code(F.col("business_type"))))
