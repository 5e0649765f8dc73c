"""Dashboard reports: customers, segments, offers, funnel and recommendation quality.

Each report is one plan that aggregates the facts before joining dimensions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def customer_kpis(order_features: DataFrame, line_features: DataFrame) -> DataFrame:
    """Customer count and mean frequency, basket size and promo affinity, inactive included."""
    j = order_features.select("customer_id", "frequency", "avg_basket_size").join(
        line_features.select("customer_id", "promo_affinity"), "customer_id")
    return j.agg(F.count(F.lit(1)).alias("customers"),
                 F.avg("frequency").alias("mean_frequency"),
                 F.avg("avg_basket_size").alias("mean_basket_size"),
                 F.avg("promo_affinity").alias("mean_promo_affinity"))


def segment_distribution(customers: DataFrame, top_subtypes: int = 15) -> DataFrame:
    """Customer counts by type, by type and tier, and for the largest subtypes.

    One grouping-sets aggregate scans the customers once for all three levels.
    """
    g = (customers.groupingSets([["business_type"], ["business_type", "loyalty_tier"], ["business_subtype"]],
                                "business_type", "loyalty_tier", "business_subtype")
         .agg(F.count(F.lit(1)).alias("customers"),
              F.grouping_id("business_type", "loyalty_tier", "business_subtype").alias("gid")))
    by_type = g.filter(F.col("gid") == 3).select(F.lit("type").alias("grouping"), "business_type",
                                                F.lit(None).cast("string").alias("subgroup"), "customers")
    by_tier = g.filter(F.col("gid") == 1).select(F.lit("type_tier").alias("grouping"), "business_type",
                                                F.col("loyalty_tier").alias("subgroup"), "customers")
    w = Window.orderBy(F.col("customers").desc(), F.col("business_subtype").asc_nulls_first())
    by_sub = (g.filter(F.col("gid") == 6)
              .withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= top_subtypes)
              .select(F.lit("subtype").alias("grouping"), F.lit(None).cast("string").alias("business_type"),
                      F.col("business_subtype").alias("subgroup"), "customers"))
    return by_type.unionByName(by_tier).unionByName(by_sub)


def tier_ratio_by_segment(line_features: DataFrame, customers: DataFrame) -> DataFrame:
    """Mean tier-2 and tier-3 ratios per business type, in long form."""
    j = line_features.join(customers.select("customer_id", "business_type"), "customer_id")
    agg = j.groupBy("business_type").agg(F.avg("tier2_purchase_ratio").alias("tier2"),
                                         F.avg("tier3_purchase_ratio").alias("tier3"))
    return agg.unpivot("business_type", ["tier2", "tier3"], "tier", "mean_ratio")


def category_share_by_segment(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Percent of each business type's lines in each category; 0 where a pair has none."""
    typed = lines.join(customers.select("customer_id", "business_type"), "customer_id")
    counts = typed.groupBy("category", "business_type").agg(F.count(F.lit(1)).alias("n"))
    # The category list is bounded by the catalog taxonomy; it is expanded per type by explode.
    cats = counts.agg(F.collect_set("category").alias("cats"), F.lit(1).alias("_k"))
    types = counts.groupBy("business_type").agg(F.sum("n").alias("type_total")).withColumn("_k", F.lit(1))
    grid = (types.join(cats, "_k")
            .select("business_type", "type_total", F.explode("cats").alias("category")))
    return (grid.join(counts, ["category", "business_type"], "left")
            .select("category", "business_type",
                    (F.lit(100.0) * F.coalesce(F.col("n"), F.lit(0)) / F.col("type_total")).alias("pct")))


def purchase_mode_breakdown(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Order count, mean amount and mean items per mode and type, plus per-mode totals (rollup)."""
    j = orders.join(customers.select("customer_id", "business_type"), "customer_id")
    agg = (j.rollup("purchase_mode", "business_type")
           .agg(F.count(F.lit(1)).alias("orders"), F.avg("total_amount").alias("mean_amount"),
                F.avg("num_items").alias("mean_items"),
                F.grouping_id("purchase_mode", "business_type").alias("gid")))
    return agg.filter(F.col("gid") <= 1).drop("gid")


def offer_kpis(offer_features: DataFrame) -> DataFrame:
    """Offer count, mean depth and mean redemption rate per offer type and overall (type NULL)."""
    agg = (offer_features.rollup("offer_type")
           .agg(F.count(F.lit(1)).alias("offers"), F.avg("discount_depth").alias("mean_depth"),
                F.avg("historical_redemption_rate").alias("mean_rate"),
                F.grouping_id("offer_type").alias("gid")))
    return agg.select("offer_type", "offers", "mean_depth", "mean_rate")


def redemption_rate_by_category(offer_features: DataFrame) -> DataFrame:
    """Unweighted mean offer redemption rate per category, lowest first."""
    agg = offer_features.groupBy("category").agg(F.avg("historical_redemption_rate").alias("mean_rate"),
                                                 F.count(F.lit(1)).alias("offers"))
    w = Window.orderBy(F.col("mean_rate").asc(), F.col("category").asc())
    return agg.select("category", "mean_rate", "offers", F.row_number().over(w).cast("int").alias("position"))


def daily_funnel(impressions: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Stored impressions and redemptions per calendar day, repeats included; 0 where none."""
    imp = impressions.groupBy(F.to_date("shown_timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("impressions"))
    red = redemptions.groupBy(F.to_date("redeemed_timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("redemptions"))
    return (imp.join(red, "event_date", "full")
            .select("event_date", F.coalesce("impressions", F.lit(0)).alias("impressions"),
                    F.coalesce("redemptions", F.lit(0)).alias("redemptions")))


def top_offers(offer_features: DataFrame, n: int = 10) -> DataFrame:
    """The n offers with the highest redemption rate, ties by offer id."""
    top = offer_features.orderBy(F.col("historical_redemption_rate").desc(), F.col("offer_id")).limit(n)
    w = Window.orderBy(F.col("historical_redemption_rate").desc(), F.col("offer_id"))
    return top.select(F.row_number().over(w).cast("int").alias("position"), "offer_id",
                      "historical_redemption_rate", "discount_depth", "total_impressions", "total_redemptions")


def customer_category_profile(lines: DataFrame, n: int = 10) -> DataFrame:
    """Each customer's top n categories by line count, ties by category name."""
    counts = lines.groupBy("customer_id", "category").agg(F.count(F.lit(1)).alias("lines"))
    w = Window.partitionBy("customer_id").orderBy(F.col("lines").desc(), F.col("category"))
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .withColumn("rank", F.col("rank").cast("int")))


def recommendation_diversity(recs: DataFrame, offers: DataFrame, products: DataFrame) -> DataFrame:
    """Distribution of distinct categories per customer's recommendations, with mean, min and max."""
    j = (recs.join(offers.select("offer_id", "product_id"), "offer_id")
         .join(products.select("product_id", "category"), "product_id"))
    per = j.groupBy("customer_id").agg(F.count_distinct("category").alias("categories"))
    hist = per.groupBy("categories").agg(F.count(F.lit(1)).alias("customers"))
    stats = per.agg(F.avg("categories").alias("mean_categories"), F.min("categories").alias("min_categories"),
                    F.max("categories").alias("max_categories"))
    return (hist.withColumn("_k", F.lit(1)).join(stats.withColumn("_k", F.lit(1)), "_k")
            .select(F.col("categories").cast("long"), "customers", "mean_categories",
                    F.col("min_categories").cast("long"), F.col("max_categories").cast("long")))


def offer_coverage(recs: DataFrame, offers: DataFrame, day: dt.date) -> DataFrame:
    """Distinct recommended offers over the offers active on ``day``."""
    rec = recs.agg(F.count_distinct("offer_id").alias("recommended_offers"), F.lit(1).alias("_k"))
    d = F.lit(day)
    act = (offers.filter((F.col("start_date") <= d) & (F.col("end_date") >= d))
           .agg(F.count(F.lit(1)).alias("active_offers"), F.lit(1).alias("_k")))
    return (rec.join(act, "_k")
            .select("recommended_offers", "active_offers",
                    (F.col("recommended_offers") / F.greatest(F.col("active_offers"), F.lit(1)))
                    .alias("coverage")))


def popularity_bias(recs: DataFrame, offer_features: DataFrame, n: int = 15) -> DataFrame:
    """The n most recommended offers beside their impressions and redemption rate."""
    times = recs.groupBy("offer_id").agg(F.count(F.lit(1)).alias("times_recommended"))
    j = times.join(offer_features.select("offer_id", "total_impressions", "historical_redemption_rate"),
                   "offer_id", "left")
    top = j.orderBy(F.col("times_recommended").desc(), F.col("offer_id")).limit(n)
    w = Window.orderBy(F.col("times_recommended").desc(), F.col("offer_id"))
    return top.select(F.row_number().over(w).cast("int").alias("position"), "offer_id", "times_recommended",
                      "total_impressions", "historical_redemption_rate")


def dataset_profile(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Stored-row counts of customers by type, orders by mode and lines by applied tier."""
    a = customers.groupBy(F.col("business_type").alias("value")).agg(F.count(F.lit(1)).alias("rows")) \
        .withColumn("dimension", F.lit("business_type"))
    b = orders.groupBy(F.col("purchase_mode").alias("value")).agg(F.count(F.lit(1)).alias("rows")) \
        .withColumn("dimension", F.lit("purchase_mode"))
    c = items.groupBy(F.col("tier_applied").cast("string").alias("value")).agg(F.count(F.lit(1)).alias("rows")) \
        .withColumn("dimension", F.lit("tier_applied"))
    return a.unionByName(b).unionByName(c).select("dimension", "value", "rows")


def campaign_funnel(offers: DataFrame, impressions: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Per offer campaign type: offers, distinct impressions and redemptions, rate and discount given.

    Events are reduced to counts per offer (partial aggregation on the offer
    key) before meeting the offer table, so the join carries one row per offer
    whatever the event volume. Events of unknown offers are left out.
    """
    imp = (impressions.select("impression_id", "offer_id").dropDuplicates(["impression_id"])
           .groupBy("offer_id").agg(F.count(F.lit(1)).alias("imp")))
    red = (redemptions.select("redemption_id", "offer_id", "discount_amount_applied")
           .dropDuplicates(["redemption_id"])
           .groupBy("offer_id").agg(F.count(F.lit(1)).alias("red"),
                                    F.sum(F.coalesce(F.col("discount_amount_applied"), F.lit(0.0))
                                          .cast("decimal(24,6)")).alias("disc")))
    per_offer = (offers.select("offer_id", "campaign_type").join(imp, "offer_id", "left")
                 .join(red, "offer_id", "left"))
    agg = per_offer.groupBy("campaign_type").agg(
        F.count(F.lit(1)).alias("offers"),
        F.coalesce(F.sum("imp"), F.lit(0)).cast("long").alias("impressions"),
        F.coalesce(F.sum("red"), F.lit(0)).cast("long").alias("redemptions"),
        F.coalesce(F.sum("disc"), F.lit(0)).cast("double").alias("discount_given"))
    return agg.select("campaign_type", "offers", "impressions", "redemptions",
                      (F.col("redemptions") / F.greatest(F.col("impressions"), F.lit(1))).alias("rate"),
                      F.round("discount_given", 2).alias("discount_given"))


def channel_funnel(impressions: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Per channel as recorded on the events: distinct impressions and redemptions, rate, discount given.

    A NULL channel is a group of its own. Each side is counted per channel with
    partial aggregation, then the two small results are joined.
    """
    imp = (impressions.select("impression_id", "channel").dropDuplicates(["impression_id"])
           .groupBy("channel").agg(F.count(F.lit(1)).alias("impressions")))
    red = (redemptions.select("redemption_id", "channel", "discount_amount_applied")
           .dropDuplicates(["redemption_id"])
           .groupBy("channel").agg(F.count(F.lit(1)).alias("redemptions"),
                                   F.sum(F.coalesce(F.col("discount_amount_applied"), F.lit(0.0))
                                         .cast("decimal(24,6)")).alias("_disc")))
    j = imp.join(red, imp["channel"].eqNullSafe(red["channel"]), "full")
    n_imp = F.coalesce(F.col("impressions"), F.lit(0)).cast("long")
    n_red = F.coalesce(F.col("redemptions"), F.lit(0)).cast("long")
    return j.select(F.coalesce(imp["channel"], red["channel"]).alias("channel"),
                    n_imp.alias("impressions"), n_red.alias("redemptions"),
                    (n_red / F.greatest(n_imp, F.lit(1))).alias("rate"),
                    F.round(F.coalesce(F.col("_disc"), F.lit(0)).cast("double"), 2).alias("discount_given"))
