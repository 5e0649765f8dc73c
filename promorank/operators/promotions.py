"""What promotions, prices and baskets tell about the next promotions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promorank.operators.rules import offer_cost

#: Margin of products that have none recorded.
DEFAULT_MARGIN = 0.15
#: No unit is sold for less.
LEAST_PRICE = 0.5


def model_history(log: DataFrame) -> DataFrame:
    """One row per refit: its date, the selected model, both validation AUCs and the training rows."""
    def auc(model: str) -> F.Column:
        return F.max(F.when(F.col("model") == model, F.col("validation_auc"))).alias(f"{model}_auc")

    return log.groupBy("refit_id").agg(
        F.max("train_date").alias("train_date"), F.min(F.when(F.col("selected"), F.col("model"))).alias("selected_model"),
        auc("logistic"), auc("boosted_trees"), F.max("train_rows").alias("train_rows"))


def repricing_impact(lines: DataFrame, products: DataFrame, price_factor: float = 0.85,
                     margin_factor: float = 1.4) -> DataFrame:
    """What past sales earned per product, and would have earned with own-brand price and margin factors.

    ``lines``: product_id, quantity, unit_price and purchase_mode of each line sold.
    Tier 2 starts at 5 units and takes off 5%, tier 3 at 20 units and 10%;
    individual purchases always pay tier 1. Promotional discounts are left out.
    """
    def own(factor: float) -> F.Column:
        return F.when(F.coalesce("is_own_brand", F.lit(False)), factor).otherwise(1.0)

    margin = F.coalesce("margin", F.lit(DEFAULT_MARGIN))
    catalog = products.select("product_id", "tier1_price", margin.alias("m"), (margin * own(margin_factor)).alias("new_margin"),
                              (F.col("tier1_price") * own(price_factor)).alias("new_tier1"))
    tier = (F.when(F.col("purchase_mode") == "individual", 1.0).when(F.col("quantity") >= 20, 0.9)
            .when(F.col("quantity") >= 5, 0.95).otherwise(1.0))
    price = F.greatest(F.col("new_tier1") * tier, F.lit(LEAST_PRICE))
    sales = (lines.join(catalog.select("product_id", "new_tier1"), "product_id").groupBy("product_id")
             .agg(F.sum("quantity").alias("units"), F.sum(F.col("unit_price") * F.col("quantity")).alias("revenue"),
                  F.sum(price * F.col("quantity")).alias("new_revenue")))
    j = catalog.join(sales, "product_id", "left").fillna(0, ["units", "revenue", "new_revenue"])
    return j.select(
        "product_id", "new_margin", "units", "revenue", "new_revenue",
        (F.col("revenue") - F.col("units") * F.col("tier1_price") * (1 - F.col("m"))).alias("profit"),
        (F.col("new_revenue") - F.col("units") * F.col("new_tier1") * (1 - F.col("new_margin"))).alias("new_profit"))


def promotion_roi(offers: DataFrame, products: DataFrame, lines: DataFrame, orders: DataFrame,
                  redemptions: DataFrame) -> DataFrame:
    """Extra revenue of each offer's product while the offer ran, against what its redemptions cost.

    The baseline is as many days just before the start. ``lines``: product_id, day
    and revenue. The gain is unknown when a period reaches outside the order history.
    Lines are summed per product and day first, so a popular product stays small.
    """
    o = (offers.filter("start_date <= end_date").join(products.select("product_id", "tier1_price"), "product_id")
         .withColumn("days", F.datediff("end_date", "start_date") + 1)
         .withColumn("before", F.date_sub("start_date", F.col("days"))))
    daily = lines.groupBy("product_id", "day").agg(F.sum("revenue").alias("revenue"))
    during = F.col("day").between(F.col("start_date"), F.col("end_date"))
    sums = (o.join(daily, "product_id").filter(F.col("day").between(F.col("before"), F.col("end_date")))
            .groupBy("offer_id").agg(F.sum(F.when(during, F.col("revenue"))).alias("promo_revenue"),
                                     F.sum(F.when(~during, F.col("revenue"))).alias("baseline_revenue")))
    used = redemptions.groupBy("offer_id").agg(F.count_distinct("redemption_id").alias("uses"))
    span = orders.agg(F.to_date(F.min("order_timestamp")).alias("first"), F.to_date(F.max("order_timestamp")).alias("last"))
    j = (o.join(sums, "offer_id", "left").join(used, "offer_id", "left")
         .fillna(0, ["promo_revenue", "baseline_revenue", "uses"]).join(F.broadcast(span)))
    known = (F.col("before") >= F.col("first")) & (F.col("end_date") <= F.col("last"))
    j = (j.withColumn("revenue_gain", F.when(known, F.col("promo_revenue") - F.col("baseline_revenue")))
         .withColumn("discount_cost", F.coalesce(offer_cost() * F.col("uses"), F.lit(0.0))))
    return j.select("offer_id", "promo_revenue", "baseline_revenue", "revenue_gain", "discount_cost",
                    F.when(F.col("discount_cost") != 0, F.col("revenue_gain") / F.col("discount_cost")).alias("roi"))


def bought_together(lines: DataFrame, partners: int = 10, least: int = 5) -> DataFrame:
    """For each product the products most often in the same basket relative to chance.

    ``lines``: order_id and product_id of each line sold. Pairs are formed from each basket's
    list, without joining the lines to themselves: first a row per product with those after
    it, then a row per pair, so even a huge basket never has all its pairs in one row.
    """
    baskets = lines.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("items"))
    alone = baskets.select(F.explode("items").alias("product_id")).groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    others = F.slice("items", F.col("pos") + 2, F.size("items"))
    both = (baskets.select("items", F.posexplode("items").alias("pos", "a"))
            .select("a", F.explode(others).alias("b")).groupBy("a", "b")
            .agg(F.count(F.lit(1)).alias("baskets_together")).filter(F.col("baskets_together") >= least))
    # As doubles, since the products of such counts can outgrow 64 bits.
    lift = F.round(F.col("baskets_together") * F.col("total").cast("double") / (F.col("n_a").cast("double") * F.col("n_b")), 6)
    rated = (both.join(alone.select(F.col("product_id").alias("a"), F.col("n").alias("n_a")), "a")
             .join(alone.select(F.col("product_id").alias("b"), F.col("n").alias("n_b")), "b")
             .join(F.broadcast(baskets.agg(F.count(F.lit(1)).alias("total")))).withColumn("lift", lift))
    ways = F.explode(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("partner_id")),
                             F.struct(F.col("b").alias("product_id"), F.col("a").alias("partner_id")))).alias("way")
    best = Window.partitionBy("product_id").orderBy(F.desc("lift"), "partner_id")
    return (rated.select(ways, "baskets_together", "lift").select("way.*", "baskets_together", "lift")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= partners)
            .select("product_id", "partner_id", "rank", "baskets_together", "lift"))
