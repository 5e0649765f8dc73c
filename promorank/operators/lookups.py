"""Lookups behind the customer, product and admin screens, answered for many ids at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promorank.functions.columns import seeded_hash
from promorank.settings import KNOWN_BRANDS, PIPELINE_STEPS

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"


def recommendation_feed(recs: DataFrame, customers: DataFrame, offers: DataFrame, products: DataFrame,
                        category: str | None = None) -> DataFrame:
    """Ranked offers with customer, offer and product detail; optional exact category filter.

    The rank is the one computed before the category filter.
    """
    prod = products.select("product_id", F.col("name").alias("product_name"), "category", "brand",
                           "tier1_price")
    if category is not None:
        prod = prod.filter(F.col("category") == F.lit(category))
    off = offers.select("offer_id", "product_id", "offer_type", "discount_value", "end_date")
    cust = customers.select("customer_id", "business_name", "business_type")
    return (recs.join(off, "offer_id").join(prod, "product_id").join(cust, "customer_id", "left")
            .select("run_date", "customer_id", "offer_id", "rank", F.round("score", 4).alias("score"),
                    "business_name", "business_type", "offer_type", "discount_value", "end_date",
                    "product_name", "category", "brand", "tier1_price"))


def recommendation_batch(requested: DataFrame, recs: DataFrame, customers: DataFrame) -> DataFrame:
    """Per distinct requested id: whether it is a known customer and how many recommendations it has."""
    ids = requested.select("customer_id").distinct()
    counts = recs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("returned"))
    known = customers.select("customer_id", F.lit(True).alias("known"))
    j = ids.join(known, "customer_id", "left").join(counts, "customer_id", "left")
    is_known = F.coalesce(F.col("known"), F.lit(False))
    return j.select("customer_id", is_known.alias("known"),
                    F.when(is_known, F.coalesce(F.col("returned"), F.lit(0))).otherwise(0)
                    .cast("long").alias("returned"))


def recommendation_explain(recs: DataFrame, offers: DataFrame) -> DataFrame:
    """Recommendations with their retrieval strategy and a display reason code."""
    off = offers.select("offer_id", "campaign_type")
    reason = (F.when(F.col("score") > 0.8, "high_score")
              .when(F.col("campaign_type") == "personalized", "personalized")
              .when(F.col("campaign_type") == "weekly_catalog", "weekly_catalog")
              .otherwise("popular"))
    return (recs.join(off, "offer_id")
            .select("customer_id", "offer_id", "rank", "score", "strategy", reason.alias("reason")))


def recommended_customers(scores: DataFrame, customers: DataFrame, n: int = 200) -> DataFrame:
    """The first n customers by id with any scored row, with their segment."""
    scored_ids = scores.select("customer_id")
    return (customers.join(scored_ids, "customer_id", "left_semi")
            .select("customer_id", "business_name", "business_type", "business_subtype", "loyalty_tier")
            .orderBy("customer_id").limit(n))


def customer_sample(customers: DataFrame, n: int = 20, business_type: str | None = None,
                    seed: int = 42) -> DataFrame:
    """A reproducible uniform sample of n customers, optionally of one business type.

    Each customer gets a seeded hash of its id; the n smallest are kept, which a
    distributed top-k answers without sorting the whole table.
    """
    cand = customers
    if business_type is not None:
        cand = cand.filter(F.col("business_type") == F.lit(business_type))
    return (cand.withColumn("_h", seeded_hash(seed, F.col("customer_id")))
            .orderBy("_h", "customer_id").limit(n)
            .select("customer_id", "business_name", "business_type", "business_subtype"))


def ascii_lower(col: F.Column) -> F.Column:
    """Lower-case ASCII letters only; diacritics and other characters are kept."""
    return F.translate(col, UPPER, LOWER)


def customer_search(customers: DataFrame, text: str, n: int = 20) -> DataFrame:
    """Customers whose name contains ``text`` (ASCII case ignored, % and _ wildcards), by name."""
    pattern = "%" + text.translate(str.maketrans(UPPER, LOWER)).replace("\\", "\\\\") + "%"
    hit = ascii_lower(F.col("business_name")).like(pattern)
    top = (customers.filter(hit).select("customer_id", "business_name", "business_type")
           .orderBy("business_name", "customer_id").limit(n))
    # The window runs over the n kept rows only.
    w = F.row_number().over(Window.orderBy("business_name", "customer_id"))
    return top.select(w.cast("int").alias("position"), "customer_id", "business_name", "business_type")


def customer_profile(requested: DataFrame, customers: DataFrame, order_features: DataFrame,
                     new_recency: float = 200.0) -> DataFrame:
    """Stored profile and latest order features of requested known customers, flagging new ones."""
    ids = requested.select("customer_id").distinct()
    feats = order_features.select("customer_id", "recency_days", "frequency", "monetary")
    return (customers.join(ids, "customer_id", "left_semi")
            .select("customer_id", "business_name", "business_type", "business_subtype", "loyalty_tier",
                    "home_store_id")
            .join(feats, "customer_id", "left")
            .withColumn("is_new", F.col("recency_days") >= F.lit(new_recency)))


def product_tier_ladder(products: DataFrame) -> DataFrame:
    """One row per product and available tier with its price, minimum quantity and saving."""
    tiers = F.array(
        F.struct(F.lit(1).alias("tier"), F.col("tier1_price").alias("price"), F.lit(1).alias("min_qty")),
        F.struct(F.lit(2).alias("tier"), F.col("tier2_price").alias("price"),
                 F.col("tier2_min_qty").alias("min_qty")),
        F.struct(F.lit(3).alias("tier"), F.col("tier3_price").alias("price"),
                 F.col("tier3_min_qty").alias("min_qty")),
    )
    rows = products.select("product_id", "tier1_price", F.inline(tiers))
    saving = F.round(F.lit(100.0) * (F.lit(1.0) - F.try_divide(F.col("price"), F.col("tier1_price"))), 0)
    return (rows.filter(F.col("price").isNotNull() & F.col("min_qty").isNotNull())
            .select("product_id", F.col("tier").cast("int").alias("tier"), "price",
                    F.col("min_qty").cast("int").alias("min_qty"),
                    F.when(F.col("tier") == 1, 0).otherwise(saving).cast("int").alias("saving_pct")))


def offer_shelf_price(offers: DataFrame, products: DataFrame, vat_rate: float = 0.19) -> DataFrame:
    """Promotional shelf price, whole-percent badge and net-of-VAT price per offer."""
    base = F.col("tier1_price")
    v = F.col("discount_value")
    cand = (F.when(F.col("offer_type") == "percentage", base * (F.lit(1.0) - v / 100.0))
            .when(F.col("offer_type") == "fixed_amount", base - v))
    promo = F.when((cand > 0) & (cand < base), cand)
    j = offers.join(products.select("product_id", "tier1_price"), "product_id")
    return (j.select("offer_id", base.alias("base_price"), promo.alias("promo_price"))
            .withColumn("shelf_price", F.coalesce("promo_price", "base_price"))
            .withColumn("badge_pct", F.round(F.lit(100.0) * (F.lit(1.0) - F.col("promo_price")
                                                            / F.col("base_price")), 0).cast("int"))
            .withColumn("net_price", F.col("shelf_price") / F.lit(1.0 + vat_rate)))


def _capitalise_words(col: F.Column) -> F.Column:
    """First letter of each space-separated word upper-cased, the rest kept as is."""
    words = F.split(col, " ", -1)
    cap = F.transform(words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 1 << 30)))
    return F.array_join(cap, " ")


def catalog_labels(products: DataFrame, known_brands: list[str] | None = None) -> DataFrame:
    """Clean display brand and a brand plus kind label for each product."""
    brands = list(known_brands if known_brands is not None else KNOWN_BRANDS)
    brand = F.col("brand")
    known = F.lit(None).cast("string")
    for name in reversed(brands):
        known = F.when(F.contains(brand, F.lit(name)), F.lit(name)).otherwise(known)
    num = F.regexp_extract(brand, r"brand_([0-9]+)$", 1)
    generic = F.when(num != "", F.concat(F.lit("Brand "), num))
    pretty = _capitalise_words(F.regexp_replace(brand, "_", " "))
    brand_label = F.when(brand.isNull(), F.lit(None)).otherwise(F.coalesce(known, generic, pretty))
    kind = F.regexp_replace(F.coalesce(F.col("subcategory"), F.col("category")), "_", " ")
    return (products.select("product_id", brand_label.alias("brand_label"), kind.alias("_kind"))
            .select("product_id", "brand_label",
                    F.when(F.col("brand_label").isNull(), F.col("_kind"))
                    .otherwise(F.concat(F.col("brand_label"), F.lit(" "), F.col("_kind"))).alias("label")))


METRIC_FIELDS = T.StructType([
    T.StructField("ndcg_at_k", T.DoubleType()), T.StructField("precision_at_k", T.DoubleType()),
    T.StructField("recall_at_k", T.DoubleType()), T.StructField("mrr", T.DoubleType()),
    T.StructField("redemption_rate_at_k", T.DoubleType()),
    T.StructField("n_customers_evaluated", T.LongType()),
    T.StructField("n_customers_with_redemptions", T.LongType()),
    T.StructField("k", T.LongType()),
    T.StructField("orders", T.LongType()), T.StructField("impressions", T.LongType()),
    T.StructField("redemptions", T.LongType()),
])


def parsed_metadata(runs: DataFrame) -> DataFrame:
    """Run log rows with their metadata parsed as a JSON object.

    ``m`` is NULL when the text is not a JSON object (for instance cut off).
    """
    is_object = F.json_object_keys(F.col("metadata")).isNotNull()
    parsed = F.from_json(F.col("metadata"), METRIC_FIELDS, {"mode": "PERMISSIVE"})
    return runs.withColumn("m", F.when(is_object, parsed))


def latest_step_result(runs: DataFrame) -> DataFrame:
    """Parsed result of the latest completed ``evaluate`` (by date) and ``behavior`` (by id) step."""
    done = parsed_metadata(runs.filter(F.col("status") == "completed"))
    ev = (done.filter(F.col("step") == "evaluate")
          .agg(F.max_by(F.struct("run_id", "run_date", "m"), F.struct("run_date", "run_id")).alias("r"))
          .select(F.lit("evaluate").alias("step"), "r"))
    bh = (done.filter(F.col("step") == "behavior")
          .agg(F.max_by(F.struct("run_id", "run_date", "m"), F.col("run_id")).alias("r"))
          .select(F.lit("behavior").alias("step"), "r"))
    both = ev.unionByName(bh).filter(F.col("r").isNotNull())
    return both.select("step", F.col("r.run_id").alias("run_id"), F.col("r.run_date").alias("run_date"),
                       F.col("r.m.ndcg_at_k").alias("ndcg_at_k"),
                       F.col("r.m.redemption_rate_at_k").alias("redemption_rate_at_k"),
                       F.col("r.m.n_customers_evaluated").alias("n_customers_evaluated"),
                       F.col("r.m.orders").alias("orders"), F.col("r.m.impressions").alias("impressions"),
                       F.col("r.m.redemptions").alias("redemptions"))


def metrics_history(runs: DataFrame, n: int = 30, newest: bool = False) -> DataFrame:
    """One metrics row per completed evaluation whose metadata parses, the oldest n.

    ``newest=True`` keeps the latest n runs instead, which is what a "last n
    days" view usually means.
    """
    ev = parsed_metadata(runs.filter((F.col("step") == "evaluate") & (F.col("status") == "completed")))
    order = [F.col("run_date").desc(), F.col("run_id").desc()] if newest else ["run_date", "run_id"]
    return (ev.filter(F.col("m").isNotNull())
            .orderBy(*order).limit(n)
            .select("run_id", "run_date", "m.ndcg_at_k", "m.precision_at_k", "m.recall_at_k", "m.mrr",
                    "m.redemption_rate_at_k", F.col("m.k").cast("int").alias("k")))


def recent_runs(runs: DataFrame, n: int = 10) -> DataFrame:
    """The newest n log rows whose status is not ``started``."""
    return runs.filter(F.col("status") != "started").orderBy(F.col("run_id").desc()).limit(n)


def run_health(runs: DataFrame) -> DataFrame:
    """Per run date: total seconds and overall status of the machine-learning steps."""
    fin = runs.filter(F.col("status").isin("completed", "failed") & F.col("step").isin(*PIPELINE_STEPS))
    agg = fin.groupBy("run_date").agg(
        F.sum(F.coalesce(F.col("duration_seconds"), F.lit(0.0))).alias("total_seconds"),
        F.bool_or(F.col("status") == "failed").alias("_failed"),
        F.count_distinct(F.when(F.col("status") == "completed", F.col("step"))).alias("steps_finished"))
    status = (F.when(F.col("_failed"), "failed")
              .when(F.col("steps_finished") == len(PIPELINE_STEPS), "complete").otherwise("partial"))
    return agg.select("run_date", "total_seconds", status.alias("status"),
                      F.col("steps_finished").cast("long"))


def table_stats(tables: dict[str, DataFrame], scores: DataFrame) -> DataFrame:
    """Stored row count of each named table and the latest scored run date."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    latest = scores.agg(F.max("run_date").alias("latest_run_date"), F.lit(1).alias("_k"))
    return counts.withColumn("_k", F.lit(1)).join(latest, "_k").drop("_k")
