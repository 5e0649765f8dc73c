"""Deterministic business rules: tier pricing, order totals, redemption cost, attribution,
exposure, delivery, visit and category priors, catalog repricing and promo selection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promorank.functions.columns import discount_depth, scope_admits, seeded_hash, weekday_monday0
from promorank.operators.relations import expand_with, on_day
from promorank.settings import (CATEGORY_WEIGHTS, CHANNEL_WEIGHTS, SEASONS, SUBTYPE_CATEGORY_AFFINITY,
                                SUBTYPE_PROFILES, WEEKDAY_MULTIPLIERS)

MIN_UNIT_PRICE = 0.50


def expected_tier(quantity, mode, t2p, t2q, t3p, t3q) -> F.Column:
    """Volume tier of a line: 3, then 2 when its price and threshold are set and met; individual orders 1."""
    return (F.when(mode == "individual", 1)
            .when(t3p.isNotNull() & t3q.isNotNull() & (quantity >= t3q), 3)
            .when(t2p.isNotNull() & t2q.isNotNull() & (quantity >= t2q), 2)
            .otherwise(1))


def price_order_lines(lines: DataFrame) -> DataFrame:
    """Expected tier, unit price and savings of each line, and whether the stored price matches.

    ``lines`` carries the line, its order's purchase_mode and the product's tier ladder.
    """
    tier = expected_tier(F.col("quantity"), F.col("purchase_mode"), F.col("tier2_price"),
                         F.col("tier2_min_qty"), F.col("tier3_price"), F.col("tier3_min_qty"))
    price = (F.when(F.col("expected_tier") == 3, F.col("tier3_price"))
             .when(F.col("expected_tier") == 2, F.col("tier2_price")).otherwise(F.col("tier1_price")))
    return (lines.withColumn("expected_tier", tier.cast("int"))
            .withColumn("expected_unit_price", F.round(F.greatest(F.lit(MIN_UNIT_PRICE), price), 2))
            .select("order_item_id", "expected_tier", "expected_unit_price",
                    F.greatest(F.lit(0.0), F.col("tier1_price") - F.col("expected_unit_price"))
                    .alias("expected_tier_savings"),
                    (F.round(F.col("unit_price"), 2) == F.col("expected_unit_price")).alias("price_matches")))


def order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Totals recomputed from the lines per order header, and whether the stored ones agree.

    Money is summed as decimals so the result does not depend on row order.
    """
    net = ((F.col("unit_price") - F.col("discount_amount")) * F.col("quantity")).cast("decimal(24,6)")
    tier1 = (F.col("tier1_price") * F.col("quantity")).cast("decimal(24,6)")
    agg = lines.groupBy("order_id").agg(F.sum(net).alias("_net"), F.sum(tier1).alias("_t1"),
                                        F.sum("quantity").alias("_q"), F.count(F.lit(1)).alias("_n"))
    j = orders.select("order_id", "total_amount", "num_items").join(agg, "order_id", "left")
    line_total = F.coalesce(F.round(F.col("_net"), 2).cast("double"), F.lit(0.0))
    return j.select(
        "order_id", line_total.alias("line_total"),
        F.coalesce(F.round(F.col("_t1"), 2).cast("double"), F.lit(0.0)).alias("tier1_total"),
        F.coalesce(F.col("_q"), F.lit(0)).cast("long").alias("line_quantity"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("line_count"),
        (F.abs(F.col("total_amount") - line_total) < 0.005).alias("total_matches"),
        (F.col("num_items") == F.coalesce(F.col("_n"), F.lit(0))).alias("count_matches"))


def offer_cost() -> F.Column:
    """What one redemption costs, from ``offer_type``, ``discount_value`` and ``tier1_price``; not rounded."""
    price, v, t = F.col("tier1_price"), F.col("discount_value"), F.col("offer_type")
    return (F.when(t.isin("percentage", "volume_bonus"), price * v / 100.0)
            .when(t == "fixed_amount", F.least(v, price))
            .when(t == "buy_x_get_y", price)
            .when(t == "bundle", v).otherwise(F.lit(0.0)))


def redemption_cost(redemptions: DataFrame, offers: DataFrame, products: DataFrame) -> DataFrame:
    """Cost of each redemption from the offer type and the product's base price, to the cent."""
    j = (redemptions.select("redemption_id", "offer_id", "discount_amount_applied")
         .join(offers.select("offer_id", "product_id", "offer_type", "discount_value"), "offer_id")
         .join(products.select("product_id", "tier1_price"), "product_id"))
    return j.select("redemption_id", "offer_type",
                    F.round(offer_cost().cast("decimal(20,8)"), 2).cast("double").alias("cost"),
                    F.col("discount_amount_applied").alias("stored"))


def attribute_to_order(redemptions: DataFrame, orders: DataFrame) -> DataFrame:
    """Forward as-of join: each redemption's first order on or after its calendar day.

    Falls back to the customer's latest order, else NULL. Orders collapse to
    their first order per (customer, day) and redemptions to their distinct
    (customer, day) before the as-of window, so each customer's window holds at
    most two rows per calendar day however many orders or redemptions it has.
    """
    first_of_day = (orders.groupBy("customer_id", F.to_date("order_timestamp").alias("day"))
                    .agg(F.min(F.struct("order_timestamp", "order_id")).alias("o")))
    red_days = redemptions.select("customer_id", F.to_date("redeemed_timestamp").alias("day")).distinct()
    events = (first_of_day.select("customer_id", "day", F.lit(1).alias("kind"), "o")
              .unionByName(red_days.select("customer_id", "day", F.lit(0).alias("kind"),
                                           F.lit(None).cast(first_of_day.schema["o"].dataType).alias("o"))))
    # Walking days backwards, the nearest order on or after a redemption day is
    # the last order seen so far: a running frame, linear in the customer's days.
    ahead = (Window.partitionBy("customer_id").orderBy(F.col("day").desc(), F.col("kind").desc())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    nxt = (events.withColumn("next_o", F.last("o", ignorenulls=True).over(ahead))
           .filter(F.col("kind") == 0).select("customer_id", "day", F.col("next_o.order_id").alias("next_id")))
    latest = orders.groupBy("customer_id").agg(F.max(F.struct("order_timestamp", "order_id")).alias("l"))
    red = redemptions.select("redemption_id", "customer_id", "order_id",
                             F.to_date("redeemed_timestamp").alias("day"))
    j = (red.join(nxt, ["customer_id", "day"], "left").join(latest, "customer_id", "left"))
    attributed = F.coalesce(F.col("next_id"), F.col("l.order_id"))
    return j.select("redemption_id", "customer_id", attributed.alias("attributed_order_id"),
                    F.coalesce(attributed == F.col("order_id"), F.lit(False)).alias("matches_stored"))


def _is_set(scope: F.Column) -> F.Column:
    return scope.isNotNull() & (scope != "")


def exposure_weights(customers: DataFrame, active: DataFrame, top_categories: DataFrame) -> DataFrame:
    """Each customer's normalised exposure weight over the active offers.

    ``active``: offer_id, category, business_type_scope, store_scope (a bounded set
    that travels to every customer as one array); ``top_categories``: customer_id,
    category of each customer's top categories.
    """
    offers = active.agg(F.collect_list(F.struct("offer_id", "category", "business_type_scope",
                                                "store_scope")).alias("_offers"), F.lit(1).alias("_k"))
    tops = top_categories.groupBy("customer_id").agg(F.collect_set("category").alias("_tops"))
    c = (customers.select("customer_id", "business_type", F.col("home_store_id").cast("string").alias("store"))
         .join(tops, "customer_id", "left").withColumn("_k", F.lit(1)).join(offers, "_k"))
    pairs = c.select("customer_id", "business_type", "store", "_tops", F.explode("_offers").alias("o"))
    raw = (F.when(F.coalesce(F.array_contains(F.col("_tops"), F.col("o.category")), F.lit(False)), 3.0)
           .otherwise(1.0)
           * F.when(_is_set(F.col("o.business_type_scope"))
                    & ~scope_admits(F.col("o.business_type_scope"), F.col("business_type")), 0.0).otherwise(1.0)
           * F.when(_is_set(F.col("o.store_scope"))
                    & ~scope_admits(F.col("o.store_scope"), F.col("store")), 0.3).otherwise(1.0))
    w = Window.partitionBy("customer_id")
    return (pairs.select("customer_id", F.col("o.offer_id").alias("offer_id"), raw.alias("raw"))
            .withColumn("_sum", F.sum("raw").over(w))
            .filter((F.col("_sum") > 0) & (F.col("raw") > 0))
            .select("customer_id", "offer_id", (F.col("raw") / F.col("_sum")).alias("weight")))


def delivery_plan(recs: DataFrame, customers: DataFrame) -> DataFrame:
    """Recommendations expanded to the customer's consented channels with renormalised weights.

    A customer who consented to no channel keeps one row with a NULL channel.
    """
    def chan(name, flag):
        return F.when(F.coalesce(F.col(flag), F.lit(False)),
                      F.struct(F.lit(name).alias("channel"), F.lit(CHANNEL_WEIGHTS[name]).alias("w")))

    cust = customers.select("customer_id", F.array_compact(F.array(
        chan("email", "email_consent"), chan("sms", "sms_consent"), chan("app", "app_registered"))).alias("ch"))
    cust = cust.withColumn("_tot", F.aggregate("ch", F.lit(0.0), lambda a, s: a + s["w"]))
    j = recs.join(cust, "customer_id")
    return (j.select("run_date", "customer_id", "offer_id", "rank", "_tot", F.explode_outer("ch").alias("c"))
            .select("run_date", "customer_id", "offer_id", "rank", F.col("c.channel").alias("channel"),
                    (F.col("c.w") / F.col("_tot")).alias("channel_weight")))


def daily_activity_summary(orders: DataFrame, lines: DataFrame, customers: DataFrame, impressions: DataFrame,
                           redemptions: DataFrame, day: dt.date) -> DataFrame:
    """One row of the day's activity: counts, redemption rate, orders per type, basket and top category."""
    o = orders.filter(on_day("order_timestamp", day)).dropDuplicates(["order_id"])
    typed = o.join(customers.select("customer_id", "business_type"), "customer_id", "left")
    per_type = [F.count_if(F.col("business_type") == t).alias(f"{t}_orders")
                for t in ("horeca", "trader", "sco", "freelancer")]
    oa = typed.agg(F.count(F.lit(1)).alias("orders"), *per_type,
                   F.round(F.avg("num_items"), 1).alias("mean_basket"), F.lit(1).alias("_k"))
    ia = (impressions.filter(on_day("shown_timestamp", day))
          .agg(F.count_distinct("impression_id").alias("impressions"), F.lit(1).alias("_k")))
    ra = (redemptions.filter(on_day("redeemed_timestamp", day))
          .agg(F.count_distinct("redemption_id").alias("redemptions"), F.lit(1).alias("_k")))
    cats = (lines.filter(on_day("order_timestamp", day))
            .groupBy("category").agg(F.count_distinct("order_item_id").alias("n"))
            .agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("category"))).alias("top"), F.lit(1).alias("_k")))
    j = oa.join(ia, "_k").join(ra, "_k").join(cats, "_k")
    return j.select(
        "orders", "impressions", "redemptions",
        F.round(F.col("redemptions") / F.greatest(F.col("impressions"), F.lit(1)), 4).alias("rate"),
        *[F.col(f"{t}_orders").cast("long") for t in ("horeca", "trader", "sco", "freelancer")],
        "mean_basket", F.col("top.category").alias("top_category"))


def _money(price: F.Column, factor: F.Column) -> F.Column:
    """price * factor rounded half away from zero to the cent, computed in decimals."""
    return F.round(price.cast("decimal(20,2)") * factor.cast("decimal(12,6)"), 2).cast("double")


def reprice_catalog(products: DataFrame, tier_rules: DataFrame | None = None, own_brand_factor: float = 1.0,
                    default_discounts: tuple[float, float] = (0.05, 0.10),
                    default_thresholds: tuple[int, int] = (5, 20)) -> DataFrame:
    """New tier ladder from per-category discounts and thresholds; own-brand price factor on tier 1.

    ``tier_rules`` (category, tier2_discount, tier3_discount, tier2_qty, tier3_qty) is
    a small per-category table; categories without a rule take the defaults.
    """
    p = products.select("product_id", "category", "tier1_price", "is_own_brand")
    if tier_rules is not None:
        p = p.join(F.broadcast(tier_rules), "category", "left")
    else:
        p = (p.withColumn("tier2_discount", F.lit(None).cast("double"))
             .withColumn("tier3_discount", F.lit(None).cast("double"))
             .withColumn("tier2_qty", F.lit(None).cast("int")).withColumn("tier3_qty", F.lit(None).cast("int")))
    d2 = F.coalesce(F.col("tier2_discount"), F.lit(default_discounts[0]))
    d3 = F.coalesce(F.col("tier3_discount"), F.lit(default_discounts[1]))
    t1 = F.when(F.coalesce(F.col("is_own_brand"), F.lit(False)),
                _money(F.col("tier1_price"), F.lit(own_brand_factor))).otherwise(F.round(F.col("tier1_price"), 2))
    return (p.withColumn("new_tier1", t1)
            .select("product_id", "new_tier1",
                    _money(F.col("new_tier1"), 1 - d2).alias("new_tier2"),
                    F.coalesce(F.col("tier2_qty"), F.lit(default_thresholds[0])).cast("int").alias("tier2_qty"),
                    _money(F.col("new_tier1"), 1 - d3).alias("new_tier3"),
                    F.coalesce(F.col("tier3_qty"), F.lit(default_thresholds[1])).cast("int").alias("tier3_qty")))


def profile_frame(spark: SparkSession) -> DataFrame:
    """Subtype profiles: weekly frequency, promo affinity and price sensitivity."""
    return spark.createDataFrame([(s, float(f), float(p), float(x)) for s, (f, p, x) in SUBTYPE_PROFILES.items()],
                                 "business_subtype string, weekly_frequency double, promo_affinity double, "
                                 "price_sensitivity double")


def heuristic_propensity(pairs: DataFrame, customers: DataFrame, offers: DataFrame, products: DataFrame,
                         top_categories: DataFrame, bought: DataFrame, base_rate: float = 0.05,
                         cap: float = 0.6) -> DataFrame:
    """Model-free redemption propensity per (customer, offer) pair.

    ``top_categories``: (customer_id, category) of each customer's top categories;
    ``bought``: distinct (customer_id, product_id) ever purchased.
    """
    spark = pairs.sparkSession
    info = offers.select("offer_id", "product_id", "offer_type", "discount_value").join(
        products.select("product_id", "category", "tier1_price"), "product_id")
    prof = profile_frame(spark)
    j = (pairs.select("customer_id", "offer_id").join(info, "offer_id")
         .join(customers.select("customer_id", "business_subtype"), "customer_id", "left")
         .join(F.broadcast(prof), "business_subtype", "left")
         .join(top_categories.select("customer_id", "category", F.lit(True).alias("_top")),
               ["customer_id", "category"], "left")
         .join(bought.select("customer_id", "product_id", F.lit(True).alias("_bought")),
               ["customer_id", "product_id"], "left"))
    depth = F.coalesce(discount_depth(F.col("offer_type"), F.col("discount_value"), F.col("tier1_price")),
                       F.lit(0.2))
    promo = F.coalesce(F.col("promo_affinity"), F.lit(0.5))
    sens = F.coalesce(F.col("price_sensitivity"), F.lit(0.5))
    score = (F.lit(base_rate) * F.when(F.col("_top"), 3.0).otherwise(0.7) * (0.5 + 1.5 * promo)
             * (0.5 + 2.0 * depth) * F.when(F.col("_bought"), 2.0).otherwise(0.8) * (0.5 + 2.0 * sens * depth))
    return j.select("customer_id", "offer_id", F.least(F.lit(cap), score).alias("propensity"))


def calendar_frame(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One row per date of a range with its weekday (Monday 0) and season multiplier."""
    days = spark.sql(f"SELECT explode(sequence(DATE'{first}', DATE'{last}')) AS visit_date")
    season = F.lit(1.0)
    doy = F.dayofyear("visit_date")
    for lo, hi, mult in SEASONS:
        season = F.when(doy.between(lo, hi), F.greatest(season, F.lit(mult))).otherwise(season)
    return days.select("visit_date", weekday_monday0(F.col("visit_date")).alias("weekday"),
                       season.alias("season_multiplier"))


def visit_propensity(customers: DataFrame, calendar: DataFrame, scale: float = 0.6) -> DataFrame:
    """Per customer and date: min(1, weekly frequency / 7 * weekday * season * 0.6).

    The calendar (one row per date) is small and broadcast. Types and subtypes are
    read without regard to case and surrounding blanks. An unknown subtype counts as
    one visit a week, an unknown type has no weekday pattern.
    """
    spark = customers.sparkSession
    prof = profile_frame(spark).select("business_subtype", "weekly_frequency")
    wk = spark.createDataFrame([(t, i, float(m)) for t, ms in WEEKDAY_MULTIPLIERS.items() for i, m in enumerate(ms)],
                               "business_type string, weekday int, weekday_multiplier double")
    names = [F.lower(F.trim(c)).alias(c) for c in ("business_type", "business_subtype")]
    c = customers.select("customer_id", *names).join(F.broadcast(prof), "business_subtype", "left")
    j = expand_with(c, calendar).join(F.broadcast(wk), ["business_type", "weekday"], "left")
    p = F.least(F.lit(1.0), F.coalesce("weekly_frequency", F.lit(1.0)) / 7.0
                * F.coalesce("weekday_multiplier", F.lit(1.0))
                * F.col("season_multiplier") * F.lit(scale))
    return j.select("customer_id", "visit_date", p.alias("visit_probability"))


def expected_category_mix(customers: DataFrame, categories: DataFrame | None = None,
                          floor: float = 0.001) -> DataFrame:
    """Prior category shares per customer: catalog weight times subtype affinity, floored, renormalised.

    Shares depend only on the subtype, so they are computed per subtype (a
    bounded table) and joined to the customers.
    """
    spark = customers.sparkSession
    if categories is None:
        categories = spark.createDataFrame([(c, float(w)) for c, w in CATEGORY_WEIGHTS],
                                           "category string, weight double")
    aff = spark.createDataFrame([(s, c, float(a)) for s, pairs in SUBTYPE_CATEGORY_AFFINITY.items()
                                 for c, a in pairs], "business_subtype string, category string, affinity double")
    subtypes = customers.select("business_subtype").distinct()
    grid = (expand_with(subtypes, categories.select("category", "weight"))
            .join(F.broadcast(aff), ["business_subtype", "category"], "left"))
    total_w = Window.partitionBy("business_subtype")
    raw = F.greatest(F.lit(floor), F.col("weight") / F.sum("weight").over(total_w)
                     * F.coalesce(F.col("affinity"), F.lit(1.0)))
    w = Window.partitionBy("business_subtype")
    shares = (grid.withColumn("_raw", raw)
              .select("business_subtype", "category", (F.col("_raw") / F.sum("_raw").over(w)).alias("share")))
    return customers.select("customer_id", "business_subtype").join(shares, "business_subtype") \
        .select("customer_id", "category", "share")


def select_promo_products(products: DataFrame, n: int, floor: int = 2, seed: int = 42,
                          categories: DataFrame | None = None) -> DataFrame:
    """Stratified sample of n products: ``floor`` per category, the rest by category weight.

    Remaining slots are split by largest remainders of the weight-proportional
    quota, capped by each category's size; within a category products are taken
    in seeded-hash order. If n is too small for the floor, the categories with the
    greatest weights come first. Quotas are computed on the category table (bounded by
    the taxonomy), then a per-category ``row_number`` selects the products.
    """
    spark = products.sparkSession
    if categories is None:
        categories = spark.createDataFrame([(c, float(w)) for c, w in CATEGORY_WEIGHTS],
                                           "category string, weight double")
    sizes = products.groupBy("category").agg(F.count(F.lit(1)).alias("size"))
    cat = sizes.join(categories, "category", "left").fillna(0.0, ["weight"]).collect()
    # Quota arithmetic runs on at most one row per category.
    base, free = {}, n
    for r in sorted(cat, key=lambda r: (-r["weight"], r["category"] or "")):
        base[r["category"]] = min(floor, r["size"], free)
        free -= base[r["category"]]
    remaining = max(0, n - sum(base.values()))
    total_w = sum(r["weight"] for r in cat) or 1.0
    exact = {r["category"]: remaining * r["weight"] / total_w for r in cat}
    quota = {c: base[c] + int(exact[c]) for c in base}
    cap = {r["category"]: r["size"] for r in cat}
    quota = {c: min(q, cap[c]) for c, q in quota.items()}
    left = n - sum(quota.values())
    order = sorted(exact, key=lambda c: (-(exact[c] - int(exact[c])), c))
    while left > 0 and any(quota[c] < cap[c] for c in quota):
        for c in order:
            if left <= 0:
                break
            if quota[c] < cap[c]:
                quota[c] += 1
                left -= 1
    q = spark.createDataFrame([(c, int(v)) for c, v in quota.items()], "category string, quota int")
    w = Window.partitionBy("category").orderBy(seeded_hash(seed, F.col("product_id")), "product_id")
    return (products.select("product_id", "category").join(F.broadcast(q), "category")
            .withColumn("pick", F.row_number().over(w)).filter(F.col("pick") <= F.col("quota"))
            .select("product_id", "category", F.col("pick").cast("int").alias("pick")))
