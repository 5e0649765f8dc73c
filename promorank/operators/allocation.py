"""Offers dealt out within their redemption limits, at the highest total score.

Customers want their best offers, and some offers have room for fewer customers than
want them. An auction settles who gets them. Each customer bids for as many offers as
are still free in the list: up to what an offer is worth more to them than the next best
one. An offer keeps its highest bids, and once it is full, its lowest bid is its price.
Whoever is outbid bids again at the new prices, until nobody has a bid left.

Bids rise in steps, so the result can miss the best total by about a step for each offer
that is dealt out. The final prices give an upper bound of the best total. If the result
isn't close enough to it, the auction is run again with finer steps.

Only customers with a scarce offer among their candidates take part; all others simply get
their best offers. No step sorts all bids for an offer in one task: counts per level of
bids show how far down an offer's room reaches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promorank.functions.joins import broadcast_if_small
from promorank.session import ensure_checkpoint_dir

#: The total score is at least this share of the greatest possible one.
GOOD_ENOUGH = 0.99
#: Bids on one level are told apart by this many groups of customers.
GROUPS = 1024
#: The level of offers that customers keep while others ask for what is left.
KEPT = 1 << 40


def open_candidates(scores: DataFrame, offers: DataFrame, redemptions: DataFrame) -> DataFrame:
    """``customer_id, offer_id, score, room`` of the offers that customers can still get.

    ``redemptions`` holds what was redeemed so far. ``room`` is what is left of an offer's
    ``max_redemptions``, or null without a limit. Customers who have redeemed an offer
    ``max_per_customer`` times can't get it again. Scores outside 0 to 1 are left out.
    """
    limits = offers.select("offer_id", "max_redemptions", "max_per_customer").dropDuplicates(["offer_id"])
    own = (redemptions.dropDuplicates(["redemption_id"])
           .join(broadcast_if_small(limits.select("offer_id")), "offer_id", "left_semi")
           .groupBy("offer_id", "customer_id").agg(F.count(F.lit(1)).alias("own")))
    used = own.groupBy("offer_id").agg(F.sum("own").alias("used"))
    room = F.greatest(F.col("max_redemptions") - F.coalesce("used", F.lit(0)), F.lit(0)).cast("long")
    limits = limits.join(used, "offer_id", "left").select(
        "offer_id", "max_per_customer", F.when(F.col("max_redemptions").isNotNull(), room).alias("room"))
    return (scores.filter(F.col("score").between(0, 1)).dropDuplicates(["customer_id", "offer_id"])
            .join(limits, "offer_id").join(own, ["customer_id", "offer_id"], "left")
            .filter(F.col("max_per_customer").isNull() | (F.coalesce("own", F.lit(0)) < F.col("max_per_customer")))
            .select("customer_id", "offer_id", "score", "room"))


def best_of_each(rows: DataFrame, n: int) -> DataFrame:
    order = Window.partitionBy("customer_id").orderBy(F.desc("score"), "offer_id")
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)


def highest_bids(asked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``asked`` with only the highest bids that offers have room for, and each offer's ``held, price``.

    ``price`` is the lowest bid of a full offer, else null.
    """
    level = F.col("bid") * GROUPS + F.pmod(F.xxhash64("customer_id", "offer_id"), F.lit(GROUPS))
    bids = asked.filter("bid is not null").withColumn("level", level)
    down = Window.partitionBy("offer_id").orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, -1)
    levels = (bids.groupBy("offer_id", "level").agg(F.count(F.lit(1)).alias("n"), F.first("room").alias("most"))
              .withColumn("above", F.coalesce(F.sum("n").over(down), F.lit(0)))
              .filter(F.col("most").isNull() | (F.col("above") < F.col("most"))))
    offers = levels.groupBy("offer_id").agg(F.sum("n").alias("held"), F.min("level").alias("lowest"),
                                            F.first("most").alias("most"))
    offers = offers.select("offer_id", F.least("held", "most").alias("held"),
                           F.when(F.col("held") >= F.col("most"), F.floor(F.col("lowest") / GROUPS)).alias("price"))
    place = F.row_number().over(Window.partitionBy("offer_id", "level").orderBy("customer_id"))
    fits = F.col("room").isNull() | (F.col("above") + F.col("place") <= F.col("room"))
    kept = (bids.join(levels.select("offer_id", "level", "above"), ["offer_id", "level"], "left")
            .withColumn("place", place).withColumn("bid", F.when(fits, F.col("bid"))).select(asked.columns))
    return asked.filter("bid is null").unionByName(kept), offers


def auction(rows: DataFrame, n: int, step: float) -> tuple[DataFrame, DataFrame]:
    """``rows`` with a ``bid`` where the customer gets the offer, and the final price of each offer in steps."""
    customer = Window.partitionBy("customer_id")
    state = rows.withColumn("bid", F.lit(None).cast("long"))
    offers = rows.select("offer_id", F.lit(None).cast("long").alias("price")).limit(0)
    while True:
        # What each offer that a customer doesn't have would be worth to them at the least bid that could win it.
        cost = F.coalesce(F.col("price") + 1, F.lit(0))
        worth = F.when(F.col("bid").isNull() & (F.col("score") >= cost * step), F.col("score") - cost * step)
        order = customer.orderBy(F.desc_nulls_last("worth"), "offer_id")
        next_best = F.max(F.when(F.col("place") == F.col("free") + 1, F.col("worth"))).over(customer)
        wanted = F.col("worth").isNotNull() & (F.col("place") <= F.col("free"))
        asked = (state.join(offers.select("offer_id", "price"), "offer_id", "left")
                 .withColumn("worth", worth).withColumn("free", n - F.count("bid").over(customer))
                 .withColumn("place", F.row_number().over(order)).withColumn("other", F.coalesce(next_best, F.lit(0.0)))
                 .withColumn("new", wanted)
                 .withColumn("bid", F.when(wanted, cost + F.floor((F.col("worth") - F.col("other")) / step))
                             .otherwise(F.col("bid")))
                 .select(*rows.columns, "bid", "new").checkpoint())
        state, offers = highest_bids(asked.drop("new"))
        if asked.filter("new").isEmpty():
            return asked.drop("new"), offers


def fill_up(state: DataFrame, n: int) -> DataFrame:
    """Let customers take what offers have left where it is better than what they got, until nobody can gain."""
    customer = Window.partitionBy("customer_id")
    best = customer.orderBy(F.desc("score"), "offer_id")
    while True:
        held = state.filter("bid is not null").groupBy("offer_id").agg(F.count(F.lit(1)).alias("held"))
        free = n - F.count("bid").over(customer)
        least = F.min(F.when(F.col("bid").isNotNull(), F.col("score"))).over(customer)
        left = F.col("room").isNull() | (F.coalesce("held", F.lit(0)) < F.col("room"))
        gain = F.when(F.col("free") > 0, F.col("score")).otherwise(F.col("score") - F.col("least"))
        better = F.col("bid").isNull() & left & ((F.col("free") > 0) | (F.col("score") > F.col("least")))
        place = F.row_number().over(Window.partitionBy("customer_id", "better").orderBy(F.desc("score"), "offer_id"))
        asked = (state.join(held, "offer_id", "left").withColumn("free", free).withColumn("least", least)
                 .withColumn("better", better).withColumn("place", place)
                 .withColumn("new", F.col("better") & (F.col("place") <= F.greatest("free", F.lit(1))))
                 .withColumn("bid", F.when(F.col("new"), F.floor(gain * 1000)).when(F.col("bid").isNotNull(), KEPT))
                 .select(*state.columns, "new").checkpoint())
        if asked.filter("new").isEmpty():
            return asked.drop("new")
        got = highest_bids(asked.drop("new"))[0]
        # Who had a full list gives back the lowest.
        place = F.row_number().over(Window.partitionBy("customer_id", F.col("bid").isNull()).orderBy(
            F.desc("score"), "offer_id"))
        state = (got.withColumn("place", place).withColumn("bid", F.when(F.col("place") <= n, F.col("bid")))
                 .drop("place"))


def greatest_total(rows: DataFrame, offers: DataFrame, n: int, step: float) -> float:
    """No way to deal out the offers has a higher total score than this, whatever the prices are."""
    prices = offers.filter("price > 0").select("offer_id", (F.col("price") * step).alias("price"), "held")
    order = Window.partitionBy("customer_id").orderBy(F.desc("worth"), "offer_id")
    lists = (rows.join(prices.drop("held"), "offer_id", "left")
             .withColumn("worth", F.col("score") - F.coalesce("price", F.lit(0.0))).filter("worth > 0")
             .withColumn("place", F.row_number().over(order)).filter(F.col("place") <= n))
    return ((lists.agg(F.sum("worth")).first()[0] or 0.0)
            + (prices.agg(F.sum(F.col("price") * F.col("held"))).first()[0] or 0.0))


def offers_within_limits(candidates: DataFrame, n: int = 10) -> DataFrame:
    """``customer_id, offer_id, score, rank, room_left``: up to ``n`` offers per customer, none beyond its room.

    ``candidates`` has ``customer_id, offer_id, score`` (0 or more) and ``room``, null without a limit.
    The total score is at least 99% of the greatest possible. A candidate is left out
    only if its offer is full or its customer has ``n`` offers with no lower score.
    """
    ensure_checkpoint_dir(candidates.sparkSession)
    rows = candidates.select("customer_id", "offer_id", "score", "room").filter("room is null or room > 0").checkpoint()
    wanted = rows.groupBy("offer_id").agg(F.count(F.lit(1)).alias("wanted"), F.first("room").alias("most"))
    scarce = wanted.filter("wanted > most").select("offer_id")
    bidders = rows.join(scarce, "offer_id", "left_semi").select("customer_id").distinct().checkpoint()
    chosen = best_of_each(rows.join(bidders, "customer_id", "left_anti"), n).drop("rank")
    rows = rows.join(bidders, "customer_id", "left_semi").checkpoint()
    mean = best_of_each(rows, n).agg(F.avg("score")).first()[0]
    if mean is not None:
        step = mean / 200 or 1.0
        while True:
            state, offers = auction(rows, n, step)
            dealt = fill_up(state, n).filter("bid is not null")
            total = dealt.agg(F.sum("score")).first()[0] or 0.0
            if total >= GOOD_ENOUGH * greatest_total(rows, offers, n, step):
                break
            step /= 4
        chosen = chosen.unionByName(dealt.select(chosen.columns))
    given = chosen.groupBy("offer_id").agg(F.count(F.lit(1)).alias("given"))
    return (best_of_each(chosen, n).join(given, "offer_id")
            .select("customer_id", "offer_id", "score", "rank", (F.col("room") - F.col("given")).alias("room_left")))
