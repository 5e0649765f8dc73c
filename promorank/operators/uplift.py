"""What showing an offer changed: buyers among customers who saw it, against similar ones who did not.

Customers who were not shown an offer and did not buy its product only matter by their
number. So customers are counted per profile and number of orders, and only those who
were shown an offer or bought its product appear as rows of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promorank.functions.joins import broadcast_if_small
from promorank.operators.retrieval import PROFILE_COLS, profile_eligibility

#: Orders of so many days before an offer starts tell how often a customer buys.
HISTORY_DAYS = 90


def orders_before(orders: DataFrame, starts: DataFrame) -> DataFrame:
    """``start_date, customer_id, frequency``: orders in the days before each start, of customers who have any."""
    # An order counts from the first midnight after it, and for as many days as the history has.
    midnight = F.to_date("order_timestamp")
    first = (F.when(F.col("order_timestamp") == midnight.cast("timestamp_ntz"), midnight)
             .otherwise(F.date_add(midnight, 1)))
    daily = orders.groupBy("customer_id", first.alias("day")).agg(F.count(F.lit(1)).alias("n"))
    days = starts.select("start_date", F.explode(F.sequence(
        F.date_sub("start_date", HISTORY_DAYS - 1), "start_date")).alias("day"))
    return (daily.join(broadcast_if_small(days), "day").groupBy("start_date", "customer_id")
            .agg(F.sum("n").alias("frequency")))


def offer_uplift(customers: DataFrame, offers: DataFrame, impressions: DataFrame, orders: DataFrame,
                 items: DataFrame) -> DataFrame:
    """``offer_id, shown_customers, shown_rate, expected_rate, uplift`` of offers with comparable customers.

    An offer's customers are those its scopes admit. Similar ones have the same business
    subtype and as many orders in the 90 days before the offer. ``expected_rate`` is the
    share of buyers that the shown customers would have if they bought like similar customers
    who were not shown the offer. Groups with only one kind of customers are left out.
    """
    run = offers.select("offer_id", "product_id", "start_date", "end_date")
    people = customers.select("customer_id", F.struct(
        *PROFILE_COLS[:-1], F.col("home_store_id").cast("string").alias("home_store")).alias("profile"))
    admitted = (profile_eligibility(customers, offers)
                .select(F.struct(*PROFILE_COLS).alias("profile"), F.explode("eligible").alias("offer_id"))
                .join(run.select("offer_id", "start_date"), "offer_id"))
    before = orders_before(orders, run.select("start_date").distinct())

    # All customers of a profile count as without orders; those with some are then moved to their own group.
    active = (before.join(people, "customer_id").groupBy("start_date", "profile", "frequency")
              .agg(F.count(F.lit(1)).alias("n")))
    none = F.lit(0).cast("long").alias("frequency")
    moved = active.select("start_date", "profile", F.explode(F.array(
        F.struct("frequency", "n"), F.struct(none, (-F.col("n")).alias("n")))).alias("x"))
    everyone = people.groupBy("profile").agg(F.count(F.lit(1)).alias("n"))
    group = ["offer_id", F.col("profile.business_subtype").alias("subtype"), "frequency"]
    sizes = (admitted.join(moved, ["start_date", "profile"]).select(*group[:2], "x.frequency", "x.n")
             .unionByName(admitted.join(everyone, "profile").select(*group[:2], none, "n"))
             .groupBy("offer_id", "subtype", "frequency").agg(F.sum("n").alias("size")))

    dates = broadcast_if_small(run)
    shown = (impressions.join(dates, "offer_id")
             .filter(F.to_date("shown_timestamp").between(F.col("start_date"), F.col("end_date")))
             .select("offer_id", "customer_id", F.lit(True).alias("shown"), F.lit(False).alias("bought")))
    sold = (items.filter("quantity > 0").select("order_id", "product_id")
            .join(broadcast_if_small(run.select("product_id").distinct()), "product_id", "left_semi"))
    bought = (sold.join(orders.select("order_id", "customer_id", "order_timestamp"), "order_id")
              .join(dates, "product_id")
              .filter(F.to_date("order_timestamp").between(F.col("start_date"), F.col("end_date")))
              .select("offer_id", "customer_id", F.lit(False).alias("shown"), F.lit(True).alias("bought")))
    seen = (shown.unionByName(bought).groupBy("offer_id", "customer_id")
            .agg(F.max("shown").alias("shown"), F.max("bought").alias("bought"))
            .join(people, "customer_id").join(admitted, ["offer_id", "profile"])
            .join(before, ["start_date", "customer_id"], "left")
            .withColumn("frequency", F.coalesce("frequency", F.lit(0))).select(*group, "shown", "bought")
            .groupBy("offer_id", "subtype", "frequency")
            .agg(F.count_if("shown").alias("shown"), F.count_if(F.col("shown") & F.col("bought")).alias("shown_buyers"),
                 F.count_if(~F.col("shown") & F.col("bought")).alias("other_buyers")))
    others = F.col("size") - F.col("shown")
    return (seen.join(sizes, ["offer_id", "subtype", "frequency"]).filter((F.col("shown") > 0) & (others > 0))
            .groupBy("offer_id").agg(
                F.sum("shown").alias("shown_customers"),
                (F.sum("shown_buyers") / F.sum("shown")).alias("shown_rate"),
                (F.sum(F.col("shown") * F.col("other_buyers") / others) / F.sum("shown")).alias("expected_rate"))
            .withColumn("uplift", F.col("shown_rate") - F.col("expected_rate")))
