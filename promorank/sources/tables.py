"""Typed scans of the promotion tables.

Every table is read with a declared schema, never inferred, so a missing or
retyped column fails at the scan instead of deep inside a job. Tables live as
``<root>/<name>.parquet`` (a file or a directory of part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, I, D, S, B = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.BooleanType()
DT, TS = T.DateType(), T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "customers": _schema(
        ("customer_id", L), ("business_name", S), ("business_type", S), ("business_subtype", S),
        ("tax_id", S), ("card_number", S), ("card_issue_date", DT), ("home_store_id", L),
        ("join_date", DT), ("loyalty_tier", S), ("email_consent", B), ("sms_consent", B),
        ("app_registered", B)),
    "products": _schema(
        ("product_id", L), ("name", S), ("category", S), ("subcategory", S), ("brand", S),
        ("is_own_brand", B), ("own_brand_name", S), ("tier1_price", D), ("tier2_price", D),
        ("tier2_min_qty", I), ("tier3_price", D), ("tier3_min_qty", I), ("margin", D),
        ("shelf_life_days", I), ("unit_type", S), ("pack_size", I), ("is_daily_price", B)),
    "offers": _schema(
        ("offer_id", L), ("product_id", L), ("offer_type", S), ("discount_value", D),
        ("buy_quantity", I), ("get_quantity", I), ("min_purchase_qty", I), ("min_purchase_amount", D),
        ("start_date", DT), ("end_date", DT), ("campaign_type", S), ("channel", S),
        ("store_scope", S), ("business_type_scope", S), ("business_subtype_scope", S),
        ("loyalty_tier_scope", S), ("max_redemptions", I), ("max_per_customer", I)),
    "store_orders": _schema(
        ("order_id", L), ("customer_id", L), ("store_id", L), ("order_timestamp", TS),
        ("total_amount", D), ("total_amount_before_tier", D), ("total_quantity", I),
        ("num_items", I), ("purchase_mode", S), ("payment_method", S), ("created_at", TS)),
    "order_items": _schema(
        ("order_item_id", L), ("order_id", L), ("product_id", L), ("quantity", I),
        ("unit_price", D), ("tier_applied", I), ("tier_savings", D), ("is_promo", B),
        ("discount_amount", D), ("offer_id", L), ("created_at", TS)),
    "impressions": _schema(
        ("impression_id", L), ("customer_id", L), ("offer_id", L), ("shown_timestamp", TS),
        ("channel", S), ("campaign_type", S), ("created_at", TS)),
    "redemptions": _schema(
        ("redemption_id", L), ("customer_id", L), ("offer_id", L), ("order_id", L),
        ("redeemed_timestamp", TS), ("channel", S), ("discount_amount_applied", D),
        ("created_at", TS)),
    "offer_scores": _schema(
        ("run_date", DT), ("customer_id", L), ("offer_id", L), ("score", D), ("strategy", S)),
    "drift_log": _schema(
        ("run_date", DT), ("feature_name", S), ("psi_value", D), ("severity", S)),
    "run_log": _schema(
        ("run_id", L), ("run_date", DT), ("step", S), ("status", S), ("duration_seconds", D),
        ("metadata", S)),
    "model_log": _schema(
        ("refit_id", L), ("train_date", DT), ("model", S), ("validation_auc", D), ("selected", B),
        ("train_rows", L), ("validation_rows", L), ("fit_seconds", D)),
}

SCHEMAS["next_offers"] = SCHEMAS["offers"]

# Source tables whose identical repeats are collapsed by their id before use.
EVENT_KEYS = {
    "order_items": ["order_item_id"],
    "impressions": ["impression_id"],
    "redemptions": ["redemption_id"],
    "offer_scores": ["run_date", "customer_id", "offer_id"],
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the tables under one root: ``Tables(spark, root).orders``."""

    ALIASES = {"orders": "store_orders", "items": "order_items"}

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        real = self.ALIASES.get(name, name)
        if real not in SCHEMAS:
            raise AttributeError(name)
        if real not in self._cache:
            self._cache[real] = load_table(self.spark, self.root, real)
        return self._cache[real]

    def distinct(self, name: str) -> DataFrame:
        """The table with identical repeated rows collapsed to one."""
        df = getattr(self, name)
        keys = EVENT_KEYS.get(name)
        return df.dropDuplicates(keys) if keys else df


class AnnouncedTables(Tables):
    """Source tables in which announced offers are added to ``offers`` or replace those with the same id."""

    def __getattr__(self, name: str) -> DataFrame:
        given = super().__getattr__(name)
        if name != "offers":
            return given
        announced = super().__getattr__("next_offers")
        return given.join(announced.select("offer_id"), "offer_id", "left_anti").unionByName(announced)


def empty_like(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def latest_run_date(scores: DataFrame):
    """Column-free scalar subquery helper: the greatest run_date of a scored table."""
    return scores.agg(F.max("run_date").alias("run_date"))
