"""Business configuration that changes results.

Scalars live in a frozen dataclass so a caller can pass a modified copy;
lookup tables are plain Python structures that the rules turn into small
DataFrames. The values are the wholesale-promotion defaults the
ranking, retrieval and simulation rules were tuned with.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Business types and their ordinal code used as a model feature.
BUSINESS_TYPE_CODES = {"horeca": 0, "trader": 1, "sco": 2, "freelancer": 3}

# Subtype behaviour profile: (weekly purchase frequency, promo affinity, price sensitivity).
SUBTYPE_PROFILES = {
    "restaurant": (3.5, 0.25, 0.45),
    "cafe_bar": (3.0, 0.30, 0.50),
    "hotel": (4.0, 0.15, 0.30),
    "catering": (2.5, 0.35, 0.55),
    "fast_food": (4.0, 0.40, 0.60),
    "bakery_pastry": (5.0, 0.20, 0.40),
    "ghost_kitchen": (4.5, 0.35, 0.55),
    "grocery_store": (2.0, 0.55, 0.75),
    "convenience": (2.5, 0.50, 0.70),
    "specialty_food": (1.5, 0.30, 0.50),
    "liquor_store": (1.5, 0.45, 0.65),
    "general_retail": (1.0, 0.50, 0.70),
    "office": (0.8, 0.20, 0.40),
    "hospital_clinic": (1.5, 0.15, 0.30),
    "school_university": (1.0, 0.25, 0.55),
    "canteen": (3.0, 0.30, 0.50),
    "other_org": (0.5, 0.20, 0.45),
    "independent_pro": (0.5, 0.40, 0.60),
    "small_business": (0.8, 0.45, 0.65),
}

# Product categories with their catalog weight, in configuration order.
CATEGORY_WEIGHTS = [
    ("meat_poultry", 0.14),
    ("seafood", 0.10),
    ("dairy_eggs", 0.10),
    ("fruits_vegetables", 0.10),
    ("beverages_non_alcoholic", 0.08),
    ("bakery_pastry", 0.07),
    ("frozen_foods", 0.06),
    ("grocery_staples", 0.06),
    ("beverages_alcoholic", 0.06),
    ("confectionery_snacks", 0.04),
    ("deli_charcuterie", 0.04),
    ("condiments_spices", 0.03),
    ("coffee_tea", 0.03),
    ("cleaning_detergents", 0.02),
    ("kitchen_utensils_tableware", 0.02),
    ("horeca_equipment", 0.015),
    ("paper_packaging", 0.015),
    ("personal_care_hygiene", 0.01),
    ("household_goods", 0.005),
    ("office_supplies", 0.005),
    ("electronics_small_appliances", 0.005),
]

# Perishable categories counted by the fresh-category ratio.
FRESH_CATEGORIES = ["meat_poultry", "dairy_eggs", "fruits_vegetables", "bakery_pastry", "seafood",
                    "deli_charcuterie"]

# Subtype x category affinity multipliers, in configuration order; absent pairs are 1.0.
SUBTYPE_CATEGORY_AFFINITY = {
    "restaurant": [("meat_poultry", 3.0), ("dairy_eggs", 2.0), ("fruits_vegetables", 2.5),
                   ("condiments_spices", 2.0), ("seafood", 2.0), ("beverages_alcoholic", 1.8),
                   ("grocery_staples", 1.5), ("deli_charcuterie", 1.5), ("office_supplies", 0.1),
                   ("electronics_small_appliances", 0.1)],
    "cafe_bar": [("coffee_tea", 4.0), ("beverages_alcoholic", 3.0), ("beverages_non_alcoholic", 2.5),
                 ("confectionery_snacks", 2.0), ("bakery_pastry", 2.0), ("dairy_eggs", 1.5),
                 ("meat_poultry", 0.5), ("office_supplies", 0.1), ("horeca_equipment", 0.3)],
    "hotel": [("cleaning_detergents", 2.5), ("personal_care_hygiene", 3.0), ("household_goods", 2.0),
              ("beverages_non_alcoholic", 1.8), ("beverages_alcoholic", 1.5), ("coffee_tea", 2.0),
              ("paper_packaging", 1.5), ("meat_poultry", 1.5), ("dairy_eggs", 1.5)],
    "catering": [("meat_poultry", 3.0), ("dairy_eggs", 2.5), ("fruits_vegetables", 2.5),
                 ("frozen_foods", 2.0), ("paper_packaging", 2.5), ("grocery_staples", 2.0),
                 ("condiments_spices", 1.8), ("cleaning_detergents", 1.5), ("office_supplies", 0.1),
                 ("electronics_small_appliances", 0.1)],
    "fast_food": [("frozen_foods", 3.0), ("meat_poultry", 2.5), ("beverages_non_alcoholic", 2.5),
                  ("paper_packaging", 3.0), ("grocery_staples", 2.0), ("condiments_spices", 2.5),
                  ("seafood", 0.3), ("beverages_alcoholic", 0.3)],
    "bakery_pastry": [("dairy_eggs", 3.5), ("grocery_staples", 3.0), ("bakery_pastry", 2.0),
                      ("confectionery_snacks", 2.0), ("fruits_vegetables", 1.5), ("meat_poultry", 0.3),
                      ("seafood", 0.2)],
    "ghost_kitchen": [("meat_poultry", 2.5), ("frozen_foods", 2.0), ("paper_packaging", 3.0),
                      ("grocery_staples", 2.0), ("condiments_spices", 2.0),
                      ("beverages_non_alcoholic", 2.0), ("cleaning_detergents", 1.5)],
    "grocery_store": [("grocery_staples", 2.5), ("beverages_non_alcoholic", 2.0),
                      ("confectionery_snacks", 2.0), ("dairy_eggs", 1.8), ("cleaning_detergents", 1.5),
                      ("personal_care_hygiene", 1.5), ("beverages_alcoholic", 1.5), ("frozen_foods", 1.5),
                      ("horeca_equipment", 0.1)],
    "convenience": [("beverages_non_alcoholic", 2.5), ("confectionery_snacks", 2.5),
                    ("beverages_alcoholic", 2.0), ("grocery_staples", 1.5), ("dairy_eggs", 1.5),
                    ("bakery_pastry", 1.5), ("horeca_equipment", 0.1), ("seafood", 0.3)],
    "specialty_food": [("deli_charcuterie", 3.0), ("dairy_eggs", 2.5), ("beverages_alcoholic", 2.5),
                       ("confectionery_snacks", 2.0), ("coffee_tea", 2.0), ("condiments_spices", 1.8),
                       ("cleaning_detergents", 0.3), ("office_supplies", 0.1)],
    "liquor_store": [("beverages_alcoholic", 5.0), ("beverages_non_alcoholic", 2.0),
                     ("confectionery_snacks", 1.5), ("coffee_tea", 1.0), ("meat_poultry", 0.1),
                     ("dairy_eggs", 0.1), ("fruits_vegetables", 0.1)],
    "general_retail": [("household_goods", 2.0), ("cleaning_detergents", 2.0),
                       ("personal_care_hygiene", 2.0), ("grocery_staples", 1.5),
                       ("confectionery_snacks", 1.5), ("beverages_non_alcoholic", 1.5)],
    "office": [("office_supplies", 5.0), ("paper_packaging", 2.0), ("coffee_tea", 2.5),
               ("beverages_non_alcoholic", 2.0), ("cleaning_detergents", 1.5),
               ("confectionery_snacks", 1.5), ("meat_poultry", 0.1), ("seafood", 0.1)],
    "hospital_clinic": [("cleaning_detergents", 3.0), ("personal_care_hygiene", 3.0),
                        ("paper_packaging", 2.5), ("beverages_non_alcoholic", 1.5),
                        ("office_supplies", 1.5), ("household_goods", 1.5), ("beverages_alcoholic", 0.1)],
    "school_university": [("office_supplies", 2.5), ("cleaning_detergents", 2.0),
                          ("beverages_non_alcoholic", 2.0), ("confectionery_snacks", 1.5),
                          ("paper_packaging", 2.0), ("grocery_staples", 1.5), ("beverages_alcoholic", 0.1)],
    "canteen": [("meat_poultry", 2.5), ("dairy_eggs", 2.0), ("fruits_vegetables", 2.0),
                ("frozen_foods", 2.0), ("grocery_staples", 2.5), ("cleaning_detergents", 1.5),
                ("paper_packaging", 1.5), ("condiments_spices", 1.5)],
    "other_org": [("office_supplies", 2.0), ("cleaning_detergents", 1.5),
                  ("beverages_non_alcoholic", 1.5), ("paper_packaging", 1.5), ("coffee_tea", 1.5)],
    "independent_pro": [("office_supplies", 2.0), ("coffee_tea", 2.0), ("confectionery_snacks", 1.5),
                        ("beverages_non_alcoholic", 1.5), ("cleaning_detergents", 1.0)],
    "small_business": [("office_supplies", 2.5), ("cleaning_detergents", 1.5),
                       ("beverages_non_alcoholic", 1.5), ("paper_packaging", 1.5), ("coffee_tea", 1.5),
                       ("personal_care_hygiene", 1.0)],
}

# Cross-sell gate: categories a subtype may be offered; subtypes not listed are ungated.
CROSS_SELL_GATE = {
    "office": ["office_supplies", "coffee_tea", "beverages_non_alcoholic", "cleaning_detergents",
               "paper_packaging", "confectionery_snacks", "personal_care_hygiene"],
    "hospital_clinic": ["cleaning_detergents", "personal_care_hygiene", "paper_packaging",
                        "beverages_non_alcoholic", "office_supplies"],
    "school_university": ["office_supplies", "cleaning_detergents", "beverages_non_alcoholic",
                          "confectionery_snacks", "paper_packaging", "grocery_staples"],
    "canteen": ["meat_poultry", "dairy_eggs", "fruits_vegetables", "frozen_foods", "grocery_staples",
                "cleaning_detergents", "paper_packaging", "condiments_spices"],
    "other_org": ["office_supplies", "cleaning_detergents", "beverages_non_alcoholic",
                  "paper_packaging", "coffee_tea"],
    "independent_pro": ["office_supplies", "coffee_tea", "confectionery_snacks",
                        "beverages_non_alcoholic", "cleaning_detergents"],
    "small_business": ["office_supplies", "cleaning_detergents", "beverages_non_alcoholic",
                       "paper_packaging", "coffee_tea", "personal_care_hygiene"],
    "grocery_store": ["grocery_staples", "beverages_non_alcoholic", "confectionery_snacks",
                      "dairy_eggs", "cleaning_detergents", "personal_care_hygiene",
                      "beverages_alcoholic", "frozen_foods"],
    "convenience": ["beverages_non_alcoholic", "confectionery_snacks", "beverages_alcoholic",
                    "grocery_staples", "dairy_eggs", "bakery_pastry"],
    "specialty_food": ["deli_charcuterie", "dairy_eggs", "beverages_alcoholic",
                       "confectionery_snacks", "coffee_tea", "condiments_spices"],
    "liquor_store": ["beverages_alcoholic", "beverages_non_alcoholic", "confectionery_snacks",
                     "coffee_tea"],
    "general_retail": ["household_goods", "cleaning_detergents", "personal_care_hygiene",
                       "grocery_staples", "confectionery_snacks", "beverages_non_alcoholic"],
}

# Seasonal visit multipliers: (first day of year, last day of year, multiplier).
SEASONS = [(344, 358, 2.5), (91, 105, 1.8), (182, 243, 1.3), (1, 5, 1.5)]

# Weekday visit multipliers per business type, Monday first.
WEEKDAY_MULTIPLIERS = {
    "horeca": [1.4, 1.0, 1.0, 1.3, 0.9, 0.7, 0.3],
    "trader": [0.9, 1.2, 1.3, 1.0, 1.0, 0.8, 0.3],
    "sco": [1.1, 1.1, 1.1, 1.0, 0.9, 0.5, 0.1],
    "freelancer": [1.0, 1.0, 1.0, 1.0, 1.2, 1.0, 0.5],
}

# Delivery channel weights for consented channels.
CHANNEL_WEIGHTS = {"email": 0.30, "sms": 0.15, "app": 0.25}

# Retrieval strategies in the order they claim offers, with their default quotas.
STRATEGY_QUOTAS = [
    ("category_affinity", 60),
    ("business_type_popular", 40),
    ("repeat_purchase", 30),
    ("high_margin", 20),
    ("tier_upgrade", 20),
    ("cross_sell", 15),
    ("own_brand_switch", 15),
]

# Ranker input features, in model order.
CUSTOMER_MODEL_FEATURES = [
    "recency_days", "frequency", "monetary", "promo_affinity", "avg_basket_size",
    "category_entropy", "avg_discount_depth", "avg_basket_quantity", "tier2_purchase_ratio",
    "tier3_purchase_ratio", "fresh_category_ratio", "business_order_ratio", "business_type_encoded",
]
OFFER_MODEL_FEATURES = [
    "discount_depth", "margin_impact", "days_until_expiry", "historical_redemption_rate",
    "is_own_brand",
]
PAIR_MODEL_FEATURES = [
    "bought_product_before", "days_since_last_cat_purchase", "category_affinity_score",
    "discount_depth_vs_usual", "price_sensitivity_match", "business_type_match",
    "subtype_category_affinity",
]
MODEL_FEATURES = CUSTOMER_MODEL_FEATURES + OFFER_MODEL_FEATURES + PAIR_MODEL_FEATURES

# Customer features monitored for drift.
DRIFT_FEATURES = [
    "recency_days", "frequency", "monetary", "promo_affinity", "avg_basket_size",
    "avg_discount_depth", "tier2_purchase_ratio", "tier3_purchase_ratio",
]

# Machine-learning steps of the daily job, in run order.
PIPELINE_STEPS = ["features", "model", "candidates", "scoring", "drift", "evaluate"]

# Known display brands, in match order.
KNOWN_BRANDS = ["Casa Verdal", "Ulmora", "Pro Bucatar", "Dornis", "Linea Zori"]


@dataclass(frozen=True)
class Settings:
    """Scalar parameters of the daily job and its rules."""

    feature_window_days: int = 90
    retrieval_window_days: int = 90
    pool_size: int = 200
    top_n: int = 10
    negatives_per_positive: int = 4
    validation_fraction: float = 0.2
    retrain_weekday: int = 0  # Monday, with Monday = 0
    label_window_days: int = 7
    cold_start_affinity: float = 1.5
    cold_start_categories: int = 5
    tier_upgrade_max_tier3: float = 0.3
    psi_warn: float = 0.10
    psi_alert: float = 0.25
    psi_bins: int = 10
    drift_retrain_alerts: int = 3
    truth_min_pairs: int = 50
    truth_forward_days: int = 7
    truth_fallback_days: int = 30
    new_customer_recency: float = 200.0
    vat_rate: float = 0.19
    seed: int = 42
    gbt_trees: int = 200
    gbt_depth: int = 6
    gbt_step: float = 0.05
    gbt_min_rows_per_leaf: int = 50
    gbt_row_fraction: float = 0.8
    gbt_feature_fraction: float = 0.8
    logistic_max_iter: int = 500
    strategy_quotas: tuple = field(default_factory=lambda: tuple(STRATEGY_QUOTAS))


DEFAULT = Settings()
