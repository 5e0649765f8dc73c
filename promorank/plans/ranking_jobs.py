"""Retrieval, training and scoring jobs over a folder of source tables.

Each job takes ``(spark, root)`` and optional parameters. Stored outputs (the
candidate pool, recommendations and models) live in the warehouse of the
source root under the shared checkpoint folder, one partition per run date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promorank.operators import ranking, retrieval
from promorank.operators.customer_features import customer_features, customer_line_features
from promorank.operators.offer_features import offer_features
from promorank.operators.pair_features import interaction_features
from promorank.operators.recommendations import rank_within_customer
from promorank.plans.dates import latest_run_date, next_run_date
from promorank.plans.warehouse import output_path
from promorank.session import ensure_checkpoint_dir
from promorank.settings import DEFAULT, Settings
from promorank.sources import models
from promorank.sources.sinks import read_partition, write_partition
from promorank.sources.tables import Tables

RECOMMENDATION_SCHEMA = ("run_date date, customer_id long, offer_id long, score double, rank int, "
                         "strategy string")


def model_base(spark: SparkSession, root: str) -> str:
    return output_path(spark, root, "models")


def eligible_offer_pairs_job(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Customer-offer pairs of offers active on ``day`` whose scopes admit the customer."""
    t = Tables(spark, root)
    day = day or next_run_date(t.orders)
    return retrieval.eligible_pairs(t.customers, t.offers, day)


def segment_popularity_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return retrieval.segment_popularity(t.impressions, t.customers)


def build_candidate_pool(t: Tables, day: dt.date, line_features: DataFrame,
                         settings: Settings = DEFAULT) -> DataFrame:
    # Retrieval only needs distinct (customer, product) and (customer, category)
    # sets of recent lines, which repeated line rows cannot change, so the
    # line table is used as stored, without a de-duplication shuffle.
    return retrieval.candidate_pool(t.customers, line_features, t.products, t.offers, t.orders,
                                    t.items, t.impressions, day, settings)


def store_candidate_pool(spark: SparkSession, root: str, day: dt.date, pool: DataFrame) -> DataFrame:
    """Replace the candidate pool partition of ``day`` and read it back."""
    base = output_path(spark, root, "candidate_pool")
    write_partition(pool, base, "run_date", day.isoformat())
    return read_partition(spark, base, "run_date", day, retrieval.POOL_SCHEMA)


def candidate_pool_job(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Retrieve and store the candidate pool of ``day`` (default: the next daily run)."""
    t = Tables(spark, root)
    day = day or next_run_date(t.orders)
    lf = customer_line_features(t.customers, t.orders, t.items, t.products, day)
    return store_candidate_pool(spark, root, day, build_candidate_pool(t, day, lf))


def labels_for(t: Tables, day: dt.date, settings: Settings = DEFAULT) -> DataFrame:
    return ranking.label_impressions(t.impressions, t.redemptions, day, settings.label_window_days)


def label_impressions_job(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    t = Tables(spark, root)
    day = day or next_run_date(t.orders)
    return labels_for(t, day)


def reused(df: DataFrame, cached: list | None) -> DataFrame:
    """A table that is read several times: persisted if the caller releases what is in ``cached``, else written."""
    if cached is None:
        ensure_checkpoint_dir(df.sparkSession)
        return df.checkpoint()
    cached.append(df.persist())
    return df


def balanced_labels(t: Tables, day: dt.date, ratio: int, seed: int, cached: list | None = None) -> DataFrame:
    """Downsampled labels of ``day``."""
    labels = reused(labels_for(t, day), cached)
    return ranking.downsample_negatives(labels, ratio, seed)


def downsample_negatives_job(spark: SparkSession, root: str, day: dt.date | None = None,
                             ratio: int = 4, seed: int = 42) -> DataFrame:
    t = Tables(spark, root)
    day = day or next_run_date(t.orders)
    return balanced_labels(t, day, ratio, seed).select("customer_id", "offer_id", "label", "impression_id")


def split_rows(t: Tables, day: dt.date, seed: int, settings: Settings = DEFAULT,
               cached: list | None = None) -> DataFrame:
    rows = reused(balanced_labels(t, day, settings.negatives_per_positive, seed, cached), cached)
    return ranking.train_validation_split(rows, seed, settings.validation_fraction)


def train_validation_split_job(spark: SparkSession, root: str, day: dt.date | None = None,
                               seed: int = 42) -> DataFrame:
    t = Tables(spark, root)
    day = day or next_run_date(t.orders)
    return split_rows(t, day, seed).select("customer_id", "offer_id", "label", "split")


def feature_tables(t: Tables, day: dt.date, pairs: DataFrame, cf: DataFrame | None = None,
                   of: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Customer features, offer features and pair features of ``day`` for ``pairs``.

    Stored snapshots of the date can be passed as ``cf`` and ``of``; otherwise
    they are computed from the tables.
    """
    if cf is None:
        cf = customer_features(t.customers, t.orders, t.items, t.products, day)
    if of is None:
        of = offer_features(t.offers, t.products, t.impressions, t.redemptions, t.customers, day)
    lf = cf.select("customer_id", "avg_discount_depth")
    inter = interaction_features(pairs, t.offers, t.products, t.customers, t.orders, t.items, lf, day)
    return cf, of, inter


def training_matrix(t: Tables, day: dt.date, settings: Settings = DEFAULT,
                    cached: list | None = None, snapshots: tuple | None = None) -> DataFrame:
    rows = split_rows(t, day, settings.seed, settings, cached)
    cf, of, inter = feature_tables(t, day, rows.select("customer_id", "offer_id"), *(snapshots or ()))
    return ranking.feature_matrix(rows, cf, of, inter, t.customers)


def train_and_store(spark: SparkSession, root: str, day: dt.date, settings: Settings = DEFAULT,
                    snapshots: tuple | None = None, t: Tables | None = None) -> dict | None:
    """Fit both rankers for ``day``, store the selected one, and return the fit summary.

    ``snapshots`` optionally holds the date's stored (customer, offer) feature tables, and
    ``t`` other tables than those at ``root``.
    """
    t = t or Tables(spark, root)
    cached: list = []
    matrix = training_matrix(t, day, settings, cached, snapshots).persist()
    try:
        fit = ranking.select_ranker(matrix, settings)
    finally:
        for df in [matrix, *cached]:
            df.unpersist()
    if fit is not None:
        models.save_model(spark, model_base(spark, root), day, fit)
    return fit


def train_ranker_job(spark: SparkSession, root: str, day: dt.date | None = None,
                     settings: Settings = DEFAULT) -> DataFrame:
    """Fit, compare and store the ranker for ``day``; one row per fitted model."""
    t = Tables(spark, root)
    day = day or next_run_date(t.orders)
    fit = train_and_store(spark, root, day, settings)
    if fit is None:
        return spark.createDataFrame([], ranking.TRAIN_RESULT_SCHEMA)
    rows = [(name, float(fit["auc"][name]), name == fit["selected"], int(fit["train_rows"]),
             int(fit["validation_rows"])) for name in ("logistic", "boosted_trees")]
    return spark.createDataFrame(rows, ranking.TRAIN_RESULT_SCHEMA)


def feature_importance_job(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Weights of the stored ranker for ``day`` (the latest trained on or before it)."""
    t = Tables(spark, root)
    day = day or next_run_date(t.orders)
    model, _ = models.load_model(spark, model_base(spark, root), day)
    return ranking.feature_importance(spark, model)


def score_pairs(t: Tables, day: dt.date, pairs: DataFrame, model) -> DataFrame:
    """(customer_id, offer_id, score) for ``pairs`` with the features of ``day``."""
    cf, of, inter = feature_tables(t, day, pairs)
    matrix = ranking.feature_matrix(pairs.select("customer_id", "offer_id"), cf, of, inter, t.customers)
    return ranking.positive_probability(model, matrix).select("customer_id", "offer_id", "score")


def score_candidates_job(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Score the distinct candidate pairs of ``day`` in ``offer_scores`` with the stored ranker.

    Raises ``NoModelStored`` when no model trained on or before ``day`` is stored.
    """
    t = Tables(spark, root)
    day = day or latest_run_date(t.offer_scores)
    model, _ = models.load_model(spark, model_base(spark, root), day)
    pairs = (t.offer_scores.filter(F.col("run_date") == F.lit(day))
             .select("customer_id", "offer_id").distinct())
    return score_pairs(t, day, pairs, model)


def store_recommendations(spark: SparkSession, root: str, day: dt.date, recs: DataFrame) -> DataFrame:
    """Replace the recommendations partition of ``day`` (also when empty) and read it back."""
    schema = T._parse_datatype_string(RECOMMENDATION_SCHEMA)
    base = output_path(spark, root, "recommendations")
    write_partition(recs.select(*schema.fieldNames()), base, "run_date", day.isoformat())
    return read_partition(spark, base, "run_date", day, schema)


def top_n_recommendations_job(spark: SparkSession, root: str, day: dt.date | None = None,
                              n: int = 10) -> DataFrame:
    """Each customer's ``n`` best-scored candidates of ``day`` from ``offer_scores``, stored for the date."""
    t = Tables(spark, root)
    day = day or latest_run_date(t.offer_scores)
    rows = (t.offer_scores.filter(F.col("run_date") == F.lit(day))
            .dropDuplicates(["run_date", "customer_id", "offer_id"]))
    top = rank_within_customer(rows, n)
    return store_recommendations(spark, root, day, top)


# --- DuckDB statements of the same results -------------------------------------------------

NEXT_RUN_DATE_SQL = "(SELECT CAST(max(order_timestamp) AS DATE) + 1 FROM store_orders)"
LATEST_SCORE_DATE_SQL = "(SELECT max(run_date) FROM offer_scores)"


def _admits(scope: str, value: str) -> str:
    return (f"({scope} IS NULL OR {scope} = '' "
            f"OR coalesce(list_contains(string_split({scope}, ','), {value}), false))")


ELIGIBLE_OFFER_PAIRS_SQL = f"""
WITH a AS (SELECT * FROM offers WHERE start_date <= {NEXT_RUN_DATE_SQL} AND end_date >= {NEXT_RUN_DATE_SQL})
SELECT DISTINCT c.customer_id, a.offer_id FROM customers c, a
WHERE {_admits('a.business_type_scope', 'c.business_type')}
  AND {_admits('a.business_subtype_scope', 'c.business_subtype')}
  AND {_admits('a.loyalty_tier_scope', 'c.loyalty_tier')}
  AND {_admits('a.store_scope', 'CAST(c.home_store_id AS VARCHAR)')}
"""

SEGMENT_POPULARITY_SQL = """
WITH i AS (SELECT DISTINCT impression_id, customer_id, offer_id FROM impressions),
j AS (SELECT i.offer_id, c.business_type, c.business_subtype FROM i JOIN customers c USING (customer_id)),
s AS (SELECT 'subtype' AS level, business_subtype AS segment, offer_id, count(*) AS impressions
      FROM j GROUP BY ALL
      UNION ALL
      SELECT 'type' AS level, business_type AS segment, offer_id, count(*) AS impressions FROM j GROUP BY ALL)
SELECT level, segment, offer_id, impressions,
       row_number() OVER (PARTITION BY level, segment ORDER BY impressions DESC, offer_id)::INTEGER AS rank
FROM s
"""

LABEL_IMPRESSIONS_SQL = f"""
WITH i AS (SELECT DISTINCT impression_id, customer_id, offer_id, shown_timestamp FROM impressions
           WHERE shown_timestamp <= CAST({NEXT_RUN_DATE_SQL} AS TIMESTAMP)),
l AS (SELECT i.impression_id, i.customer_id, i.offer_id,
        CASE WHEN EXISTS (SELECT 1 FROM redemptions x
                          WHERE x.customer_id = i.customer_id AND x.offer_id = i.offer_id
                            AND x.redeemed_timestamp >= i.shown_timestamp
                            AND x.redeemed_timestamp <= i.shown_timestamp + INTERVAL 7 DAY)
             THEN 1 ELSE 0 END::INTEGER AS label
      FROM i)
SELECT customer_id, offer_id, label, min(impression_id) AS impression_id FROM l GROUP BY ALL
"""

TOP_N_RECOMMENDATIONS_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM offer_scores WHERE run_date = {LATEST_SCORE_DATE_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, offer_id) AS rank FROM s)
SELECT run_date, customer_id, offer_id, score, rank::INTEGER AS rank, strategy FROM r WHERE rank <= 10
"""
