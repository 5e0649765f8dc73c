"""Evaluation and drift jobs over a folder of source tables, with their DuckDB statements."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promorank.operators import drift, evaluation
from promorank.operators.customer_features import customer_line_features, customer_order_features
from promorank.operators.recommendations import recommendations_of
from promorank.plans.dates import baseline_date, latest_run_date, next_run_date
from promorank.plans.feature_jobs import (LATEST_SCORE_DATE_SQL, NEXT_RUN_DATE_SQL,
                                          customer_line_features_sql, customer_order_features_sql)
from promorank.plans.report_jobs import recs_sql
from promorank.plans.warehouse import output_path, report_tables
from promorank.settings import DEFAULT, DRIFT_FEATURES
from promorank.sources.sinks import RunLog, read_partition, write_partition
from promorank.sources.tables import Tables

RANDOM_SEED = 0


def _eval_inputs(t: Tables, day: dt.date | None, k: int):
    day = day or latest_run_date(t.offer_scores)
    recs = recommendations_of(t.offer_scores, day, k)
    red = t.redemptions  # only distinct (customer, offer) pairs are used
    choice = evaluation.truth_choice(red, day)
    return day, recs, evaluation.ground_truth(red, day, choice=choice), choice


def ranking_metrics_per_customer_job(spark: SparkSession, root: str, day: dt.date | None = None,
                                     k: int = 10) -> DataFrame:
    t = Tables(spark, root)
    _, recs, truth, choice = _eval_inputs(t, day, k)
    return evaluation.ranking_metrics_per_customer(recs, truth, k, choice)


def offline_metrics_for(t: Tables, day: dt.date | None, k: int) -> DataFrame:
    _, recs, truth, choice = _eval_inputs(t, day, k)
    per = evaluation.ranking_metrics_per_customer(recs, truth, k, choice)
    return evaluation.offline_metrics(per, truth, k)


def offline_evaluation_job(spark: SparkSession, root: str, day: dt.date | None = None,
                           k: int = 10) -> DataFrame:
    """Summary metrics of a run date, appended to the run log as a completed evaluate step."""
    t = Tables(spark, root)
    day = day or latest_run_date(t.offer_scores)
    metrics = offline_metrics_for(t, day, k)
    log = RunLog(spark, output_path(spark, root, "run_log"))
    rows = []

    def evaluate() -> dict:
        rows.extend(r.asDict() for r in metrics.collect())
        return rows[0] if rows else {"n_customers_evaluated": 0}

    log.run_step(day, "evaluate", evaluate)
    return spark.createDataFrame(rows, metrics.schema)


def random_baseline_for(t: Tables, day: dt.date, k: int, seed: int) -> DataFrame:
    d = F.lit(day)
    customers = t.offer_scores.filter(F.col("run_date") == d).select("customer_id")
    active = t.offers.filter((F.col("start_date") <= d) & (F.col("end_date") >= d)).select("offer_id")
    truth = evaluation.ground_truth(t.redemptions, day)
    return evaluation.random_baseline(customers, active, truth, k, seed)


def random_baseline_job(spark: SparkSession, root: str, day: dt.date | None = None, k: int = 10,
                        seed: int = RANDOM_SEED) -> DataFrame:
    t = Tables(spark, root)
    day = day or latest_run_date(t.offer_scores)
    return random_baseline_for(t, day, k, seed)


def lift_over_random_job(spark: SparkSession, root: str, day: dt.date | None = None, k: int = 10,
                         seed: int = RANDOM_SEED) -> DataFrame:
    t = Tables(spark, root)
    day = day or latest_run_date(t.offer_scores)
    return evaluation.lift_over_random(offline_metrics_for(t, day, k), random_baseline_for(t, day, k, seed))


def score_signal_auc_job(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    t = Tables(spark, root)
    day = day or latest_run_date(t.offer_scores)
    return evaluation.score_signal_auc(spark, t.offer_scores, t.redemptions, day)


def metric_intervals_job(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """How far the ranking metrics of every run date could differ by chance."""
    t = Tables(spark, root)
    return evaluation.metric_intervals(t.offer_scores, t.redemptions, k)


def score_calibration_job(spark: SparkSession, root: str) -> DataFrame:
    """Redemption probabilities for ranking scores, learned from all past runs."""
    t = Tables(spark, root)
    return evaluation.score_calibration(t.offer_scores, t.redemptions)


def drift_snapshot(t: Tables, day: dt.date) -> list[DataFrame]:
    """The monitored customer features for one date, as order and line parts (never joined)."""
    o = customer_order_features(t.customers, t.orders, day)
    li = customer_line_features(t.customers, t.orders, t.items, t.products, day)
    return [o, li]


DRIFT_SCHEMA = "feature_name string, psi_value double, severity string, dropped_values long, run_date date"


def feature_drift_report_job(spark: SparkSession, root: str, baseline: dt.date | None = None,
                             day: dt.date | None = None) -> DataFrame:
    """PSI of the monitored features between two dates; replaces the drift log rows of ``day``."""
    t = Tables(spark, root)
    day = day or next_run_date(t.orders)
    baseline = baseline or baseline_date(day)
    report = drift.psi_report(drift_snapshot(t, baseline), drift_snapshot(t, day), DRIFT_FEATURES)
    base = output_path(spark, root, "drift_log")
    write_partition(report.withColumn("run_date", F.lit(day)), base, "run_date", day.isoformat())
    stored = read_partition(spark, base, "run_date", day,
                            report.withColumn("run_date", F.lit(day)).schema)
    return stored.select("feature_name", "psi_value", "severity", "dropped_values")


def drift_retrain_signal_job(spark: SparkSession, root: str, own_runs: bool = False) -> DataFrame:
    return drift.drift_retrain_signal(report_tables(spark, root, own_runs).drift_log, DEFAULT.drift_retrain_alerts)


def drift_history_job(spark: SparkSession, root: str, days: int = 30, own_runs: bool = False) -> DataFrame:
    return drift.drift_history(report_tables(spark, root, own_runs).drift_log, days)


def drift_matrix_job(spark: SparkSession, root: str, own_runs: bool = False) -> DataFrame:
    return drift.drift_matrix(report_tables(spark, root, own_runs).drift_log)


def drift_alerts_job(spark: SparkSession, root: str, own_runs: bool = False) -> DataFrame:
    return drift.drift_alerts(report_tables(spark, root, own_runs).drift_log)


# --- DuckDB statements ---------------------------------------------------------------------

def truth_sql(day_sql: str = LATEST_SCORE_DATE_SQL) -> str:
    return f"""
fwd AS (SELECT DISTINCT customer_id, offer_id FROM redemptions
        WHERE CAST(redeemed_timestamp AS DATE) BETWEEN {day_sql} AND {day_sql} + 7),
back AS (SELECT DISTINCT customer_id, offer_id FROM redemptions
         WHERE CAST(redeemed_timestamp AS DATE) BETWEEN {day_sql} - 30 AND {day_sql}),
ch AS (SELECT CASE WHEN (SELECT count(*) FROM fwd) >= 50 THEN 'forward' ELSE 'fallback' END AS w),
truth AS (SELECT * FROM fwd WHERE (SELECT w FROM ch) = 'forward'
          UNION ALL SELECT * FROM back WHERE (SELECT w FROM ch) = 'fallback')"""


def per_customer_sql(lists: str, k: int = 10) -> str:
    return f"""
j AS (SELECT r.customer_id, r.rank, t.offer_id IS NOT NULL AS hit
      FROM ({lists}) r LEFT JOIN truth t ON t.customer_id = r.customer_id AND t.offer_id = r.offer_id),
per AS (SELECT customer_id, count(*) FILTER (WHERE hit) AS hits,
          sum(CASE WHEN hit THEN 1 / log2(rank + 1) ELSE 0 END) AS dcg,
          min(CASE WHEN hit THEN rank END) AS first_hit FROM j GROUP BY customer_id),
rel AS (SELECT customer_id, count(*) AS n FROM truth GROUP BY customer_id),
m AS (SELECT per.customer_id, per.hits::BIGINT AS hits,
        CASE WHEN hits > 0 THEN dcg / list_sum(list_transform(range(1, hits + 1), lambda i: 1 / log2(i + 1)))
             ELSE 0.0 END AS ndcg_at_k,
        hits / {float(k)} AS precision_at_k,
        CASE WHEN rel.n IS NULL THEN 0.0 ELSE hits / rel.n END AS recall_at_k,
        coalesce(1.0 / first_hit, 0.0) AS reciprocal_rank, (SELECT w FROM ch) AS truth_window
      FROM per LEFT JOIN rel USING (customer_id))"""


RANKING_METRICS_PER_CUSTOMER_SQL = f"""
WITH {truth_sql()},
{per_customer_sql(recs_sql())}
SELECT * FROM m
"""

OFFLINE_EVALUATION_SQL = f"""
WITH {truth_sql()},
{per_customer_sql(recs_sql())}
SELECT round(avg(ndcg_at_k), 4) AS ndcg_at_k, round(avg(precision_at_k), 4) AS precision_at_k,
       round(avg(recall_at_k), 4) AS recall_at_k, round(avg(reciprocal_rank), 4) AS mrr,
       round(avg(CASE WHEN hits > 0 THEN 1.0 ELSE 0.0 END), 4) AS redemption_rate_at_k,
       count(*) AS n_customers_evaluated,
       (SELECT count(DISTINCT customer_id) FROM truth) AS n_customers_with_redemptions, 10 AS k
FROM m HAVING count(*) > 0
"""

SCORE_SIGNAL_AUC_SQL = f"""
WITH p AS (SELECT customer_id, offer_id, max(score) AS score FROM offer_scores
           WHERE run_date = {LATEST_SCORE_DATE_SQL} GROUP BY ALL),
r AS (SELECT DISTINCT customer_id, offer_id FROM redemptions
      WHERE redeemed_timestamp >= CAST({LATEST_SCORE_DATE_SQL} AS TIMESTAMP)
        AND redeemed_timestamp <= CAST({LATEST_SCORE_DATE_SQL} AS TIMESTAMP) + INTERVAL 7 DAY),
l AS (SELECT p.score, CASE WHEN r.offer_id IS NULL THEN 0 ELSE 1 END AS label
      FROM p LEFT JOIN r USING (customer_id, offer_id)),
rk AS (SELECT label, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2.0 AS rnk FROM l),
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE label = 1) AS pos,
        sum(rnk) FILTER (WHERE label = 1) AS rsum FROM rk)
SELECT n AS pairs, pos AS positives,
  CASE WHEN pos = 0 OR pos = n THEN NULL ELSE (rsum - pos * (pos + 1) / 2.0) / (pos * (n - pos)) END AS auc
FROM c
"""

_FEATURE_LIST = ", ".join(DRIFT_FEATURES)


def _snapshot_sql(day_sql: str) -> str:
    return f"""(SELECT o.recency_days, o.frequency::DOUBLE AS frequency, o.monetary, l.promo_affinity,
       o.avg_basket_size, l.avg_discount_depth, l.tier2_purchase_ratio, l.tier3_purchase_ratio
     FROM ({customer_order_features_sql(day_sql)}) o JOIN ({customer_line_features_sql(day_sql)}) l
     USING (customer_id))"""


def feature_drift_report_sql(day_sql: str = NEXT_RUN_DATE_SQL, baseline_days: int = 28) -> str:
    base_sql = f"({day_sql} - {baseline_days})"
    bin_expr = " + ".join(f"CASE WHEN value >= lo + {i} * w THEN 1 ELSE 0 END" for i in range(1, 10))
    names = ", ".join(f"('{f}')" for f in DRIFT_FEATURES)
    return f"""
WITH vals AS (UNPIVOT (SELECT 'c' AS side, * FROM {_snapshot_sql(day_sql)}
                       UNION ALL SELECT 'b', * FROM {_snapshot_sql(base_sql)})
              ON {_FEATURE_LIST} INTO NAME feature_name VALUE value),
rng AS (SELECT feature_name,
          CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
          CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
        FROM vals WHERE side = 'b' GROUP BY feature_name),
v AS (SELECT vals.*, lo, hi, (hi - lo) / 10.0 AS w FROM vals JOIN rng USING (feature_name)),
b2 AS (SELECT feature_name, side, CASE WHEN value >= lo AND value <= hi THEN {bin_expr} END AS bin FROM v),
cnt AS (SELECT feature_name, bin, count(*) FILTER (WHERE side = 'b') AS nb,
               count(*) FILTER (WHERE side = 'c') AS nc
        FROM b2 WHERE bin IS NOT NULL GROUP BY ALL),
grid AS (SELECT feature_name, t.i AS bin FROM rng, range(0, 10) t(i)),
g AS (SELECT grid.feature_name, grid.bin, coalesce(nb, 0) AS nb, coalesce(nc, 0) AS nc
      FROM grid LEFT JOIN cnt USING (feature_name, bin)),
tt AS (SELECT feature_name, sum(nb) AS tb, sum(nc) AS tc FROM g GROUP BY ALL),
p AS (SELECT g.feature_name, (nb + 0.0001) / (tb + 0.001) AS pb, (nc + 0.0001) / (tc + 0.001) AS pc, tb, tc
      FROM g JOIN tt USING (feature_name)),
psi AS (SELECT feature_name, CASE WHEN max(tb) = 0 OR max(tc) = 0 THEN 0.0
                                  ELSE greatest(0.0, sum((pc - pb) * ln(pc / pb))) END AS psi
        FROM p GROUP BY ALL),
dropped AS (SELECT feature_name, count(*) AS n FROM b2 WHERE side = 'c' AND bin IS NULL GROUP BY ALL)
SELECT names.feature_name, round(coalesce(psi.psi, 0.0), 4) AS psi_value,
  CASE WHEN psi.psi >= 0.25 THEN 'alert' WHEN psi.psi >= 0.10 THEN 'warn' ELSE 'ok' END AS severity,
  coalesce(dropped.n, 0)::BIGINT AS dropped_values
FROM (VALUES {names}) names(feature_name) LEFT JOIN psi USING (feature_name) LEFT JOIN dropped USING (feature_name)
"""


FEATURE_DRIFT_REPORT_SQL = feature_drift_report_sql()

DRIFT_RETRAIN_SIGNAL_SQL = """
WITH r AS (SELECT DISTINCT run_date, feature_name, psi_value, severity FROM drift_log
           WHERE run_date = (SELECT max(run_date) FROM drift_log))
SELECT run_date, feature_name, psi_value, severity,
       (SELECT count(*) FROM r WHERE severity = 'alert') >= 3 AS retrain_advised,
       row_number() OVER (ORDER BY psi_value DESC, feature_name, severity)::INTEGER AS position
FROM r
"""

DRIFT_HISTORY_SQL = """
SELECT row_number() OVER (ORDER BY run_date DESC, feature_name, psi_value DESC, severity)::INTEGER AS position,
       run_date, feature_name, psi_value, severity
FROM drift_log ORDER BY run_date DESC, feature_name, psi_value DESC, severity LIMIT 240
"""

DRIFT_MATRIX_SQL = """
WITH f AS (SELECT DISTINCT feature_name FROM drift_log), d AS (SELECT DISTINCT run_date FROM drift_log),
m AS (SELECT feature_name, run_date, avg(psi_value) AS v FROM drift_log GROUP BY ALL)
SELECT f.feature_name, d.run_date, coalesce(m.v, 0.0) AS mean_psi
FROM f CROSS JOIN d LEFT JOIN m ON m.feature_name = f.feature_name AND m.run_date = d.run_date
"""

DRIFT_ALERTS_SQL = """
SELECT run_date, feature_name, psi_value, severity, count(*) AS occurrences FROM drift_log
WHERE severity IS DISTINCT FROM 'ok' GROUP BY ALL
"""
