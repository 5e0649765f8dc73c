"""Optional corrections offered beside the default definitions; all rows are made up."""

from __future__ import annotations

import datetime as dt
import math

from promorank.operators import lookups
from promorank.operators.customer_features import customer_order_features


def test_visit_gap_span(spark):
    customers = spark.createDataFrame([(1,), (2,)], "customer_id long")
    ts = [dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 4, 12), dt.datetime(2026, 1, 8)]
    orders = spark.createDataFrame(
        [(i, 1, t, 10.0, 1, 1, "business") for i, t in enumerate(ts)],
        "order_id long, customer_id long, order_timestamp timestamp_ntz, total_amount double, "
        "total_quantity int, num_items int, purchase_mode string")
    day = dt.date(2026, 1, 10)
    default = customer_order_features(customers, orders, day).toPandas().set_index("customer_id")
    span = customer_order_features(customers, orders, day, visit_gap="span").toPandas().set_index("customer_id")
    assert math.isclose(default.loc[1, "days_between_visits_avg"], 2.0 / 2)
    assert math.isclose(span.loc[1, "days_between_visits_avg"], 7.0 / 2)
    assert span.loc[2, "days_between_visits_avg"] is None or math.isnan(span.loc[2, "days_between_visits_avg"])


def test_metrics_history_newest(spark):
    rows = [(i, dt.date(2026, 1, i), "evaluate", "completed", 1.0, f'{{"ndcg_at_k": {i / 100}, "k": 10}}')
            for i in range(1, 8)]
    runs = spark.createDataFrame(rows, "run_id long, run_date date, step string, status string, "
                                       "duration_seconds double, metadata string")
    oldest = lookups.metrics_history(runs, 3).toPandas()
    newest = lookups.metrics_history(runs, 3, newest=True).toPandas()
    assert sorted(oldest.run_id) == [1, 2, 3]
    assert sorted(newest.run_id) == [5, 6, 7]
