"""What jobs log about their runs, and whether reports and reruns read it rightly."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from promorank.operators import lookups
from promorank.plans import monitoring_jobs, rule_jobs, source_jobs
from promorank.plans.warehouse import output_path
from promorank.sources import quality
from promorank.sources.sinks import RunLog, append_facts
from promorank.sources.tables import Tables

DAY = dt.date(2025, 12, 1)


def fail():
    raise ValueError("x" * 5000)


def test_failed_rerun_leaves_the_date_unfinished(spark, tmp_path):
    log, steps = RunLog(spark, str(tmp_path / "log")), ["features", "model"]
    assert not log.is_finished(DAY, steps)
    for step in steps:
        log.run_step(DAY, step, dict)
    assert log.is_finished(DAY, steps)
    log.run_step(DAY, "features", dict)
    assert not log.is_finished(DAY, steps)
    with pytest.raises(ValueError):
        log.run_step(DAY, "model", fail)
    assert not log.is_finished(DAY, steps)
    assert log.read().filter("status = 'failed'").first().metadata == "x" * 5000


def test_logged_evaluation_can_be_read_back(spark, sf001):
    expected = monitoring_jobs.offline_evaluation_job(spark, sf001).first().asDict()
    log = RunLog(spark, output_path(spark, sf001, "run_log")).read()
    found = lookups.latest_step_result(log).filter("step = 'evaluate'").first().asDict()
    shared = set(expected) & set(found)
    assert shared
    for name in shared:
        assert found[name] == expected[name] or math.isclose(found[name], expected[name])


def test_appended_facts_continue_ids(spark, tmp_path):
    base = str(tmp_path / "facts")
    rows = spark.createDataFrame([(0, f"2025-12-0{1 + i % 3}", i) for i in range(50)], "id long, day string, v int")
    append_facts(rows.repartition(5), base, "id", "day")
    append_facts(rows.limit(7), base, "id", "day")
    assert sorted(r.id for r in spark.read.parquet(base).collect()) == list(range(1, 58))


def test_search_takes_a_backslash_as_it_is(spark):
    customers = spark.createDataFrame([(1, "Bar\\Grill", "horeca"), (2, "Bar Grill", "horeca")],
                                      "customer_id long, business_name string, business_type string")
    assert [r.customer_id for r in lookups.customer_search(customers, "r\\g").collect()] == [1]


def test_exposure_weights_follow_the_rules(spark):
    customers = spark.createDataFrame([(1, "horeca", 7), (2, "sco", 8)],
                                      "customer_id long, business_type string, home_store_id long")
    active = spark.createDataFrame(
        [(10, "meat", None, None), (11, "fish", "horeca", ""), (12, "fish", None, "8")],
        "offer_id long, category string, business_type_scope string, store_scope string")
    tops = spark.createDataFrame([(1, "meat")], "customer_id long, category string")
    from promorank.operators.rules import exposure_weights
    got = {(r.customer_id, r.offer_id): r.weight for r in exposure_weights(customers, active, tops).collect()}
    expected = {(1, 10): 3 / 4.3, (1, 11): 1 / 4.3, (1, 12): 0.3 / 4.3, (2, 10): 0.5, (2, 12): 0.5}
    assert got.keys() == expected.keys()
    assert all(math.isclose(got[k], expected[k]) for k in expected)


def test_score_auc_on_a_date_with_positives(spark, sf001):
    """The area is recomputed from all pairs of a redeemed and another candidate."""
    day = dt.date(2026, 1, 24)
    got = monitoring_jobs.score_signal_auc_job(spark, sf001, day).first().asDict()
    t = Tables(spark, sf001)
    scores = {(r.customer_id, r.offer_id): r.score for r in t.offer_scores.filter(f"run_date = DATE'{day}'").collect()}
    used = {(r.customer_id, r.offer_id) for r in t.redemptions.collect()
            if day <= r.redeemed_timestamp.date() <= day + dt.timedelta(days=7)}
    good = [s for k, s in scores.items() if k in used]
    rest = [s for k, s in scores.items() if k not in used]
    wins = sum((g > r) + 0.5 * (g == r) for g in good for r in rest)
    area = [v for k, v in got.items() if "auc" in k][0]
    assert good and math.isclose(area, wins / (len(good) * len(rest)), abs_tol=1e-3)


def test_day_summary_reads_only_its_day(spark, sf001):
    plan = rule_jobs.daily_activity_summary_job(spark, sf001, DAY)._jdf.queryExecution().toString()
    scans = [line for line in plan.split("== Physical Plan ==")[1].splitlines() if "store_orders" in line]
    assert scans and all("GreaterThanOrEqual(order_timestamp" in line for line in scans)


def test_loading_one_day_leaves_other_days_alone(spark, sf0001):
    day = dt.date(2025, 12, 1)
    full = source_jobs.load_order_facts_job(spark, sf0001).collect()
    folder = f"{output_path(spark, sf0001, 'order_facts')}/quality=clean"
    before = {d: sorted(os.listdir(f"{folder}/{d}")) for d in os.listdir(folder) if "=" in d}
    again = source_jobs.load_order_facts_job(spark, sf0001, first=day).collect()
    after = {d: sorted(os.listdir(f"{folder}/{d}")) for d in os.listdir(folder) if "=" in d}
    assert sorted(map(str, again)) == sorted(map(str, full))
    assert {d for d in before if before[d] != after[d]} == {f"order_date={day}"}


def test_quarantine_keeps_rejected_rows_with_their_reason(spark, odd):
    source_jobs.load_order_facts_job(spark, odd)
    stored = quality.read_quarantine(spark, output_path(spark, odd, "order_facts"))
    got = {r.reason: r["count"] for r in stored.groupBy("reason").count().collect()}
    t = Tables(spark, odd)
    lines = t.distinct("order_items")
    orphans = lines.join(t.orders, "order_id", "left_anti").count()
    assert orphans and got["orphan_order"] == orphans and set(got) <= {"orphan_order", "unknown_product", "bad_quantity"}
