"""Sinks: partition replacement, fact appends with continuing ids, the step log."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from promorank.sources.sinks import RunLog, append_facts, read_partition, write_partition


def _batch(spark, n, day):
    # Made-up impression events for the test.
    rows = [(0, 100 + i % 7, 7000000 + i % 3, dt.datetime(day.year, day.month, day.day, i % 24), day)
            for i in range(n)]
    return spark.createDataFrame(
        rows, "impression_id long, customer_id long, offer_id long, shown_timestamp timestamp_ntz, "
              "event_date date").repartition(5)


def test_append_continues_ids_densely(spark, tmp_path):
    base = str(tmp_path / "impressions")
    first = append_facts(_batch(spark, 37, dt.date(2026, 1, 1)), base, "impression_id", "event_date")
    second = append_facts(_batch(spark, 12, dt.date(2026, 1, 2)), base, "impression_id", "event_date")
    ids1 = sorted(r[0] for r in first.select("impression_id").collect())
    ids2 = sorted(r[0] for r in second.select("impression_id").collect())
    assert ids1 == list(range(1, 38))
    assert ids2 == list(range(38, 50))
    stored = spark.read.parquet(base)
    assert stored.count() == 49
    assert stored.select("impression_id").distinct().count() == 49
    assert sorted(r[0] for r in stored.select("event_date").distinct().collect()) == \
        [dt.date(2026, 1, 1), dt.date(2026, 1, 2)]


def test_partition_replace_is_idempotent_and_clears_when_empty(spark, tmp_path):
    base = str(tmp_path / "recs")
    df = spark.createDataFrame([(1, 0.5, dt.date(2026, 1, 3))], "customer_id long, score double, run_date date")
    write_partition(df, base, "run_date", "2026-01-03")
    write_partition(df, base, "run_date", "2026-01-03")
    back = read_partition(spark, base, "run_date", dt.date(2026, 1, 3), df.schema)
    assert back.count() == 1
    write_partition(df.filter(F.lit(False)), base, "run_date", "2026-01-03")
    assert read_partition(spark, base, "run_date", dt.date(2026, 1, 3), df.schema).count() == 0


def test_run_log_records_start_and_end_and_stops_on_failure(spark, tmp_path):
    log = RunLog(spark, str(tmp_path / "log"))
    day = dt.date(2026, 1, 5)
    assert log.run_step(day, "features", lambda: {"rows": 3}) == {"rows": 3}
    with pytest.raises(ZeroDivisionError):
        log.run_step(day, "model", lambda: 1 / 0)
    rows = log.read().orderBy("run_id").toPandas()
    assert rows[["step", "status"]].values.tolist() == [
        ["features", "started"], ["features", "completed"], ["model", "started"], ["model", "failed"]]
    assert log.is_finished(day, ["features"]) and not log.is_finished(day, ["features", "model"])
