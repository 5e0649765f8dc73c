"""Streaming totals: files land in created_at order, the job stops and resumes, copies count once."""

from __future__ import annotations

from pyspark.sql import functions as F

from promorank.sources.tables import load_table
from promorank.streaming import counters

from conftest import assert_frames_match, run_sql

LINE_TOTALS_SQL = """
SELECT CAST(o.order_timestamp AS DATE) AS order_date, count(*) AS lines, sum(li.quantity) AS units,
       sum((li.unit_price - li.discount_amount) * li.quantity) AS net_amount
FROM (SELECT DISTINCT * FROM order_items) li JOIN store_orders o USING (order_id)
GROUP BY ALL
"""

FUNNEL_SQL = """
WITH i AS (SELECT CAST(shown_timestamp AS DATE) AS event_date, count(DISTINCT impression_id) AS n
           FROM impressions GROUP BY ALL),
r AS (SELECT CAST(redeemed_timestamp AS DATE) AS event_date, count(DISTINCT redemption_id) AS n
      FROM redemptions GROUP BY ALL)
SELECT coalesce(i.event_date, r.event_date) AS event_date, coalesce(i.n, 0) AS impressions,
       coalesce(r.n, 0) AS redemptions, coalesce(r.n, 0) / greatest(coalesce(i.n, 0), 1) AS rate
FROM i FULL OUTER JOIN r ON i.event_date = r.event_date
"""


def slices(df, n):
    lo, hi = df.agg(F.min("created_at"), F.max("created_at")).first()
    step = (hi - lo) / n
    out = []
    for i in range(n):
        cond = F.col("created_at") >= F.lit(lo + step * i)
        if i < n - 1:
            cond = cond & (F.col("created_at") < F.lit(lo + step * (i + 1)))
        out.append(df.filter(cond))
    return out


def land(parts, folder):
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(folder)


def test_order_line_totals_resume_without_double_counting(spark, sf0001, tmp_path):
    lines = load_table(spark, sf0001, "order_items")
    orders = load_table(spark, sf0001, "store_orders")
    parts = slices(lines, 6)
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    land(parts[:3], landing)
    first = counters.order_line_stream(spark, landing, orders, state, files_per_trigger=1).toPandas()
    assert first.lines.sum() < lines.dropDuplicates(["order_item_id"]).count()
    # The rest arrives, and the last slice is delivered a second time.
    land(parts[3:] + [parts[-1]], landing)
    final = counters.order_line_stream(spark, landing, orders, state, files_per_trigger=1)
    assert_frames_match(final.toPandas(), run_sql(sf0001, LINE_TOTALS_SQL))
    again = counters.order_line_stream(spark, landing, orders, state, files_per_trigger=1)
    assert_frames_match(again.toPandas(), run_sql(sf0001, LINE_TOTALS_SQL))


def test_funnel_resumes_and_counts_late_events_in_their_day(spark, sf0001, tmp_path):
    imps = slices(load_table(spark, sf0001, "impressions"), 4)
    reds = slices(load_table(spark, sf0001, "redemptions"), 4)
    li, lr, state = str(tmp_path / "imp"), str(tmp_path / "red"), str(tmp_path / "state")
    land(imps[:2], li)
    land(reds[:2], lr)
    counters.funnel_stream(spark, li, lr, state, files_per_trigger=1)
    land(imps[2:], li)
    land(reds[2:], lr)
    final = counters.funnel_stream(spark, li, lr, state, files_per_trigger=1)
    assert_frames_match(final.toPandas(), run_sql(sf0001, FUNNEL_SQL))
