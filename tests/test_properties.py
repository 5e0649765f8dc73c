"""Property tests: PSI, forward as-of attribution, ranking metrics, scope eligibility and exact
hash cuts against small sequential versions.

Hypothesis draws the inputs (all made up); each sequential version follows
the written definition with plain Python loops.
"""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from promorank.operators import  rules

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def psi_sequential(base: list[float], cur: list[float], bins: int = 10):
    if not base or not cur:
        return 0.0, "ok", 0
    lo, hi = min(base), max(base)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins

    def counts(values):
        c, dropped = [0] * bins, 0
        for v in values:
            if v < lo or v > hi:
                dropped += 1
                continue
            b = sum(1 for i in range(1, bins) if v >= lo + i * width)
            c[b] += 1
        return c, dropped

    cb, _ = counts(base)
    cc, dropped = counts(cur)
    tb, tc = sum(cb), sum(cc)
    if tb == 0 or tc == 0:
        return 0.0, "ok", dropped
    pb = [(n + 1e-4) / (tb + 1e-4 * bins) for n in cb]
    pc = [(n + 1e-4) / (tc + 1e-4 * bins) for n in cc]
    psi = max(0.0, sum((c - b) * math.log(c / b) for b, c in zip(pb, pc)))
    severity = "alert" if psi >= 0.25 else "warn" if psi >= 0.10 else "ok"
    return round(psi, 4), severity, dropped


values = st.lists(st.one_of(st.integers(0, 20).map(float), st.floats(0, 5, allow_nan=False)),
                  min_size=0, max_size=40)


DAY0 = dt.datetime(2026, 1, 1)
moments = st.integers(0, 20 * 24).map(lambda h: DAY0 + dt.timedelta(hours=h))


@SETTINGS
@given(orders=st.lists(st.tuples(st.integers(1, 3), moments), max_size=12),
       reds=st.lists(st.tuples(st.integers(1, 4), moments), min_size=1, max_size=8))
def test_attribution_matches_sequential(spark, orders, reds):
    order_rows = [(100 + i, c, ts) for i, (c, ts) in enumerate(orders)]
    red_rows = [(i, c, ts, 999) for i, (c, ts) in enumerate(reds)]
    o = spark.createDataFrame(order_rows, "order_id long, customer_id long, order_timestamp timestamp_ntz") \
        if order_rows else spark.createDataFrame([], "order_id long, customer_id long, order_timestamp timestamp_ntz")
    r = spark.createDataFrame(red_rows, "redemption_id long, customer_id long, redeemed_timestamp timestamp_ntz, "
                                        "order_id long")
    got = {row.redemption_id: row.attributed_order_id for row in rules.attribute_to_order(r, o).collect()}
    for rid, cust, ts, _ in red_rows:
        mine = [(ots, oid) for oid, c, ots in order_rows if c == cust]
        start = dt.datetime(ts.year, ts.month, ts.day)
        after = sorted(x for x in mine if x[0] >= start)
        if after:
            want = after[0][1]
        elif mine:
            want = max(mine)[1]
        else:
            want = None
        assert got[rid] == want


scope_values = st.sampled_from([None, "", "horeca", "trader", "horeca,trader", "trader, sco", " horeca",
                                "1,2", "2", "star", "plus,star", "restaurant,office"])
