"""Loading facts as they arrive: the same facts as a full load, restarts, and lines that wait for their order."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from promorank.plans import source_jobs as sj
from promorank.plans.warehouse import output_path
from promorank.sources import quality
from promorank.sources.arrivals import FactStore
from promorank.sources.tables import SCHEMAS

from conftest import compare

FIRST = dt.date(2026, 1, 29)


def stored_files(spark, root: str) -> dict[str, int]:
    """All data files of the store and when each was written."""
    path = spark._jvm.org.apache.hadoop.fs.Path(output_path(spark, root, f"arrived_facts_from_{FIRST}"))
    listed = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
    found = {}
    while listed.hasNext():
        file = listed.next()
        found[file.getPath().toString()] = file.getModificationTime()
    return found


def test_batches_add_up_to_a_full_load(spark, odd, monkeypatch):
    """Stopped after two batches and once more inside a batch, the load ends with what a full load stores."""
    assert sj.incremental_fact_load_job(spark, odd, FIRST, FIRST).select("batch_date").distinct().count() == 2
    early = stored_files(spark, odd)
    with monkeypatch.context() as patch:
        patch.setattr(quality, "classify_events", lambda *tables: 1 / 0)  # the lines are stored, the events aren't
        with pytest.raises(ZeroDivisionError):
            sj.incremental_fact_load_job(spark, odd, FIRST)
    ledger = sj.incremental_fact_load_job(spark, odd, FIRST)
    done = stored_files(spark, odd)
    assert early.items() <= done.items()  # later batches leave the files of earlier ones alone
    assert sj.incremental_fact_load_job(spark, odd, FIRST).count() == ledger.count()
    assert stored_files(spark, odd) == done
    compare(ledger, odd, sj.INCREMENTAL_FACT_LOAD_SQL.replace(str(sj.FIRST_DAILY_BATCH), str(FIRST)))
    store = sj.fact_store(spark, odd, FIRST)
    compare(store.clean("order_lines", quality.ORDER_FACT_COLUMNS, "order_date"), odd, sj.LOAD_ORDER_FACTS_SQL)
    compare(store.clean("events", quality.EVENT_FACT_COLUMNS, "event_date"), odd, sj.LOAD_EVENT_FACTS_SQL)


class Made:
    """Tables made up for a test, with the columns that a load reads."""

    def __init__(self, spark, **rows):
        for name in ("orders", "items", "products", "impressions", "redemptions", "customers", "offers"):
            schema = SCHEMAS[{"orders": "store_orders", "items": "order_items"}.get(name, name)]
            given = rows.get(name, [])
            table = spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in given], schema)
            setattr(self, name, table)


def test_lines_wait_for_their_order(spark, tmp_path):
    day = [dt.datetime(2025, 5, d) for d in range(1, 6)]
    items = [dict(order_item_id=i, order_id=o, product_id=p, quantity=q, created_at=day[0])
             for i, o, p, q in [(1, 10, 7, 1), (2, 11, 7, 1), (3, 11, 8, 1), (4, 11, 7, -1), (5, 12, 7, 1)]]
    orders = [dict(order_id=10, customer_id=1, order_timestamp=day[0], created_at=day[0]),
              dict(order_id=11, customer_id=2, order_timestamp=day[0], created_at=day[2])]
    t = Made(spark, items=items + items[1:2], orders=orders, products=[dict(product_id=7)])
    store = FactStore(spark, str(tmp_path / "facts"))
    for k, received in enumerate([{"order_items": 5, "store_orders": 1}, {}, {"store_orders": 1}]):
        store.load(t, day[k].date(), F.to_date("created_at") == F.lit(day[k].date()), received)
    rows = store.ledger().filter("source = 'order_items'").orderBy("batch_date").collect()
    assert [(r.received, r.added, r.waiting, r.days_touched) for r in rows] == [(5, 1, 4, 1), (0, 0, 4, 0), (0, 1, 1, 1)]
    clean = store.clean("order_lines", ["order_item_id", "customer_id", "order_date"], "order_date").collect()
    assert sorted(map(tuple, clean)) == [(1, 1, day[0].date()), (2, 2, day[0].date())]
