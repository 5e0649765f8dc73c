"""Orders assembled from two streams: any order of arrival, repeats and restarts give the same orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from promorank.sources.tables import SCHEMAS, load_table
from promorank.streaming.assembly import order_assembly_stream, order_progress, order_status

from conftest import assert_frames_match

NOON = dt.datetime(2024, 5, 1, 12)


def rows_of(spark, table, rows):
    """Rows made up for the test; columns that are not given are null."""
    names = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], SCHEMAS[table])


def header(order, items, total, minute=0):
    return {"order_id": order, "num_items": items, "total_amount": total,
            "created_at": NOON + dt.timedelta(minutes=minute)}


def line(number, order, price, quantity=1, minute=0):
    return {"order_item_id": number, "order_id": order, "unit_price": price, "discount_amount": 0.5,
            "quantity": quantity, "created_at": NOON + dt.timedelta(minutes=minute)}


def land(spark, folder, table, rows):
    rows_of(spark, table, rows).coalesce(1).write.mode("append").parquet(folder)


def test_lines_wait_for_headers_across_restarts(spark, tmp_path):
    headers, lines, state = (str(tmp_path / x) for x in ("headers", "lines", "state"))
    early = line(1, 10, 3.5, minute=1)
    land(spark, lines, "order_items", [early, line(2, 20, 2.5), line(3, 40, 1.5)])
    land(spark, headers, "store_orders", [header(20, 2, 9.0), header(30, 1, 4.0)])
    found = {r.order_id: r for r in order_assembly_stream(spark, headers, lines, state, 1).collect()}
    assert {k: r.status for k, r in found.items()} == {
        10: "no_header", 20: "missing_lines", 30: "missing_lines", 40: "no_header"}
    assert found[10].total_matches is None and found[30].net_amount == 0 and found[30].lines == 0

    # The job has stopped. Days later the missing header lands, a return completes an order, and one line comes again.
    land(spark, headers, "store_orders", [header(10, 1, 3.0, minute=9000), header(40, 0, 1.0)])
    land(spark, lines, "order_items", [early, line(4, 20, 1.5, quantity=-1, minute=7)])
    for _ in range(2):  # a run without new files changes nothing
        found = {r.order_id: tuple(r)[1:] for r in order_assembly_stream(spark, headers, lines, state, 1).collect()}
        assert found == {10: (1, 3.0, "complete", NOON + dt.timedelta(minutes=9000), True),
                         20: (2, 1.0, "complete", NOON + dt.timedelta(minutes=7), False),
                         30: (0, 0.0, "missing_lines", None, False),
                         40: (1, 1.0, "extra_lines", None, True)}


def test_any_order_of_arrival_gives_the_orders_of_the_tables(spark, sf0001, tmp_path):
    headers, lines = load_table(spark, sf0001, "store_orders"), load_table(spark, sf0001, "order_items")
    expected = order_status(order_progress(headers, lines)).toPandas()
    folders = [str(tmp_path / x) for x in ("headers", "lines")]
    for table, key, folder in ((headers, "order_id", folders[0]), (lines, "order_item_id", folders[1])):
        for part in range(3):  # dealt out by hash, so parts of one order arrive far apart
            table.filter(F.pmod(F.xxhash64(key), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(folder)
    assert_frames_match(order_assembly_stream(spark, *folders, str(tmp_path / "state"), 1).toPandas(), expected)
