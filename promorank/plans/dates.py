"""Default run dates resolved from the data.

Only one scalar per call reaches the driver; the aggregates are answered from
Parquet footers or a single partial-aggregate pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def next_run_date(orders: DataFrame) -> dt.date:
    """The day after the calendar date of the latest order: the next daily run."""
    last = orders.agg(F.max("order_timestamp")).first()[0]
    if last is None:
        raise ValueError("no orders to derive a run date from")
    return last.date() + dt.timedelta(days=1)


def latest_run_date(scores: DataFrame) -> dt.date | None:
    """The greatest run_date of a scored table, or None when it is empty."""
    return scores.agg(F.max("run_date")).first()[0]


def baseline_date(day: dt.date, days_back: int = 28) -> dt.date:
    """Default drift baseline: four weeks before the run date."""
    return day - dt.timedelta(days=days_back)
