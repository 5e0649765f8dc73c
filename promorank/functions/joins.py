"""Join helpers with an explicit size check before any forced broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that a job forces into a broadcast. Beyond it the join
# is left to the planner (sort-merge with adaptive skew handling).
BROADCAST_ROW_LIMIT = 100_000

# Rows that one task de-duplicates or sorts at a time, and how many tasks a table
# needs before it is dealt out by that number.
TASK_ROWS = 250_000
FEW_TASKS = 8


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df`` unchanged.

    The count runs one small job over a dimension-sized input; only the number
    reaches the driver. Above the limit the planner picks a shuffle join. Use
    it for inputs that are cheap to scan (catalog, offers); for tables derived
    from facts, leave the choice to adaptive execution, which measures the
    shuffled size at run time instead of computing the input twice.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def in_even_parts(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` to tasks of about ``TASK_ROWS`` rows; a small table is returned unchanged.

    Adaptive execution merges shuffled partitions up to a size in compressed
    bytes. Rows of numbers take some thirty times as much in the sorts and hash
    tables of a task, so what such steps hold is bounded by rows instead. Joins
    and aggregates on ``keys`` that follow need no shuffle of ``df`` of their own.
    """
    parts = -(-df.count() // TASK_ROWS)
    return df.repartition(parts, *keys) if parts > FEW_TASKS else df


def attach_constant(df: DataFrame, row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame (global lookups, arrays) to every row of ``df``.

    The one-row side is joined on a constant key, which Spark plans as a
    broadcast hash join: ``df`` streams through once without a shuffle.
    """
    return (df.withColumn("_one", F.lit(1))
            .join(F.broadcast(row.withColumn("_one", F.lit(1))), "_one")
            .drop("_one"))
