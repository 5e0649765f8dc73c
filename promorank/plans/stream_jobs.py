"""Streaming jobs over a folder of source tables.

New order-line and event files land in folders (by default the table folders
``<root>/<table>.parquet/``) and are read as file streams. The job's
checkpoint and totals live in a folder of the shared checkpoint folder that
is stable per landing folder, so running a job again resumes where it
stopped and picks up only files that landed since.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from promorank.session import work_dir
from promorank.sources.tables import load_table, table_path
from promorank.streaming import assembly, counters


def _state_dir(spark: SparkSession, key: str, job: str) -> str:
    tag = hashlib.md5(key.rstrip("/").encode()).hexdigest()[:10]
    return work_dir(spark, f"{job}-{tag}", fresh=False)


def order_line_stream_job(spark: SparkSession, root: str, landing: str | None = None,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Daily line totals kept current from order-line files landing in ``landing``."""
    landing = landing or table_path(root, "order_items")
    orders = load_table(spark, root, "store_orders")
    return counters.order_line_stream(spark, landing, orders, _state_dir(spark, landing, "order-line-stream"),
                                      files_per_trigger)


def funnel_stream_job(spark: SparkSession, root: str, impressions_landing: str | None = None,
                      redemptions_landing: str | None = None,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Daily impressions, redemptions and rate kept current from event files landing in their folders."""
    imp = impressions_landing or table_path(root, "impressions")
    red = redemptions_landing or table_path(root, "redemptions")
    return counters.funnel_stream(spark, imp, red, _state_dir(spark, imp + "|" + red, "funnel-stream"),
                                  files_per_trigger)


def order_assembly_stream_job(spark: SparkSession, root: str, headers_landing: str | None = None,
                              lines_landing: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Whole orders from headers and lines landing in their folders, with what each order still lacks."""
    headers = headers_landing or table_path(root, "store_orders")
    lines = lines_landing or table_path(root, "order_items")
    return assembly.order_assembly_stream(
        spark, headers, lines, _state_dir(spark, headers + "|" + lines, "order-assembly-stream"), files_per_trigger)
