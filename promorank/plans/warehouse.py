"""Where the daily outputs of one set of source tables are stored.

Outputs live in the shared checkpoint folder, one warehouse per source root,
so reruns over the same tables replace their own earlier results.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from promorank.session import ensure_checkpoint_dir
from promorank.sources.sinks import path_exists
from promorank.sources.tables import SCHEMAS, Tables


def warehouse_root(spark: SparkSession, source_root: str) -> str:
    tag = hashlib.md5(source_root.rstrip("/").encode()).hexdigest()[:10]
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/promorank-warehouse-{tag}"


def output_path(spark: SparkSession, source_root: str, name: str) -> str:
    return f"{warehouse_root(spark, source_root)}/{name}"


#: Source tables that the daily job adds to, and the outputs that hold its own rows.
RUN_OUTPUTS = {"run_log": "run_log", "offer_scores": "recommendations", "drift_log": "drift_log"}


class RunTables(Tables):
    """Source tables together with what the daily job has logged, scored and measured itself.

    A date that the job has scored or measured replaces that date's source rows.
    """

    def __getattr__(self, name: str) -> DataFrame:
        given = super().__getattr__(name)
        if name not in RUN_OUTPUTS:
            return given
        path = output_path(self.spark, self.root, RUN_OUTPUTS[name])
        if not path_exists(self.spark, path):
            return given
        own = self.spark.read.schema(SCHEMAS[name]).parquet(path)
        if name != "run_log":
            given = given.join(own.select("run_date").distinct(), "run_date", "left_anti")
        return given.unionByName(own.select(*given.columns))


def report_tables(spark: SparkSession, root: str, own_runs: bool = False) -> Tables:
    """The tables a report reads: the given ones, with the daily job's own output on request."""
    return RunTables(spark, root) if own_runs else Tables(spark, root)
