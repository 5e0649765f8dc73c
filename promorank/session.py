"""Session defaults and the shared working folder.

Jobs that persist state (snapshots, streaming checkpoints, models) write under
the folder named by ``spark.checkpoint.dir``, which on a cluster must be shared
storage every executor can reach. A local session without the setting gets a
fresh temporary folder; a cluster session without it is an error.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "promorank",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the defaults the jobs are written for.

    ``checkpoint_dir`` overrides the configured shared folder (tests use a
    fresh one per session).
    """
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", os.environ.get("PROMORANK_DRIVER_MEMORY", "8g")))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; set one only for a local session lacking it."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        spark.sparkContext.setCheckpointDir(current)
        return current
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="promorank-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def work_dir(spark: SparkSession, purpose: str, fresh: bool = True) -> str:
    """A folder under the shared checkpoint folder for one job's state.

    ``fresh`` gives a new, never used folder; otherwise the same path is
    returned on every call so a job can resume from what it left there.
    """
    base = ensure_checkpoint_dir(spark).rstrip("/")
    if fresh:
        return f"{base}/{purpose}-{uuid.uuid4().hex[:12]}"
    return f"{base}/{purpose}"
