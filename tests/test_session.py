"""Session helpers: the shared folder comes from the session, work folders are fresh or stable."""

from __future__ import annotations

from promorank.plans.warehouse import output_path, warehouse_root
from promorank.session import SESSION_DEFAULTS, ensure_checkpoint_dir, work_dir


def test_checkpoint_folder_is_read_from_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert ensure_checkpoint_dir(spark) == configured


def test_work_folders(spark):
    base = spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(base) and b.startswith(base)
    assert work_dir(spark, "job", fresh=False) == work_dir(spark, "job", fresh=False) == f"{base}/job"


def test_warehouse_is_per_source_root(spark):
    assert warehouse_root(spark, "/data/a") != warehouse_root(spark, "/data/b")
    assert warehouse_root(spark, "/data/a/") == warehouse_root(spark, "/data/a")
    assert output_path(spark, "/data/a", "recommendations").endswith("/recommendations")


def test_session_defaults_are_applied(spark):
    for key in ("spark.sql.adaptive.enabled", "spark.sql.session.timeZone", "spark.ui.enabled"):
        assert spark.conf.get(key) == SESSION_DEFAULTS[key]
