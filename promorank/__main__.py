"""Run one job from the command line.

    python -m promorank JOB --root TABLES [--date YYYY-MM-DD] [--first YYYY-MM-DD] [--own-runs] [--output PATH]

JOB is a job name such as ``daily_recommendation_run``, ``candidate_pool`` or
``purchase_mode_breakdown``. Without a date the daily job runs the first date that
is due, so calling it again moves on by a day. ``--own-runs`` adds what the daily job
has stored to reports on runs, recommendations and drift. The session comes from the environment
(``spark-submit`` settings on a cluster, a local session otherwise). Without
``--output`` the first rows are printed; with it the result is written as
Parquet.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from promorank.plans import (daily_run, feature_jobs, monitoring_jobs, promotion_jobs, ranking_jobs,
                             report_jobs, rule_jobs, source_jobs, stream_jobs, training_jobs)
from promorank.session import SESSION_DEFAULTS, ensure_checkpoint_dir

MODULES = [feature_jobs, ranking_jobs, daily_run, monitoring_jobs, promotion_jobs, report_jobs, rule_jobs, source_jobs,
           stream_jobs, training_jobs]


def find_job(name: str):
    """The job function called ``name`` or ``name_job`` in the plans modules."""
    for module in MODULES:
        for candidate in (f"{name}_job", name):
            fn = getattr(module, candidate, None)
            if callable(fn) and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
                return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="promorank", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("--root", required=True, help="folder of <table>.parquet inputs")
    parser.add_argument("--date", help="run date, YYYY-MM-DD (the last date for backfills)")
    parser.add_argument("--first", help="first date of a backfill range, YYYY-MM-DD")
    parser.add_argument("--own-runs", action="store_true", help="report on the daily job's own output too")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"promorank-{args.job}")
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    fn = find_job(args.job)
    kwargs = {}
    if args.date:
        params = inspect.signature(fn).parameters
        key = "day" if "day" in params else "last" if "last" in params else None
        if key is None:
            raise SystemExit(f"{args.job} takes no run date")
        kwargs[key] = dt.date.fromisoformat(args.date)
    elif fn is daily_run.daily_recommendation_run:
        kwargs["day"] = daily_run.next_due_date(spark, args.root)
    if args.own_runs:
        if "own_runs" not in inspect.signature(fn).parameters:
            raise SystemExit(f"{args.job} doesn't report on runs")
        kwargs["own_runs"] = True
    if args.first:
        if "first" not in inspect.signature(fn).parameters:
            raise SystemExit(f"{args.job} takes no date range")
        kwargs["first"] = dt.date.fromisoformat(args.first)
    result = fn(spark, args.root, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
