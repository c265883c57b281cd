"""Run one job from the command line and print its result.

    python -m farebox process_trip_table /data/landing
    spark-submit --master yarn farebox/__main__.py audit_verdict /data/landing --show 50

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and ``spark.checkpoint.dir`` are set the usual way (spark-submit flags
or spark-defaults.conf).
"""

from __future__ import annotations

import argparse
import logging
import sys

JOB_MODULES = ("ingest", "batch", "zones", "weather", "analysis", "effects", "features", "driving", "checks")


def find_job(name: str):
    """The job function called ``name`` in one of the ``farebox.plans`` modules."""
    import importlib

    for module_name in JOB_MODULES:
        module = importlib.import_module(f"farebox.plans.{module_name}")
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_") and not isinstance(job, type):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="farebox", description="Run a farebox job over a landing folder.")
    parser.add_argument("job", help="job name, e.g. process_trip_table, crz_baseline_index, audit_verdict")
    parser.add_argument("data_dir", help="folder holding the landed tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    logging.basicConfig(level=logging.WARNING, format="%(message)s")
    logging.getLogger("farebox").setLevel(logging.INFO)
    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"farebox-{args.job}").getOrCreate()
    job(spark, args.data_dir).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
