"""Command line: run one job over a tables folder.

    python -m podium list
    python -m podium run lake_refresh /data/tables --output /data/out/gold
    python -m podium run medal_table /data/tables --show 20

The session comes from ``spark-submit`` settings (or local defaults); set
``spark.checkpoint.dir`` to shared storage before running jobs that write.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from pyspark.sql import SparkSession

from podium.jobs import enrichment, lake, reports, streaming
from podium.session import RECOMMENDED_CONF

JOB_MODULES = (lake, enrichment, reports, streaming)


def available_jobs() -> dict:
    """Every public ``(spark, folder)`` job function of the job modules."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m podium")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables", help="folder holding the input Parquet tables")
    run.add_argument("--output", help="write the result here as Parquet (replacing it)")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("py4j").setLevel(logging.WARNING)
    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            summary = (jobs[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:36s} {summary}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'python -m podium list'")
    builder = SparkSession.builder.appName(f"podium-{args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = jobs[args.job](spark, args.tables)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
