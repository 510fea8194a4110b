"""Run one job over a folder of tables and store its result as Parquet.

    python -m loglens <job> <tables_folder> <output_folder> [--master local[8]]
    python -m loglens --list
"""

from __future__ import annotations

import argparse
import sys

from loglens.plans.catalog import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m loglens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--master", default=None, help="Spark master when not launched by spark-submit")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name, job in sorted(JOBS.items()):
            print(f"{name:34s} {(job.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not (args.job and args.tables and args.output):
        parser.error("job, tables and output are required")
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}")
    from pyspark.sql import SparkSession

    from loglens.session import build_session

    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    JOBS[args.job](spark, args.tables).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
