"""Run one job and write its result.

usage: python -m churnlab JOB DATA_DIR OUT_DIR [--format parquet|csv]
       python -m churnlab --list

DATA_DIR holds the input tables as ``<name>.parquet``; the result is written
to OUT_DIR.  Spark settings come from the usual ``spark-submit`` options.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from churnlab.plans.catalog import JOBS
from churnlab.sources.sinks import write_table


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="churnlab", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name, fn in JOBS.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.data_dir and args.out_dir):
        parser.print_usage()
        return 2
    if args.job not in JOBS:
        print(f"unknown job {args.job!r}; see --list", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"churnlab {args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    write_table(result, args.out_dir, fmt=args.format)
    return 0


if __name__ == "__main__":
    sys.exit(main())
