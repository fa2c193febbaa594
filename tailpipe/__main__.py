"""Run one job from the command line.

    python -m tailpipe JOB DATA_DIR [--out PATH] [--format parquet|csv|show]
    spark-submit --py-files tailpipe.zip tailpipe/__main__.py JOB DATA_DIR --out PATH

JOB is a function of ``tailpipe.plans.jobs`` (for example ``temporal_summary``,
``full_analysis``, ``workbook_quarantine``); DATA_DIR holds the inventory
tables. The job's result is written to PATH, which must not exist yet, or
shown. ``python -m tailpipe --list`` prints the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from tailpipe.plans import jobs
from tailpipe.sources.sinks import CSV_OPTIONS


def available_jobs() -> dict:
    """Public functions of ``tailpipe.plans.jobs`` taking (spark, data_dir)."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and write or show its result."""
    parser = argparse.ArgumentParser(prog="tailpipe", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", choices=("parquet", "csv", "show"), default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    known = available_jobs()
    if args.list:
        for name, fn in sorted(known.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in known or not args.data_dir:
        parser.error(f"give a job ({', '.join(sorted(known))}) and a data folder")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tailpipe").setLevel(logging.INFO)
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tailpipe {args.job}").getOrCreate()
    result = known[args.job](spark, args.data_dir)
    fmt = args.format or ("parquet" if args.out else "show")
    if fmt == "show":
        result.show(50, truncate=False)
    elif not args.out:
        parser.error("--out is needed to write a result")
    elif fmt == "csv":
        result.write.mode("errorifexists").options(**CSV_OPTIONS).csv(args.out)
    else:
        result.write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
