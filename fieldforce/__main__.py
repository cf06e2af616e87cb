"""Run one job over a folder of feeds and write its result.

    spark-submit --conf spark.checkpoint.dir=<shared folder> --py-files fieldforce.zip \\
        fieldforce/__main__.py hcp_segmentation <feeds folder> <output folder> [--format csv]

``python -m fieldforce --list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from fieldforce.plans import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fieldforce", description="Run a field-sales analytics job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("feeds", nargs="?", help="folder holding <feed>.parquet files")
    parser.add_argument("output", nargs="?", help="folder to write the result to (replaced)")
    parser.add_argument("--tables", help="folder for the tables of a job that writes several (replaced)")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = available_jobs()
    if args.list:
        for name, fn in sorted(table.items()):
            summary = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:32s} {summary[0] if summary else ''}")
        return 0
    if not (args.job and args.feeds and args.output):
        parser.error("job, feeds and output are required")
    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; see --list")
    if args.tables and "tables_dir" not in inspect.signature(table[args.job]).parameters:
        parser.error(f"{args.job} writes one result; leave out --tables")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"fieldforce-{args.job}").getOrCreate()
    options = {"tables_dir": args.tables} if args.tables else {}
    result = table[args.job](spark, args.feeds, **options)
    if args.format == "csv":
        from fieldforce.sources.files import write_csv

        write_csv(result, args.output)
    else:
        result.write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
