"""Command line: run one job over a folder of raw tables.

    python -m salesmart list
    python -m salesmart top_sales_months /data/retail --show 20
    python -m salesmart sales_by_store /data/retail --output /data/reports/sales_by_store

With ``--output`` the result is written as Parquet to a new folder (an existing one is
an error, so no earlier result is ever replaced); otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from salesmart.plans import jobs


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m salesmart", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="a job name, or 'list'")
    parser.add_argument("source_dir", nargs="?", help="folder holding the raw tables")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default=None, help="Spark master, for local runs")
    args = parser.parse_args(argv)
    names = job_names()
    if args.job == "list":
        print("\n".join(names))
        return 0
    if args.job not in names or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing source_dir; try 'list'")
    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"salesmart {args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    result = getattr(jobs, args.job)(spark, args.source_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
