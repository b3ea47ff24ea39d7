"""Command line: run one job or the daily snapshot.

    python -m venuelake list
    python -m venuelake run <job> <data_dir> [--show N] [--output PATH]
    python -m venuelake daily-snapshot <data_dir> <output_root> [--landed] [--run-date YYYY-MM-DD ...]
    python -m venuelake daily-crawl <data_dir> <output_root> <run name>
    python -m venuelake load-warehouse <data_dir> <output_root> [--database NAME]

With ``--landed``, ``data_dir`` holds landed JSON lines under
``year=/month=/day=`` folders; bad lines are set aside beside the silver tables.

``daily-snapshot`` exits with status 1 when any data test fails, after the
stage report is printed and the passing days are published. So does ``daily-crawl``,
which publishes every day; started again under the same name, it goes on where it stopped.

``load-warehouse`` also updates an external database when ``WAREHOUSE_URL``, ``WAREHOUSE_USER``
and ``WAREHOUSE_PASSWORD`` are set (``WAREHOUSE_DRIVER`` and ``WAREHOUSE_SCHEMA`` may be).
"""

from __future__ import annotations

import argparse
import datetime as dt
import os
import sys

from pyspark.sql import functions as F

from venuelake.jobs import JOBS
from venuelake.plans.daily_crawl import run_daily_crawl
from venuelake.plans.snapshot import read_landed_bronze, run_daily_snapshot
from venuelake.plans.warehouse import warehouse_incremental_load
from venuelake.session import build_session
from venuelake.sources.database import database_settings
from venuelake.sources.snapshots import run_dates_of, write_days
from venuelake.sources.tables import read_bronze_records, read_listing_pages


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run it; returns the exit status."""
    parser = argparse.ArgumentParser(prog="venuelake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the available jobs")
    run = sub.add_parser("run", help="run one job over the tables in a folder")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("data_dir")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--output", help="write the result as Parquet here")
    daily = sub.add_parser("daily-snapshot", help="bronze to dashboard for run dates")
    daily.add_argument("data_dir")
    daily.add_argument("output_root")
    daily.add_argument("--landed", action="store_true", help="data_dir holds landed JSON lines")
    daily.add_argument("--run-date", action="append", type=dt.date.fromisoformat)
    daily.add_argument("--database", default="warehouse")
    crawled = sub.add_parser("daily-crawl", help="fetched pages to dashboard in one run")
    crawled.add_argument("data_dir")
    crawled.add_argument("output_root")
    crawled.add_argument("name", help="identifies the run when it is started again")
    load = sub.add_parser("load-warehouse", help="load the rows that new run dates change")
    load.add_argument("data_dir")
    load.add_argument("output_root")
    load.add_argument("--database", default="warehouse")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip()
            print(f"{name}: {doc.splitlines()[0] if doc else ''}")
        return 0
    settings = database_settings(os.environ) if args.command == "load-warehouse" else None
    spark = build_session()
    if args.command == "load-warehouse":
        report = warehouse_incremental_load(spark, args.data_dir, args.output_root.rstrip("/"), args.database, settings)
        report.orderBy(F.desc("run_date"), "table_name").show(6, truncate=False)
        return 0
    if args.command == "daily-crawl":
        pages = read_listing_pages(spark, args.data_dir)
        measures = run_daily_crawl(spark, pages, args.output_root.rstrip("/"), args.name, fail_on_test_failure=False)
        measures.orderBy("run_date").show(measures.count(), truncate=False)
        return int(measures.where("n_failed_tests > 0").count() > 0)
    if args.command == "run":
        result = JOBS[args.job](spark, args.data_dir)
        if args.output:
            result.write.mode("overwrite").parquet(args.output)
        else:
            result.show(args.show, truncate=False)
            print(f"{result.count()} rows in all; --output writes them")
        return 0
    days = args.run_date
    if args.landed:
        bronze, bad, days = read_landed_bronze(spark, args.data_dir, f"{args.output_root.rstrip('/')}/silver", days)
        print(f"{bad.count()} bad lines set aside")
    else:
        bronze = read_bronze_records(spark, args.data_dir)
    run = run_daily_snapshot(
        spark, bronze, args.output_root, days, args.database, fail_on_test_failure=False
    )
    root = args.output_root.rstrip("/")
    write_days(run.report.coalesce(1), root, "_report", run_dates_of(run.report))
    days = run.report.groupBy("run_date").agg(F.count("*").alias("parts"), F.sum("n_rows").alias("n_rows"))
    days = days.orderBy("run_date")
    days.show(days.count(), truncate=False)
    print(f"full report: {root}/_report")
    if run.failed_days:
        days = ", ".join(d.isoformat() for d in run.failed_days)
        print(f"data tests failed on: {days}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
