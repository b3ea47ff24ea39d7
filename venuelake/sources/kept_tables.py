"""Tables that a job keeps from one run to the next.

Every run writes its part of each table to ``<root>/<table>/<run>/`` and, when
all parts are there, creates the empty file ``<root>/_finished/<run>``. That
one step makes the whole run visible: a run that stops earlier leaves parts
that no reader looks at, and the next run does its work again. Nothing is ever
overwritten. One run at a time may write to a root.

A run covers all days from its first one on; its name tells the first and the last.
When records land on a day that was applied before, a new run starts over from that
day; what earlier runs said about it and later days no longer counts. ``DAYS`` keeps
the number of source records per day, by which such days are noticed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelake.operators.dedupe import union_by_name
from venuelake.sources.snapshots import hadoop_fs

#: Part with the days that a run applied: ``run_date`` and ``n_records``.
DAYS = "days"


def first_day(run: str) -> dt.date:
    """The first day that a run applied."""
    return dt.datetime.strptime(run.split("-")[1], "%Y%m%d").date()


def last_day(run: str) -> dt.date:
    """The last day that a run applied."""
    return dt.datetime.strptime(run.split("-")[2], "%Y%m%d").date()


def finished_names(spark: SparkSession, root: str) -> list[str]:
    """Names of all runs that were finished under ``root``, in order."""
    folder, fs = hadoop_fs(spark, f"{root}/_finished")
    return sorted(status.getPath().getName() for status in fs.listStatus(folder)) if fs.exists(folder) else []


def finished_runs(spark: SparkSession, root: str) -> list[str]:
    """Names of the finished runs that still tell about some day, oldest first."""
    found: list[str] = []
    for run in finished_names(spark, root):
        while found and first_day(found[-1]) >= first_day(run):
            found.pop()
        found.append(run)
    return found


def new_run(spark: SparkSession, root: str, first: dt.date, last: dt.date) -> str:
    """A name for a run that applies the days from ``first`` to ``last``."""
    number = len(finished_names(spark, root)) + 1
    days = [f"{day.year:04d}{day:%m%d}" for day in (first, last)]
    return "-".join([f"{number:08d}", *days, uuid.uuid4().hex[:8]])


def finish_run(spark: SparkSession, root: str, run: str) -> str:
    """Make a run's parts visible."""
    marker, fs = hadoop_fs(spark, f"{root}/_finished/{run}")
    fs.create(marker, False).close()
    return run


def write_run(spark: SparkSession, root: str, tables: dict[str, DataFrame], first: dt.date, last: dt.date) -> str:
    """Write one run's part of every table, then finish the run; returns its name."""
    run = new_run(spark, root, first, last)
    for name, rows in tables.items():
        rows.write.mode("error").parquet(f"{root}/{name}/{run}")
    return finish_run(spark, root, run)


def read_runs(spark: SparkSession, root: str, table: str, runs: Sequence[str], day: str | None = None) -> DataFrame:
    """The parts of ``table`` that the given runs wrote, as one frame.

    With ``day``, the name of a date column, rows about days that a later run covers are left out.
    """
    whole, parts = [], []
    for run, later in zip(runs, [*runs[1:], None], strict=True):
        path = f"{root}/{table}/{run}"
        if day is None or later is None or last_day(run) < first_day(later):
            whole.append(path)
        else:
            parts.append(spark.read.parquet(path).where(F.col(day) < F.lit(first_day(later))))
    return union_by_name([spark.read.parquet(*whole), *parts])


def first_changed_day(spark: SparkSession, root: str, runs: Sequence[str], records: DataFrame) -> dt.date | None:
    """The first day whose number of source records isn't the one applied; None if there is none.

    ``records`` has a row per day: ``run_date`` and ``n_records``. Landed records are never
    taken back, so a day with late ones has more than before.
    """
    if runs:
        applied = read_runs(spark, root, DAYS, runs, "run_date").withColumnRenamed("n_records", "n_applied")
        records = records.join(applied, "run_date", "left").where(~F.col("n_records").eqNullSafe(F.col("n_applied")))
    return records.agg(F.min("run_date")).first()[0]
