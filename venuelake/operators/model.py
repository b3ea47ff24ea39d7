"""Dimensional-model builders: dimensions, bridges and projections.

Each model keeps the partition column(s) in ``by`` (the run date), so one
call builds the model for every run date at once and each day's rows stay
independent of the others.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Groups in which the rows of one day are numbered in parallel.
KEY_GROUPS = 1024


def dimension(df: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Distinct attribute tuples, nulls comparing equal, text compared exactly."""
    return df.select(*by, *columns).distinct()


def bridge(df: DataFrame, by: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Distinct key pairs linking a fact or entity to a dimension."""
    return df.select(*by, *keys).distinct()


def project(df: DataFrame, drop: Sequence[str] = ()) -> DataFrame:
    """All columns except ``drop``; no de-duplication."""
    return df.drop(*drop)


def rename(df: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Rename columns by a mapping, keeping order."""
    return df.select(*[F.col(c).alias(names.get(c, c)) for c in df.columns])


def stable_keys(df: DataFrame, day: str, identity: Sequence[str], key: str) -> DataFrame:
    """Adds a BIGINT ``key``, unique in ``df`` and independent of later days.

    ``identity`` tells the rows of a ``day`` (their first) apart. The key holds
    the day in its upper bits and a number within the day in the lower 40. Rows
    are numbered within groups that a hash of their identity deals them to, so
    no task sees a whole day, and rows of later days leave every key as it is.
    """
    group = F.pmod(F.xxhash64(*identity), F.lit(KEY_GROUPS))
    grouped = df.withColumn("_group", group)
    number = F.row_number().over(Window.partitionBy(day, "_group").orderBy(*identity)).cast("bigint")
    place = (number - 1) * KEY_GROUPS + F.col("_group")
    return grouped.withColumn(key, F.shiftleft(F.unix_date(day).cast("bigint"), 40) + place).drop("_group")
