"""Operators over a keyed entity observed on a sequence of periods.

The input is one row per ``(key, period)``. All operators use windows
partitioned by the entity key (one entity's periods per group, bounded by the
number of periods) or equi-joins against a period index; none pairs all rows
of a group with each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def period_index(periods: DataFrame, period: str) -> DataFrame:
    """Distinct periods with their ordinal, previous and next period.

    The number of periods (run dates) is bounded by the calendar, not by the
    data volume, so this table stays small.
    """
    order = Window.orderBy(period)
    return (
        periods.select(period).distinct()
        .select(
            period,
            F.row_number().over(order).alias("ordinal"),
            F.lag(period).over(order).alias("previous_period"),
            F.lead(period).over(order).alias("next_period"),
        )
    )


def presence(appearances: DataFrame, key: str, period: str, index: DataFrame) -> DataFrame:
    """First and last period, number of appearances and of missed periods."""
    spans = appearances.groupBy(key).agg(
        F.min(period).alias("first_period"),
        F.max(period).alias("last_period"),
        F.count(F.lit(1)).alias("n_periods"),
    )
    ordinals = index.select(period, "ordinal")
    first = ordinals.select(F.col(period).alias("first_period"), F.col("ordinal").alias("first_ordinal"))
    last = ordinals.select(F.col(period).alias("last_period"), F.col("ordinal").alias("last_ordinal"))
    joined = spans.join(first, "first_period").join(last, "last_period")
    return joined.select(
        key,
        "first_period",
        "last_period",
        "n_periods",
        (F.col("last_ordinal") - F.col("first_ordinal") + 1 - F.col("n_periods")).cast("bigint").alias("n_missing"),
    )


def value_changes(
    observations: DataFrame, key: Sequence[str], period: str, value: str
) -> DataFrame:
    """Rows whose ``value`` differs (null-safe) from the key's previous period."""
    order = Window.partitionBy(*key).orderBy(period)
    with_previous = observations.select(
        *key,
        period,
        F.lag(period).over(order).alias("previous_period"),
        F.lag(value).over(order).alias("old_value"),
        F.col(value).alias("new_value"),
    )
    return with_previous.where(
        F.col("previous_period").isNotNull() & ~F.col("old_value").eqNullSafe(F.col("new_value"))
    )


def type2_versions(
    observations: DataFrame, key: str, period: str, tracked: Sequence[str]
) -> DataFrame:
    """Type-2 versions: maximal runs of consecutive appearances with equal
    tracked values (null equals null). Gaps in appearances do not split a
    version; a return to earlier values starts a new one.
    """
    order = Window.partitionBy(key).orderBy(period)
    state = F.struct(*tracked)
    starts = observations.select(key, period, *tracked, F.lag(state).over(order).alias("_previous")).where(
        F.col("_previous").isNull() | ~F.col("_previous").eqNullSafe(F.struct(*tracked))
    )
    version_order = Window.partitionBy(key).orderBy(period)
    return starts.select(
        key,
        F.col(period).alias("valid_from"),
        F.lead(period).over(version_order).alias("valid_to"),
        F.lead(period).over(version_order).isNull().alias("is_current"),
        *tracked,
    )


def with_version_start(observations: DataFrame, key: str, period: str, tracked: Sequence[str]) -> DataFrame:
    """Adds ``valid_from``: the first period of the type-2 version that each row belongs to."""
    order = Window.partitionBy(key).orderBy(period)
    state = F.struct(*tracked)
    compared = observations.withColumn("_previous", F.lag(state).over(order))
    starts = F.col("_previous").isNull() | ~F.col("_previous").eqNullSafe(state)
    return compared.withColumn(
        "valid_from", F.last(F.when(starts, F.col(period)), ignorenulls=True).over(order)
    ).drop("_previous")


def consecutive_runs(
    observations: DataFrame, key: Sequence[str], period: str, step_days: int = 1
) -> DataFrame:
    """Islands of consecutive calendar days per key (gaps-and-islands).

    Adds ``_island``: days minus their rank within the key, constant along a
    run of consecutive days.
    """
    order = Window.partitionBy(*key).orderBy(period)
    return observations.withColumn(
        "_island", F.date_sub(F.col(period), F.row_number().over(order) * step_days)
    )


def appear_disappear(
    appearances: DataFrame, key: str, period: str, index: DataFrame
) -> DataFrame:
    """Keys present in a period and absent from the previous one, and the
    reverse, for every period after the first.
    """
    links = index.select(period, "previous_period", "next_period")
    present = appearances.select(period, key).distinct()
    with_links = present.join(links, period)
    appeared = (
        with_links.where(F.col("previous_period").isNotNull())
        .join(
            present.select(F.col(period).alias("previous_period"), key),
            ["previous_period", key],
            "left_anti",
        )
        .select(period, key, F.lit("appeared").alias("change"))
    )
    disappeared = (
        with_links.where(F.col("next_period").isNotNull())
        .join(present.select(F.col(period).alias("next_period"), key), ["next_period", key], "left_anti")
        .select(F.col("next_period").alias(period), key, F.lit("disappeared").alias("change"))
    )
    return appeared.unionByName(disappeared)


def set_changes(
    members: DataFrame,
    appearances: DataFrame,
    key: str,
    period: str,
    member: Sequence[str],
) -> DataFrame:
    """Members added or removed between a key's consecutive appearances."""
    order = Window.partitionBy(key).orderBy(period)
    links = appearances.select(
        key, period,
        F.lag(period).over(order).alias("previous_period"),
        F.lead(period).over(order).alias("next_period"),
    )
    linked = members.join(links, [key, period])
    member = list(member)
    added = (
        linked.where(F.col("previous_period").isNotNull())
        .join(
            members.select(key, F.col(period).alias("previous_period"), *member),
            [key, "previous_period", *member],
            "left_anti",
        )
        .select(key, period, "previous_period", *member, F.lit("added").alias("change"))
    )
    removed = (
        linked.where(F.col("next_period").isNotNull())
        .join(
            members.select(key, F.col(period).alias("next_period"), *member),
            [key, "next_period", *member],
            "left_anti",
        )
        .select(
            key,
            F.col("next_period").alias(period),
            F.col(period).alias("previous_period"),
            *member,
            F.lit("removed").alias("change"),
        )
    )
    return added.unionByName(removed)
