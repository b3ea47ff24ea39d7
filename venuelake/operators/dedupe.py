"""Versioning and de-duplication operators.

``latest_per_key`` picks one whole record per key with an aggregate
(``max_by``) instead of a window: the partial aggregate runs before the
shuffle, so a key that holds a large share of all rows (a featured club, a
null-key group) is reduced map-side to one candidate per task and never
lands whole on one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_fingerprint(df: DataFrame, exclude: Sequence[str] = ()) -> Column:
    """A 64-bit hash of a row's content, usable as a deterministic tie-break.

    The hash is taken of the row's JSON text with nulls written out, so rows
    that differ only in where a null stands have different fingerprints. Exact
    repeats get equal ones, which is harmless: they are equal.
    """
    columns = [F.col(name) for name in df.columns if name not in exclude]
    return F.xxhash64(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}))


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    count_as: str | None = None,
) -> DataFrame:
    """Keep the whole row with the greatest ``order_by`` tuple per key.

    ``order_by`` is compared as a struct, field by field, with null before any
    value; callers that want "nulls last" put ``c.isNotNull()`` before ``c``.
    Null keys form one group. ``count_as`` adds the group's row count.
    """
    keys = list(keys)
    values = [c for c in df.columns if c not in keys]
    aggregates = [F.max_by(F.struct(*values), F.struct(*order_by)).alias("_winner")]
    if count_as:
        aggregates.append(F.count(F.lit(1)).alias(count_as))
    grouped = df.groupBy(*keys).agg(*aggregates)
    extra = [count_as] if count_as else []
    return grouped.select(*keys, *[F.col("_winner")[c].alias(c) for c in values], *extra)


def dedupe_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key tuple, nulls comparing equal.

    The survivor carries the smallest remaining tuple, compared field by
    field with null first, so the result does not depend on input order.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    survivor = F.min(F.struct(*rest)).alias("_survivor")
    return df.groupBy(*keys).agg(survivor).select(
        *keys, *[F.col("_survivor")[c].alias(c) for c in rest]
    )


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union of frames aligned on column names."""
    return reduce(DataFrame.unionByName, frames)
