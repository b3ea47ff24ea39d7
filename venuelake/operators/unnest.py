"""Unnesting operators: arrays of structs, arrays of scalars and keyed maps.

All of them keep the parent's key columns as plain pass-through attributes,
so the output stays hash-partitioned on those keys and a later grouping that
includes them needs no new shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelake.operators.dedupe import dedupe_by_key


def explode_children(
    df: DataFrame,
    keys: Sequence[str],
    array_column: str,
    fields: Mapping[str, str],
    child_key: str,
) -> DataFrame:
    """One row per array element, deduplicated on ``keys + [child_key]``.

    ``fields`` maps struct field -> output column. A null or empty array gives
    no row; a null element gives a row whose fields are all null.
    """
    keys = list(keys)
    exploded = df.select(*keys, F.explode(array_column).alias("_element"))
    projected = exploded.select(
        *keys, *[F.col("_element").getField(f).alias(out) for f, out in fields.items()]
    )
    return dedupe_by_key(projected, [*keys, child_key])


def explode_values(
    df: DataFrame, keys: Sequence[str], array_column: str, value_column: str
) -> DataFrame:
    """Distinct ``(keys, element)`` rows of an array of scalars; null kept."""
    keys = list(keys)
    return (
        df.select(*keys, F.explode(array_column).alias(value_column))
        .distinct()
    )


def unpivot_keyed_slots(
    df: DataFrame,
    keys: Sequence[str],
    map_column: str,
    key_names: Mapping[str, str],
    name_column: str,
    slot_fields: Mapping[str, str],
) -> DataFrame:
    """Unpivot a map of ``key -> array of slots`` in a single generator pass.

    Map keys translate through ``key_names``; other keys are dropped. Each
    slot of a kept key gives one row with the ``slot_fields`` (dotted struct
    path -> output column); a null slot gives nulls, a null or empty slot
    list gives no row.
    """
    keys = list(keys)
    names = F.create_map(*[F.lit(x) for pair in key_names.items() for x in pair])
    days = df.select(*keys, F.explode(map_column).alias("_key", "_slots"))
    kept = days.select(*keys, names[F.col("_key")].alias(name_column), "_slots").where(
        F.col(name_column).isNotNull()
    )
    slots = kept.select(*keys, name_column, F.explode("_slots").alias("_slot"))
    out = []
    for path, column in slot_fields.items():
        value = F.col("_slot")
        for part in path.split("."):
            value = value.getField(part)
        out.append(value.alias(column))
    return slots.select(*keys, name_column, *out)
