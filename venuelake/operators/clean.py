"""Cleaning operators: trim, typed conversion and flattening of nested leaves."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelake.functions.parse import trim_spaces


def trim_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim ASCII spaces from ``columns`` in one projection."""
    return df.withColumns({c: trim_spaces(c) for c in columns})


def cast_columns(
    df: DataFrame,
    converters: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Replace each named column with ``converter(column)`` in one projection."""
    return df.withColumns({c: convert(F.col(c)) for c, convert in converters.items()})


def flatten_map_values(
    df: DataFrame,
    map_column: str,
    entries: Sequence[tuple[str, str]],
    field: str,
    convert: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Lift ``map_column[key].field`` into one column per ``(key, column)``.

    A missing key or a null struct gives null; keys not listed are ignored.
    """
    lifted = {}
    for key, column in entries:
        value = F.col(map_column).getItem(key).getField(field)
        lifted[column] = convert(value) if convert else value
    return df.withColumns(lifted)


def flatten_struct(
    df: DataFrame,
    struct_column: str,
    prefix: str,
    converters: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Lift every field of a struct into ``<prefix>_<field>`` columns."""
    converters = converters or {}
    fields = df.schema[struct_column].dataType.fieldNames()
    lifted = {}
    for name in fields:
        value = F.col(struct_column).getField(name)
        convert = converters.get(name)
        lifted[f"{prefix}_{name}"] = convert(value) if convert else value
    return df.withColumns(lifted)
