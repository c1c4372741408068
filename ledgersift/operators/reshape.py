"""Helpers for reshaping DataFrames between wide and long formats."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.expressions import quoted


def alias_columns(
    columns: Mapping[str, Column], names: Iterable[str] | None = None
) -> list[Column]:
    """Alias each column to its mapping key, optionally selecting only ``names``."""
    return [columns[name].alias(name) for name in names or columns]


def unpivot_numeric(
    df: DataFrame, id_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Unpivot ``features`` into a ``feature`` name column and a double ``value`` column."""
    return _unpivot(df, id_cols, features, "double")


def unpivot_strings(
    df: DataFrame, id_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Unpivot ``features`` into a ``feature`` name column and a string ``value`` column."""
    return _unpivot(df, id_cols, features, "string")


def _unpivot(
    df: DataFrame, id_cols: Sequence[str], features: Sequence[str], value_type: str
) -> DataFrame:
    values = [
        F.expr(f"{value_type}({name}) AS {name}") for name in map(quoted, features)
    ]
    return df.unpivot(list(id_cols), values, "feature", "value")


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls if ``fill_missing``."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns and block predicate pushdown for later filters on them.

    Spark pushes a filter below a projection by inlining the projected expressions, so they would
    be evaluated once per reference. It does not push a filter below the generator that produces
    the filtered column.
    """
    passthrough_cols = [quoted(name) for name in df.columns if name not in columns]
    return df.withColumns(dict(columns)).select(
        *passthrough_cols, F.inline(F.array(F.struct(*columns)))
    )
