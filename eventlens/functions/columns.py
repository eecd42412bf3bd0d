"""DataFrame helpers for building and tuning query plans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column for an expensive expression, evaluating it only once per row.

    Catalyst pushes a filter through a projection by inlining the projected expression at every
    reference. Wrapping the expression in a generator prevents this pushdown.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def union_by_name(df: DataFrame, other_df: DataFrame | None) -> DataFrame:
    """Union with ``other_df`` by column name, if provided. Missing columns are filled with null."""
    return (
        df if other_df is None else df.unionByName(other_df, allowMissingColumns=True)
    )


def skew_join_aggregate(
    df: DataFrame, agg_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate on ``key`` so that AQE can split skewed partitions.

    Skew join optimization only applies when both sides come directly from a shuffle. An aggregate
    already partitioned by the key would not be reshuffled, sending a hot key's rows to one task.
    """
    return df.join(agg_df.hint("rebalance"), key, how)


def in_range_of(df: DataFrame, column: str) -> Column:
    """Check whether ``column`` is null or between its minimum and maximum values in ``df``."""
    min_value, max_value = (
        df.agg(agg_func(column)).scalar() for agg_func in (F.min, F.max)
    )
    return F.col(column).between(min_value, max_value) | F.col(column).isNull()


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name
