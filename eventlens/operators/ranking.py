"""Top-N and latest-row selection per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based rank as ``place``.

    Spark applies the limit in every task before the shuffle, so a large group is never shuffled
    in full.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).where(F.col("place") <= n)


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Return the row with the highest ``version_col`` for each key, using map-side aggregation."""
    values = F.struct(*(name for name in df.columns if name not in keys))
    latest_df = df.groupBy(*keys).agg(F.max_by(values, version_col).alias("_newest"))
    return latest_df.select(*keys, "_newest.*").select(*df.columns)
