"""Consecutive row numbers within groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.columns import unique_column_name
from eventlens.session import shuffle_partitions

_SLICES_PER_PARTITION = 4


def number_rows(
    df: DataFrame,
    output_col: str,
    group_col: str,
    key_cols: Sequence[str],
    *,
    largest_share: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Number each group's rows from 0, ordered by a hash of ``key_cols`` and ``seed``.

    Each group is range-partitioned on the hash. Rows are numbered within their range and offset by
    the row count of the preceding ranges, so the result does not depend on the range boundaries.
    ``largest_share`` is the maximum fraction of all rows in one group. ``df`` is scanned twice.
    """
    num_ranges = ceil(
        _SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession) * largest_share
    )
    row_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 32)
    range_col = unique_column_name(df, "cell")
    offset_col = unique_column_name(df, "rows_before")
    range_key = F.struct(
        F.col(group_col).alias("group"),
        F.shiftright(row_hash * num_ranges, 32).alias("slice"),
    )
    keyed = df.withColumn(range_col, range_key)

    group_window = Window.partitionBy(F.col(range_col)["group"]).orderBy(
        F.col(range_col)["slice"]
    )
    preceding_count = F.sum("count").over(group_window) - F.col("count")
    offsets = (
        keyed.groupBy(range_col)
        .count()
        .select(range_col, preceding_count.alias(offset_col))
    )
    local_rank = F.row_number().over(
        Window.partitionBy(range_col).orderBy(row_hash, *key_cols)
    )
    numbered = keyed.join(offsets, range_col).withColumn(
        output_col, F.col(offset_col) + local_rank - 1
    )
    return numbered.drop(range_col, offset_col)
