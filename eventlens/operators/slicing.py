"""Range-partition hot keys into consecutive slices so ordered operations can run in parallel.

A window over ``partitionBy(key)`` sends all rows of a key to one task. This module samples the
data to find keys that would fill a shuffle partition on their own, and assigns their rows a slice
ID by sort order range. All other keys are left unsliced.

A slice holds about an eighth of an average shuffle partition. The sample, the cut points and any
per-slice state are therefore bounded by ``spark.sql.shuffle.partitions``, not by the data size.
Cut points that would still be too large to broadcast are downsampled before being collected.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
    VariantType,
)

from eventlens.functions.columns import join_on_keys, with_column_once
from eventlens.functions.numbers import is_true
from eventlens.session import shuffle_partitions

# Slice ID: unique across keys, increasing in sort order within a key, and null for unsliced keys.
SLICE = "_slice"
# Whether SLICE is set. Unlike a filter on SLICE, a filter on this runs before the slice lookup.
IS_SLICED = "_is_sliced"
# A struct of the order columns of the previous slice's last row.
CUT_BEFORE = "_cut_before"

MIN_SLICE_ROWS = "spark.eventlens.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 50_000
MAX_CUT_BYTES = "spark.eventlens.maxCutBytes"
_DEFAULT_MAX_CUT_BYTES = 64 * 2**20

_SLICES_PER_PARTITION = 8
_SAMPLES_PER_SLICE = 16
_SAMPLE_SEED = 17
_MAX_BROADCAST_ROWS = 1_000_000

_SAMPLE = "_sample"
_CANDIDATE_CUTS = "_picks"
_HAS_TIES = "_has_ties"
_AT_BREAKS = "_at_breaks"
_CUTS = "_cuts"
_FIRST_SLICE = "_first_slice"
_CUTS_PASSED = "_cuts_passed"


@dataclass(frozen=True)
class SlicePlan:
    """Cut points for a DataFrame's hot keys. Each is the inclusive upper bound of its slice."""

    keys: Sequence[str]
    order: Sequence[str]
    cuts: DataFrame
    most_cuts: int
    slice_count: int
    # Whether some rows with equal key and order values exceed one slice and cannot be split.
    has_large_ties: bool
    # Whether every cut point matches the caller's ``breaks`` predicate.
    ends_at_breaks: bool

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE`` and ``IS_SLICED`` by binary search over each key's cut points."""
        if self.keys:
            search_df = join_on_keys(df, F.broadcast(self.cuts), self.keys, "left")
        else:
            global_cuts = self.cuts.select(_CUTS).scalar()
            search_df = df.withColumns({_CUTS: global_cuts, _FIRST_SLICE: F.lit(0)})

        sort_key = F.struct(*self.order)
        slice_offset = F.col(_CUTS_PASSED)
        search_df = search_df.withColumn(_CUTS_PASSED, F.lit(0))
        for power in reversed(range(self.most_cuts.bit_length())):
            stride = 2**power
            is_after_cut = F.get(_CUTS, slice_offset + (stride - 1)) < sort_key
            search_df = search_df.withColumn(
                _CUTS_PASSED, slice_offset + F.when(is_after_cut, stride).otherwise(0)
            )
        search_df = search_df.withColumn(
            IS_SLICED, F.col(_FIRST_SLICE).isNotNull()
        ).drop(_CUTS)
        sliced_df = with_column_once(
            search_df, SLICE, F.col(_FIRST_SLICE) + slice_offset
        )
        return sliced_df.drop(_FIRST_SLICE, _CUTS_PASSED)

    def broadcast_if_small(self, df: DataFrame, rows_per_slice: int = 1) -> DataFrame:
        """Add a broadcast hint to a per-slice table if it is small and has a fixed-width schema.

        Otherwise adaptive query execution chooses the join strategy from runtime statistics.
        """
        is_small = self.slice_count * rows_per_slice <= _MAX_BROADCAST_ROWS
        return F.broadcast(df) if is_small and _has_fixed_width(df.schema) else df

    def cuts_before(self) -> DataFrame:
        """Return ``SLICE`` and ``CUT_BEFORE`` for every slice except the first of each key."""
        exploded_df = self.cuts.select(
            _FIRST_SLICE, F.posexplode(_CUTS).alias("cut_no", CUT_BEFORE)
        )
        return exploded_df.select(
            (F.col(_FIRST_SLICE) + F.col("cut_no") + 1).alias(SLICE), CUT_BEFORE
        )


def plan_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    row_count: int | None = None,
    breaks: Column | None = None,
) -> SlicePlan | None:
    """Compute cut points for the hot keys in ``df``, or return None if every key fits in a task.

    Without keys, all rows are treated as one key. Nearby rows matching ``breaks`` are preferred as
    cut points. Passing an approximate ``row_count`` avoids a count; like the cut points, it only
    affects how work is partitioned, never the results.
    """
    spark = df.sparkSession
    row_count = df.count() if row_count is None else row_count
    min_slice_rows = int(spark.conf.get(MIN_SLICE_ROWS, str(_DEFAULT_MIN_SLICE_ROWS)))
    hot_key_threshold = max(
        2 * min_slice_rows, math.ceil(row_count / shuffle_partitions(spark))
    )
    if row_count < hot_key_threshold:
        return None

    slice_rows = max(min_slice_rows, hot_key_threshold // _SLICES_PER_PARTITION)
    stride = min(_SAMPLES_PER_SLICE, slice_rows)
    is_break = F.lit(False) if breaks is None else is_true(breaks)
    sample_struct = F.struct(
        F.struct(*order).alias("position"), is_break.alias("is_break")
    )
    cuts_df = (
        df.sample(fraction=stride / slice_rows, seed=_SAMPLE_SEED)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(sample_struct)).alias(_SAMPLE))
        .where(F.size(_SAMPLE) >= stride * hot_key_threshold // slice_rows)
        .select(*keys, _pick_cut_per_stride(stride).alias(_CANDIDATE_CUTS))
        .withColumn(_CUTS, _deduplicate_positions(F.col(_CANDIDATE_CUTS)))
        .withColumn(_HAS_TIES, F.size(_CUTS) < F.size(_CANDIDATE_CUTS))
        .select(
            *keys,
            _CUTS,
            _HAS_TIES,
            F.array_min(f"{_CANDIDATE_CUTS}.is_break").alias(_AT_BREAKS),
        )
    )
    # Collect once so that every query plan branch and task retry sees the same cut points.
    cuts_table = _downsample_cuts(cuts_df, keys).toArrow()
    if cuts_table.num_rows == 0:
        return None

    cut_counts = pc.list_value_length(cuts_table[_CUTS]).to_numpy()
    slice_counts = cut_counts + 1
    first_slice_ids = pa.array(slice_counts.cumsum() - slice_counts, pa.int32())
    cuts = cuts_table.select([*keys, _CUTS]).append_column(
        _FIRST_SLICE, first_slice_ids
    )
    return SlicePlan(
        keys,
        order,
        spark.createDataFrame(cuts),
        most_cuts=int(cut_counts.max()),
        slice_count=int(slice_counts.sum()),
        has_large_ties=pc.any(cuts_table[_HAS_TIES]).as_py(),
        ends_at_breaks=pc.all(cuts_table[_AT_BREAKS]).as_py(),
    )


def _pick_cut_per_stride(stride: int) -> Column:
    """Pick one cut point per ``stride`` sampled rows: the last break if any, else the last row."""

    def to_sort_key(row: Column) -> Column:
        return F.struct(row.is_break.alias("is_break"), row.position.alias("position"))

    def pick_cut(start: Column) -> Column:
        return F.array_max(F.transform(F.slice(_SAMPLE, start, stride), to_sort_key))

    return F.transform(
        F.sequence(F.lit(1), F.size(_SAMPLE) - stride + 1, F.lit(stride)), pick_cut
    )


def _deduplicate_positions(candidates: Column) -> Column:
    """Return the distinct positions. ``candidates`` is sorted, so duplicates are adjacent."""

    def differs_from_previous(candidate: Column, index: Column) -> Column:
        return ~candidate.position.eqNullSafe(F.get(candidates, index - 1).position)

    return F.filter(candidates, differs_from_previous).position


def _downsample_cuts(cuts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep every n-th cut point, for the smallest n that fits them and their keys in the limit."""
    max_bytes = int(
        cuts_df.sparkSession.conf.get(MAX_CUT_BYTES, str(_DEFAULT_MAX_CUT_BYTES))
    )
    key_bytes = F.octet_length(F.to_json(F.struct(*keys)))
    size_bytes = F.octet_length(F.to_json(_CUTS)) + key_bytes * F.size(_CUTS).cast(
        "long"
    )
    step_df = cuts_df.withColumn(
        "_step", F.ceil(F.sum(size_bytes).over(Window.partitionBy()) / max_bytes)
    )
    sampled_cuts = F.filter(_CUTS, lambda _, index: (index + 1) % F.col("_step") == 0)
    return (
        step_df.withColumn(_CUTS, sampled_cuts).where(F.size(_CUTS) > 0).drop("_step")
    )


def _has_fixed_width(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_has_fixed_width(field.dataType) for field in data_type)
    is_variable_width = isinstance(data_type, (StringType, BinaryType, VariantType))
    return isinstance(data_type, AtomicType) and not is_variable_width
