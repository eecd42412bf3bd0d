"""Compute order-dependent columns per key without sending a hot key to a single task.

Window functions run within each slice of a key (see :mod:`eventlens.operators.slicing`). Values
that depend on preceding slices are computed from a few rows per slice and broadcast back.
Without hot keys, the plan is one shuffle and an ordinary window.

Streams use the same approach: the last result rows of each key are *carried* into the next
micro-batch as state, where they sort first and seed the running aggregates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from eventlens.functions.columns import union_by_name
from eventlens.functions.numbers import is_true
from eventlens.operators.slicing import (
    CUT_BEFORE,
    IS_SLICED,
    SLICE,
    SlicePlan,
    plan_slices,
)

# 0 on new rows; -1 on the last carried row of a key, -2 on the one before it, and so on.
CARRIED = "_carried"
# With ``merge_copies``, the number of identical input rows that a deduplicated row represents.
COPIES = "_copies"

# 1-based row numbers within a slice, counted from the start and from the end.
_ROW_NUMBER = "_place"
_ROW_NUMBER_FROM_END = "_from_end"


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate over a key's rows, up to and including the current row.

    A row for which ``restart`` is true resets the aggregate and is the first row of a new segment.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    restart: Column | None = None
    previous_name: str | None = None

    @staticmethod
    def sum(value: Column, restart: Column | None = None) -> RunningAggregate:
        """Create a running sum of non-null values."""
        return RunningAggregate(value, F.sum, _null_safe_add, restart)

    @staticmethod
    def count(
        where: Column | None = None,
        restart: Column | None = None,
        weight: Column | int = 1,
    ) -> RunningAggregate:
        """Create a running row count, weighted by ``weight`` and filtered by ``where`` if given."""
        increment = (
            F.lit(weight) if where is None else F.when(where, weight).otherwise(0)
        )
        return _RunningCount(increment.cast("long"), F.sum, _null_safe_add, restart)

    @staticmethod
    def max(value: Column, restart: Column | None = None) -> RunningAggregate:
        """Create a running maximum."""
        return RunningAggregate(value, F.max, F.greatest, restart)

    @staticmethod
    def min(value: Column, restart: Column | None = None) -> RunningAggregate:
        """Create a running minimum."""
        return RunningAggregate(value, F.min, F.least, restart)

    def with_previous(self, name: str) -> RunningAggregate:
        """Also output the aggregate's value on the key's previous row as column ``name``."""
        return replace(self, previous_name=name)

    def in_slice(
        self, name: str, partition_cols: Sequence[str], order: Sequence[str]
    ) -> Column:
        """Return the running aggregate of column ``name`` within one slice."""
        return self.in_segment(name, partition_cols, order)

    def in_segment(
        self, name: str, partition_cols: Sequence[str], order: Sequence[str]
    ) -> Column:
        """Return the running aggregate of column ``name`` over rows with the same restart count."""
        segment_cols = [] if self.restart is None else [_restarts_column_name(name)]
        return self.aggregate(F.col(name)).over(
            _cumulative_window([*partition_cols, *segment_cols], order)
        )

    def across_slices(self, name: str) -> dict[str, Column]:
        """Merge the prefix aggregate from preceding slices into values before the first restart."""
        prefix = previous_prefix = F.col(_prefix_column_name(name))
        if self.restart is not None:
            restart_count = F.col(_restarts_column_name(name))
            previous_prefix = F.when(
                restart_count == is_true(self.restart).cast("int"), prefix
            )
            prefix = F.when(restart_count == 0, prefix)
        prefixes = {name: prefix, self.previous_name: previous_prefix}
        return {
            col_name: self.combine(expr, F.col(col_name))
            for col_name, expr in prefixes.items()
            if col_name
        }


class _RunningCount(RunningAggregate):
    """A running count that handles restarts by exact subtraction, avoiding a sort by segment."""

    def in_slice(
        self, name: str, partition_cols: Sequence[str], order: Sequence[str]
    ) -> Column:
        window = _cumulative_window(partition_cols, order)
        total = F.sum(name).over(window)
        if self.restart is None:
            return total
        return total - F.max(
            F.when(self.restart, total - F.col(name)).otherwise(0)
        ).over(window)


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by key in a fixed sort order, with chainable methods that add columns.

    The sort order should be unique within a key; tied rows must be interchangeable. Each step
    reads the rows of sliced keys twice. It first passes them to ``share``, which may cache
    them; otherwise they are recomputed.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    slicing: SlicePlan | None = None
    share: Callable[[DataFrame], DataFrame] = _identity

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        merge_copies: bool = False,
        carried: DataFrame | None = None,
        row_count: int | None = None,
        breaks: Column | None = None,
    ) -> Timeline:
        """Build a timeline for the given keys and sort order, sampling rows to detect hot keys.

        ``merge_copies`` deduplicates identical rows, reusing the sort that the windows require.
        ``carried`` is the :meth:`last_rows` of a previous timeline. An estimated ``row_count``
        avoids counting the rows. For ``breaks``, see :meth:`running_between_breaks`.
        """
        if carried is not None:
            rows = rows.withColumn(CARRIED, F.lit(0))
            order = [CARRIED, *order]
        slice_plan = plan_slices(rows, keys, order, row_count, breaks)
        rows = union_by_name(rows, carried)
        timeline = cls(
            slice_plan.assign(rows) if slice_plan else rows, keys, order, slice_plan
        )
        return timeline._with_copies_merged() if merge_copies else timeline

    @property
    def is_sliced(self) -> bool:
        """Whether any hot key was split into slices."""
        return self.slicing is not None

    def with_columns(self, **columns: Column) -> Timeline:
        """Add columns that depend only on the current row."""
        return replace(self, rows=self.rows.withColumns(columns)) if columns else self

    def running(self, **aggregates: RunningAggregate) -> Timeline:
        """Add a column with the running value of each aggregate."""
        per_slice_df = self._in_slices(aggregates)
        if not self.is_sliced:
            return replace(
                self, rows=per_slice_df.drop(*map(_restarts_column_name, aggregates))
            )

        per_slice_df = self.share(per_slice_df)
        if per_slice_df.is_cached or any(
            agg.restart is not None for agg in aggregates.values()
        ):
            slice_totals_df = per_slice_df.where(IS_SLICED).where(
                F.col(_ROW_NUMBER_FROM_END) == 1
            )
        else:
            # Without restarts, slice totals do not depend on row order, so skip the second sort.
            agg_exprs = [
                agg.aggregate(F.col(name)).alias(name)
                for name, agg in aggregates.items()
            ]
            input_df = self._with_inputs(aggregates).rows.where(IS_SLICED)
            slice_totals_df = input_df.groupBy(*self._groups).agg(*agg_exprs)
        prefix_df = self.slicing.broadcast_if_small(
            self._totals_before(slice_totals_df, aggregates)
        )
        rows = per_slice_df.join(prefix_df, SLICE, "left")
        for name, agg in aggregates.items():
            rows = rows.withColumns(agg.across_slices(name)).drop(
                _restarts_column_name(name), _prefix_column_name(name)
            )
        return replace(self, rows=rows)

    def running_between_breaks(self, **aggregates: RunningAggregate) -> Timeline:
        """Like :meth:`running`, for aggregates that keep no state after a row matching ``breaks``.

        If every slice ends at such a row, the slices are computed independently.
        """
        if not (self.slicing and self.slicing.ends_at_breaks):
            return self.running(**aggregates)
        per_slice_df = self._in_slices(aggregates).drop(
            *map(_restarts_column_name, aggregates)
        )
        return replace(self, rows=self.share(per_slice_df))

    def previous(self, **columns: Column) -> Timeline:
        """Add each column's value from the key's previous row, or null on its first row."""
        return self.looking_back(
            1, **{name: F.lag(value).over for name, value in columns.items()}
        )

    def previous_position(self, name: str, order_column: str) -> Timeline:
        """Like :meth:`previous` for a sort column, using slice boundaries to avoid a second read."""
        per_slice = self._numbered(**{name: F.lag(order_column).over(self._in_order)})
        if not self.is_sliced:
            return per_slice
        joined_df = per_slice.rows.join(
            F.broadcast(self.slicing.cuts_before()), SLICE, "left"
        )
        value = F.when(
            F.col(_ROW_NUMBER) == 1, F.col(CUT_BEFORE)[order_column]
        ).otherwise(F.col(name))
        return replace(self, rows=joined_df.withColumn(name, value).drop(CUT_BEFORE))

    def looking_back(
        self, depth: int, **columns: Callable[[WindowSpec], Column]
    ) -> Timeline:
        """Add window expressions that read the current row and at most ``depth`` preceding rows."""
        per_slice = self._numbered(
            **{name: window_fn(self._in_order) for name, window_fn in columns.items()}
        )
        if not self.is_sliced:
            return per_slice

        # Only a slice's first rows depend on preceding slices, and only on their last rows.
        rows = self.share(per_slice.rows)
        is_head = F.col(IS_SLICED) & (F.col(_ROW_NUMBER) <= depth)
        cross_slice_window = Window.partitionBy(*self.keys).orderBy(SLICE, _ROW_NUMBER)
        head_df = (
            rows.where(IS_SLICED)
            .where(is_head | (F.col(_ROW_NUMBER_FROM_END) <= depth))
            .withColumns(
                {
                    _prefix_column_name(name): window_fn(cross_slice_window)
                    for name, window_fn in columns.items()
                }
            )
            .where(is_head)
            .select(SLICE, _ROW_NUMBER, *map(_prefix_column_name, columns))
        )
        corrected_cols = {
            name: F.when(is_head, F.col(_prefix_column_name(name))).otherwise(
                F.col(name)
            )
            for name in columns
        }
        joined_df = rows.join(
            self.slicing.broadcast_if_small(head_df, depth),
            [SLICE, _ROW_NUMBER],
            "left",
        )
        return replace(
            self,
            rows=joined_df.withColumns(corrected_cols).drop(
                *map(_prefix_column_name, columns)
            ),
        )

    def keeping(self, condition: Column, depth: int = 1) -> Timeline:
        """Filter by ``condition``, also retaining the rows needed to propagate running aggregates.

        These are the carried rows and the last ``depth`` rows of every key and slice.
        """
        rows = self._numbered().rows
        is_state_row = F.col(_ROW_NUMBER_FROM_END) <= depth
        if CARRIED in rows.columns:
            is_state_row |= F.col(CARRIED) < 0
        return replace(self, rows=rows.where(condition | is_state_row))

    def ready_to_carry(self) -> Timeline:
        """Apply ``share`` so that :meth:`new_rows` and :meth:`last_rows` can reuse the result."""
        numbered = self._numbered()
        return (
            numbered
            if self.is_sliced
            else replace(self, rows=self.share(numbered.rows))
        )

    def new_rows(self) -> DataFrame:
        """Return the result without carried rows or internal slicing columns."""
        rows = self.rows
        if CARRIED in rows.columns:
            rows = rows.where(F.col(CARRIED) == 0)
        return rows.drop(CARRIED, SLICE, IS_SLICED, _ROW_NUMBER, _ROW_NUMBER_FROM_END)

    def last_rows(self, depth: int = 1) -> DataFrame:
        """Return the last ``depth`` rows of each key as state to carry into the next batch."""
        is_tail = F.col(_ROW_NUMBER_FROM_END) <= depth
        rows = self._numbered().rows.where(is_tail)
        if self.is_sliced:
            reverse_window = Window.partitionBy(*self.keys).orderBy(
                F.desc(SLICE), _ROW_NUMBER_FROM_END
            )
            rows = rows.withColumn(
                _ROW_NUMBER_FROM_END, F.row_number().over(reverse_window)
            ).where(is_tail)
        rows = rows.withColumn(CARRIED, -F.col(_ROW_NUMBER_FROM_END).cast("int"))
        return rows.drop(SLICE, IS_SLICED, COPIES, _ROW_NUMBER, _ROW_NUMBER_FROM_END)

    @property
    def _groups(self) -> list[str]:
        return [*self.keys, SLICE, IS_SLICED] if self.is_sliced else list(self.keys)

    @cached_property
    def _in_order(self) -> WindowSpec:
        return Window.partitionBy(*self._groups).orderBy(*self.order)

    def _with_copies_merged(self) -> Timeline:
        columns = self.rows.columns
        if self.slicing and self.slicing.has_large_ties:
            # With heavy duplication, use a separate shuffle so duplicates are merged map-side.
            return replace(
                self, rows=self.rows.groupBy(*columns).agg(F.count("*").alias(COPIES))
            )
        other_cols = (
            name for name in columns if name not in (*self._groups, *self.order)
        )
        dedup_window = Window.partitionBy(*self._groups).orderBy(
            *self.order, *other_cols
        )
        rank = F.rank().over(dedup_window)
        flagged = self.with_columns(
            _is_first=F.row_number().over(dedup_window) == rank,
            **{COPIES: F.count("*").over(dedup_window) - rank + 1},
        )
        return replace(self, rows=flagged.rows.where("_is_first").drop("_is_first"))

    def _numbered(self, **columns: Column) -> Timeline:
        """Add window columns, plus row numbers on the first pass so later steps can reuse them."""
        if _ROW_NUMBER not in self.rows.columns:
            full_window = self._in_order.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            row_number = F.row_number().over(self._in_order)
            columns |= {
                _ROW_NUMBER: row_number,
                _ROW_NUMBER_FROM_END: F.count("*").over(full_window) - row_number + 1,
            }
        return self.with_columns(**columns)

    def _with_inputs(self, aggregates: dict[str, RunningAggregate]) -> Timeline:
        """Add each aggregate's input column. A key's last carried row supplies its prior total."""
        values = {name: agg.value for name, agg in aggregates.items()}
        if CARRIED in self.rows.columns:
            is_new = F.col(CARRIED) == 0
            is_last_carried = F.col(CARRIED) == -1
            values = {
                name: F.when(is_new, value).when(is_last_carried, F.col(name))
                for name, value in values.items()
            }
        return self.with_columns(**values)

    def _in_slices(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """Compute running aggregates and restart counts independently within each slice."""
        restart_counts, totals, lag_cols = {}, {}, {}
        for name, agg in aggregates.items():
            totals[name] = agg.in_slice(name, self._groups, self.order)
            if agg.restart is not None:
                window = _cumulative_window(self._groups, self.order)
                restart_counts[_restarts_column_name(name)] = F.count_if(
                    agg.restart
                ).over(window)
            if agg.previous_name:
                lag_cols[agg.previous_name] = F.lag(name).over(self._in_order)
        numbered = self._with_inputs(aggregates)._numbered(**restart_counts)
        return numbered.with_columns(**totals).with_columns(**lag_cols).rows

    def _totals_before(
        self, slice_totals_df: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Compute each slice's prefix aggregates from the totals of its preceding slices."""
        restart_counts = {
            _restarts_column_name(name): F.sum(_restarts_column_name(name)).over(
                _cumulative_window(self.keys, [SLICE])
            )
            for name, agg in aggregates.items()
            if agg.restart is not None
        }
        cumulative_df = slice_totals_df.withColumns(restart_counts).withColumns(
            {
                name: agg.in_segment(name, self.keys, [SLICE])
                for name, agg in aggregates.items()
            }
        )
        cross_slice_window = Window.partitionBy(*self.keys).orderBy(SLICE)
        return cumulative_df.select(
            SLICE,
            *(
                F.lag(name).over(cross_slice_window).alias(_prefix_column_name(name))
                for name in aggregates
            ),
        )


@dataclass(frozen=True)
class Scan:
    """An ordered per-key computation that runs unchanged in batch and streaming.

    Call it on a batch DataFrame, or pass it to :class:`eventlens.streaming.state.ScanState`.
    ``steps`` adds columns, ``finish`` transforms the output row by row, and ``depth`` is the
    maximum number of preceding rows a step reads. For the other options, see :meth:`Timeline.of`.
    """

    keys: Sequence[str]
    order: Sequence[str]
    steps: Callable[[Timeline], Timeline]
    finish: Callable[[DataFrame], DataFrame] = _identity
    depth: int = 1
    merge_copies: bool = False
    breaks: Column | None = None

    def __call__(self, rows: DataFrame) -> DataFrame:
        return self.output(self.resume(rows))

    def resume(
        self,
        rows: DataFrame,
        carried: DataFrame | None = None,
        row_count: int | None = None,
        share: Callable[[DataFrame], DataFrame] = _identity,
    ) -> Timeline:
        """Apply the steps to ``rows``, resuming from any carried state and preparing the next."""
        timeline = Timeline.of(
            rows,
            self.keys,
            self.order,
            merge_copies=self.merge_copies,
            carried=carried,
            row_count=row_count,
            breaks=self.breaks,
        )
        return self.steps(replace(timeline, share=share)).ready_to_carry()

    def output(self, timeline: Timeline) -> DataFrame:
        """Return the final output of a timeline after the steps have been applied."""
        return self.finish(timeline.new_rows()).drop(COPIES)

    def then(self, steps: Callable[[Timeline], Timeline]) -> Scan:
        """Append steps that reuse this scan's shuffle."""
        return replace(self, steps=lambda timeline: steps(self.steps(timeline)))

    def where(self, condition: Column, **aggregates: RunningAggregate) -> Scan:
        """Filter the output by ``condition``, dropping rows before passing the result to ``share``.

        ``aggregates`` run after the filter, so they must not depend on non-matching rows.
        """

        def apply_steps(timeline: Timeline) -> Timeline:
            share = timeline.share
            # Slices that end at breaks are independent, so defer caching until after the filter.
            defer_share = timeline.is_sliced and timeline.slicing.ends_at_breaks
            unfiltered = self.steps(
                replace(timeline, share=_identity) if defer_share else timeline
            )
            filtered = replace(unfiltered, share=share).keeping(condition, self.depth)
            if aggregates:
                filtered = filtered.running(**aggregates)
            return (
                replace(filtered, rows=share(filtered.rows))
                if defer_share
                else filtered
            )

        return replace(
            self,
            steps=apply_steps,
            finish=lambda rows: self.finish(rows.where(condition)),
        )


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


def _cumulative_window(
    partition_cols: Sequence[str], order: Sequence[str]
) -> WindowSpec:
    window = Window.partitionBy(*partition_cols).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _restarts_column_name(name: str) -> str:
    return f"_restarts_{name}"


def _prefix_column_name(name: str) -> str:
    return f"_before_{name}"
