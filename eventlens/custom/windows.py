"""User-defined functions over all rows of a time, session or count window.

These functions do not support partial aggregation, so a single task processes all rows for a key
and window, while the key's other windows can run in other tasks. Rows are passed in sorted order
as a named tuple of one NumPy array per column, with numeric nulls as NaN. For mergeable
aggregates, :mod:`eventlens.custom.aggregates` also parallelizes within a single window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.custom.partitions import map_group_arrays, map_list_arrays
from eventlens.functions.clock import get_time_converter, event_micros, micros
from eventlens.functions.columns import union_by_name
from eventlens.operators.ranking import latest_per_key
from eventlens.operators.running import running_totals
from eventlens.operators.timeline import RunningAggregate, Scan
from eventlens.operators.windows import (
    NO_WATERMARK_DELAY,
    session_windows,
    window_starts,
)

_START = "_window_start"
_RECORDS = "_records"
_POSITION = "_position"
_BOUNDS = ("window_start", "window_end")


class KeyedWindow(NamedTuple):
    """A window's key values and bounds. The bounds have the same type as the time column."""

    key: tuple
    start: Any
    end: Any


WindowFunction = Callable[[KeyedWindow, tuple], Iterable[tuple]]


@dataclass(frozen=True)
class WindowLogic:
    """Calls ``function(window, rows)`` once per key and tumbling or sliding window.

    ``rows`` contains ``columns`` sorted by ``order``. The output contains the keys,
    ``window_start``, ``window_end`` and the yielded tuples as the columns of ``schema``.
    """

    keys: Sequence[str]
    time: str
    size: timedelta
    columns: Sequence[str]
    function: WindowFunction
    schema: str
    order: Sequence[str] = ()
    slide: timedelta | None = None

    def __call__(self, rows: DataFrame) -> DataFrame:
        return self.apply(self.assign(rows))

    def assign(self, rows: DataFrame) -> DataFrame:
        """Emit each row once per window it belongs to, dropping rows with a null event time."""
        starts = window_starts(event_micros(rows, self.time), self.size, self.slide)
        return rows.withColumn(_START, F.explode(starts))

    @property
    def last_instant(self) -> Column:
        """The time, in epoch microseconds, the watermark must pass to close an assigned window."""
        return F.col(_START) + (micros(self.size) - 1)

    def apply(self, assigned_df: DataFrame) -> DataFrame:
        """Apply the function to rows from :meth:`assign`, which must form complete windows."""
        converter = get_time_converter(assigned_df, self.time)
        bounds = {
            "window_start": converter.from_micros(F.col(_START)),
            "window_end": converter.from_micros(F.col(_START) + micros(self.size)),
        }
        windowed_df = assigned_df.withColumns(bounds)
        group_cols = [*self.keys, *bounds]
        func = _with_window(self.function)
        return map_group_arrays(
            windowed_df, group_cols, self.columns, func, self.schema, self.order
        )


@dataclass(frozen=True)
class SessionLogic:
    """Like :class:`WindowLogic`, but for sessions that end after inactivity longer than ``gap``.

    ``rows`` contains ``time`` followed by ``columns`` and is sorted by them. In streaming queries,
    open sessions stay in Spark's state store until the watermark passes them.
    """

    keys: Sequence[str]
    time: str
    gap: timedelta
    columns: Sequence[str]
    function: WindowFunction
    schema: str

    def __call__(
        self, rows: DataFrame, delay: timedelta = NO_WATERMARK_DELAY
    ) -> DataFrame:
        aggs = {
            _RECORDS: F.sort_array(F.collect_list(F.struct(self.time, *self.columns)))
        }
        sessions_df = session_windows(
            rows, self.keys, self.time, aggs, gap=self.gap, delay=delay
        )
        func = _with_window(self.function)
        return map_list_arrays(
            sessions_df, [*self.keys, *_BOUNDS], _RECORDS, func, self.schema
        )


@dataclass(frozen=True)
class CountWindowLogic:
    """Calls ``function(key, rows)`` for every ``size`` consecutive rows of a key.

    ``rows`` contains the ``order`` columns followed by ``columns``. The output contains the keys,
    a zero-based ``window_no`` and the yielded tuples as the columns of ``schema``.
    """

    keys: Sequence[str]
    order: Sequence[str]
    size: int
    columns: Sequence[str]
    function: Callable[[tuple, tuple], Iterable[tuple]]
    schema: str

    def __post_init__(self) -> None:
        if self.size < 1:
            raise ValueError(f"a count window needs at least 1 row, not {self.size}")

    def __call__(self, rows: DataFrame) -> DataFrame:
        return self.apply(self.gather(self.numbering()(rows)))

    def numbering(self) -> Scan:
        """Return a scan that assigns row numbers within each key."""
        return running_totals(
            self.keys, self.order, **{_POSITION: RunningAggregate.count()}
        )

    def gather(
        self, numbered_df: DataFrame, state_df: DataFrame | None = None
    ) -> DataFrame:
        """Aggregate to one row per window, merging :meth:`unfinished` windows from ``state_df``."""
        window_no = F.call_function("div", F.col(_POSITION) - 1, F.lit(self.size))
        record = F.array(F.struct(*self.order, *self.columns))
        partials_df = numbered_df.select(
            *self.keys, window_no.alias("window_no"), record.alias(_RECORDS)
        )
        records = F.sort_array(F.flatten(F.collect_list(_RECORDS))).alias(_RECORDS)
        return (
            union_by_name(partials_df, state_df)
            .groupBy(*self.keys, "window_no")
            .agg(records)
        )

    def unfinished(self, windows_df: DataFrame) -> DataFrame:
        """Return the latest window for each key, clearing its records if it is full."""
        pending = F.slice(_RECORDS, 1, F.size(_RECORDS) % self.size)
        return latest_per_key(
            windows_df.withColumn(_RECORDS, pending), self.keys, "window_no"
        )

    def apply(self, windows_df: DataFrame) -> DataFrame:
        """Apply the function to each full window returned by :meth:`gather`."""
        full_df = windows_df.where(F.size(_RECORDS) == self.size)
        func = self.function

        def process_window(group_key: tuple, rows: tuple) -> Iterable[tuple]:
            return func(group_key[:-1], rows)

        return map_list_arrays(
            full_df, [*self.keys, "window_no"], _RECORDS, process_window, self.schema
        )


def make_window_function(aggregate: Callable[[np.ndarray], float]) -> WindowFunction:
    """Adapt a NumPy aggregate function for a :class:`WindowLogic` with one numeric column.

    Nulls and NaNs are ignored. The result is null if the window has no other values.
    """

    def aggregate_window(window: KeyedWindow, rows: tuple) -> Iterable[tuple]:
        (column,) = rows
        values = column[~np.isnan(column)].astype(np.float64)
        yield (float(aggregate(values)) if values.size else None,)

    return aggregate_window


def _with_window(func: WindowFunction) -> Callable[[tuple, tuple], Iterable[tuple]]:
    return lambda group_key, rows: func(
        KeyedWindow(group_key[:-2], *group_key[-2:]), rows
    )
