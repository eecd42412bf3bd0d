"""Ordered per-key aggregations: running totals, trailing frames and count windows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from eventlens.functions.clock import get_time_converter, micros
from eventlens.operators.timeline import RunningAggregate, Scan, Timeline

IDLE_MICROS = "_idle_micros"

_POSITION = "_position"


def with_idle_time(timeline: Timeline, time_col: str) -> Timeline:
    """Add ``IDLE_MICROS``, the time since the key's previous row; null on its first row.

    ``time_col`` must be one of the timeline's order columns.
    """
    converter = get_time_converter(timeline.rows, time_col)
    idle_time = converter.to_micros(F.col(time_col)) - converter.to_micros(
        F.col(IDLE_MICROS)
    )
    return timeline.previous_position(IDLE_MICROS, time_col).with_columns(
        **{IDLE_MICROS: idle_time}
    )


def running_totals(
    keys: Sequence[str], order: Sequence[str], **aggregates: RunningAggregate
) -> Scan:
    """Add cumulative aggregates per key, up to and including the current row."""
    return Scan(keys, order, lambda timeline: timeline.running(**aggregates))


def expiring_totals(
    keys: Sequence[str],
    order: Sequence[str],
    time_col: str,
    ttl: timedelta,
    **aggregates: RunningAggregate,
) -> Scan:
    """Like :func:`running_totals`, but reset when a key has been idle for at least ``ttl``."""
    ttl_aggs = _with_restart(aggregates, F.col(IDLE_MICROS) >= micros(ttl))

    def apply_steps(timeline: Timeline) -> Timeline:
        return with_idle_time(timeline, time_col).running(**ttl_aggs)

    return Scan(keys, order, apply_steps, lambda df: df.drop(IDLE_MICROS))


def trailing(
    keys: Sequence[str], order: Sequence[str], preceding: int, **aggregates: Column
) -> Scan:
    """Add rolling aggregates per key over the current row and up to ``preceding`` prior rows."""
    if preceding < 1:
        raise ValueError(
            f"a trailing frame needs at least 1 preceding row, not {preceding}"
        )

    def make_window_fn(agg: Column) -> Callable[[WindowSpec], Column]:
        return lambda window: agg.over(window.rowsBetween(-preceding, 0))

    window_fns = {name: make_window_fn(agg) for name, agg in aggregates.items()}
    return Scan(
        keys,
        order,
        lambda timeline: timeline.looking_back(preceding, **window_fns),
        depth=preceding,
    )


def count_windows(
    keys: Sequence[str], order: Sequence[str], size: int, **aggregates: RunningAggregate
) -> Scan:
    """Aggregate each key over tumbling windows of ``size`` rows.

    Emits the last row of each complete window, with the aggregates and a 0-based ``window_no``.
    """
    if size < 1:
        raise ValueError(f"a count window needs at least 1 row, not {size}")
    row_index = F.col(_POSITION) - 1
    window_aggs = _with_restart(aggregates, row_index % size == 0)

    def apply_steps(timeline: Timeline) -> Timeline:
        return timeline.running(**{_POSITION: RunningAggregate.count()}).running(
            **window_aggs
        )

    def finalize(df: DataFrame) -> DataFrame:
        window_no = F.call_function("div", row_index, F.lit(size))
        complete_windows = df.where(F.col(_POSITION) % size == 0)
        return complete_windows.withColumn("window_no", window_no).drop(_POSITION)

    return Scan(keys, order, apply_steps, finalize)


def _with_restart(
    aggregates: dict[str, RunningAggregate], restart: Column
) -> dict[str, RunningAggregate]:
    return {
        name: replace(
            agg, restart=restart if agg.restart is None else restart | agg.restart
        )
        for name, agg in aggregates.items()
    }
