"""Tumbling, sliding and session windows over event time, for batch and streaming DataFrames.

Windows are half-open, rows with a null timestamp are skipped, and bounds are returned as
``window_start`` and ``window_end`` with the same type as the time column. In streaming, each
window is emitted once, when the watermark passes it or the input ends.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.clock import (
    MAX_TIME_MICROS,
    TimeConverter,
    get_time_converter,
    event_micros,
    floor_to,
    micros,
)
from eventlens.operators.timeline import RunningAggregate, Timeline
from eventlens.sources.feeds import is_end_of_input, filter_feed

EVENT_TIME = "_event_time"
NO_WATERMARK_DELAY = timedelta(0)

# Spark's watermark starts at 1970 and silently drops earlier rows. Event time is therefore shifted
# forward by exactly 2,000 years for windowing. Progress reports also show the shifted time.
_EVENT_TIME_OFFSET = micros(timedelta(days=730_485))
# Spark closes a session ending at the watermark, even though a row at that time would extend it.
_TIE_ALLOWANCE = timedelta(milliseconds=1)
_LAST_INSTANT = "_last_instant"


def with_event_time(
    df: DataFrame, time_col: str, delay: timedelta = NO_WATERMARK_DELAY
) -> DataFrame:
    """Add ``EVENT_TIME`` and, for streams, a watermark that allows rows to be ``delay`` late.

    The end-of-input marker advances the watermark past all events. Its own window stays open
    and is never emitted.
    """
    shifted_micros = event_micros(df, time_col) + _EVENT_TIME_OFFSET
    time_micros = F.when(is_end_of_input(df), MAX_TIME_MICROS).otherwise(shifted_micros)
    events_df = filter_feed(df, F.col(time_col).isNotNull())
    events_df = events_df.withColumn(EVENT_TIME, F.timestamp_micros(time_micros))
    if not df.isStreaming:
        return events_df
    return events_df.withWatermark(
        EVENT_TIME, _format_duration(micros(delay + _TIE_ALLOWANCE))
    )


def deduplicate_by_event_time(
    events_df: DataFrame, *columns: Column | str
) -> DataFrame:
    """Emit each combination of ``EVENT_TIME`` and ``columns`` once, as the watermark passes it.

    Unlike ``dropDuplicates``, an aggregation merges duplicates before the shuffle, so a heavily
    duplicated record does not overload a single task.
    """
    return events_df.groupBy(EVENT_TIME, *columns).count().drop("count")


def time_window(
    size: timedelta, slide: timedelta | None = None, of: str = EVENT_TIME
) -> Column:
    """Return an epoch-aligned grouping window over ``EVENT_TIME`` or an upstream ``window``."""
    slide_micros = micros(slide or size)
    return F.window(
        of,
        _format_duration(micros(size)),
        _format_duration(slide_micros),
        _format_duration(_EVENT_TIME_OFFSET % slide_micros),
    )


def aggregate_per_window(
    events_df: DataFrame,
    keys: Sequence[str],
    aggregates: dict[str, Column],
    size: timedelta,
    slide: timedelta | None = None,
) -> DataFrame:
    """Aggregate by key and :func:`time_window`, returning the bounds in a ``window`` column.

    Overlapping windows multiply the rows to shuffle. Since all windows have the same size, shuffled
    rows and state identify each by its last timestamp instead of a struct of both bounds.
    """
    # Streaming aggregations allow only one event-time column, which is now the window.
    windowed_df = events_df.select("*", time_window(size, slide)).drop(EVENT_TIME)
    keyed_df = windowed_df.withColumn(_LAST_INSTANT, F.window_time("window")).drop(
        "window"
    )
    aggregated_df = keyed_df.groupBy(*keys, _LAST_INSTANT).agg(
        *_alias_aggregates(aggregates)
    )
    end = F.unix_micros(_LAST_INSTANT) + 1
    window = F.struct(
        F.timestamp_micros(end - micros(size)).alias("start"),
        F.timestamp_micros(end).alias("end"),
    )
    return aggregated_df.select(*keys, window.alias("window"), *aggregates)


def window_bounds(converter: TimeConverter, window_col: str = "window") -> list[Column]:
    """Return ``window_start`` and ``window_end`` of a window column."""
    return [
        converter.from_micros(
            F.unix_micros(f"{window_col}.{bound}") - _EVENT_TIME_OFFSET
        ).alias(f"window_{bound}")
        for bound in ("start", "end")
    ]


def window_starts(
    time_micros: Column, size: timedelta, slide: timedelta | None = None
) -> Column:
    """Return the start of every window containing ``time_micros``, in epoch microseconds."""
    slide = slide or size
    if slide > size:
        raise ValueError(
            "windows that slide further than their size would leave rows out"
        )
    first_start = floor_to(time_micros - micros(size), slide) + micros(slide)
    return F.sequence(first_start, floor_to(time_micros, slide), F.lit(micros(slide)))


def time_windows(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregates: dict[str, Column],
    *,
    size: timedelta,
    slide: timedelta | None = None,
    delay: timedelta = NO_WATERMARK_DELAY,
) -> DataFrame:
    """Aggregate by key over tumbling windows, or sliding windows if ``slide`` is given."""
    grouped = with_event_time(df, time_col, delay).groupBy(
        *keys, time_window(size, slide)
    )
    aggregated_df = grouped.agg(*_alias_aggregates(aggregates))
    return aggregated_df.select(
        *keys, *window_bounds(get_time_converter(df, time_col)), *aggregates
    )


def session_windows(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregates: dict[str, Column],
    *,
    gap: timedelta | Column,
    delay: timedelta = NO_WATERMARK_DELAY,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Aggregate by key and session window.

    Each row starts an interval of length ``gap``, and overlapping or adjacent intervals form a
    session. If ``gap`` is a column, it gives a per-row gap in microseconds. Rows without a positive
    gap are skipped. In batch, ``tie_break`` allows rows with the same key and timestamp to be
    split across tasks.
    """
    gap_micros = F.lit(micros(gap)) if isinstance(gap, timedelta) else gap
    valid_df = filter_feed(df, (gap_micros > 0) & F.col(time_col).isNotNull())
    if not df.isStreaming:
        return _batch_session_windows(
            valid_df, keys, time_col, aggregates, gap_micros, tie_break
        )

    gap_seconds = F.coalesce(gap_micros, F.lit(1)).cast("decimal(18,0)") / 1_000_000
    gap_duration = (
        _format_duration(micros(gap))
        if isinstance(gap, timedelta)
        else F.make_interval(secs=gap_seconds)
    )
    events_df = with_event_time(valid_df, time_col, delay)
    sessions_df = events_df.groupBy(
        *keys, F.session_window(EVENT_TIME, gap_duration)
    ).agg(*_alias_aggregates(aggregates))
    bounds = window_bounds(get_time_converter(df, time_col), "session_window")
    return sessions_df.select(*keys, *bounds, *aggregates)


def _batch_session_windows(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregates: dict[str, Column],
    gap: Column,
    tie_break: Sequence[str],
) -> DataFrame:
    """Sessionize with a timeline to split hot keys, which ``session_window`` sorts in one task."""
    converter = get_time_converter(df, time_col)
    start = event_micros(df, time_col)
    intervals_df = df.withColumns({"_start": start, "_end": start + gap})
    is_session_start = F.coalesce(F.col("_start") > F.col("_reach_before"), F.lit(True))
    sessionized_df = (
        Timeline.of(intervals_df, keys, ["_start", *tie_break])
        .running(
            _reach=RunningAggregate.max(F.col("_end")).with_previous("_reach_before")
        )
        .running(
            _session=RunningAggregate.max(F.when(is_session_start, F.col("_start")))
        )
        .new_rows()
    )
    window_end = converter.from_micros(F.max("_end")).alias("window_end")
    sessions_df = sessionized_df.groupBy(*keys, "_session").agg(
        window_end, *_alias_aggregates(aggregates)
    )
    window_start = converter.from_micros(F.col("_session")).alias("window_start")
    return sessions_df.select(*keys, window_start, "window_end", *aggregates)


def _alias_aggregates(aggregates: dict[str, Column]) -> list[Column]:
    return [aggregate.alias(name) for name, aggregate in aggregates.items()]


def _format_duration(microseconds: int) -> str:
    return f"{microseconds} microseconds"
