"""Late data detection with per-row watermarks.

Spark advances its watermark between micro-batches, so which rows it drops depends on the batch
boundaries. Here a row's watermark is derived from all rows that arrived before it, regardless of
key or batch, which makes the result deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.clock import EPOCH_MILLIS, event_micros, floor_to, micros
from eventlens.operators.timeline import RunningAggregate, Scan, Timeline
from eventlens.operators.windows import window_starts

# Both columns hold epoch microseconds.
MAX_EVENT_TIME = "newest_micros"
WINDOW_START = "start_micros"


def running_max_event_time(arrival_col: str, time_col: str) -> Scan:
    """Add ``MAX_EVENT_TIME``, the running maximum event time in arrival order.

    The current row is included. This cannot make it late, as its time precedes its windows' ends.
    """

    def apply_steps(timeline: Timeline) -> Timeline:
        return timeline.running(
            **{
                MAX_EVENT_TIME: RunningAggregate.max(
                    event_micros(timeline.rows, time_col)
                )
            }
        )

    return Scan([], [arrival_col], apply_steps)


def assign_windows(
    df: DataFrame,
    time_col: str,
    delay: timedelta,
    size: timedelta,
    slide: timedelta | None = None,
) -> DataFrame:
    """Emit each row once per window, with ``WINDOW_START`` and whether that window ``is_open``.

    ``df`` must already have the ``MAX_EVENT_TIME`` column.
    """
    starts = F.explode(window_starts(event_micros(df, time_col), size, slide))
    is_open = F.col(WINDOW_START) + micros(size) > F.col(MAX_EVENT_TIME) - micros(delay)
    return df.withColumn(WINDOW_START, starts).withColumn("is_open", is_open)


def delay_sweep(
    df: DataFrame,
    arrival_col: str,
    time_col: str,
    size: timedelta,
    delay_seconds: Sequence[int],
) -> DataFrame:
    """For each delay, count the rows behind the watermark and those whose window has closed."""
    events_df = df.select(arrival_col, time_col).where(F.col(time_col).isNotNull())
    event_time = event_micros(events_df, time_col)
    lags_df = running_max_event_time(arrival_col, time_col)(events_df).select(
        (F.col(MAX_EVENT_TIME) - event_time).alias("row_lag"),
        (F.col(MAX_EVENT_TIME) - floor_to(event_time, size) - micros(size)).alias(
            "window_lag"
        ),
    )
    delay_stats = [
        F.struct(
            F.lit(seconds).alias("delay_seconds"),
            F.count("*").alias("row_count"),
            F.count_if(F.col("row_lag") > seconds * 1_000_000).alias("behind_count"),
            F.count_if(F.col("window_lag") >= seconds * 1_000_000).alias(
                "dropped_count"
            ),
        )
        for seconds in delay_seconds
    ]
    return lags_df.agg(F.array(*delay_stats).alias("outcomes")).select(
        F.inline("outcomes")
    )


def filter_late_rows(
    df: DataFrame, arrival_col: str, time_col: str, size: timedelta, delay: timedelta
) -> DataFrame:
    """Return rows that arrived after their tumbling window closed, with their lag as ``late_ms``."""
    max_time_df = running_max_event_time(arrival_col, time_col)(
        df.where(F.col(time_col).isNotNull())
    )
    late_df = assign_windows(max_time_df, time_col, delay, size).where(
        ~F.col("is_open")
    )
    late_ms = EPOCH_MILLIS.from_micros(
        F.col(MAX_EVENT_TIME) - event_micros(df, time_col)
    )
    return late_df.select(*df.columns, late_ms.alias("late_ms"))
