"""Queries that count probe ticks in millisecond-scale windows."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from eventlens.jobs.ticks import (
    SLIDE,
    WINDOW,
    store_session_rhythms,
    write_session_counts,
    write_window_counts,
)
from eventlens.sources.replay import replayed
from eventlens.sources.tables import read_table
from eventlens.streaming.run import StreamRun

_SESSIONS = """
WITH spans AS (
    SELECT seq, tick_key, ts_ms, ts_ms + {gap} AS span_end
    FROM ticks WHERE ts_ms IS NOT NULL AND {gap} > 0
),
marked AS (
    SELECT *, ts_ms > max(span_end) OVER (
        PARTITION BY tick_key ORDER BY ts_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS opens
    FROM spans
),
sessions AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY tick_key ORDER BY ts_ms, seq) AS session
    FROM marked
)
SELECT tick_key, min(ts_ms) AS window_start, max(span_end) AS window_end, count(*) AS tick_count
FROM sessions GROUP BY tick_key, session
"""


def tick_tumbling_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count ticks per key in 5-millisecond tumbling windows."""
    with _replay_ticks_in_time_order(spark, sf_dir) as ticks:
        return write_window_counts(ticks, StreamRun.in_scratch(spark))


TUMBLING_COUNTS_SQL = """
SELECT tick_key, ts_ms - (ts_ms % 5 + 5) % 5 AS window_start, window_start + 5 AS window_end,
    count(*) AS tick_count
FROM ticks WHERE ts_ms IS NOT NULL GROUP BY tick_key, window_start
"""


def tick_sliding_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count ticks per key in 5-millisecond windows sliding every 2 milliseconds."""
    with _replay_ticks_in_time_order(spark, sf_dir) as ticks:
        return write_window_counts(ticks, StreamRun.in_scratch(spark), slide=SLIDE)


SLIDING_COUNTS_SQL = """
WITH placed AS (
    SELECT *, ts_ms - (ts_ms & 1) - unnest([0, 2, 4]) AS window_start
    FROM ticks WHERE ts_ms IS NOT NULL
)
SELECT tick_key, window_start, window_start + 5 AS window_end, count(*) AS tick_count
FROM placed WHERE ts_ms < window_start + 5 GROUP BY ALL
"""


def tick_session_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count ticks per key in session windows with a 5-millisecond gap."""
    with _replay_ticks_in_time_order(spark, sf_dir) as ticks:
        return write_session_counts(ticks, StreamRun.in_scratch(spark), gap=WINDOW)


FIXED_GAP_SESSIONS_SQL = _SESSIONS.format(gap=5)


def tick_session_dynamic_gap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count ticks per key in session windows with a dynamic gap set by each tick's ``gap_ms``."""
    with _replay_ticks_in_time_order(spark, sf_dir, "gap_ms") as ticks:
        return write_session_counts(ticks, StreamRun.in_scratch(spark))


DYNAMIC_GAP_SESSIONS_SQL = _SESSIONS.format(gap="gap_ms")


def tick_session_custom_rhythm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the median interval between ticks in each session using a custom function."""
    with _replay_ticks_in_time_order(spark, sf_dir) as ticks:
        return store_session_rhythms(ticks, StreamRun.in_scratch(spark))


SESSION_INTERVAL_STATS_SQL = """
WITH stepped AS (
    SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY tick_key ORDER BY ts_ms, seq) AS step
    FROM ticks WHERE ts_ms IS NOT NULL
),
sessions AS (
    SELECT *, count(*) FILTER (step > 5) OVER (PARTITION BY tick_key ORDER BY ts_ms, seq) AS session
    FROM stepped
)
SELECT tick_key, min(ts_ms) AS window_start, max(ts_ms) + 5 AS window_end, count(*) AS tick_count,
    median(step) FILTER (step <= 5) AS median_step_ms
FROM sessions GROUP BY tick_key, session
"""


def _replay_ticks_in_time_order(
    spark: SparkSession, sf_dir: str, *extra_columns: str
) -> AbstractContextManager[DataFrame]:
    ticks = read_table(spark, sf_dir, "ticks").select(
        "tick_key", "ts_ms", *extra_columns
    )
    return replayed(ticks.dropna(subset=["ts_ms"]), "ts_ms", closed=True)
