"""Count probe ticks per key in millisecond-scale windows.

Functions that take ``ticks`` without a ``run`` support both batch and streaming DataFrames. The
``write_`` functions write a stream's window aggregates to text files in JSON Lines format.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.custom.windows import KeyedWindow, SessionLogic
from eventlens.formats.lines import from_json_lines, to_json_lines
from eventlens.operators.windows import session_windows, time_windows
from eventlens.streaming.run import StreamRun

WINDOW = timedelta(milliseconds=5)
SLIDE = timedelta(milliseconds=2)


def window_counts(
    ticks: DataFrame, size: timedelta = WINDOW, slide: timedelta | None = None
) -> DataFrame:
    """Count ticks per key in tumbling windows, or in sliding windows if ``slide`` is set."""
    aggregations = {"tick_count": F.count("*")}
    return time_windows(
        ticks, ["tick_key"], "ts_ms", aggregations, size=size, slide=slide
    )


def session_counts(ticks: DataFrame, gap: timedelta | None = None) -> DataFrame:
    """Count ticks per key in session windows, using each tick's ``gap_ms`` if ``gap`` is None."""
    timeout = F.col("gap_ms").cast("long") * 1000 if gap is None else gap
    aggregations = {"tick_count": F.count("*")}
    return session_windows(
        ticks, ["tick_key"], "ts_ms", aggregations, gap=timeout, tie_break=["seq"]
    )


def write_window_counts(
    ticks: DataFrame,
    run: StreamRun,
    size: timedelta = WINDOW,
    slide: timedelta | None = None,
) -> DataFrame:
    """Write each key's tick count per tumbling or sliding window."""
    return _write_lines(window_counts(ticks, size, slide), run)


def write_session_counts(
    ticks: DataFrame, run: StreamRun, gap: timedelta | None = None
) -> DataFrame:
    """Write each key's tick count per session window, using a fixed or per-tick gap."""
    return _write_lines(session_counts(ticks, gap), run)


def rhythm(session: KeyedWindow, rows: tuple) -> Iterable[tuple]:
    """Yield a session's tick count and median interval between ticks (None for a single tick)."""
    deltas = np.sort(rows.ts_ms[1:] - rows.ts_ms[:-1])
    mid = deltas.size // 2
    yield deltas.size + 1, (deltas[mid] + deltas[-mid - 1]) / 2 if deltas.size else None


def session_interval_stats(ticks: DataFrame, gap: timedelta = WINDOW) -> DataFrame:
    """Compute each session's tick count and median tick interval with :func:`rhythm`."""
    schema = "tick_count bigint, median_step_ms double"
    return SessionLogic(["tick_key"], "ts_ms", gap, [], rhythm, schema)(ticks)


def store_session_rhythms(
    ticks: DataFrame, run: StreamRun, gap: timedelta = WINDOW
) -> DataFrame:
    """Append each session's tick count and median tick interval when the session closes."""
    return run.append_to_files(session_interval_stats(ticks, gap), "sessions")


def _write_lines(windows: DataFrame, run: StreamRun) -> DataFrame:
    lines = run.append_to_files(to_json_lines(windows), "windows", "text")
    return from_json_lines(lines, windows.schema)
