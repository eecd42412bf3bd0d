"""Windowed aggregations over out-of-order streams. Late rows are dropped or update their window."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.clock import TIMESTAMP_NTZ, event_micros, floor_to, micros
from eventlens.functions.numbers import nan_to_null
from eventlens.jobs import ticks as tick_jobs
from eventlens.jobs.price_windows import DISORDER, WINDOW, WINDOW_SCHEMA, total_price
from eventlens.operators.lateness import (
    MAX_EVENT_TIME,
    WINDOW_START,
    running_max_event_time,
    assign_windows,
    delay_sweep,
    filter_late_rows,
)
from eventlens.operators.windows import time_windows
from eventlens.sinks.versioned_table import VersionedTable
from eventlens.streaming.reorder import ReorderBuffer
from eventlens.streaming.run import Delivery, StreamRun
from eventlens.streaming.state import ScanState

_log = logging.getLogger(__name__)

_WINDOW_KEYS = ("name", "window_start", "window_end")
_CANDIDATE_DELAYS = (0, 1, 2, 3, 5, 10, 60, 600)


def sweep_price_delays(
    prices: DataFrame,
    size: timedelta = WINDOW,
    delay_seconds: Sequence[int] = _CANDIDATE_DELAYS,
) -> DataFrame:
    """Count the historical prices that each candidate watermark delay would drop."""
    return delay_sweep(prices, "seq", "ts", size, delay_seconds)


def late_prices(
    prices: DataFrame, size: timedelta = WINDOW, delay: timedelta = DISORDER
) -> DataFrame:
    """Return the historical prices that arrived after their window closed, for reconciliation."""
    return filter_late_rows(prices, "seq", "ts", size, delay)


def total_prices_dropping_late(
    prices: DataFrame,
    run: StreamRun,
    size: timedelta = WINDOW,
    delay: timedelta = DISORDER,
) -> DataFrame:
    """Maintain per-window totals of on-time prices, and count the late rows dropped."""
    schema = (
        f"{WINDOW_SCHEMA}, kept_count bigint, dropped_count bigint, total_price double"
    )
    table = _window_table(run, schema)
    event_time_state = ScanState(
        run.state("clock"), running_max_event_time("seq", "ts")
    )
    is_open = F.col("is_open")
    metrics = {
        "kept_count": is_open.cast("long"),
        "dropped_count": (~is_open).cast("long"),
        "total_price": F.when(is_open, nan_to_null(F.col("price"))),
    }

    def process_batch(batch: Delivery) -> None:
        with_max_time = event_time_state.advance(
            batch, batch.rows.dropna(subset=["ts"])
        )
        windowed = assign_windows(with_max_time, "ts", delay, size).withColumns(
            _window_bound_columns(size) | metrics
        )
        changes = windowed.select(*_WINDOW_KEYS, *metrics)
        table.merge(changes, batch.number, **{name: F.sum(name) for name in metrics})

    run.for_each_delivery(prices, process_batch)
    return table.read()


def total_prices_with_corrections(
    prices: DataFrame, run: StreamRun, size: timedelta = WINDOW
) -> DataFrame:
    """Maintain per-window totals, applying every row regardless of how late it arrives."""
    schema = f"{WINDOW_SCHEMA}, event_count bigint, total_price double"
    table = _window_table(run, schema)
    metrics = {"event_count": F.count("*"), "total_price": total_price()}

    def process_batch(batch: Delivery) -> None:
        changes = time_windows(batch.rows, ["name"], "ts", metrics, size=size)
        table.merge(changes, batch.number, **{name: F.sum(name) for name in metrics})

    run.for_each_delivery(prices, process_batch)
    return table.read()


def count_ticks_dropping_late(
    ticks: DataFrame,
    run: StreamRun,
    size: timedelta = tick_jobs.WINDOW,
    slide: timedelta = tick_jobs.SLIDE,
    delay: timedelta = timedelta(0),
) -> DataFrame:
    """Append each sliding window once, counting the ticks that arrived while it was open.

    Ticks that arrive after all their windows have closed are written to the run's ``missed``
    output, and their count is logged.
    """
    event_time_state = ScanState(
        run.state("clock"), running_max_event_time("seq", "ts_ms")
    )
    event_time = event_micros(ticks, "ts_ms")
    window_buffer = ReorderBuffer(run, event_time, delay)
    log = run.log("windows")
    window_max_time = F.col(WINDOW_START) + (micros(size) - 1)
    last_window_end = floor_to(event_time, slide) + micros(size)
    all_windows_closed = last_window_end <= F.col(MAX_EVENT_TIME) - micros(delay)

    def log_dropped_ticks(dropped_ticks: DataFrame, batch_no: int) -> None:
        run.log("missed").append(dropped_ticks, batch_no)
        if count := dropped_ticks.count():
            _log.warning(
                "%d ticks of delivery %d missed all their windows", count, batch_no
            )

    def process_batch(batch: Delivery) -> None:
        with_max_time = event_time_state.advance(
            batch, batch.rows.dropna(subset=["ts_ms"])
        )
        batch.alongside(
            log_dropped_ticks, with_max_time.where(all_windows_closed), batch.number
        )
        partial_counts = (
            assign_windows(with_max_time, "ts_ms", delay, size, slide)
            .where("is_open")
            .groupBy("tick_key", WINDOW_START)
            .agg(F.count("*").alias("ticks"))
        )
        closed_windows = window_buffer.release(
            batch, partial_counts, due=window_max_time
        )
        windows = closed_windows.rows.withColumns(_window_bound_columns(size)).groupBy(
            "tick_key", *_window_bound_columns(size)
        )
        log.append(windows.agg(F.sum("ticks").alias("tick_count")), batch.number)

    run.for_each_delivery(ticks, process_batch)
    return log.read(
        "tick_key string, window_start timestamp_ntz, window_end timestamp_ntz, tick_count bigint"
    )


def count_dropped_ticks(run: StreamRun) -> int:
    """Return how many ticks :func:`count_ticks_dropping_late` dropped from all their windows."""
    return run.log("missed").read("seq bigint").count()


def _window_table(run: StreamRun, schema: str) -> VersionedTable:
    return VersionedTable(
        run.output / "window_totals", _WINDOW_KEYS, schema, rising="window_start"
    )


def _window_bound_columns(size: timedelta) -> dict[str, Column]:
    return {
        "window_start": TIMESTAMP_NTZ.from_micros(F.col(WINDOW_START)),
        "window_end": TIMESTAMP_NTZ.from_micros(F.col(WINDOW_START) + micros(size)),
    }
