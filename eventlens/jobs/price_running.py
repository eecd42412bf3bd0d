"""Running aggregates over price events: totals with a TTL, timers, trailing maxima and folds.

Each transformation is defined once, as a callable that accepts a batch DataFrame. The ``store_``
functions apply the same object to a stream.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from time import time_ns

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.custom.keyed import KeyedProcess
from eventlens.custom.logic import LinearFold, RollingFold
from eventlens.functions.clock import TIMESTAMP_NTZ, event_micros, micros
from eventlens.functions.numbers import nan_to_null
from eventlens.jobs.price_windows import DISORDER, filter_finite_prices
from eventlens.operators.running import expiring_totals, running_totals, trailing
from eventlens.operators.timeline import RunningAggregate, Scan
from eventlens.operators.timers import DelayedSum
from eventlens.sinks.declared_table import DeclaredTable
from eventlens.streaming.progress import DeliveryMetadataStore
from eventlens.streaming.reorder import ReorderBuffer
from eventlens.streaming.run import Delivery, StreamRun
from eventlens.streaming.state import ProcessState, ScanState

TTL = timedelta(seconds=1)
TIMER_DELAY = timedelta(seconds=2)

# Computes a name's next value from its previous value (initially None) and the current record.
FoldRule = Callable[[float | None, tuple], float]

_FOLD_SCHEMA = "seq bigint, name string, smoothed double"


def expiring_sums(prices: DataFrame, ttl: timedelta = TTL) -> DataFrame:
    """Compute batch running totals per name, resetting after ``ttl`` of event-time inactivity."""
    sums = _expiring_scan(ttl)(prices.dropna(subset=["ts"]))
    return sums.select("seq", "name", "ts", "running_sum")


def store_expiring_sums(
    prices: DataFrame,
    run: StreamRun,
    ttl: timedelta = TTL,
    delay: timedelta = timedelta(0),
) -> DataFrame:
    """Append each row's running total, evicting the state of names that are idle for ``ttl``."""
    state = ScanState(run.state("totals"), _expiring_scan(ttl))
    event_time = event_micros(prices, "ts")
    buffer = ReorderBuffer(run, event_time, delay)
    log = run.log("totals")

    def process_batch(delivery: Delivery) -> None:
        released = buffer.release(delivery)
        sums = state.advance_and_expire(
            delivery, released.rows, event_time > released.watermark - micros(ttl)
        )
        log.append(sums.select("seq", "name", "ts", "running_sum"), delivery.number)

    run.for_each_delivery(prices, process_batch)
    return log.read("seq bigint, name string, ts timestamp_ntz, running_sum double")


def store_wall_clock_sums(
    prices: DataFrame, run: StreamRun, ttl: timedelta = TTL
) -> DataFrame:
    """Append running totals in arrival order, with a processing-time ``ttl`` on each name's state.

    A name is active from ``processed_at``, the start of its micro-batch, until that batch ends.
    Both times are persisted, so a batch that is retried after a failure expires the same totals.
    """
    scan = running_totals(
        ["name"], ["seq"], running_sum=RunningAggregate.sum(_amount())
    )
    state = ScanState(run.state("totals"), scan)
    log = run.log("totals")
    metadata_store = DeliveryMetadataStore(run.state("recent"))
    now = TIMESTAMP_NTZ.from_micros(F.unix_micros(F.current_timestamp()))
    processing_time = TIMESTAMP_NTZ.to_micros(F.col("processed_at"))

    def process_batch(delivery: Delivery) -> None:
        (batch_start,) = delivery.measure(F.max(processing_time))
        if batch_start is None:
            return
        intervals = metadata_store.before(delivery.number, default=[])
        unexpired = [
            (start, end) for start, end in intervals if batch_start - end < micros(ttl)
        ]
        is_active = processing_time >= (unexpired[0][0] if unexpired else batch_start)
        sums = state.expire_and_advance(delivery, delivery.rows, is_active)
        log.append(
            sums.select("seq", "name", "processed_at", "running_sum"), delivery.number
        )
        delivery.await_side_writes()
        metadata_store.save(
            delivery.number, [*unexpired, (batch_start, time_ns() // 1000)]
        )

    run.for_each_delivery(prices.withColumn("processed_at", now), process_batch)
    return log.read(
        "seq bigint, name string, processed_at timestamp_ntz, running_sum double"
    )


def timer_sums(after: timedelta = TIMER_DELAY) -> DelayedSum:
    """Build an operator that emits a name's total at a fixed delay after each of its rows."""
    return DelayedSum(["name"], "ts", TIMESTAMP_NTZ, after, _amount(), "total_price")


def store_timer_sums(
    prices: DataFrame,
    run: StreamRun,
    after: timedelta = TIMER_DELAY,
    delay: timedelta = timedelta(seconds=2),
) -> DataFrame:
    """Append each timer's total once the watermark has passed the timer."""
    timers = timer_sums(after)
    buffer = ReorderBuffer(run, event_micros(prices, "ts"), delay)
    state = ScanState(run.state("totals"), timers.scan)
    log = run.log("timers")

    def process_batch(delivery: Delivery) -> None:
        released = buffer.release(delivery, timers.schedule(delivery.rows), timers.due)
        log.append(
            state.advance(delivery, timers.instants(released.rows)), delivery.number
        )

    run.for_each_delivery(prices, process_batch)
    return log.read("name string, timer_ts timestamp_ntz, total_price double")


def trailing_maxima(prices: DataFrame, preceding: int = 2) -> DataFrame:
    """Compute the max price over each stored row and its name's ``preceding`` rows by time."""
    maxima = _trailing_scan(preceding)(prices.dropna(subset=["ts"]))
    return maxima.select("seq", "name", "ts", "max_price")


def store_trailing_maxima(
    prices: DataFrame, run: StreamRun, preceding: int = 2, delay: timedelta = DISORDER
) -> DataFrame:
    """Reorder rows by event time and append their trailing maxima to a declared table."""
    schema = "seq bigint, name string, ts timestamp_ntz, max_price double"
    table = DeclaredTable(run.output, "trailing_maxima", schema)
    state = ScanState(run.state("last_rows"), _trailing_scan(preceding))
    buffer = ReorderBuffer(run, event_micros(prices, "ts"), delay)

    def process_batch(delivery: Delivery) -> None:
        maxima = state.advance(delivery, buffer.release(delivery).rows)
        table.insert_once(maxima.select(*table.schema.names), delivery.number)

    run.for_each_delivery(prices, process_batch)
    return table.read()


def smooth_price(previous: float | None, record: tuple) -> float:
    """Apply one step of exponential smoothing, with a smoothing factor of 0.2."""
    return record.price if previous is None else 0.8 * previous + 0.2 * record.price


def price_fold(rule: FoldRule, decay: float | None = None) -> RollingFold:
    """Build a fold from ``rule``. For a linear rule, pass ``decay`` so hot keys can be split."""
    if decay is None:
        return RollingFold(rule, ["seq", "name"], _FOLD_SCHEMA)
    return LinearFold(rule, decay, ["seq", "name"], _FOLD_SCHEMA)


SMOOTHING = price_fold(smooth_price, decay=0.8)


def fold_prices(prices: DataFrame, fold: RollingFold = SMOOTHING) -> DataFrame:
    """Fold each name's stored finite prices in arrival order, returning all intermediate values."""
    return KeyedProcess(["name"], ["seq"], fold)(filter_finite_prices(prices))


def store_folded_prices(
    prices: DataFrame, run: StreamRun, fold: RollingFold = SMOOTHING
) -> DataFrame:
    """Fold each name's finite prices as they arrive, and append all intermediate values."""
    state = ProcessState(run.state("folds"), KeyedProcess(["name"], ["seq"], fold))
    log = run.log("folds")

    def process_batch(delivery: Delivery) -> None:
        log.append(state.advance(delivery, delivery.rows), delivery.number)

    run.for_each_delivery(filter_finite_prices(prices), process_batch)
    return log.read(_FOLD_SCHEMA)


def _amount() -> Column:
    return F.coalesce(nan_to_null(F.col("price")), F.lit(0.0))


def _expiring_scan(ttl: timedelta) -> Scan:
    return expiring_totals(
        ["name"], ["ts", "seq"], "ts", ttl, running_sum=RunningAggregate.sum(_amount())
    )


def _trailing_scan(preceding: int) -> Scan:
    return trailing(
        ["name"], ["ts", "seq"], preceding, max_price=F.max(nan_to_null(F.col("price")))
    )
