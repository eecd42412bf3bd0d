"""Watermark-based buffering for processing out-of-order rows in event-time order."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.clock import MAX_TIME_MICROS, micros
from eventlens.functions.columns import union_by_name
from eventlens.sinks.versioned_table import VersionedTable
from eventlens.streaming.progress import DeliveryMetadataStore
from eventlens.streaming.run import Delivery, StreamRun


@dataclass(frozen=True)
class ReleasedBatch:
    """Released rows and the watermark (their exclusive upper bound) in epoch microseconds."""

    rows: DataFrame
    watermark: int


class ReorderBuffer:
    """Releases each row once, in the first delivery whose watermark has passed it.

    The watermark is the maximum ``time`` seen, in epoch microseconds, minus ``delay``. The buffer
    is flushed at end of input. Rows that arrive behind the watermark are written to the run's
    ``late`` output.
    """

    def __init__(self, run: StreamRun, time: Column, delay: timedelta) -> None:
        self._time = time
        self._delay = micros(delay)
        self._watermarks = DeliveryMetadataStore(run.state("watermark"))
        self._waiting = VersionedTable(run.state("waiting"))
        self._late = run.log("late")

    def release(
        self, delivery: Delivery, df: DataFrame | None = None, due: Column | None = None
    ) -> ReleasedBatch:
        """Buffer the delivery's rows, or a ``df`` derived from them, and return the rows now due.

        A row is due once the watermark passes its event time, or the later ``due`` time if given.
        Rows where that time is null are dropped.
        """
        df = delivery.rows if df is None else df
        due = self._time if due is None else due
        prev_watermark = self._watermarks.before(
            delivery.number, default=-MAX_TIME_MICROS
        )
        min_time, max_time = delivery.measure(F.min(self._time), F.max(self._time))

        watermark = (
            prev_watermark
            if max_time is None
            else max(prev_watermark, max_time - self._delay)
        )
        if delivery.is_last:
            watermark = MAX_TIME_MICROS
        self._watermarks.save(delivery.number, watermark)
        if min_time is not None and min_time < prev_watermark:
            delivery.alongside(
                self._late.append, df.where(due < prev_watermark), delivery.number
            )

        buffered = self._waiting.read_before(delivery.number)
        if not self._waiting.is_small(before=delivery.number):
            delivery.held_over = buffered.count()
        pending = union_by_name(df.where(due >= prev_watermark), buffered)
        delivery.alongside(
            self._waiting.replace, pending.where(due >= watermark), delivery.number
        )
        return ReleasedBatch(pending.where(due < watermark), watermark)
