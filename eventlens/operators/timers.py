"""Running totals emitted a fixed delay after each event.

Each timer is an extra row on the key's timeline, timestamped with its firing time. Batch and
streaming then need only a running sum; in streaming, timer rows wait for the watermark.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.clock import TimeConverter, micros
from eventlens.operators.timeline import RunningAggregate, Scan, Timeline

_TIMESTAMP = "_at"
_AMOUNT = "_amount"
_IS_TIMER = "_fires"


@dataclass(frozen=True)
class DelayedSum:
    """Set a timer ``delay`` after each event and emit the key's running sum when it fires.

    Identical timers are deduplicated. The output has the keys, ``timer_ts`` and the sum as ``name``.
    """

    keys: Sequence[str]
    time: str
    clock: TimeConverter
    delay: timedelta
    value: Column
    name: str = "total"

    def __call__(self, events: DataFrame) -> DataFrame:
        return self.scan(self.instants(self.schedule(events)))

    @property
    def due(self) -> Column:
        """The effective time of a scheduled row, in epoch microseconds."""
        return F.col(_TIMESTAMP)

    def schedule(self, events: DataFrame) -> DataFrame:
        """Explode each event with a non-null timestamp into a value row and a timer row."""
        event_time = self.clock.to_micros(F.col(self.time))
        valid_df = events.where(F.col(self.time).isNotNull())
        exploded_df = valid_df.withColumn(_IS_TIMER, F.explode(F.lit([False, True])))
        return exploded_df.select(
            *self.keys,
            (
                event_time + F.when(F.col(_IS_TIMER), micros(self.delay)).otherwise(0)
            ).alias(_TIMESTAMP),
            F.coalesce(F.when(~F.col(_IS_TIMER), self.value), F.lit(0)).alias(_AMOUNT),
            _IS_TIMER,
        )

    def instants(self, scheduled_df: DataFrame) -> DataFrame:
        """Aggregate by key and timestamp, so a timer includes values at its exact firing time."""
        grouped = scheduled_df.groupBy(*self.keys, _TIMESTAMP)
        return grouped.agg(
            F.sum(_AMOUNT).alias(_AMOUNT), F.max(_IS_TIMER).alias(_IS_TIMER)
        )

    @property
    def scan(self) -> Scan:
        """The running sum over :meth:`instants`, emitted whenever a timer fires."""

        def add_running_sum(timeline: Timeline) -> Timeline:
            return timeline.running(**{self.name: RunningAggregate.sum(F.col(_AMOUNT))})

        def select_timer_rows(df: DataFrame) -> DataFrame:
            timer_ts = self.clock.from_micros(self.due).alias("timer_ts")
            return df.where(_IS_TIMER).select(*self.keys, timer_ts, self.name)

        return Scan(self.keys, [_TIMESTAMP], add_running_sum, select_timer_rows)
