"""Streaks: counts of consecutive abnormal events per key."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.clock import micros
from eventlens.functions.numbers import is_true
from eventlens.operators.running import IDLE_MICROS, with_idle_time
from eventlens.operators.timeline import COPIES, RunningAggregate, Scan, Timeline
from eventlens.session import shuffle_partitions

DEFAULT_THRESHOLD = 3

_ABNORMAL = "_abnormal"
_CHUNK_START = "_chunk_start"
_CHUNK_LENGTH = 10_000


def streaks(keys: Sequence[str], order: Sequence[str], abnormal: Column) -> Scan:
    """Add ``streak``, which increments on an abnormal event and resets to 0 on a normal one.

    A null flag is treated as normal, and exact duplicate rows count once.
    """
    is_abnormal = is_true(abnormal)

    def apply_steps(timeline: Timeline) -> Timeline:
        return timeline.running_between_breaks(
            streak=RunningAggregate.count(is_abnormal, restart=~is_abnormal)
        )

    return Scan(keys, order, apply_steps, merge_copies=True, breaks=~is_abnormal)


def expiring_streaks(
    keys: Sequence[str],
    order: Sequence[str],
    abnormal: Column,
    time_col: str,
    ttl: timedelta,
) -> Scan:
    """Like :func:`streaks`, but reset when a key has been idle for at least ``ttl``."""
    is_abnormal = is_true(abnormal)
    streak = RunningAggregate.count(
        is_abnormal, restart=~is_abnormal | (F.col(IDLE_MICROS) >= micros(ttl))
    )

    def apply_steps(timeline: Timeline) -> Timeline:
        return with_idle_time(timeline, time_col).running_between_breaks(streak=streak)

    def finalize(df: DataFrame) -> DataFrame:
        return df.drop(IDLE_MICROS)

    return Scan(
        keys, order, apply_steps, finalize, merge_copies=True, breaks=~is_abnormal
    )


def reaches_threshold(threshold: int) -> Column:
    """Return whether an event's streak triggers an alert. An alert does not reset the streak."""
    if threshold < 1:
        raise ValueError(f"the threshold must be at least 1, not {threshold}")
    return F.col("streak") >= threshold


def streak_alerts(
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    abnormal: Column,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the events of any log whose abnormal streak is at least ``threshold``.

    Every row counts, including duplicates. On ties in ``order``, normal rows sort first.
    """
    is_abnormal = F.col(_ABNORMAL)
    copy_count = F.col(COPIES)
    # Duplicates cannot be split by sort order, so window over one weighted row and explode it later.
    timeline = Timeline.of(
        events.withColumn(_ABNORMAL, is_true(abnormal)),
        keys,
        [*order, _ABNORMAL],
        merge_copies=True,
        breaks=~is_abnormal,
    )
    weighted_streaks = timeline.running_between_breaks(
        streak=RunningAggregate.count(is_abnormal, ~is_abnormal, weight=copy_count)
    )
    alerts = weighted_streaks.new_rows().where(reaches_threshold(threshold))

    first_streak = F.greatest(F.col("streak") - copy_count + 1, F.lit(threshold))
    last_streak = F.col("streak")
    chunk_starts = F.sequence(first_streak, last_streak, F.lit(_CHUNK_LENGTH))
    chunks = alerts.withColumn(_CHUNK_START, F.explode(chunk_starts))
    if timeline.slicing and timeline.slicing.has_large_ties:
        chunks = chunks.repartition(shuffle_partitions(events.sparkSession))
    streak_values = F.sequence(
        _CHUNK_START, F.least(F.col(_CHUNK_START) + (_CHUNK_LENGTH - 1), last_streak)
    )
    return chunks.select(*events.columns, F.explode(streak_values).alias("streak"))
