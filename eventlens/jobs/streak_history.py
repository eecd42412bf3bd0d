"""Batch jobs that analyze streaks in historical user events.

Rows are deduplicated, rows without a user are skipped, and a null ``is_abnormal`` counts as false.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.clock import micros
from eventlens.functions.columns import skew_join_aggregate
from eventlens.functions.numbers import is_true
from eventlens.jobs.alerts import user_streak_scan
from eventlens.operators.ranking import top_n_per_group
from eventlens.operators.running import IDLE_MICROS, with_idle_time
from eventlens.operators.streaks import DEFAULT_THRESHOLD, reaches_threshold, streaks
from eventlens.operators.timeline import RunningAggregate, Timeline
from eventlens.sinks.delivery_log import DeliveryLog
from eventlens.storage import Location
from eventlens.streaming.run import Delivery
from eventlens.streaming.state import ScanState


def select_known_user_events(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the streak input columns and ``extra_columns`` from events with a non-null user."""
    user_events = events.where(F.col("user_id").isNotNull())
    return user_events.select("seq", "user_id", "is_abnormal", *extra_columns)


def backfill_alerts(
    events: DataFrame, output: Location, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Recompute all alerts into the Parquet table ``alerts_by_day`` in ``output``.

    A rerun replaces the table only after the new one is fully written. The previous table is kept
    in ``_superseded``, which Spark's readers ignore.
    """
    alerts = user_streak_scan()(select_known_user_events(events, "ts")).where(
        reaches_threshold(threshold)
    )
    alert_date = F.col("ts").cast("date").alias("alert_date")
    output_df = alerts.select("seq", "user_id", "ts", "streak", alert_date)
    writer = output_df.hint("rebalance", "alert_date").write.partitionBy("alert_date")
    table = output.supersede(
        "alerts_by_day", lambda target: writer.parquet(target.path)
    )
    return output.spark.read.schema(output_df.schema).parquet(table.path)


def episodes(events: DataFrame, min_length: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Aggregate each streak of at least ``min_length`` abnormal events into one episode."""
    is_abnormal = is_true(F.col("is_abnormal"))
    timeline = Timeline.of(
        select_known_user_events(events, "ts"), ["user_id"], ["seq"], merge_copies=True
    )
    running_counts = timeline.running(
        normal_count=RunningAggregate.count(~is_abnormal)
    ).new_rows()
    # A streak and the normal event that ends it have the same number of preceding normal events.
    streak_id = F.col("normal_count") - (~is_abnormal).cast("long")
    abnormal_seq = F.when(is_abnormal, F.col("seq"))
    abnormal_ts = F.when(is_abnormal, F.col("ts"))
    streaks_df = running_counts.groupBy("user_id", streak_id.alias("run_no")).agg(
        F.min(abnormal_seq).alias("first_seq"),
        F.max(abnormal_seq).alias("last_seq"),
        F.count(abnormal_seq).alias("event_count"),
        F.min(abnormal_ts).alias("started_at"),
        F.max(abnormal_ts).alias("ended_at"),
        F.max(F.when(~is_abnormal, F.col("seq"))).alias("closed_by_seq"),
    )
    return streaks_df.where(F.col("event_count") >= min_length).drop("run_no")


def threshold_sweep(
    events: DataFrame, thresholds: Sequence[int] = range(1, 11)
) -> DataFrame:
    """Count the alerts, episodes and alerted users for each threshold in a single pass."""
    # Streaks above the highest threshold are equivalent, so cap them to limit the rows per user.
    capped_streak = F.least("streak", F.lit(max(thresholds) + 1)).alias("streak")
    streak_counts = (
        user_streak_scan()(select_known_user_events(events))
        .groupBy("user_id", capped_streak)
        .count()
    )
    metrics = []
    for threshold in thresholds:
        # Every episode, and so every alerted user, has a row whose streak equals the threshold.
        at_threshold = F.col("streak") == threshold
        alert_count, episode_count = (
            F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))
            for condition in (reaches_threshold(threshold), at_threshold)
        )
        metrics.append(
            F.struct(
                F.lit(threshold).alias("threshold"),
                alert_count.alias("alert_count"),
                episode_count.alias("episode_count"),
                F.count_if(at_threshold).alias("user_count"),
            )
        )
    return streak_counts.agg(F.array(*metrics).alias("outcomes")).select(
        F.inline("outcomes")
    )


def most_alerted_users(
    events: DataFrame, count: int = 10, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return each day's top ``count`` users by alert count, ignoring alerts without a timestamp."""
    alerts = user_streak_scan()(select_known_user_events(events, "ts")).where(
        reaches_threshold(threshold)
    )
    daily_counts = (
        alerts.where(F.col("ts").isNotNull())
        .groupBy(F.col("ts").cast("date").alias("alert_date"), "user_id")
        .agg(F.count("*").alias("alert_count"), F.max("streak").alias("max_streak"))
    )
    top_users = top_n_per_group(
        daily_counts, ["alert_date"], [F.desc("alert_count"), "user_id"], count
    )
    return top_users.select(
        "alert_date", "place", "user_id", "alert_count", "max_streak"
    )


def order_dependent_alerts(
    events: DataFrame, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return events that trigger an alert in arrival order or event-time order, but not both.

    These are the false positives and false negatives that late events cause in a job that does not
    wait for them. Events without a timestamp are excluded from both orderings.
    """
    timestamped_df = select_known_user_events(events, "ts").where(
        F.col("ts").isNotNull()
    )
    arrival_alerts = user_streak_scan()(timestamped_df).where(
        reaches_threshold(threshold)
    )
    event_time_streaks = streaks(["user_id"], ["ts", "seq"], F.col("is_abnormal"))(
        timestamped_df
    )
    alerts = arrival_alerts.withColumn("alert_order", F.lit("arrival")).unionByName(
        event_time_streaks.where(reaches_threshold(threshold)).withColumn(
            "alert_order", F.lit("event_time")
        )
    )
    alerts_by_event = alerts.groupBy("seq", "user_id", "ts").agg(
        F.count("*").alias("orders"),
        F.max("alert_order").alias("alert_order"),
        F.max("streak").alias("streak"),
    )
    return alerts_by_event.where(F.col("orders") == 1).drop("orders")


def visit_streaks(
    events: DataFrame, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize user events on inactivity longer than ``gap``, and compute per-session metrics."""
    timestamped_df = select_known_user_events(events, "ts").where(
        F.col("ts").isNotNull()
    )
    is_abnormal = is_true(F.col("is_abnormal"))
    is_session_start = F.coalesce(F.col(IDLE_MICROS) > micros(gap), F.lit(True))
    gap_interval = F.make_dt_interval(secs=F.lit(gap.total_seconds()))
    timeline = Timeline.of(
        timestamped_df, ["user_id"], ["ts", "seq"], merge_copies=True
    )
    sessionized = with_idle_time(timeline, "ts").running(
        session_start=RunningAggregate.max(F.when(is_session_start, F.col("ts"))),
        streak=RunningAggregate.count(
            is_abnormal, restart=is_session_start | ~is_abnormal
        ),
    )
    return (
        sessionized.new_rows()
        .groupBy("user_id", "session_start")
        .agg(
            (F.max("ts") + gap_interval).alias("session_end"),
            F.count("*").alias("event_count"),
            F.count_if(is_abnormal).alias("abnormal_count"),
            F.max("streak").alias("longest_streak"),
        )
    )


class UserTotals:
    """A table of per-user streak and alert totals, updated incrementally by periodic batch runs."""

    def __init__(self, folder: Location, threshold: int = DEFAULT_THRESHOLD) -> None:
        def add_running_totals(timeline: Timeline) -> Timeline:
            return timeline.running(
                longest_streak=RunningAggregate.max(F.col("streak")),
                event_count=RunningAggregate.count(),
                alert_count=RunningAggregate.count(reaches_threshold(threshold)),
            )

        self._users = ScanState(
            folder / "totals", user_streak_scan().then(add_running_totals)
        )
        self.replays = DeliveryLog(folder / "replays")

    def merge(self, events: DataFrame) -> None:
        """Merge the next batch, reading only that batch and the totals table.

        An event is merged if its ``seq`` is greater than the last one merged for its user. Replayed
        and late events are written to ``replays`` and do not affect the totals.
        """
        last_batch_id = self._users.last_delivery()
        seq = F.col("seq")
        max_merged_seq = (
            self.read().agg(F.max("last_seq")).first()[0] if last_batch_id else None
        )
        with Delivery(select_known_user_events(events), last_batch_id + 1) as batch:
            new_df, (min_seq,) = batch.rows, batch.measure(F.min(seq))
            if None not in (min_seq, max_merged_seq) and min_seq <= max_merged_seq:
                last_seq_by_user = self.read().select("user_id", "last_seq")
                joined_df = skew_join_aggregate(
                    batch.rows, last_seq_by_user, "user_id", "left"
                )
                is_stale = is_true(seq <= F.col("last_seq"))
                self.replays.append(
                    joined_df.where(is_stale).drop("last_seq"), batch.number
                )
                new_df = joined_df.where(~is_stale).select(*batch.rows.columns)
            self._users.advance(batch, new_df)

    def read(self) -> DataFrame:
        """Return one row per user."""
        metric_columns = ("streak", "longest_streak", "event_count", "alert_count")
        return self._users.read().select(
            "user_id", *metric_columns, F.col("seq").alias("last_seq")
        )


def merge_user_totals(
    events: DataFrame, output: Location, threshold: int = DEFAULT_THRESHOLD
) -> None:
    """Merge the next batch of events into the table of per-user streak and alert totals."""
    UserTotals(output, threshold).merge(events)
