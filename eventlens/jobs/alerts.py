"""Alert jobs that report users with several consecutive abnormal events.

All jobs read a stream of user events. Duplicate rows count once, and a null flag counts as normal.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.custom.keyed import KeyedProcess
from eventlens.functions.clock import event_micros, micros, truncate_time
from eventlens.functions.columns import union_by_name
from eventlens.operators.cooldown import Cooldown
from eventlens.operators.streaks import (
    DEFAULT_THRESHOLD,
    expiring_streaks,
    reaches_threshold,
    streaks,
)
from eventlens.operators.timeline import RunningAggregate, Scan
from eventlens.sinks.retry import RetryPolicy
from eventlens.sinks.versioned_table import VersionedTable
from eventlens.sources.feeds import filter_feed, read_feed
from eventlens.sources.tables import SCHEMAS
from eventlens.storage import Location, materialize
from eventlens.streaming.progress import KeyDeduplicator, ReplayFilter
from eventlens.streaming.reorder import ReorderBuffer
from eventlens.streaming.run import Delivery, StreamRun
from eventlens.streaming.state import ProcessState, ScanState

# Message templates for the job output and the alarm system, formatted with a user ID and a streak.
# Both translate to "abnormal behaviour detected n times, alarm sent".
ALERT_MESSAGE = "[ALERT] userId=%s 이상행동 %d회 감지! (알람 전송)"
ALARM_NOTICE = "[ALERT SYSTEM] userId=%s, 이상행동 %d회 감지! 알람 전송"

_ALERT_COLUMNS = ("seq", "user_id", "ts", "streak")
_ALERT_SCHEMA = "seq bigint, user_id string, ts timestamp_ntz, streak bigint"
_NOTICE_SCHEMA = (
    "seq bigint, user_id string, streak bigint, alert_id string, notice string"
)


def user_streak_scan() -> Scan:
    """Build a scan that counts consecutive abnormal events per user, in arrival order."""
    return streaks(["user_id"], ["seq"], F.col("is_abnormal"))


class StreakTracker:
    """Tracks each user's streak across micro-batches, which must arrive in ``seq`` order."""

    def __init__(self, run: StreamRun, scan: Scan | None = None) -> None:
        """``scan`` must be :func:`user_streak_scan`, optionally extended with further steps."""
        self._run = run
        self._replays = ReplayFilter(run, "seq")
        self._state = ScanState(run.state("streaks"), scan or user_streak_scan())

    def start_from(self, initial_state: DataFrame, cutover: int) -> None:
        """Bootstrap the streak state from a batch run over all events up to ``cutover``."""
        self._state.start_from(initial_state)
        self._replays.start_after(cutover)

    def advance(self, batch: Delivery) -> DataFrame:
        """Return new events with their ``streak``, and quarantine those with a null ``user_id``."""
        has_user = F.col("user_id").isNotNull()
        null_user_counter = batch.counter(~has_user)
        events = self._replays.fresh_rows(batch)
        self._run.set_aside(
            batch, events.where(~has_user).distinct(), null_user_counter
        )
        return self._state.advance(batch, events.where(has_user))

    def current_streaks(self) -> DataFrame:
        """Return each user's streak from the saved state."""
        return self._state.read().select("user_id", "streak")


def raise_alerts(
    events: DataFrame, run: StreamRun, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Append an alert for each event whose streak is at least ``threshold``."""
    tracker = StreakTracker(run)
    log = run.log("alerts")
    is_alert = reaches_threshold(threshold)
    message = F.format_string(ALERT_MESSAGE, "user_id", "streak").alias("message")

    def process_batch(batch: Delivery) -> None:
        alerts = tracker.advance(batch).where(is_alert)
        log.append(alerts.select(*_ALERT_COLUMNS, message), batch.number)

    run.for_each_delivery(events, process_batch)
    return log.read(f"{_ALERT_SCHEMA}, message string")


def watch_folder(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    checkpoint_path: str,
    threshold: int = DEFAULT_THRESHOLD,
    interval: str | None = None,
) -> DataFrame:
    """Run :func:`raise_alerts` on the Parquet files that arrive in ``source_path``."""
    events = read_feed(
        Location(spark, source_path), SCHEMAS["user_events"], closable=True
    )
    return raise_alerts(
        events, StreamRun.at(spark, output_path, checkpoint_path, interval), threshold
    )


def snapshot_streaks(run: StreamRun) -> DataFrame:
    """Export the streak state from an alert job's checkpoint to a table without reading events."""
    snapshot = VersionedTable(run.output / "streak_snapshot")
    snapshot.replace(StreakTracker(run).current_streaks())
    return snapshot.read()


def start_from_history(history: DataFrame, cutover: int, run: StreamRun) -> None:
    """Bootstrap a new alert job's streak state from historical events up to ``cutover``.

    The history is read once in batch mode and raises no alerts.
    """
    backfill_events = history.where(
        F.col("user_id").isNotNull() & (F.col("seq") <= cutover)
    )
    cutover_snapshot = VersionedTable(run.output / "cutover_streaks")
    cutover_snapshot.replace(user_streak_scan().resume(backfill_events).last_rows())
    StreakTracker(run).start_from(cutover_snapshot.read(), cutover)


class AlertTable:
    """An idempotent sink that simulates an alarm system, upserting alerts by ``alert_id``."""

    def __init__(self, location: Location) -> None:
        self._table = VersionedTable(
            location, ["alert_id"], _NOTICE_SCHEMA, rising="seq"
        )

    def __call__(self, alerts: DataFrame) -> None:
        self._table.upsert(alerts, self._table.next_version())

    def read(self) -> DataFrame:
        """Return the alerts received."""
        return self._table.read()


def deliver_alerts(
    events: DataFrame,
    run: StreamRun,
    sink: Callable[[DataFrame], None],
    threshold: int = DEFAULT_THRESHOLD,
    retry: RetryPolicy = RetryPolicy(),
) -> None:
    """Log each alert exactly once and send it to ``sink`` at least once.

    ``alert_id`` is derived from the event alone, so the sink can deduplicate retries and reruns.
    """
    tracker = StreakTracker(run, user_streak_scan().where(reaches_threshold(threshold)))
    log = run.log("alerts")
    alert_id = F.sha2(F.concat_ws("/", F.col("seq").cast("string"), "user_id"), 256)
    notice = F.format_string(ALARM_NOTICE, "user_id", "streak")

    def process_batch(batch: Delivery) -> None:
        alerts = tracker.advance(batch)
        notifications = alerts.select("seq", "user_id", "streak").withColumns(
            {"alert_id": alert_id, "notice": notice}
        )
        batch.alongside(log.append, notifications, batch.number)
        retry.run(lambda attempt: sink(notifications))

    run.for_each_delivery(events, process_batch)


def damp_alerts(
    events: DataFrame,
    run: StreamRun,
    threshold: int = DEFAULT_THRESHOLD,
    wait: timedelta = timedelta(minutes=1),
) -> DataFrame:
    """Append every alert with a ``sent`` flag, false if the user's cooldown suppresses it."""
    cooldown = Cooldown(wait, _ALERT_SCHEMA)
    log = run.log("alerts")
    cooldown_state = ProcessState(
        run.state("waits"), KeyedProcess(["user_id"], ["ts"], cooldown, time="ts")
    )
    # An alert can only be sent if its timestamp is later than all of the user's previous alerts.
    max_alert_ts = RunningAggregate.max(
        F.when(reaches_threshold(threshold), F.col("ts"))
    ).with_previous("earlier_alert_ts")
    tracker = StreakTracker(
        run,
        user_streak_scan().where(
            reaches_threshold(threshold), newest_alert_ts=max_alert_ts
        ),
    )
    is_stale = F.col("newest_alert_ts").eqNullSafe(F.col("earlier_alert_ts"))

    def process_batch(batch: Delivery) -> None:
        alerts = tracker.advance(batch)
        # Materialize the candidate alerts because they are read several times.
        candidates = alerts.where(~is_stale).select(*_ALERT_COLUMNS)
        flagged_alerts = cooldown_state.advance(
            batch, materialize(candidates, batch.scratch())
        )
        stale_alerts = alerts.where(is_stale).select(
            *_ALERT_COLUMNS, F.lit(False).alias("sent")
        )
        log.append(flagged_alerts.unionByName(stale_alerts), batch.number)

    run.for_each_delivery(events, process_batch)
    return log.read(cooldown.output_schema)


def raise_expiring_alerts(
    events: DataFrame,
    run: StreamRun,
    threshold: int = DEFAULT_THRESHOLD,
    expiry: timedelta = timedelta(minutes=30),
    delay: timedelta = timedelta(seconds=3),
) -> DataFrame:
    """Raise alerts in event-time order, evicting the state of users idle for ``expiry``."""
    scan = expiring_streaks(
        ["user_id"], ["ts", "seq"], F.col("is_abnormal"), "ts", expiry
    )
    log = run.log("alerts")
    event_time = event_micros(events, "ts")
    buffer = ReorderBuffer(run, event_time, delay)
    state = ScanState(run.state("streaks"), scan)

    def process_batch(batch: Delivery) -> None:
        released = buffer.release(batch)
        is_active = (event_time > released.watermark - micros(expiry)) & (
            F.col("streak") > 0
        )
        alerts = state.advance_and_expire(batch, released.rows, is_active).where(
            reaches_threshold(threshold)
        )
        log.append(alerts.select(*_ALERT_COLUMNS), batch.number)

    run.for_each_delivery(
        filter_feed(events, F.col("user_id").isNotNull()), process_batch
    )
    return log.read(_ALERT_SCHEMA)


def keep_dashboard(
    events: DataFrame, run: StreamRun, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Incrementally maintain a table of hourly metrics. Late events update their original hour."""
    count_columns = ("event_count", "abnormal_count", "alert_count", "alerted_users")
    metrics_ddl = ", ".join(f"{name} bigint" for name in (*count_columns, "max_streak"))
    schema = f"hour_start timestamp_ntz, {metrics_ddl}"
    table = VersionedTable(run.output / "dashboard", ["hour_start"], schema)
    tracker = StreakTracker(run)
    deduplicator = KeyDeduplicator(
        run.state("alerted_users"), ["hour_start", "user_id"], rising="hour_start"
    )
    hour_start = truncate_time(events, "ts", timedelta(hours=1))

    def process_batch(batch: Delivery) -> None:
        hourly_events = tracker.advance(batch).withColumn("hour_start", hour_start)
        metrics = hourly_events.groupBy("hour_start").agg(
            F.count("*").alias("event_count"),
            F.count_if("is_abnormal").alias("abnormal_count"),
            F.count_if(reaches_threshold(threshold)).alias("alert_count"),
            F.lit(0).alias("alerted_users"),
            F.max("streak").alias("max_streak"),
        )
        # Count each user only when first seen in an hour, so the distinct count is additive.
        alerts = (
            hourly_events.where(reaches_threshold(threshold))
            .select("hour_start", "user_id")
            .distinct()
        )
        newly_alerted = deduplicator.admit(batch, alerts).drop("user_id")
        sum_exprs = {name: F.sum(name) for name in count_columns}
        changes = union_by_name(
            metrics, newly_alerted.withColumn("alerted_users", F.lit(1))
        )
        table.merge(changes, batch.number, **sum_exprs, max_streak=F.max("max_streak"))

    run.for_each_delivery(events, process_batch)
    return table.read()
