"""Queries that raise streak alerts on a stream of user events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.jobs import alerts
from eventlens.jobs.recovery_drill import run_recovery_drill
from eventlens.plans.shared_sql import USER_STREAKS
from eventlens.sources.replay import replayed
from eventlens.sources.tables import read_table
from eventlens.streaming.run import StreamRun


def streak_alerts_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Alert on each consecutive abnormal event for a user, starting with the third."""
    with replayed(read_table(spark, sf_dir, "user_events"), "seq") as events:
        return alerts.raise_alerts(events, StreamRun.in_scratch(spark))


STREAK_ALERTS_SQL = f"""
WITH {USER_STREAKS}
SELECT seq, user_id, ts, streak,
    '[ALERT] userId=' || user_id || ' 이상행동 ' || streak || '회 감지! (알람 전송)' AS message
FROM streaks WHERE streak >= 3
"""


def streak_alerts_resumed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop, crash and restart the alert job to show that no alert is lost or duplicated."""
    return run_recovery_drill(
        read_table(spark, sf_dir, "user_events"), StreamRun.in_scratch(spark)
    )


def alert_delivery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deliver each alert to a sink with a deterministic id and return the sink's contents."""
    run = StreamRun.in_scratch(spark)
    sink = alerts.AlertTable(run.output / "alarm_system")
    with replayed(read_table(spark, sf_dir, "user_events"), "seq") as events:
        alerts.deliver_alerts(events, run, sink)
    return sink.read()


DELIVERED_ALERTS_SQL = f"""
WITH {USER_STREAKS}
SELECT seq, user_id, streak, sha256(seq || '/' || user_id) AS alert_id,
    '[ALERT SYSTEM] userId=' || user_id || ', 이상행동 ' || streak || '회 감지! 알람 전송' AS notice
FROM streaks WHERE streak >= 3
"""


def streak_state_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the alert job to completion and return each user's streak from the saved state."""
    run = StreamRun.in_scratch(spark)
    with replayed(read_table(spark, sf_dir, "user_events"), "seq") as events:
        alerts.raise_alerts(events, run)
    return alerts.snapshot_streaks(run)


CURRENT_STREAKS_SQL = f"""
WITH {USER_STREAKS}
SELECT user_id, arg_max(streak, seq) AS streak FROM streaks GROUP BY user_id
"""


def streak_alerts_warm_start(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bootstrap state from the lower half of the seq range, then stream the remaining events."""
    events = read_table(spark, sf_dir, "user_events")
    run = StreamRun.in_scratch(spark)
    min_seq, max_seq = events.agg(F.min("seq"), F.max("seq")).first()
    cutover = 0 if min_seq is None else (min_seq + max_seq) // 2
    alerts.start_from_history(events, cutover, run)
    with replayed(events.where(F.col("seq") > cutover), "seq") as live_events:
        return alerts.raise_alerts(live_events, run).select("seq", "user_id", "streak")


ALERTS_AFTER_CUTOVER_SQL = f"""
WITH {USER_STREAKS}
SELECT seq, user_id, streak FROM streaks
WHERE streak >= 3 AND 2 * seq::HUGEINT > (SELECT min(seq)::HUGEINT + max(seq) FROM user_events)
"""


def streak_alerts_cooldown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag alerts as sent or suppressed, with a one-minute per-user cooldown after each send."""
    with replayed(read_table(spark, sf_dir, "user_events"), "seq") as events:
        return alerts.damp_alerts(events, StreamRun.in_scratch(spark))


def streak_alerts_idle_expiry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raise alerts in event-time order, expiring a streak after 30 minutes of inactivity."""
    with replayed(
        read_table(spark, sf_dir, "user_events"), "ts", closed=True
    ) as events:
        return alerts.raise_expiring_alerts(events, StreamRun.in_scratch(spark))


EXPIRING_ALERTS_SQL = f"""
WITH {USER_STREAKS},
pauses AS (
    SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY user_id ORDER BY ts, seq) AS idle
    FROM known WHERE ts IS NOT NULL
),
spells AS (
    SELECT *, count(*) FILTER (NOT abnormal OR idle >= 1800000000)
        OVER (PARTITION BY user_id ORDER BY ts, seq) AS spell
    FROM pauses
)
SELECT seq, user_id, ts,
    count(*) FILTER (abnormal) OVER (PARTITION BY user_id, spell ORDER BY ts, seq) AS streak
FROM spells QUALIFY streak >= 3
"""


def alerts_hourly_dashboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain hourly metrics for events, alerts and alerted users."""
    with replayed(read_table(spark, sf_dir, "user_events"), "seq") as events:
        return alerts.keep_dashboard(events, StreamRun.in_scratch(spark))


HOURLY_ALERT_METRICS_SQL = f"""
WITH {USER_STREAKS}
SELECT date_trunc('hour', ts) AS hour_start,
    count(*) AS event_count,
    count(*) FILTER (abnormal) AS abnormal_count,
    count(*) FILTER (streak >= 3) AS alert_count,
    count(DISTINCT user_id) FILTER (streak >= 3) AS alerted_users,
    max(streak) AS max_streak
FROM streaks GROUP BY hour_start
"""
