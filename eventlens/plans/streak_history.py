"""Batch queries on streaks in historical events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.jobs import streak_history
from eventlens.operators.streaks import streak_alerts
from eventlens.plans.shared_sql import USER_STREAKS
from eventlens.sources.replay import in_batches
from eventlens.sources.tables import read_table
from eventlens.storage import scratch_folder


def events_error_streak_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Alert on three or more consecutive errors per user in a generic event log."""
    events = read_table(spark, sf_dir, "events").dropna(subset=["user_id", "ts"])
    is_error = F.col("event_type") == "error"
    alerts = streak_alerts(
        events, ["user_id"], ["ts", "event_id"], is_error, threshold=3
    )
    return alerts.select("user_id", "event_id", "ts", "streak")


ERROR_STREAK_ALERTS_SQL = """
WITH numbered AS (
    SELECT user_id, event_id, ts, coalesce(event_type = 'error', false) AS is_error,
        row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id, is_error) AS place
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT user_id, event_id, ts,
    place - coalesce(max(place) FILTER (NOT is_error) OVER (PARTITION BY user_id ORDER BY place), 0)
        AS streak
FROM numbered QUALIFY streak >= 3
"""


def streak_alerts_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill all alerts from historical events, partitioned by date."""
    events = read_table(spark, sf_dir, "user_events")
    return streak_history.backfill_alerts(events, scratch_folder(spark, "backfill"))


DATED_ALERTS_SQL = f"""
WITH {USER_STREAKS}
SELECT seq, user_id, ts, streak, ts::DATE AS alert_date FROM streaks WHERE streak >= 3
"""


def streak_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per episode of three or more consecutive abnormal events."""
    return streak_history.episodes(read_table(spark, sf_dir, "user_events"))


EPISODES_SQL = f"""
WITH {USER_STREAKS},
followed AS (SELECT *, lead(seq) OVER (PARTITION BY user_id ORDER BY seq) AS next_seq FROM streaks)
SELECT user_id, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS event_count,
    min(ts) AS started_at, max(ts) AS ended_at, arg_max_null(next_seq, seq) AS closed_by_seq
FROM followed WHERE abnormal GROUP BY user_id, run HAVING count(*) >= 3
"""


def streak_threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count alerts, episodes and alerted users for each streak threshold from 1 to 10."""
    return streak_history.threshold_sweep(read_table(spark, sf_dir, "user_events"))


THRESHOLD_SWEEP_SQL = f"""
WITH {USER_STREAKS}
SELECT threshold::INTEGER AS threshold,
    count(seq) AS alert_count,
    count(*) FILTER (streak = threshold) AS episode_count,
    count(DISTINCT user_id) AS user_count
FROM range(1, 11) AS thresholds(threshold) LEFT JOIN streaks ON streak >= threshold
GROUP BY ALL
"""


def daily_top_alerted_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten users per day by alert count."""
    return streak_history.most_alerted_users(read_table(spark, sf_dir, "user_events"))


MOST_ALERTED_USERS_SQL = f"""
WITH {USER_STREAKS},
daily AS (
    SELECT ts::DATE AS alert_date, user_id, count(*) AS alert_count, max(streak) AS max_streak
    FROM streaks WHERE streak >= 3 AND ts IS NOT NULL GROUP BY ALL
)
SELECT alert_date,
    (row_number() OVER (
        PARTITION BY alert_date ORDER BY alert_count DESC, user_id
    ))::INTEGER AS place,
    user_id, alert_count, max_streak
FROM daily QUALIFY place <= 10
"""


def user_session_streaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize user events and report each session's abnormal count and longest streak."""
    return streak_history.visit_streaks(read_table(spark, sf_dir, "user_events"))


VISIT_STREAKS_SQL = f"""
WITH {USER_STREAKS},
pauses AS (
    SELECT *,
        ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) + INTERVAL 30 MINUTE AS opens
    FROM known WHERE ts IS NOT NULL
),
visits AS (
    SELECT *, count(*) FILTER (opens) OVER so_far AS visit,
        count(*) FILTER (NOT abnormal) OVER so_far AS spell
    FROM pauses WINDOW so_far AS (PARTITION BY user_id ORDER BY ts, seq)
),
spells AS (
    SELECT *, count(*) FILTER (abnormal) OVER (PARTITION BY user_id, visit, spell) AS spell_length
    FROM visits
)
SELECT user_id, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end,
    count(*) AS event_count, count(*) FILTER (abnormal) AS abnormal_count,
    max(spell_length) AS longest_streak
FROM spells GROUP BY user_id, visit
"""


def streak_state_incremental_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally merge per-user streak state and alert totals across separate batch runs."""
    totals = streak_history.UserTotals(scratch_folder(spark, "user-totals"))
    with in_batches(read_table(spark, sf_dir, "user_events"), "seq") as batches:
        for events in batches:
            totals.merge(events)
    return totals.read()


USER_TOTALS_SQL = f"""
WITH {USER_STREAKS}
SELECT user_id, arg_max(streak, seq) AS streak, max(streak) AS longest_streak,
    count(*) AS event_count, count(*) FILTER (streak >= 3) AS alert_count, max(seq) AS last_seq
FROM streaks GROUP BY user_id
"""


def streak_alerts_order_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return alerts that late events trigger or suppress compared with event-time ordering."""
    return streak_history.order_dependent_alerts(
        read_table(spark, sf_dir, "user_events")
    )


ORDER_DEPENDENT_ALERTS_SQL = """
WITH timed AS (
    SELECT DISTINCT seq, user_id, ts, coalesce(is_abnormal, false) AS abnormal
    FROM user_events WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
placed AS (
    SELECT *, 'arrival' AS alert_order,
        row_number() OVER (PARTITION BY user_id ORDER BY seq) AS place
    FROM timed
    UNION ALL
    SELECT *, 'event_time', row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) FROM timed
),
alerts AS (
    SELECT seq, user_id, ts, alert_order,
        place - coalesce(max(place) FILTER (NOT abnormal) OVER so_far, 0) AS streak
    FROM placed WINDOW so_far AS (PARTITION BY alert_order, user_id ORDER BY place)
    QUALIFY streak >= 3
)
SELECT * FROM alerts QUALIFY count(*) OVER (PARTITION BY seq) = 1
"""
