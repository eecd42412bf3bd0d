"""User activity queries other than streak alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.jobs import user_activity, user_models
from eventlens.plans.shared_sql import USER_STREAKS
from eventlens.sources.replay import replayed
from eventlens.sources.tables import read_table, stream_table
from eventlens.storage import scratch_folder
from eventlens.streaming.run import StreamRun


def user_events_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest raw events into a cleaned, date-partitioned table and report counts by status."""
    events = stream_table(spark, sf_dir, "user_events")
    return user_activity.ingest_events(events, StreamRun.in_scratch(spark))


EVENTS_BY_STATUS_SQL = """
SELECT ts::DATE AS event_date,
    CASE WHEN user_id IS NULL THEN 'no_user' WHEN ts IS NULL THEN 'no_time' ELSE 'stored'
    END AS status,
    count(*) AS event_count, count(*) FILTER (is_abnormal) AS abnormal_count
FROM (SELECT DISTINCT * FROM user_events) GROUP BY ALL
"""


def abnormal_sliding_bursts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag users with 3+ abnormal events, consecutive or not, in a 5-minute sliding window."""
    with replayed(
        read_table(spark, sf_dir, "user_events"), "ts", closed=True
    ) as events:
        return user_activity.find_bursts(events, StreamRun.in_scratch(spark))


ABNORMAL_BURSTS_SQL = f"""
WITH {USER_STREAKS},
placed AS (
    SELECT *, time_bucket(INTERVAL 2 MINUTE, ts) - to_minutes(unnest([0, 2, 4])) AS window_start
    FROM known WHERE ts IS NOT NULL
)
SELECT user_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
    count(*) FILTER (abnormal) AS abnormal_count, count(*) AS event_count
FROM placed WHERE ts < window_start + INTERVAL 5 MINUTE GROUP BY ALL HAVING abnormal_count >= 3
"""


def abnormal_unresolved_timers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag users with no normal event within one minute of the start of an abnormal streak."""
    with replayed(
        read_table(spark, sf_dir, "user_events"), "ts", "seq", closed=True
    ) as events:
        return user_activity.flag_unresolved(events, StreamRun.in_scratch(spark))


UNRESOLVED_ABNORMALITIES_SQL = f"""
WITH {USER_STREAKS},
spells AS (
    SELECT *, count(*) FILTER (NOT abnormal) OVER (
        PARTITION BY user_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS spell
    FROM known WHERE ts IS NOT NULL
),
timers AS (
    SELECT *, first(seq) OVER spell_rows AS first_seq,
        first(ts) OVER spell_rows + INTERVAL 60 SECOND AS fire_ts
    FROM spells WINDOW spell_rows AS (PARTITION BY user_id, spell ORDER BY ts, seq)
)
SELECT first_seq AS seq, user_id, fire_ts, count(*) AS abnormal_count
FROM timers WHERE ts <= fire_ts GROUP BY ALL HAVING bool_and(abnormal)
"""


def hourly_distinct_users_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate hourly distinct counts of active and abnormal users with fixed-size state."""
    events = stream_table(spark, sf_dir, "user_events")
    return user_activity.estimate_hourly_users(events, StreamRun.in_scratch(spark))


def lockstep_user_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of users whose abnormal events share identical timestamps."""
    return user_models.lockstep_groups(read_table(spark, sf_dir, "user_events"))


LOCKSTEP_GROUPS_SQL = """
WITH RECURSIVE marks AS (
    SELECT DISTINCT user_id, ts FROM user_events
    WHERE is_abnormal AND user_id IS NOT NULL AND ts IS NOT NULL
),
links AS (
    SELECT a.user_id, b.user_id AS partner
    FROM marks a JOIN marks b ON a.ts = b.ts AND a.user_id <> b.user_id
    GROUP BY ALL HAVING count(*) >= 3
),
reached AS (
    SELECT user_id, partner FROM links
    UNION
    SELECT reached.user_id, links.partner FROM reached JOIN links ON reached.partner = links.user_id
),
grouped AS (
    SELECT user_id, min(partner) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
)
SELECT user_id, group_id, group_size, count(*) AS link_count
FROM grouped JOIN links USING (user_id) GROUP BY ALL
"""


def abnormal_next_event_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a model to predict if a user's next event is abnormal, and score held-out events."""
    events = read_table(spark, sf_dir, "user_events")
    return user_models.evaluate_next_event_model(
        events, scratch_folder(spark, "next-event-model")
    )


def user_behaviour_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster users into four segments by abnormal event rate and alert rate."""
    events = read_table(spark, sf_dir, "user_events")
    return user_models.segment_users(events, scratch_folder(spark, "segment-means"))
