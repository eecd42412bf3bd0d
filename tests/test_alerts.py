"""Tests for the streaming alert jobs: alert rules, outputs and restart recovery."""

from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from eventlens.jobs import alerts
from eventlens.jobs.recovery_drill import run_recovery_drill
from eventlens.plans.alerts import streak_alerts_cooldown, streak_alerts_resumed
from eventlens.sinks.retry import RetryPolicy
from eventlens.sinks.versioned_table import VersionedTable
from eventlens.sources.tables import SCHEMAS
from eventlens.streaming.run import Delivery
from tests.models import (
    expected_alerts,
    group_by_key,
    split_into_deliveries,
    sort_by_event_time,
    deduplicate_user_events,
    random_user_events,
    compute_streaks,
)
from tests.support import (
    Feed,
    assert_same_rows,
    at,
    delete_last_commit,
    create_dataframe,
    physical_plan,
    run_with_restart,
    read_table_rows,
)

NO_DELAY_RETRY = RetryPolicy(retries=2, delay=timedelta(0))


def events_from_flags(**flags_by_user):
    """Build interleaved events from per-user flag strings, where T marks an abnormal event."""
    return sorted(
        (10 * step + user_index, at(step), user, flag == "T")
        for user_index, (user, flags) in enumerate(flags_by_user.items())
        for step, flag in enumerate(flags, start=1)
    )


def expected_cooldown_alerts(events):
    last_sent = {}
    for seq, user, ts, streak in expected_alerts(events):
        sent = ts is not None and (
            user not in last_sent or (ts - last_sent[user]).total_seconds() >= 60
        )
        if sent:
            last_sent[user] = ts
        yield seq, user, ts, streak, sent


def make_edge_case_deliveries():
    """Build synthetic batches with nulls, duplicates, out-of-order events, no alerts or no rows."""
    first_batch = [
        *((seq, at(seq), "a", True) for seq in (1, 2, 3, 3)),
        (4, at(500), "a", True),
        (5, None, "a", True),
        (6, at(9000), "a", None),
        *((seq, at(seq), None, True) for seq in (7, 8, 9)),
        *((seq, None, "", True) for seq in (10, 11, 12)),
    ]
    no_alert_batch = [first_batch[4], (13, at(20), "a", False), (14, at(21), "a", True)]
    long_streak = [(seq, at(25 * (seq - 14)), "a", True) for seq in range(15, 55)]
    return [first_batch, [], no_alert_batch, [*long_streak, (55, at(-5), "", True)]]


@pytest.fixture
def cached_rows(monkeypatch):
    """Record the row count of each DataFrame passed to ``Delivery.cache``."""
    counts, original_cache = [], Delivery.cache

    def cache_spy(delivery, df):
        counts.append(original_cache(delivery, df).count())
        return df

    monkeypatch.setattr(Delivery, "cache", cache_spy)
    return counts


def test_streak_resets_on_normal_event_but_not_on_alert(run):
    events = events_from_flags(user1="TTFTT", user2="TTTTTF", user3="FTTTFT")
    alerts_df = run_with_restart(
        alerts.raise_alerts, run, "user_events", [events[:6], events[6:]]
    )
    assert_same_rows(
        alerts_df.select("seq", "streak", "message"),
        [
            (31, 3, "[ALERT] userId=user2 이상행동 3회 감지! (알람 전송)"),
            (41, 4, "[ALERT] userId=user2 이상행동 4회 감지! (알람 전송)"),
            (51, 5, "[ALERT] userId=user2 이상행동 5회 감지! (알람 전송)"),
            (42, 3, "[ALERT] userId=user3 이상행동 3회 감지! (알람 전송)"),
        ],
    )
    assert_same_rows(
        alerts.snapshot_streaks(run), [("user1", 2), ("user2", 0), ("user3", 1)]
    )


def test_replayed_events_are_deduplicated_regardless_of_lateness(run, at_both_sizes):
    events = random_user_events(240)
    first, second, third = split_into_deliveries(events, 3)
    batches = [first, second + first[:30], third + second[-5:]]
    alerts_df = run_with_restart(alerts.raise_alerts, run, "user_events", batches)

    assert_same_rows(alerts_df.drop("message"), expected_alerts(events))
    null_user_events = {event for event in events if event[2] is None}
    assert_same_rows(run.quarantine.read(SCHEMAS["user_events"]), null_user_events)
    assert run.log("replays").read("seq bigint").count() >= 35


def test_batch_replay_after_crash_is_idempotent(run, folder):
    events = random_user_events(120)
    first, second, third = split_into_deliveries(events, 3)
    feed = Feed(folder / "input", "user_events").deliver(first, second)
    alerts.raise_alerts(feed.stream(), run, threshold=2)
    delete_last_commit(run)
    alerts_df = alerts.raise_alerts(feed.deliver(third).stream(), run, threshold=2)
    assert_same_rows(alerts_df.drop("message"), expected_alerts(events, threshold=2))


def test_empty_input_folder_produces_no_alerts(spark, run, folder):
    source = (folder / "input").make_folder()
    assert alerts.watch_folder(
        spark, source.path, run.output.path, run.checkpoint.path
    ).isEmpty()


def test_rejects_threshold_below_one(run, folder):
    with pytest.raises(ValueError, match="at least 1"):
        alerts.raise_alerts(Feed(folder, "user_events").stream(), run, threshold=0)


def test_recovery_drill_matches_uninterrupted_run(spark, tables):
    alerts_df = streak_alerts_resumed(spark, tables)
    expected = [
        (seq, user, streak)
        for seq, user, _, streak in expected_alerts(
            read_table_rows(tables, "user_events")
        )
    ]
    assert_same_rows(alerts_df.drop("run_no"), expected)
    run_numbers = [row.run_no for row in alerts_df.orderBy("seq").collect()]
    assert run_numbers == sorted(run_numbers)
    assert set(run_numbers) == {1, 2, 3}


def test_recovery_drill_handles_duplicates_and_nulls(spark, run):
    events = random_user_events(150)
    alerts_df = run_recovery_drill(
        create_dataframe(spark, events + [events[75]] * 200, "user_events"), run
    )
    expected = [(seq, user, streak) for seq, user, _, streak in expected_alerts(events)]
    assert_same_rows(alerts_df.drop("run_no"), expected)


def test_warm_start_continues_streaks_and_ignores_replayed_history(spark, run, folder):
    events = random_user_events(120)
    cutover = events[60][0]
    alerts.start_from_history(
        create_dataframe(spark, events, "user_events"), cutover, run
    )
    feed = Feed(folder / "input", "user_events").deliver(events[40:])
    alerts_df = alerts.raise_alerts(feed.stream(), run).drop("message")
    assert_same_rows(
        alerts_df, [alert for alert in expected_alerts(events) if alert[0] > cutover]
    )


def test_failed_sink_write_is_retried_without_duplicating_alerts(run, folder):
    events = random_user_events(80)
    table = alerts.AlertTable(folder / "alarms")
    calls = []

    def flaky_sink(alerts_df):
        table(alerts_df)
        calls.append(alerts_df)
        if len(calls) == 1:
            raise TimeoutError("no reply")

    feed = Feed(folder / "input", "user_events").deliver(
        *split_into_deliveries(events, 2)
    )
    alerts.deliver_alerts(feed.stream(), run, flaky_sink, retry=NO_DELAY_RETRY)

    assert len(calls) == 3
    expected = [(seq, user, streak) for seq, user, _, streak in expected_alerts(events)]
    assert_same_rows(table.read().select("seq", "user_id", "streak"), expected)
    assert_same_rows(run.log("alerts").read(table.read().schema), table.read())


def test_alerts_are_not_lost_when_sink_retries_are_exhausted(run, folder):
    def unavailable_sink(alerts_df):
        raise ConnectionError("down")

    feed = Feed(folder / "input", "user_events").deliver(
        events_from_flags(user1="TTTT")
    )
    with pytest.raises(StreamingQueryException, match="down"):
        alerts.deliver_alerts(
            feed.stream(), run, unavailable_sink, retry=NO_DELAY_RETRY
        )
    table = alerts.AlertTable(folder / "alarms")
    alerts.deliver_alerts(feed.stream(), run, table)
    assert_same_rows(table.read().select("streak"), [(3,), (4,)])
    assert_same_rows(run.log("alerts").read(table.read().schema), table.read())


def test_sink_write_does_not_cache_all_events_or_rewrite_earlier_alerts(
    spark, run, folder, cached_rows, at_both_sizes
):
    events = events_from_flags(busy=("FFT" * 30 + "TTTF") * 20, calm="FTTTF")
    table = alerts.AlertTable(folder / "alarms")
    feed = Feed(folder / "input", "user_events").deliver(
        *split_into_deliveries(events, 2)
    )
    alerts.deliver_alerts(feed.stream(), run, table)

    expected = [(seq, user, streak) for seq, user, _, streak in expected_alerts(events)]
    assert_same_rows(table.read().select("seq", "user_id", "streak"), expected)
    assert 0 < sum(cached_rows) < len(events) / 2
    version_paths = (version.path for version in (folder / "alarms").children())
    assert spark.read.parquet(*version_paths).count() == len(expected)
    assert "Exchange" not in physical_plan(table.read())


def test_edge_case_alerts_are_delivered_exactly_once(run, folder, at_both_sizes):
    batches = make_edge_case_deliveries()
    table = alerts.AlertTable(folder / "alarms")
    feed = Feed(folder / "input", "user_events").deliver(*batches)
    alerts.deliver_alerts(feed.stream(), run, table)
    delete_last_commit(run)
    alerts.deliver_alerts(feed.stream(), run, table)

    expected = [
        (seq, user, streak)
        for seq, user, _, streak in expected_alerts(sum(batches, []))
    ]
    assert_same_rows(table.read().select("seq", "user_id", "streak"), expected)
    assert_same_rows(run.log("alerts").read(table.read().schema), table.read())


def test_cooldown_state_survives_restart(run, at_both_sizes):
    events = random_user_events(200, abnormal_share=0.9)
    alerts_df = run_with_restart(
        alerts.damp_alerts, run, "user_events", split_into_deliveries(events, 2)
    )
    assert_same_rows(alerts_df, expected_cooldown_alerts(events))


def test_cooldown_does_not_cache_streaks_for_all_events(
    run, folder, cached_rows, at_both_sizes
):
    events = events_from_flags(busy=("FFT" * 30 + "TTTF") * 20, calm="FTTTF")
    feed = Feed(folder / "input", "user_events").deliver(
        *split_into_deliveries(events, 2)
    )
    assert_same_rows(
        alerts.damp_alerts(feed.stream(), run), expected_cooldown_alerts(events)
    )
    assert 0 < sum(cached_rows) < len(events) / 2


def test_cooldown_handles_edge_cases_and_batches_without_alerts(run, at_both_sizes):
    batches = make_edge_case_deliveries()
    alerts_df = run_with_restart(alerts.damp_alerts, run, "user_events", batches)
    assert_same_rows(alerts_df, expected_cooldown_alerts(sum(batches, [])))


def test_cooldown_query_matches_sequential_reference(spark, tables):
    expected = expected_cooldown_alerts(read_table_rows(tables, "user_events"))
    assert_same_rows(streak_alerts_cooldown(spark, tables), expected)


def test_streak_expiry_uses_event_time(run, at_both_sizes):
    events = random_user_events(200, abnormal_share=0.9)
    expiry = timedelta(seconds=30)
    expected = []
    streaks = defaultdict(int)
    last_seen = {}
    for seq, ts, user, is_abnormal in sort_by_event_time(
        deduplicate_user_events(events)
    ):
        previous_streak = 0 if ts - last_seen.get(user, ts) >= expiry else streaks[user]
        streaks[user], last_seen[user] = previous_streak + 1 if is_abnormal else 0, ts
        if streaks[user] >= 3:
            expected.append((seq, user, ts, streaks[user]))

    def job(stream, run):
        return alerts.raise_expiring_alerts(stream, run, expiry=expiry)

    alerts_df = run_with_restart(
        job, run, "user_events", split_into_deliveries(events, 2), closed=True
    )
    assert_same_rows(alerts_df, expected)
    assert VersionedTable(run.state("streaks")).read().isEmpty()


def test_dashboard_updates_after_each_batch_without_double_counting_replays(
    run, folder
):
    def expected_metrics(events):
        hourly_rows = [
            (ts and ts.replace(minute=0, second=0), user, streak)
            for _, user, ts, streak in compute_streaks(events)
        ]
        for hour, rows in group_by_key(hourly_rows, 0).items():
            alerted_users = [user for _, user, streak in rows if streak >= 3]
            streaks = [streak for _, _, streak in rows]
            abnormal_count = sum(map(bool, streaks))
            yield hour, len(rows), abnormal_count, len(alerted_users), len(
                set(alerted_users)
            ), max(streaks)

    first, second = split_into_deliveries(random_user_events(400), 2)
    feed = Feed(folder / "input", "user_events").deliver(first)
    assert_same_rows(alerts.keep_dashboard(feed.stream(), run), expected_metrics(first))
    delete_last_commit(run)
    assert_same_rows(
        alerts.keep_dashboard(feed.deliver(second).stream(), run),
        expected_metrics(first + second),
    )


def test_empty_side_outputs_are_not_written(run):
    batches = [
        [(1, at(0), "a", True)],
        [(2, at(1), None, True)],
        [(3, at(2), "a", True)],
    ]
    run_with_restart(alerts.raise_alerts, run, "user_events", batches)
    assert [partition.name for partition in run.quarantine.folder.children()] == [
        "delivery=0000000002"
    ]
    assert not run.log("replays").folder.exists()
