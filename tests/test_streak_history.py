"""Tests for the streak history batch jobs."""

from itertools import groupby

import pytest
from pyspark.sql import functions as F

from eventlens.jobs import streak_history
from eventlens.operators.streaks import streak_alerts
from tests.models import (
    expected_alerts,
    group_by_key,
    split_into_deliveries,
    sort_by_event_time,
    deduplicate_user_events,
    random_user_events,
    compute_streaks,
)
from tests.support import assert_same_rows, at, create_dataframe, physical_plan, rows_of


def user_totals(events):
    for user, rows in group_by_key(compute_streaks(events), 1).items():
        streaks = [row[3] for row in rows]
        yield user, streaks[-1], max(streaks), len(rows), sum(
            n >= 3 for n in streaks
        ), rows[-1][0]


def test_streak_alerts_count_duplicate_rows_in_generic_log(spark, at_both_sizes):
    rows = (
        [("a", 1, "error")] * 2 + [("a", 2, "error")] * 25_000 + [("b", 1, "error")] * 2
    )
    # On a sort key tie, the normal row sorts first, so the errors after it remain consecutive.
    rows += [("b", 2, "error"), ("b", 2, None), ("b", 3, "error"), ("b", 3, "error")]
    log_df = create_dataframe(spark, rows, "host string, step int, kind string")
    alerts_df = streak_alerts(log_df, ["host"], ["step"], F.col("kind") == "error")
    expected = [("a", 2, "error", streak) for streak in range(3, 25_003)] + [
        ("b", 3, "error", 3)
    ]
    assert_same_rows(alerts_df, expected)
    assert "Python" not in physical_plan(alerts_df)


def test_backfill_rerun_overwrites_previous_output(spark, folder):
    events = random_user_events(150)
    events_df = create_dataframe(spark, events, "user_events")
    streak_history.backfill_alerts(events_df, folder, threshold=1)
    alerts_df = streak_history.backfill_alerts(events_df, folder, threshold=4)
    assert_same_rows(
        alerts_df,
        [(*row, row[2] and row[2].date()) for row in expected_alerts(events, 4)],
    )
    assert all("/alert_date=" in file for file in alerts_df.inputFiles())
    assert_same_rows(spark.read.parquet(folder.path), alerts_df)
    assert (
        spark.read.parquet(folder.path, recursiveFileLookup=True).count()
        == alerts_df.count()
    )
    assert streak_history.backfill_alerts(events_df, folder, threshold=1000).isEmpty()


def test_episodes_are_maximal_abnormal_runs(spark, at_both_sizes):
    events, expected = random_user_events(300), []
    for user, rows in group_by_key(deduplicate_user_events(events), 2).items():
        runs = [list(run) for _, run in groupby(rows, key=lambda row: bool(row[3]))]
        for run, next_run in zip(runs, [*runs[1:], [[None]]], strict=True):
            timestamps = [row[1] for row in run if row[1]]
            bounds = min(timestamps, default=None), max(timestamps, default=None)
            if run[0][3] and len(run) >= 3:
                expected.append(
                    (user, run[0][0], run[-1][0], len(run), *bounds, next_run[0][0])
                )
    assert_same_rows(
        streak_history.episodes(create_dataframe(spark, events, "user_events")),
        expected,
    )


def test_visits_end_only_when_inactivity_exceeds_gap(spark, at_both_sizes):
    events = random_user_events(300)
    gap = at(30) - at(0)
    expected = []
    for user, rows in group_by_key(
        sort_by_event_time(deduplicate_user_events(events)), 2
    ).items():
        visits = []
        for row in rows:
            if not visits or row[1] - visits[-1][-1][1] > gap:
                visits.append([])
            visits[-1].append(row)
        for visit in visits:
            streaks = [
                len(list(run))
                for flag, run in groupby(bool(row[3]) for row in visit)
                if flag
            ]
            bounds = visit[0][1], visit[-1][1] + gap
            expected.append(
                (user, *bounds, len(visit), sum(streaks), max(streaks, default=0))
            )
    assert_same_rows(
        streak_history.visit_streaks(
            create_dataframe(spark, events, "user_events"), gap
        ),
        expected,
    )


def test_threshold_sweep_returns_zeros_for_empty_input(spark):
    sweep_df = streak_history.threshold_sweep(
        create_dataframe(spark, [], "user_events")
    )
    assert rows_of(sweep_df) == [(threshold, 0, 0, 0) for threshold in range(1, 11)]


def test_user_totals_merge_is_idempotent(spark, folder, at_both_sizes):
    events = random_user_events(150)
    first, second = split_into_deliveries(events, 2)
    for batch in (first, second, first):
        streak_history.UserTotals(folder).merge(
            create_dataframe(spark, batch, "user_events")
        )
    assert_same_rows(streak_history.UserTotals(folder).read(), user_totals(events))


def test_failed_merge_leaves_previous_totals_readable(spark, folder):
    first, second = split_into_deliveries(random_user_events(100), 2)
    totals = streak_history.UserTotals(folder)
    totals.merge(create_dataframe(spark, first, "user_events"))
    error_expr = F.raise_error("unreadable").cast("boolean")
    with pytest.raises(Exception, match="unreadable"):
        totals.merge(
            create_dataframe(spark, second, "user_events")
            .repartition(2)
            .withColumn("is_abnormal", error_expr)
        )
    assert_same_rows(totals.read(), user_totals(first))
    totals.merge(create_dataframe(spark, second, "user_events"))
    assert_same_rows(totals.read(), user_totals(first + second))


def test_late_batch_merges_in_order_events_and_quarantines_out_of_order_events(
    spark, folder
):
    totals = streak_history.UserTotals(folder)
    on_time = [(2, None, "quiet", True), (10, None, "busy", True)]
    late = [(3, None, "new", True), (4, None, "quiet", True), (5, None, "busy", True)]
    for batch in (on_time, late):
        totals.merge(create_dataframe(spark, batch, "user_events"))
    assert_same_rows(totals.read(), user_totals(on_time + late[:2]))
    assert rows_of(totals.replays.read("seq bigint, user_id string")) == [(5, "busy")]
