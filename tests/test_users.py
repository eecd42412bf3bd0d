"""Tests for user event ingestion, cardinality sketches, user grouping and models."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations

import numpy as np
import pytest

from eventlens.jobs import user_activity, user_models
from eventlens.operators.components import connected_components
from eventlens.operators.overlap import find_overlaps
from eventlens.operators.segments import fit_kmeans, nearest_centroid
from eventlens.plans import users as queries
from eventlens.sinks.versioned_table import VersionedTable
from tests.models import (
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
    create_dataframe,
    rows_of,
    run_with_restart,
    read_table_rows,
)


def find_connected_components(edges):
    components = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(node, ()) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component))
        for node, component in components.items()
        if len(component) > 1
    ]


def test_ingestion_deduplicates_events_regardless_of_arrival_order(run):
    other_day_events = [(1000, at(90_000), "a", True), (1001, datetime.min, "a", True)]
    events = random_user_events(150) + other_day_events
    shuffled = random.Random(2).sample(events * 2, 2 * len(events))
    counts_df = run_with_restart(
        user_activity.ingest_events,
        run,
        "user_events",
        split_into_deliveries(shuffled, 3),
    )

    outcomes = [
        (
            (
                ts and ts.date(),
                "no_user" if user is None else "stored" if ts else "no_time",
            ),
            bool(flag),
        )
        for _, ts, user, flag in set(events)
    ]
    expected = [
        (*key, len(rows), sum(flag for _, flag in rows))
        for key, rows in group_by_key(outcomes, 0).items()
    ]
    assert_same_rows(counts_df, expected)


def test_bursts_count_non_consecutive_events_and_ignore_duplicates(run):
    flags = [True, False, True, None, True]
    events = [(seq, at(70 + seq), "a", flag) for seq, flag in enumerate(flags)]
    duplicates = [(9, at(72), "b", True)] * 2
    batches = [events[:3] + duplicates, duplicates + events[2:]]
    bursts_df = run_with_restart(
        user_activity.find_bursts, run, "user_events", batches, closed=True
    )
    assert_same_rows(
        bursts_df, [("a", at(-120), at(180), 3, 5), ("a", at(0), at(300), 3, 5)]
    )


def test_burst_state_key_uses_single_timestamp_per_window(spark, run, folder):
    events = [(seq, at(seq), "a", True) for seq in range(3)]
    user_activity.find_bursts(
        Feed(folder / "input", "user_events").deliver(events).stream(), run
    )
    state_df = spark.read.format("statestore").load(run.checkpoint.path)
    assert [dtype for _, dtype in state_df.select("key.*").dtypes] == [
        "string",
        "timestamp",
    ]


def test_bursts_match_reference_counts_on_edge_case_events(run):
    pre_epoch_events = [(-seq, at(-120 - seq / 10**6), "a", True) for seq in range(4)]
    events = pre_epoch_events + random_user_events(300)
    window_flags = defaultdict(list)
    for _, ts, user, flag in sort_by_event_time(deduplicate_user_events(events)):
        seconds = (ts - at(0)).total_seconds()
        for start in range(int(seconds // 120) * 120, math.floor(seconds) - 300, -120):
            window_flags[user, at(start), at(start + 300)].append(bool(flag))
    expected = [
        (*window, sum(flags), len(flags))
        for window, flags in window_flags.items()
        if sum(flags) >= 3
    ]

    null_ts_events = [event for event in events if event[1] is None]
    batches = [
        *split_into_deliveries(sort_by_event_time(events), 2),
        [],
        null_ts_events,
    ]
    bursts_df = run_with_restart(
        user_activity.find_bursts, run, "user_events", batches, closed=True
    )
    assert_same_rows(bursts_df, expected)


def test_burst_is_emitted_once_watermark_passes_window_end(run, folder):
    burst = [(seq, at(200 + seq), "a", True) for seq in range(3)]
    feed = Feed(folder / "input", "user_events").deliver(
        [*burst, (3, at(300), "b", False)]
    )
    assert user_activity.find_bursts(feed.stream(), run).isEmpty()

    late_event = (5, at(250), "a", True)
    feed.deliver([(4, at(300.001), "b", False), late_event])
    assert_same_rows(
        user_activity.find_bursts(feed.stream(), run), [("a", at(0), at(300), 3, 3)]
    )


def assert_user_estimates_are_close(estimates_df, events):
    active = defaultdict(set)
    abnormal = defaultdict(set)
    for _, ts, user, flag in events:
        if ts is not None and user is not None:
            hour = ts.replace(minute=0, second=0, microsecond=0)
            active[hour].add(user)
            abnormal[hour].update([user] if flag else [])
    assert sorted(row[0] for row in rows_of(estimates_df)) == sorted(active)
    for hour, *estimates in rows_of(estimates_df):
        for estimate, users in zip(
            estimates, (active[hour], abnormal[hour]), strict=True
        ):
            assert abs(estimate - len(users)) <= 0.05 * len(users)


def test_hourly_user_estimates_merge_across_restart(run):
    peak_events = [
        (10_000 + n, at(5), f"user{n % 30_000}", n % 3 == 0) for n in range(40_000)
    ]
    other_events = [*random_user_events(300), (99_999, at(10**6), "", False)]
    events = peak_events[:20_000] + other_events + peak_events[20_000:]
    estimates_df = run_with_restart(
        user_activity.estimate_hourly_users,
        run,
        "user_events",
        split_into_deliveries(events, 2),
    )
    assert_user_estimates_are_close(estimates_df, events)


def test_hourly_user_query_stays_within_error_bounds(spark, larger_tables):
    estimates_df = queries.hourly_distinct_users_approx(spark, larger_tables)
    assert_user_estimates_are_close(
        estimates_df, read_table_rows(larger_tables, "user_events")
    )


def test_connected_components_converges_quickly_on_long_chain(spark, folder):
    chain = random.Random(4).sample(range(300), 300)
    edges = [*zip(chain, chain[1:], strict=False), (500, 501), (501, 500), (600, 600)]
    components_df = connected_components(
        create_dataframe(spark, edges, "a int, b int"), folder
    )
    assert_same_rows(components_df, find_connected_components(edges))
    assert len(folder.children()) <= 10


@pytest.mark.parametrize(
    "max_quiet_crowd", [1, 5, 100], ids=["all crowded", "mixed", "all quiet"]
)
def test_overlaps_match_brute_force_comparison(spark, folder, max_quiet_crowd):
    rng = random.Random(8)
    item_sets = {
        member: {int(rng.expovariate(1 / 18)) for _ in range(rng.randint(1, 9))}
        for member in range(45)
    }
    item_sets |= {member: {0, 1, 2, member} for member in range(100, 106)}
    links = [
        (a, b)
        for a, b in combinations(item_sets, 2)
        if len(item_sets[a] & item_sets[b]) >= 3
    ]
    rows = [(member, item) for member, items in item_sets.items() for item in items] * 2

    overlaps = find_overlaps(
        create_dataframe(spark, rows, "member int, mark int"),
        3,
        folder,
        max_quiet_crowd,
    )
    assert_same_rows(
        overlaps.link_counts,
        Counter(member for link in links for member in link).items(),
    )
    assert_same_rows(
        find_connected_components(rows_of(overlaps.edges)),
        find_connected_components(links),
    )


def test_overlaps_avoid_pairwise_expansion_for_identical_frequent_items(spark, folder):
    members_df = spark.range(20_000).selectExpr(
        "id AS member", "explode(array(-1, -2, -3, id)) AS mark"
    )
    overlaps = find_overlaps(members_df, 3, folder)
    assert rows_of(overlaps.link_counts.groupBy("link_count").count()) == [
        (19_999, 20_000)
    ]
    assert overlaps.edges.count() <= 20_000


def test_overlaps_prune_candidate_pairs_with_few_shared_items(spark, folder):
    # Each member is a grid point whose items (the mark column) are six lines through it. Any two
    # points share at most one line, but member -1 shares three with member 0.
    lines = [f"{slope} * 100 + (id div 53 + {slope} * id) % 53" for slope in range(6)]
    grid_df = spark.range(53 * 53).selectExpr(
        "id AS member", f"explode(array({', '.join(lines)}))"
    )
    matching_df = create_dataframe(
        spark, [(-1, 0), (-1, 100), (-1, 200)], "member bigint, mark bigint"
    )
    overlaps = find_overlaps(matching_df.union(grid_df), 3, folder)
    assert_same_rows(overlaps.link_counts, [(-1, 1), (0, 1)])
    assert overlaps.compared.count() == 1


def test_dense_overlap_graph_does_not_materialize_all_pairs(spark, folder):
    rng = random.Random(8)
    item_sets = {member: set(rng.sample(range(20), 12)) for member in range(200)}
    rows = [(member, item) for member, items in item_sets.items() for item in items]
    overlaps = find_overlaps(
        create_dataframe(spark, rows, "member bigint, mark bigint"), 6, folder
    )
    links = [
        pair
        for pair in combinations(item_sets, 2)
        if len(item_sets[pair[0]] & item_sets[pair[1]]) >= 6
    ]
    assert_same_rows(
        overlaps.link_counts, Counter(node for link in links for node in link).items()
    )
    assert_same_rows(
        find_connected_components(rows_of(overlaps.edges)),
        find_connected_components(links),
    )
    assert spark.read.parquet((folder / "class-links").path).count() < len(links) / 10


def assert_segment_cost_within_baseline(points, labels):
    def compute_cost(groups):
        return sum(
            ((group - group.mean(axis=0)) ** 2).sum() for group in groups if len(group)
        )

    num_segments = min(4, len(np.unique(points, axis=0)))
    segments = [points[labels == segment] for segment in range(num_segments)]
    centroids = np.array([segment.mean(axis=0) for segment in segments])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert set(labels) == set(range(num_segments))
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert (
        distances[range(len(points)), labels] <= distances.min(axis=1) + 1e-12
    ).mean() >= 0.98
    assert (
        compute_cost(segments)
        <= compute_cost(np.array_split(np.array(sorted(points.tolist())), 4)) + 1e-9
    )


@pytest.mark.parametrize(
    "points",
    [
        [(0.0, 0.0)] * 97 + [(0.5, 0.0), (0.9, 0.1), (1.0, 0.9)],
        [(0.1, 0.1)] * 9 + [(0.7, 0.3)],
        [(0.3, 0.0)],
    ],
    ids=["one point holds nearly all", "two points", "one row"],
)
def test_kmeans_handles_few_distinct_points(spark, points):
    df = create_dataframe(spark, points, "x double, y double")
    rows = np.array(
        rows_of(
            df.withColumn("segment", nearest_centroid("xy", fit_kmeans(df, "xy", 4)))
        )
    )
    assert_segment_cost_within_baseline(rows[:, :2], rows[:, 2].astype(int))


def test_segment_query_is_no_worse_than_equal_size_baseline(spark, larger_tables):
    segments_df = queries.user_behaviour_segments(spark, larger_tables)
    expected_features = [
        (
            user,
            sum(row[3] > 0 for row in rows) / len(rows),
            sum(row[3] >= 3 for row in rows) / len(rows),
        )
        for user, rows in group_by_key(
            compute_streaks(read_table_rows(larger_tables, "user_events")), 1
        ).items()
    ]
    assert_same_rows(segments_df.drop("segment"), expected_features)
    rows = np.array(rows_of(segments_df.drop("user_id")))
    assert_segment_cost_within_baseline(rows[:, :2], rows[:, 2].astype(int))


def test_saved_centroids_assign_new_users_to_matching_segments(spark, folder):
    segments_df = user_models.segment_users(
        create_dataframe(spark, random_user_events(300), "user_events"), folder
    )
    features = rows_of(segments_df.select("abnormal_share", "alert_share"))
    new_users_df = create_dataframe(
        spark, features, "abnormal_share double, alert_share double"
    )
    assert_same_rows(
        user_models.assign_segments(new_users_df, folder), segments_df.drop("user_id")
    )
    assert segments_df.select("segment").distinct().count() == 4
    centroids_df = (
        VersionedTable(folder).read().selectExpr("segment", "mean[0]", "mean[1]")
    )
    assert_same_rows(
        centroids_df,
        segments_df.groupBy("segment").avg("abnormal_share", "alert_share"),
    )


def split_train_test(events):
    """Return training and held-out rows as (seq, user, prior streak, label) tuples."""
    training, held_out = [], []
    for user, rows in group_by_key(compute_streaks(events), 1).items():
        prior_streaks = [0] + [row[3] for row in rows]
        examples = [
            (row[0], user, prior, row[3] > 0)
            for row, prior in zip(rows, prior_streaks, strict=False)
        ]
        split_index = len(rows) - len(rows) // 5
        training += examples[:split_index]
        held_out += examples[split_index:]
    return training, held_out


def test_next_event_model_is_no_worse_than_streak_frequency_baseline(
    spark, larger_tables
):
    scored_df = queries.abnormal_next_event_model(spark, larger_tables)
    training, held_out = split_train_test(read_table_rows(larger_tables, "user_events"))
    assert_same_rows(scored_df.drop("probability"), held_out)

    counts = Counter((min(prior, 5), label) for _, _, prior, label in training)
    model_loss = baseline_loss = 0
    for _, _, prior, label, probability in rows_of(scored_df):
        capped = min(prior, 5)
        baseline_loss -= math.log(
            (counts[capped, label] + 1)
            / (counts[capped, True] + counts[capped, False] + 2)
        )
        model_loss -= math.log(probability if label else 1 - probability)
    assert model_loss <= baseline_loss


def test_held_out_labels_do_not_leak_into_model(spark, folder, as_if_large):
    events = random_user_events(200)
    last_seqs = {
        rows[-1][0] for rows in group_by_key(split_train_test(events)[1], 1).values()
    }
    flipped = [
        (seq, ts, user, not flag if seq in last_seqs else flag)
        for seq, ts, user, flag in events
    ]
    before_df, after_df = (
        user_models.evaluate_next_event_model(
            create_dataframe(spark, rows, "user_events"), folder / name
        ).drop("label")
        for name, rows in (("before", events), ("after", flipped))
    )
    assert_same_rows(before_df, after_df, tolerance=0)
    assert_same_rows(
        before_df.drop("probability"), [row[:3] for row in split_train_test(events)[1]]
    )


def test_models_and_groups_are_empty_for_empty_input(spark, folder):
    empty_df = create_dataframe(spark, [], "user_events")
    assert user_models.segment_users(empty_df, folder / "segments").isEmpty()
    assert user_models.evaluate_next_event_model(empty_df, folder / "model").isEmpty()
    assert user_models.lockstep_groups(empty_df).isEmpty()
