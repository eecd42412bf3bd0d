"""Tests that ordered per-key computations agree across unsliced, sliced and incremental runs."""

import random
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventlens.functions.columns import skew_join_aggregate
from eventlens.jobs.alerts import user_streak_scan
from eventlens.operators.slicing import (
    MAX_CUT_BYTES,
    MIN_SLICE_ROWS,
    SLICE,
    plan_slices,
)
from eventlens.operators.timeline import COPIES, RunningAggregate, Scan, Timeline
from tests.models import KEYS, group_by_key, split_into_deliveries, compute_streaks
from tests.support import assert_same_rows, create_dataframe, physical_plan, rows_of

SCHEMA = "key string, seq bigint, value bigint, restart boolean"


def random_rows(count, seed=3):
    rng = random.Random(seed)
    values = [None, None, *range(-5, 20)]
    restarts = [None, True] + [False] * 25
    return [
        (rng.choice(KEYS), seq, rng.choice(values), rng.choice(restarts))
        for seq in range(count)
    ]


def all_steps(timeline):
    value, restart = F.col("value"), F.col("restart")
    return timeline.running(
        total=RunningAggregate.sum(value, restart),
        positives=RunningAggregate.count(value > 0, restart),
        highest=RunningAggregate.max(value, restart),
        lowest=RunningAggregate.min(value),
    ).looking_back(
        3,
        earlier=F.lag(value).over,
        recent=lambda window: F.sum(value).over(window.rowsBetween(-3, 0)),
    )


def expected_timeline_rows(groups):
    for rows in groups:
        start = 0
        for index, row in enumerate(rows):
            start = index if row[3] else start
            segment, prefix, recent = (
                [
                    record[2]
                    for record in rows[first : index + 1]
                    if record[2] is not None
                ]
                for first in (start, 0, max(index - 3, 0))
            )
            yield (
                *row,
                sum(segment) if segment else None,
                sum(value > 0 for value in segment),
                max(segment, default=None),
                min(prefix, default=None),
                rows[index - 1][2] if index else None,
                sum(recent) if recent else None,
            )


@pytest.mark.parametrize("keys", [["key"], []], ids=["keyed", "unkeyed"])
def test_scan_matches_sequential_reference(spark, at_both_sizes, keys):
    rows = random_rows(400)
    groups = group_by_key(rows, 0).values() if keys else [rows]
    result_df = Scan(keys, ["seq"], all_steps)(
        create_dataframe(spark, rows[::-1], SCHEMA)
    )
    assert_same_rows(result_df, expected_timeline_rows(groups))


def test_lookback_spans_slices_shorter_than_its_depth(spark, as_if_large):
    rows = [("busy", *row[1:]) for row in random_rows(20)]
    timeline = Timeline.of(create_dataframe(spark, rows, SCHEMA), ["key"], ["seq"])
    assert max(Counter(rows_of(timeline.rows.select(SLICE))).values()) == 2
    assert_same_rows(all_steps(timeline).new_rows(), expected_timeline_rows([rows]))


def test_scan_resumes_from_previous_batch_state(spark, at_both_sizes):
    rows = random_rows(150)
    scan = Scan(["key"], ["seq"], all_steps, depth=3)
    state_df, output = None, []
    for batch in [*split_into_deliveries(rows, 2), []]:
        timeline = scan.resume(create_dataframe(spark, batch, SCHEMA), state_df)
        output += rows_of(scan.output(timeline))
        state_df = spark.createDataFrame(timeline.last_rows(scan.depth).toArrow())
    assert_same_rows(output, expected_timeline_rows(group_by_key(rows, 0).values()))
    assert state_df.count() == 3 * len(set(KEYS))


def test_hot_key_is_split_evenly_and_other_keys_are_not_split(spark, setting):
    setting(MIN_SLICE_ROWS, 1000)
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 500)
    # The sort column is highly non-uniform, so equal-width ranges would be unbalanced.
    df = spark.range(96_000).select(
        key.alias("key"), (F.col("id") ** 3).alias("position")
    )
    sliced_df = plan_slices(df, ["key"], ["position"]).assign(df)
    stats_df = sliced_df.groupBy("key", SLICE).agg(
        F.count("*"), F.min("position"), F.max("position")
    )
    slices = sorted(row[1:] for row in rows_of(stats_df) if row[1] is not None)

    assert sum(size for _, size, _, _ in slices) == 32_000
    assert max(size for _, size, _, _ in slices) < 96_000 / 8
    assert all(
        earlier[3] < later[2]
        for earlier, later in zip(slices, slices[1:], strict=False)
    )


def test_plan_without_hot_keys_has_one_shuffle_and_one_sort(spark):
    timeline = Timeline.of(
        create_dataframe(spark, random_rows(50), SCHEMA),
        ["key"],
        ["seq"],
        merge_copies=True,
    )
    plan = physical_plan(
        timeline.running(n=RunningAggregate.count(restart=F.col("restart"))).new_rows()
    )
    assert not timeline.is_sliced
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)


def test_heavily_duplicated_rows_are_merged_before_shuffle(spark, as_if_large):
    rows = random_rows(200) + [("busy", 500, 1, False)] * 300
    timeline = Timeline.of(
        create_dataframe(spark, rows, SCHEMA), ["key"], ["seq"], merge_copies=True
    )
    assert "REPARTITION_BY_COL" not in physical_plan(timeline.rows)
    assert Counter(rows_of(timeline.rows.select(COPIES))) == {(1,): 200, (300,): 1}


def test_empty_input_gives_empty_output(spark):
    assert (
        rows_of(Scan(["key"], ["seq"], all_steps)(create_dataframe(spark, [], SCHEMA)))
        == []
    )


def test_previous_values_propagate_across_slice_boundaries(spark, at_both_sizes):
    rows, expected = random_rows(300), []
    for group in group_by_key(
        expected_timeline_rows(group_by_key(rows, 0).values()), 0
    ).values():
        for prev_row, row in zip([(None,) * 8, *group], group, strict=False):
            expected.append(
                (row[1], prev_row[1], prev_row[4], prev_row[5], prev_row[7])
            )

    value, restart = F.col("value"), F.col("restart")
    timeline = Timeline.of(create_dataframe(spark, rows, SCHEMA), ["key"], ["seq"])
    aggregated = timeline.previous_position("old_seq", "seq").running(
        total=RunningAggregate.sum(value, restart).with_previous("old_total"),
        positives=RunningAggregate.count(value > 0, restart).with_previous(
            "old_positives"
        ),
        lowest=RunningAggregate.min(value).with_previous("old_lowest"),
    )
    columns = "seq", "old_seq", "old_total", "old_positives", "old_lowest"
    assert_same_rows(aggregated.new_rows().select(*columns), expected)


@pytest.mark.parametrize(
    ("abnormal_spell", "shuffles"),
    [(0, 1), (1500, 3)],
    ids=["short runs", "a run of many slices"],
)
def test_hot_key_is_shuffled_once_when_splittable_at_normal_events(
    spark, setting, abnormal_spell, shuffles
):
    setting(MIN_SLICE_ROWS, 200)
    rng = random.Random(9)
    flags = [
        rng.random() < 0.4 or 0 <= seq - 1000 < abnormal_spell for seq in range(4000)
    ]
    events = [(seq, None, "busy", flag) for seq, flag in enumerate(flags)]
    streaks_df = user_streak_scan()(
        create_dataframe(spark, events + events[::50], "user_events")
    )

    plan = physical_plan(streaks_df)
    assert SLICE in plan
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert_same_rows(
        streaks_df.select("seq", "user_id", "ts", "streak"), compute_streaks(events)
    )


def test_skew_join_aggregate_splits_hot_key(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k")
    df = spark.range(50_000).withColumn("key", F.least("id", F.lit(1000)))
    joined_df = skew_join_aggregate(
        df, df.groupBy("key").agg(F.max("id").alias("last")), "key"
    )
    gaps_df = joined_df.groupBy("key").agg(F.max(F.col("last") - F.col("id")))
    assert max(rows_of(gaps_df)) == (1000, 48_999)
    assert "skew=true" in physical_plan(gaps_df)


def test_slice_planning_scales_to_60k_boundaries(spark, setting):
    setting(MIN_SLICE_ROWS, 4)
    setting("spark.sql.shuffle.partitions", 8000)
    df = spark.range(250_000).select(F.lit("busy").alias("key"), "id")
    start_time = time.monotonic()
    assert plan_slices(df, ["key"], ["id"]).most_cuts > 60_000
    assert time.monotonic() - start_time < 45


def test_oversized_boundaries_are_downsampled_without_changing_totals(
    spark, as_if_large, setting
):
    setting(MAX_CUT_BYTES, 2000)
    df = spark.range(2000).select("id", F.lpad("id", 200, "0").alias("wide"))
    timeline = Timeline.of(df, [], ["wide"])
    assert 1 < timeline.slicing.most_cuts < 10
    counts_df = timeline.running(count=RunningAggregate.count()).new_rows()
    assert_same_rows(
        counts_df.select("id", "count"), zip(range(2000), range(1, 2001), strict=True)
    )


def test_broadcast_hint_applies_only_to_small_tables_of_known_size(spark, as_if_large):
    def has_broadcast_hint(df, rows_per_slice):
        result_df = slicing.broadcast_if_small(df, rows_per_slice)
        return "broadcast" in result_df._jdf.queryExecution().analyzed().toString()

    ids_df = spark.range(500)
    slicing = plan_slices(ids_df, [], ["id"])
    assert has_broadcast_hint(ids_df, 1)
    assert not has_broadcast_hint(ids_df, 10**6)
    assert not has_broadcast_hint(ids_df.select(F.col("id").cast("string")), 1)
