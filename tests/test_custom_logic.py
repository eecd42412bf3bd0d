"""Tests for operators that run user-defined Python logic."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventlens.custom.aggregates import Aggregate, aggregate_rows
from eventlens.custom.keyed import KeyedProcess
from eventlens.custom.logic import KeyContext, KeyedLogic, RollingFold
from eventlens.custom.rows import (
    make_scalar_udf,
    flat_map_rows,
    map_rows,
    register_table_function,
)
from eventlens.jobs import records, user_activity
from eventlens.jobs.countries import CountAndSum, LargestTels
from eventlens.operators.slicing import SLICE
from eventlens.streaming.run import Delivery
from eventlens.streaming.state import ProcessState
from tests.models import (
    group_by_key,
    split_into_deliveries,
    sort_by_event_time,
    deduplicate_user_events,
    random_user_events,
)
from tests.support import (
    assert_same_rows,
    at,
    create_dataframe,
    physical_plan,
    rows_of,
    run_with_restart,
)

MAX_LONG = 2**63 - 1


def test_rows_round_trip_through_python_unchanged(spark):
    schema = "n bigint, x double, t timestamp_ntz, s string, b binary, f boolean, a array<int>"
    rows = [
        (MAX_LONG, 0.1, at(-0.000001), "뤼\n", b"\xff", True, [1, None]),
        (None,) * 7,
    ]
    assert_same_rows(
        map_rows(create_dataframe(spark, rows, schema).coalesce(1), tuple, schema), rows
    )


def test_flat_map_returns_only_output_columns(spark):
    df = create_dataframe(spark, [("a", 2), ("b", 0)], "word string, times int")
    repeated_df = flat_map_rows(
        df, lambda row: [(row.word,)] * row.times, "copy string"
    )
    assert (repeated_df.columns, rows_of(repeated_df)) == (["copy"], [("a",), ("a",)])


def test_map_rows_fails_on_column_count_mismatch(spark):
    with pytest.raises(Exception, match="ValueError"):
        map_rows(spark.range(1), lambda row: (1, 2), "only bigint").collect()


def test_scalar_udf_receives_none_for_null(spark):
    df = create_dataframe(spark, [("x",), (None,)], "text string").coalesce(1)
    assert_same_rows(
        df.select(make_scalar_udf(repr, "string")("text")), [("'x'",), ("None",)]
    )


def test_length_counts_code_points_and_overflow_returns_null(spark, folder):
    rows = [(1, "🙂é"), (1, "🙂é"), (2, ""), (3, None), (None, "a"), (MAX_LONG, "a")]
    result_df = records.store_measured_records(
        create_dataframe(spark, rows, "plain_records"), folder
    )
    expected = [
        (1, 3, 4),
        (1, 3, 4),
        (2, 0, 2),
        (3, None, None),
        (None, 1, None),
        (MAX_LONG, 1, None),
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("tasks", [1, 5])
def test_aggregates_are_independent_of_partitioning(spark, tasks):
    tels = {
        "a": [135, 124, 32],
        None: [7, 7, 7],
        "zero": [0, -4],
        "huge": [MAX_LONG, 1],
    }
    rows = [(country, tel) for country, values in tels.items() for tel in values]
    df = create_dataframe(spark, rows, "country string, tel bigint").repartition(tasks)
    assert_same_rows(
        aggregate_rows(df, ["country"], CountAndSum()),
        [("a", 3, 291), (None, 3, 21), ("zero", 2, -4), ("huge", 2, None)],
    )
    assert_same_rows(
        aggregate_rows(df.where("tel < 1000 AND tel != 1"), ["country"], LargestTels()),
        [("a", 1, 135), ("a", 2, 124), (None, 1, 7), (None, 2, 7), ("zero", 2, -4)],
    )


def test_global_aggregate_covers_all_rows(spark):
    assert rows_of(aggregate_rows(spark.range(10).toDF("tel"), [], CountAndSum())) == [
        (10, 45)
    ]


def test_high_cardinality_partition_flushes_partial_aggregates(spark):
    df = spark.range(0, 300_000, numPartitions=1).select(
        (F.col("id") % 150_000).alias("key"), F.lit(1).alias("tel")
    )
    totals_df = aggregate_rows(df, ["key"], CountAndSum()).groupBy("tel_count").count()
    assert rows_of(totals_df) == [(2, 150_000)]


def test_aggregate_without_undo_rejects_retractions():
    assert issubclass(LargestTels, Aggregate)
    with pytest.raises(NotImplementedError, match="retractions"):
        LargestTels().undo([], ())


def test_timers_are_deduplicated_and_restored_from_saved_state():
    context = KeyContext(("key",))
    for timestamp in (30, 10, 10, 20, 40):
        context.set_timer(timestamp)
    context.cancel_timer(20)
    restored = KeyContext(("key",))
    restored.restore(context.saved()[0])
    assert (
        list(context.timers_before(40)) == list(restored.timers_before(40)) == [10, 30]
    )
    assert restored.saved()[1] == 40


def test_hot_keys_are_sliced_only_when_state_resets(spark, folder, as_if_large):
    def sum_since_last_zero(acc, record):
        return record.value and (acc or 0) + record.value

    rng = random.Random(5)
    values = [1, *(rng.choice([0, 1, 2]) for _ in range(400)), 1]
    rows = [("resets", seq, value) for seq, value in enumerate(values)]
    rows += [("never resets", seq, 1) for seq in range(400)] + [("quiet", 0, 5)]
    fold = RollingFold(
        sum_since_last_zero, ["key", "seq"], "key string, seq bigint, total bigint"
    )
    df = create_dataframe(spark, rows, "key string, seq bigint, value bigint")
    with pytest.warns(UserWarning, match="one task"):
        result = KeyedProcess(["key"], ["seq"], fold).run(df, folder)

    totals, expected = Counter(), []
    for key, seq, value in rows:
        totals[key] = value and totals[key] + value
        expected.append((key, seq, totals[key]))
    assert_same_rows(result.output, expected)
    sliced_key_counts = Counter(
        rows_of(result.rows.where(F.col(SLICE).isNotNull()).select("key"))
    )
    assert set(sliced_key_counts) == {("resets",)}
    assert result.states.count() == 3


def test_cleared_state_is_not_restored_in_next_batch(spark, folder, at_both_sizes):
    class PreviousWordLogic(KeyedLogic):
        output_schema = "seq bigint, earlier string"

        def on_record(self, record, context):
            yield record.seq, context.state
            context.state = record.word

    state = ProcessState(folder, KeyedProcess(["key"], ["seq"], PreviousWordLogic()))
    output = []
    words = ["a"] * 15 + [None, "b"]
    events = [(0, seq, word) for seq, word in enumerate(words)]
    for batch_id, rows in enumerate(
        [*split_into_deliveries(events[:16], 2), events[16:]], start=1
    ):
        with Delivery(
            create_dataframe(spark, rows, "key int, seq bigint, word string"), batch_id
        ) as delivery:
            output += rows_of(state.advance(delivery, delivery.rows))
    assert_same_rows(output, enumerate([None, *words[:-1]]))


def test_detects_unresolved_abnormalities_in_batch_and_streaming(
    spark, run, at_both_sizes
):
    events = random_user_events(200)
    grace_period = at(25) - at(0)
    expected = []
    for user, rows in group_by_key(
        sort_by_event_time(deduplicate_user_events(events)), 2
    ).items():
        for index, (seq, ts, _, is_abnormal) in enumerate(rows):
            window_flags = [
                row[3] for row in rows[index:] if row[1] <= ts + grace_period
            ]
            if is_abnormal and not (index and rows[index - 1][3]) and all(window_flags):
                expected.append((seq, user, ts + grace_period, len(window_flags)))

    def job(stream, run):
        return user_activity.flag_unresolved(
            stream, run, grace_period, delay=at(3) - at(0)
        )

    df = create_dataframe(spark, events, "user_events")
    assert_same_rows(
        user_activity.find_unresolved_abnormalities(df, grace_period), expected
    )
    assert_same_rows(
        run_with_restart(
            job, run, "user_events", split_into_deliveries(events, 2), closed=True
        ),
        expected,
    )


def test_rows_are_deduplicated_before_keyed_logic(spark, at_both_sizes):
    fold = RollingFold(lambda acc, record: record.seq, [], "seq bigint")
    df = create_dataframe(
        spark, [(0, seq) for seq in [*range(50), *[7] * 200]], "key int, seq bigint"
    )
    result_df = KeyedProcess(["key"], ["seq"], fold, merge_copies=True)(df)
    assert_same_rows(result_df, [(seq,) for seq in range(50)])


def test_sql_table_function_runs_once_per_row_in_arrow_batches(spark):
    def repeat(word, times):
        for index in range(times or 0):
            yield index, word

    register_table_function(spark, "repeat_word", repeat, "place int, copy string")
    df = create_dataframe(
        spark, [("a", 2), ("b", 0), ("c", None)], "word string, times int"
    )
    query = "SELECT r.* FROM {table} LATERAL VIEW inline(repeat_word(word, times)) r"
    repeated_df = spark.sql(query, table=df)
    assert physical_plan(repeated_df).count("ArrowEvalPython") == 1
    assert_same_rows(repeated_df, [(0, "a"), (1, "a")])
