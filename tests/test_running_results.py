"""Check that running aggregates match in batch and streaming modes, including across restarts."""

import math
import random
from datetime import timedelta
from functools import partial
from itertools import accumulate
from statistics import mean, stdev

import pytest
from pyspark.sql import functions as F

from eventlens.custom.keyed import KeyedProcess
from eventlens.jobs import greetings, price_anomalies, price_running
from eventlens.plans.price_running import (
    price_rolling_custom_fold,
    price_running_sum_wall_clock_ttl,
)
from eventlens.sinks.versioned_table import VersionedTable
from tests.models import (
    group_by_key,
    split_into_deliveries,
    sort_by_event_time,
    is_number,
    random_prices,
    sum_valid_prices,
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

TWO_SECONDS = timedelta(seconds=2)


def expected_sums_with_ttl(ordered_prices, ttl=price_running.TTL):
    for name, rows in group_by_key(ordered_prices, 2).items():
        total, last_seen = 0.0, rows[0][1]
        for seq, ts, _, price in rows:
            total = (0.0 if ts - last_seen >= ttl else total) + (
                price if is_number(price) else 0.0
            )
            last_seen = ts
            yield seq, name, ts, total


def timer_sums(prices):
    for name, rows in group_by_key(sort_by_event_time(prices), 2).items():
        for timer_ts in {ts + TWO_SECONDS for _, ts, _, _ in rows}:
            yield name, timer_ts, sum_valid_prices(
                price for _, ts, _, price in rows if ts <= timer_ts
            ) or 0.0


def trailing_maxima(prices):
    for name, rows in group_by_key(sort_by_event_time(prices), 2).items():
        for index, (seq, ts, _, _) in enumerate(rows):
            window_prices = [
                row[3]
                for row in rows[max(index - 2, 0) : index + 1]
                if is_number(row[3])
            ]
            yield seq, name, ts, max(window_prices, default=None)


def smoothed_prices(prices):
    ema_by_name = {}
    for seq, _, name, price in sorted(prices, key=lambda row: row[0]):
        if price is not None and math.isfinite(price):
            ema_by_name[name] = (
                0.8 * ema_by_name[name] + 0.2 * price if name in ema_by_name else price
            )
            yield seq, name, ema_by_name[name]


@pytest.mark.parametrize(
    ("on_table", "on_stream", "model"),
    [
        (
            price_running.expiring_sums,
            partial(price_running.store_expiring_sums, delay=TWO_SECONDS),
            lambda prices: expected_sums_with_ttl(sort_by_event_time(prices)),
        ),
        (
            lambda df: price_running.timer_sums()(df),
            price_running.store_timer_sums,
            timer_sums,
        ),
        (
            price_running.trailing_maxima,
            price_running.store_trailing_maxima,
            trailing_maxima,
        ),
        (price_running.fold_prices, price_running.store_folded_prices, smoothed_prices),
    ],
    ids=["expiring sum", "timer sum", "trailing maximum", "fold"],
)
def test_batch_and_streaming_match_sequential_reference(
    spark, run, as_if_large, on_table, on_stream, model
):
    prices = random_prices(200)
    assert_same_rows(
        on_table(create_dataframe(spark, prices, "price_events")), model(prices)
    )
    streamed_df = run_with_restart(
        on_stream, run, "price_events", split_into_deliveries(prices, 2), closed=True
    )
    assert_same_rows(streamed_df, model(prices))


def test_idle_key_state_is_evicted(run, folder):
    prices = [
        (1, at(0), "idle", 1.0),
        (2, at(9.5), "active", 2.0),
        (3, at(10), "newest", 3.0),
    ]
    feed = Feed(folder / "input", "price_events").deliver(prices)
    price_running.store_expiring_sums(feed.stream(), run)
    assert rows_of(VersionedTable(run.state("totals")).read().select("name")) == [
        ("active",)
    ]


def test_timer_fires_only_after_watermark_passes_it(run, folder):
    feed = Feed(folder / "input", "price_events").deliver(
        [(1, at(0), "a", 1.0), (2, at(4), "b", 8.0)]
    )
    assert price_running.store_timer_sums(feed.stream(), run).isEmpty()
    feed.deliver([(3, at(2), "a", 2.0), (4, at(4.5), "b", 8.0)])
    assert rows_of(price_running.store_timer_sums(feed.stream(), run)) == [
        ("a", at(2), 3.0)
    ]


def test_row_behind_watermark_is_routed_to_late_log(run):
    batches = [[(1, at(10), "a", 1.0)], [(2, at(6.5), "a", 9.0), (3, at(7), "a", 5.0)]]
    maxima_df = run_with_restart(
        price_running.store_trailing_maxima, run, "price_events", batches, closed=True
    )
    assert_same_rows(maxima_df.select("seq", "max_price"), [(3, 5.0), (1, 5.0)])
    assert rows_of(run.log("late").read("seq bigint")) == [(2,)]


@pytest.mark.parametrize(
    ("ttl", "last_sum"), [(timedelta(hours=1), 7.0), (timedelta(milliseconds=1), 4.0)]
)
def test_wall_clock_ttl_expires_totals_between_batches(run, ttl, last_sum):
    batches = [[(1, None, None, 1.0), (2, None, None, 2.0)], [(3, None, None, 4.0)]]
    job = partial(price_running.store_wall_clock_sums, ttl=ttl)
    sums_df = run_with_restart(job, run, "price_events", batches).select(
        "seq", "running_sum"
    )
    assert_same_rows(sums_df, [(1, 1.0), (2, 3.0), (3, last_sum)])


def test_wall_clock_ttl_retains_keys_in_consecutive_batches_and_expires_idle_keys(
    run, folder
):
    batches = [
        [(1, None, "busy", 1.0), (2, None, "idle", 1.0)],
        [(3, None, "busy", 1.0)],
        [(4, None, "busy", 1.0), (5, None, "idle", 1.0)],
    ]
    stream_df = Feed(folder / "input", "price_events").deliver(*batches).stream()
    # Make the second micro-batch run longer than the state TTL.
    sleep_expr = "java_method('java.lang.Thread', 'sleep', if(seq = 3, 2100L, 0L))"
    delayed_df = stream_df.withColumn("pause", F.expr(sleep_expr))
    sums_df = price_running.store_wall_clock_sums(delayed_df, run, ttl=TWO_SECONDS)
    assert_same_rows(
        sums_df.select("seq", "running_sum"), enumerate([1.0, 1.0, 2.0, 3.0, 1.0], 1)
    )


def test_wall_clock_query_retains_state_between_consecutive_batches(spark, tables):
    sums_df = price_running_sum_wall_clock_ttl(spark, tables).drop("processed_at")
    prices = sorted(read_table_rows(tables, "price_events"), key=lambda row: row[0])
    expected = expected_sums_with_ttl([(seq, at(0), *rest) for seq, _, *rest in prices])
    assert_same_rows(sums_df, [(seq, name, total) for seq, name, _, total in expected])


def test_fold_query_matches_sequential_reference(spark, tables):
    expected = smoothed_prices(read_table_rows(tables, "price_events"))
    assert_same_rows(price_rolling_custom_fold(spark, tables), expected, tolerance=0)


def test_partial_count_window_is_buffered_across_batches(spark, run, at_both_sizes):
    numbers = [1, 2, 3, 4, 5, 6, 6]
    rows = [(seq, num, "hi" if num % 2 else "hello") for seq, num in enumerate(numbers)]
    rows += [
        (7, None, None),
        (8, 2**31 - 1, "a\nb"),
        (9, None, None),
        (10, 2**31 - 1, "a\nb"),
        (11, 1, ""),
    ]
    expected = [
        ("hi", 0, 2, 4),
        ("hello", 0, 3, 6),
        ("hello", 1, 6, 12),
        (None, 0, 9, 0),
        ("a\nb", 0, 10, 2**32 - 2),
    ]
    assert_same_rows(
        greetings.count_window_sums(create_dataframe(spark, rows, "greetings")),
        expected,
    )
    streamed_df = run_with_restart(
        greetings.write_count_window_sums,
        run,
        "greetings",
        split_into_deliveries(rows, 2),
    )
    assert_same_rows(streamed_df, expected)


def expected_running_max(rows):
    for name, group_rows in group_by_key(rows, 2).items():
        sums = list(accumulate(num or 0 for _, num, _ in group_rows))
        for row, total, max_total in zip(
            group_rows, sums, accumulate(sums, max), strict=True
        ):
            yield row[0], name, total, max_total


def test_associative_reduce_resumes_after_restart(spark, run, as_if_large):
    rng = random.Random(4)
    numbers = [None, -7, -1, 3, 2**31 - 1, -(2**31)]
    names = ["busy"] * 6 + ["", None]
    rows = [(seq, rng.choice(numbers), rng.choice(names)) for seq in range(300)]
    streamed_df = run_with_restart(
        greetings.store_reduced_greetings,
        run,
        "greetings",
        split_into_deliveries(rows, 2),
    )
    assert_same_rows(streamed_df, expected_running_max(rows))
    final_rows = [
        group[-1] for group in group_by_key(expected_running_max(rows), 1).values()
    ]
    assert_same_rows(
        greetings.reduce_greetings(create_dataframe(spark, rows, "greetings")),
        final_rows,
    )


def test_running_sum_and_converging_ema_distribute_hot_key_across_partitions(
    spark, as_if_large
):
    greeting_rows = [(seq, 1, "busy") for seq in range(1000)]
    price_rows = [(seq, None, "busy", 7.25 if seq else 1e6) for seq in range(1000)]
    sums_df = KeyedProcess(["name"], ["seq"], greetings.RUNNING_PEAK)(
        create_dataframe(spark, greeting_rows, "greetings")
    )
    ema_df = price_running.fold_prices(
        create_dataframe(spark, price_rows, "price_events")
    )
    for result_df, expected in (
        (sums_df, expected_running_max(greeting_rows)),
        (ema_df, smoothed_prices(price_rows)),
    ):
        rows = rows_of(result_df.select(F.spark_partition_id(), "*"))
        assert_same_rows([row[1:] for row in rows], expected)
        assert max(map(len, group_by_key(rows, 0).values())) < 400


def test_anomaly_detection_uses_full_price_history_across_restart(run, as_if_large):
    prices_by_name = {
        "steady": [16_777_216.0] * 30,
        "rising": [1.0, 2.0] * 12
        + [64.0, None, math.inf, 512.0, math.nan, 8192.0, 2.0**20, 1.0],
        None: [1.0],
    }
    prices = sorted(
        (3 * price_index + name_index, None, name, price)
        for name_index, (name, price_series) in enumerate(prices_by_name.items())
        for price_index, price in enumerate(price_series)
    )
    valid_rows = [row for row in prices if row[2] and math.isfinite(row[3] or math.nan)]
    expected = []
    for name, rows in group_by_key(valid_rows, 2).items():
        history, streak = [], 0
        for seq, _, _, price in rows:
            prior_mean = mean(history) if history else None
            is_abnormal = len(history) >= 5 and abs(price - prior_mean) > 2 * stdev(
                history
            )
            streak = streak + 1 if is_abnormal else 0
            expected.append(
                (seq, name, len(history), prior_mean, is_abnormal, streak, streak >= 3)
            )
            history.append(price)

    batches = [prices[:53], prices[53:]]
    scored_df = run_with_restart(
        price_anomalies.detect_anomalies, run, "price_events", batches
    )
    assert_same_rows(scored_df, expected)
    assert_same_rows(run.log("alerts").read("streak bigint"), [(3,), (4,)])
    assert run.quarantine.read("seq bigint").count() == 4
