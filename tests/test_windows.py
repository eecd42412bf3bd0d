"""Tests for time and session windows in batch and streaming modes."""

import math
from bisect import bisect_left, bisect_right
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.jobs import price_windows, ticks
from eventlens.operators.windows import time_windows
from eventlens.plans.price_windows import price_hourly_quantiles_approx
from tests.models import (
    group_by_key,
    split_into_deliveries,
    sort_by_event_time,
    is_number,
    random_prices,
)
from tests.support import (
    EPOCH,
    Feed,
    assert_same_rows,
    at,
    create_dataframe,
    rows_of,
    run_with_restart,
    read_table_rows,
)


def make_tick_rows(*times, key="hi"):
    return [(seq, key, time, time) for seq, time in enumerate(times)]


def test_tick_on_boundary_belongs_to_later_window(spark):
    counts_df = ticks.window_counts(
        create_dataframe(spark, make_tick_rows(1, 2, 3, 4, 5, 8, 9, 15, None), "ticks")
    )
    assert_same_rows(counts_df.drop("tick_key"), [(0, 5, 4), (5, 10, 3), (15, 20, 1)])


def test_sliding_windows_may_start_before_the_epoch(spark):
    df = create_dataframe(spark, make_tick_rows(1, 2, 3, 4, 5, 8, 9, 15), "ticks")
    counts_df = ticks.window_counts(df, slide=ticks.SLIDE).select(
        "window_start", "tick_count"
    )
    assert_same_rows(
        counts_df, [(-2, 2), (0, 4), (2, 4), (4, 3), (6, 2), (8, 2), (12, 1), (14, 1)]
    )


@pytest.mark.parametrize(
    ("times", "gap", "expected"),
    [
        ((1, 2, 3, 4, 8, 9, 15), ticks.WINDOW, [(1, 14, 6), (15, 20, 1)]),
        ((0, 5, 11), ticks.WINDOW, [(0, 10, 2), (11, 16, 1)]),
        ((-3, 0, 1, 2, 3, 4, 8, 9, 15), None, [(1, 30, 7)]),
    ],
    ids=["fixed gap", "touching spans merge", "own gaps"],
)
def test_batch_session_counts(spark, times, gap, expected):
    sessions_df = ticks.session_counts(
        create_dataframe(spark, make_tick_rows(*times), "ticks"), gap
    )
    assert_same_rows(sessions_df.drop("tick_key"), expected)


def test_long_gap_duration_merges_session_across_slices(spark, as_if_large):
    rows = [(0, "hi", 0, 500), *((seq, "hi", 10 * seq, 1) for seq in range(1, 53))]
    sessions_df = ticks.session_counts(create_dataframe(spark, rows, "ticks")).drop(
        "tick_key"
    )
    assert_same_rows(sessions_df, [(0, 501, 51), (510, 511, 1), (520, 521, 1)])


def test_tick_at_max_event_time_still_extends_session(run):
    batches = [
        make_tick_rows(0) + make_tick_rows(5, key=None),
        make_tick_rows(5, key='a,"\n'),
        make_tick_rows(5),
    ]
    job = partial(ticks.write_session_counts, gap=ticks.WINDOW)
    sessions_df = run_with_restart(job, run, "ticks", batches, closed=True)
    assert_same_rows(
        sessions_df, [("hi", 0, 10, 2), (None, 5, 10, 1), ('a,"\n', 5, 10, 1)]
    )


def test_open_windows_are_flushed_when_feed_closes(run, folder):
    feed = Feed(folder / "input", "ticks", closable=True).deliver(
        make_tick_rows(-7, 1, 2, 12)
    )
    assert_same_rows(
        ticks.write_window_counts(feed.stream(), run),
        [("hi", -10, -5, 1), ("hi", 0, 5, 2)],
    )
    assert ticks.write_window_counts(feed.close().stream(), run).count() == 3


@pytest.mark.parametrize(
    ("on_table", "on_stream"),
    [
        (price_windows.window_totals, price_windows.store_window_totals),
        (
            partial(price_windows.window_totals, slide=price_windows.SLIDE),
            partial(price_windows.store_window_totals, slide=price_windows.SLIDE),
        ),
        (price_windows.session_totals, price_windows.store_session_totals),
    ],
    ids=["tumbling", "sliding", "session"],
)
def test_out_of_order_stream_matches_batch_windows(
    spark, run, as_if_large, on_table, on_stream
):
    prices = random_prices(300, disorder=3)
    streamed_df = run_with_restart(
        on_stream, run, "price_events", split_into_deliveries(prices, 3), closed=True
    )
    assert_same_rows(
        streamed_df, on_table(create_dataframe(spark, prices, "price_events"))
    )


def test_streaming_and_batch_window_summaries_match_reference(spark, run, as_if_large):
    prices = random_prices(300, disorder=3)
    window_fn = price_windows.price_summary()
    keyed_prices = [
        ((name, ts.replace(second=0, microsecond=0)), price)
        for _, ts, name, price in sort_by_event_time(prices)
        if is_number(price)
    ]
    expected = []
    for (name, start), rows in group_by_key(keyed_prices, 0).items():
        values = [price for _, price in rows]
        expected.append(
            (
                name,
                start,
                start + window_fn.size,
                len(values),
                values[0],
                values[-1],
                median(values),
            )
        )

    job = partial(price_windows.store_window_logic, logic=window_fn)
    assert_same_rows(
        run_with_restart(
            job, run, "price_events", split_into_deliveries(prices, 3), closed=True
        ),
        expected,
    )
    assert_same_rows(
        window_fn(create_dataframe(spark, prices, "price_events")), expected
    )


def test_custom_sliding_window_aggregate_matches_builtin_sum(spark, run):
    prices = random_prices(200, disorder=3)
    window_fn = replace(
        price_windows.price_aggregate(np.sum, "total"), slide=price_windows.SLIDE
    )
    job = partial(price_windows.store_window_logic, logic=window_fn)
    streamed_df = run_with_restart(
        job, run, "price_events", split_into_deliveries(prices, 2), closed=True
    )
    prices_df = create_dataframe(spark, prices, "price_events")
    assert_same_rows(
        streamed_df, price_windows.window_totals(prices_df, slide=window_fn.slide)
    )


def test_windows_do_not_depend_on_the_session_time_zone(spark, setting):
    setting("spark.sql.session.timeZone", "America/New_York")
    dst_gap_start = datetime(2025, 3, 9, 2)
    df = create_dataframe(
        spark, [(dst_gap_start + timedelta(minutes=30),)], "ts timestamp_ntz"
    )
    hourly_df = time_windows(df, [], "ts", {"n": F.count("*")}, size=timedelta(hours=1))
    assert rows_of(hourly_df) == [
        (dst_gap_start, dst_gap_start + timedelta(hours=1), 1)
    ]


def test_windows_of_any_length_align_to_the_epoch(spark):
    df = create_dataframe(spark, [(at(1),)], "ts timestamp_ntz")
    size = timedelta(seconds=11)
    windows_df = time_windows(df, [], "ts", {"n": F.count("*")}, size=size)
    assert rows_of(windows_df) == [(EPOCH, EPOCH + size, 1)]


def test_resent_events_are_deduplicated_across_restart(run):
    first = [
        (1, at(1), "a", 0.0),
        (2, at(1), "a", math.nan),
        (3, at(1), None, None),
        (4, None, "a", 1.0),
    ]
    second = [
        (5, at(1), "a", -0.0),
        (6, at(1), "a", math.nan),
        (7, at(1), None, None),
        (8, at(1), "a", None),
    ]
    deduped_df = run_with_restart(
        price_windows.drop_resends, run, "price_events", [first, second], closed=True
    )
    assert_same_rows(
        deduped_df.drop("ts"), [("a", 0.0), ("a", math.nan), ("a", None), (None, None)]
    )


def assert_quantiles_are_close(estimates_df, prices):
    keyed_prices = [
        (ts.replace(minute=0, second=0, microsecond=0), price)
        for _, ts, _, price in prices
        if ts and price is not None and math.isfinite(price)
    ]
    hourly_prices = {
        hour: sorted(price for _, price in rows)
        for hour, rows in group_by_key(keyed_prices, 0).items()
    }
    assert_same_rows(
        estimates_df.select("hour_start", "price_count"),
        [(hour, len(values)) for hour, values in hourly_prices.items()],
    )
    for hour, count, *quantiles in rows_of(estimates_df):
        for probability, value in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            low_rank = bisect_left(hourly_prices[hour], value)
            high_rank = bisect_right(hourly_prices[hour], value)
            assert low_rank < high_rank
            assert low_rank / count - 0.005 <= probability <= high_rank / count + 0.005


def test_hourly_quantiles_skip_non_finite_prices(run):
    prices = [
        (-1, at(-12), "a", math.inf),
        (-2, at(-12), "a", -math.inf),
        *random_prices(300),
    ]
    job = price_windows.estimate_hourly_quantiles
    assert_quantiles_are_close(
        run_with_restart(
            job, run, "price_events", split_into_deliveries(prices, 2), closed=True
        ),
        prices,
    )


def test_quantile_query_stays_within_error_bounds(spark, larger_tables):
    estimates_df = price_hourly_quantiles_approx(spark, larger_tables)
    assert_quantiles_are_close(
        estimates_df, read_table_rows(larger_tables, "price_events")
    )


def test_session_function_receives_complete_sessions_across_restart(
    spark, run, as_if_large
):
    first = make_tick_rows(0, 0, 1, 6) + make_tick_rows(6, key=None)
    second = make_tick_rows(9, 15, None) + make_tick_rows(6, 30, 32, 37, key=None)
    expected = [
        ("hi", 0, 14, 5, 2.0),
        ("hi", 15, 20, 1, None),
        (None, 6, 11, 2, 0.0),
        (None, 30, 42, 3, 3.5),
    ]
    assert_same_rows(
        ticks.session_interval_stats(create_dataframe(spark, first + second, "ticks")),
        expected,
    )
    streamed_df = run_with_restart(
        ticks.store_session_rhythms, run, "ticks", [first, second], closed=True
    )
    assert_same_rows(streamed_df, expected)


def test_count_window_function_waits_for_full_windows_across_restart(run, as_if_large):
    prices, expected = random_prices(200), []
    for name, rows in group_by_key(
        [row for row in prices if is_number(row[3])], 2
    ).items():
        for window_index, (first, last) in enumerate(
            zip(rows[::3], rows[2::3], strict=False)
        ):
            if first[3] != last[3]:
                expected.append(
                    (name, window_index, first[0], last[0], last[3] - first[3])
                )
    job = partial(price_windows.store_price_moves, size=3)
    assert_same_rows(
        run_with_restart(job, run, "price_events", split_into_deliveries(prices, 2)),
        expected,
    )


def test_country_lookup_includes_contacts_added_after_initial_read(spark, run, folder):
    def make_contact_rows(seq, name):
        return [
            (seq, seq, f'{{"name": "{name}", "addr": {{"country": "{name}land"}}}}')
        ]

    contacts_feed = Feed(folder / "contacts", "contacts").deliver(
        make_contact_rows(1, "old")
    )
    contacts_df = spark.read.parquet(contacts_feed.folder.path)
    contacts_feed.deliver(make_contact_rows(2, "new"))
    feed = Feed(folder / "input", "price_events", closable=True).deliver(
        [(1, at(5), "new", 2.0)]
    )
    totals_df = price_windows.total_by_country(feed.close().stream(), contacts_df, run)
    assert rows_of(totals_df) == [("newland", at(0), 1, 2.0)]
