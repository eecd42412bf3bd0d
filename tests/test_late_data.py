"""Tests for late data. Lateness is evaluated per row, so batch boundaries do not affect results."""

from datetime import timedelta

import pytest

from eventlens.jobs import late_data
from eventlens.operators.lateness import delay_sweep
from tests.models import (
    group_by_key,
    split_into_deliveries,
    random_prices,
    sum_valid_prices,
)
from tests.support import (
    EPOCH,
    Feed,
    assert_same_rows,
    at,
    delete_last_commit,
    create_dataframe,
    rows_of,
    run_with_restart,
)

WINDOW = timedelta(seconds=5)


def classify_lateness_by_window(prices, delay=timedelta(seconds=3)):
    """Group prices by name and window, flagging whether each arrived before its window closed."""
    max_event_time, classified_rows = None, []
    for _, ts, name, price in prices:
        if ts is not None:
            start = ts - (ts - EPOCH) % WINDOW
            is_on_time = (
                max_event_time is None or start + WINDOW > max_event_time - delay
            )
            classified_rows.append(((name, start, start + WINDOW), price, is_on_time))
            max_event_time = max(max_event_time or ts, ts)
    return group_by_key(classified_rows, 0)


@pytest.mark.parametrize("deliveries", [1, 3])
def test_late_prices_are_counted_but_excluded_from_totals(
    run, at_both_sizes, deliveries
):
    prices = random_prices(200, disorder=6)
    expected = []
    for window, rows in classify_lateness_by_window(prices).items():
        on_time_prices = [price for _, price, is_on_time in rows if is_on_time]
        expected.append(
            (
                *window,
                len(on_time_prices),
                len(rows) - len(on_time_prices),
                sum_valid_prices(on_time_prices),
            )
        )
    assert any(row[4] for row in expected)
    job = late_data.total_prices_dropping_late
    assert_same_rows(
        run_with_restart(
            job, run, "price_events", split_into_deliveries(prices, deliveries)
        ),
        expected,
    )


def test_late_prices_update_window_totals_exactly_once(run, folder, at_both_sizes):
    prices = random_prices(200, disorder=40)
    feed = Feed(folder / "input", "price_events").deliver(
        *split_into_deliveries(prices, 3)
    )
    late_data.total_prices_with_corrections(feed.stream(), run)
    delete_last_commit(run)
    expected = [
        (*window, len(rows), sum_valid_prices(price for _, price, _ in rows))
        for window, rows in classify_lateness_by_window(prices).items()
    ]
    assert_same_rows(
        late_data.total_prices_with_corrections(feed.stream(), run), expected
    )


def test_late_tick_is_dropped_only_from_closed_windows(run):
    batches = [
        [(1, "a", 9, 0)],
        [(2, "b", 9, 0), (3, "a", 7, 0), (4, "a", 3, 0), (5, "a", None, 0)],
    ]
    windows_df = run_with_restart(
        late_data.count_ticks_dropping_late, run, "ticks", batches, closed=True
    )
    expected = [("a", 6, 2), ("a", 8, 1), ("b", 6, 1), ("b", 8, 1)]
    assert_same_rows(
        windows_df,
        [
            (key, at(start / 1000), at((start + 5) / 1000), n)
            for key, start, n in expected
        ],
    )
    assert late_data.count_dropped_ticks(run) == 1


def test_delay_sweep_distinguishes_late_rows_from_dropped_rows(spark, at_both_sizes):
    event_times = [10, 9, 10, None, 4, 12, 11]
    df = create_dataframe(
        spark, list(enumerate(map(at, event_times))), "seq bigint, ts timestamp_ntz"
    )
    sweep_df = delay_sweep(df, "seq", "ts", WINDOW, [0, 1, 5, 6])
    assert rows_of(sweep_df) == [(0, 6, 3, 2), (1, 6, 1, 1), (5, 6, 1, 1), (6, 6, 0, 0)]
    assert rows_of(delay_sweep(df.limit(0), "seq", "ts", WINDOW, [3])) == [(3, 0, 0, 0)]
