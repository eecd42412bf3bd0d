"""Random test data with edge cases, and row-by-row reference implementations in pure Python."""

import math
import random
from collections import defaultdict

from tests.support import at

# One hot key gets about half of the rows. The rest are case or whitespace variants and edge cases.
KEYS = ["busy"] * 6 + ["a", "A", "a ", "", "뤼솔", None]
PRICES = [None, math.nan, 0.0, -2.5, 0.25, 1.5, 7.0, 40.75, 1024.0]


def random_user_events(count, seed=1, abnormal_share=0.7):
    """Generate ``user_events`` rows in seq order, with duplicates, nulls, ties and late events."""
    rng = random.Random(seed)
    rows = []
    current_time = 0
    for index in range(count):
        current_time += rng.choice(
            [0, 0, 1, 2, 5, 20, 30, 900 if index % 25 == 0 else 1]
        )
        ts = (
            None
            if rng.random() < 0.05
            else at(current_time - rng.choice([0, 0, 0, 1, 3]))
        )
        is_abnormal = None if rng.random() < 0.05 else rng.random() < abnormal_share
        rows += [(3 * index + 1, ts, rng.choice(KEYS), is_abnormal)] * rng.choice(
            [1] * 9 + [3]
        )
    return rows


def random_prices(count, seed=1, disorder=2):
    """Generate ``price_events`` rows in seq order, starting before the epoch, with late events."""
    rng = random.Random(seed)
    rows = []
    current_time = -12
    for index in range(count):
        current_time += rng.choice(
            [0, 0, 0.25, 0.5, 0.5, 1, 2, 5 if index % 10 == 0 else 0]
        )
        ts = (
            None
            if rng.random() < 0.05
            else at(current_time - rng.choice([0, 0, 0.5, disorder]))
        )
        rows.append((2 * index, ts, rng.choice(KEYS), rng.choice(PRICES)))
    return rows


def split_into_deliveries(rows, num_batches):
    """Split rows into at most ``num_batches`` consecutive batches."""
    batch_size = math.ceil(len(rows) / num_batches)
    return [
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    ]


def sort_by_event_time(rows):
    """Sort ``(seq, ts, ...)`` rows by timestamp, then seq, dropping rows with a null timestamp."""
    return sorted(
        (row for row in rows if row[1] is not None), key=lambda row: (row[1], row[0])
    )


def group_by_key(rows, key_field):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key_field]].append(row)
    return groups


def deduplicate_user_events(events):
    """Return the distinct events with a non-null user, sorted by seq."""
    return sorted(
        {event for event in events if event[2] is not None}, key=lambda event: event[0]
    )


def compute_streaks(events):
    """Yield ``(seq, user, ts, streak)`` for each distinct event with a non-null user."""
    streaks = defaultdict(int)
    for seq, ts, user, is_abnormal in deduplicate_user_events(events):
        streaks[user] = streaks[user] + 1 if is_abnormal else 0
        yield seq, user, ts, streaks[user]


def expected_alerts(events, threshold=3):
    return [row for row in compute_streaks(events) if row[3] >= threshold]


def is_number(price):
    return price is not None and not math.isnan(price)


def sum_valid_prices(prices):
    """Return the sum of the non-null, non-NaN prices, or None if there are none."""
    valid_prices = [price for price in prices if is_number(price)]
    return sum(valid_prices) if valid_prices else None
