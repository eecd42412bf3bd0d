"""Worked examples, verifiable by hand, using the sample payments and contacts in FIXTURES.md."""

import json
import math
import re
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest

from eventlens.custom.rows import flat_map_rows, map_rows
from eventlens.custom.windows import WindowLogic
from eventlens.jobs import (
    contacts,
    countries,
    late_data,
    price_running,
    price_windows,
    streak_history,
)
from tests.support import assert_same_rows, at, create_dataframe

# Eight payments by two people, in arrival order. Event times are up to two seconds out of order.
PAYMENTS = [
    (1, at(1), "Alice", 110.1),
    (2, at(4), "Bob", 30.2),
    (3, at(3), "Alice", 20.0),
    (4, at(2), "Bob", 53.1),
    (5, at(5), "Alice", 13.1),
    (6, at(3), "Bob", 3.1),
    (7, at(7), "Bob", 16.1),
    (8, at(10), "Alice", 20.1),
]
# Four contacts as (id, name, tel, country, city).
PEOPLE = [
    (1, "Brink", 123, "Germany", "Berlin"),
    (2, "hello", 135, "China", "Shanghai"),
    (3, "world", 124, "USA", "NewYork"),
    (4, "Milli", 32, "China", "Hangzhou"),
]
# Prices are stored as 32-bit floats.
FLOAT_TOLERANCE = 1e-6


@pytest.fixture
def payments(spark):
    return create_dataframe(spark, PAYMENTS, "price_events")


@pytest.fixture
def people(spark):
    rows = []
    for contact_id, name, tel, country, city in reversed(PEOPLE):
        record = {"name": name, "tel": tel, "addr": {"country": country, "city": city}}
        rows.append((contact_id, contact_id, json.dumps(record)))
    return create_dataframe(spark, rows, "contacts")


def assert_results_by_name(result, **expected):
    """Assert that (name, *timestamps, value) rows match the (*seconds, value) tuples per name."""
    expected_rows = [
        (name, *map(at, seconds), value)
        for name, entries in expected.items()
        for *seconds, value in entries
    ]
    assert_same_rows(result, expected_rows, FLOAT_TOLERANCE)


def test_tumbling_window_totals(payments):
    assert_results_by_name(
        price_windows.window_totals(payments),
        Alice=[(0, 5, 130.1), (5, 10, 13.1), (10, 15, 20.1)],
        Bob=[(0, 5, 86.4), (5, 10, 16.1)],
    )


def test_sliding_window_totals(payments):
    assert_results_by_name(
        price_windows.window_totals(payments, slide=price_windows.SLIDE).drop(
            "window_end"
        ),
        Alice=[
            (-2, 110.1),
            (0, 130.1),
            (2, 33.1),
            (4, 13.1),
            (6, 20.1),
            (8, 20.1),
            (10, 20.1),
        ],
        Bob=[(-2, 53.1), (0, 86.4), (2, 86.4), (4, 46.3), (6, 16.1)],
    )


def test_session_window_totals(spark):
    sparse_payments = [*PAYMENTS[:4], (7, at(8), "Bob", 16.1), PAYMENTS[7]]
    assert_results_by_name(
        price_windows.session_totals(
            create_dataframe(spark, sparse_payments, "price_events")
        ),
        Alice=[(1, 8, 130.1), (10, 15, 20.1)],
        Bob=[(2, 13, 99.4)],
    )


def test_array_aggregate_receives_entire_window(spark):
    missing_price_rows = [(9, at(1), "Cleo", None), (10, at(2), "Cleo", math.nan)]
    logic = price_windows.price_aggregate(np.mean, "mean")
    assert_results_by_name(
        logic(create_dataframe(spark, PAYMENTS + missing_price_rows, "price_events")),
        Alice=[(0, 5, 65.05), (5, 10, 13.1), (10, 15, 20.1)],
        Bob=[(0, 5, 28.8), (5, 10, 16.1)],
        Cleo=[(0, 5, None)],
    )


def test_window_logic_receives_key_bounds_and_sorted_rows(payments):
    def summarize_window(window, rows):
        yield window.key[0], (window.end - window.start).seconds, rows.seq.tolist()

    schema = "key string, seconds int, seqs array<bigint>"
    logic = WindowLogic(
        ["name"], "ts", timedelta(seconds=20), ["seq"], summarize_window, schema, ["ts"]
    )
    summary_df = logic(payments).select("key", "seconds", "seqs")
    assert_same_rows(
        summary_df, [("Alice", 20, [1, 3, 5, 8]), ("Bob", 20, [4, 6, 2, 7])]
    )


def test_trailing_maxima(payments):
    assert_results_by_name(
        price_running.trailing_maxima(payments).drop("seq"),
        Alice=[(1, 110.1), (3, 110.1), (5, 110.1), (10, 20.1)],
        Bob=[(2, 53.1), (3, 53.1), (4, 53.1), (7, 30.2)],
    )


def test_running_sum_expires_exactly_at_ttl(payments):
    assert_results_by_name(
        price_running.expiring_sums(payments, ttl=timedelta(seconds=3)).drop("seq"),
        Alice=[(1, 110.1), (3, 130.1), (5, 143.2), (10, 20.1)],
        Bob=[(2, 53.1), (3, 56.2), (4, 86.4), (7, 16.1)],
    )


def test_timer_sums_include_payments_up_to_firing_time(payments):
    assert_results_by_name(
        price_running.timer_sums()(payments),
        Alice=[(3, 130.1), (5, 143.2), (7, 143.2), (12, 163.3)],
        Bob=[(4, 86.4), (5, 86.4), (6, 86.4), (9, 102.5)],
    )


def test_payment_is_late_only_after_window_closes(payments):
    assert late_data.late_prices(payments).isEmpty()
    late_df = late_data.late_prices(payments, delay=timedelta(0))
    assert_same_rows(late_df.select("seq", "late_ms"), [(6, 2000)])


def test_late_normal_event_triggers_one_alert_and_suppresses_another(spark):
    arrivals = [
        (1, True),
        (2, True),
        (4, True),
        (3, False),
        (5, True),
        (6, True),
        (None, False),
    ]
    events = [
        (seq, at(second), "a", flag) for seq, (second, flag) in enumerate(arrivals)
    ]
    alerts_df = streak_history.order_dependent_alerts(
        create_dataframe(spark, events * 2, "user_events")
    )
    assert_same_rows(
        alerts_df.select("seq", "alert_order"), [(2, "arrival"), (5, "event_time")]
    )


def test_contacts_are_previewed_labelled_and_split(people):
    assert_same_rows(contacts.preview_contacts(people).select("id"), [(1,), (2,), (3,)])
    assert_same_rows(
        contacts.labelled_contacts(people).select("id", "telephone"),
        [("1_Brink", "123"), ("2_hello", "135"), ("3_world", "124"), ("4_Milli", "32")],
    )
    assert_same_rows(
        contacts.explode_name_parts(people, "i").select("id", "piece"),
        [
            (1, "Br"),
            (1, "nk"),
            (2, "hello"),
            (3, "world"),
            (4, "M"),
            (4, "ll"),
            (4, ""),
        ],
    )


def test_contacts_are_joined_and_grouped(spark, people):
    ages = [(1, 18), (2, 30), (3, 25), (4, 10)]
    joined_df = contacts.join_ages(
        people, create_dataframe(spark, ages, "contact_ages")
    )
    assert_same_rows(joined_df.select("id", "age"), ages)
    assert_same_rows(
        countries.count_and_max(people),
        [("Germany", 1, 123), ("China", 2, 135), ("USA", 1, 124)],
    )


def test_map_and_flat_map_extract_countries_and_cities(people):
    schema = "seq bigint, id bigint, place string"
    countries_df = map_rows(people, contacts.country_of, schema).drop("seq")
    cities_df = flat_map_rows(people, contacts.cities_of, schema).drop("seq")
    assert_same_rows(
        countries_df, [(contact_id, country) for contact_id, *_, country, _ in PEOPLE]
    )
    assert_same_rows(cities_df, [(contact_id, city) for contact_id, *_, city in PEOPLE])


def test_readme_examples_run(capsys):
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    exec(
        "\n".join(re.findall(r"```python\n(.*?)```", readme, re.DOTALL)),
        {"__name__": "readme"},
    )
    stdout_lines = capsys.readouterr().out.replace(" ", "").splitlines()
    assert (
        stdout_lines.count("|3|ana|2|7|")
        == stdout_lines.count("|3|ana|7|")
        == stdout_lines.count("|3|ana|")
        == 1
    )
