"""Tests for the contact jobs. All records, valid or malformed, are synthetic."""

import json
from functools import partial

from eventlens.custom.json_records import parse_json_object, json_record_udf
from eventlens.jobs import contacts, countries
from eventlens.jobs.contact_history import ContactHistory
from eventlens.plans import contacts as queries
from tests.support import (
    Feed,
    assert_same_rows,
    delete_last_commit,
    create_dataframe,
    rows_of,
    run_with_restart,
    read_table_rows,
)

MAX_LONG = 2**63 - 1


def make_contact_row(seq, contact_id, tel, country, name="Ilvi"):
    return (
        seq,
        contact_id,
        json.dumps({"name": name, "tel": tel, "addr": {"country": country}}),
    )


# Four synthetic contacts, two of them in the same country.
CONTACTS = [
    make_contact_row(1, 1, 123, "Germany"),
    make_contact_row(2, 2, 135, "China"),
    make_contact_row(3, 3, 124, "USA"),
    make_contact_row(4, 4, 32, "China"),
]


def expected_incremented_tel(tables_dir):
    for seq, contact_id, data in read_table_rows(tables_dir, "contacts"):
        record = parse_json_object(data) or {}
        tel = record.get("tel")
        if type(tel) is int and -MAX_LONG - 1 <= tel < MAX_LONG:
            yield seq, contact_id, {**record, "tel": tel + 1}


def to_canonical_json(record):
    return json.dumps(record, sort_keys=True)


def test_name_split_keeps_empty_parts_and_uses_literal_delimiter(spark):
    rows = [
        make_contact_row(1, 1, 0, "x", ".a..b"),
        make_contact_row(2, 2, 0, "x", ""),
        make_contact_row(3, 3, 0, "x", None),
    ]
    df = create_dataframe(spark, rows, "contacts")
    parts_df = contacts.explode_name_parts(df, ".").select("seq", "piece_no", "piece")
    assert_same_rows(
        parts_df, [(1, 0, ""), (1, 1, "a"), (1, 2, ""), (1, 3, "b"), (2, 0, "")]
    )


def test_parse_contact_requires_unquoted_int32_tel():
    tels = [7, "7", 7.0, True, 2**31, None]
    parsed = [
        row
        for tel in tels
        for row in contacts.parse_contact(make_contact_row(1, 1, tel, "x")[2])
    ]
    assert parsed == [("Ilvi", 7, "x")]


def test_increment_query_changes_only_tel(spark, larger_tables):
    result_df = queries.contact_tel_increment(spark, larger_tables)
    assert_same_rows(
        [
            (*row[:3], to_canonical_json(json.loads(row[3])))
            for row in rows_of(result_df)
        ],
        [
            (seq, contact_id, record["tel"], to_canonical_json(record))
            for seq, contact_id, record in expected_incremented_tel(larger_tables)
        ],
    )


def test_filter_query_matches_only_country_field(spark, larger_tables):
    filtered_df = queries.contact_update_country_filter(spark, larger_tables)
    expected = []
    for seq, contact_id, record in expected_incremented_tel(larger_tables):
        country = (
            record["addr"].get("country")
            if isinstance(record.get("addr"), dict)
            else None
        )
        if isinstance(country, str) and "China" in country:
            expected.append(
                (seq, contact_id, country, record["tel"], to_canonical_json(record))
            )
    assert_same_rows(
        [
            (*row[:4], to_canonical_json(json.loads(row[4])))
            for row in rows_of(filtered_df)
        ],
        expected,
    )


def test_filter_quarantines_invalid_records_regardless_of_country(run):
    escaped_row = (1, None, '{"tel": -1, "addr": {"country": "Indo\\u0043hina"}}')
    unmatched_rows = [
        make_contact_row(2, 2, 5, "china"),
        make_contact_row(3, 3, 5, "x", "China"),
        make_contact_row(4, 4, 5, ["China"]),
    ]
    invalid_rows = [
        make_contact_row(5, 5, MAX_LONG, "China"),
        make_contact_row(6, 6, "5", "x"),
        (7, 7, None),
    ]
    job = partial(contacts.edit_and_filter, country_part="China")
    filtered_df = run_with_restart(
        job, run, "contacts", [[escaped_row, *unmatched_rows], invalid_rows]
    )
    assert rows_of(filtered_df.drop("data")) == [(1, None, "IndoChina", 0)]
    assert_same_rows(
        run.quarantine.read("seq bigint, id bigint, data string"), invalid_rows
    )


def test_contact_edit_accepts_custom_python_udf(spark, folder):
    rows = [
        make_contact_row(1, 1, 21, "x"),
        make_contact_row(2, 2, "21", "x"),
        (3, 3, "{"),
    ]
    double_tel = json_record_udf(lambda record: {**record, "tel": 2 * record["tel"]})
    result_df = contacts.store_edited_contacts(
        create_dataframe(spark, rows, "contacts"), folder, double_tel
    )
    assert rows_of(result_df) == [(1, 1, 42, make_contact_row(1, 1, 42, "x")[2])]
    assert_same_rows(
        spark.read.parquet((folder / "quarantine").path).drop("delivery"), rows[1:]
    )


def test_contact_upsert_is_order_independent_and_idempotent(
    spark, folder, at_both_sizes
):
    batches = {
        1: [make_contact_row(1, 7, 1, "old"), make_contact_row(2, 8, 2, "only")],
        2: [make_contact_row(3, 7, 3, "new"), make_contact_row(4, None, 4, "no id")],
        3: [(5, 7, "[]"), (6, 8, None)],
    }
    latest = contacts.LatestContacts(folder)
    for batch_id in (2, 3, 1, 2):
        latest.merge(create_dataframe(spark, batches[batch_id], "contacts"), batch_id)
    assert_same_rows(
        latest.read().select("id", "seq", "country"), [(7, 3, "new"), (8, 2, "only")]
    )
    assert_same_rows(latest.quarantine.read("seq bigint"), [(4,), (5,), (6,)])


def test_stream_stream_join_state_survives_restart(spark, run, folder):
    first_batch = [make_contact_row(seq, 1, seq, "x") for seq in range(40)]
    second_batch = [make_contact_row(50, 2, 0, "x"), make_contact_row(51, None, 0, "x")]
    age_batches = [[(2, 30)] * 20 + [(None, 1)], [(1, 18), (1, 18), (1, None)]]
    static_dfs = (
        create_dataframe(spark, first_batch + second_batch, "contacts"),
        create_dataframe(spark, age_batches[0] + age_batches[1], "contact_ages"),
    )
    left = Feed(folder / "left", "contacts")
    right = Feed(folder / "right", "contact_ages")
    assert contacts.join_age_streams(
        left.deliver(first_batch).stream(), right.deliver(age_batches[0]).stream(), run
    ).isEmpty()
    joined_df = contacts.join_age_streams(
        left.deliver(second_batch).stream(), right.deliver(age_batches[1]).stream(), run
    )
    assert joined_df.count() == 40 * 3 + 20
    assert_same_rows(joined_df, contacts.join_ages(*static_dfs))


def test_changelog_emits_insert_then_update_before_and_after(spark, run, at_both_sizes):
    rows = [
        *CONTACTS,
        make_contact_row(5, None, 1, "China"),
        make_contact_row(6, None, "+200", "China"),
        (7, None, None),
    ]
    expected = [
        (1, "+I", "Germany", 1, 123),
        (2, "+I", "China", 1, 135),
        (3, "+I", "USA", 1, 124),
        (4, "-U", "China", 1, 135),
        (4, "+U", "China", 2, 135),
        (6, "-U", "China", 2, 135),
        (6, "+U", "China", 2, 200),
        (7, "+I", None, 0, None),
    ]
    assert_same_rows(
        countries.count_and_max_changes(create_dataframe(spark, rows, "contacts")),
        expected,
    )
    job = countries.publish_count_and_max_changes
    assert_same_rows(
        run_with_restart(job, run, "contacts", [rows[:3], rows[3:]]), expected
    )


def test_rolling_sum_recovers_from_int64_overflow(spark, run):
    rows = [
        *CONTACTS,
        make_contact_row(5, 5, MAX_LONG, "USA"),
        make_contact_row(6, 6, "1", "USA"),
        make_contact_row(7, 7, -200, "USA"),
    ]
    expected = [
        (1, "Germany", 123),
        (2, "China", 135),
        (3, "USA", 124),
        (4, "China", 167),
        (5, "USA", None),
        (7, "USA", MAX_LONG - 76),
    ]
    assert_same_rows(
        countries.rolling_tel_sums(create_dataframe(spark, rows, "contacts")), expected
    )
    job = countries.publish_rolling_tel_sums
    assert_same_rows(
        run_with_restart(job, run, "contacts", [rows[:5], rows[5:]]), expected
    )


def test_countries_are_deduplicated_across_restart(run):
    batches = [
        [*CONTACTS, (5, 5, None)],
        [
            make_contact_row(6, 6, 0, "China"),
            make_contact_row(7, 7, 0, "china"),
            (8, 8, "{"),
        ],
    ]
    countries_df = run_with_restart(
        countries.publish_new_countries, run, "contacts", batches
    )
    assert_same_rows(
        countries_df,
        [("Germany", 1), ("China", 2), ("USA", 3), (None, 5), ("china", 7)],
    )


def test_top_tels_update_after_each_batch(spark, run, folder, at_both_sizes):
    feed = Feed(folder / "input", "contacts")
    aggregate = countries.LargestTels()
    cumulative_rows = []
    for batch in (
        CONTACTS,
        [make_contact_row(5, 5, 124, "China"), make_contact_row(6, 6, 0, "USA")],
    ):
        cumulative_rows += batch
        top_tels_df = countries.keep_tel_aggregate(
            feed.deliver(batch).stream(), run, aggregate
        )
        assert_same_rows(
            top_tels_df,
            countries.aggregate_tels(
                create_dataframe(spark, cumulative_rows, "contacts"), aggregate
            ),
        )
        delete_last_commit(run)
    assert_same_rows(
        top_tels_df,
        [("China", 1, 135), ("China", 2, 124), ("Germany", 1, 123), ("USA", 1, 124)],
    )


def test_country_is_removed_when_last_contact_is_retracted(run, at_both_sizes):
    updates = [
        make_contact_row(5, 3, 100, "China"),
        (6, 1, "broken"),
        make_contact_row(7, None, 1, "USA"),
        make_contact_row(8, 4, 32, "China"),
    ]
    job = partial(
        countries.keep_current_tel_aggregate, aggregate=countries.CountAndSum()
    )
    assert rows_of(run_with_restart(job, run, "contacts", [CONTACTS, updates])) == [
        ("China", 3, 267)
    ]
    changelog_df = run.log("contact_changes").read(
        "op string, id bigint, country string"
    )
    changes_df = changelog_df.where("id = 3")
    assert_same_rows(
        changes_df, [("+I", 3, "USA"), ("-U", 3, "USA"), ("+U", 3, "China")]
    )


def test_edit_preserves_unpaired_surrogates_and_backslashes(spark):
    names = [r"\ud83d", r"\\ud83d", r"\\\uDC00\n", "\\" + "u005cud83d", r"🙂 \"\\"]
    records = [
        f'{{"name": "{name}", "tel": 1, "addr": {{"tel": 7}}}}' for name in names
    ]
    df = create_dataframe(
        spark, [(seq, 1, data) for seq, data in enumerate(records)], "contacts"
    )
    edited = sorted(rows_of(contacts.with_incremented_tel(df).select("seq", "edited")))
    expected = [{**json.loads(data), "tel": 2} for data in records]
    assert [json.loads(data) for _, data in edited] == expected


def test_top_two_changelog_emits_each_insert_and_delete_once(run, as_if_large):
    tels = [5, 0, 5, 5, 7, None, *[1] * 40, 6]
    rows = [make_contact_row(seq, None, tel, None) for seq, tel in enumerate(tels)]
    job = partial(
        countries.publish_tel_aggregate_changes, aggregate=countries.UnrankedTopTels()
    )
    changes_df = run_with_restart(job, run, "contacts", [rows[:3], rows[3:]]).drop(
        "country"
    )
    expected = [(0, "+I", 5), (2, "+I", 5), (4, "+I", 7), (4, "-D", 5), (46, "+I", 6)]
    assert_same_rows(changes_df, [*expected, (46, "-D", 5)])


def test_late_arriving_record_is_merged_into_history_in_order(
    spark, folder, as_if_large
):
    initial_rows = [make_contact_row(seq, 1, 10, "x") for seq in range(0, 80, 2)] + [
        make_contact_row(99, 2, None, None)
    ]
    late_rows = [
        make_contact_row(41, 1, 20, "x"),
        make_contact_row(43, None, 0, "x"),
        (45, 1, "[]"),
    ]
    history = ContactHistory(folder)
    for batch_id, batch in [(1, initial_rows), (2, late_rows), (2, late_rows)]:
        history.merge(create_dataframe(spark, batch, "contacts"), batch_id)
    assert_same_rows(
        history.read().drop("name", "country"),
        [(1, 0, 41, "10"), (1, 41, 42, "20"), (1, 42, None, "10"), (2, 99, None, None)],
    )
    assert_same_rows(history.quarantine.read("seq bigint"), [(43,), (45,)])
