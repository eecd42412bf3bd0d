"""Tests for the word count jobs."""

import json
import random
import sys
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from eventlens.formats.lines import write_text_lines
from eventlens.functions.text import words
from eventlens.jobs import words as jobs
from eventlens.plans.words import frequent_words_approx
from eventlens.sinks.versioned_table import VersionedTable
from tests.models import split_into_deliveries
from tests.support import (
    assert_same_rows,
    create_dataframe,
    physical_plan,
    rows_of,
    run_with_restart,
    read_table_rows,
)

WORD_LIST = [(0, "zero"), (1, "shared"), (2, "shared")]


def read_output_lines(location):
    return sorted(
        line
        for file in Path(location.path).rglob("part-*")
        for line in file.read_text().splitlines()
    )


def test_tokenization_matches_python_str_split(spark):
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    ]
    text = "".join(characters)
    df = create_dataframe(spark, [(text,)], "text string")
    assert df.select(words(F.col("text"))).first()[0] == text.split()


def test_word_count_output_respects_lines_per_file(folder):
    source = (folder / "input").make_folder()
    Path(source.path, "a.txt").write_text("To be,--that  (a,1)\n\nto To\n")
    Path(source.path, "b.txt").write_text("\tTo")
    counts = jobs.count_text_files(source, folder / "output", lines_per_file=3)
    assert_same_rows(counts, [("To", 3), ("to", 1), ("be,--that", 1), ("(a,1)", 1)])
    assert read_output_lines(folder / "output") == [
        "((a,1),1)",
        "(To,3)",
        "(be,--that,1)",
        "(to,1)",
    ]
    assert len((folder / "output").children()) > 1


def test_text_round_trip_preserves_leading_byte_order_mark(spark, folder):
    write_text_lines(
        create_dataframe(spark, [("\ufeffa a",)], "line string"),
        "line",
        folder / "input",
    )
    counts = jobs.count_text_files(folder / "input", folder / "output")
    assert_same_rows(counts, [("\ufeffa", 1), ("a", 1)])


def test_count_update_emits_delete_and_insert(run, at_both_sizes):
    counts = run_with_restart(
        jobs.publish_count_changes,
        run,
        "line string",
        [[("a b a",)], [("a",), (None,)]],
    )
    assert_same_rows(counts, [("a", 3, 1), ("b", 1, 1)])
    assert read_output_lines(run.output / "changes") == [
        '{"data":[{"word":"a","count":2}],"type":"DELETE"}',
        '{"data":[{"word":"a","count":2}],"type":"INSERT"}',
        '{"data":[{"word":"a","count":3}],"type":"INSERT"}',
        '{"data":[{"word":"b","count":1}],"type":"INSERT"}',
    ]


def test_running_counts_resume_after_restart_and_quarantine_unknown_ids(spark, run):
    def job(draws, run):
        return jobs.write_running_counts(
            draws, create_dataframe(spark, WORD_LIST, "word_list"), run
        )

    counts = run_with_restart(
        job, run, "word_draws", [[(1, 1), (2, -1), (3, 0)], [(4, 2), (5, None)]]
    )
    assert_same_rows(counts, [(1, "shared", 1), (3, "zero", 1), (4, "shared", 2)])
    assert read_output_lines(run.output / "lines") == [
        "(shared,1)",
        "(shared,2)",
        "(zero,1)",
    ]
    assert_same_rows(run.quarantine.read("seq bigint"), [(2,), (5,)])


def test_each_word_draw_emits_changelog_records(spark, run):
    def job(draws, run):
        return jobs.publish_draw_changes(
            draws, create_dataframe(spark, WORD_LIST, "word_list"), run
        )

    run_with_restart(job, run, "word_draws", [[(1, 0)], [(2, 0)]])
    assert list(map(json.loads, read_output_lines(run.output / "changes"))) == [
        {
            "data": [{"word": "zero", "count": 1}],
            "type": "DELETE",
            "seq": 2,
            "op": "-U",
        },
        {
            "data": [{"word": "zero", "count": 1}],
            "type": "INSERT",
            "seq": 1,
            "op": "+I",
        },
        {
            "data": [{"word": "zero", "count": 2}],
            "type": "INSERT",
            "seq": 2,
            "op": "+U",
        },
    ]


def assert_frequent_words_are_bounded(report, exact_counts, one_in):
    total = exact_counts.total()
    estimates = {word: estimate for word, estimate, _ in rows_of(report)}
    assert {row.total_words for row in report.collect()} == {total}
    assert {
        word for word, count in exact_counts.items() if count >= total / one_in
    } <= set(estimates)
    for word, estimate in estimates.items():
        assert exact_counts[word] >= total / (2 * one_in)
        assert 0 <= exact_counts[word] - estimate <= total / (2 * one_in)


def test_tracks_frequent_words_with_bounded_state(run):
    rng = random.Random(6)
    tokens = [f"w{int(rng.paretovariate(0.4))}" for _ in range(6000)] + ["late"] * 130

    def job(lines, run):
        return jobs.track_frequent_words(lines, run, one_in=50)

    report = run_with_restart(
        job,
        run,
        "line string",
        split_into_deliveries([(word,) for word in tokens] + [("",), (None,)], 4),
    )
    assert_frequent_words_are_bounded(report, Counter(tokens), 50)
    assert (
        VersionedTable(run.state("counters")).read().count() <= 200 < len(set(tokens))
    )


def test_frequent_words_approx_stays_within_error_bounds(spark, larger_tables):
    exact_counts = Counter(
        word
        for *_, line in read_table_rows(larger_tables, "text_lines")
        for word in line.split()
    )
    assert_frequent_words_are_bounded(
        frequent_words_approx(spark, larger_tables), exact_counts, 1000
    )


def test_top_words_counts_documents_and_applies_limit_before_shuffle(spark):
    rows = [
        (1, "b a b", "x"),
        (2, "b a b", "x"),
        (3, "c a a a", "x"),
        (4, None, "x"),
        (5, "é z y", None),
    ]
    top_words_df = jobs.top_words(create_dataframe(spark, rows, "documents"), count=2)
    assert "Partial" in next(
        line
        for line in physical_plan(top_words_df).splitlines()[::-1]
        if "WindowGroupLimit" in line
    )
    assert_same_rows(
        top_words_df,
        [
            ("x", 1, "a", 5, 3),
            ("x", 2, "b", 4, 2),
            (None, 1, "y", 1, 1),
            (None, 2, "z", 1, 1),
        ],
    )
