"""Tests that the rolling archive writes each line exactly once, unsplit, to size-limited files."""

from eventlens.jobs.text_archive import archive_lines
from eventlens.plans.words import text_stream_rolling_archive
from tests.models import group_by_key
from tests.support import (
    Feed,
    assert_same_rows,
    delete_last_commit,
    rows_of,
    read_table_rows,
)


def assert_archived(archive_df, lines, max_bytes):
    records = rows_of(archive_df)
    expected = [
        (line_no, line.replace("\n", " ").replace("\r", " "))
        for line_no, _, line in lines
    ]
    assert_same_rows([record[:2] for record in records], expected)
    for file_records in group_by_key(records, 2).values():
        sizes = [
            len(f"{line_no},{line}\n".encode()) for line_no, line, _, _ in file_records
        ]
        assert sum(sizes) == file_records[0][3]
        assert sum(sizes) - max(sizes) <= max_bytes


def test_archive_files_roll_over_at_size_limit(spark, larger_tables):
    archive_df = text_stream_rolling_archive(spark, larger_tables)
    assert_archived(archive_df, read_table_rows(larger_tables, "text_lines"), 65_536)
    sizes = dict(rows_of(archive_df.select("part_file", "file_bytes").distinct()))
    assert 1 < len(sizes) <= sum(sizes.values()) // 65_536 + 1


def test_replayed_batch_does_not_duplicate_records(run, folder):
    texts = ["", " ", "a,b", "two\r\nlines", "\u2028\x85", "é" * 40, "", "\ufeffx"]
    lines = [(index - 2, "f", text) for index, text in enumerate(texts)]
    feed = Feed(folder / "input", "text_lines")
    assert archive_lines(feed.stream(), run, 10).isEmpty()
    archive_lines(feed.deliver(lines[:6]).stream(), run, 10)
    delete_last_commit(run)
    assert_archived(archive_lines(feed.deliver(lines[6:]).stream(), run, 10), lines, 10)
