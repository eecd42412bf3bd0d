"""Tests for suffix sorting and substring deduplication against brute-force references."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventlens.llm import packed_records, queries
from eventlens.llm.minimizers import find_runs
from eventlens.llm.packed_records import by_bucket
from eventlens.llm.substring_dedup import remove_duplicate_substrings
from eventlens.llm.suffix_sort import SuffixSorter
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    create_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, create_dataframe, rows_of, read_table_rows

PERIODIC_BYTE_PATTERNS = [b"\0", b"\0" * 30, b"a", b"ab" * 20, b"abc" * 13, b"\xff"]


def expected_substring_dedup(rows, length):
    """Yield each row's document ID, removed spans and remaining bytes."""
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    first_doc_ids = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - length + 1):
            first_doc_ids.setdefault(text[start : start + length], doc_id)
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for start in range(0 if doc_id is None else len(text) - length + 1):
            if first_doc_ids[text[start : start + length]] < doc_id:
                removal_mask[start : start + length] = b"x" * length
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(text, removal_mask, strict=True)
            if not is_removed
        )
        yield doc_id, [
            match.span() for match in re.finditer(b"x+", removal_mask)
        ], kept_bytes


def collect_dedup_results(deduped_df):
    rows = deduped_df.select("doc_id", "removed_spans", "kept_bytes").collect()
    return [
        (doc_id, list(map(tuple, spans)), kept_bytes)
        for doc_id, spans, kept_bytes in rows
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from(PERIODIC_BYTE_PATTERNS), min_size=1),
    st.integers(1, 400),
    st.integers(1, 3),
)
def test_blockwise_sort_matches_full_suffix_sort(fragments, block_size, step):
    text = b"".join(fragments)
    positions = np.arange(0, len(text), step)
    blocks = SuffixSorter(np.frombuffer(text, np.uint8)).blocks(positions, block_size)
    assert np.concatenate(list(blocks)).tolist() == sorted(
        positions, key=lambda start: text[start:]
    )


def test_runs_cover_each_window_once_regardless_of_text_offset():
    text = (generate_text(9000, 1) + "ab" * 300).encode()

    def find_runs_with_prefix(prefix):
        data = np.frombuffer(prefix + text, np.uint8)
        runs = find_runs(data, np.array([0, len(prefix), len(data)]), 50)
        return [
            (start - len(prefix), *rest)
            for doc_index, start, *rest in zip(*runs)
            if doc_index == 1
        ]

    baseline_runs = find_runs_with_prefix(b"")
    window_starts = [
        start + n
        for start, window_count, _ in baseline_runs
        for n in range(window_count)
    ]
    assert window_starts == list(range(len(text) - 49))
    assert (
        baseline_runs
        == find_runs_with_prefix(b"short")
        == find_runs_with_prefix(text[:777])
    )


def test_query_matches_brute_force_substring_dedup(spark, tables):
    expected = []
    for doc_id, spans, kept_bytes in expected_substring_dedup(
        read_table_rows(tables, "documents"), 50
    ):
        removed_count = sum(end - start for start, end in spans)
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (doc_id, len(kept_bytes) + removed_count, removed_count, len(spans), digest)
        )
    assert_same_rows(queries.suffix_array_dedup(spark, tables), expected)


@pytest.mark.parametrize("length", [9, 50])
def test_removes_overlapping_periodic_and_frequent_substrings(
    spark, setting, monkeypatch, length
):
    # Use small Arrow batches and force each bucket to be processed in many chunks as it is read.
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 9)
    monkeypatch.setattr(packed_records, "_UNPACKED_BYTES", 500)
    rng = random.Random(length)
    passage = generate_text(40, 0).replace("é", "z")
    fragments = [
        passage,
        passage[:49],
        passage[60:110],
        "é" * 30,
        "è",
        "ab" * 40,
        "\0" * 26,
    ]
    texts = [passage[:25], passage[25:50], passage[:50]]
    for seed in range(300):
        texts.append(
            "".join(
                rng.choices([*fragments, generate_text(3, seed)], k=rng.randrange(6))
            )
        )
    deduped_df = remove_duplicate_substrings(
        documents(spark, texts).repartition(4), length
    )
    assert_same_rows(
        collect_dedup_results(deduped_df),
        expected_substring_dedup(enumerate(texts), length),
    )


def test_splitting_multibyte_character_yields_valid_utf8_text(spark):
    deduped_df = remove_duplicate_substrings(
        documents(spark, ["x" * 49 + "é", "x" * 49 + "è!"])
    )
    row = deduped_df.where("doc_id = 1").first()
    assert (row.kept_bytes, row.kept_text) == (b"\xa8!", "�!")


def test_handles_edge_case_rows(spark):
    deduped_df = remove_duplicate_substrings(create_edge_case_documents(spark))
    assert_same_rows(
        collect_dedup_results(deduped_df), expected_substring_dedup(EDGE_CASE_ROWS, 50)
    )
    assert_extra_columns_preserved(deduped_df, "removed_spans", "kept_bytes")


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).isEmpty()


def test_shuffle_records_are_independent_of_input_row_order(
    spark, setting, monkeypatch
):
    shuffle_inputs = []

    def spy_by_bucket(packed_df):
        shuffle_inputs.append(sorted(rows_of(packed_df)))
        return by_bucket(packed_df)

    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    monkeypatch.setattr("eventlens.llm.substring_dedup.by_bucket", spy_by_bucket)
    rows = [
        (n, f"{generate_text(12, n)} {generate_text(20, 10 + n % 2)}") for n in range(6)
    ]
    for input_rows in (rows, rows[::2] + rows[1::2]):
        remove_duplicate_substrings(
            create_dataframe(spark, input_rows, "doc_id bigint, text string").coalesce(
                1
            )
        )
    assert (
        len(shuffle_inputs) == 4
        and all(shuffle_inputs)
        and shuffle_inputs[:2] == shuffle_inputs[2:]
    )
