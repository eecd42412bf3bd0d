"""Tests that bucket boundaries match a brute-force optimum and each token is packed exactly once."""

from collections import Counter
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlens.llm import queries
from eventlens.llm.packing import optimal_boundaries, pack_into_batches, padded_batches
from tests.llm.support import EDGE_CASE_ROWS, documents, create_edge_case_documents
from tests.models import group_by_key
from tests.support import assert_same_rows, create_dataframe, rows_of


def count_padded_tokens(histogram, boundaries):
    return sum(
        count * min(bound for bound in boundaries if bound >= length)
        for length, count in histogram.items()
    )


def assert_valid_packing(packed_df, lengths, max_length, token_budget):
    rows = packed_df.collect()
    expected = [
        (doc_id, start, min(length - start, max_length))
        for doc_id, length in lengths
        for start in range(0, max(length, 1), max_length)
    ]
    assert_same_rows(
        [(row.doc_id, row.token_start, row.n_tokens) for row in rows], expected
    )
    assert all((row.batch_id is None) == (row.n_tokens == 0) for row in rows)
    batches = group_by_key([row for row in rows if row.n_tokens], "batch_id")
    partial_batch_counts = Counter()
    assert sorted(batches) == list(range(len(batches)))
    for batch in batches.values():
        ((bucket, padded_length),) = {(row.bucket, row.padded_length) for row in batch}
        assert sorted(row.slot for row in batch) == list(range(len(batch)))
        assert (
            max(row.n_tokens for row in batch)
            <= padded_length
            <= token_budget / len(batch)
        )
        partial_batch_counts[bucket] += (len(batch) + 1) * padded_length <= token_budget
    assert max(partial_batch_counts.values()) <= 1


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.integers(1, 60), st.integers(1, 10**12), min_size=1, max_size=11
    ),
    st.integers(1, 6),
)
def test_optimal_boundaries_minimize_padding(histogram, bucket_count):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(
        shorter_lengths, min(bucket_count - 1, len(shorter_lengths))
    )
    min_padded_tokens = min(
        count_padded_tokens(histogram, [*candidate, max_length])
        for candidate in candidates
    )
    boundaries = optimal_boundaries(histogram, bucket_count)
    assert len(boundaries) <= bucket_count and boundaries == sorted(boundaries)
    assert count_padded_tokens(histogram, boundaries) == min_padded_tokens


def test_query_packs_all_tokens_with_low_padding_overhead(spark, larger_tables):
    packed_df = queries.length_bucket_batches(spark, larger_tables)
    lengths_df = queries.document_token_counts(spark, larger_tables).select(
        "doc_id", "n_tokens"
    )
    assert_valid_packing(packed_df, rows_of(lengths_df), 4096, 65_536)
    assert packed_df.agg(F.sum("n_tokens") / F.sum("padded_length")).first()[0] > 0.9


def test_edge_case_packing_is_independent_of_partitioning(spark):
    docs = create_edge_case_documents(spark)
    options = {"max_length": 600, "bucket_count": 3, "token_budget": 1900}
    packed_df = pack_into_batches(docs, F.length("text"), **options)
    assert_valid_packing(
        packed_df, [(row[0], len(row[1] or "")) for row in EDGE_CASE_ROWS], 600, 1900
    )
    assert_same_rows(packed_df.where("doc_id = 1").select("copy"), [(0,), (1,)])
    assert_same_rows(
        packed_df, pack_into_batches(docs.repartition(3), F.length("text"), **options)
    )


def test_duplicate_row_numbering_is_distributed_across_tasks(spark, monkeypatch):
    monkeypatch.setattr("eventlens.llm.packing._COPIES_PER_BLOCK", 64)
    packed_df = pack_into_batches(
        spark.range(5000).selectExpr("7L AS doc_id"), F.lit(10)
    )
    assert_same_rows(packed_df.select("copy"), [(index,) for index in range(5000)])
    rows_per_task_df = (
        spark.read.parquet(*packed_df.inputFiles())
        .groupBy("_metadata.file_path")
        .count()
    )
    assert max(count for _, count in rows_of(rows_per_task_df)) < 5000 / 3


def test_padded_batches_preserve_all_tokens(spark):
    rows = [(n, list(range(100 * n, 101 * n))) for n in range(20)]
    rows += [rows[9], (9, [1] * 9), (None, [2, 3]), (None, [4, 5]), (30, None)]
    docs = create_dataframe(spark, rows, "doc_id bigint, piece array<int>").withColumn(
        "tokens", F.lit("x")
    )
    options = {"max_length": 8, "bucket_count": 3, "token_budget": 24}
    actual = []
    for batch in padded_batches(
        docs, F.col("piece"), pad_token=-1, **options
    ).collect():
        assert len(batch.sequences) * batch.padded_length <= 24
        for index, (slot, doc_id, start, count, ids) in enumerate(batch.sequences):
            assert slot == index and ids[count:] == [-1] * (batch.padded_length - count)
            actual.append((doc_id, start, ids[:count]))
    expected = [
        (doc_id, start, ids[start : start + 8])
        for doc_id, ids in rows
        for start in range(0, len(ids or ()), 8)
    ]
    assert_same_rows(actual, expected)


def test_empty_input_returns_no_batches(spark):
    assert padded_batches(documents(spark, []), F.array("n_chars")).isEmpty()
    assert pack_into_batches(documents(spark, []), F.length("text")).isEmpty()
