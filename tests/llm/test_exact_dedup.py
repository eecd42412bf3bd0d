"""Tests for exact deduplication against a pure-Python group-by reference."""

from pyspark.sql import functions as F

from eventlens.llm import exact_dedup, queries
from eventlens.llm.exact_dedup import drop_exact_duplicates, group_exact_duplicates
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    assert_jvm_only_plan,
    documents,
    lower,
    create_edge_case_documents,
)
from tests.models import group_by_key
from tests.support import assert_matches_sql, assert_same_rows


def expected_exact_dedup(rows):
    for group in group_by_key([(row[0], lower(row[1])) for row in rows], 1).values():
        keep_id = max(
            (doc_id for doc_id, _ in group if doc_id is not None), default=None
        )
        yield from (
            (doc_id, keep_id, len(group), doc_id == keep_id) for doc_id, _ in group
        )


def test_query_matches_reference_sql(spark, larger_tables):
    groups_df = queries.progressive_exact_dedup(spark, larger_tables)
    assert_matches_sql(groups_df, queries.EXACT_DUPLICATES_SQL, larger_tables)
    assert_jvm_only_plan(groups_df)


def test_distinguishes_texts_by_length_prefix_or_last_character(spark):
    texts = [
        "ab",
        "abc",
        "ABC",
        "abd",
        "É",
        "é",
        "p" * 99 + "x",
        "p" * 99 + "y",
        "P" * 99 + "Y",
    ]
    groups_df = group_exact_duplicates(documents(spark, texts).select("doc_id", "text"))
    assert_same_rows(groups_df, expected_exact_dedup(enumerate(texts)))


def test_hashes_full_text_only_when_length_and_prefix_match(spark, monkeypatch):
    digest = F.when(F.col("text").startswith("same"), exact_dedup.text_digest())
    monkeypatch.setattr(
        exact_dedup, "text_digest", lambda: digest.otherwise(F.raise_error("read"))
    )
    docs = documents(spark, ["same 1", "same 2", "other!", "longer than all"])
    assert group_exact_duplicates(docs, prefix_chars=4).where("kept").count() == 4


def test_handles_edge_case_rows(spark):
    docs = create_edge_case_documents(spark)
    groups_df = group_exact_duplicates(docs)
    deduped_df = drop_exact_duplicates(docs)
    assert_same_rows(
        groups_df.select("doc_id", "keep_id", "group_size", "kept"),
        expected_exact_dedup(EDGE_CASE_ROWS),
    )
    assert_extra_columns_preserved(groups_df, "keep_id", "group_size", "kept")
    expected = [EDGE_CASE_ROWS[n] for n in (2, 4, 5, 6, 7, 8, 10, 12, 13)]
    assert_same_rows(deduped_df.select(*docs.columns[:5]), expected)
    assert deduped_df.columns == docs.columns
    assert_jvm_only_plan(deduped_df)


def test_deduplicates_identical_rows(spark):
    duplicates_df = spark.range(20_000).selectExpr("7L AS doc_id", "'again' AS text")
    assert_same_rows(drop_exact_duplicates(duplicates_df), [(7, "again")])


def test_empty_input_returns_no_groups(spark):
    assert group_exact_duplicates(documents(spark, [])).isEmpty()
