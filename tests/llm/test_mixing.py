"""Tests for source mixing: targets against iterative redistribution, and inclusion probabilities."""

from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from eventlens.llm.documents import text_or_empty, word_count
from eventlens.llm.mixing import (
    allocate_copies,
    cycled_weights,
    mix_sources,
    named_weights,
)
from eventlens.llm.queries import pareto_source_mix
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    assert_jvm_only_plan,
    documents,
    create_edge_case_documents,
    words_of,
)
from tests.models import group_by_key
from tests.support import assert_same_rows, rows_of, read_table_rows


def expected_mixing_targets(rows):
    source_sizes = Counter()
    for _, text, _, source, _ in rows:
        source_sizes[source] += len(words_of(text))
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([5, 2, 1])))
    capped_targets = {}
    while True:
        scale = (1.5 * source_sizes.total() - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if scale * weight > 2 * source_sizes[source]
        ]
        if not over_cap:
            targets = capped_targets | {
                source: scale * weight for source, weight in weights.items()
            }
            return [
                (row[0], source_sizes[row[3]], float(targets[row[3]])) for row in rows
            ]
        for source in over_cap:
            capped_targets[source] = 2 * source_sizes[source]
            del weights[source]


def test_query_meets_targets_within_half_max_document_size(spark, larger_tables):
    mix_df = pareto_source_mix(spark, larger_tables)
    expected = expected_mixing_targets(read_table_rows(larger_tables, "documents"))
    assert_same_rows(mix_df.select("doc_id", "source_size", "target"), expected)
    for rows in group_by_key(mix_df.collect(), "source").values():
        assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
        target_error = abs(sum(row.taken for row in rows) - rows[0].target)
        assert target_error <= max(row.size for row in rows) / 2
    assert_jvm_only_plan(mix_df)


def test_weighted_sample_has_fixed_size_and_matches_inclusion_probabilities(
    spark, setting
):
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", "'a' AS source", "id % 4 AS worth"
    )
    options = {"total_share": 1.3, "importance": F.col("worth")}
    allocated_df = allocate_copies(docs, F.lit(1), F.lit(1), **options)
    copy_counts = dict(rows_of(allocated_df.groupBy("worth").sum("copies")))
    assert sum(copy_counts.values()) == 52_000
    assert copy_counts == pytest.approx(
        {0: 10_000, 1: 12_000, 2: 14_000, 3: 16_000}, abs=200
    )

    setting("spark.sql.shuffle.partitions", 3)
    assert allocated_df.exceptAll(
        allocate_copies(docs.coalesce(2), F.lit(1), F.lit(1), **options)
    ).isEmpty()


def test_includes_probability_one_documents_and_excludes_zero_weight_source(spark):
    docs = spark.range(2000).selectExpr(
        "id AS doc_id", "if(id < 1000, 'a', 'b') AS source"
    )
    importance = F.when(F.col("doc_id") < 50, 1000).otherwise(1)
    weights = named_weights({"a": 1})
    mixed_df = mix_sources(
        docs, F.lit(1), weights, total_share=0.05, importance=importance
    )
    sampled_ids = sorted(doc_id for doc_id, _ in rows_of(mixed_df))
    assert (
        len(sampled_ids) == 100
        and sampled_ids[:50] == list(range(50))
        and sampled_ids[-1] < 1000
    )


def test_handles_edge_case_rows(spark):
    docs = create_edge_case_documents(spark)
    mix_args = (word_count(text_or_empty()), cycled_weights([5, 2, 1]))
    allocated_df = allocate_copies(docs, *mix_args, total_share=1.5)
    assert_same_rows(
        allocated_df.select("doc_id", "source_size", "target"),
        expected_mixing_targets(EDGE_CASE_ROWS),
    )
    assert_extra_columns_preserved(allocated_df, "copies", "source_size", "target")
    mixed_df = mix_sources(docs, *mix_args, total_share=1.5)
    expected = [
        (row.doc_id, row.text)
        for row in allocated_df.collect()
        for _ in range(row.copies)
    ]
    assert_same_rows(mixed_df.select("doc_id", "text"), expected)
    assert_extra_columns_preserved(mixed_df)


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no words"])
def test_empty_input_allocates_no_copies(spark, texts):
    allocated_df = allocate_copies(documents(spark, texts), F.length("text"), F.lit(1))
    assert rows_of(allocated_df.select("copies", "target")) == [(0, 0.0)] * len(texts)
