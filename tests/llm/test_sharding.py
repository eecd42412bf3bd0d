"""Tests that k-d tree shards are size-balanced, clustered by metadata and numbered contiguously."""

import zlib

import pytest
from pyspark.sql import functions as F

from eventlens.llm.numbering import number_rows
from eventlens.llm.queries import kd_tree_shards
from eventlens.llm.sharding import fit_shard_tree
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    assert_jvm_only_plan,
    documents,
    create_edge_case_documents,
)
from tests.models import group_by_key
from tests.support import assert_same_rows, rows_of, read_table_rows


def assert_contiguous_slots(sharded_df):
    for rows in group_by_key(rows_of(sharded_df.select("shard", "slot")), 0).values():
        assert sorted(slot for _, slot in rows) == list(range(len(rows)))


def test_query_balances_forty_shards_within_max_document_size(spark, larger_tables):
    sharded_df = kd_tree_shards(spark, larger_tables)
    texts = {
        row[0]: row[1].encode() for row in read_table_rows(larger_tables, "documents")
    }
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert_same_rows(sharded_df.drop("shard", "slot"), expected)
    shard_sizes = dict(rows_of(sharded_df.groupBy("shard").sum("size")))
    doc_sizes = [row[1] for row in expected]
    assert sorted(shard_sizes) == list(range(40))
    assert all(
        abs(size - sum(doc_sizes) / 40) <= max(doc_sizes)
        for size in shard_sizes.values()
    )
    assert_contiguous_slots(sharded_df)
    assert_jvm_only_plan(sharded_df)


def test_splits_square_grid_into_quadrants_along_widest_dimension(spark, folder):
    grid_df = spark.range(400).selectExpr(
        "id AS doc_id", "id % 20 AS x", "id div 20 * 1000 AS y"
    )
    tree = fit_shard_tree(grid_df, [F.col("x"), F.col("y")], F.lit(3), target_bytes=300)
    tree.write(grid_df, (folder / "shards").path)
    shards = spark.read.parquet((folder / "shards").path).groupBy("shard")
    assert_same_rows(
        shards.agg(F.min("x"), F.max("x"), F.min("y"), F.count("*")),
        [
            (0, 0, 9, 0, 100),
            (1, 0, 9, 10_000, 100),
            (2, 10, 19, 0, 100),
            (3, 10, 19, 10_000, 100),
        ],
    )


def test_splits_skewed_key_by_size(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 9 = 0, 'rare', 'hot') AS source"
    )
    docs = docs.withColumn("size", F.when(F.col("source") == "rare", 4).otherwise(1))
    tree = fit_shard_tree(
        docs, [F.col("source")], F.col("size"), shard_count=5, tolerance=0
    )
    shard_sizes = [
        size for _, size in rows_of(tree.route(docs).groupBy("shard").sum("size"))
    ]
    assert len(shard_sizes) == 5 and max(shard_sizes) - min(shard_sizes) <= 8


def test_assigns_all_edge_case_rows_to_shards(spark):
    docs = create_edge_case_documents(spark)
    non_finite_col = F.expr(
        "CASE doc_id WHEN 3 THEN double('nan') WHEN 4 THEN double('inf') END"
    )
    dimensions = [F.col("source"), F.col("n_chars"), non_finite_col]
    sharded_df = fit_shard_tree(
        docs, dimensions, F.length("text"), shard_count=4
    ).place(docs)
    assert_same_rows(
        sharded_df.select("doc_id", "text"), [row[:2] for row in EDGE_CASE_ROWS]
    )
    assert {shard for (shard,) in rows_of(sharded_df.select("shard"))} <= {0, 1, 2, 3}
    assert_contiguous_slots(sharded_df)
    assert_extra_columns_preserved(sharded_df, "shard", "slot")


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        fit_shard_tree(docs, [F.col("lang")], F.lit(1), shard_count=3)
        .place(docs)
        .isEmpty()
    )
    with pytest.raises(ValueError, match="either"):
        fit_shard_tree(docs, [F.col("lang")], F.lit(1))


def test_row_numbers_are_independent_of_group_splitting(spark):
    df = spark.range(500).selectExpr("id", "if(id < 9, null, 'hot') AS shard")
    unsplit_df, split_df = (
        number_rows(df, "slot", "shard", ["id"], largest_share=share)
        for share in (0.001, 1)
    )
    assert_same_rows(unsplit_df, split_df)
    assert_contiguous_slots(split_df)
