"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventlens.llm import arrays, queries
from eventlens.llm.minhash import SetBlock, MinHashSimilarity, one_permutation_hashes
from eventlens.llm.near_dedup import drop_near_duplicates, group_near_duplicates
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    edited,
    lower,
    create_edge_case_documents,
    generate_text,
    words_of,
)
from tests.support import assert_same_rows, read_table_rows


def get_shingles(text, shingle_size):
    words = words_of(lower(text))
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
    return {tuple(words[start : start + shingle_size]) for start in starts}


def brute_force_near_dedup(rows, shingle_size, threshold_pct):
    shingle_sets = [get_shingles(row[1], shingle_size) for row in rows]
    groups = [{n} for n in range(len(rows))]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= threshold_pct * len(left | right):
            for member in (merged := groups[i] | groups[j]):
                groups[member] = merged
    for row, shingles, group in zip(rows, shingle_sets, groups, strict=True):
        keep_id = min(
            (rows[n][0] for n in group if rows[n][0] is not None), default=None
        )
        yield row[0], len(shingles), keep_id, row[0] == keep_id


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAbÉé \n\x0b\x1c\xa0"), min_size=1), st.integers(1, 5)
)
def test_hashed_shingles_preserve_intersection_and_union_sizes(texts, shingle_size):
    shingles, offsets = MinHashSimilarity(shingle_size).shingle_sets(
        pa.array(texts, pa.string())
    )
    block = SetBlock(np.split(shingles, offsets[1:-1]))
    shingle_sets = [get_shingles(text, shingle_size) for text in texts]
    for index, left in enumerate(shingle_sets):
        expected = [(len(left & right), len(left | right)) for right in shingle_sets]
        assert list(zip(*block.overlaps(index), strict=True)) == expected


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_signatures_estimate_jaccard_similarity_even_with_mostly_empty_bins(size):
    hashes = np.random.default_rng(size).integers(0, 2**64, (100, size), np.uint64)
    pairs = np.sort(
        np.stack([hashes[:, : 3 * size // 4], hashes[:, size // 4 :]], axis=1)
    )
    offsets = arrays.lengths_to_offsets(np.full(200, pairs.shape[-1]))
    signatures = one_permutation_hashes(pairs.ravel(), offsets, 320)
    assert np.isin(signatures[0], pairs[0, 0]).all()
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(0.5, abs=0.02)


def test_query_matches_brute_force_connected_components(spark, tables):
    expected = brute_force_near_dedup(read_table_rows(tables, "documents"), 3, 85)
    assert_same_rows(queries.minhash_near_dedup(spark, tables), expected)


@pytest.mark.parametrize(
    "block_shingles", [2**19, 1500], ids=["one block", "many blocks"]
)
def test_finds_all_near_duplicates_in_large_buckets(spark, block_shingles):
    rng = random.Random(3)
    base_text = generate_text(100, 1)
    chain_text = generate_text(100, 2)
    boundary_text = generate_text(22, 3)
    edit_positions = (
        rng.sample(range(0, 100, 12), rng.randint(2, 4)) for _ in range(150)
    )
    texts = [
        edited(base_text, *positions, word=rng.choice("xy"))
        for positions in edit_positions
    ]
    texts += [edited(chain_text, *range(0, end, 5)) for end in range(0, 100, 10)]
    # A Jaccard similarity of 17/20 is exactly at the threshold, and 14/17 is below it.
    texts += [
        " ".join(boundary_text.split(" ")[:num_words]) for num_words in (22, 19, 16)
    ]
    groups_df = group_near_duplicates(
        documents(spark, texts), MinHashSimilarity(3, 0.85), block_shingles
    )
    assert_same_rows(groups_df, brute_force_near_dedup(list(enumerate(texts)), 3, 85))


def test_scans_input_twice_even_when_star_verification_needs_every_step(spark):
    rng = random.Random(3)
    base_text = generate_text(200, 1)
    rows_read = spark.sparkContext.accumulator(0)
    # These texts share LSH buckets and have no unique shingles, but few are near duplicates.
    texts = [edited(base_text, *rng.sample(range(5, 200, 10), 6)) for _ in range(30)]
    texts += [generate_text(100, seed) for seed in range(2, 72)]

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    docs = documents(spark, texts)
    docs = docs.mapInArrow(count_rows, docs.schema)
    groups_df = group_near_duplicates(
        docs, MinHashSimilarity(3, 0.85), block_shingles=1500
    )
    assert_same_rows(groups_df, brute_force_near_dedup(list(enumerate(texts)), 3, 85))
    assert rows_read.value == 2 * len(texts)


def test_handles_edge_case_rows(spark):
    docs = create_edge_case_documents(spark)
    assert_same_rows(
        group_near_duplicates(docs), brute_force_near_dedup(EDGE_CASE_ROWS, 5, 80)
    )
    deduped_df = drop_near_duplicates(docs)
    expected = [EDGE_CASE_ROWS[n] for n in (0, 3, 4, 5, 6, 7, 10, 11, 12, 13)]
    assert_same_rows(deduped_df.select(*docs.columns[:5]), expected)
    assert deduped_df.columns == docs.columns


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()
