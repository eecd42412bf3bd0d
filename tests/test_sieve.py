"""Check that the Bloom filter has no false negatives and few false positives."""

from pyspark.sql import functions as F

from eventlens.operators.sieve import BloomFilter
from tests.support import rows_of


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, folder):
    df = spark.range(100_000).selectExpr("nullif(id, 0) AS key", "'mine' AS passes")
    bloom_filter = BloomFilter(
        df.where("key IS NULL OR key % 10 = 0"), F.col("key"), folder / "bitmap"
    )
    candidates_df, unmatched_df = bloom_filter.split(df, F.col("key"))
    candidate_rows = set(rows_of(candidates_df))
    assert candidate_rows >= {(key or None, "mine") for key in range(0, 100_000, 10)}
    assert len(candidate_rows) < 10_050
    assert unmatched_df.count() == 100_000 - len(candidate_rows)


def test_empty_bloom_filter_matches_no_rows(spark):
    assert (
        BloomFilter(spark.range(0), F.col("id"))
        .keep(spark.range(100), F.col("id"))
        .isEmpty()
    )
