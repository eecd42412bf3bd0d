"""Exact deduplication by progressive refinement: length, then prefix hash, then full hash.

The first scan stores each document's length and prefix hash. Only documents that match another on
both are normalised and fully hashed, in a second scan that needs no shuffle. Every groupBy uses
map-side aggregation, so a text shuffles one row per task however many duplicates it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import skew_join_aggregate, unique_column_name
from eventlens.llm.documents import ascii_lower, byte_length, text_or_empty
from eventlens.operators.sieve import BloomFilter
from eventlens.storage import Location, materialize, scratch_folder, temporary_folder

PREFIX_CHARS = 64


def text_digest() -> Column:
    """Return the hex SHA-256 of the ASCII-lowercased text, used as the deduplication key."""
    return F.sha2(ascii_lower(text_or_empty()), 256)


def group_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return all rows with ``text`` dropped and ``keep_id``, ``group_size`` and ``kept`` added.

    Comparison ignores ASCII case and treats null text as empty. Each group keeps its largest
    ``doc_id``, with null ordered lowest. Repeated rows each count towards ``group_size`` and get
    the same ``kept`` value. Other columns are passed through.
    """
    scratch = scratch_folder(docs.sparkSession, "exact-duplicates")
    flag_col = unique_column_name(docs, "survives")
    hash_col = unique_column_name(docs, "digest")
    flagged = _build_candidate_filter(docs, prefix_chars, scratch).flag(
        docs, _prefix_hash(prefix_chars), flag_col
    )
    hashed = flagged.withColumn(
        hash_col, F.when(F.col(flag_col), F.unhex(text_digest()))
    )
    hashed = hashed.drop("text", flag_col, "keep_id", "group_size", "kept")
    hashed = materialize(hashed, scratch / "digests")

    unique = hashed.where(F.isnull(hash_col))
    candidates = hashed.where(F.isnotnull(hash_col))
    unique = unique.withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}
    )
    groups = candidates.groupBy(hash_col).agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    grouped = unique.unionByName(
        skew_join_aggregate(candidates, groups, hash_col)
    ).drop(hash_col)
    return grouped.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Keep one complete row per duplicate group, as defined by :func:`group_exact_duplicates`.

    The row with the largest ``doc_id`` is kept, with ties broken arbitrarily. Documents identified
    as unique by length or prefix are not shuffled.
    """
    scratch = scratch_folder(docs.sparkSession, "exact-duplicates")
    candidates, unique = _build_candidate_filter(docs, prefix_chars, scratch).split(
        docs, _prefix_hash(prefix_chars)
    )
    hashed = candidates.select(
        F.unhex(text_digest()).alias("digest"), F.struct("*").alias("row")
    )
    max_id_row = F.max_by("row", F.struct("row.doc_id")).alias("row")
    return unique.union(hashed.groupBy("digest").agg(max_id_row).select("row.*"))


def _prefix_hash(prefix_chars: int) -> Column:
    """Hash the byte length and normalised prefix. ASCII lowercasing preserves the length."""
    text = text_or_empty()
    return F.xxhash64(
        byte_length(text), ascii_lower(F.substring(text, 1, prefix_chars))
    )


def _build_candidate_filter(
    docs: DataFrame, prefix_chars: int, scratch: Location
) -> BloomFilter:
    """Build a Bloom filter of duplicate prefix hashes among documents with duplicate lengths."""
    length = F.col("length")
    prefix_hash = F.col("head")
    with temporary_folder(docs.sparkSession, "heads") as tmp_dir:
        keys = docs.select(
            byte_length(text_or_empty()), _prefix_hash(prefix_chars)
        ).toDF("length", "head")
        keys = materialize(keys, tmp_dir / "heads")
        keys = BloomFilter(
            _find_duplicate_keys(keys, length), length, tmp_dir / "lengths"
        ).keep(keys, length)
        return BloomFilter(
            _find_duplicate_keys(keys, prefix_hash), prefix_hash, scratch / "prefixes"
        )


def _find_duplicate_keys(rows: DataFrame, key: Column) -> DataFrame:
    return rows.groupBy(key).count().where(F.col("count") > 1)
