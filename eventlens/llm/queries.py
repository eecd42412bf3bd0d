"""Named queries that run each corpus operator over a directory of stored tables.

The accompanying DuckDB queries give reference results for the implementation-independent columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.documents import (
    byte_length,
    read_documents,
    read_labels,
    text_or_empty,
    word_count,
)
from eventlens.llm.exact_dedup import group_exact_duplicates, text_digest
from eventlens.llm.labelled import LabelledSample, is_held_out, sample_labelled
from eventlens.llm.minhash import MinHashSimilarity
from eventlens.llm.mixing import allocate_copies, cycled_weights
from eventlens.llm.near_dedup import group_near_duplicates
from eventlens.llm.packing import pack_into_batches
from eventlens.llm.quality_classifier import CompressionClassifier
from eventlens.llm.quality_rules import (
    apply_cascade,
    base_rules,
    first_rejection,
    standard_rules,
    with_text_metrics,
)
from eventlens.llm.sharding import fit_shard_tree
from eventlens.llm.substring_dedup import remove_duplicate_substrings
from eventlens.llm.token_counts import Vocabulary, token_count, with_token_counts
from eventlens.llm.toxicity import ToxicityModel
from eventlens.sources.tables import repartition_if_small
from eventlens.storage import materialize, scratch_folder

SHARD_COUNT = 40
RECORD_OVERHEAD_BYTES = 16
TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
MIX_LIMITS = {"total_share": 1.5, "max_copies": 2}


def kd_tree_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to one of 40 byte-balanced shards by source, language and length."""
    text = text_or_empty()
    manifest_df = read_documents(spark, sf_dir).withColumns(
        {"size": byte_length(text) + RECORD_OVERHEAD_BYTES, "text_crc32": F.crc32(text)}
    )
    manifest_df = materialize(
        manifest_df.drop("text"), scratch_folder(spark, "manifest")
    )
    dimensions = [F.col("source"), F.col("lang"), F.log1p("n_chars")]
    tree = fit_shard_tree(
        manifest_df, dimensions, F.col("size"), shard_count=SHARD_COUNT
    )
    return tree.place(manifest_df).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


TEXT_METRICS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), phrases AS (
    SELECT doc_id, place,
           word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, place FROM phrases WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS repeated
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS place FROM repeats) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

RULE_RESULTS_SQL = rf"""
SELECT measures.*, NOT (
           base_failed OR 4 * n_symbols > n_words
           OR word_chars NOT BETWEEN 2 * n_words AND 15 * n_words
           OR 2 * n_dup_lines > len(regexp_extract_all(text, '[^\x20\x09-\x0D][^\n]*'))
           OR 2 * len(regexp_extract_all(text, '[0-9]')) > word_chars
           OR regexp_matches(text, '[Ll]orem ipsum|enable JavaScript')
       ) AS kept
FROM ({TEXT_METRICS_SQL}) AS measures JOIN documents USING (doc_id)
"""


def quality_rule_cascade(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute text metrics for each document and apply the standard quality rules."""
    metrics_df, metrics = with_text_metrics(
        _read_repartitioned_documents(spark, sf_dir)
    )
    base_failed = first_rejection(base_rules(metrics)).isNotNull()
    evaluated_df = apply_cascade(metrics_df, standard_rules(metrics))
    return evaluated_df.select(
        "doc_id", *metrics, base_failed.alias("base_failed"), "kept"
    )


EXACT_DUPLICATES_SQL = """
WITH digests AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                    'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, text_sha256
FROM digests WINDOW copies AS (PARTITION BY text_sha256)
"""


def progressive_exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication, with a digest for auditing."""
    docs = _read_repartitioned_documents(spark, sf_dir).select("doc_id", "text")
    groups_df = group_exact_duplicates(docs.withColumn("text_sha256", text_digest()))
    return groups_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def length_bucket_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plan training batches that cover all tokens of all documents."""
    length = token_count(F.col("text"), Vocabulary.load(TOKENIZER))
    return pack_into_batches(
        _read_repartitioned_documents(spark, sf_dir), length, max_length=CONTEXT_TOKENS
    )


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length."""
    counts_df = with_token_counts(
        _read_repartitioned_documents(spark, sf_dir), Vocabulary.load(TOKENIZER)
    )
    over_limit = F.col("n_tokens") > CONTEXT_TOKENS
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def recurrent_toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the toxicity model on the training split and score every document."""
    model = ToxicityModel.fit(load_training_sample(spark, sf_dir, "toxic"))
    return _select_predictions(
        model.classify(_read_repartitioned_documents(spark, sf_dir))
    )


def minhash_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents that share 85% of their three-word shingles, directly or transitively."""
    similarity = MinHashSimilarity(shingle_words=3, threshold=0.85)
    return group_near_duplicates(
        _read_repartitioned_documents(spark, sf_dir), similarity
    )


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents and report per-document stats."""
    deduped_df = remove_duplicate_substrings(
        _read_repartitioned_documents(spark, sf_dir), min_length=50
    )
    spans = F.col("removed_spans")
    zero = F.lit(0).cast("long")
    n_removed = F.aggregate(
        spans, zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return deduped_df.select(
        "doc_id",
        byte_length(text_or_empty()).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def compression_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the quality classifier on the training split and score every document."""
    model = CompressionClassifier.fit(load_training_sample(spark, sf_dir, "quality"))
    return _select_predictions(
        model.classify(_read_repartitioned_documents(spark, sf_dir), QUALITY_THRESHOLD)
    )


def pareto_source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the corpus size."""
    size = word_count(text_or_empty()).alias("size")
    sizes_df = _read_repartitioned_documents(spark, sf_dir).select(
        "doc_id", "source", size
    )
    sizes_df = materialize(sizes_df, scratch_folder(spark, "sizes"))
    mix_df = allocate_copies(
        sizes_df, F.col("size"), cycled_weights(SOURCE_WEIGHTS), **MIX_LIMITS
    )
    allocated_words = (F.col("copies") * F.col("size")).alias("taken")
    return mix_df.select(
        "doc_id", "size", "source_size", "target", allocated_words, "copies", "source"
    )


def load_training_sample(
    spark: SparkSession, sf_dir: str, label: str
) -> LabelledSample:
    """Sample the stored documents that have a value for ``label`` and are not held out."""
    labels_df = read_labels(spark, sf_dir).where(~is_held_out())
    return sample_labelled(read_documents(spark, sf_dir), labels_df, label)


def _select_predictions(classified_df: DataFrame) -> DataFrame:
    return classified_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def _read_repartitioned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repartition_if_small(read_documents(spark, sf_dir))
