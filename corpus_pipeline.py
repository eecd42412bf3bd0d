"""Build training batches from raw documents: filter, deduplicate, mix and pack.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py TABLES OUTPUT

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
``sf_dir`` is the directory containing ``documents.parquet`` and ``labels.parquet``. Every stage
treats null text as empty, accepts other columns with any name or null values, reads text without
truncation, and returns an empty result for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import queries
from eventlens.llm.documents import (
    configure_for_text,
    read_documents,
    text_or_empty,
    word_count,
)
from eventlens.llm.exact_dedup import drop_exact_duplicates
from eventlens.llm.minhash import MinHashSimilarity
from eventlens.llm.mixing import cycled_weights, mix_sources
from eventlens.llm.near_dedup import drop_near_duplicates
from eventlens.llm.packing import pack_into_batches
from eventlens.llm.quality_classifier import CompressionClassifier
from eventlens.llm.token_counts import Vocabulary, token_count
from eventlens.session import build_session
from eventlens.sources.tables import repartition_if_small
from eventlens.storage import materialize, scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the compression classifier, scoring each row's text independently."""
    model = CompressionClassifier.fit(
        queries.load_training_sample(spark, sf_dir, "quality")
    )
    return model.keep_good(repartition_if_small(docs), queries.QUALITY_THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Fully identical rows are also deduplicated."""
    configure_for_text(spark)
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle similarity), keeping each cluster's smallest id.

    Documents with no words are never clustered.
    """
    configure_for_text(spark)
    return drop_near_duplicates(docs, MinHashSimilarity(shingle_words=5, threshold=0.8))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice to meet per-source targets. Null counts as its own source."""
    configure_for_text(spark)
    weights = cycled_weights(queries.SOURCE_WEIGHTS)
    return mix_sources(docs, word_count(text_or_empty()), weights, **queries.MIX_LIMITS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign all tokens to batches, including repeated documents and skipping empty ones."""
    configure_for_text(spark)
    num_tokens = token_count(F.col("text"), Vocabulary.load(queries.TOKENIZER))
    return pack_into_batches(docs, num_tokens, max_length=queries.CONTEXT_TOKENS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("minhash_near_dedup", remove_near_copies),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    scratch_dir = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), scratch_dir / name)
    return docs


def main() -> None:
    """Parse the command-line arguments and run the pipeline."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training batches."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the plan of batches")
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()
