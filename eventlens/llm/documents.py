"""Corpus schemas, readers and column expressions shared across operators."""

from __future__ import annotations

import json
import string
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import configure, set_config_defaults

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LABELS = "doc_id bigint, quality int, toxic int"

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

_CORPUS_DEFAULTS = {
    # Text lengths vary widely, so limit Arrow batches by byte size as well as row count.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20),
    # Every step materializes its output, after which its shuffle files only waste disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def configure_for_text(spark: SparkSession) -> SparkSession:
    """Apply Spark defaults for processing long texts without overriding the caller's settings."""
    set_config_defaults(configure(spark), _CORPUS_DEFAULTS)
    return spark


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Configure the session for text processing and read ``<folder>/documents.parquet``."""
    return (
        configure_for_text(spark)
        .read.schema(DOCUMENTS)
        .parquet(f"{folder}/documents.parquet")
    )


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<folder>/labels.parquet``, which contains labels for a subset of the documents."""
    return spark.read.schema(LABELS).parquet(f"{folder}/labels.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def byte_length(text: Column) -> Column:
    """Return the length of ``text`` in UTF-8 bytes."""
    return F.octet_length(text).cast("long")


def ascii_words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def word_count(text: Column) -> Column:
    """Count the words returned by :func:`ascii_words`."""
    return F.size(ascii_words(text)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def nested_literal(value: Any, data_type: str) -> Column:
    """Embed a nested value in the query plan as one literal, not one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), lambda x: func(x))[0]
