"""Schemas and readers for the input tables."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from eventlens.session import configure
from eventlens.sources.feeds import read_feed
from eventlens.storage import Location

# ``seq`` is a record's arrival position in its stream. Timestamps are timezone-naive UTC.
SCHEMAS = {
    "contact_ages": "id bigint, age bigint",
    "contacts": "seq bigint, id bigint, data string",
    "documents": "doc_id bigint, text string, lang string",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string",
    "greetings": "seq bigint, num int, name string",
    "plain_records": "id bigint, data string",
    "price_events": "seq bigint, ts timestamp_ntz, name string, price float",
    "search_docs": "seq bigint, doc map<string,string>",
    "text_lines": "line_id bigint, file_name string, line string",
    "ticks": "seq bigint, tick_key string, ts_ms bigint, gap_ms int",
    "topic_messages": (
        "topic string, partition_no bigint, msg_offset bigint, publish_ts timestamp_ntz,"
        " payload binary"
    ),
    "user_events": "seq bigint, ts timestamp_ntz, user_id string, is_abnormal boolean",
    "word_draws": "seq bigint, word_id bigint",
    "word_list": "word_id bigint, word string",
}

_ROW_GROUP_BYTES = 128 * 2**20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Apply the library's session defaults and read ``<folder>/<name>.parquet``."""
    return (
        configure(spark).read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
    )


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream a table directly from its files, for jobs that do not depend on row order."""
    # The file stream source rejects a path to a single file but accepts a glob that matches it.
    return read_feed(Location(spark, folder) / f"{{{name}.parquet}}", SCHEMAS[name])


def refresh_file_listing(df: DataFrame) -> DataFrame:
    """Refresh a DataFrame's file listing, which is otherwise fixed when it is created."""
    catalog = df.sparkSession.catalog
    view = f"refreshed_{uuid.uuid4().hex}"
    df.createTempView(view)
    catalog.refreshTable(view)
    catalog.dropTempView(view)
    return df


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table that may have fewer row groups than cores, ahead of expensive work.

    Larger tables are already read in parallel and are not shuffled.
    """
    spark, files = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if len(files) >= cores:
        return df
    total_bytes = sum(Location(spark, unquote(file)).size() for file in files)
    return df.repartition(cores) if total_bytes < cores * _ROW_GROUP_BYTES else df
