"""Queries that write to search indexes. Tables and log files simulate the search service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.jobs import search
from eventlens.sinks.bulk import file_sender, read_sent_actions, request_id
from eventlens.sources.replay import replayed
from eventlens.sources.tables import read_table, stream_table
from eventlens.streaming.run import StreamRun

_INDEX_ENTRIES = """
WITH routed AS (SELECT seq, doc, {index} AS index_name, doc['id'] AS doc_id FROM search_docs),
newest AS (
    SELECT * FROM routed WHERE index_name <> '' AND doc_id <> ''
    QUALIFY seq = max(seq) OVER (PARTITION BY index_name, doc_id)
)
SELECT index_name, doc_id, unnest(map_keys(doc)) AS field_name,
    unnest(map_values(doc)) AS field_value, seq
FROM newest
"""


def index_static_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert a document stream into a single index by id, with last-write-wins semantics."""
    with replayed(read_table(spark, sf_dir, "search_docs"), "seq") as documents:
        return search.keep_indexes(documents, StreamRun.in_scratch(spark), index="foo")


SINGLE_INDEX_ENTRIES_SQL = _INDEX_ENTRIES.format(index="'foo'")


def index_dynamic_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert each document into the index specified by its ``name`` field."""
    with replayed(read_table(spark, sf_dir, "search_docs"), "seq") as documents:
        return search.keep_indexes(documents, StreamRun.in_scratch(spark))


NAMED_INDEX_ENTRIES_SQL = _INDEX_ENTRIES.format(index="doc['name']")


def index_bulk_delivery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Send documents in size-limited bulk requests with retries; the first is rejected once."""
    run = StreamRun.in_scratch(spark)
    service_log = run.output / "service"
    sender = file_sender(
        service_log, refuse_once=[request_id(delivery=1, task=0, position=0)]
    )
    search.send_documents(stream_table(spark, sf_dir, "search_docs"), run, sender)
    received = read_sent_actions(service_log, search.ACTION_SCHEMA)
    delivery_info = F.struct(
        "doc_id", F.size("doc").alias("entry_count"), "request_id", "attempts"
    )
    return (
        received.groupBy("seq")
        .agg(F.min(delivery_info).alias("first"))
        .select("seq", "first.*")
    )
