"""Queries on plain records that combine table operations with user-defined logic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.jobs.records import route_to_tables, store_measured_records
from eventlens.sources.tables import read_table, stream_table
from eventlens.storage import scratch_folder
from eventlens.streaming.run import StreamRun


def records_multi_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route one stream to two sinks, one filtered by a SQL string and one by a Column predicate."""
    routes = {"first_sink": "id <= 3", "second_sink": F.col("data").contains("Zorvex")}
    records = stream_table(spark, sf_dir, "plain_records")
    return route_to_tables(records, StreamRun.in_scratch(spark), routes)


ROUTED_RECORDS_SQL = """
SELECT 'first_sink' AS sink, id, data FROM plain_records WHERE id <= 3
UNION ALL SELECT 'second_sink', id, data FROM plain_records WHERE contains(data, 'Zorvex')
"""


def records_id_plus_length(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add each record's text length to its id using a column-level and a row-level transform."""
    records = read_table(spark, sf_dir, "plain_records")
    return store_measured_records(records, scratch_folder(spark, "measured-records"))


RECORD_LENGTHS_SQL = """
SELECT id, length(data) AS data_length, try_cast(id::HUGEINT + length(data) AS BIGINT) AS total
FROM plain_records
"""
