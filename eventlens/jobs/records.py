"""Jobs on ``id`` and ``data`` records that combine SQL, DataFrame operations and user functions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.custom.rows import map_rows
from eventlens.sinks.declared_table import DeclaredTable
from eventlens.storage import Location
from eventlens.streaming.run import Delivery, StreamRun

_MEASURED_SCHEMA = "id bigint, data_length bigint, total bigint"
_LONG_RANGE = range(-(2**63), 2**63)


def route_to_tables(
    stream_df: DataFrame, run: StreamRun, routes: Mapping[str, Column | str]
) -> DataFrame:
    """Fan out a stream to one declared table per route, reading the source only once.

    Each route's filter is a SQL expression or a Column, and may call a UDF. A row can match any
    number of routes, including none. Returns the union of all tables, labelled by ``sink``.
    """
    tables = {
        name: DeclaredTable(run.output, name, stream_df.schema.toDDL())
        for name in routes
    }

    def process_batch(delivery: Delivery) -> None:
        for name, condition in routes.items():
            tables[name].insert_once(delivery.rows.where(condition), delivery.number)

    run.for_each_delivery(stream_df, process_batch)
    sink_dfs = (
        table.read().select(F.lit(name).alias("sink"), "*")
        for name, table in tables.items()
    )
    return reduce(DataFrame.union, sink_dfs)


def id_plus_length(record: tuple) -> tuple:
    """Append ``id + data_length`` to the record, or None on null input or 64-bit overflow."""
    total = None if None in record else record.id + record.data_length
    return *record, total if total is not None and total in _LONG_RANGE else None


def store_measured_records(
    records: DataFrame,
    output: Location,
    measure: Callable[[Column], Column] = F.length,
    combine: Callable[[tuple], tuple] = id_plus_length,
) -> DataFrame:
    """Apply ``measure`` to the text column and ``combine`` to each row, and append to a table."""
    length = measure(F.col("data")).cast("long").alias("data_length")
    table = DeclaredTable(output, "measured_records", _MEASURED_SCHEMA)
    table.insert(map_rows(records.select("id", length), combine, _MEASURED_SCHEMA))
    return table.read()
