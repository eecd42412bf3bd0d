"""Row-level user-defined functions for batch and streaming DataFrames. No shuffle is required.

Use these helpers for functions that process one value or record at a time. Vectorized logic is
faster as a column expression or, failing that, with ``F.arrow_udf`` or ``mapInArrow``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from eventlens.custom.partitions import (
    column_values,
    map_partitions,
    make_record_factory,
)


def make_scalar_udf(
    func: Callable[..., Any], return_type: str
) -> Callable[..., Column]:
    """Wrap a scalar Python function as an Arrow UDF. Nulls are passed as None."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def evaluate_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(list(map(func, *map(column_values, columns))), arrow_type)

    return F.arrow_udf(evaluate_batch, return_type)


def flat_map_rows(
    df: DataFrame, func: Callable[[tuple], Iterable[tuple]], schema: str
) -> DataFrame:
    """Pass each row to ``func`` as a named tuple and emit one row per yielded tuple."""
    make_record = make_record_factory(df.columns)

    def process_partition(rows: Iterator[tuple]) -> Iterable[tuple]:
        return chain.from_iterable(map(func, map(make_record, rows)))

    return map_partitions(df, process_partition, schema)


def map_rows(df: DataFrame, func: Callable[[tuple], tuple], schema: str) -> DataFrame:
    """Pass each row to ``func`` as a named tuple and emit the returned tuple as a row."""
    return flat_map_rows(df, lambda record: (func(record),), schema)


def register_table_function(
    spark: SparkSession, name: str, func: Callable[..., Iterable[tuple]], schema: str
) -> None:
    """Register a row generator for use in SQL: ``FROM t LATERAL VIEW inline(name(column))``.

    This uses an array-returning UDF because it processes whole Arrow batches, whereas Spark
    would transfer a ``udtf``'s results one input row at a time.
    """
    array_udf = make_scalar_udf(
        lambda *args: list(func(*args)), f"array<struct<{schema}>>"
    )
    spark.udf.register(name, array_udf)
