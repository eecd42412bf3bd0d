"""Shared helpers for passing Spark rows to Python as Arrow batches, exposed as tuples or arrays."""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventlens.session import shuffle_partitions

_OUTPUT_BATCH_ROWS = 10_000


def map_partitions(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: StructType | str,
) -> DataFrame:
    """Stream each partition through ``transform``, holding one batch in memory at a time."""
    return _map_batches(df, lambda batches: transform(_iter_tuples(batches)), schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    transform: Callable[[tuple, Iterator[tuple]], Iterable[tuple]],
    schema: StructType | str,
    order: Sequence[Column | str] = (),
) -> DataFrame:
    """Call ``transform(key, values)`` per group, passing its ``columns`` sorted by ``order``.

    The output contains the keys followed by the yielded tuples. Unlike ``applyInPandas``, this
    never loads a whole group into memory: Spark sorts the rows, spilling if needed, and they are
    consumed through an iterator. Keys must compare equal to themselves, so NaN is not supported.
    """
    get_key = itemgetter(slice(len(keys)))
    get_values = itemgetter(slice(len(keys), None))

    def process_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, group_rows in groupby(rows, get_key):
            for result in transform(key, map(get_values, group_rows)):
                yield (*key, *result)

    return map_partitions(
        _repartition_and_sort(df, keys, columns, order),
        process_partition,
        _schema_with_keys(df, keys, schema),
    )


def map_group_arrays(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    transform: Callable[[tuple, tuple], Iterable[tuple]],
    schema: str,
    order: Sequence[Column | str] = (),
) -> DataFrame:
    """Like :func:`map_groups`, but pass the values as a named tuple of one NumPy array per column.

    The arrays are read-only slices of Arrow batches, which avoids per-row Python overhead. Numeric
    nulls become NaN, so integer columns containing nulls are converted to floats.
    """
    make_record = make_record_factory(columns)
    num_keys = len(keys)

    def iter_group_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, list[np.ndarray]]]:
        for batch in batches:
            starts = _group_starts(batch.columns[:num_keys], len(batch))
            group_keys = _iter_tuples([batch.select(range(num_keys)).take(starts)])
            yield from zip(
                group_keys,
                _slice_columns(batch.columns[num_keys:], np.append(starts, len(batch))),
            )

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, chunks in groupby(iter_group_chunks(batches), itemgetter(0)):
            first, *rest = map(itemgetter(1), chunks)
            arrays = map(np.concatenate, zip(first, *rest)) if rest else first
            for result in transform(key, make_record(arrays)):
                yield (*key, *result)

    return _map_batches(
        _repartition_and_sort(df, keys, columns, order),
        process_partition,
        _schema_with_keys(df, keys, schema),
    )


def map_list_arrays(
    df: DataFrame,
    keys: Sequence[str],
    records_col: str,
    transform: Callable[[tuple, tuple], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Like :func:`map_group_arrays`, but each group is an array of structs in ``records_col``."""
    make_record = make_record_factory(df.schema[records_col].dataType.elementType.names)

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            list_array = batch[records_col]
            groups = _slice_columns(
                list_array.values.flatten(), list_array.offsets.to_numpy()
            )
            for key, arrays in zip(
                _iter_tuples([batch.drop_columns(records_col)]), groups
            ):
                for result in transform(key, make_record(arrays)):
                    yield (*key, *result)

    return _map_batches(
        df.select(*keys, records_col),
        process_partition,
        _schema_with_keys(df, keys, schema),
    )


def make_record_factory(columns: Sequence[str]) -> Callable[[Iterable], tuple]:
    """Return a factory for the named tuples passed to user-defined functions."""
    return namedtuple("Record", columns, rename=True)._make


def column_values(column: pa.Array) -> list:
    """Convert an Arrow array to a list, using the much faster NumPy path when it is lossless."""
    dtype = column.type
    is_timestamp_ntz = pa.types.is_timestamp(dtype) and dtype.tz is None
    is_object = (
        pa.types.is_string(dtype)
        or pa.types.is_binary(dtype)
        or pa.types.is_boolean(dtype)
    )
    if is_timestamp_ntz or is_object:
        return column.to_numpy(zero_copy_only=False).tolist()
    if pa.types.is_integer(dtype) or pa.types.is_floating(dtype):
        values = column.fill_null(0).to_numpy().astype(object)
        values[column.is_null().to_numpy(zero_copy_only=False)] = None
        return values.tolist()
    return column.to_pylist()


def _map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    schema: StructType | str,
) -> DataFrame:
    schema = _parse_schema(schema).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = iter(transform(batches))
        while chunk := list(islice(results, _OUTPUT_BATCH_ROWS)):
            columns = zip(zip(*chunk, strict=True), arrow_schema, strict=True)
            arrays = [pa.array(values, field.type) for values, field in columns]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def _repartition_and_sort(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    partition_cols = keys or [F.lit("all rows")]
    # Set the partition count explicitly, since AQE sizes partitions for JVM throughput.
    return (
        df.repartition(shuffle_partitions(df.sparkSession), *partition_cols)
        .sortWithinPartitions(*partition_cols, *order)
        .select(*keys, *(F.col(name).alias(f"_value_{name}") for name in columns))
    )


def _schema_with_keys(
    df: DataFrame, keys: Sequence[str], schema: StructType | str
) -> StructType:
    return StructType([*(df.schema[key] for key in keys), *_parse_schema(schema)])


def _group_starts(key_arrays: Sequence[pa.Array], num_rows: int) -> np.ndarray:
    is_start = np.arange(num_rows) == 0
    for key_array in key_arrays:
        is_start[pc.run_end_encode(key_array).run_ends.to_numpy()[:-1]] = True
    return np.flatnonzero(is_start)


def _slice_columns(
    columns: Sequence[pa.Array], offsets: np.ndarray
) -> Iterator[list[np.ndarray]]:
    arrays = [column.to_numpy(zero_copy_only=False) for column in columns]
    return (
        [array[start:stop] for array in arrays]
        for start, stop in pairwise(offsets.tolist())
    )


def _parse_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _iter_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*map(column_values, batch.columns), strict=True)
