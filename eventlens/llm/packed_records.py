"""Serialize small NumPy records into one compressed Spark row per bucket.

For records of a few bytes, Spark's per-row overhead would be several times the payload size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from eventlens.llm.arrays import run_starts
from eventlens.session import shuffle_partitions

PACKED_SCHEMA = "bucket int, count int, numbers binary, text binary"

_UNPACKED_BYTES = 2**25


def pack(records: np.ndarray) -> pa.RecordBatch:
    """Compress records into one row per ``bucket``. The ``text`` field, if any, must come last.

    Numeric fields are byte-transposed so that their constant high bytes are contiguous.
    """
    compress = zstandard.ZstdCompressor(level=1).compress
    text_offset = _numeric_byte_width(records.dtype)
    sort_keys = np.sort(
        records["bucket"].astype(np.int64) << 32 | np.arange(len(records))
    )
    bucket_starts = np.flatnonzero(run_starts(sort_keys >> 32))
    record_bytes = records.view(np.uint8).reshape(len(records), records.itemsize)
    counts, numbers, texts = [], [], []
    for indices in np.split(sort_keys & 0xFFFFFFFF, bucket_starts)[1:]:
        rows = record_bytes.take(indices, axis=0)
        counts.append(len(rows))
        numbers.append(compress(np.ascontiguousarray(rows[:, :text_offset].T)))
        texts.append(compress(np.ascontiguousarray(rows[:, text_offset:]).tobytes()))
    return pa.record_batch(
        {
            "bucket": pa.array(sort_keys[bucket_starts] >> 32, pa.int32()),
            "count": pa.array(counts, pa.int32()),
            "numbers": pa.array(numbers, pa.binary()),
            "text": pa.array(texts, pa.binary()),
        }
    )


def by_bucket(packed: DataFrame) -> GroupedData:
    """Group packed rows by bucket, partitioning round-robin since buckets are equally sized."""
    num_partitions = shuffle_partitions(packed.sparkSession)
    return packed.repartitionById(num_partitions, "bucket").groupBy("bucket")


def unpack(batches: Iterator[pa.RecordBatch], dtype: np.dtype) -> Iterator[np.ndarray]:
    """Deserialize the output of :func:`pack`, yielding records in chunks of tens of megabytes."""
    decompress = zstandard.ZstdDecompressor().decompress
    text_offset = _numeric_byte_width(dtype)
    tables, buffered_bytes = [], 0
    for batch in batches:
        for count, *blobs in zip(
            batch["count"].to_pylist(), batch["numbers"], batch["text"]
        ):
            numbers, text = (
                np.frombuffer(decompress(blob.as_py()), np.uint8) for blob in blobs
            )
            tables.append(np.empty((count, dtype.itemsize), np.uint8))
            tables[-1][:, :text_offset] = numbers.reshape(text_offset, count).T
            tables[-1][:, text_offset:] = text.reshape(
                count, dtype.itemsize - text_offset
            )
            buffered_bytes += tables[-1].size
            if buffered_bytes >= _UNPACKED_BYTES:
                buffered_bytes = 0
                yield _unpack_tables(tables, dtype)
    yield _unpack_tables(tables, dtype)


def _unpack_tables(tables: list[np.ndarray], dtype: np.dtype) -> np.ndarray:
    records = np.concatenate([np.empty((0, dtype.itemsize), np.uint8), *tables])
    tables.clear()
    return records.ravel().view(dtype)


def _numeric_byte_width(dtype: np.dtype) -> int:
    return dtype.fields["text"][1] if "text" in dtype.names else dtype.itemsize
