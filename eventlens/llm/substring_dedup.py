"""Exact substring deduplication across documents, based on suffix sorting.

Suffixes are bucketed by the minimizer of their first ``min_length`` bytes, so suffixes that share
that prefix land in the same bucket. Adjacent suffixes form a run and are shuffled as one record.

1. Each run is shuffled as an *anchor* of a few bytes. A run whose minimizer appears in no other
   document cannot contain a duplicate, which prunes most text before any of it is shuffled.
2. The remaining runs are shuffled as *fragments*, which include their bytes. Each bucket's suffixes
   are sorted block by block, and duplicates are found by comparing adjacent suffixes.
3. The duplicate ranges are merged into spans and removed from the texts.

Duplicate anchors and fragments are resolved early, both map-side and while a bucket is read. A
bucket therefore keeps one record per passage in memory, however many documents share it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from eventlens.functions.columns import unique_column_name
from eventlens.llm import arrays
from eventlens.llm.documents import byte_length, evaluate_once, text_or_empty
from eventlens.llm.minimizers import Runs, find_runs, max_run_windows
from eventlens.llm.packed_records import PACKED_SCHEMA, by_bucket, pack, unpack
from eventlens.llm.suffix_sort import SuffixSorter
from eventlens.operators.sieve import BloomFilter
from eventlens.session import shuffle_partitions
from eventlens.storage import materialize, scratch_folder, temporary_folder

BUCKET_BYTES = 4 * 2**20

# A witness is an anchor already emitted as shared, retained so that later anchors can match it.
_OPEN, _SETTLED, _WITNESS = range(3)
_RUN_FIELDS = [("bucket", "u4"), ("state", "u1"), ("doc_id", "i8"), ("start", "i4")]
_ANCHOR_DTYPE = np.dtype([*_RUN_FIELDS, ("hash", "u4")])
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_SLICE_BYTES = 4 * 2**20


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = 50, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that also occurs under a smaller ``doc_id``.

    Adds ``removed_spans``, the maximal removed UTF-8 byte ranges as ``start`` and exclusive
    ``end``; ``kept_bytes``, the remaining bytes; and ``kept_text``, in which partially removed
    characters are replaced with U+FFFD. Substrings are matched against the original input and never
    span documents. One suffix bucket is used per ``bucket_bytes`` of text.

    Duplicates within a document, or between rows with the same id, are kept. Rows with a null id
    are left unchanged and never cause removals from other rows.
    """
    spans = _find_duplicate_spans(docs, min_length, bucket_bytes)
    match_name = unique_column_name(docs, "found")
    match_col = F.col(match_name)
    bloom_filter = BloomFilter(
        spans, F.col("doc_id"), scratch_folder(docs.sparkSession, "cut-documents")
    )
    candidates, unaffected = bloom_filter.split(docs, F.col("doc_id").cast("long"))
    join_condition = [
        F.col("doc_id") == match_col["doc_id"],
        F.crc32("text") == match_col["checksum"],
    ]
    candidates = candidates.join(
        spans.select(F.struct("*").alias(match_name)), join_condition, "left"
    )

    no_spans = F.array().cast(_SPANS_SCHEMA)
    candidates = candidates.withColumn(
        "removed_spans", F.coalesce(match_col["spans"], no_spans)
    ).drop(match_name)
    with_spans = candidates.union(unaffected.withColumn("removed_spans", no_spans))
    deduplicated = with_spans.withColumn(
        "kept_bytes", _remove_spans(F.col("removed_spans"))
    )
    return deduplicated.withColumn(
        "kept_text", F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )


def _find_duplicate_spans(
    docs: DataFrame, min_length: int, bucket_bytes: int
) -> DataFrame:
    """Find duplicate ``spans`` per ``doc_id``. ``checksum`` distinguishes texts that share an id."""
    if not 8 <= min_length < 2**16:
        raise ValueError("min_length must be from 8 to 65535 bytes")
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    texts = texts.where(
        F.isnotnull("doc_id") & (byte_length(F.col("text")) >= min_length)
    )
    total_bytes = texts.agg(F.sum(byte_length(F.col("text")))).first()[0] or 0
    buckets = _SuffixBuckets(
        min_length, max(4 * shuffle_partitions(spark), ceil(total_bytes / bucket_bytes))
    )

    with temporary_folder(spark, "anchors") as temp_dir:
        shared = (
            _shuffle_to_buckets(texts, buckets.send_anchors)
            .applyInArrow(_find_shared_anchors, "doc_id bigint, start int")
            .groupBy("doc_id")
            .agg(F.collect_set("start").alias("starts"))
        )
        shared = materialize(shared, temp_dir / "shared")
        candidates = BloomFilter(shared, F.col("doc_id"), temp_dir / "suspects").keep(
            texts, F.col("doc_id")
        )
        candidates = candidates.join(shared, "doc_id").withColumn(
            "checksum", F.crc32("text")
        )

        def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return buckets.find_repeats(batches)

        spans = (
            _shuffle_to_buckets(candidates, buckets.send_fragments)
            .applyInArrow(find_repeats, "doc_id bigint, checksum bigint, range bigint")
            .groupBy("doc_id", "checksum")
            .agg(
                evaluate_once(
                    F.sort_array(F.collect_set("range")), _merge_ranges
                ).alias("spans")
            )
        )
        return materialize(spans, scratch_folder(spark, "repeated-spans"))


def _shuffle_to_buckets(
    texts: DataFrame, map_fn: Callable[..., Iterator[pa.RecordBatch]]
) -> GroupedData:
    """Map texts to records and group them by bucket, deterministically across task retries.

    A record's bucket depends on whether its batch contains a duplicate of it. After an executor is
    lost, reducers read output from different attempts and would miss a record that changed buckets.
    Sorting makes the batches independent of input row order.
    """
    return by_bucket(
        texts.sortWithinPartitions("doc_id", "text").mapInArrow(map_fn, PACKED_SCHEMA)
    )


@dataclass(frozen=True)
class _SuffixBuckets:
    """Map and reduce steps for ``count`` buckets of suffixes of at least ``length`` bytes."""

    length: int
    count: int

    @property
    def _width(self) -> int:
        return self.length + max_run_windows(self.length) - 1

    @property
    def _fragment(self) -> np.dtype:
        return np.dtype(
            [
                *_RUN_FIELDS,
                ("checksum", "u4"),
                ("windows", "u2"),
                ("text", "u1", self._width),
            ]
        )

    def send_anchors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in _in_slices(batches):
            data, offsets = arrays.to_byte_buffer(batch["text"])
            runs = find_runs(data, offsets, self.length)
            anchors = self._records(_ANCHOR_DTYPE, batch, offsets, runs)
            anchors["hash"] = runs.hashes
            yield self._pack(*_split_shared_anchors(anchors))

    def send_fragments(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in _in_slices(batches):
            data, offsets = arrays.to_byte_buffer(batch["text"])
            runs = _filter_runs_by_start(
                find_runs(data, offsets, self.length), offsets, batch["starts"]
            )
            fragments = self._records(self._fragment, batch, offsets, runs)
            fragments["checksum"] = batch["checksum"].to_numpy()[runs.owners]
            fragments["windows"] = runs.windows
            byte_windows = sliding_window_view(
                np.pad(data, (0, self._width)), self._width
            )
            fragments["text"] = byte_windows[runs.starts] * self._in_use(runs.windows)
            yield self._pack(*_split_duplicate_fragments(fragments))

    def find_repeats(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        retained = np.empty(0, self._fragment)
        for incoming in unpack(batches, self._fragment):
            duplicates, retained = _split_duplicate_fragments(
                _joined(retained, incoming)
            )
            yield self._ranges(duplicates, 0, duplicates["windows"])
        if len(retained):
            is_duplicate = (
                self._earliest_documents(retained) < retained["doc_id"][:, None]
            )
            rows, edges = np.nonzero(
                np.diff(is_duplicate, axis=1, prepend=False, append=False)
            )
            yield self._ranges(retained.take(rows[::2]), edges[::2], edges[1::2])

    def _earliest_documents(self, fragments: np.ndarray) -> np.ndarray:
        """Return the smallest ``doc_id`` that contains each window of each fragment."""
        _, first_indices, inverse = np.unique(
            _fragment_group_ids(fragments), return_index=True, return_inverse=True
        )
        distinct = fragments.take(first_indices)
        window_counts = distinct["windows"].astype(np.int64)
        # Append a unique separator to each fragment so ties cannot extend into the next one.
        separators = np.arange(len(distinct), dtype="<u4").view(np.uint8).reshape(-1, 4)
        byte_mask = np.hstack(
            [self._in_use(window_counts), np.ones(separators.shape, bool)]
        )
        sorter = SuffixSorter(np.hstack([distinct["text"], separators])[byte_mask])

        offsets = arrays.lengths_to_offsets(
            window_counts + self.length - 1 + separators.shape[1]
        )
        fragment_indices = np.repeat(
            np.arange(len(distinct), dtype=np.int32), np.diff(offsets)
        )
        min_doc_ids = np.full(
            (len(distinct), max_run_windows(self.length)), np.iinfo(np.int64).max
        )
        for block in sorter.blocks(arrays.concat_ranges(offsets[:-1], window_counts)):
            rows = fragment_indices[block]
            is_group_start = sorter.differs_from_previous(block, self.length)
            group_min_ids = _reduce_per_group(
                np.minimum, distinct["doc_id"][rows], is_group_start
            )
            min_doc_ids[rows, block - offsets[rows]] = group_min_ids
        return min_doc_ids[inverse]

    def _in_use(self, window_counts: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes in each fragment's ``text`` that its windows cover."""
        return np.tri(self._width, dtype=bool).take(
            window_counts + self.length - 2, axis=0
        )

    def _records(
        self, dtype: np.dtype, batch: pa.RecordBatch, offsets: np.ndarray, runs: Runs
    ) -> np.ndarray:
        records = np.zeros(len(runs.starts), dtype)
        records["bucket"] = (runs.hashes >> np.uint64(32)) % np.uint64(self.count)
        records["doc_id"] = batch["doc_id"].to_numpy()[runs.owners]
        records["start"] = runs.starts - offsets[runs.owners]
        return records

    def _pack(self, settled: np.ndarray, retained: np.ndarray) -> pa.RecordBatch:
        """Pack records, salting settled ones across all buckets since they need no co-location."""
        salts = arrays.splitmix64(
            (settled["doc_id"] * 2**20 + settled["start"]).view(np.uint64)
        )
        settled["state"], settled["bucket"] = _SETTLED, salts % np.uint64(self.count)
        settled[settled.dtype.names[-1]] = 0
        return pack(_joined(settled, retained))

    def _ranges(
        self, fragments: np.ndarray, first: np.ndarray | int, stop: np.ndarray
    ) -> pa.RecordBatch:
        """Return the byte ranges covered by windows ``[first, stop)``, packed as start << 32 | end."""
        starts = fragments["start"].astype(np.int64)
        return pa.record_batch(
            {
                "doc_id": fragments["doc_id"].copy(),
                "checksum": fragments["checksum"].astype(np.int64),
                "range": (starts + first) << 32 | starts + stop + self.length - 1,
            }
        )


def _in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[chunk] for chunk in arrays.text_slices(batch["text"], _SLICE_BYTES)
        )


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Concatenate records as raw bytes to avoid NumPy's field-by-field copy."""
    return np.concatenate([first.view(np.uint8), second.view(np.uint8)]).view(
        first.dtype
    )


def _reduce_per_group(
    reduction: np.ufunc, values: np.ndarray, is_group_start: np.ndarray
) -> np.ndarray:
    return reduction.reduceat(values, np.flatnonzero(is_group_start))[
        np.cumsum(is_group_start) - 1
    ]


def _find_shared_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    retained = np.empty(0, _ANCHOR_DTYPE)
    for incoming in unpack(batches, _ANCHOR_DTYPE):
        shared, retained = _split_shared_anchors(_joined(retained, incoming))
        yield pa.record_batch(
            {name: shared[name].copy() for name in ("doc_id", "start")}
        )


def _split_shared_anchors(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchors now known to occur in multiple documents, and those to retain."""
    keys = anchors["bucket"].astype(np.int64) << 32 | anchors["hash"]
    # Settled anchors are salted into arbitrary buckets and must not act as witnesses there.
    keys[anchors["state"] == _SETTLED] = -1
    order = np.argsort(keys)
    doc_ids = anchors["doc_id"][order]
    states = anchors["state"][order]
    is_group_start = arrays.run_starts(keys[order])
    implies_shared = (states != _OPEN) | (arrays.run_starts(doc_ids) & ~is_group_start)
    is_shared, is_witness = np.empty((2, len(anchors)), bool)
    is_shared[order] = _reduce_per_group(np.logical_or, implies_shared, is_group_start)
    is_witness[order] = is_group_start & (states != _SETTLED)
    is_retained = ~is_shared | is_witness
    retained = anchors.compress(is_retained)
    retained["state"][is_shared[is_retained]] = _WITNESS
    return anchors.compress(is_shared & (anchors["state"] != _WITNESS)), retained


def _filter_runs_by_start(
    runs: Runs, offsets: np.ndarray, starts: pa.ListArray
) -> Runs:
    """Keep the runs that begin at one of their text's ``starts``."""
    start_mask = np.zeros(offsets[-1] + 1, bool)
    positions = (
        offsets[starts.value_parent_indices().to_numpy()] + starts.flatten().to_numpy()
    )
    start_mask[np.minimum(positions, offsets[-1])] = True
    run_indices = np.flatnonzero(start_mask[runs.starts])
    return Runs(*(field[run_indices] for field in runs))


def _fragment_group_ids(fragments: np.ndarray) -> np.ndarray:
    """Assign group ids so that fragments with identical windows share an id."""
    record_bytes = fragments.view(np.uint8).reshape(len(fragments), fragments.itemsize)
    content = np.ascontiguousarray(
        record_bytes[:, fragments.dtype.fields["windows"][1] :]
    )
    values = arrays.from_byte_buffer(
        content.ravel(), np.arange(len(content) + 1) * content.shape[1]
    )
    return values.dictionary_encode().indices.to_numpy()


def _split_duplicate_fragments(fragments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split fragments into exact duplicates of an earlier document's and those to retain."""
    group_ids = _fragment_group_ids(fragments)
    doc_ids = fragments["doc_id"]
    is_open = fragments["state"] == _OPEN
    min_doc_ids = np.full(len(fragments), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids[is_open], doc_ids[is_open])
    is_retained = is_open & (doc_ids == min_doc_ids[group_ids])
    return fragments.compress(~is_retained), fragments.compress(is_retained)


def _merge_ranges(ranges: Column) -> Column:
    """Merge overlapping or adjacent ranges. Both starts and ends must be in ascending order."""

    def start(packed: Column) -> Column:
        return F.shiftright(packed, 32)

    def end(packed: Column) -> Column:
        return packed.bitwiseAND(2**32 - 1)

    def has_gap_after(index: Column) -> Column:
        return F.coalesce(
            end(F.get(ranges, index)) < start(F.get(ranges, index + 1)), F.lit(True)
        )

    first_ranges = F.filter(ranges, lambda _, index: has_gap_after(index - 1))
    last_ranges = F.filter(ranges, lambda _, index: has_gap_after(index))
    spans = F.zip_with(
        first_ranges, last_ranges, lambda first, last: F.struct(start(first), end(last))
    )
    return spans.cast(_SPANS_SCHEMA)


def _remove_spans(spans: Column) -> Column:
    """Concatenate the bytes of the text that lie before, between and after the spans."""

    def extract_segments(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(data))
        return F.zip_with(
            starts, ends, lambda start, end: data.substr(start + 1, end - start)
        )

    # concat_ws needs strings. Casts between binary and string preserve bytes, even invalid UTF-8.
    segments = evaluate_once(text_or_empty().cast("binary"), extract_segments).cast(
        "array<string>"
    )
    return F.concat_ws("", segments).cast("binary")
