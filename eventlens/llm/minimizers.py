"""Runs of sliding byte windows that share a minimizer (Roberts et al., 2004).

A window's minimizer is the minimum hash of its byte n-grams. Identical windows always share a
minimizer and adjacent windows usually do, so about a dozen windows can be shuffled as one record.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from eventlens.llm import arrays

_CHUNK_WINDOWS = 2**15


class Runs(NamedTuple):
    """Parallel arrays of each run's text index, global byte offset, window count and hash."""

    owners: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    hashes: np.ndarray


def max_run_windows(length: int) -> int:
    """Return the maximum number of ``length``-byte windows in a run."""
    return length - _gram_bytes(length) + 1


def find_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> Runs:
    """Group all ``length``-byte windows into runs, independently for each text."""
    window_count = max(len(data) - length + 1, 0)
    # Also split runs at text boundaries and where windows start to overlap the next text.
    splits = np.union1d(offsets, offsets - length + 1)
    starts = [np.empty(0, np.int64)]
    minimizers = [np.empty(0, np.uint64)]
    previous = None
    for begin in range(0, window_count, _CHUNK_WINDOWS):
        minima = _minimizers(data[begin : begin + _CHUNK_WINDOWS + length - 1], length)
        is_start = arrays.run_starts(minima)
        is_start[0], previous = minima[0] != previous, minima[-1]
        is_start[
            splits[slice(*splits.searchsorted([begin, begin + len(minima)]))] - begin
        ] = True
        local_starts = np.flatnonzero(is_start)
        starts.append(local_starts + begin)
        minimizers.append(minima[local_starts])
    starts = np.concatenate(starts)
    minimizers = np.concatenate(minimizers)

    limit = max_run_windows(length)
    ends = np.append(starts, window_count)[1:]
    text_ids = arrays.offsets_to_parent_indices(starts.searchsorted(offsets))
    num_parts = np.where(
        starts + length <= offsets[text_ids + 1], -((starts - ends) // limit), 0
    )
    run_ids = np.repeat(np.arange(len(starts)), num_parts)
    starts = starts[run_ids] + limit * arrays.concat_ranges(
        np.zeros_like(num_parts), num_parts
    )
    run_lengths = np.minimum(ends[run_ids] - starts, limit)
    return Runs(
        text_ids[run_ids], starts, run_lengths, arrays.splitmix64(minimizers[run_ids])
    )


def _gram_bytes(length: int) -> int:
    return max(8, length // 16 * 8)


def _minimizers(data: np.ndarray, length: int) -> np.ndarray:
    words = arrays.eight_byte_view(data).copy()
    ngram_bytes = _gram_bytes(length)
    hashes = np.zeros(len(data) - ngram_bytes + 1, np.uint64)
    for offset in range(0, ngram_bytes, 8):
        hashes ^= hashes >> np.uint64(29)
        hashes += words[offset : offset + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    span, target_span = 1, max_run_windows(length)
    while span < target_span:
        step = min(span, target_span - span)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span += step
    return hashes
