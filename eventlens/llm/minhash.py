"""Shingling, LSH banding with one-permutation MinHash, and exact Jaccard comparison by block."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from eventlens.llm import arrays

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHashSimilarity:
    """Match texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Uses the longest LSH bands for which a pair exactly at the threshold has a false negative
    probability of at most ``miss_rate``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.bands < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles and bands must not be empty, and 0 < threshold <= 1"
            )

    @property
    def band_length(self) -> int:
        """The number of hash values in a band."""
        miss_rates = (
            (1 - self.threshold**length) ** self.bands for length in range(1, 17)
        )
        return max(1, sum(rate <= self.miss_rate for rate in miss_rates))

    def links(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Return a mask of pairs that meet the threshold, using integer math so ties match."""
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return intersection * threshold.denominator >= union * threshold.numerator

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, with per-text offsets."""
        width = self.shingle_words
        words = arrays.split_words(pc.ascii_lower(texts))
        vocab = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64)[
            words.codes
        ]

        # Pad short, non-empty texts to the width of one shingle.
        counts = np.diff(words.offsets)
        padding = np.where(counts > 0, np.maximum(width - counts, 0), 0)
        hashes, counts = (
            np.insert(hashes, words.offsets[1:].repeat(padding), 0),
            counts + padding,
        )
        sizes = np.maximum(counts - width + 1, 0)
        num_windows = max(len(hashes) - width + 1, 0)
        shingles = _combine([hashes[i : i + num_windows] for i in range(width)])
        shingles = shingles[
            arrays.concat_ranges(arrays.lengths_to_offsets(counts)[:-1], sizes)
        ]

        offsets = arrays.lengths_to_offsets(sizes)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        is_first = arrays.run_starts(shingles)
        is_first[offsets[:-1][sizes > 0]] = True
        return shingles[is_first], offsets - np.flatnonzero(~is_first).searchsorted(
            offsets
        )

    def band_keys(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute LSH bucket keys by hashing each signature band with its band index."""
        signatures = one_permutation_hashes(
            shingles, offsets, self.bands * self.band_length
        )
        band_ids = np.arange(self.bands, dtype=np.uint64)
        return _combine(
            [band_ids, *np.split(signatures, self.band_length, axis=1)]
        ).view(np.int64)


def one_permutation_hashes(
    shingles: np.ndarray, offsets: np.ndarray, bins: int
) -> np.ndarray:
    """Return each set's minimum hash in each of ``bins`` equal ranges (Li, Owen and Zhang, 2012).

    Applies optimal densification (Shrivastava, 2017): an empty bin copies the first non-empty bin
    in its own random probe sequence, which is the same for all sets. An empty set gets zeros.
    """
    signatures = np.zeros((len(offsets) - 1) * bins, np.uint64)
    bin_ids = ((shingles >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).view(
        np.int64
    )
    slots = arrays.offsets_to_parent_indices(offsets) * bins + bin_ids
    min_indices = np.flatnonzero(arrays.run_starts(slots))
    is_filled = np.zeros(len(signatures), bool)
    signatures[slots[min_indices]], is_filled[slots[min_indices]] = (
        shingles[min_indices],
        True,
    )

    empty_slots = np.flatnonzero(~is_filled & (np.diff(offsets) > 0).repeat(bins))
    attempt = 0
    while len(empty_slots):
        # Batch several probes per iteration once few empty bins remain.
        probes = max(1, min(attempt, 2**20 // len(empty_slots)))
        seeds = (
            np.arange(attempt * bins, (attempt + probes) * bins, dtype=np.uint64)
            + _MULTIPLIER
        )
        targets = (
            (arrays.splitmix64(seeds) % np.uint64(bins))
            .view(np.int64)
            .reshape(probes, bins)
        )
        probe_offsets = np.ascontiguousarray((targets - np.arange(bins)).T)
        candidates = empty_slots[:, None] + probe_offsets.take(
            empty_slots % bins, axis=0
        )
        candidates = candidates[
            np.arange(len(empty_slots)), is_filled[candidates].argmax(axis=1)
        ]
        found = is_filled[candidates]
        signatures[empty_slots[found]] = signatures[candidates[found]]
        empty_slots = empty_slots[~found]
        attempt = attempt + probes
    return signatures.reshape(-1, bins)


class SetBlock:
    """A block of sets that supports exact one-to-all comparisons.

    Each set is delta-encoded against the items present in a majority of the sets, so the cost of
    comparing near duplicates or templated texts scales with their differences.
    """

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self._sizes = np.array([len(values) for values in sets])
        set_ids = np.arange(len(sets)).repeat(self._sizes)
        _, items, counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_majority = 2 * counts > len(sets)
        is_extra = ~is_majority[items]
        is_missing = np.ones((len(sets), is_majority.sum()), bool)
        is_missing[
            set_ids[~is_extra], (np.cumsum(is_majority) - 1)[items[~is_extra]]
        ] = False
        missing_rows, missing_cols = np.nonzero(is_missing)

        self._differences = np.bincount(
            np.append(set_ids[is_extra], missing_rows), minlength=len(sets)
        )
        is_shared_extra = is_extra & (counts[items] > 1)
        self._owners = np.append(set_ids[is_shared_extra], missing_rows)
        self._items = np.append(
            items[is_shared_extra], np.flatnonzero(is_majority)[missing_cols]
        )
        self._item_count = len(counts)

    def overlaps(self, set_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sizes of one set's intersection and union with every set."""
        in_delta = np.zeros(self._item_count, bool)
        in_delta[self._items[self._owners == set_id]] = True
        shared_deltas = np.bincount(
            self._owners[in_delta[self._items]], minlength=len(self._sizes)
        )
        symmetric_diff = (
            self._differences + self._differences[set_id] - 2 * shared_deltas
        )
        symmetric_diff[set_id] = 0
        intersection = (self._sizes + self._sizes[set_id] - symmetric_diff) // 2
        return intersection, intersection + symmetric_diff


def _combine(parts: Sequence[np.ndarray]) -> np.ndarray:
    combined = parts[0]
    for part in parts[1:]:
        combined = combined * _MULTIPLIER + part
    return arrays.splitmix64(combined)
