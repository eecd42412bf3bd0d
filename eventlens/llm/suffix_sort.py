"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

Only the suffixes whose position modulo 13 is in the cover are ranked in advance. For any two
positions, a common shift of under 13 bytes moves both onto sampled positions. A block of suffixes
is therefore sorted by 13-byte prefix, and ties of any length are broken by rank lookup. Only the
text, the sample ranks and one block are kept in memory, never a full suffix array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from eventlens.llm.arrays import eight_byte_view, run_starts

# A perfect difference set: each of 1 to 12 is the difference, modulo 13, of exactly one pair.
_PERIOD, _COVER = 13, np.array([0, 1, 3, 9])


class SuffixSorter:
    """Sorts selected suffixes of a text smaller than 2 GiB."""

    def __init__(self, text: np.ndarray) -> None:
        self._words = eight_byte_view(
            np.concatenate([text, np.zeros(_PERIOD + 8, np.uint8)]), ">"
        )
        sample = (np.arange(0, len(text), _PERIOD)[:, None] + _COVER).ravel()
        sample = sample[sample < len(text)]
        self._ranks = np.empty(len(sample), np.int32)
        self._rank_sample(sample)

    def blocks(
        self, positions: np.ndarray, block_size: int = 2**16
    ) -> Iterator[np.ndarray]:
        """Yield the positions in suffix order, about ``block_size`` at a time.

        Suffixes that share their first eight bytes are in the same block.
        """
        prefixes = self._words[positions].astype(np.uint64)
        splitters = np.unique(np.sort(prefixes)[block_size::block_size])
        block_ids = splitters.searchsorted(prefixes, side="right")
        for block_id in range(len(splitters) + 1):
            block = positions[block_ids == block_id]
            if len(block):
                order, is_group_start = self._sort_heads(block)
                yield self._settle_ties(block[order], is_group_start)

    def differs_from_previous(self, block: np.ndarray, length: int) -> np.ndarray:
        """Flag suffixes whose first ``length`` bytes (at least 8) differ from the previous one's."""
        matches = np.arange(1, len(block))
        for depth in (length - 8, *range(0, length - 8, 8)):
            matches = matches[
                self._words[block[matches] + depth]
                == self._words[block[matches - 1] + depth]
            ]
        differs = np.ones(len(block), bool)
        differs[matches] = False
        return differs

    def _sort_heads(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sort order by 13-byte prefix and a mask of where each prefix group starts."""
        order = np.arange(len(positions))
        is_group_start = np.arange(len(positions)) == 0
        depth = 0
        while depth < _PERIOD and len(tied := _find_ties(is_group_start)):
            groups = (np.cumsum(is_group_start[tied]) - 1).astype(np.uint64)
            width = min(_PERIOD - depth, (64 - int(groups[-1]).bit_length()) // 8)
            next_bytes = self._words[positions[order[tied]] + depth] >> np.uint64(
                64 - 8 * width
            )
            _refine_groups(
                order, is_group_start, tied, groups << np.uint64(8 * width) | next_bytes
            )
            depth += width
        return order, is_group_start

    def _rank_sample(self, sample: np.ndarray) -> None:
        """Rank by prefix doubling. Shifting by a multiple of the period stays within the sample."""
        order, is_group_start = self._sort_heads(sample)
        active, step = np.arange(len(sample)), len(_COVER)
        while len(active):
            self._ranks[order[active]] = np.maximum.accumulate(
                active * is_group_start[active]
            )
            active = active[_find_ties(is_group_start[active])]
            groups = self._ranks[order[active]].astype(np.int64)
            _refine_groups(
                order,
                is_group_start,
                active,
                groups << 32 | self._rank_of(order[active] + step),
            )
            step *= 2

    def _rank_of(self, samples: np.ndarray) -> np.ndarray:
        """Look up ranks as 32-bit keys. Past the end of the text, shorter suffixes sort first."""
        last = len(self._ranks) - 1
        ranks = np.where(
            samples <= last, self._ranks.take(samples, mode="clip"), last - samples
        )
        return ranks + 2**31

    def _settle_ties(self, block: np.ndarray, is_group_start: np.ndarray) -> np.ndarray:
        """Break ties by counting, for each tied suffix, the smaller suffixes in its group.

        Each suffix has four shifts that land on a sampled position, and is compared with all
        suffixes that share one of them. This counts every other suffix once, except that those
        with the same residue are counted four times, so the three extra counts are subtracted.
        """
        tied = _find_ties(is_group_start)
        positions = block[tied]
        group_starts = np.maximum.accumulate(tied * is_group_start[tied])
        shifts = (_COVER[:, None] - positions) % _PERIOD
        samples = (positions + shifts) // _PERIOD * len(_COVER) + np.arange(
            len(_COVER)
        )[:, None]
        keys = (
            (group_starts * _PERIOD + shifts) << 32 | self._rank_of(samples)
        ).ravel()

        order = np.argsort(keys)
        indices = np.arange(len(keys))
        first_indices = np.maximum.accumulate(indices * run_starts(keys[order] >> 32))
        # Suffixes with the same shift to the cover's first member have the same residue.
        at_first_member = order < len(tied)
        preceding_counts = np.cumsum(at_first_member) - at_first_member
        same_residue_counts = (
            preceding_counts - preceding_counts[first_indices]
        ) * at_first_member
        smaller_counts = np.empty_like(indices)
        smaller_counts[order] = (
            indices - first_indices - (len(_COVER) - 1) * same_residue_counts
        )
        block[group_starts + smaller_counts.reshape(shifts.shape).sum(axis=0)] = (
            positions
        )
        return block


def _find_ties(is_group_start: np.ndarray) -> np.ndarray:
    """Return the indices that belong to a group of two or more."""
    is_singleton = is_group_start.copy()
    is_singleton[:-1] &= is_group_start[1:]
    return np.flatnonzero(~is_singleton)


def _refine_groups(
    order: np.ndarray, is_group_start: np.ndarray, tied: np.ndarray, keys: np.ndarray
) -> None:
    """Sort tied entries in place by group-prefixed keys, and mark the new group boundaries."""
    key_order = np.argsort(keys)
    order[tied] = order[tied[key_order]]
    is_group_start[tied] = run_starts(keys[key_order])
