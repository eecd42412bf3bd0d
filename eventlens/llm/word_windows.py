"""Texts as overlapping windows of words, with hashed character n-grams for each distinct word."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventlens.llm import arrays

WINDOW_WORDS, STRIDE_WORDS = 32, 24
FEATURE_BITS = 44

_LONGEST_GRAM, _LONGEST_STEM = 6, 9
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordWindows:
    """Sliding windows covering every word in a batch of texts. A text without words has none.

    Each distinct word is lowercased, stripped of surrounding punctuation and padded with spaces.
    ``word_features`` holds the hashes of these normalized words. ``gram_features`` has a row for
    each n from 3 to 6 and a column per character, and ``spelling_offsets`` gives each word's first
    column. ``stem_features`` has a row per prefix length and a column per word.
    """

    def __init__(self, texts: pa.Array) -> None:
        self._vocabulary, self.codes, self.word_offsets = arrays.split_words(texts)
        word_counts = np.diff(self.word_offsets)
        window_counts = (word_counts > 0) - np.minimum(
            WINDOW_WORDS - word_counts, 0
        ) // STRIDE_WORDS
        self.window_offsets = arrays.lengths_to_offsets(window_counts)
        self.owners = arrays.offsets_to_parent_indices(self.window_offsets)
        local_indices = np.arange(len(self.owners)) - self.window_offsets[self.owners]
        self._starts = self.word_offsets[self.owners] + STRIDE_WORDS * local_indices
        self._hash_spellings(
            pc.ascii_trim(pc.utf8_lower(self._vocabulary), string.punctuation)
        )

    def words_of(self, window_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the given windows' word codes, shaped (step, window), and a validity mask."""
        positions = self._starts[window_indices] + np.arange(WINDOW_WORDS)[:, None]
        mask = positions < self.word_offsets[self.owners[window_indices] + 1]
        return self.codes.take(positions, mode="clip"), mask

    def texts_of(self, window_indices: np.ndarray) -> pa.Array:
        """Return each given window as a string of space-separated words."""
        codes, mask = self.words_of(window_indices)
        words = self._vocabulary.take(codes.T[mask.T])
        word_lists = pa.LargeListArray.from_arrays(
            arrays.lengths_to_offsets(mask.sum(axis=0)), words
        )
        return pc.binary_join(word_lists, pa.scalar(" ", words.type))

    def characters_of(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the given words' ``gram_features`` column indices and the column count per word."""
        lengths = self.spelling_offsets[codes + 1] - self.spelling_offsets[codes]
        return arrays.concat_ranges(self.spelling_offsets[codes], lengths), lengths

    def features_of_text(self, text_index: int) -> np.ndarray:
        """Return the word, stem and n-gram features of one text, possibly with duplicates."""
        codes = self.codes[
            self.word_offsets[text_index] : self.word_offsets[text_index + 1]
        ]
        ngrams = self.gram_features.take(self.characters_of(codes)[0], axis=1)
        stems = self.stem_features.take(codes, axis=1)
        return np.concatenate([self.word_features[codes], stems, ngrams], axis=None)

    def best_windows(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of the highest-scoring window for each text that has windows."""
        return np.lexsort((-scores, self.owners))[arrays.run_starts(self.owners)]

    def _hash_spellings(self, words: pa.Array) -> None:
        space, empty = (pa.scalar(value, words.type) for value in (" ", ""))
        padded = pc.binary_join_element_wise(space, words, space, empty)
        self.spelling_offsets = arrays.lengths_to_offsets(
            pc.utf8_length(padded).to_numpy()
        )
        utf32_bytes = (
            arrays.to_byte_buffer(padded)[0].tobytes().decode().encode("utf-32-le")
        )
        code_points = np.pad(np.frombuffer(utf32_bytes, "<u4"), (0, _LONGEST_STEM))
        size = self.spelling_offsets[-1]
        remaining = self.spelling_offsets[1:].repeat(
            np.diff(self.spelling_offsets)
        ) - np.arange(size)

        hashes = np.zeros(size, np.uint64)
        unused_bits = np.uint64(64 - FEATURE_BITS)
        self.gram_features = np.empty((_LONGEST_GRAM - 2, size), np.int64)
        for depth in range(_LONGEST_GRAM):
            hashes += code_points[depth : depth + size] * (remaining > depth)
            hashes *= _MULTIPLIER
            if depth >= 2:
                self.gram_features[depth - 2] = hashes >> unused_bits
        word_hashes = np.bitwise_xor.reduceat(hashes, self.spelling_offsets[:-1])
        self.word_features = (arrays.splitmix64(word_hashes) >> unused_bits).view(
            np.int64
        )

        word_starts = self.spelling_offsets[:-1]
        stems = np.zeros(len(word_hashes), np.uint64)
        self.stem_features = np.empty((_LONGEST_STEM, len(word_hashes)), np.int64)
        for length, row in enumerate(self.stem_features, start=1):
            stems = arrays.splitmix64(stems + code_points[word_starts + length])
            # Only proper prefixes count as stems, since the stem alone may be a harmless word.
            is_proper_prefix = remaining[word_starts] > length + 2
            row[:] = np.where(
                is_proper_prefix,
                (stems >> unused_bits).view(np.int64),
                self.word_features,
            )
