"""NumPy views of the Arrow batches that tasks receive."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class TokenizedTexts(NamedTuple):
    """The words of some texts: text i has ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """View strings or binaries as one run of bytes and the offsets into it. Null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Undo :func:`flat_bytes`, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return where each item starts when they are laid end to end, and where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of the item that it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for all pairs."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def balanced_slices(offsets: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut items into runs of about equal total length, of at most ``budget`` plus one item."""
    total, items = int(offsets[-1]), len(offsets) - 1
    marks = np.linspace(0, total, -(-total // budget) + 1)[1:-1]
    cuts = np.unique(np.concatenate([[0], np.searchsorted(offsets, marks), [items]]))
    return (slice(start, stop) for start, stop in pairwise(cuts.tolist()))


def text_slices(texts: pa.Array, budget: int) -> Iterator[slice]:
    """Cut texts into runs of about ``budget`` bytes."""
    return balanced_slices(to_byte_buffer(texts)[1], budget)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts at ASCII white space. A null text has no words."""
    pieces = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = pieces.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = pieces.offsets.to_numpy().astype(np.int64)
    # White space at either end of a text leaves an empty piece.
    empty = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(codes, empty),
        offsets - empty.searchsorted(offsets),
    )


def eight_byte_view(data: np.ndarray, order: str = "<") -> np.ndarray:
    """View the eight bytes from every position but the last seven as one number."""
    return np.ndarray((len(data) - 7,), f"{order}u8", data, strides=(1,))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Permute 64-bit numbers pseudo-randomly, with the finaliser of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Flag the first of each run of equal values."""
    flags = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=flags[1:])
    return flags


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Turn log-odds into probabilities, without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
