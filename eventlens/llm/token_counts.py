"""Exact token counts from an Arrow UDF that returns only the counts.

Texts are split at safe boundaries, which no token crosses, and the segments are grouped into
batches of equal byte size. A long text therefore spans batches instead of producing an oversized
one. Segments are deduplicated per batch and common ones are cached per task, so most text never
reaches the tokenizer.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm import arrays
from eventlens.llm.documents import byte_length, text_or_empty

BATCH_BYTES = 4 * 2**20

_ENCODE_BYTES = 2**18
_REMEMBERED_SEGMENTS = 150_000
_REMEMBERED_CHARS = 32
_SPACE = 0x20
# Match tokens that extend from a word into the following space. Vocabularies represent a space
# literally, as U+2581 or, at the byte level, as U+0120.
_CROSSES_SPACE = re.compile("[^ ▁][ ▁]")
_CROSSES_BYTE_SPACE = re.compile("[!-~]Ġ")
_PROBE_TEXTS = (
    "One, two 3 (four) é <s> x",
    " a  b c\nd e\t f ",
    "it's 12 345 don't . 日本 語",
)

Encoder = Callable[[list[str]], list[int]]


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer to ship to executors, and its rule for splitting texts.

    ``lead`` replaces the space at a split point, and is empty if the tokenizer adds its own prefix
    space. It is None if tokens can span words, in which case texts are not split.
    """

    content: bytes
    is_json: bool
    lead: str | None

    @staticmethod
    def load(name: str, folder: str | None = None) -> Vocabulary:
        """Load a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file.

        ``folder`` defaults to the environment variable ``TOKENIZER_DIR``.
        """
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"{name} is neither a .json nor a .model file")
        vocabulary = Vocabulary(path.read_bytes(), path.suffix == ".json", None)
        return Vocabulary(
            vocabulary.content, vocabulary.is_json, vocabulary._safe_lead()
        )

    def encoder(self) -> Encoder:
        """Build a function that counts tokens, without special tokens, truncation or padding."""
        tokenizer = self._tokenizer()
        if self.is_json:
            return lambda texts: [
                len(ids)
                for ids in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            ]
        return lambda texts: [
            len(ids) for ids in tokenizer.encode(texts, num_threads=1)
        ]

    def _tokenizer(self):
        if not self.is_json:
            return sentencepiece.SentencePieceProcessor(model_proto=self.content)
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _safe_lead(self) -> str | None:
        """Return a ``lead`` if no token spans a split and probe counts are unchanged, else None."""
        tokenizer = self._tokenizer()
        if self.is_json:
            tokens, patterns = tokenizer.get_vocab(), (
                _CROSSES_SPACE,
                _CROSSES_BYTE_SPACE,
            )
        else:
            tokens, patterns = tokenizer.id_to_piece(list(range(len(tokenizer)))), (
                _CROSSES_SPACE,
            )
        if any(pattern.search(token) for pattern in patterns for token in tokens):
            return None
        encode = self.encoder()
        for lead in (" ", ""):
            if count_batch(pa.array(_PROBE_TEXTS), encode, lead).tolist() == encode(
                list(_PROBE_TEXTS)
            ):
                return lead
        return None


def token_count(
    text: Column, vocabulary: Vocabulary, batch_bytes: int = BATCH_BYTES
) -> Column:
    """Count a text's tokens. Null yields 0, and invalid UTF-8 is treated as U+FFFD."""

    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = _with_cache(vocabulary.encoder())
        for texts in batches:
            yield pa.array(count_batch(texts, encode, vocabulary.lead, batch_bytes))

    return F.arrow_udf(count_tokens, "long")(F.make_valid_utf8(text))


def with_token_counts(
    docs: DataFrame, vocabulary: Vocabulary, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` to every row, regardless of id, without a shuffle.

    Both are 0 for a null or empty text. Text without a safe boundary is encoded as one segment.
    """
    text = text_or_empty()
    return docs.withColumns(
        {
            "n_bytes": byte_length(text),
            "n_tokens": token_count(text, vocabulary, batch_bytes),
        }
    )


def count_batch(
    texts: pa.Array, encode: Encoder, lead: str | None, batch_bytes: int = BATCH_BYTES
) -> np.ndarray:
    """Count the tokens of each text in an Arrow array."""
    data, offsets = arrays.to_byte_buffer(texts)
    split_points = (
        np.empty(0, np.int64) if lead is None else _find_safe_boundaries(data, offsets)
    )
    insert_indices = split_points.searchsorted(offsets)
    segment_offsets = np.insert(split_points, insert_indices, offsets)
    segments = arrays.from_byte_buffer(data, segment_offsets)
    first_indices = (insert_indices + np.arange(len(offsets)))[:-1]

    def encode_continuations(pieces: list[str]) -> list[int]:
        return encode(
            [lead + piece[1:] if piece.startswith(" ") else "" for piece in pieces]
        )

    counts = np.zeros(len(segments), np.int32)
    if len(split_points):
        for batch in arrays.balanced_slices(segment_offsets, batch_bytes):
            counts[batch] = _count_segment_tokens(segments[batch], encode_continuations)
    counts[first_indices] = _count_segment_tokens(segments.take(first_indices), encode)
    return np.add.reduceat(counts, first_indices, dtype=np.int64)


def _with_cache(encode: Encoder) -> Encoder:
    """Cache the counts of the first short segments seen, which include all frequent ones."""
    cache: dict[str, int] = {}

    def encode_cached(texts: list[str]) -> list[int]:
        counts = list(map(cache.get, texts))
        misses = [index for index, count in enumerate(counts) if count is None]
        for index, count in zip(misses, encode([texts[index] for index in misses])):
            counts[index] = count
            if (
                len(cache) < _REMEMBERED_SEGMENTS
                and len(texts[index]) <= _REMEMBERED_CHARS
            ):
                cache[texts[index]] = count
        return counts

    return encode_cached


def _count_segment_tokens(segments: pa.Array, encode: Encoder) -> np.ndarray:
    encoded = segments.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.large_string())
    counts = np.zeros(len(distinct), np.int32)
    for chunk in arrays.text_slices(distinct, _ENCODE_BYTES):
        counts[chunk] = encode(distinct[chunk].to_numpy(zero_copy_only=False).tolist())
    return counts[encoded.indices.to_numpy()]


def _find_safe_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find the single spaces inside each text that follow a known non-whitespace character."""
    spaces = np.flatnonzero(data == _SPACE)
    is_text_edge = np.zeros(len(data) + 1, bool)
    is_text_edge[offsets] = is_text_edge[offsets - 1] = True
    spaces = spaces[~is_text_edge[spaces]]
    prev1, prev2, prev3 = (data.take(spaces - lag, mode="clip") for lag in (1, 2, 3))
    # Printable ASCII, U+00C0 to U+07FF, and U+4000 to U+D7FF contain no whitespace.
    follows_non_space = (
        ((prev1 > _SPACE) & (prev1 < 0x7F))
        | ((prev2 >= 0xC3) & (prev2 <= 0xDF))
        | ((prev3 >= 0xE4) & (prev3 <= 0xED))
    )
    return spaces[follows_non_space & (data[spaces + 1] > _SPACE)]
