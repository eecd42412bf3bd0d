"""Compression-based text quality classifier.

One Zstandard dictionary is trained on high-quality texts and one on low-quality texts. Each text is
compressed with both, in short chunks, because a long text would soon act as its own dictionary. The
per-byte difference in compressed size is calibrated into a probability on held-out texts.
Calibration accounts for two factors that shrink the difference regardless of the dictionaries:
repetition within the text, and very short length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.arrays import sigmoid
from eventlens.llm.labelled import LabelledSample

_CHUNK_BYTES = 512
_COMPRESSION_LEVEL = 5
# Smoothing term added to every length, so that a few bytes cannot skew a short text's features.
_DAMPING_BYTES = 200


@dataclass(frozen=True)
class CompressionClassifier:
    """Two compression dictionaries, and weights that map size features to quality log-odds."""

    bad: bytes
    good: bytes
    weights: np.ndarray

    @staticmethod
    def fit(
        sample: LabelledSample, dictionary_bytes: int = 2**17
    ) -> CompressionClassifier:
        """Train the dictionaries on half of each class, and calibrate on the other half.

        If either class has fewer than two texts, the model always predicts the class prior.
        """
        if not sample.has_both_labels:
            log_odds = np.log(sample.prior / (1 - sample.prior))
            return CompressionClassifier(b"", b"", np.array([log_odds, 0, 0, 0]))
        labels = sample.labels
        train_mask = np.where(labels, np.cumsum(labels), np.cumsum(1 - labels)) % 2 == 1
        boilerplate = _shared_lines(sample.take(labels == 0), sample.take(labels == 1))
        bad_dict, good_dict = (
            _train_dictionary(
                sample.take(train_mask & (labels == label)),
                boilerplate,
                dictionary_bytes,
            )
            for label in (0, 1)
        )
        holdout = sample.take(~train_mask)
        features = _CompressorSet(bad_dict, good_dict).features(
            text.encode() for text in holdout.texts
        )
        return CompressionClassifier(bad_dict, good_dict, holdout.calibrate(features))

    def score(self, text: Column) -> Column:
        """Return the probability that the whole text is high quality. Null is treated as empty."""

        def score_quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compressors = _CompressorSet(self.bad, self.good)
            for texts in batches:
                features = compressors.features(text.as_py() or b"" for text in texts)
                yield pa.array(sigmoid((features * self.weights).sum(axis=1)))

        return F.arrow_udf(score_quality, "double")(text.cast("binary"))

    def classify(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``score`` and ``predicted``, which is 1 if the score is at least ``threshold``.

        A row's score depends only on its text, not its id, and requires no shuffle.
        """
        scored_df = docs.withColumn("score", self.score(F.col("text")))
        return scored_df.withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to the rows :meth:`classify` predicts as high quality, without adding columns."""
        return docs.where(self.score(F.col("text")) >= threshold)


class _CompressorSet:
    """Three compressors: low-quality dictionary, high-quality dictionary and no dictionary."""

    def __init__(self, bad_dict: bytes, good_dict: bytes) -> None:
        self._compressors = [
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(dict_data) if dict_data else None,
                write_content_size=False,
                write_dict_id=False,
            ).compress
            for dict_data in (bad_dict, good_dict, b"")
        ]

    def features(self, texts: Iterable[bytes]) -> np.ndarray:
        """Return per-text features: intercept, compressed size difference, redundancy, shortness."""
        sizes = np.array([self._sizes(text) for text in texts], float).reshape(-1, 4)
        raw_size, bad_size, good_size, baseline_size = sizes.T
        smoothed_size = raw_size + _DAMPING_BYTES
        columns = [
            smoothed_size,
            bad_size - good_size,
            raw_size - baseline_size,
            smoothed_size - raw_size,
        ]
        return np.stack(columns, axis=1) / smoothed_size[:, None]

    def _sizes(self, text: bytes) -> list[int]:
        chunks = _split_into_chunks(text)
        return [
            len(text),
            *(sum(map(len, map(compress, chunks))) for compress in self._compressors),
        ]


def _split_into_chunks(text: bytes) -> list[bytes]:
    n_chunks = -(-len(text) // _CHUNK_BYTES)
    return [
        text[len(text) * i // n_chunks : len(text) * (i + 1) // n_chunks]
        for i in range(n_chunks)
    ]


def _shared_lines(*samples: LabelledSample) -> set[str]:
    """Return the lines that occur in both classes, which carry no quality signal."""
    line_sets = (
        {line for text in sample.texts for line in text.split("\n")}
        for sample in samples
    )
    return set.intersection(*line_sets)


def _train_dictionary(
    sample: LabelledSample, excluded_lines: set[str], size: int
) -> bytes:
    filtered = (
        [line for line in text.split("\n") if line not in excluded_lines]
        for text in sample.texts
    )
    chunks = [
        chunk
        for lines in filtered
        for chunk in _split_into_chunks("\n".join(lines).encode())
    ]
    chunks = list(dict.fromkeys(chunks))
    content = b"".join(chunks)
    if len(content) <= size:
        return content
    return zstandard.train_dictionary(
        size, chunks, k=200, d=8, level=_COMPRESSION_LEVEL
    ).as_bytes()
