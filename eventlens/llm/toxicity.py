"""Toxicity scoring with a bidirectional gated recurrent network and attention pooling.

The network scores overlapping windows of 32 words, and a text takes its maximum window score, so an
insult counts the same regardless of its position or the text's length. Each word is represented by
a learned word embedding and a character trigram embedding. These are combined with count-based
log-odds (*evidence*) that the word, its stem or its n-grams indicate toxicity, which lets the model
learn rare words from few labels.

Labels are per text, not per window. Training therefore alternates between selecting each text's
top-scoring window and fitting that window to the text's label, then calibrates text-level scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm import arrays
from eventlens.llm.labelled import LabelledSample
from eventlens.llm.minhash import MinHashSimilarity
from eventlens.llm.recurrent import Adam, ForwardPass, Weights, initialize_weights
from eventlens.llm.word_windows import FEATURE_BITS, WordWindows

# Input layout per word: word embedding, character embedding, three evidence values and a constant.
_WORD = slice(0, 5)
_CHARACTERS = slice(5, 9)
_EVIDENCE = slice(9, 12)
_FEATURES = 13
_EMBEDDING_ROWS = 2**13
# Evidence is counted in two tables, one per half of the hash, and lookups take the minimum.
_TABLE_BITS = FEATURE_BITS // 2
# A feature that indicates toxicity is assumed to be this many times as frequent in toxic texts.
_MARKER_RATIO = 20
_EVIDENCE_LIMIT = 16.0
_STEPS_PER_NAT = 4
_SLICE_BYTES = 3 * 2**20
_SCORED_WINDOWS, _TRAINED_WINDOWS = 512, 128
_DROPOUT = 0.25
# Label noise assumed by the loss: the fraction of texts labelled toxic with nothing toxic in their
# window. Without it, the network would overfit to the harmless words in those texts.
_UNEXPLAINED_SHARE = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """The network's weights and embeddings, and the evidence for every hashed feature."""

    weights: Weights
    evidence: np.ndarray

    @staticmethod
    def fit(
        sample: LabelledSample,
        units: int = 16,
        passes: int = 3,
        steps: int = 100,
        seed: int = 0,
    ) -> ToxicityModel:
        """Train for ``passes`` rounds, each selecting the top windows and running ``steps`` updates.

        With fewer than two texts of either label, every text with words scores the toxic class prior.
        """
        rng = np.random.default_rng(seed)
        weights = initialize_weights(_FEATURES, units, rng)
        for name, channels in (("words", _WORD), ("characters", _CHARACTERS)):
            weights[name] = np.zeros(
                (channels.stop - channels.start, _EMBEDDING_ROWS), np.float32
            )
        weights["bias"][0] = np.log(sample.prior / (1 - sample.prior))
        sample = _deduplicate_sample(sample)
        if not sample.has_both_labels:
            weights["output"][:] = 0
            return ToxicityModel(weights, np.zeros((2, 2**_TABLE_BITS), np.int8))
        trainer = _Trainer(sample, weights, rng)
        logits = trainer.train(passes, steps)
        intercept, slope = sample.calibrate(
            np.stack([np.ones(len(logits)), logits], axis=1)
        )
        weights["output"] *= slope
        weights["bias"][:] = slope * weights["bias"] + intercept
        return trainer.model

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic, or 0 if it is null or has no words."""

        def score_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (pa.array(self.score_batch(texts)) for texts in batches)

        return F.arrow_udf(score_toxicity, "double")(F.make_valid_utf8(text))

    def classify(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``score`` and ``predicted``, which is 1 when the score is at least ``threshold``.

        Each row is scored on its text alone, regardless of id, and without a shuffle.
        """
        scored = docs.withColumn("score", self.score(F.col("text")))
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def score_batch(self, texts: pa.Array) -> np.ndarray:
        """Score each text in an Arrow array."""
        max_logits = np.full(len(texts), -np.inf)
        for chunk, windows in _in_slices(texts):
            np.maximum.at(
                max_logits[chunk],
                windows.owners,
                self.window_logits(windows).astype(float),
            )
        return arrays.sigmoid(max_logits)

    def window_logits(
        self, windows: WordWindows, own_evidence: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute a logit per window, subtracting each text's own contribution, ``own_evidence``."""
        input_table = self.word_inputs(windows)
        logits = np.empty(len(windows.owners), np.float32)
        for start in range(0, len(logits), _SCORED_WINDOWS):
            batch_indices = np.arange(start, min(start + _SCORED_WINDOWS, len(logits)))
            codes, mask = windows.words_of(batch_indices)
            discount = (
                0
                if own_evidence is None
                else own_evidence[windows.owners[batch_indices]]
            )
            inputs = _scale_and_mask_inputs(
                input_table.take(codes, axis=0), mask, discount
            )
            logits[batch_indices] = ForwardPass(self.weights, inputs, mask).logits
        return logits

    def word_inputs(
        self, windows: WordWindows, codes: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute an input vector for each distinct word, or only for ``codes`` if given."""
        words = windows.word_features
        stems = windows.stem_features
        ngrams = windows.gram_features
        lengths = np.diff(windows.spelling_offsets)
        if codes is not None:
            columns, lengths = windows.characters_of(codes)
            words = words[codes]
            stems = stems[:, codes]
            ngrams = ngrams.take(columns, axis=1)
        word_starts = arrays.lengths_to_offsets(lengths)[:-1]
        trigrams = self.weights["characters"].take(ngrams[0] % _EMBEDDING_ROWS, axis=1)
        ngram_evidence = reduce(np.maximum, map(self._evidence_of, ngrams))
        # A harmless word may contain one toxic n-gram by chance, but rarely two in a row.
        pair_evidence = np.minimum(ngram_evidence, np.roll(ngram_evidence, -1))
        pair_evidence[word_starts + lengths - 1] = -_EVIDENCE_LIMIT

        inputs = np.ones((_FEATURES, len(words)), np.float32)
        inputs[_WORD] = self.weights["words"].take(words % _EMBEDDING_ROWS, axis=1)
        inputs[_CHARACTERS] = np.add.reduceat(trigrams, word_starts, axis=1) / lengths
        subword_evidence = np.maximum.reduceat(pair_evidence, word_starts)
        inputs[_EVIDENCE] = (
            self._evidence_of(words),
            self._evidence_of(stems).max(axis=0),
            subword_evidence,
        )
        return np.ascontiguousarray(inputs.T)

    def _evidence_of(self, features: np.ndarray) -> np.ndarray:
        quantized = np.minimum(*map(np.take, self.evidence, _table_indices(features)))
        return quantized / np.float32(_STEPS_PER_NAT)


class _Trainer:
    """Fits a model to a sample in which every text has words."""

    def __init__(
        self, sample: LabelledSample, weights: Weights, rng: np.random.Generator
    ):
        self._texts = pa.array(sample.texts, pa.large_string())
        self._labels, self._random = sample.labels, rng
        self._importance = sample.weights().astype(np.float32)
        evidence, evidence_by_label = _compute_log_odds(self._texts, sample.labels)
        # Leave out each text's own evidence to avoid target leakage, as unseen texts have none.
        self._own = evidence_by_label[sample.labels]
        self.model = ToxicityModel(weights, evidence)
        learning_rates = dict.fromkeys(weights, 0.015) | {
            "words": 0.0005,
            "characters": 0.0005,
        }
        self._optimizer = Adam(weights, learning_rates)

    def train(self, passes: int, steps: int) -> np.ndarray:
        """Train the model and return its final logit for each text."""
        # The network is still untrained, so select the initial windows by strongest evidence.
        top_windows, scores = self._worst_windows(self._strongest_evidence)
        for start_step in range(0, passes * steps, steps):
            for step in range(start_step, start_step + steps):
                batch_indices = self._random.integers(
                    len(self._labels), size=_TRAINED_WINDOWS
                )
                self._optimizer.step(
                    self._gradients(top_windows, batch_indices),
                    1 - step / (passes * steps),
                )
            top_windows, scores = self._worst_windows(self.model.window_logits)
        return scores

    def _worst_windows(
        self, score_fn: Callable[[WordWindows, np.ndarray], np.ndarray]
    ) -> tuple[WordWindows, np.ndarray]:
        """Return each text's highest-scoring window and its score."""
        excerpts, max_scores = [], []
        for chunk, windows in _in_slices(self._texts):
            scores = score_fn(windows, self._own[chunk])
            top_indices = windows.best_windows(scores)
            excerpts.append(windows.texts_of(top_indices))
            max_scores.append(scores[top_indices])
        return WordWindows(pa.concat_arrays(excerpts)), np.concatenate(max_scores)

    def _strongest_evidence(
        self, windows: WordWindows, own_evidence: np.ndarray
    ) -> np.ndarray:
        codes, mask = windows.words_of(np.arange(len(windows.owners)))
        max_evidence = self.model.word_inputs(windows)[:, _EVIDENCE].max(axis=1)
        return (
            np.where(mask, max_evidence[codes], -np.inf).max(axis=0)
            - own_evidence[windows.owners]
        )

    def _gradients(self, windows: WordWindows, batch_indices: np.ndarray) -> Weights:
        """Compute loss gradients for a mini-batch of texts, each of which is a single window."""
        codes, mask = windows.words_of(batch_indices)
        words, inverse = np.unique(codes.ravel(), return_inverse=True)
        inputs = self.model.word_inputs(windows, words)[inverse].reshape(
            *codes.shape, _FEATURES
        )
        # Word dropout simulates out-of-vocabulary words, which have only subword evidence.
        keep_mask = mask & (self._random.random(codes.shape) >= _DROPOUT)
        dropout_scale = keep_mask[..., None] / np.float32(1 - _DROPOUT)
        inputs[..., : _CHARACTERS.stop] *= dropout_scale
        inputs[~keep_mask, _EVIDENCE.start] = -_EVIDENCE_LIMIT
        inputs = _scale_and_mask_inputs(inputs, mask, self._own[batch_indices])

        forward = ForwardPass(self.model.weights, inputs, mask, training=True)
        predicted = arrays.sigmoid(forward.logits)
        label_confidence = predicted / (predicted + _UNEXPLAINED_SHARE)
        errors = np.where(
            self._labels[batch_indices], (predicted - 1) * label_confidence, predicted
        )
        gradients, d_inputs = forward.backward(
            self._importance[batch_indices] * errors / len(batch_indices)
        )

        d_words = _scatter_add(
            inverse, (d_inputs * dropout_scale).reshape(-1, _FEATURES).T, len(words)
        )
        columns, lengths = windows.characters_of(words)
        d_characters = (d_words[_CHARACTERS] / lengths).repeat(lengths, axis=1)
        for name, features, values in (
            ("words", windows.word_features[words], d_words[_WORD]),
            ("characters", windows.gram_features[0, columns], d_characters),
        ):
            gradients[name] = _scatter_add(
                features % _EMBEDDING_ROWS, values, _EMBEDDING_ROWS
            )
        return gradients


def _in_slices(texts: pa.Array) -> Iterator[tuple[slice, WordWindows]]:
    return (
        (chunk, WordWindows(texts[chunk]))
        for chunk in arrays.text_slices(texts, _SLICE_BYTES)
    )


def _scatter_add(indices: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    return np.array([np.bincount(indices, row, size) for row in rows], np.float32)


def _scale_and_mask_inputs(
    inputs: np.ndarray, mask: np.ndarray, discount: np.ndarray | int
) -> np.ndarray:
    """Scale the evidence to the range of the other inputs and zero out the padding, in place."""
    for channel in range(_EVIDENCE.start, _EVIDENCE.stop):
        evidence = np.clip(inputs[..., channel] - discount, 0, _EVIDENCE_LIMIT)
        inputs[..., channel] = evidence * (4 / _EVIDENCE_LIMIT)
    inputs[~mask] = 0
    return inputs


def _compute_log_odds(
    texts: pa.Array, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the log-odds that each feature indicates toxicity rather than being label-independent.

    Also return the evidence that one clean text and one toxic text contribute to their features.
    """
    doc_freqs = np.zeros((2, 2, 2**_TABLE_BITS), np.float32)
    for chunk, windows in _in_slices(texts):
        for text_index, label in enumerate(labels[chunk]):
            for table, indices in zip(
                doc_freqs, _table_indices(windows.features_of_text(text_index))
            ):
                table[label][indices] += 1
    base_rates = doc_freqs.sum(axis=(0, 2)) / doc_freqs.sum()
    ratios = np.array([1, _MARKER_RATIO])
    evidence_by_label = np.log(ratios / (ratios @ base_rates)).astype(np.float32)
    scaled = _STEPS_PER_NAT * evidence_by_label @ doc_freqs
    return (
        scaled.clip(-127, 127, out=scaled).round(out=scaled).astype(np.int8),
        evidence_by_label,
    )


def _table_indices(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return features >> _TABLE_BITS, features & (2**_TABLE_BITS - 1)


def _deduplicate_sample(sample: LabelledSample) -> LabelledSample:
    """Drop texts without words, and near-duplicates, which would count as independent evidence."""
    texts = pa.array(sample.texts, pa.large_string())
    seen = set()
    is_new = []
    for chunk in arrays.text_slices(texts, _SLICE_BYTES):
        shingles, offsets = MinHashSimilarity().shingle_sets(texts[chunk])
        for text_shingles in np.split(shingles, offsets[1:-1]):
            sketch = set(text_shingles[:16].tolist())
            is_new.append(2 * len(sketch & seen) < len(sketch))
            seen |= sketch
    return sample.take(np.array(is_new, bool))
