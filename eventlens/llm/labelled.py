"""Deterministic, size-limited sampling of labelled texts for classifier training."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.arrays import sigmoid
from eventlens.llm.documents import byte_length, nested_literal, text_or_empty
from eventlens.storage import materialize, temporary_folder

_RIDGE = 0.05


@dataclass(frozen=True)
class LabelledSample:
    """Untruncated texts with 0/1 labels, and the positive class prior of the full labelled set."""

    texts: list[str]
    labels: np.ndarray
    prior: float

    @property
    def has_both_labels(self) -> bool:
        """Whether each class has at least two examples, the minimum required for training."""
        return np.bincount(self.labels, minlength=2).min() >= 2

    def weights(self) -> np.ndarray:
        """Return sample weights with mean 1 that restore the original class distribution."""
        class_priors = np.array([1 - self.prior, self.prior])[self.labels]
        return class_priors * len(self.labels) / np.bincount(self.labels)[self.labels]

    def take(self, mask: np.ndarray) -> LabelledSample:
        """Return the examples selected by a boolean mask."""
        texts = [self.texts[i] for i in np.flatnonzero(mask)]
        return LabelledSample(texts, self.labels[mask], self.prior)

    def calibrate(self, features: np.ndarray) -> np.ndarray:
        """Fit logistic regression coefficients by Newton's method, given a feature row per text."""
        ridge = _RIDGE * features.var(axis=0) + 1e-6
        coefs = np.zeros(features.shape[1])
        sample_weights = self.weights()
        for _ in range(100):
            predicted = sigmoid(features @ coefs)
            gradient = (
                features.T @ (sample_weights * (predicted - self.labels))
                + ridge * coefs
            )
            hessian = (
                features.T * (sample_weights * predicted * (1 - predicted)) @ features
            )
            # Damp the update: full Newton steps can overshoot on nearly separable classes.
            coefs -= 0.5 * np.linalg.solve(hessian + np.diag(ridge), gradient)
        return coefs


def is_held_out() -> Column:
    """Flag a deterministic 20% of document ids as the holdout set for classifier evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def sample_labelled(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    *,
    texts_per_label: int = 3000,
    bytes_per_label: int = 12 * 2**20,
) -> LabelledSample:
    """Sample untruncated texts in ``doc_id`` hash order, up to the per-label count and byte limits.

    ``labels`` must contain ``doc_id`` and ``label_col``. Null ids, labels other than 0 and 1, and
    ids with conflicting labels are ignored. A duplicate id counts once, using the text that sorts
    first.
    """
    label = F.col("label")
    valid = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.min(label_col).cast("int").alias("label"),
            F.max(label_col).alias("highest"),
        )
        .where(label == F.col("highest"))
        .select("doc_id", "label", F.xxhash64("doc_id").alias("draw"))
    )
    with temporary_folder(docs.sparkSession, "labelled") as tmp_dir:
        valid = materialize(valid, tmp_dir / "labels")
        positives, total = valid.agg(F.count_if(label == 1), F.count("*")).first()
        samples = (
            valid.where(label == n).orderBy("draw").limit(texts_per_label)
            for n in (0, 1)
        )
        texts = docs.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
        texts = texts.join(F.broadcast(DataFrame.union(*samples)), "doc_id")
        texts = texts.groupBy("label", "draw").agg(F.min("text").alias("text"))
        texts = materialize(texts, tmp_dir / "texts").withColumn(
            "size", byte_length(F.col("text"))
        )
        texts = texts.where(F.col("size") <= bytes_per_label)

        sizes = sorted(texts.select("draw", "label", "size").collect())
        by_label = ([row for row in sizes if row.label == n] for n in (0, 1))
        cutoffs = [_find_sample_cutoff(rows, bytes_per_label) for rows in by_label]
        within_limit = F.col("draw") <= nested_literal(cutoffs, "array<bigint>")[label]
        rows = sorted(
            texts.where(within_limit).select("draw", "label", "text").collect()
        )
    sample_labels = np.array([row.label for row in rows], np.int64)
    return LabelledSample(
        [row.text for row in rows], sample_labels, (positives + 0.5) / (total + 1)
    )


def _find_sample_cutoff(rows: list, max_bytes: int) -> int | None:
    totals = accumulate(row.size for row in rows)
    return max(
        (row.draw for row, total in zip(rows, totals) if total <= max_bytes),
        default=None,
    )
