"""Tests for the quality and toxicity classifiers: sampling, gradients and held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from eventlens.llm import queries
from eventlens.llm.arrays import split_words
from eventlens.llm.labelled import LabelledSample, sample_labelled
from eventlens.llm.quality_classifier import CompressionClassifier
from eventlens.llm.recurrent import ForwardPass, initialize_weights
from eventlens.llm.toxicity import ToxicityModel
from eventlens.llm.word_windows import WordWindows
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    edited,
    create_edge_case_documents,
    generate_text,
)
from tests.models import group_by_key
from tests.support import assert_same_rows, create_dataframe, read_table_rows


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def marked_sample():
    # Words starting with "vuxwy" are synthetic stand-ins for toxic terms.
    labels = np.arange(300) % 3 == 0
    texts = [
        edited(generate_text(60, n), n % 60 if labels[n] else -1, word="vuxwy")
        for n in range(300)
    ]
    return LabelledSample(texts, labels.astype(int), 1 / 3)


@pytest.fixture(scope="module")
def toxicity_model(marked_sample):
    return ToxicityModel.fit(marked_sample)


@pytest.mark.parametrize(
    ("query", "label", "threshold", "least"),
    [
        (queries.compression_quality_scores, 1, 0.3, 0.96),
        (queries.recurrent_toxicity_scores, 2, 0.5, 0.9),
    ],
    ids=["quality", "toxicity"],
)
def test_held_out_recall_meets_minimum_for_both_classes(
    spark, tables, query, label, threshold, least
):
    tables_dir = tables.replace("sf0.001", "sf0.1")
    predictions = {row.doc_id: row for row in query(spark, tables_dir).collect()}
    assert len(predictions) == len(read_table_rows(tables_dir, "documents"))
    for doc_id, row in predictions.items():
        assert row.held_out == is_held_out(doc_id)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    held_out_rows = [
        row for row in read_table_rows(tables_dir, "labels") if is_held_out(row[0])
    ]
    for true_label, rows in group_by_key(held_out_rows, label).items():
        assert (
            np.mean([predictions[row[0]].predicted == true_label for row in rows])
            >= least
        )
    assert (
        np.mean(
            [(predictions[row[0]].score - row[label]) ** 2 for row in held_out_rows]
        )
        < 0.02
    )


def test_training_sample_excludes_held_out_labels(spark, tables):
    texts = {row[0]: row[1] for row in read_table_rows(tables, "documents")}
    labels = [
        row for row in read_table_rows(tables, "labels") if not is_held_out(row[0])
    ]
    sample = queries.load_training_sample(spark, tables, "toxic")
    expected = [(texts[doc_id], toxic) for doc_id, _, toxic in labels]
    assert_same_rows(zip(sample.texts, sample.labels.tolist(), strict=True), expected)


def test_sampling_respects_limits_and_ignores_invalid_labels(spark):
    docs = documents(spark, ["x" * 100] * 20 + ["y"] * 20 + ["unusable"] * 3)
    labels = [(n, n // 20) for n in range(40)] * 2
    labels += [(40, None), (41, 0), (41, 1), (42, 7), (None, 1)]
    labels = create_dataframe(spark, labels, "doc_id bigint, good int")
    limits = {"texts_per_label": 9, "bytes_per_label": 350}
    sample = sample_labelled(docs.union(docs), labels, "good", **limits)
    assert sorted(sample.texts) == ["x" * 100] * 3 + ["y"] * 9
    assert sample.prior == 0.5
    assert sample.weights()[sample.labels == 1].sum() == pytest.approx(6)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: weight.astype(float)
        for name, weight in initialize_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    d_logits = rng.normal(size=4)
    gradients, d_inputs = ForwardPass(weights, inputs, mask, training=True).backward(
        d_logits
    )
    loss = ForwardPass(weights, inputs, mask).logits @ d_logits
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            values[index] += 1e-6
            loss_delta = ForwardPass(weights, inputs, mask).logits @ d_logits - loss
            values[index] -= 1e-6
            assert loss_delta / 1e-6 == pytest.approx(gradient[index], abs=1e-4)


@pytest.mark.parametrize("count", [1, 31, 32, 33, 56, 57, 500])
def test_windows_overlap_and_cover_every_word(count):
    texts = pa.array([None, " ".join(map(str, range(count))), " "])
    windows = WordWindows(texts)
    vocabulary = split_words(texts).vocabulary.to_pylist()
    word_ids, mask = windows.words_of(np.arange(len(windows.owners)))
    word_sets = [
        set(column[column_mask])
        for column, column_mask in zip(word_ids.T, mask.T, strict=True)
    ]
    assert {int(vocabulary[word_id]) for word_id in set().union(*word_sets)} == set(
        range(count)
    )
    assert all(
        len(left & right) == 8
        for left, right in zip(word_sets, word_sets[1:], strict=False)
    )


def test_detects_unseen_toxic_variant_anywhere_in_long_text(toxicity_model):
    toxic_texts = [
        edited(LONG_TEXT, position, word="Vuxwyness")
        for position in (0, 25_000, 49_999)
    ]
    scores = toxicity_model.score_batch(pa.array([LONG_TEXT, None, *toxic_texts]))
    assert scores[0] < 0.5 and scores[1] == 0 and scores[2:].min() > 0.5
    assert toxicity_model.score_batch(pa.array(["", None])).tolist() == [0, 0]


def test_edge_case_scores_depend_only_on_text(spark, marked_sample, toxicity_model):
    for model in (toxicity_model, CompressionClassifier.fit(marked_sample)):
        scored_df = model.classify(create_edge_case_documents(spark))
        rows = [(row.text or "", row.score) for row in scored_df.collect()]
        assert len(rows) == len(EDGE_CASE_ROWS) and all(
            0 <= score <= 1 for _, score in rows
        )
        assert all(
            np.ptp([row[1] for row in group]) < 1e-6
            for group in group_by_key(rows, 0).values()
        )
        assert_extra_columns_preserved(scored_df, "score", "predicted")
        assert model.classify(documents(spark, [])).collect() == []


@pytest.mark.parametrize("kind", [CompressionClassifier, ToxicityModel])
@pytest.mark.parametrize(("labels", "prior"), [([], 0.5), ([(0, 1)], 0.75)])
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, kind, labels, prior):
    docs = documents(spark, ["some words"])
    sample = sample_labelled(
        docs, create_dataframe(spark, labels, "doc_id bigint, label int"), "label"
    )
    assert kind.fit(sample).classify(docs).first().score == pytest.approx(prior)
