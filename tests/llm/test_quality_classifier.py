"""Tests for the quality classifier: gradients, coverage of long texts, and accuracy on held-out labels."""

import zlib

import numpy as np
import pytest

from pulsemart.llm import byte_cnn, quality_classifier, queries
from pulsemart.llm.byte_cnn import Network, TrainingConfig
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    generate_text,
    read_sample_rows,
    with_extra_columns,
)
from tests.support.compare import to_tuples

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        *[
            weight + rng.normal(0, 0.1, weight.shape)
            for weight in byte_cnn.init_network()
        ]
    )
    texts = [b"", generate_text(1, 70).encode(), "é!".encode() * 150]
    labels = np.array([1, 0, 1])

    def compute_loss(param_name, delta):
        probs = byte_cnn.predict(
            network._replace(**{param_name: getattr(network, param_name) + delta}),
            texts,
        )
        return -np.mean(np.log(np.where(labels, probs, 1 - probs)))

    for param_name, grad in (
        byte_cnn.compute_gradients(network, texts, labels)._asdict().items()
    ):
        delta = rng.normal(0, 1e-7, grad.shape)
        assert (
            compute_loss(param_name, delta) - compute_loss(param_name, -delta)
        ) / 2 == pytest.approx((grad * delta).sum(), rel=1e-3)


def test_detects_marker_at_any_position_in_long_text():
    clean_texts = [
        generate_text(seed, 10 + seed % 40 * 10).encode() for seed in range(100)
    ]
    marked_texts = [
        text[:offset] + b"#@#@" + text[offset:]
        for offset, text in enumerate(clean_texts)
    ]
    network = byte_cnn.fit(
        clean_texts + marked_texts, [1] * 100 + [0] * 100, TrainingConfig(steps=150)
    )
    text = generate_text(500, 5_000).encode()
    offsets = [0, byte_cnn.CHUNK_WINDOWS - 3, len(text) // 2, len(text)]
    probs = byte_cnn.predict(
        network,
        [text, *[text[:offset] + b"#@#@" + text[offset:] for offset in offsets]],
    )
    assert probs[0] > 0.5 > probs[1:].max()


def test_handles_edge_case_rows_and_labels(spark):
    documents = with_extra_columns(
        make_df(spark, EDGE_CASE_DOCUMENTS), "score", "predicted", "quality", "id"
    )
    edge_case_labels = [
        (1, 0),
        (2, 0),
        (4, None),
        (None, 1),
        (8, 1),
        (8, 1),
        (9, 1),
        (9, 0),
        (5, 7),
        (99, 0),
    ]
    labels = make_df(spark, edge_case_labels, LABEL_SCHEMA)
    network = quality_classifier.train_classifier(
        documents, with_extra_columns(labels, "text"), training=TrainingConfig(steps=30)
    )
    scored = to_tuples(
        quality_classifier.score_quality(documents, network).select(
            "text", "score", "predicted"
        )
    )
    assert len(scored) == len(EDGE_CASE_DOCUMENTS)
    for text, score, predicted in scored:
        assert score == pytest.approx(
            byte_cnn.predict(network, [(text or "").encode()])[0], abs=1e-5
        )
        assert (
            0 <= score <= 1 and predicted == (score >= 0.5) and (text or not predicted)
        )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(
        quality_classifier, "fit", lambda texts, labels, training: texts
    )
    documents = make_df(spark, [(n, f"{n:0100d}") for n in range(60)])
    labels = make_df(spark, [(n, n % 2) for n in range(60)], LABEL_SCHEMA)
    assert (
        len(quality_classifier.train_classifier(documents, labels, sample_rows=20))
        == 20
    )
    sample = quality_classifier.train_classifier(documents, labels, sample_bytes=750)
    assert len(sample) == 7
    assert sample == quality_classifier.train_classifier(
        documents.repartition(5), labels, sample_bytes=750
    )


def test_handles_empty_inputs(spark):
    network = quality_classifier.train_classifier(
        make_df(spark, []), make_df(spark, [], LABEL_SCHEMA)
    )
    assert quality_classifier.score_quality(make_df(spark, []), network).count() == 0
    assert to_tuples(
        quality_classifier.score_quality(make_df(spark, [(1, "a")]), network)
    ) == [(1, "a", 0.5, 1)]


def test_accuracy_on_held_out_samples(spark, samples):
    scored = queries.quality_scores(spark, str(samples / "sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored
    )
    predictions = {row.doc_id: row.predicted for row in scored if row.held_out}
    labels = read_sample_rows(samples / "sf0.01", "labels", "doc_id", "quality")
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predictions[i] == label
                    for i, quality in labels
                    if quality == label and i in predictions
                ]
            )
            >= 0.9
        )
