"""Tests for language identification: GRU gradients and accuracy on held-out documents."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from backboard.llm import gru, language_id, queries
from tests.helpers import make_df, collect_sorted
from tests.llm.corpus import make_documents, generate_text, read_rows


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(0)
    return make_df(
        spark,
        "text string, lang string",
        [(generate_text(rng, lang, 40), lang) for lang in ["en", "fi"] * 30],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return language_id.train_language_model(labelled, steps=60)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.ByteGru(
        *(weights.astype(float) for weights in gru.ByteGru.untrained(3, 2, rng))
    )
    data = rng.integers(0, 4, 14).astype(np.uint8)
    labels = np.array([0, 2, 1])
    symbols, mask = gru.extract_windows(
        data, np.array([0, 6, 9]), np.array([6, 9, 14]), 6
    )

    def compute_loss():
        return -np.log(
            network.probabilities(symbols, mask)[:, labels, np.arange(3)][mask]
        ).mean()

    for weights, gradient in zip(network, network.gradients(symbols, mask, labels)):
        for index in range(min(weights.size, 100)):
            base_loss = compute_loss()
            weights.flat[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient.flat[index], abs=1e-5
            )


def test_predicts_known_language_or_undetermined_for_every_document(
    spark, corpus, sample_dir
):
    documents = read_rows(corpus, "documents", "doc_id", "text", "lang")
    predictions = queries.language_predictions(spark, corpus).collect()
    expected = Counter(
        (
            doc_id,
            doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2,
            not any(map(str.isalpha, text or "")),
        )
        for doc_id, text, _ in documents
    )
    assert (
        Counter(
            (row.doc_id, row.held_out, row.lang_pred == "und") for row in predictions
        )
        == expected
    )
    assert {row.lang_pred for row in predictions} <= {
        "und",
        *(lang for _, _, lang in documents if lang),
    }
    assert all(0 <= row.score <= 1 for row in predictions)
    if corpus == sample_dir:
        true_labels = {doc_id: lang for doc_id, _, lang in documents}
        assert (
            np.mean(
                [
                    row.lang_pred == true_labels[row.doc_id]
                    for row in predictions
                    if row.held_out
                ]
            )
            >= 0.98
        )


def test_prediction_and_language_spans_cover_full_text(spark, model):
    rng = random.Random(1)
    english_text = generate_text(rng, "en", 10_000)
    finnish_text = generate_text(rng, "fi", 20_000)
    documents_df = make_documents(spark, [f"{english_text} {finnish_text}", None])
    mixed_row, null_row = language_id.language_spans(
        language_id.identify_languages(documents_df, model), model
    ).collect()
    en_ratio = len(english_text) / len(mixed_row.text.encode())
    assert mixed_row.lang_pred == "fi" and mixed_row.probabilities == pytest.approx(
        [en_ratio, 1 - en_ratio], abs=0.02
    )
    first, *_, last = mixed_row.lang_spans
    assert (first.lang, first.start, last.lang, last.end) == (
        "en",
        0,
        "fi",
        len(mixed_row.text),
    )
    assert len(english_text) - 20 < first.end <= last.start < len(english_text) + 20
    assert (null_row.lang_pred, null_row.score, null_row.lang_spans) == ("und", 0, [])


def test_training_is_invariant_to_row_order_partitioning_and_duplicates(labelled):
    baseline_model, shuffled_model = (
        language_id.train_language_model(df, max_examples=20, steps=2)
        for df in (labelled, labelled.union(labelled).repartition(5))
    )
    assert all(
        np.array_equal(*pair)
        for pair in zip(baseline_model.network, shuffled_model.network)
    )


def test_filter_drops_only_low_confidence_and_non_alphabetic_texts(
    spark, labelled, model
):
    rng = random.Random(2)
    documents_df = make_documents(
        spark,
        [
            generate_text(rng, "fi", 30),
            generate_text(rng, "en", 300) + generate_text(rng, "fi", 250),
            "42",
            None,
        ],
    )
    assert collect_sorted(
        language_id.filter_by_language_score(documents_df, model, 0.8), "doc_id"
    ) == [(0,)]
    untrained_model = language_id.train_language_model(labelled.limit(0))
    assert collect_sorted(
        language_id.filter_by_language_score(documents_df, untrained_model, 0.8),
        "doc_id",
    ) == [(0,), (1,)]
    assert set(
        collect_sorted(
            language_id.identify_languages(documents_df, untrained_model),
            "lang_pred",
            "score",
        )
    ) == {("und", 0)}
