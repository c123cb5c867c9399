"""Tests for the CNN toxicity classifier and threshold calibration. The toxic words are made up for the tests."""

from dataclasses import replace

import numpy as np
import pytest
from pytest import approx

from tests.comparing import get_physical_plan, rank_sum_auc
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_texts,
    prose,
    read_records,
    with_conflicting_columns,
)
from vouchercast.llm import jobs, text_cnn, toxicity
from vouchercast.llm.text_cnn import (
    LEAKY_RELU_SLOPE,
    compute_gradients,
    hash_words,
    train_cnn,
)
from vouchercast.llm.toxicity import (
    ToxicitySettings,
    calibrate,
    drop_toxic,
    classify_toxicity,
    sample_training_data,
)
from vouchercast.sources.reports import report_table


def make_text(n, toxic):
    return f"{prose(n, 20 + n % 50)} {['Blorp!', 'gnarf', 'ZÖRK'][n % 3] * toxic} {prose(-n, 20)}"


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        report_table(spark, rows, "doc_id bigint, toxic int")
    )


@pytest.fixture(scope="module")
def network():
    labels = [int(n % 4 == 0) for n in range(300)]
    return train_cnn(
        [make_text(n, toxic).encode() for n, toxic in enumerate(labels)], labels, seed=1
    )


def test_classifies_unseen_texts(network):
    scores = network.scores([make_text(n, n % 2).encode() for n in range(1000, 1200)])
    assert ((scores >= 0.5) == np.arange(1000, 1200) % 2).mean() >= 0.99


def test_detects_toxic_word_at_end_of_long_text_regardless_of_chunk_size(
    network, monkeypatch
):
    texts = [f"{'the ' * 40_000}gnarf".encode(), b"the " * 40_000, b""]
    scores = network.scores(texts)
    assert list(scores >= 0.5) == [True, False, False]
    monkeypatch.setattr(text_cnn, "_WINDOWS_PER_STEP", 1000)
    assert network.scores(texts) == approx(scores)


def test_scores_match_reference_convolution(network):
    texts = [(text or "").encode()[:2000] for _, text in make_edge_case_texts()] + [
        make_text(n, n % 2).encode() for n in range(6)
    ]
    for text, score in zip(texts, network.scores(texts), strict=True):
        buckets, (sequence,) = hash_words([text])
        embedding_by_bucket = dict(zip(network.buckets, network.embeddings))
        zero_vector = np.zeros(network.embeddings.shape[1])
        vectors = [
            sum(
                embedding_by_bucket.get(bucket, zero_vector) for bucket in buckets[word]
            )
            for word in sequence
        ]
        logit = network.bias
        for kernel, bias, weight in zip(
            network.filters, network.filter_biases, network.weights
        ):
            pooled = bias + max(
                sum(map(np.dot, kernel, vectors[start:]))
                for start in range(len(vectors) + 1)
            )
            logit = logit + weight * max(pooled, LEAKY_RELU_SLOPE * pooled)
        assert score == approx(1 / (1 + np.exp(-logit)), rel=1e-4)


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(0)
    param_names = ("embeddings", "filters", "filter_biases", "weights", "bias")
    float64_model = replace(
        network,
        **{
            name: np.array(rng.normal(0, 0.3, getattr(network, name).shape))
            for name in param_names
        },
    )
    buckets, sequences = hash_words([make_text(n, n % 2).encode() for n in range(4)])
    windows = np.stack(
        [
            float64_model.best_windows(float64_model.rows_of(buckets[sequence]))
            for sequence in sequences
        ]
    )
    labels = np.arange(4) % 2
    vector_grads, dense_grads = compute_gradients(float64_model, windows, labels)
    embedding_grads = np.zeros_like(float64_model.embeddings)
    np.add.at(embedding_grads, windows, vector_grads[..., None, :])

    def loss(**overrides):
        return -np.log(
            np.abs(
                1 - labels - replace(float64_model, **overrides).forward(windows)[-1]
            )
        ).sum()

    for name, gradient in zip(param_names, [embedding_grads, *dense_grads]):
        step = 1e-7 * gradient
        assert loss(**{name: getattr(float64_model, name) + step}) - loss() == approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_calibration_minimizes_errors_per_language(spark):
    scores = {"high": (0.7, 0.9), "low": (0.1, 0.25), "plain": (0.0, 1.0)}
    rows = [
        (lang, pair[toxic], toxic)
        for lang, pair in scores.items()
        for toxic in (0, 1)
        for _ in range(3)
    ]
    labeled_df = report_table(
        spark,
        [*rows, ("rare", 0.9, 0), ("rare", 0.95, 1)],
        "lang string, score double, toxic int",
    )
    assert dict(calibrate(labeled_df, "lang", 3).collect()) == {
        "high": 0.71,
        "low": 0.25,
        "plain": 0.5,
    }


def test_training_sample_respects_row_and_byte_limits_with_distinct_untruncated_texts(
    spark,
):
    texts = [(n, f"{n % 50:03}" * (100 if n % 2 else 1)) for n in range(100)] + [
        (100, "too long " * 200)
    ]
    labels = report_table(
        spark, [(n, n % 2) for n in range(200)], "doc_id bigint, toxic int"
    )
    settings = ToxicitySettings(sample_documents=10, sample_bytes=1000)
    sample = sample_training_data(
        make_documents_df(spark, texts), labels, settings
    ).collect()
    assert (
        sorted((row.toxic, len(row.text)) for row in sample)
        == [(0, 3)] * 10 + [(1, 300)] * 3
    )


def test_drops_toxic_rows_and_tolerates_edge_case_rows_and_invalid_labels(spark):
    texts = [(n, make_text(n, n % 4 == 0), ["en", None][n % 2]) for n in range(400)]
    labels = [(n, int(n % 4 == 0)) for n in range(300)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (5000, 1),
    ]
    documents = make_documents_df(
        spark, [*texts, *make_edge_case_texts(), (None, "gnarf gnarf")]
    )
    non_toxic_df = drop_toxic(documents, make_labels_df(spark, labels))
    assert non_toxic_df.columns == documents.columns
    expected = [row[:2] for row in texts if row[0] % 4] + make_edge_case_texts()
    assert sort_rows(non_toxic_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )
    assert "hashpartitioning" not in get_physical_plan(non_toxic_df)


def test_calibration_set_is_disjoint_from_training_set(spark, network, monkeypatch):
    ids_by_split = {}

    def fit_classifier_stub(documents, *_):
        ids_by_split["fit"] = {row.doc_id % 100 for row in documents.collect()}
        return network

    def calibrate_spy(labeled_df, *args):
        ids_by_split["calibration"] = {row.doc_id % 100 for row in labeled_df.collect()}
        return calibrate(labeled_df, *args)

    monkeypatch.setattr(toxicity, "fit_classifier", fit_classifier_stub)
    monkeypatch.setattr(toxicity, "calibrate", calibrate_spy)
    duplicated_df = make_documents_df(
        spark, [(n, make_text(n % 100, n % 2)) for n in range(200)]
    )
    classify_toxicity(
        duplicated_df, make_labels_df(spark, [(n, n % 2) for n in range(200)])
    )
    assert (
        ids_by_split["fit"] ^ ids_by_split["calibration"] == set(range(100))
        and 10 < len(ids_by_split["calibration"]) < 30
    )


def test_handles_empty_labels_and_empty_documents(spark):
    (prediction,) = classify_toxicity(
        make_documents_df(spark, [(1, None)]), make_labels_df(spark, [])
    ).collect()
    assert 0 < prediction.score < prediction.threshold == 0.5
    assert (
        classify_toxicity(
            make_documents_df(spark, []), make_labels_df(spark, [(1, 1)])
        ).count()
        == 0
    )


def test_job_is_accurate_on_held_out_labels(spark, sample_corpus):
    scored = jobs.toxicity_scores(spark, sample_corpus).toPandas()
    scored["toxic"] = scored.doc_id.map(
        {row["doc_id"]: row["toxic"] for row in read_records(sample_corpus, "labels")}
    )
    held_out = scored[scored.held_out].dropna()
    assert scored.score.between(0, 1).all()
    assert (held_out.predicted == held_out.toxic).mean() > 0.92
    assert rank_sum_auc(held_out.score, held_out.toxic) > 0.85
