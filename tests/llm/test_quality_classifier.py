"""Test classifier components against their definitions, and accuracy on held-out documents."""

import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from shelftime.llm import plans, quality_classifier
from shelftime.llm.linear_svm import dual_coordinate_descent, fit_sigmoid, logistic
from shelftime.llm.ngram_features import NgramFeatures
from shelftime.llm.quality_classifier import QualityClassifier
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_table_rows,
)

SMALL_CLASSIFIER = QualityClassifier(
    NgramFeatures(n_word_slots=1 << 14, n_shape_slots=1 << 10)
)
# Synthetic text corruptions, applied to every fourth document.
TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: text[:5].strip() * 9,
)
ROWS = [
    (
        n,
        (
            generate_text(n, 60)
            if n % 4
            else TEXT_CORRUPTIONS[n % 3](generate_text(n, 60))
        ),
    )
    for n in range(400)
]
LABELS = [(n, int(n % 4 > 0)) for n in range(300)]


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    return SMALL_CLASSIFIER.fit(
        create_documents_df(spark, ROWS), create_labels_df(spark, LABELS)
    )


def test_coordinate_descent_minimizes_regularized_hinge_loss():
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(60, 5)) * (rng.random((60, 5)) < 0.7) + [0, 0, 0, 0, 1]
    signs = np.sign(inputs @ [2, -1, 0, 1, 0] + rng.normal(size=60))
    rows = [(np.flatnonzero(row), row[row != 0]) for row in inputs]
    weights = dual_coordinate_descent(
        rows, signs, 5, cost=0.5, tolerance=1e-9, max_epochs=5000
    )

    def objective(w):
        return w @ w / 2 + 0.5 * np.maximum(0, 1 - signs * (inputs @ w)).sum()

    perturbed_weights = weights + 1e-3 * rng.normal(size=(2000, 5))
    assert objective(weights) < min(map(objective, perturbed_weights))


def test_calibration_recovers_known_sigmoid():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    labels = rng.random(len(margins)) < logistic(3 * margins - 1)
    assert fit_sigmoid(margins, labels) == pytest.approx((3, -1), abs=0.1)


def test_features_are_binary_and_do_not_cross_document_boundaries():
    texts = ["a b a b", "", "b", "b B", " "]
    features = NgramFeatures()
    batched = [indices.tolist() for indices in features.present(pa.array(texts))]
    assert batched == [
        next(features.present(pa.array([text]))).tolist() for text in texts
    ]
    assert [sum(index < features.n_word_slots for index in row) for row in batched] == [
        4,
        0,
        1,
        2,
        0,
    ]


def test_log_count_ratios_use_all_examples_when_svm_trains_on_sample(
    spark, monkeypatch
):
    sample_sizes = []

    def solver_spy(rows, *args):
        sample_sizes.append(len(rows))
        return dual_coordinate_descent(rows, *args)

    monkeypatch.setattr(quality_classifier, "dual_coordinate_descent", solver_spy)
    docs_df = create_documents_df(spark, ROWS)
    labels_df = create_labels_df(spark, LABELS)
    sampled_model = replace(SMALL_CLASSIFIER, max_sample_rows=50).fit(
        docs_df, labels_df
    )
    assert sample_sizes[-1] == 50
    replace(SMALL_CLASSIFIER, max_sample_bytes=7000).fit(docs_df, labels_df)
    assert 10 < sample_sizes[-1] < 30

    counts = np.ones((2, len(SMALL_CLASSIFIER.features)))
    for indices, (_, label) in zip(
        SMALL_CLASSIFIER.features.present(pa.array(t for _, t in ROWS)), LABELS
    ):
        counts[label, indices] += 1
    negative_freqs, positive_freqs = counts / counts.sum(axis=1, keepdims=True)
    np.testing.assert_allclose(
        sampled_model.ratios, np.log(positive_freqs / negative_freqs), atol=1e-6
    )


def test_filter_drops_unseen_corrupted_documents_and_preserves_clean_ones(spark, model):
    docs_df = create_documents_df(spark, ROWS[300:])
    assert_same_rows(
        model.keep_good(docs_df, 0.3).collect(),
        docs_df.where("doc_id % 4 > 0").collect(),
    )


@pytest.mark.usefixtures("nothing_broadcast")
def test_fit_is_unaffected_by_invalid_labels_row_order_and_partitioning(spark, model):
    noisy_labels = [
        (None, 0),
        (301, None),
        (302, 7),
        (303, 0),
        (303, 1),
        (9999, 0),
        *LABELS[:9],
    ]
    refitted = SMALL_CLASSIFIER.fit(
        create_documents_df(spark, ROWS[::-1], 5),
        create_labels_df(spark, noisy_labels + LABELS),
    )
    assert (refitted.weights == model.weights).all() and refitted.slope == model.slope


@pytest.mark.usefixtures("nothing_broadcast")
def test_fit_scans_documents_once_when_labels_are_not_broadcast(spark):
    n_rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_rows_read.add(len(batch))
            yield batch

    docs_df = create_documents_df(spark, ROWS).select("doc_id", "text")
    SMALL_CLASSIFIER.fit(
        docs_df.mapInArrow(count_rows, docs_df.schema), create_labels_df(spark, LABELS)
    )
    assert n_rows_read.value == len(ROWS)


def test_fit_and_score_handle_edge_case_rows(spark, model):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    for fitted in (
        model,
        SMALL_CLASSIFIER.fit(
            docs_df, create_labels_df(spark, [(n, n % 2) for n in range(102)])
        ),
    ):
        scores = fitted.score(docs_df).collect()
        assert_same_rows(
            [row[:1] for row in scores], [row[:1] for row in EDGE_CASE_ROWS]
        )
        assert all(0 <= row.score <= 1 for row in scores)
        assert len({row.score for row in scores if row.doc_id in (0, 1, 2, 3)}) == 1
    assert model.score(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_scores_equal_smoothed_prior_when_a_class_is_missing(spark, labels, score):
    docs_df = create_documents_df(spark, ROWS[:4])
    scores = (
        SMALL_CLASSIFIER.fit(docs_df, create_labels_df(spark, labels))
        .score(docs_df)
        .collect()
    )
    assert [row.score for row in scores] == pytest.approx([score] * 4)


@pytest.mark.market
def test_job_predicts_held_out_labels(spark, market_dir):
    rows = plans.quality_scores(spark, market_dir).collect()
    quality_by_id = dict(read_table_rows(market_dir, "labels", ["doc_id", "quality"]))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    for label in (0, 1):
        held_out_rows = [
            row
            for row in rows
            if row.held_out and quality_by_id.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9
