"""A document quality classifier based on naive Bayes SVM (NBSVM; Wang and Manning, 2012).

Each n-gram indicator is scaled by its log-count ratio between high- and low-quality documents.
These ratios are computed over all labelled documents. A linear hinge-loss model is then fitted to a
bounded sample of them by dual coordinate descent, and its cross-validated margins are calibrated
to probabilities. The model has a fixed size, so scoring is a map without a shuffle.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftime.llm.batches import Ragged, split_batches
from shelftime.llm.documents import (
    doc_id,
    select_ids_and_texts,
    map_batches,
    text_hash,
    sanitized_text,
)
from shelftime.llm.linear_svm import (
    SparseRow,
    dual_coordinate_descent,
    fit_sigmoid,
    logistic,
)
from shelftime.llm.ngram_features import NgramFeatures
from shelftime.llm.vector_sums import sum_vectors
from shelftime.operators.lookup import get_broadcast_limit, estimate_table_bytes
from shelftime.session import ship_package
from shelftime.storage import ScratchTable, materialize

_CALIBRATION_FOLDS = 4


def _build_feature_row(
    indices: np.ndarray, ratios: np.ndarray, features: NgramFeatures
) -> SparseRow:
    """Build a sparse row of L2-normalized word and shape blocks, followed by a bias term."""
    values = np.append(ratios[indices], np.float32(1))
    for block in np.split(values[:-1], [indices.searchsorted(features.n_word_slots)]):
        block /= np.sqrt(block @ block) or 1
    return np.append(indices, np.int32(len(features))), values


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A fitted quality classifier. The last element of ``weights`` is the bias."""

    features: NgramFeatures
    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    intercept: float

    def chances(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        rows = (
            _build_feature_row(row, self.ratios, self.features)
            for row in self.features.present(texts)
        )
        margins = np.array(
            [self.weights[indices] @ values for indices, values in rows], float
        )
        return logistic(self.slope * margins + self.intercept)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` in [0, 1] per row, including null or duplicate ids.

        A null or empty text is scored by the bias alone. Long texts are not truncated.
        """
        return docs.select(doc_id(), self._score_column(docs).alias("score"))

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows that score at least ``threshold``, preserving all columns."""
        return docs.where(self._score_column(docs) >= threshold)

    def _score_column(self, docs: DataFrame) -> Column:
        ship_package(docs.sparkSession)
        model = docs.sparkSession.sparkContext.broadcast(self)

        @F.arrow_udf("double")
        def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in split_batches(
                pa.record_batch([texts], ["text"]) for texts in columns
            ):
                yield pa.array(model.value.chances(batch["text"]))

        return score(sanitized_text())


@dataclass(frozen=True)
class QualityClassifier:
    """An estimator that holds the hyperparameters for fitting a ``QualityModel``.

    ``cost`` weights the hinge loss, and ``smoothing`` is added to every n-gram count. The linear
    model is trained on a pseudo-random sample of untruncated texts, capped at ``max_sample_rows``
    rows and ``max_sample_bytes`` in total.
    """

    features: NgramFeatures = NgramFeatures()
    cost: float = 1.0
    smoothing: float = 1.0
    max_sample_rows: int = 10_000
    max_sample_bytes: int = 40 << 20

    def fit(
        self, docs: DataFrame, labels: DataFrame, label: str = "quality"
    ) -> QualityModel:
        """Fit a model on the documents labelled 0 or 1 in ``labels``, joined on ``doc_id``.

        Null ids, null or non-binary labels, and ids with conflicting labels are ignored. If the
        sample lacks a class, every text scores the smoothed prior of label 1 (0.5 if it is empty).
        """
        with _join_labels(docs, labels, label) as examples:
            counts = self._count_ngrams(examples)
            targets, feature_indices = self._sample(examples)
        ratios = self._log_ratios(counts)
        n_weights = len(self.features) + 1
        n_negative, n_positive = np.bincount(targets, minlength=2)
        if not n_negative or not n_positive:
            prior = np.log((n_positive + 1) / (n_negative + 1))
            return QualityModel(
                self.features, ratios, np.zeros(n_weights, np.float32), 0.0, prior
            )

        # Use leave-one-out ratios to avoid target leakage: a rare n-gram would otherwise reveal
        # a training text's label, which it cannot do for unseen texts.
        loo_ratios = [self._log_ratios(counts, leave_out=y) for y in (0, 1)]
        rows = [
            _build_feature_row(row, loo_ratios[y], self.features)
            for y, row in zip(targets, feature_indices)
        ]

        def train(indices):
            signs = (2 * targets[indices] - 1).tolist()
            subset = [rows[i] for i in indices]
            return dual_coordinate_descent(subset, signs, n_weights, self.cost).astype(
                np.float32
            )

        by_class = np.argsort(targets, kind="stable")
        margins = np.zeros(len(rows))
        for fold in range(_CALIBRATION_FOLDS):
            held_out = by_class[fold::_CALIBRATION_FOLDS]
            weights = train(np.setdiff1d(by_class, held_out))
            margins[held_out] = [weights[rows[i][0]] @ rows[i][1] for i in held_out]
        slope, intercept = fit_sigmoid(margins, targets)
        # A tiny sample can produce a negative slope, which would invert the predictions.
        calibration = (slope, intercept) if slope > 0 else (1.0, 0.0)
        return QualityModel(self.features, ratios, train(by_class), *calibration)

    def _count_ngrams(self, examples: DataFrame) -> np.ndarray:
        """Compute each feature's document frequency per class."""
        size = len(self.features)

        def count(batches):
            for batch in split_batches(batches):
                rows = zip(
                    self.features.present(batch["text"]), batch["label"].to_pylist()
                )
                flat_indices = np.concatenate(
                    [indices + label * size for indices, label in rows]
                )
                yield np.bincount(flat_indices, minlength=2 * size)

        return sum_vectors(examples.select("text", "label"), count, 2 * size).reshape(
            2, size
        )

    def _log_ratios(
        self, counts: np.ndarray, leave_out: int | None = None
    ) -> np.ndarray:
        smoothed = counts + self.smoothing
        totals = smoothed.sum(axis=1, keepdims=True)
        if leave_out is not None:
            smoothed[leave_out] -= counts[leave_out] > 0
        negative_freqs, positive_freqs = smoothed / totals
        return np.log(positive_freqs / negative_freqs).astype(np.float32)

    def _sample(self, examples: DataFrame) -> tuple[np.ndarray, list[np.ndarray]]:
        """Collect labels and features of the lowest-hash examples, within row and byte limits."""

        def featurize(batches):
            for batch in split_batches(batches):
                feature_indices = Ragged.of_arrays(
                    [*self.features.present(batch["text"])]
                )
                yield batch["draw"], batch["label"], feature_indices.to_binary()

        hashed = examples.select(
            F.xxhash64("doc_id", text_hash()).alias("draw"), "label", "text"
        )
        sizes = hashed.select("draw", F.octet_length("text")).orderBy("draw")
        n_bytes = 0
        for i, (sample_key, size) in enumerate(
            sizes.limit(self.max_sample_rows + 1).collect()
        ):
            n_bytes += size
            if i == self.max_sample_rows or n_bytes > self.max_sample_bytes:
                hashed = hashed.where(F.col("draw") < sample_key)
                break
        sample = map_batches(
            hashed, featurize, "draw long, label int, present binary"
        ).toArrow()
        feature_indices = [
            *Ragged.of_binary(sample["present"].combine_chunks(), np.int32)
        ]
        order = sample["draw"].to_numpy().argsort()
        return sample["label"].to_numpy()[order], [feature_indices[i] for i in order]


@contextmanager
def _join_labels(docs: DataFrame, labels: DataFrame, label: str) -> Iterator[DataFrame]:
    """Yield labelled texts for multiple passes, materializing the join if it needs a shuffle."""
    valid = labels.select(doc_id(), F.col(label).cast("int").alias("mark")).where(
        "mark IN (0, 1)"
    )
    by_id = valid.groupBy("doc_id").agg(
        F.min("mark").alias("label"), F.max("mark").alias("most")
    )
    consistent = materialize(by_id.where("label = most").drop("most"), "labels")
    if consistent.agg(estimate_table_bytes(consistent)).first()[
        0
    ] <= get_broadcast_limit(docs.sparkSession):
        yield select_ids_and_texts(docs).join(F.broadcast(consistent), "doc_id")
        return
    examples = ScratchTable(
        select_ids_and_texts(docs).join(consistent, "doc_id"), "labelled"
    )
    try:
        yield examples.read()
    finally:
        examples.discard()
