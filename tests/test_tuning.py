"""Tests for cross-validation, early stopping and staged search."""

from dataclasses import replace

import numpy as np
import pytest

from shelftime.boosting.examples import TrainingTable
from shelftime.boosting.params import BoostParams
from shelftime.boosting.training import Training
from shelftime.tuning.validation import CrossValidation, CurvePoint
from tests.helpers import column
from tests.synthetic import LABELS, create_examples_df

CONSERVATIVE_PARAMS = BoostParams(max_depth=2)
OVERFITTING_PARAMS = BoostParams(
    learning_rate=1.5, reg_alpha=0, reg_lambda=0.1, min_child_weight=0
)


def test_validation_loss_matches_out_of_fold_loss(spark):
    validation = CrossValidation(n_folds=3, max_rounds=3)
    examples_df = create_examples_df(spark)
    (curve,) = validation.curves(validation.prepare(examples_df), [CONSERVATIVE_PARAMS])
    rows = validation.predict_out_of_fold(examples_df, CONSERVATIVE_PARAMS, 3).collect()
    losses = [
        np.mean([-np.log(row[f"p{row.label}"]) for row in rows if row.fold == fold])
        for fold in range(3)
    ]
    assert sorted(row.id for row in rows) == list(range(len(LABELS)))
    assert [point.round_no for point in curve] == [0, 1, 2]
    assert curve[-1][3:] == pytest.approx((np.mean(losses), np.std(losses)))
    assert curve[-1].train_mean < curve[-1].valid_mean < curve[0].valid_mean < np.log(3)


def test_out_of_fold_predictions_have_no_label_leakage(spark):
    validation = CrossValidation(n_folds=3)
    baseline_df = validation.predict_out_of_fold(
        create_examples_df(spark), CONSERVATIVE_PARAMS, 2
    )
    in_first_fold = np.array(column(baseline_df, "fold")) == 0
    relabeled_df = create_examples_df(
        spark, np.where(in_first_fold, (LABELS + 1) % 3, LABELS)
    )
    predictions_df = validation.predict_out_of_fold(
        relabeled_df, CONSERVATIVE_PARAMS, 2
    )
    assert (
        np.equal(column(baseline_df, "p0"), column(predictions_df, "p0"))
        == in_first_fold
    ).all()


def test_early_stopping_does_not_affect_other_trials(spark):
    validation = CrossValidation(n_folds=3, max_rounds=6, patience=2)
    table = validation.prepare(create_examples_df(spark))
    overfitting_curve, conservative_curve = validation.curves(
        table, [OVERFITTING_PARAMS, CONSERVATIVE_PARAMS]
    )
    assert len(overfitting_curve) < 3 and len(conservative_curve) == 6
    assert validation.curves(table, [CONSERVATIVE_PARAMS]) == [conservative_curve]
    assert CrossValidation(n_folds=3, patience=2).curves(
        table, [OVERFITTING_PARAMS]
    ) == [overfitting_curve]


def test_cross_validation_rejects_table_without_folds(spark):
    with pytest.raises(ValueError, match="lacks this validation's folds"):
        CrossValidation().curves(
            TrainingTable.build(create_examples_df(spark)), [CONSERVATIVE_PARAMS]
        )


def test_trial_is_reported_as_soon_as_it_stops(spark, monkeypatch):
    rounds, boost = [], Training.boost
    monkeypatch.setattr(Training, "boost", lambda self: rounds.append(boost(self)))
    validation = CrossValidation(n_folds=2, patience=1, max_bins=8)
    table = validation.prepare(create_examples_df(spark))
    assert np.bincount(table.bins.feature_of).max() == 1 + 8
    trial_index, curve = next(
        validation.curves_as_they_end(table, [CONSERVATIVE_PARAMS, OVERFITTING_PARAMS])
    )
    assert trial_index == 1 and len(rounds) == len(curve) + 1


class FakeCrossValidation:
    """Test double for CrossValidation whose loss is a known function of the parameters."""

    def __init__(self):
        self.batch_sizes = []

    def curves_as_they_end(self, table, param_sets):
        self.batch_sizes.append(len(param_sets))
        losses = (abs(p.max_depth - 5) + p.subsample + p.rate_drop for p in param_sets)
        curves = [
            [CurvePoint(p.max_depth, 0, 0, loss, 0)]
            for p, loss in zip(param_sets, losses)
        ]
        yield from reversed([*enumerate(curves)])
