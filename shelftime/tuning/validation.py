"""Concurrent cross-validation of multiple parameter sets, with early stopping."""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftime.boosting.examples import (
    DEFAULT_MAX_BINS,
    MAX_CONCURRENT_MODELS,
    TrainingTable,
)
from shelftime.boosting.params import BoostParams
from shelftime.boosting.training import TrainingRun, Training, train_runs
from shelftime.operators.datasets import FOLD, assign_folds
from shelftime.operators.matrices import to_compact_values

# Number of rounds between loss log messages.
PROGRESS_INTERVAL = 100

_log = logging.getLogger(__name__)


class CurvePoint(NamedTuple):
    """Mean and population stddev of training and validation loss across folds for one round."""

    round_no: int
    train_mean: float
    train_std: float
    valid_mean: float
    valid_std: float


class _Trial:
    """Tracks the per-fold training runs and learning curve for one parameter set."""

    def __init__(self, position: int, params: BoostParams, n_folds: int):
        self.position = position
        self.runs = [
            TrainingRun(params, fold, for_losses_only=True) for fold in range(n_folds)
        ]
        self.curve: list[CurvePoint] = []
        self.best_round = 0

    def record(self, round_no: int) -> None:
        train = [run.train_loss[round_no] for run in self.runs]
        valid = [run.valid_loss[round_no] for run in self.runs]
        stats = (
            float(agg(losses))
            for losses in (train, valid)
            for agg in (np.nanmean, np.nanstd)
        )
        self.curve.append(CurvePoint(round_no, *stats))
        if self.curve[-1].valid_mean < self.curve[self.best_round].valid_mean:
            self.best_round = round_no


@dataclass(frozen=True)
class CrossValidation:
    """Configures and runs k-fold cross-validation.

    Attributes:
        n_folds: Number of folds.
        seed: Seed for assigning rows to folds.
        max_rounds: Maximum number of boosting rounds per parameter set.
        patience: Rounds without improvement in mean validation loss before stopping early.
        max_bins: Maximum number of bins per feature, which also limits the split thresholds.
    """

    n_folds: int = 5
    seed: int = 0
    max_rounds: int = 100_000
    patience: int = 200
    max_bins: int = DEFAULT_MAX_BINS

    def __post_init__(self):
        if self.max_rounds < 1 or self.patience < 1:
            raise ValueError("max_rounds and patience must be at least 1.")

    def with_folds(
        self, examples: DataFrame, keys: Sequence[str] = ("id",)
    ) -> DataFrame:
        """Add a ``fold`` column, assigning rows with equal keys to the same fold."""
        return assign_folds(examples, self.n_folds, keys, self.seed)

    def prepare(
        self, examples: DataFrame, keys: Sequence[str] = ("id",)
    ) -> TrainingTable:
        """Assign folds and build a training table from examples with ``features`` and ``label``."""
        return TrainingTable.build(
            self.with_folds(examples, keys), keys, max_bins=self.max_bins
        )

    def curves(
        self, table: TrainingTable, param_sets: Sequence[BoostParams]
    ) -> list[list[CurvePoint]]:
        """Return each parameter set's learning curve, truncated after its earliest best round."""
        return [
            curve for _, curve in sorted(self.curves_as_they_end(table, param_sets))
        ]

    def curves_as_they_end(
        self, table: TrainingTable, param_sets: Sequence[BoostParams]
    ) -> Iterator[tuple[int, list[CurvePoint]]]:
        """Yield each parameter set's index and learning curve as soon as its trial stops."""
        if table.highest_fold is None or table.highest_fold >= self.n_folds:
            raise ValueError(
                "The table lacks this validation's folds; build it with prepare."
            )
        for batch in batched(
            enumerate(param_sets), max(1, MAX_CONCURRENT_MODELS // self.n_folds)
        ):
            yield from self._side_by_side(
                table, [_Trial(*args, self.n_folds) for args in batch]
            )

    def _side_by_side(
        self, table: TrainingTable, active_trials: list[_Trial]
    ) -> Iterator[tuple[int, list[CurvePoint]]]:
        with Training(
            table, [run for trial in active_trials for run in trial.runs]
        ) as training:
            for round_no in range(self.max_rounds):
                training.boost()
                for trial in [*active_trials]:
                    trial.record(round_no)
                    if round_no == min(
                        trial.best_round + self.patience, self.max_rounds - 1
                    ):
                        active_trials.remove(trial)
                        yield trial.position, trial.curve[: trial.best_round + 1]
                if not active_trials:
                    return
                training.runs = [run for trial in active_trials for run in trial.runs]
                if round_no % PROGRESS_INTERVAL == 0:
                    _log.info(
                        "Cross-validating: %s",
                        [trial.curve[-1] for trial in active_trials],
                    )

    def predict_out_of_fold(
        self, examples: DataFrame, params: BoostParams, n_rounds: int
    ) -> DataFrame:
        """Return the examples with their ``fold`` and out-of-fold class probabilities."""
        table = self.prepare(examples)
        runs = train_runs(
            table, [TrainingRun(params, fold) for fold in range(self.n_folds)], n_rounds
        )
        folds_df = self.with_folds(examples)
        features = to_compact_values(examples)
        fold_predictions = (
            run.ensemble(table).score(
                folds_df.where(F.col(FOLD) == run.held_out), features
            )
            for run in runs
        )
        return reduce(DataFrame.union, fold_predictions)
