"""End-to-end pipeline from CSV exports to a submission, including intermediate outputs.

Each output is a directory of numbered versions under the output directory:

==========================  ======================================================
``listings``                typed listings under ``outcome=loaded``, by split
``labels``                  typed labels
``skipped_records``         records that failed to load, with the reason
``refused_label_files``     rejected label files, with the invalid record
``mapper``                  fitted feature mapper
``matrices``                sparse feature vectors and labels, partitioned by split
``progress``                checkpoints for each trial and each final-fit round
``trials``                  cross-validation results for each grid point
``best_params``             final parameters, as one JSON object
``model``                   fitted tree ensemble
``feature_importance``      top features by split count
``submission``              class probabilities for the test listings, as CSV
==========================  ======================================================
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from math import inf
from typing import Any

import pyarrow as pa
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftime.boosting.ensemble import Ensemble
from shelftime.boosting.examples import TrainingTable
from shelftime.boosting.model import BoostedTreesModel
from shelftime.boosting.params import BoostParams
from shelftime.boosting.training import train
from shelftime.features import FeatureMapperModel
from shelftime.features.recipe import Recipe, StopWords, build_listing_mapper
from shelftime.operators.datasets import SPLIT
from shelftime.operators.labels import label_training_records
from shelftime.operators.matrices import FEATURES, to_compact_values
from shelftime.schema import LISTING_KEYS
from shelftime.session import run_concurrently
from shelftime.sources.csv_records import LOADED
from shelftime.sources.exports import LISTING_DATASETS, Exports
from shelftime.sources.results import write_params, write_submission
from shelftime.sources.tables import create_small_dataframe, repartition_if_few_splits
from shelftime.storage import VersionedOutput, publish_table
from shelftime.tuning.grids import BASE_PARAMS, FINAL_OVERRIDES, KNOWN_STAGES, Grid
from shelftime.tuning.search import Search, TrialLog, staged_search
from shelftime.tuning.validation import CrossValidation

N_IMPORTANT_FEATURES = 50


def filter_labelled_rows(matrix: DataFrame) -> DataFrame:
    """Return the rows of a feature matrix that have a non-null label."""
    return matrix.where("label IS NOT NULL")


def predict(model: Ensemble, matrix: DataFrame) -> DataFrame:
    """Score a feature matrix, replacing the features with class probabilities."""
    return model.score(matrix, to_compact_values(matrix)).drop(FEATURES)


def build_importance_table(
    spark: SparkSession, model: Ensemble, n_features: int = N_IMPORTANT_FEATURES
) -> DataFrame:
    """Build a table of the model's top features by split count, ranked from 1."""
    split_counts = model.split_counts()
    total_splits = sum(n_splits for _, n_splits in split_counts)
    rows = (
        (rank, index, model.feature_names[index], n_splits, total_splits)
        for rank, (index, n_splits) in enumerate(split_counts[:n_features], start=1)
    )
    schema = (
        "importance_rank int, feature_index int, feature_name string, n_splits long"
    )
    return create_small_dataframe(spark, rows, f"{schema}, total_splits long")


def build_trial_table(spark: SparkSession, search: Search) -> DataFrame:
    """Build a table of trials with all their parameters, flagging the best in each stage."""
    rows = [
        {"stage_no": trial.stage_no, "trial_no": trial.trial_no, "run_no": trial.run_no}
        | asdict(trial.params)
        | {"best_round": trial.best_round, "mlogloss": trial.mlogloss}
        | {"is_best": trial is search.winner(trial.stage_no)}
        for trial in search.trials
    ]
    trials_df = spark.createDataFrame(pa.Table.from_pylist(rows))
    bigint_cols = (name for name, dtype in trials_df.dtypes if dtype == "bigint")
    return trials_df.withColumns({name: F.expr(f"int({name})") for name in bigint_cols})


@dataclass(frozen=True)
class TunedModel:
    """A fitted model with the parameters, round count and search results that produced it."""

    ensemble: Ensemble
    params: BoostParams
    search: Search


class Workflow:
    """Runs the pipeline steps. Each publishes its outputs and returns the next step's input."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark = spark
        self._output_dir = output_dir.rstrip("/")

    def folder(self, output_name: str) -> str:
        """Return the directory containing all versions of an output."""
        return f"{self._output_dir}/{output_name}"

    def current(self, output_name: str) -> str:
        """Return the path of an output's latest complete version."""
        return VersionedOutput(self._spark, self.folder(output_name)).current()

    def load_listings(self, exports: Exports) -> DataFrame:
        """Write the typed train and test tables, and report the skipped records."""
        records = exports.listings_and_skipped()
        records = publish_table(records, self.folder("listings"), ["outcome", SPLIT])
        skipped = records.where(F.col("outcome") != LOADED)
        skipped = skipped.select(
            SPLIT, *exports.record_keys, "outcome", "rejected_text"
        )
        other_skipped = exports.skipped_records().where(
            ~F.col("dataset").isin(*LISTING_DATASETS)
        )
        publish_table(other_skipped.union(skipped), self.folder("skipped_records"))
        return records.where(F.col("outcome") == LOADED).drop(
            "outcome", "rejected_text"
        )

    def load_labels(
        self, exports: Exports, fail_on_rejected: bool = False
    ) -> DataFrame:
        """Write the label table, and report the rejected files."""
        labels = exports.labels(fail_on_rejected)
        rejected_files = exports.refused_label_files()
        write_tasks = [
            lambda: publish_table(labels, self.folder("labels")),
            lambda: publish_table(rejected_files, self.folder("refused_label_files")),
        ]
        return run_concurrently(self._spark, write_tasks)[0]

    def build_matrices(
        self,
        exports: Exports,
        stop_words: StopWords,
        fail_on_rejected: bool = False,
        recipe: Recipe = Recipe(),
    ) -> DataFrame:
        """Load the exports, fit the mapper on both splits, and write labelled feature matrices."""
        load_tasks = [
            lambda: self.load_listings(exports),
            lambda: self.load_labels(exports, fail_on_rejected),
        ]
        listings, labels = run_concurrently(self._spark, load_tasks)
        mapper = build_listing_mapper(
            stop_words, [*exports.record_keys, *LISTING_KEYS], recipe
        )
        fitted = mapper.fit_rows(repartition_if_few_splits(listings, "record_no"))
        matrix = label_training_records(fitted.assemble(), labels, exports.record_keys)
        write_tasks = [
            lambda: publish_table(matrix, self.folder("matrices"), [SPLIT]),
            lambda: self.save(fitted.model, "mapper"),
        ]
        return run_concurrently(self._spark, write_tasks)[0]

    def tune(
        self,
        table: TrainingTable,
        validation: CrossValidation = CrossValidation(),
        stages: Sequence[Grid] = KNOWN_STAGES,
        base_params: BoostParams = BASE_PARAMS,
        max_trials: float = inf,
    ) -> Search:
        """Search until ``max_trials`` trials are logged. ``tune_and_fit`` resumes the search."""
        trial_log = TrialLog(self._spark, f"{self._progress(resume=True)}/trials")
        return staged_search(
            table, base_params, stages, validation, trial_log, max_trials
        )

    def logged_trials(self) -> Search:
        """Return the completed trials of the latest search, which may still be running."""
        versions = VersionedOutput(self._spark, self.folder("progress"))
        trial_log = TrialLog(
            self._spark, f"{versions.unfinished() or versions.current()}/trials"
        )
        return Search(sorted(trial_log.read()))

    def tune_and_fit(
        self,
        table: TrainingTable,
        validation: CrossValidation = CrossValidation(),
        stages: Sequence[Grid] = KNOWN_STAGES,
        base_params: BoostParams = BASE_PARAMS,
        final_overrides: Mapping[str, Any] = FINAL_OVERRIDES,
        resume: bool = True,
    ) -> TunedModel:
        """Tune in stages, then refit on all examples using the last stage's best round count.

        ``table`` must come from ``validation.prepare``. If the previous run in this directory was
        interrupted, this call resumes it and fails if the examples or settings have changed.
        Pass ``resume=False`` to start a new run.
        """
        progress_dir = self._progress(resume)
        trial_log = TrialLog(self._spark, f"{progress_dir}/trials")
        search = staged_search(table, base_params, stages, validation, trial_log)
        params = search.best_params.updated(final_overrides)
        write_params(self._spark, self.folder("best_params"), params, search.n_rounds)
        model = train(
            table, params, search.n_rounds, f"{progress_dir}/rounds"
        ).ensemble(table)
        reports = {
            "trials": build_trial_table(self._spark, search),
            "feature_importance": build_importance_table(self._spark, model),
        }
        for output_name, report in reports.items():
            publish_table(report, self.folder(output_name))
        self.save(BoostedTreesModel(model), "model")
        VersionedOutput(self._spark, self.folder("progress")).finish(progress_dir)
        return TunedModel(model, params, search)

    def _progress(self, resume: bool) -> str:
        versions = VersionedOutput(self._spark, self.folder("progress"))
        return (resume and versions.unfinished()) or versions.next_path()

    def fit(self, table: TrainingTable, params: BoostParams, n_rounds: int) -> Ensemble:
        """Train with the given parameters, and save the model."""
        model = train(table, params, n_rounds).ensemble(table)
        self.save(BoostedTreesModel(model), "model")
        return model

    def submit(
        self,
        model: Ensemble,
        matrix: DataFrame,
        separator: str = ",",
        single_file: bool = False,
    ) -> str:
        """Write the submission for the matrix's test rows, and return its path."""
        predictions = predict(model, matrix.where(f"{SPLIT} = 'test'"))
        folder = self.folder("submission")
        return write_submission(
            predictions, folder, separator, single_file, model.n_classes
        )

    def save(self, model: MLWritable, output_name: str) -> str:
        """Publish a fitted mapper or model, and return its path."""
        with VersionedOutput(self._spark, self.folder(output_name)).new() as path:
            model.write().session(self._spark).save(path)
        return path

    def score_again(
        self,
        listings: DataFrame,
        keys: Sequence[str] = ("id",),
        extra_features: Sequence[str] = (),
    ) -> DataFrame:
        """Score new listings with the saved mapper and model, returning keys and probabilities.

        ``extra_features`` names features to include in the output, such as category codes, which
        are null for unseen values.
        """
        mapper = FeatureMapperModel.load(self.current("mapper")).keyed_by(*keys)
        model = BoostedTreesModel.load(self.current("model"))
        return predict(model.ensemble, mapper.assemble(listings, extra_features))
