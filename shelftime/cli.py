"""Command-line interface: ``train`` runs the pipeline; ``score`` reuses its mapper and model."""

import argparse
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from shelftime.features.recipe import Recipe, StopWords
from shelftime.operators.datasets import sample_exactly
from shelftime.session import start_session
from shelftime.sources.exports import Exports
from shelftime.sources.results import write_submission
from shelftime.sources.tables import load_stop_words
from shelftime.tuning.grids import FULL_STAGES, KNOWN_STAGES, Grid
from shelftime.tuning.validation import CrossValidation
from shelftime.workflow import Workflow, filter_labelled_rows

_NAMED_STAGES = {"known": KNOWN_STAGES, "full": FULL_STAGES}

_log = logging.getLogger("shelftime")


def _stages(name_or_path: str) -> Sequence[Grid]:
    return _NAMED_STAGES.get(name_or_path) or json.loads(Path(name_or_path).read_text())


def _load_recipe(path: str) -> Recipe:
    return Recipe.from_dict(json.loads(Path(path).read_text()))


def _warn_dropped_rows(spark: SparkSession, workflow: Workflow, *reports: str) -> None:
    for report in reports:
        path = workflow.current(report)
        if count := spark.read.parquet(path).count():
            _log.warning("%d %s, listed in %s", count, report.replace("_", " "), path)


def _train(spark: SparkSession, args: argparse.Namespace) -> str:
    workflow = Workflow(spark, args.output)
    files = {"train": args.train, "test": args.test, "target": args.labels}
    if args.stop_words:
        stop_words = load_stop_words(spark.read.parquet(args.stop_words))
    else:
        stop_words = StopWords.french()
    exports = Exports.from_files(spark, files)
    matrix = workflow.build_matrices(
        exports, stop_words, args.strict_labels, args.recipe
    )
    _warn_dropped_rows(spark, workflow, "skipped_records", "refused_label_files")

    examples = filter_labelled_rows(matrix)
    if args.sample:
        examples = sample_exactly(examples, args.sample, exports.record_keys, args.seed)
    validation = CrossValidation(
        args.folds, args.seed, args.max_rounds, args.patience, args.max_bins
    )
    table = validation.prepare(examples)
    tuned = workflow.tune_and_fit(
        table, validation, args.stages, resume=not args.restart
    )
    return workflow.submit(tuned.ensemble, matrix, args.separator, args.single_file)


def _score(spark: SparkSession, args: argparse.Namespace) -> str:
    workflow = Workflow(spark, args.output)
    listings = workflow.load_listings(Exports.from_files(spark, {"test": args.test}))
    _warn_dropped_rows(spark, workflow, "skipped_records")
    predictions = Workflow(spark, args.trained).score_again(listings)
    submission_dir = workflow.folder("submission")
    return write_submission(
        predictions, submission_dir, args.separator, args.single_file
    )


def _parser() -> argparse.ArgumentParser:
    csv_kwargs = {"required": True, "nargs": "+", "metavar": "CSV"}
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--test", **csv_kwargs, help="listings to score: files, folders or globs"
    )
    common.add_argument("--output", required=True, help="folder for all results")
    common.add_argument(
        "--separator", default=",", help="field separator of the submission"
    )
    common.add_argument(
        "--single-file", action="store_true", help="write one submission file"
    )
    common.add_argument(
        "--master", help="Spark master, if not run through spark-submit"
    )

    parser = argparse.ArgumentParser(
        "shelftime", description="Predict how fast listings sell."
    )
    subparsers = parser.add_subparsers(required=True)
    train = subparsers.add_parser(
        "train", parents=[common], help="load, tune, fit and score"
    )
    train.set_defaults(run=_train)
    train.add_argument("--train", **csv_kwargs, help="listings to learn from")
    train.add_argument(
        "--labels", **csv_kwargs, help="their classes, as id,delai_vente"
    )
    train.add_argument("--stop-words", help="Parquet table of list_name and word")
    train.add_argument(
        "--strict-labels", action="store_true", help="fail on a broken label file"
    )
    train.add_argument(
        "--sample", type=int, metavar="N", help="learn from N listings only"
    )
    train.add_argument(
        "--stages",
        type=_stages,
        default="known",
        help="'known', 'full', or a JSON list of grids",
    )
    train.add_argument("--folds", type=int, default=CrossValidation.n_folds)
    train.add_argument("--seed", type=int, default=CrossValidation.seed)
    train.add_argument("--max-rounds", type=int, default=CrossValidation.max_rounds)
    train.add_argument("--patience", type=int, default=CrossValidation.patience)
    train.add_argument("--max-bins", type=int, default=CrossValidation.max_bins)
    train.add_argument(
        "--recipe",
        type=_load_recipe,
        default=Recipe(),
        help="JSON of column lists and text settings",
    )
    train.add_argument(
        "--restart", action="store_true", help="do not resume a stopped run"
    )

    score = subparsers.add_parser(
        "score", parents=[common], help="score with an earlier fit"
    )
    score.set_defaults(run=_score)
    score.add_argument("--trained", required=True, help="output folder of a train run")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested command and print the submission path."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    _log.setLevel(logging.INFO)
    print(args.run(start_session(args.master), args))
