"""Reports on the hyperparameter searches logged in ``cv_trials`` and ``cv_rounds``."""

from pyspark.sql import DataFrame, SparkSession

from shelftime.sources.results import read_json_lines, write_json_lines
from shelftime.sources.tables import read_table
from shelftime.storage import resolve_output_dir
from shelftime.tuning import logs


def _read_trials_and_rounds(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "cv_trials"), read_table(
        spark, data_dir, "cv_rounds"
    )


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate per-fold losses into a mean and standard deviation per trial and round."""
    return logs.compute_learning_curves(read_table(spark, data_dir, "cv_rounds"))


def best_round(
    spark: SparkSession, data_dir: str, *, patiences: tuple[int, ...] = (200, 10)
) -> DataFrame:
    """Find each trial's best round under early stopping, to measure the cost of lower patience."""
    return logs.find_early_stopping_rounds(
        read_table(spark, data_dir, "cv_rounds"), patiences
    )


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best trial of each search stage, with its best round and parameters."""
    return logs.select_best_trials(*_read_trials_and_rounds(spark, data_dir))


def tuned_params_json(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write each completed search's final parameters as JSON Lines and read them back."""
    parameters = logs.get_final_parameters(best_trial(spark, data_dir))
    output_path = f"{resolve_output_dir(spark, output_dir)}/tuned_params"
    write_json_lines(parameters, output_path)
    return read_json_lines(spark, output_path, parameters.schema)


def remaining_grid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the untried grid points in the current stage of each interrupted search."""
    return logs.find_untried_grid_points(*_read_trials_and_rounds(spark, data_dir))
