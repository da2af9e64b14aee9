"""Jobs that score listings with the models stored in ``tree_nodes`` and compare those models."""

from pyspark.sql import DataFrame, SparkSession

from shelftime.boosting import evaluation
from shelftime.boosting.ensemble import Ensemble
from shelftime.boosting.stored import load_model, load_models, assemble_numeric_features
from shelftime.functions.probability import probability_names
from shelftime.operators.labels import attach_labels
from shelftime.schema import N_CLASSES
from shelftime.sources.results import read_submission, write_submission
from shelftime.sources.tables import read_table, repartition_if_few_splits
from shelftime.storage import resolve_output_dir

PRODUCTION_MODEL = "dart"


def load_production_model(spark: SparkSession, data_dir: str) -> Ensemble:
    """Load the stored model used for submissions and live predictions."""
    return load_model(read_table(spark, data_dir, "tree_nodes"), PRODUCTION_MODEL)


def _load_all_models(spark: SparkSession, data_dir: str) -> dict[str, Ensemble]:
    return load_models(read_table(spark, data_dir, "tree_nodes"))


def _read_labelled_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    listings = repartition_if_few_splits(read_table(spark, data_dir, "listings_train"))
    return attach_labels(listings, read_table(spark, data_dir, "listing_labels"))


def score_and_write_submission(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    separator: str = ",",
) -> DataFrame:
    """Score the test listings, write the submission CSV, and read it back."""
    listings = repartition_if_few_splits(read_table(spark, data_dir, "listings_test"))
    predictions = load_production_model(spark, data_dir).score(
        listings, assemble_numeric_features()
    )
    output_path = f"{resolve_output_dir(spark, output_dir)}/submission"
    write_submission(predictions, output_path, separator)
    return read_submission(spark, output_path, separator)


def predict_with_round_limit(
    spark: SparkSession, data_dir: str, *, n_rounds: int = 10
) -> DataFrame:
    """Score the test listings using the first ``n_rounds`` boosting rounds of each stored model."""
    models = _load_all_models(spark, data_dir)
    truncated_models = {
        name: model.first_rounds(n_rounds) for name, model in models.items()
    }
    listings = repartition_if_few_splits(read_table(spark, data_dir, "listings_test"))
    predictions = evaluation.predict_with_each(
        listings, truncated_models, assemble_numeric_features()
    )
    return predictions.select(
        "model_name", "id", *probability_names(N_CLASSES), "predicted_class"
    )


def multiclass_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored models by their log loss on the labelled listings."""
    labelled_df = _read_labelled_listings(spark, data_dir)
    models = _load_all_models(spark, data_dir)
    return evaluation.log_loss_by_model(
        labelled_df, models, assemble_numeric_features()
    )


def loss_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's log loss per boosting round, to choose a round limit."""
    labelled_df = _read_labelled_listings(spark, data_dir)
    models = _load_all_models(spark, data_dir)
    return evaluation.log_loss_by_round(
        labelled_df, models, assemble_numeric_features()
    )
