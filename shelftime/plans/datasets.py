"""Dataset preparation jobs: combining and separating splits, labelling, sampling and folds."""

from pyspark.sql import DataFrame, SparkSession

from shelftime.operators import datasets, labels
from shelftime.operators.columns import project
from shelftime.schema import LISTING_COLUMNS, LISTING_KEYS, PRODUCT, SHOP
from shelftime.sources.tables import read_all_listings, read_table
from shelftime.storage import resolve_output_dir, publish_table


def stack_and_renumber(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all listings and add a consecutive ``row_no``, ordered by split (train first) and id."""
    all_listings = read_all_listings(spark, data_dir)
    numbered_df = datasets.add_row_numbers(all_listings, ["train", "test"])
    return numbered_df.selectExpr(
        *LISTING_KEYS, "row_no", *all_listings.drop(*LISTING_KEYS).columns
    )


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each training listing's id, shop, product and price with English column names."""
    column_mapping = {"id": "id", SHOP: "shop", PRODUCT: "product", "prix": "price"}
    return project(read_table(spark, data_dir, "listings_train"), column_mapping)


def _read_training_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings_train").selectExpr(
        "'train' AS split", "id"
    )


def recover_train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the training rows from the combined listings by key."""
    return datasets.filter_by_keys(
        read_all_listings(spark, data_dir), _read_training_keys(spark, data_dir)
    )


def recover_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the test rows from the combined listings, even those whose id also occurs in train."""
    return datasets.exclude_by_keys(
        read_all_listings(spark, data_dir), _read_training_keys(spark, data_dir)
    )


def labelled_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training listings that have an unambiguous class, added as ``label``."""
    listings = read_table(spark, data_dir, "listings_train")
    return labels.attach_labels(listings, read_table(spark, data_dir, "listing_labels"))


def attach_labels(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Join listings to their labels and write a report of the ids with conflicting labels."""
    conflicts_df = labels.find_conflicting_labels(
        read_table(spark, data_dir, "listing_labels")
    )
    publish_table(
        conflicts_df, f"{resolve_output_dir(spark, output_dir)}/contradicting_labels"
    )
    return labelled_listings(spark, data_dir).selectExpr(
        "id", "label", *LISTING_COLUMNS
    )


def label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids with orphaned, missing, invalid, conflicting or duplicate labels."""
    listings = read_table(spark, data_dir, "listings_train")
    return labels.audit_labels(listings, read_table(spark, data_dir, "listing_labels"))


def sample_rows(
    spark: SparkSession, data_dir: str, *, n_rows: int = 1000, seed: int = 0
) -> DataFrame:
    """Randomly sample an exact number of training listings for quick experiments."""
    listings = read_table(spark, data_dir, "listings_train").selectExpr(
        "id", *LISTING_COLUMNS
    )
    return datasets.sample_exactly(listings, n_rows, seed=seed)


def assign_folds(
    spark: SparkSession, data_dir: str, *, n_folds: int = 5, seed: int = 0
) -> DataFrame:
    """Split the labelled listings into seeded, unstratified folds."""
    labelled_df = labelled_listings(spark, data_dir).select("id", "label")
    return datasets.assign_folds(labelled_df, n_folds, seed=seed)
