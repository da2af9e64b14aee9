"""Join listings to their class labels by id and validate label quality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftime.operators.lookup import look_up, estimate_table_bytes
from shelftime.schema import N_CLASSES, TIME_TO_SALE
from shelftime.storage import materialize

LABEL = "label"


def _aggregate_labels_by_id(
    labels: DataFrame, column: str, n_classes: int
) -> DataFrame:
    """Return the row count, distinct valid class count and minimum valid class for each id."""
    if n_classes > 64:
        raise ValueError("Labels can have at most 64 classes.")
    valid_class = (
        f"CASE WHEN {column} BETWEEN 0 AND {n_classes - 1} THEN int({column}) END"
    )
    return labels.groupBy("id").agg(
        F.expr("count(*) AS n_label_rows"),
        F.expr(
            f"coalesce(bit_count(bit_or(shiftleft(1L, {valid_class}))), 0) AS n_classes"
        ),
        F.expr(f"min({valid_class}) AS {LABEL}"),
    )


def get_unambiguous_labels(
    labels: DataFrame, column: str = TIME_TO_SALE, n_classes: int = N_CLASSES
) -> DataFrame:
    """Return ``id`` and ``label`` for ids with exactly one distinct valid class."""
    return (
        _aggregate_labels_by_id(labels, column, n_classes)
        .where("n_classes = 1")
        .select("id", LABEL)
    )


def find_conflicting_labels(
    labels: DataFrame, column: str = TIME_TO_SALE, n_classes: int = N_CLASSES
) -> DataFrame:
    """Return ids left unlabelled because they have more than one distinct valid class."""
    return (
        _aggregate_labels_by_id(labels, column, n_classes)
        .where("n_classes > 1")
        .drop(LABEL)
    )


def attach_labels(listings: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join listings to their unambiguous ``label`` without duplicating rows."""
    return listings.join(get_unambiguous_labels(labels), "id")


def label_training_rows(all_listings: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``label`` to all rows, leaving it null except on unambiguously labelled training rows.

    Test ids are independent of training ids, so a test row stays unlabelled even if its id matches.
    """
    train_labels = get_unambiguous_labels(labels).withColumn("split", F.lit("train"))
    return all_listings.join(train_labels, ["split", "id"], "left")


def label_training_records(
    records: DataFrame, labels: DataFrame, record_keys: Sequence[str]
) -> DataFrame:
    """Add ``label`` as in ``label_training_rows``, for records that may have duplicate ids.

    To avoid skew, shuffle joins salt the records of frequent ids using ``record_keys``.
    """
    lookup_df = materialize(
        get_unambiguous_labels(labels).toDF("_labelled_id", LABEL), "labels"
    )
    n_bytes = lookup_df.agg(estimate_table_bytes(lookup_df)).first()[0]
    return look_up(
        records,
        F.expr("IF(split = 'train', id, NULL)"),
        lookup_df,
        n_bytes,
        record_keys,
    )


def audit_labels(
    listings: DataFrame,
    labels: DataFrame,
    column: str = TIME_TO_SALE,
    n_classes: int = N_CLASSES,
) -> DataFrame:
    """Return one row per id with orphaned, missing, invalid, conflicting or duplicate labels."""
    problem = (
        F.when(F.col("listed").isNull(), "orphan")
        .when(F.col("n_label_rows") == 0, "absent")
        .when(F.col("n_classes") == 0, "invalid")
        .when(F.col("n_classes") > 1, "conflict")
        .when(F.col("n_label_rows") > 1, "repeated")
    )
    return (
        listings.select("id", F.lit(True).alias("listed"))
        .join(_aggregate_labels_by_id(labels, column, n_classes), "id", "full")
        .fillna(0, ["n_label_rows", "n_classes"])
        .select("id", problem.alias("problem"), "n_label_rows", "n_classes")
        .where("problem IS NOT NULL")
    )
