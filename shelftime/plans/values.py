"""Jobs that mask, cast, combine and impute listing values."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftime.features import (
    AsText,
    Chain,
    FeatureMapper,
    FillMissing,
    FillWith,
    MapValues,
    ToVector,
)
from shelftime.functions import values
from shelftime.plans.common import (
    fit_on_train_and_transform,
    fit_transform_all_listings,
)
from shelftime.schema import (
    DIMENSION_COLUMNS,
    LISTING_KEYS,
    MISSING_NUMBER,
    NUMBER_COLUMNS,
)
from shelftime.sources.tables import read_all_listings, read_table

# Letter sizes, numbered sizes such as T2, and multi-word sizes.
SIZE_PATTERNS = ("S", "L", "^T[0-9]", " ")


def _load_size_map(spark: SparkSession, data_dir: str) -> MapValues:
    return MapValues(
        read_table(spark, data_dir, "size_map").select("old_size", "new_size")
    )


def keep_if_matches(
    spark: SparkSession,
    data_dir: str,
    *,
    column: str = "taille",
    patterns: tuple[str, ...] = SIZE_PATTERNS,
) -> DataFrame:
    """Mask a text column, keeping only values that contain a match for any of the patterns."""
    masked = values.keep_if_matches(F.col(column), patterns)
    return read_table(spark, data_dir, "listings_train").select(
        "id", column, masked.alias("kept")
    )


def keep_if_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep sizes that contain only numeric characters and blank out the rest."""
    masked = values.keep_if_numeric(F.col("taille"))
    return read_table(spark, data_dir, "listings_train").select(
        "id", "taille", masked.alias("kept")
    )


def map_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map sizes by exact match against ``size_map``, leaving unmatched values unchanged."""
    mapped = Chain("taille", [_load_size_map(spark, data_dir)], alias="mapped")
    return fit_on_train_and_transform(spark, data_dir, "train", Chain("taille"), mapped)


def cast_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast string, boolean and numeric columns to non-null strings."""
    columns = ["marque", "wifi", "vintage", "annee", "pointure"]
    return fit_on_train_and_transform(
        spark, data_dir, "train", Chain(columns, [AsText()])
    )


def cast_to_number(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Parse sizes as numbers, distinguishing missing values from parse failures."""
    size = F.col("taille")
    return read_table(spark, data_dir, "listings_train").select(
        "id",
        size,
        values.to_number(size, strict).alias("parsed"),
        values.numeric_parse_status(size).alias("outcome"),
    )


def row_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's volume as the product of its non-missing dimensions."""
    volume = values.row_product(*map(F.col, DIMENSION_COLUMNS))
    return read_table(spark, data_dir, "listings_train").select(
        "id", volume.alias("volume")
    )


def log_plus_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ln(value + 1) to prices and weights to reduce skewness."""
    log_columns = (
        values.log_plus_one(F.col(name)).alias(f"log_{name}")
        for name in ("prix", "poids")
    )
    return read_table(spark, data_dir, "listings_train").select("id", *log_columns)


def column_to_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each price to a one-element vector and return the vector's size and value."""
    vectors = fit_on_train_and_transform(
        spark, data_dir, "train", Chain("prix", [ToVector()])
    )
    elements = vector_to_array(F.col("prix"))
    return vectors.select(
        "id",
        F.array_size(elements).alias("block_width"),
        values.nan_to_null(elements[0]).alias("first_element"),
    )


def size_to_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert letter and numeric sizes to numbers: map, validate, parse and impute the median."""
    parse_steps = [
        _load_size_map(spark, data_dir),
        values.keep_if_numeric,
        values.to_number,
    ]
    listings = read_all_listings(spark, data_dir)
    parser = FeatureMapper(
        [Chain("taille"), Chain("taille", parse_steps, "parsed")], LISTING_KEYS
    )
    parsed = parser.fit(listings).transform(listings)
    impute_chain = Chain("parsed", [FillMissing("median")], alias="size_number")
    return FeatureMapper([impute_chain], parsed.columns).fit(parsed).transform(parsed)


def fill_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing numeric values with -999, a sentinel that trees can split from real values."""
    return fit_transform_all_listings(
        spark, data_dir, Chain(NUMBER_COLUMNS, [FillWith(MISSING_NUMBER)])
    )


def fill_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill a missing material or brand with 'unknown', and a missing warranty with 'aucune'."""
    default_fill = Chain(["matiere", "marque"], [FillWith()])
    return fit_transform_all_listings(
        spark, data_dir, default_fill, Chain("garantie", [FillWith("aucune")])
    )


def fill_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing categorical values with each column's most frequent value."""
    columns = ["etat", "couleur", "marque", "nom_produit", "wifi"]
    return fit_transform_all_listings(
        spark, data_dir, Chain(columns, [FillMissing("mode")])
    )


def fill_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing numeric values with each column's mean."""
    return fit_transform_all_listings(
        spark, data_dir, Chain(NUMBER_COLUMNS, [FillMissing("mean")])
    )


def fill_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing numeric values with each column's maximum."""
    return fit_transform_all_listings(
        spark, data_dir, Chain(NUMBER_COLUMNS, [FillMissing("max")])
    )


def fill_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing numeric values with each column's exact median."""
    return fit_transform_all_listings(
        spark, data_dir, Chain(NUMBER_COLUMNS, [FillMissing("median")])
    )
