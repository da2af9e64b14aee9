"""Shared helpers for fitting and applying feature chains."""

from pyspark.sql import DataFrame, SparkSession

from shelftime.features import Chain, FeatureMapper
from shelftime.schema import LISTING_KEYS
from shelftime.sources.tables import read_all_listings, read_table


def fit_transform_all_listings(
    spark: SparkSession, data_dir: str, *chains: Chain
) -> DataFrame:
    """Fit chains on the combined train and test listings and transform both."""
    listings = read_all_listings(spark, data_dir)
    return FeatureMapper(chains, LISTING_KEYS).fit(listings).transform(listings)


def fit_on_train_and_transform(
    spark: SparkSession, data_dir: str, split: str, *chains: Chain
) -> DataFrame:
    """Fit chains on the training listings only and transform the given split."""
    train_df = read_table(spark, data_dir, "listings_train")
    listings = (
        train_df
        if split == "train"
        else read_table(spark, data_dir, f"listings_{split}")
    )
    return FeatureMapper(chains).fit(train_df).transform(listings)
