"""Categorical feature jobs: per-shop counts, category codes and URL segments."""

from pyspark.sql import DataFrame, SparkSession

from shelftime.features import (
    Chain,
    CountByGroup,
    EncodeCategories,
    FeatureMapper,
    SplitUrl,
)
from shelftime.features.categories import CategoryCodes
from shelftime.operators.columns import melt
from shelftime.operators.groups import count_pairs
from shelftime.plans.common import (
    fit_on_train_and_transform,
    fit_transform_all_listings,
)
from shelftime.schema import CATEGORY_COLUMNS, LISTING_KEYS, PRODUCT, SHOP
from shelftime.sources.tables import read_all_listings

_SHOP_CHAINS = (Chain(SHOP), Chain([SHOP, PRODUCT], [CountByGroup()]))
_SHOP_COLUMNS = (SHOP, "n_listings", "n_products")


def shop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shop's listing count and distinct product count for each listing."""
    return fit_transform_all_listings(spark, data_dir, *_SHOP_CHAINS).toDF(
        *LISTING_KEYS, *_SHOP_COLUMNS
    )


def shop_counts_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up training set shop counts for each test listing, with nulls for unseen shops."""
    return fit_on_train_and_transform(spark, data_dir, "test", *_SHOP_CHAINS).toDF(
        "id", *_SHOP_COLUMNS
    )


def distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per distinct shop and product pair, including null product names."""
    pairs = count_pairs(read_all_listings(spark, data_dir), SHOP, PRODUCT)
    return pairs.withColumnRenamed("n_rows", "n_listings")


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code and listing count for every value of the 17 categorical columns."""
    mapper = FeatureMapper(
        [Chain(CATEGORY_COLUMNS, [EncodeCategories()])], LISTING_KEYS
    )
    (codes,) = (
        mapper.fit(read_all_listings(spark, data_dir)).fitted(CategoryCodes).values()
    )
    return codes.dictionary().withColumnRenamed("n_rows", "n_listings")


def encode_with_unseen(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Encode test listings with the training dictionaries and count unseen values per listing."""
    chain = Chain(CATEGORY_COLUMNS, [EncodeCategories(strict)])
    n_unseen_sql = " + ".join(f"int({name} IS NULL)" for name in CATEGORY_COLUMNS)
    encoded_df = fit_on_train_and_transform(spark, data_dir, "test", chain)
    return encoded_df.selectExpr("*", f"{n_unseen_sql} AS n_unseen")


def _unpivot_segments(
    segments: DataFrame, value_col: str, value_type: str
) -> DataFrame:
    if len(segments.columns) > len(LISTING_KEYS):
        return melt(segments, LISTING_KEYS, "segment_name", value_col)
    return segments.selectExpr(
        "*", "'' AS segment_name", f"{value_type}(NULL) AS {value_col}"
    ).limit(0)


def url_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the trailing path segments of each image URL, padded to the maximum path depth."""
    segments = fit_transform_all_listings(
        spark, data_dir, Chain("url_image", [SplitUrl()])
    )
    return _unpivot_segments(segments, "segment", "string")


def url_segment_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode image URL path segments as category codes, with one feature per path depth."""
    encoded_df = fit_transform_all_listings(
        spark, data_dir, Chain("url_image", [SplitUrl(), EncodeCategories()])
    )
    return _unpivot_segments(encoded_df, "code", "bigint")
