"""Low-cost approximations of the exact feature jobs, for profiling very large tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftime.features import Chain, FillMissing, FillWith
from shelftime.functions.values import MISSING_TEXT, nan_to_null
from shelftime.operators import sketches
from shelftime.operators.columns import melt
from shelftime.plans.common import (
    fit_on_train_and_transform,
    fit_transform_all_listings,
)
from shelftime.plans.terms import description_terms
from shelftime.schema import (
    CATEGORY_COLUMNS,
    MISSING_NUMBER,
    NUMBER_COLUMNS,
    PRODUCT,
    SHOP,
)
from shelftime.sources.tables import read_all_listings, repartition_if_few_splits


def approx_shop_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's exact listing count and approximate distinct product count."""
    shops = (
        read_all_listings(spark, data_dir).where(F.col(SHOP).isNotNull()).groupBy(SHOP)
    )
    estimate = sketches.approximate_distinct(PRODUCT)
    return shops.agg(
        F.count("*").alias("n_listings"), estimate.alias("approx_products")
    )


def approx_category_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each categorical column to detect nearly unique columns early."""
    cast_exprs = (f"string({name}) AS {name}" for name in CATEGORY_COLUMNS)
    category = F.coalesce("value", F.lit(MISSING_TEXT))
    return (
        melt(read_all_listings(spark, data_dir).selectExpr(*cast_exprs))
        .groupBy("column_name")
        .agg(
            F.expr("count(*) AS n_listings"),
            F.expr("count_if(value IS NULL) AS n_null"),
            sketches.approximate_distinct(category).alias("approx_categories"),
        )
    )


def approx_fill_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing prices, weights and heights with medians estimated in one pass."""
    columns = ["prix", "poids", "hauteur_produit"]
    impute_chain = Chain(columns, [FillMissing("approximate_median")], alias="filled")
    imputed_df = fit_transform_all_listings(
        spark, data_dir, Chain(columns, [nan_to_null]), impute_chain
    )
    return imputed_df.withColumnsRenamed(
        {f"filled_{name}": f"{name}_filled" for name in columns}
    )


def approx_top_terms(
    spark: SparkSession, data_dir: str, *, n_terms: int = 50
) -> DataFrame:
    """Estimate the top description terms by document frequency without shuffling rare terms."""
    listings = repartition_if_few_splits(read_all_listings(spark, data_dir))
    top_terms = sketches.approximate_top_terms(
        listings, description_terms(spark, data_dir), n_terms
    )
    return top_terms.withColumnRenamed("n_rows", "approx_listings")


def approx_feature_bins(
    spark: SparkSession, data_dir: str, *, n_bins: int = 256
) -> DataFrame:
    """Compute approximate quantiles of the numeric features as candidate split thresholds."""
    chain = Chain(NUMBER_COLUMNS, [FillWith(MISSING_NUMBER)])
    numeric_df = fit_on_train_and_transform(spark, data_dir, "train", chain).drop("id")
    return sketches.approximate_bin_edges(numeric_df, n_bins)
