"""Feature table jobs built from the marketplace recipe or from user-defined mappers."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftime import features, schema
from shelftime.features import Block, Chain, FeatureMapperModel, Phase, Step
from shelftime.features.lookups import Lookup
from shelftime.features.mapper import FittedRows
from shelftime.features.recipe import Recipe, build_listing_mapper
from shelftime.functions import text, values
from shelftime.operators.labels import label_training_rows
from shelftime.operators.matrices import feature_names, explode_nonzero_entries
from shelftime.plans.common import (
    fit_on_train_and_transform,
    fit_transform_all_listings,
)
from shelftime.sources import tables
from shelftime.storage import materialize, resolve_output_dir
from shelftime.workflow import Workflow, filter_labelled_rows


def fit_recipe(spark: SparkSession, data_dir: str) -> FeatureMapperModel:
    """Fit the feature recipe on the combined train and test listings and return the model."""
    listings = tables.repartition_if_few_splits(
        tables.read_all_listings(spark, data_dir)
    )
    return build_listing_mapper(tables.read_stop_words(spark, data_dir)).fit(listings)


def featurize_listings(
    spark: SparkSession, data_dir: str, recipe: Recipe = Recipe()
) -> FittedRows:
    """Fit a recipe on the combined train and test listings; return the model and their features."""
    mapper = build_listing_mapper(
        tables.read_stop_words(spark, data_dir), recipe=recipe
    )
    return mapper.fit_rows(
        tables.repartition_if_few_splits(tables.read_all_listings(spark, data_dir))
    )


def labelled_matrix(
    spark: SparkSession, data_dir: str, fitted_rows: FittedRows | None = None
) -> DataFrame:
    """Materialize the keys, ``features`` and ``label`` of all listings for multi-pass training."""
    matrix = (fitted_rows or featurize_listings(spark, data_dir)).assemble()
    labels = tables.read_table(spark, data_dir, "listing_labels")
    return materialize(label_training_rows(matrix, labels), "matrix")


def labelled_examples(
    spark: SparkSession, data_dir: str, fitted_rows: FittedRows | None = None
) -> DataFrame:
    """Return only the labelled rows of ``labelled_matrix``, unmaterialized, for single-pass jobs.

    The features are still fitted on the combined train and test listings.
    """
    matrix = (
        (fitted_rows or featurize_listings(spark, data_dir))
        .where("split = 'train'")
        .assemble()
    )
    labels = tables.read_table(spark, data_dir, "listing_labels")
    return filter_labelled_rows(label_training_rows(matrix, labels))


def _to_flag_string(sparse_vector: Column) -> Column:
    vector_struct = F.unwrap_udt(sparse_vector)
    zeros = F.repeat(F.lit("0"), vector_struct["size"])
    one = F.lit("1")
    flags = F.aggregate(
        vector_struct["indices"], zeros, lambda acc, i: F.overlay(acc, one, i + 1)
    )
    return F.coalesce(flags, F.lit(""))


def with_flag_strings(df: DataFrame) -> DataFrame:
    """Replace each text column's vector with a ``<column>_flags`` string of '0' or '1' per term."""
    flags = {name: _to_flag_string(F.col(name)) for name in schema.TEXT_COLUMNS}
    return df.withColumns(flags).withColumnsRenamed(
        {name: f"{name}_flags" for name in flags}
    )


def listing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the 30 listing columns into shop counts, term flags, category codes and numbers."""
    return with_flag_strings(featurize_listings(spark, data_dir).blocks())


def assemble_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per nonzero entry of the sparse feature matrix used for training."""
    return explode_nonzero_entries(featurize_listings(spark, data_dir).assemble())


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's name and kind, with the count and range of its nonzero entries."""
    matrix = featurize_listings(spark, data_dir).assemble()

    def get_kind(name: str) -> str:
        if name.startswith(schema.TEXT_COLUMNS):
            return "flag"
        if name in schema.LISTING_COLUMNS:
            return "code" if name in schema.CATEGORY_COLUMNS else "number"
        return "count"

    rows = (
        (index, name, get_kind(name))
        for index, name in enumerate(feature_names(matrix))
    )
    catalog = tables.create_small_dataframe(
        spark, rows, "feature_index int, feature_name string, kind string"
    )
    counts = {
        f"n_stored_{split}": f"count_if(split = '{split}')"
        for split in ("train", "test")
    }
    agg_exprs = counts | {
        "min_value": "min(feature_value)",
        "max_value": "max(feature_value)",
    }
    grouped = explode_nonzero_entries(matrix).groupBy("feature_index")
    summary = grouped.agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items())
    )
    return catalog.join(summary, "feature_index", "left").fillna(0, list(counts))


def apply_saved_mapper(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Save and reload the fitted mapper, then featurize each event in the listing feed."""
    mapper = fit_recipe(spark, data_dir)
    path = Workflow(spark, resolve_output_dir(spark, output_dir)).save(mapper, "mapper")
    events = tables.read_table(spark, data_dir, "listing_feed")
    loaded_mapper = FeatureMapperModel.load(path).keyed_by("event_id", "id")
    return with_flag_strings(loaded_mapper.blocks(events)).dropDuplicates(["event_id"])


def feature_mapper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a small feature table from five chains, fitting each chain's steps in order."""
    chains = [
        Chain(
            "prix", [features.FillMissing("median"), values.log_plus_one], "log_prix"
        ),
        Chain(
            schema.DIMENSION_COLUMNS, [features.Combine(values.row_product)], "volume"
        ),
        Chain(
            schema.PRODUCT,
            [features.FillWith(), text.space_tokens, features.Length()],
            "name_words",
        ),
        Chain(
            "couleur",
            [text.lowercase, features.FillMissing("mode"), features.EncodeCategories()],
        ),
        Chain("marque", [features.CountByGroup()]),
    ]
    return fit_transform_all_listings(spark, data_dir, *chains)


def count_digits(name: Column) -> Column:
    """Count the ASCII digits in a string. Example of a custom column function."""
    return F.regexp_count(name, F.lit("[0-9]"))


def colour_tokens(colour: Column) -> Column:
    """Split on slashes and spaces, dropping empty tokens. Example of a custom tokenizer."""
    return F.array_remove(text.split_text(colour, "[/ ]"), "")


@dataclass(frozen=True)
class RatioToGroupMean(Step):
    """Example of a custom fitted step: given a group key and a value, divide by the group mean."""

    means: Lookup | None = None
    phase: ClassVar[Phase] = Phase.JOINS

    def fit(self, block: Block) -> "RatioToGroupMean":
        groups = block.values().toDF("key", "number").dropna().groupBy("key")
        return RatioToGroupMean(Lookup.of(groups.avg("number"), ["mean"]))

    def apply(self, block: Block) -> Block:
        _, value_col = block.columns.values()
        return self.means.apply(block).map(
            lambda mean: F.try_divide(values.nan_to_null(value_col), mean)
        )


def custom_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a custom function, tokenizer and step on train listings, then transform test listings."""
    chains = [
        Chain(schema.PRODUCT, [count_digits], "n_digits"),
        Chain("couleur", [colour_tokens, features.Length()], "n_colours"),
        Chain(["categorie", "prix"], [RatioToGroupMean()], "price_ratio"),
    ]
    return fit_on_train_and_transform(spark, data_dir, "test", *chains)
