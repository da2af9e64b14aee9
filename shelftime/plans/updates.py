"""Jobs that apply the listing feed to stored tables. Reruns on the same folder are idempotent."""

from pyspark.sql import DataFrame, SparkSession

from shelftime.incremental import CurrentListings, CurrentPredictions, CurrentShopCounts
from shelftime.plans.scoring import load_production_model
from shelftime.schema import LISTING_COLUMNS
from shelftime.sources.tables import read_all_listings, read_table
from shelftime.storage import resolve_output_dir


def merge_listing_feed(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and updated listings into the scoring set, keeping the latest row per ID."""
    listings = CurrentListings(
        spark, f"{resolve_output_dir(spark, output_dir)}/current_listings"
    )
    listings.start(read_table(spark, data_dir, "listings_test"))
    listings.apply(read_table(spark, data_dir, "listing_feed"))
    return listings.table.read().selectExpr(
        "id", "event_id", "outcome", *LISTING_COLUMNS
    )


def refresh_shop_counts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Update counts for shops affected by the feed and return old and new counts for all shops."""
    counts = CurrentShopCounts(
        spark, f"{resolve_output_dir(spark, output_dir)}/shop_counts"
    )
    counts.start(read_all_listings(spark, data_dir))
    counts.apply(read_table(spark, data_dir, "listing_feed"))
    return counts.read()


def rescore_changed_listings(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Update predictions, scoring only new listings and those whose numeric features changed."""
    predictions_dir = f"{resolve_output_dir(spark, output_dir)}/predictions"
    predictions = CurrentPredictions(
        spark, predictions_dir, load_production_model(spark, data_dir)
    )
    predictions.start(read_table(spark, data_dir, "listings_test"))
    predictions.apply(read_table(spark, data_dir, "listing_feed"))
    return predictions.read()
