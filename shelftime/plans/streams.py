"""Entry points that run a streaming job over all available input and return its output table.

When rerun with the same ``output_dir``, a job processes only the files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from shelftime.features import Chain, EncodeCategories, FeatureMapper
from shelftime.plans.features import fit_recipe, with_flag_strings
from shelftime.plans.scoring import load_production_model
from shelftime.schema import (
    CATEGORY_COLUMNS,
    FEED_SCHEMA,
    LISTING_COLUMNS,
    LISTING_KEYS,
    RECORD_SCHEMA,
)
from shelftime.sources.tables import read_all_listings, stream_table
from shelftime.storage import resolve_output_dir
from shelftime.streaming.ingest import ListingIngest
from shelftime.streaming.monitoring import ShopCounts, UnseenValues
from shelftime.streaming.runner import StreamingJob
from shelftime.streaming.serving import EventScoring, FeatureUpserts


def _run_stream_job(spark: SparkSession, data_dir: str, job: StreamingJob) -> DataFrame:
    job.catch_up(stream_table(spark, data_dir, "listing_feed", FEED_SCHEMA))
    return job.read()


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest listing records incrementally and return both loaded and quarantined records."""
    job = ListingIngest(spark, f"{resolve_output_dir(spark, output_dir)}/ingest")
    job.catch_up(stream_table(spark, data_dir, "export_records", RECORD_SCHEMA))
    metadata_columns = ("record_id", "split", "outcome", "raw_text")
    return job.read().selectExpr(*metadata_columns, "id", *LISTING_COLUMNS)


def stream_score_listings(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Score each listing event once, with the stored production model."""
    output_path = f"{resolve_output_dir(spark, output_dir)}/event_scores"
    job = EventScoring(spark, output_path, load_production_model(spark, data_dir))
    return _run_stream_job(spark, data_dir, job)


def stream_feature_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the features of each listing's latest version, using a pre-fitted recipe."""
    mapper = fit_recipe(spark, data_dir)
    job = FeatureUpserts(
        spark, f"{resolve_output_dir(spark, output_dir)}/current_features", mapper
    )
    return with_flag_strings(_run_stream_job(spark, data_dir, job).drop("changed_at"))


def stream_shop_counts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain running counts of distinct listings and products for each shop in the feed."""
    job = ShopCounts(spark, f"{resolve_output_dir(spark, output_dir)}/feed_shop_counts")
    return _run_stream_job(spark, data_dir, job)


def stream_unseen_values(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Count unseen category values per day, to detect when the encoder needs refitting."""
    encoder = FeatureMapper(
        [Chain(CATEGORY_COLUMNS, [EncodeCategories()])], LISTING_KEYS
    )
    output_path = f"{resolve_output_dir(spark, output_dir)}/unseen_values"
    job = UnseenValues(
        spark, output_path, encoder.fit(read_all_listings(spark, data_dir))
    )
    return _run_stream_job(spark, data_dir, job)
