"""Filter, deduplicate and pack raw documents into training sequences.

Each stage consumes the output of the previous stage, and all but the last return an unmodified
subset of their input rows. Extra columns pass through, null text is treated as empty, and empty
input produces empty output. This module is part of ``shelftime.llm``.
"""

from pyspark.sql import DataFrame, SparkSession

from shelftime.llm import plans
from shelftime.llm.exact_dedup import drop_exact_duplicate_rows
from shelftime.llm.jaccard_join import JaccardJoin
from shelftime.llm.quality_rules import filter_documents
from shelftime.storage import ScratchTable


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or outside their token fertility range."""
    return filter_documents(docs, plans.default_quality_rules())


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that score below the quality threshold.

    The classifier is trained on the unfiltered labelled documents in ``sf_dir``, because the
    quality rules leave too few examples of some kinds of low-quality text.
    """
    return plans.fit_quality_model(spark, sf_dir).keep_good(docs, plans.MIN_QUALITY)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the longest document, then lowest id."""
    return drop_exact_duplicate_rows(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by shingle similarity and keep the lowest id in each cluster."""
    return JaccardJoin(docs).keep_one_per_class()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and return each segment's position in packed 4,096-token sequences."""
    return plans.pack_for_training(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output to Parquet."""
    docs = plans.read_documents(spark, sf_dir)
    previous_table = None
    for name, stage in STAGES:
        table = ScratchTable(stage(spark, docs, sf_dir), name)
        if previous_table:
            previous_table.discard()
        docs, previous_table = table.read(), table
    return docs
