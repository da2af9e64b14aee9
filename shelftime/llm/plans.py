"""Predefined jobs that run each operator with production settings on a Parquet data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftime.llm.exact_dedup import find_duplicates
from shelftime.llm.harmonic_packing import pack_documents
from shelftime.llm.html_text import extract_page_texts
from shelftime.llm.jaccard_join import JaccardJoin
from shelftime.llm.line_dedup import remove_boilerplate
from shelftime.llm.piece_codec import encode_documents
from shelftime.llm.quality_classifier import QualityClassifier, QualityModel
from shelftime.llm.quality_rules import QualityRules, evaluate_documents
from shelftime.llm.sharding import shard_documents
from shelftime.llm.suffix_tree import SuffixTreeLearner
from shelftime.llm.token_matrices import (
    MatrixLayout,
    pack_matrices,
    read_matrices,
    explode_segments,
    write_matrices,
)
from shelftime.llm.vocabularies import Vocabulary
from shelftime.sources.tables import read_table, repartition_if_few_splits
from shelftime.storage import materialize, resolve_output_dir

PIECE_MODEL = "piece_bpe_32k.model"
WORD_MODEL = "word_bpe_49k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

EOS_TOKEN_ID = 2
N_SHARDS = 16
MIN_QUALITY = 0.3

N_FOLDS = 5
CLASSIFIER_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning if needed to use every core."""
    return repartition_if_few_splits(read_table(spark, data_dir, "documents"), "doc_id")


def is_in_fold(fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(fold)


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded text."""
    docs = read_documents(spark, data_dir)
    model = Vocabulary.read(PIECE_MODEL)
    return encode_documents(docs, model, with_decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on ``labels.quality``, excluding its test fold."""
    labels = read_table(spark, data_dir, "labels").where(
        ~is_in_fold(CLASSIFIER_TEST_FOLD)
    )
    return QualityClassifier().fit(read_documents(spark, data_dir), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality and flag those held out from training."""
    scores = fit_quality_model(spark, data_dir).score(read_documents(spark, data_dir))
    return scores.select(
        "doc_id",
        is_in_fold(CLASSIFIER_TEST_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents into 4,096-token sequences, replacing each piece's ids with a checksum."""
    return pack_documents(docs, Vocabulary.read(WORD_MODEL), EOS_TOKEN_ID).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
    )


def harmonic_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the position of each piece."""
    return pack_for_training(read_table(spark, data_dir, "documents"))


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and links at 0.8 Jaccard similarity on five-word shingles."""
    return JaccardJoin(read_documents(spark, data_dir)).classes()


def vector_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document a slot in one of 16 shards balanced by bytes, tokens and rows."""
    docs = read_documents(spark, data_dir)
    vocabulary = Vocabulary.read(MULTILINGUAL_RANKS)
    return shard_documents(docs, vocabulary, N_SHARDS).select(
        "doc_id",
        F.col("n_bytes").alias("size"),
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "n_tokens",
    )


def default_quality_rules() -> QualityRules:
    """Build the default rules with a SentencePiece and a multilingual byte-level vocabulary."""
    return QualityRules(
        [Vocabulary.read(PIECE_MODEL), Vocabulary.read(MULTILINGUAL_RANKS)]
    )


def fertility_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document's repetition and tokenizer fertility, and flag whether it passes."""
    return evaluate_documents(read_documents(spark, data_dir), default_quality_rules())


def site_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's visible text and remove site-wide boilerplate lines."""
    pages = repartition_if_few_splits(read_table(spark, data_dir, "pages"), "page_id")
    return remove_boilerplate(materialize(extract_page_texts(pages), "page-texts"))


def token_matrices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as packed token id matrices, then read back their segments."""
    path = f"{resolve_output_dir(spark, output_dir)}/token_matrices"
    docs = read_table(spark, data_dir, "documents")
    model = Vocabulary.read(PIECE_MODEL)
    write_matrices(pack_matrices(docs, model, MatrixLayout(EOS_TOKEN_ID)), path)
    segments = explode_segments(read_matrices(spark, path))
    return segments.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and flag the document to keep in each group."""
    duplicates = find_duplicates(read_table(spark, data_dir, "documents"))
    return duplicates.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a suffix tree language model on four of the five folds and score all documents."""
    docs = read_documents(spark, data_dir)
    held_out = is_in_fold(LANGUAGE_MODEL_TEST_FOLD)
    model = SuffixTreeLearner().fit(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
