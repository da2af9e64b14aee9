"""Tokenisation, length features, normalisation and stemming for listing text."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelftime.features import Chain, Length
from shelftime.functions import text
from shelftime.functions.sql_text import is_in_sql, let, apply_higher_order_function
from shelftime.functions.values import as_text
from shelftime.operators.columns import melt
from shelftime.plans.common import fit_on_train_and_transform
from shelftime.schema import DESCRIPTION, LISTING_KEYS, PHRASE, PRODUCT, TAGS
from shelftime.sources.tables import (
    read_all_listings,
    read_stop_words,
    read_table,
    repartition_if_few_splits,
)

# Whitespace (None), a literal comma, and a regex for the delimiters in category phrases.
SEPARATORS = {PRODUCT: None, TAGS: ",", PHRASE: " *[-/&] *"}


def _explode_tokens(spark: SparkSession, data_dir: str, tokens: Column) -> DataFrame:
    listings = read_table(spark, data_dir, "listings_train")
    return listings.select("id", F.posexplode(tokens).alias("token_no", "token"))


def tokenize_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each description on runs of whitespace."""
    return _explode_tokens(spark, data_dir, text.space_tokens(F.col(DESCRIPTION)))


def tokenize_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each tag list on commas, keeping spaces and empty tags."""
    return _explode_tokens(spark, data_dir, text.comma_tokens(F.col(TAGS)))


def tokenize_underscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split image URLs on underscores, keeping empty tokens."""
    return _explode_tokens(spark, data_dir, text.underscore_tokens(F.col("url_image")))


def tokenize_dot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split image URLs on dots to extract host labels and file extensions."""
    return _explode_tokens(spark, data_dir, text.dot_tokens(F.col("url_image")))


def split_by_separator(
    spark: SparkSession,
    data_dir: str,
    *,
    separators: Mapping[str, str | None] = SEPARATORS,
) -> DataFrame:
    """Split several columns in one scan, each on its own separator; see ``split_text``."""
    token_arrays = (
        text.split_text(F.col(name), separators[name]).alias(name)
        for name in separators
    )
    melted = melt(
        read_table(spark, data_dir, "listings_train").select("id", *token_arrays),
        ["id"],
    )
    return melted.selectExpr(
        "id", "column_name", "posexplode(value) AS (token_no, token)"
    )


def string_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length of product names and descriptions in bytes and characters."""
    chains = (
        Chain(column, [Length(in_bytes=unit == "bytes")], alias=f"{prefix}_{unit}")
        for prefix, column in (("name", PRODUCT), ("text", DESCRIPTION))
        for unit in ("bytes", "chars")
    )
    return fit_on_train_and_transform(spark, data_dir, "train", *chains)


def token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each description and the tags on each listing."""
    word_count = Chain(DESCRIPTION, [text.space_tokens, Length()], alias="n_words")
    tag_count = Chain(TAGS, [text.comma_tokens, Length()], alias="n_tags")
    return fit_on_train_and_transform(spark, data_dir, "train", word_count, tag_count)


def lowercase_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase names, brands and descriptions for case-insensitive matching."""
    chain = Chain([PRODUCT, "marque", DESCRIPTION], [text.lowercase])
    return fit_on_train_and_transform(spark, data_dir, "train", chain)


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise descriptions to ASCII, removing accents and punctuation."""
    cleaned = text.clean_text(F.col(DESCRIPTION))
    return read_table(spark, data_dir, "listings_train").select(
        "id", cleaned.alias("cleaned")
    )


def normalize_raw_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise binary descriptions, dropping only invalid UTF-8 bytes when decoding."""
    return read_table(spark, data_dir, "description_bytes").select(
        "blob_id",
        F.is_valid_utf8(F.col("raw_bytes").cast("string")).alias("is_valid"),
        text.clean_text(F.col("raw_bytes")).alias("cleaned"),
    )


def stem_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and stem each description, leaving stop words unstemmed."""
    cleaned = text.clean_text(as_text(F.col(DESCRIPTION), StringType()))
    stemmed = text.stem_text(cleaned, read_stop_words(spark, data_dir).unstemmed)
    return (
        repartition_if_few_splits(read_all_listings(spark, data_dir))
        .select(*LISTING_KEYS, stemmed.alias("stemmed"))
        .withColumn("n_tokens", F.array_size(text.space_tokens(F.col("stemmed"))))
    )


def stem_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stem and frequency of each word in the descriptions, preserving accents.

    Words are aggregated first, so each distinct word is stemmed only once.
    """
    words = text.letter_tokens(text.compose_lowercase(F.col(DESCRIPTION)))
    stem = text.stem_text(F.col("word"), read_stop_words(spark, data_dir).unstemmed)
    return (
        repartition_if_few_splits(read_all_listings(spark, data_dir))
        .select(F.explode(words).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n_occurrences"))
        .select("word", stem.alias("stem"), "n_occurrences")
    )


def stem_raw_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stem descriptions without cleaning them first, so accented suffixes are recognised.

    Punctuation and elided articles become separate tokens. Null descriptions stay null.
    """
    joined = F.array_join(text.prose_tokens(F.col(DESCRIPTION)), " ")
    stemmed = text.stem_text(joined, read_stop_words(spark, data_dir).unstemmed)
    n_sentences = F.array_size(text.split_sentences(F.col(DESCRIPTION)))
    return (
        repartition_if_few_splits(read_all_listings(spark, data_dir))
        .select(
            *LISTING_KEYS, stemmed.alias("stemmed"), n_sentences.alias("n_sentences")
        )
        .withColumn("n_tokens", F.array_size(text.space_tokens(F.col("stemmed"))))
    )


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise normalised category phrases, flagging stop words and indexing the other tokens."""
    is_stop = is_in_sql("token", read_stop_words(spark, data_dir).removed)
    words = text.word_tokens(text.fold_text(as_text(F.col(PHRASE), StringType())))
    fields = f"i AS token_no, token AS token, {is_stop} AS is_stop"
    token_structs = apply_higher_order_function(
        "transform", words, f"(token, i) -> struct({fields})"
    )
    # Move stop words to the end so the array position gives kept_no without a window function.
    stop_words_last = (
        "concat(filter(words, w -> NOT w.is_stop), filter(words, w -> w.is_stop))"
    )
    return (
        read_table(spark, data_dir, "listings_train")
        .select(
            "id",
            F.posexplode(let("words", token_structs, stop_words_last)).alias(
                "place", "word"
            ),
        )
        .selectExpr("id", "word.*", "IF(word.is_stop, NULL, place) AS kept_no")
    )
