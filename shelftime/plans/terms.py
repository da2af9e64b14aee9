"""Jobs that count n-grams, build vocabularies, and vectorize text into term flags and weights."""

from pyspark.ml.feature import Normalizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelftime.features import AsText, Chain, Densify, FeatureMapper, VectorizeTerms
from shelftime.features.recipe import build_text_chains
from shelftime.features.terms import NORMS, TermVectors, count_terms
from shelftime.functions.values import as_text
from shelftime.operators.matrices import explode_nonzero_entries
from shelftime.schema import DESCRIPTION, LISTING_KEYS, PHRASE, TAGS
from shelftime.sources.tables import (
    read_all_listings,
    read_stop_words,
    create_small_dataframe,
    repartition_if_few_splits,
)


def description_terms(spark: SparkSession, data_dir: str) -> Column:
    """Extract unstemmed n-grams of one to three words from a listing's description."""
    vectorizer = VectorizeTerms(stop_words=read_stop_words(spark, data_dir).removed)
    return vectorizer.terms(as_text(F.col(DESCRIPTION), StringType()))


def _vectorize_listings(
    spark: SparkSession, data_dir: str, chain: Chain
) -> tuple[DataFrame, TermVectors]:
    listings = repartition_if_few_splits(read_all_listings(spark, data_dir))
    fitted_rows = FeatureMapper([chain], LISTING_KEYS).fit_rows(listings)
    (model,) = fitted_rows.model.fitted(TermVectors).values()
    return fitted_rows.blocks(), model


def _explode_present_terms(
    spark: SparkSession, data_dir: str, column: str
) -> DataFrame:
    chain = build_text_chains(read_stop_words(spark, data_dir))[column]
    vectors, model = _vectorize_listings(spark, data_dir, chain)
    entries = explode_nonzero_entries(vectors, column).withColumnRenamed(
        "feature_index", "term_index"
    )
    return entries.select(
        *LISTING_KEYS, "term_index", model.term_at("term_index").alias("term")
    )


def ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all n-grams of one to three words in the descriptions, with no minimum frequency."""
    listings = repartition_if_few_splits(read_all_listings(spark, data_dir))
    return count_terms(listings, description_terms(spark, data_dir)).selectExpr(
        "term",
        "size(split(term, ' ')) AS n_words",
        "n_occurrences",
        "n_rows AS n_listings",
    )


def top_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text column's top 50 terms by document frequency, indexed in code point order."""
    chains = build_text_chains(read_stop_words(spark, data_dir)).values()
    mapper = FeatureMapper(chains, LISTING_KEYS).fit(
        repartition_if_few_splits(read_all_listings(spark, data_dir))
    )
    rows = (
        (column, term, index, model.rows_with_term[index])
        for column, model in mapper.fitted(TermVectors).items()
        for index, term in enumerate(model.vocabulary)
    )
    schema = "column_name string, term string, term_index int, n_listings long"
    return create_small_dataframe(spark, rows, schema)


def vectorize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return which of the top 50 word n-grams by document frequency occur in each category phrase."""
    return _explode_present_terms(spark, data_dir, PHRASE)


def vectorize_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return which of the top 50 tag n-grams by document frequency occur in each tag list."""
    return _explode_present_terms(spark, data_dir, TAGS)


def vectorize_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return which of the top 50 stemmed n-grams by document frequency occur in each description."""
    return _explode_present_terms(spark, data_dir, DESCRIPTION)


def densify_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term flags of each category phrase in dense format, with explicit zeros."""
    sparse_chain = build_text_chains(read_stop_words(spark, data_dir))[PHRASE]
    dense_df, _ = _vectorize_listings(
        spark, data_dir, Chain(PHRASE, [*sparse_chain.steps, Densify()], "flags")
    )
    return dense_df.selectExpr(
        *LISTING_KEYS,
        "size(flags) AS block_width",
        "array_join(transform(flags, flag -> IF(flag = 0, '0', '1')), ',') AS dense_values",
        "size(array_remove(flags, 0D)) AS n_nonzero",
    )


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raw and normalized TF-IDF weights for the 50 most frequent description terms."""
    stop_words = read_stop_words(spark, data_dir).removed
    vectorizer = VectorizeTerms(stop_words=stop_words, binary=False, use_idf=True)
    vectors, model = _vectorize_listings(
        spark, data_dir, Chain(DESCRIPTION, [AsText(), vectorizer])
    )
    for name, norm_order in NORMS.items():
        vectors = Normalizer(
            p=norm_order, inputCol=DESCRIPTION, outputCol=name
        ).transform(vectors)
    entries = F.arrays_zip(
        F.unwrap_udt(DESCRIPTION)["indices"].alias("index"),
        F.unwrap_udt(DESCRIPTION)["values"].alias("tfidf"),
        *(F.unwrap_udt(name)["values"].alias(f"{name}_weight") for name in NORMS),
    )
    idf = F.get(F.lit(model.idf()).cast("array<double>"), "index")
    return vectors.select(*LISTING_KEYS, F.inline(entries)).select(
        *LISTING_KEYS,
        model.term_at("index").alias("term"),
        F.rint(F.col("tfidf") / idf).cast("long").alias("n_occurrences"),
        "tfidf",
        *(f"{name}_weight" for name in NORMS),
    )
