"""Tests that batched tokenization, n-gram counts and term vectors match native Spark expressions."""

import random

import pyarrow as pa
import pytest
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import functions as F

from shelftime.features import Chain, FeatureMapper, VectorizeTerms
from shelftime.features.terms import count_terms
from shelftime.functions import text
from shelftime.functions.token_batches import (
    count_ngrams,
    tokenize_and_filter,
    term_vectors,
)
from tests.helpers import get_physical_plan


@pytest.fixture(scope="module")
def notes(spark):
    # Randomly generated synthetic text.
    rng = random.Random(0)
    fragments = ["aa", "bb", "de", "x", "é", "_", " ", " ", ",", ",", "\n"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(80)
    ]
    rows = enumerate([*[None] * 7, "", ",", "aa bb,aa,bb", *random_texts])
    return spark.createDataFrame([*rows], "id long, note string").coalesce(1).cache()


@pytest.mark.parametrize("tokenizer", [text.word_tokens, text.comma_tokens])
@pytest.mark.parametrize("runs", [(1, 3, None), (2, 2, {"aa", "bb", ""})])
def test_batched_results_match_spark_expressions(notes, setting, tokenizer, runs):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    tokens = tokenize_and_filter(F.col("note"), tokenizer, ["de"])
    expected = text.remove_stop_words(
        F.coalesce(tokenizer(F.col("note")), F.array()), ["de"]
    )
    terms = text.ngrams(expected, *runs)
    vocabulary = ["", " aa", "aa", "aa bb", "bb aa bb"]
    counts = count_ngrams(notes, tokens, *runs)
    assert sorted(counts.collect()) == sorted(count_terms(notes, terms).collect())

    vectors = term_vectors(tokens, vocabulary, *runs)
    comparison_df = notes.select(terms.alias("terms"), tokens, vectors, expected)
    rows = (
        CountVectorizerModel.from_vocabulary(vocabulary, "terms")
        .transform(comparison_df)
        .collect()
    )
    assert [row[1:3] for row in rows] == [row[3:5] for row in rows]


def test_term_vectors_use_one_arrow_udf_and_no_lambdas(notes):
    plan = get_physical_plan(
        FeatureMapper([Chain("note", [VectorizeTerms()])]).fit(notes).blocks(notes)
    )
    assert "lambdafunction" not in plan and plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "tokenizer", [text.word_tokens, text.comma_tokens, text.space_tokens]
)
def test_joined_and_array_tokens_produce_same_counts_and_vectors(
    notes, setting, tokenizer
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    token_cols = [
        tokenize_and_filter(F.col("note"), tokenizer, ["de"], joined)
        for joined in (True, False)
    ]
    actual, expected = (
        sorted(count_ngrams(notes, tokens, 1, 3).collect()) for tokens in token_cols
    )
    assert actual == expected
    vectors = notes.select(
        *(term_vectors(tokens, ["", "aa", "aa bb"], 1, 3) for tokens in token_cols)
    )
    assert all(actual == expected for actual, expected in vectors.collect())


def test_fit_does_not_store_tokens_as_arrays(notes):
    fitted = FeatureMapper([Chain("note", [VectorizeTerms()])]).fit_rows(notes)
    assert "array" not in fitted._stored.schema.simpleString()


def test_stem_batch_looks_up_each_distinct_token_once():
    # Synthetic inputs with irregular whitespace and invalid UTF-8.
    texts = [
        b"skipped",
        b" Robes\x0b\trobes \xff robes\n",
        None,
        b"",
        b" \r",
        b"\xc3 a\x1cb Robes",
    ]
    unstemmed = frozenset({"once"})
    stem_token = text._get_cached_stemmer(unstemmed)
    actual = text._stem_batch(pa.array(texts)[1:], unstemmed).to_pylist()
    assert stem_token.cache_info().hits == 0
    stems = (None if raw is None else map(stem_token, raw.split()) for raw in texts[1:])
    assert actual == [words and b" ".join(words).decode() for words in stems]
