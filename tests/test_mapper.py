"""Tests for the feature mapper and its steps: naming, fitting, reuse and ``pyspark.ml`` support."""

import math
import random
from collections import Counter
from functools import partial

import pandas as pd
import pytest
from pyspark.ml.feature import MaxAbsScaler
from pyspark.sql import functions as F

from shelftime import features
from shelftime.features import Chain, FeatureMapper, FeatureMapperModel, VectorizeTerms
from shelftime.features.recipe import Recipe, StopWords, build_listing_mapper
from shelftime.features.terms import TermVectors
from shelftime.functions import text, values
from shelftime.operators.matrices import feature_names
from shelftime.plans.features import RatioToGroupMean
from shelftime.sources.tables import read_all_listings
from tests.helpers import assert_same_rows, column

SCHEMA = "id long, shop string, size string, note string, price double"


@pytest.fixture(scope="module")
def train(spark):
    rows = [
        (0, "a", "b", "Robe de l'été", 1.0),
        (1, "a", None, "robe robe", 2.0),
        (2, "a", "Z", None, 3.0),
        (3, "b", "10", "v1.2", 10.0),
        (4, None, "9", "", None),
        (5, "a", "b", "été", float("nan")),
    ]
    return spark.createDataFrame(rows, SCHEMA).coalesce(2)


@pytest.fixture(scope="module")
def later(spark):
    rows = [(0, "new", "b", "robe neuve", None), (1, "a", "XXL", "pull", 8.0)]
    return spark.createDataFrame(rows, SCHEMA).coalesce(1)


def test_output_columns_keep_declared_order_and_names(train):
    chains = [
        Chain(["shop", "size"], [features.CountByGroup()]),
        Chain("note", [VectorizeTerms(stop_words=["de", "été"], max_terms=3)]),
        Chain(["shop", "size"], [features.Length()], alias="length"),
        Chain("price", [values.log_plus_one], alias="log_price"),
    ]
    result_df = FeatureMapper(chains).fit(train).transform(train)
    count_cols = ["count_size_by_shop", "distinct_count_size_by_shop"]
    term_cols = ["note_ete", "note_robe", "note_robe ete"]
    assert result_df.columns == [
        "id",
        *count_cols,
        *term_cols,
        "length_shop",
        "length_size",
        "log_price",
    ]
    assert min(result_df.collect()) == (
        0,
        4,
        3,
        1,
        1,
        1,
        1,
        1,
        pytest.approx(math.log(2)),
    )


def test_transform_applies_fitted_state_to_new_data(train, later):
    chains = [
        Chain("shop", [features.CountByGroup()]),
        Chain("size", [features.EncodeCategories()]),
        Chain("price", [features.FillMissing("median")]),
    ]
    mapper = FeatureMapper(chains).fit(train)
    assert column(mapper.transform(train), "size") == [3, 4, 2, 0, 1, 3]
    assert sorted(mapper.transform(later).collect()) == [
        (0, None, 3, 2.5),
        (1, 4, None, 8.0),
    ]


def test_strict_encoding_error_reports_unseen_value(train, later):
    mapper = FeatureMapper(
        [Chain("size", [features.EncodeCategories(strict=True)])]
    ).fit(train)
    assert len(mapper.transform(train).collect()) == 6
    with pytest.raises(Exception, match="never saw 'XXL' in column size"):
        mapper.transform(later).collect()


def test_mismatched_fill_value_type_casts_column_to_string(later):
    chains = [
        Chain("price", [features.FillWith("min")]),
        Chain("shop", [features.FillWith(-999)]),
    ]
    result_df = FeatureMapper(chains).fit(later).transform(later.replace("new", None))
    assert sorted(result_df.collect()) == [(0, "min", "-999"), (1, "8.0", "a")]


def test_saved_mapper_works_without_source_table(spark, train, later, tmp_path):
    source_path = str(tmp_path / "source")
    train.write.parquet(source_path)
    size_mapping = spark.createDataFrame(
        [("b", "40"), ("b", "40"), ("XXL", None)], ["old", "new"]
    )
    parse_number = partial(values.to_number, strict=True)
    chains = [
        Chain(["shop", "size"], [features.CountByGroup()]),
        Chain(["shop", "size"], [features.EncodeCategories()]),
        Chain("size", [features.MapValues(size_mapping), parse_number], "number"),
        Chain(
            "note",
            [text.clean_text, features.Stem(), VectorizeTerms(use_idf=True, norm="l2")],
        ),
        Chain(
            "price", [features.FillMissing("mean"), features.ToVector(), MaxAbsScaler()]
        ),
        Chain(["shop", "price"], [RatioToGroupMean()], "ratio"),
    ]
    mapper = FeatureMapper(chains).fit(spark.read.parquet(source_path))
    expected = sorted(mapper.transform(later).collect())
    mapper.save(str(tmp_path / "mapper"))
    train.limit(0).write.mode("overwrite").parquet(source_path)

    result_df = FeatureMapperModel.load(str(tmp_path / "mapper")).transform(later)
    assert sorted(result_df.collect()) == expected
    assert all("/mapper/" in path for path in result_df.inputFiles())
    assert [(row.number, row.price[0], row.ratio) for row in expected] == [
        (40.0, pytest.approx(0.4), None),
        (None, pytest.approx(0.8), 4.0),
    ]


def test_supports_pandas_udf_as_step(train):
    @F.pandas_udf("string")
    def reverse_text(texts: pd.Series) -> pd.Series:
        return texts.str[::-1]

    result_df = (
        FeatureMapper([Chain("size", [reverse_text])]).fit(train).transform(train)
    )
    assert column(result_df, "size") == ["b", None, "Z", "01", "9", "b"]


def test_invalid_mapper_configuration_raises(spark, train, tmp_path):
    with pytest.raises(ValueError, match="absent: weight"):
        FeatureMapper([Chain("weight")]).fit(train)
    with pytest.raises(ValueError, match="absent: price"):
        FeatureMapper([Chain("price")]).fit(train).transform(train.drop("price"))
    with pytest.raises(ValueError, match="aliases"):
        FeatureMapper([Chain("price"), Chain("price", [F.abs])]).fit(train).transform(
            train
        )
    with pytest.raises(TypeError, match="cannot be saved"):
        FeatureMapper([Chain("price", [lambda x: x])]).fit(train).save(
            str(tmp_path / "mapper")
        )
    with pytest.raises(ValueError, match="Unknown statistic"):
        features.FillMissing("minimum")
    conflicting_df = spark.createDataFrame(
        [("S", "36"), ("S", "38")], "old string, new string"
    )
    with pytest.raises(Exception, match="'S' has several replacements"):
        FeatureMapper([Chain("size", [features.MapValues(conflicting_df)])]).fit(train)


@pytest.mark.parametrize(
    ("settings", "n_words"),
    [
        (VectorizeTerms(max_terms=12), 9),
        (VectorizeTerms(max_terms=12), 40),
        (VectorizeTerms(max_terms=30), 100_000),
        (VectorizeTerms(max_terms=15, binary=False, use_idf=True, norm="l1"), 40),
        (VectorizeTerms(max_terms=5, ngram_range=(2, 3), binary=False), 40),
    ],
    ids=["few words", "pruned", "all tied", "weighted", "phrases only"],
)
def test_term_vectors_match_brute_force(spark, settings, n_words):
    rng = random.Random(n_words)
    documents = [
        ["aa", "bb", "cc"] * rng.randrange(3)
        + [f"w{rng.randrange(n_words)}" for _ in range(rng.randrange(12))]
        for _ in range(60)
    ]
    min_n, max_n = settings.ngram_range
    counts = []
    for words in documents:
        ngrams_by_size = (
            zip(*(words[i:] for i in range(n))) for n in range(min_n, max_n + 1)
        )
        terms = [" ".join(ngram) for ngrams in ngrams_by_size for ngram in ngrams]
        counts.append(Counter(set(terms) if settings.binary else terms))
    totals = sum(counts, Counter())
    ranked_terms = sorted(totals, key=lambda term: (-totals[term], term))
    vocabulary = sorted(ranked_terms[: settings.max_terms])
    idf = {
        term: math.log(61 / (1 + sum(term in c for c in counts))) + 1
        for term in vocabulary
    }
    expected = []
    for doc_id, term_counts in enumerate(counts):
        weights = [
            term_counts[term] * (idf[term] if settings.use_idf else 1.0)
            for term in vocabulary
        ]
        norm = (sum(weights) or 1) if settings.norm else 1
        expected.append((doc_id, *(weight / norm for weight in weights)))

    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(documents)]
    df = spark.createDataFrame(rows, "id long, note string").coalesce(2)
    mapper = FeatureMapper([Chain("note", [settings])]).fit(df)
    assert list(mapper.fitted(TermVectors)["note"].vocabulary) == vocabulary
    assert_same_rows(mapper.transform(df).collect(), expected)


def test_steps_with_empty_fitted_state_produce_no_features(train):
    df = train.selectExpr("id", "price", "'a' AS note", "'https://h/a' AS url")
    chains = [
        Chain("note", [VectorizeTerms()]),
        Chain("url", [features.SplitUrl(), features.EncodeCategories()]),
        Chain("price"),
    ]
    mapper = FeatureMapper(chains).fit(df)
    assert mapper.transform(df).columns == ["id", "price"]
    vectors = column(mapper.assemble(df), "features")
    assert [vector.toArray().tolist() for vector in vectors] == [
        [1],
        [2],
        [3],
        [10],
        [0],
        [0],
    ]


def test_recipe_feature_columns_match_assembled_vector(spark, awkward_dir):
    listings = read_all_listings(spark, awkward_dir)
    mapper = build_listing_mapper(StopWords.french()).fit(listings)
    wide_df = mapper.transform(listings)
    vector_df = mapper.assemble(listings)
    assert wide_df.columns[2:] == feature_names(vector_df)
    assert {f"sous_categorie_1_{tag}" for tag in ("xTM", "xtm", "`x`")} < set(
        wide_df.columns
    )
    assert_same_rows(
        [(*row[:2], *row.features.toArray().tolist()) for row in vector_df.collect()],
        [
            (*row[:2], *(float(value or 0) for value in row[2:]))
            for row in wide_df.collect()
        ],
    )


def test_recipe_fits_on_empty_input(spark, awkward_dir):
    listings = read_all_listings(spark, awkward_dir)
    result_df = (
        build_listing_mapper(StopWords()).fit(listings.limit(0)).transform(listings)
    )
    assert len(result_df.columns) == 2 + 29
    assert result_df.where("marque IS NULL").count() == listings.count()


def test_fit_rows_matches_fit_and_stems_each_text_once(spark, awkward_dir, monkeypatch):
    listings = read_all_listings(spark, awkward_dir)
    mapper = build_listing_mapper(StopWords.french())
    expected = sorted(mapper.fit(listings).assemble(listings).collect())
    n_stemmed = spark.sparkContext.accumulator(0)
    stem_text = text.stem_text

    @F.pandas_udf("string")
    def count_texts(texts: pd.Series) -> pd.Series:
        n_stemmed.add(len(texts))
        return texts

    monkeypatch.setattr(text, "stem_text", lambda *args: count_texts(stem_text(*args)))
    fitted = mapper.fit_rows(listings)
    assert sorted(fitted.assemble().collect()) == expected
    assert n_stemmed.value == len(expected)
    assert sorted(fitted.model.assemble(listings).collect()) == expected


def test_recipe_with_missing_column_raises(spark, awkward_dir):
    mapper = build_listing_mapper(
        StopWords(), recipe=Recipe(number_columns=["prix", "remise"])
    )
    with pytest.raises(ValueError, match="absent: remise"):
        mapper.fit_rows(read_all_listings(spark, awkward_dir))
