"""Test how feature vectors are passed to Python workers for binning and scoring."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from shelftime.boosting.examples import TrainingTable
from shelftime.boosting.params import BoostParams
from shelftime.tuning.validation import CrossValidation
from tests.helpers import column, get_physical_plan
from tests.synthetic import LABELS, VALUES, create_examples_df


@pytest.fixture(scope="module")
def vectors(spark):
    def to_vector(i, row):
        sparse = Vectors.sparse(len(row), np.flatnonzero(row), row[row != 0])
        return sparse if i % 3 else Vectors.dense(row)

    rows = [(i, int(LABELS[i]), to_vector(i, row)) for i, row in enumerate(VALUES)]
    return spark.createDataFrame(rows, ["id", "label", "features"]).coalesce(2).cache()


@pytest.mark.parametrize("missing", [0.0, -999.0])
def test_vectors_and_arrays_produce_same_bins(spark, vectors, missing):
    dfs = vectors, create_examples_df(spark)
    actual, expected = (TrainingTable.build(df, missing=missing).bins for df in dfs)
    np.testing.assert_equal(
        (actual.lower, actual.common), (expected.lower, expected.common)
    )


def test_vector_scores_match_array_scores_without_densifying(spark, vectors):
    actual_df, expected_df = (
        CrossValidation(n_folds=2).predict_out_of_fold(df, BoostParams(max_depth=3), 1)
        for df in (vectors, create_examples_df(spark))
    )
    assert "unwrap_udt" in get_physical_plan(
        actual_df
    ) and "UDF(" not in get_physical_plan(actual_df)
    assert column(actual_df, "p0") == column(expected_df, "p0")
