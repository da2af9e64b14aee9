"""Tests for the labelled listing features used by training-only jobs."""

from shelftime.plans.features import (
    featurize_listings,
    labelled_examples,
    labelled_matrix,
)
from shelftime.workflow import filter_labelled_rows
from tests.helpers import get_physical_plan


def test_examples_match_labelled_matrix_rows_and_push_down_train_filter(
    spark, awkward_dir
):
    fitted = featurize_listings(spark, awkward_dir)
    examples = labelled_examples(spark, awkward_dir, fitted)
    expected = filter_labelled_rows(
        labelled_matrix(spark, awkward_dir, fitted)
    ).collect()
    assert "EqualTo(split,train)" in get_physical_plan(examples)
    assert expected and sorted(examples.collect()) == sorted(expected)
