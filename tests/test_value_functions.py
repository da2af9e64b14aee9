"""Tests for cast, mask, arithmetic and probability functions on hand-picked values."""

import math
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType

from shelftime.functions import probability, sql_text, values
from tests.helpers import evaluate_column_function

NAN = float("nan")


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (BooleanType(), {True: "True", False: "False", None: "nan"}),
        (
            DoubleType(),
            {38.0: "38.0", 38.5: "38.5", 0.0: "0.0", NAN: "nan", None: "nan"},
        ),
        (LongType(), {7: "7", None: "nan"}),
    ],
)
def test_as_text_is_never_null(spark, data_type, expected):
    cast = partial(values.as_text, data_type=data_type)
    assert evaluate_column_function(
        spark, cast, expected, data_type.simpleString()
    ) == list(expected.values())


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            values.to_number,
            {"038": 38.0, " 1e2\n": 100.0, "": None, "1d": None, "NaN": None},
        ),
        (
            values.numeric_parse_status,
            {"-.5": "ok", "": "missing", None: "missing", " ": "bad"},
        ),
        (
            values.keep_if_numeric,
            {"38": "38", "½": "½", "38.5": "", "38\n": "", None: None},
        ),
        (
            partial(values.keep_if_matches, patterns=["L", " "]),
            {"XL": "XL", "xl": None, " ": None},
        ),
        (partial(values.keep_if_matches, patterns=[]), {"XL": None}),
        (
            partial(
                values.replace_values, mapping={"Petit": "S", "S": "36", "?": None}
            ),
            {"Petit": "S", "S": "36", "XS": "XS", "?": None, None: None},
        ),
        (partial(values.replace_values, mapping={}), {"S": "S"}),
    ],
)
def test_string_functions_return_expected_values(spark, function, expected):
    assert evaluate_column_function(spark, function, expected) == list(
        expected.values()
    )


def test_strict_parsing_raises_only_on_malformed_numbers(spark):
    parse_strict = partial(values.to_number, strict=True)
    assert evaluate_column_function(spark, parse_strict, ["38", "", None]) == [
        38.0,
        None,
        None,
    ]
    with pytest.raises(Exception, match="Not a number: '38,5'"):
        evaluate_column_function(spark, parse_strict, ["38", "38,5"])


def test_row_product_skips_missing_factors(spark):
    pairs = [[2.0, 3.0], [2.0, None], [NAN, -4.0], [None, NAN], [0.0, 5.0]]
    products = evaluate_column_function(
        spark, lambda v: values.row_product(v[0], v[1]), pairs, "array<double>"
    )
    assert products == [6.0, 2.0, -4.0, 1.0, 0.0]


def test_log_plus_one_never_returns_nan(spark):
    logs = evaluate_column_function(
        spark, values.log_plus_one, [0.0, math.e - 1, -1.0, -2.0, NAN, None], "double"
    )
    assert logs == [0.0, pytest.approx(1.0), -math.inf, None, None, None]


def test_string_array_literal_preserves_special_characters(spark):
    texts = ["", "l'été", '"a" \\ `b`', "\n\0", "😊", "${spark.app.name}", "été"]
    assert (
        spark.range(1).select(sql_text.string_array_literal(texts)).first()[0] == texts
    )


def test_softmax_is_numerically_stable_and_ties_resolve_to_lowest_class(spark):
    def build_prediction(array):
        margins = probability.array_to_columns(array, 3)
        probabilities = F.array(*probability.softmax(margins))
        return F.struct(probabilities, probability.predict_class(margins))

    margins = [[-1e300, 1e300, 0.0], [0.0, 5.0, 5.0 + 1e-12]]
    (extreme_probs, extreme_class), (tied_probs, tied_class) = evaluate_column_function(
        spark, build_prediction, margins, "array<double>"
    )
    assert (extreme_probs, extreme_class) == ([0.0, 1.0, 0.0], 1)
    assert (sum(tied_probs), tied_class) == (pytest.approx(1.0), 1)


def test_log_loss_is_finite_and_never_negative(spark):
    losses = evaluate_column_function(
        spark, probability.log_loss, [0.7, 0.8, 0.5, 0.0, 1.0], "double"
    )
    assert sum(losses[:3]) / 3 == pytest.approx(0.424322, abs=1e-6)
    assert losses[3] == pytest.approx(15 * math.log(10))
    assert math.copysign(1, losses[4]) == 1
