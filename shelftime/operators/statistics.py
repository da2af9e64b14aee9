"""Per-column summary statistics. Nulls and NaNs are ignored; a column with no values yields None.

Every function summarises all columns of the input DataFrame.
"""

from collections import defaultdict
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from shelftime.functions.sql_text import quote_identifier
from shelftime.operators.columns import melt
from shelftime.operators.ordered import RangeChunker, add_running_sums
from shelftime.storage import materialize

# The rank error of an approximate quantile is at most the row count divided by this value.
QUANTILE_ACCURACY = 2_500


def _nan_to_null(frame: DataFrame) -> DataFrame:
    return frame.selectExpr(
        *(
            (
                f"nanvl({quote_identifier(field.name)}, NULL) AS {quote_identifier(field.name)}"
                if isinstance(field.dataType, (DoubleType, FloatType))
                else quote_identifier(field.name)
            )
            for field in frame.schema
        )
    )


def _aggregate_columns(
    frame: DataFrame, agg_func: Callable[[str], Column]
) -> dict[str, Any]:
    row = (
        _nan_to_null(frame)
        .agg(*(agg_func(quote_identifier(name)) for name in frame.columns))
        .first()
    )
    return dict(zip(frame.columns, row))


def _value_counts(frame: DataFrame) -> DataFrame:
    melted_df = melt(_nan_to_null(frame)).where("value IS NOT NULL")
    return melted_df.groupBy("column_name", "value").agg(F.count("*").alias("n"))


def means(frame: DataFrame) -> dict[str, float | None]:
    """Return the arithmetic mean of each column."""
    return _aggregate_columns(frame, F.avg)


def compute_maxima(frame: DataFrame) -> dict[str, Any]:
    """Return the maximum of each column."""
    return _aggregate_columns(frame, F.max)


def approximate_medians(frame: DataFrame) -> dict[str, float | None]:
    """Estimate the median of each column in a single pass with bounded memory."""
    return _aggregate_columns(
        frame, lambda name: F.percentile_approx(name, 0.5, QUANTILE_ACCURACY)
    )


def compute_medians(frame: DataFrame) -> dict[str, float | None]:
    """Return the exact median of each column, averaging the two middle values for even counts.

    Spark's built-in ``median`` gathers all distinct values in one task. This function instead
    locates the middle values with a distributed running sum of value counts.
    """
    counts = materialize(_value_counts(frame), "value-counts")
    chunked_df = RangeChunker(counts, "value").assign(counts)
    medians_df = (
        add_running_sums(chunked_df, ["column_name"], "value", ["n"])
        .where("2 * n_upto >= n_total AND 2 * (n_upto - n) <= n_total")
        .groupBy("column_name")
        .agg(F.avg("value"))
    )
    return dict.fromkeys(frame.columns) | dict(medians_df.collect())


def compute_modes(frame: DataFrame) -> dict[str, Any]:
    """Return the most frequent value of each column, breaking ties by the lowest value."""
    names_by_type = defaultdict(list)
    for field in frame.schema:
        names_by_type[field.dataType].append(quote_identifier(field.name))
    modes = dict.fromkeys(frame.columns)
    for names in names_by_type.values():
        counts = _value_counts(frame.select(*names))
        modes_df = counts.groupBy("column_name").agg(
            F.expr("min(struct(-n, value)).value")
        )
        modes.update(modes_df.collect())
    return modes
