"""Bounded-memory approximations for counts and quantiles that are too costly to compute exactly."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftime.operators.columns import melt
from shelftime.operators.statistics import QUANTILE_ACCURACY

# 2^14 HyperLogLog registers give a standard error of 0.8%. Small sets use a sparse representation.
SKETCH_BITS = 14


def approximate_distinct(column: Column | str) -> Column:
    """Return an aggregate that estimates the distinct count, counting null as a value."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(column), SKETCH_BITS))
    return F.least(estimate, F.count("*"))


def approximate_bin_edges(
    df: DataFrame, n_bins: int, missing_value: float = 0.0
) -> DataFrame:
    """Return ``n_bins - 1`` approximate equal-frequency bin edges for each column."""
    quantiles_sql = ", ".join(f"{i / n_bins!r}D" for i in range(1, n_bins))
    return (
        melt(df, name_column="feature")
        .where(F.col("value") != missing_value)
        .groupBy("feature")
        .agg(
            F.expr(
                f"percentile_approx(value, array({quantiles_sql}), {QUANTILE_ACCURACY}) AS edges"
            ),
            F.expr("count(*) AS n_values"),
        )
        .selectExpr("feature", "posexplode(edges) AS (place, edge)", "n_values")
        .selectExpr("feature", "place + 1 AS edge_no", "edge", "n_values")
    )


def approximate_top_terms(
    df: DataFrame, terms: Column, n_terms: int, error_fraction: float = 0.002
) -> DataFrame:
    """Return the top terms by approximate document frequency, reported as ``n_rows``.

    Each Arrow batch is counted independently and emits its top terms, plus any found in more than
    ``error_fraction`` of its rows. A term is therefore undercounted by at most that fraction of
    the total row count, and the long tail of rare terms is never shuffled.
    """

    def count_frequent_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            term_counts = pc.value_counts(batch.column(0).flatten())
            counts = term_counts.field("counts")
            n_frequent = pc.greater(counts, error_fraction * batch.num_rows).true_count
            top_indices = pc.array_sort_indices(counts, order="descending")[
                : max(n_terms, n_frequent)
            ]
            yield pa.record_batch(
                term_counts.take(top_indices).flatten(), names=["term", "n_rows"]
            )

    return (
        df.select(F.array_distinct(terms).alias("terms"))
        .mapInArrow(count_frequent_terms, "term string, n_rows long")
        .groupBy("term")
        .agg(F.sum("n_rows").alias("n_rows"))
        .orderBy(F.desc("n_rows"), "term")
        .limit(n_terms)
    )
