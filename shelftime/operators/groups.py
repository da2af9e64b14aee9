"""Per-group counts and deduplication by version, all using map-side partial aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftime.functions.sql_text import quote_identifier


def count_pairs(df: DataFrame, group_column: str, value_column: str) -> DataFrame:
    """Return ``n_rows`` per (group, value) pair, dropping null groups but keeping null values."""
    grouped = df.where(F.col(quote_identifier(group_column)).isNotNull()).groupBy(
        quote_identifier(group_column), quote_identifier(value_column)
    )
    return grouped.agg(F.count("*").alias("n_rows"))


def count_by_group(
    df: DataFrame, group_column: str, value_column: str | None = None
) -> DataFrame:
    """Return ``n_rows`` per non-null group and, given ``value_column``, its exact ``n_distinct``.

    Null counts as a distinct value. Counting (group, value) pairs first spreads a skewed group
    across the cluster; the second aggregation then shuffles one row per group and task.
    """
    if value_column is None:
        grouped = df.where(F.col(quote_identifier(group_column)).isNotNull()).groupBy(
            quote_identifier(group_column)
        )
        return grouped.agg(F.count("*").alias("n_rows"))
    grouped = count_pairs(df, group_column, value_column).groupBy(
        quote_identifier(group_column)
    )
    return grouped.agg(
        F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_distinct")
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, as ordered by ``version_columns``."""
    value_columns = [quote_identifier(name) for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct(*version_columns)).alias(
        "latest"
    )
    latest_df = df.groupBy(*keys).agg(latest).select(*keys, "latest.*")
    return latest_df.selectExpr(*map(quote_identifier, df.columns))
