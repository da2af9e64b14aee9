"""Union and filter train/test splits, sample rows, and assign cross-validation folds."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftime.functions.values import seeded_hash
from shelftime.operators.ordered import (
    CHUNK,
    RangeChunker,
    number_chunked_rows,
    number_rows,
)

SPLIT = "split"
FOLD = "fold"


def union_splits(dfs_by_split: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames by column name, adding each one's name as a ``split`` column.

    Missing columns are filled with nulls.
    """
    tagged_dfs = (
        df.select(F.lit(name).alias(SPLIT), "*") for name, df in dfs_by_split.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)


def add_row_numbers(df: DataFrame, splits: Sequence[str], key: str = "id") -> DataFrame:
    """Add a consecutive, zero-based ``row_no``, ordered by ``splits`` and then by a numeric key."""
    chunker = RangeChunker(df, key)
    split_position = F.array_position(F.lit(list(splits)), F.col(SPLIT))
    global_chunk_id = split_position * len(chunker) + F.col(CHUNK)
    return number_chunked_rows(
        chunker.assign(df).withColumn(CHUNK, global_chunk_id), key
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key is in ``keys_df``, which must contain only the join keys."""
    return df.join(keys_df, keys_df.columns, "left_semi")


def exclude_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key is not in ``keys_df``, the complement of ``filter_by_keys``."""
    return df.join(keys_df, keys_df.columns, "left_anti")


def sample_exactly(
    df: DataFrame, n_rows: int, keys: Sequence[str] = ("id",), seed: int = 0
) -> DataFrame:
    """Sample exactly ``n_rows`` rows uniformly without replacement, or all if there are fewer.

    The sample consists of the rows with the lowest seeded key hashes. A first pass over the keys
    counts the hashes by bit length to find a cutoff that keeps only about twice the sample size.
    These candidates are ranked with a distributed sort, and the first ``n_rows`` are returned.
    """
    if n_rows < 0:
        raise ValueError(f"A sample cannot have {n_rows} rows.")
    key_hash = F.shiftrightunsigned(seeded_hash(seed, F.lit("sample"), *keys), 1)
    counts = sorted(df.groupBy(F.length(F.bin(key_hash))).count().collect())
    cumulative_counts = zip(counts, accumulate(count for _, count in counts))
    cutoff_bits = next(
        (length for (length, _), total in cumulative_counts if total >= n_rows), 63
    )
    candidates_df = df.where(key_hash <= (1 << cutoff_bits) - 1).withColumn(
        "_draw", key_hash
    )
    ranked_df = number_rows(candidates_df, ["_draw", *keys], "_place")
    return ranked_df.where(F.col("_place") < n_rows).drop("_draw", "_place")


def assign_folds(
    df: DataFrame, n_folds: int = 5, keys: Sequence[str] = ("id",), seed: int = 0
) -> DataFrame:
    """Add a ``fold`` column from 0 to ``n_folds - 1`` by hashing the keys, without a shuffle."""
    if n_folds < 2:
        raise ValueError(f"Cross-validation needs at least 2 folds, not {n_folds}.")
    key_hash = seeded_hash(seed, F.lit("fold"), *keys)
    return df.withColumn(FOLD, F.pmod(key_hash, F.lit(n_folds)).cast("int"))
