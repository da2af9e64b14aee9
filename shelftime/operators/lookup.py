"""Lookup joins that handle skewed keys and lookup tables of any size.

A lookup table has its join key as the first column, one row per key, and no column names in
common with the input DataFrame. ``row_keys`` are the columns that uniquely identify an input row.
Every lookup is a left join that returns each input row exactly once, with nulls for unmatched keys.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from shelftime.functions.sql_text import quote_identifier, without_codegen
from shelftime.session import get_shuffle_partitions

BROADCAST_LIMIT_KEY = "spark.shelftime.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

# Salt this many of the most frequent keys, so each unsalted key has under 0.1% of the rows.
N_HOT_KEYS = 1000
MAX_SALTS = 1024

IS_MEMBER = "is_member"

_BYTES_PER_FIELD = 24

# Whole-stage codegen fuses adjacent joins into one method, and the JVM's JIT limit is 8 KB.
_JOINS_PER_METHOD = 6


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a lookup table that can be broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_BYTES)))


def estimate_table_bytes(lookup_df: DataFrame) -> Column:
    """Return an aggregate that estimates hash join memory for a table with a flat schema."""
    length_exprs = [
        f"coalesce(octet_length({quote_identifier(field.name)}), 0)"
        for field in lookup_df.schema
        if isinstance(field.dataType, (StringType, BinaryType))
    ]
    row_bytes_sql = " + ".join(
        [f"{_BYTES_PER_FIELD * len(lookup_df.columns)}L", *length_exprs]
    )
    return F.expr(f"coalesce(sum({row_bytes_sql}), 0L)")


def look_up(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    n_bytes: int,
    row_keys: Sequence[str],
) -> DataFrame:
    """Add the lookup values via a broadcast or salted join, based on the table size ``n_bytes``."""
    if n_bytes > get_broadcast_limit(df.sparkSession):
        return _salted_join(df, key, lookup_df, row_keys)
    lookup_key = lookup_df.columns[0]
    return df.join(F.broadcast(lookup_df), key == F.col(lookup_key), "left").drop(
        lookup_key
    )


def add_membership_flag(
    df: DataFrame, column: str, members: DataFrame, row_keys: Sequence[str]
) -> DataFrame:
    """Add ``is_member``, true when the column's value is in the single-column ``members`` table.

    Use this instead of a semi or anti join when the join key may be skewed.
    """
    lookup_df = members.toDF("_member").withColumn(IS_MEMBER, F.lit(True))
    n_bytes = lookup_df.agg(estimate_table_bytes(lookup_df)).first()[0]
    return look_up(df, F.col(column), lookup_df, n_bytes, row_keys).fillna(
        False, [IS_MEMBER]
    )


def broadcast_lookup(
    df: DataFrame, keys: Mapping[str, Column], lookup_df: DataFrame
) -> DataFrame:
    """Look up each expression in ``keys`` and add the result as a column with that key's name.

    The lookup table must have one value column and fit within the broadcast limit. All joins
    reuse the same broadcast.
    """
    df = df.withColumns({f"{name}_wanted": key for name, key in keys.items()})
    broadcast_df = F.broadcast(lookup_df)
    for join_number, name in enumerate(keys, start=1):
        left_key = f"{name}_wanted"
        if join_number % _JOINS_PER_METHOD == 0:
            left_key = without_codegen(left_key)
        join_condition = F.expr(f"{left_key} = {name}_found")
        df = df.join(broadcast_df.toDF(f"{name}_found", name), join_condition, "left")
    return df.drop(
        *(f"{name}_{suffix}" for name in keys for suffix in ("wanted", "found"))
    )


def shuffle_lookup(
    df: DataFrame,
    keys: Mapping[str, Column],
    lookup_df: DataFrame,
    row_keys: Sequence[str],
    source: DataFrame,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Look up keys like ``broadcast_lookup`` in a table of any size, shuffling full rows only once.

    With multiple keys, only the keys are joined to the lookup table, and the values are joined
    back on a 128-bit row fingerprint. The keys are read from ``source``, the input DataFrame
    before any joins that the keys do not depend on.

    A streaming DataFrame cannot be scanned twice, so it is joined once per key. It cannot be
    counted either, so the hot keys to salt come from ``key_counts``, a table of keys and their
    ``count``.
    """
    if len(keys) < 2 or df.isStreaming:
        hot_hashes = (
            _most_frequent(key_counts)
            if keys and key_counts and df.isStreaming
            else None
        )
        for name, key in keys.items():
            if not df.isStreaming:
                join_key = key.cast(lookup_df.schema[0].dataType).alias("_key")
                hot_hashes = _find_hot_key_hashes(source.select(join_key))
            df = _salted_join(
                df, key, lookup_df.toDF("_key", name), row_keys, hot_hashes
            )
        return df
    fingerprint = {
        f"_print_{seed}": F.xxhash64(F.lit(seed), *row_keys, *keys.values())
        for seed in range(2)
    }
    keys_df = source.withColumns(fingerprint).select(
        *fingerprint, F.posexplode(F.array(*keys.values())).alias("place", "cell")
    )
    joined_df = _salted_join(
        keys_df, F.col("cell"), lookup_df.toDF("_key", "value"), list(fingerprint)
    )
    pivot_exprs = (
        f"max(value) FILTER (WHERE place = {i}) AS {name}"
        for i, name in enumerate(keys)
    )
    pivoted_df = joined_df.groupBy(*fingerprint).agg(*map(F.expr, pivot_exprs))
    return (
        df.withColumns(fingerprint)
        .join(pivoted_df, list(fingerprint), "left")
        .drop(*fingerprint)
    )


def _salted_join(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    row_keys: Sequence[str],
    hot_hashes: Sequence[int] | None = None,
) -> DataFrame:
    """Left join with salting to spread hot keys and null keys across shuffle partitions.

    The salt is derived from ``row_keys``, so partitioning is deterministic across task retries.
    Lookup rows for salted keys are replicated once per salt value.
    """
    left = df.withColumn("_key", key.cast(lookup_df.schema[0].dataType))
    n_salts = min(MAX_SALTS, 4 * get_shuffle_partitions(df.sparkSession))
    if hot_hashes is None:
        hot_hashes = _find_hot_key_hashes(left)
    hot_hashes_sql = ", ".join(f"{key_hash}L" for key_hash in hot_hashes) or "NULL"
    n_salts_sql = (
        f"IF(_key IS NULL OR xxhash64(_key) IN ({hot_hashes_sql}), {n_salts}, 1)"
    )
    left = left.withColumn("_salt", F.pmod(F.hash(*row_keys), F.expr(n_salts_sql)))
    right = lookup_df.withColumnRenamed(lookup_df.columns[0], "_key")
    right = right.selectExpr("*", f"explode(sequence(0, {n_salts_sql} - 1)) AS _salt")
    # Sort by hash first: Spark compares full keys when 8-byte sort prefixes tie, as all URLs do.
    left, right = (
        side.withColumn("_key_hash", F.xxhash64("_key")) for side in (left, right)
    )
    join_keys = ["_key_hash", "_key", "_salt"]
    return left.join(right.hint("merge"), join_keys, "left").drop(*join_keys)


def _most_frequent(key_counts: DataFrame) -> list[int]:
    top_keys = (
        key_counts.toDF("key", "count").orderBy(F.desc("count")).limit(N_HOT_KEYS)
    )
    return [key_hash for (key_hash,) in top_keys.select(F.xxhash64("key")).collect()]


def _find_hot_key_hashes(df: DataFrame) -> list[int]:
    """Return hot key hashes from the current data, since a key unseen during fit may be hot."""
    if df.isStreaming:
        return []
    counts = df.groupBy(F.xxhash64("_key")).count().where("count > 1")
    return [
        key_hash
        for key_hash, _ in counts.orderBy(F.desc("count")).limit(N_HOT_KEYS).collect()
    ]
