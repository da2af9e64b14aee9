"""Resolve the candidate pairs in large LSH clusters without enumerating them.

A crowd is a very large cluster of texts that collide in the LSH forest. It usually consists of
near-duplicates of one text, or unrelated texts that share a long passage. Each text gets a role:

- *core*: so similar to the crowd's consensus shingles that it must match every text in the core;
- *loner*: has so many unique shingles that it cannot match any text in a crowd;
- *fringe*: neither bound applies, so it needs a pairwise search.

Core and loner texts take linear time. Only the fringe takes quadratic time.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftime.llm.batches import split_batches, iter_sorted_groups
from shelftime.llm.documents import TEXT_KEY, map_batches
from shelftime.llm.lsh_forest import LshForest

UNCROWDED, FRINGE, CORE, LONER = range(4)


def assign_roles(crowd_members: DataFrame, forest: LshForest) -> DataFrame:
    """Assign a ``role`` to each crowd member, dropping its text and block columns.

    Each core becomes its own ``home`` group. Its id is derived from its consensus shingles, so
    blocks with the same consensus shingles contribute to the same core.
    """
    passthrough_schema = crowd_members.select(
        *TEXT_KEY, "n_copies", "n_shingles", "subtries"
    ).schema

    def find_cores(batches):
        for _, block_batches in iter_sorted_groups(batches, "block"):
            rows = pa.concat_batches([*block_batches])
            core_id, in_core = forest.core(forest.shingles(rows["text"]))
            home_ids = np.where(in_core, core_id, rows["home"])
            yield *rows.select(passthrough_schema.names).columns, home_ids, in_core

    blocks = crowd_members.repartition("block").sortWithinPartitions("block")
    texts = map_batches(
        blocks, find_cores, f"{passthrough_schema.toDDL()}, home long, in_core boolean"
    )
    max_similarity = (F.col("n_shingles") - F.col("n_own")) / F.col("n_shingles")
    role = (
        F.when(F.col("in_core"), CORE)
        .when(max_similarity < forest.threshold, LONER)
        .otherwise(FRINGE)
    )
    with_counts = texts.join(
        _count_unique_shingles(crowd_members, forest), TEXT_KEY, "left"
    )
    return with_counts.withColumn("role", role).drop("in_core", "n_own")


def _count_unique_shingles(texts: DataFrame, forest: LshForest) -> DataFrame:
    """Count each text's shingles that appear in no other text, as ``n_own``."""

    def count_batch_shingles(batches):
        for batch in split_batches(batches):
            shingles = forest.shingles(batch["text"])
            distinct, first_indices, _, counts = np.unique_all(shingles.values)
            text_keys = batch.select(TEXT_KEY).take(
                shingles.row_numbers()[first_indices]
            )
            yield distinct.view(np.int64), counts, *text_keys.columns

    schema = "shingle long, n long, doc_id long, text_hash long"
    return (
        map_batches(texts.select(*TEXT_KEY, "text"), count_batch_shingles, schema)
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"), *(F.min(name).alias(name) for name in TEXT_KEY))
        .where("n = 1")
        .groupBy(*TEXT_KEY)
        .agg(F.count("*").alias("n_own"))
    )
