"""Sharding by vector bin packing, balancing bytes, tokens and rows together.

Documents with identical text form a group, which stays in one shard. In descending size order,
each group is assigned to the shard whose residual capacity has the highest dot product with the
group's demand (Panigrahy et al., 2011). Each dimension is normalised by its corpus total.

The few groups large enough to cause skew are assigned first. The rest are hashed into buckets (the
``lane`` column), and each bucket fills its share of every shard's remaining capacity in parallel.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftime.llm.batches import split_batches, iter_sorted_groups
from shelftime.llm.documents import doc_id_sort_key, select_ids_and_texts, map_batches
from shelftime.llm.salting import SALTS, SaltedGroups
from shelftime.llm.vocabularies import Vocabulary
from shelftime.operators.ordered import CHUNK, add_running_sums
from shelftime.session import get_shuffle_partitions
from shelftime.storage import materialize

DIMENSIONS = ("n_bytes", "n_tokens", "n_rows")

# Approximate number of groups per shard in each hash bucket.
GROUPS_PER_BIN = 512
# Up to this many of the largest groups are assigned on the driver before bucketing.
N_LARGE_GROUPS = 4096


def assign_groups_to_bins(demands: np.ndarray, capacities: np.ndarray) -> np.ndarray:
    """Greedily assign each row of ``demands`` to a bin, in order. Ties go to the first bin."""
    residual = capacities.copy()
    bins = np.empty(len(demands), np.int32)
    for i, demand in enumerate(demands):
        bins[i] = best_bin = (residual @ demand).argmax()
        residual[best_bin] -= demand
    return bins


def shard_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    n_shards: int,
    n_large_groups: int = N_LARGE_GROUPS,
) -> DataFrame:
    """Assign each document a shard and a slot within that shard.

    Returns ``doc_id``, ``n_bytes``, ``n_tokens``, ``text_crc32``, ``shard`` and ``slot`` per row.

    Byte and token counts include one separator, so both are 1 for a null or empty text. Slots are
    contiguous from 0 in each shard, in a deterministic pseudo-random order. A text or group that
    exceeds the target shard size gets its own shard. Groups of equal size are assigned in digest
    order. Rows with a null or duplicate id each get their own slot.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive.")
    sizes_df = materialize(_compute_document_sizes(docs, vocabulary), "sizes")
    by_digest = SaltedGroups(sizes_df, ["digest"], "doc_id")
    sums = (F.sum(name).alias(name) for name in ("n_bytes", "n_tokens"))
    groups_df = materialize(
        by_digest.summarize(*sums, F.count("*").alias("n_rows")), "groups"
    )
    assigned_df = by_digest.attach(_assign_shards(groups_df, n_shards, n_large_groups))
    return _assign_slots(materialize(assigned_df, "shards"))


def _compute_document_sizes(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def count_tokens(batches):
        for batch in split_batches(batches):
            n_tokens = vocabulary.encoder().encode(batch["text"]).lengths + 1
            yield *batch.drop_columns("text").columns, n_tokens

    texts_df = select_ids_and_texts(docs).selectExpr(
        "*",
        "unhex(sha2(text, 256)) AS digest",
        "crc32(text) AS text_crc32",
        "octet_length(text) + 1L AS n_bytes",
    )
    schema = "doc_id long, digest binary, text_crc32 long, n_bytes long, n_tokens long"
    return map_batches(texts_df, count_tokens, schema)


def _assign_shards(
    groups_df: DataFrame, n_shards: int, n_large_groups: int
) -> DataFrame:
    """Assign each group to a shard and return its ``digest``, ``salts`` and ``shard``."""
    n_groups, *totals = groups_df.agg(F.count("*"), *map(F.sum, DIMENSIONS)).first()
    totals = np.array([total or 1 for total in totals], float)
    groups_df = groups_df.withColumn(
        "share",
        F.greatest(*(F.col(name) / total for name, total in zip(DIMENSIONS, totals))),
    )
    largest_first = (F.desc("share"), "digest")

    def compute_demands(table):
        return np.column_stack([table[name].to_numpy() for name in DIMENSIONS]) / totals

    large_groups = (
        groups_df.orderBy(*largest_first).limit(n_large_groups).drop(SALTS).toArrow()
    )
    large_group_shards = assign_groups_to_bins(
        compute_demands(large_groups), np.full((n_shards, len(totals)), 1 / n_shards)
    )
    shard_by_digest = dict(
        zip(large_groups["digest"].to_pylist(), large_group_shards.tolist())
    )
    loads = np.zeros((n_shards, len(totals)))
    np.add.at(loads, large_group_shards, compute_demands(large_groups))
    fill_fractions = np.apply_along_axis(_compute_fill_fractions, 0, loads)

    def assign_bucket_shards(batches):
        for (bucket,), bucket_batches in iter_sorted_groups(batches, "lane"):
            rows = pa.concat_batches([*bucket_batches])
            shards = np.array(
                [shard_by_digest.get(key, -1) for key in rows["digest"].to_pylist()]
            )
            demands = compute_demands(rows)[shards < 0]
            # Rotate the shard order per bucket so that ties do not always go to the first shard.
            shard_order = np.roll(np.arange(n_shards), bucket)
            capacities = fill_fractions[shard_order] * demands.sum(axis=0)
            shards[shards < 0] = shard_order[assign_groups_to_bins(demands, capacities)]
            yield rows["digest"], rows[SALTS], shards

    n_buckets = n_groups // (GROUPS_PER_BIN * n_shards) + 1
    bucketed_df = groups_df.withColumn(
        "lane", F.pmod(F.xxhash64("digest"), F.lit(n_buckets))
    )
    bucketed_df = bucketed_df.repartition("lane").sortWithinPartitions(
        "lane", *largest_first
    )
    return map_batches(
        bucketed_df,
        assign_bucket_shards,
        f"digest binary, {SALTS} array<long>, shard int",
    )


def _compute_fill_fractions(loads: np.ndarray) -> np.ndarray:
    """Return each shard's fraction of one dimension's remaining load, balanced by water-filling."""
    sorted_loads = np.sort(loads)
    target_load = (
        (1 - loads.sum() + sorted_loads.cumsum()) / np.arange(1, len(loads) + 1)
    ).min()
    headroom = np.maximum(target_load - loads, 0)
    return headroom / (headroom.sum() or 1)


def _assign_slots(assigned_df: DataFrame) -> DataFrame:
    sort_hash = F.xxhash64(doc_id_sort_key(), "digest")
    chunk = F.pmod(sort_hash, F.lit(get_shuffle_partitions(assigned_df.sparkSession)))
    chunked_df = assigned_df.withColumns(
        {CHUNK: chunk, "draw": sort_hash, "one": F.lit(1)}
    ).drop("digest")
    numbered_df = add_running_sums(chunked_df, ["shard"], "draw, doc_id", ["one"])
    slot = (F.col("one_upto") - 1).alias("slot")
    return numbered_df.select(
        "doc_id", "n_bytes", "n_tokens", "text_crc32", "shard", slot
    )
