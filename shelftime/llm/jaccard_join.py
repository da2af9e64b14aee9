"""Self-join a corpus on the Jaccard similarity of word shingles, using an LSH forest.

1. Texts with identical shingle sets are deduplicated to a single representative.
2. The forest is split into *subtries* at the shortest prefix that a search can need. A text that
   shares no subtrie with another text has no candidates and is pruned.
3. The remaining texts are grouped into *blocks* of bounded size, keyed by the minimum id in any of
   their subtries. Near-duplicates therefore usually share a block, however many trees match them.
4. In a crowd (a cluster that spans several blocks), two exact bounds resolve most pairs without
   enumerating them; see ``crowds``.
5. All other blocks that share a subtrie are searched pairwise, by a task that receives only the
   colliding texts. It sorts their labels, shortens the prefixes and verifies candidates exactly.

As a result, each pair is verified at most once and candidate pairs are never shuffled.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftime.llm.batches import Ragged, split_batches, iter_sorted_groups
from shelftime.llm.components import connected_components, local_connected_components
from shelftime.llm.crowds import CORE, LONER, UNCROWDED, assign_roles
from shelftime.llm.documents import (
    TEXT_KEY,
    select_ids_and_texts,
    select_rows_by_key,
    map_batches,
    text_hash,
)
from shelftime.llm.lsh_forest import LshForest
from shelftime.llm.salting import SALTS, SaltedGroups
from shelftime.storage import materialize

# Target number of texts per block. Blocks of long texts hold fewer.
TEXTS_PER_BLOCK = 400

_SHINGLES_PER_TEXT = 1000


class JaccardJoin:
    """A similarity self-join of a document table. The constructor eagerly reads and indexes it.

    Comparison ignores case and whitespace type. A text shorter than one shingle is linked only to
    texts with the same words, so all null, empty and blank texts form one class. Long texts are
    compared in full. Documents are linked if their similarity is at or above the threshold.

    Rows with a null id are never linked. Rows that share an id belong to the same class.
    """

    def __init__(
        self,
        docs: DataFrame,
        forest: LshForest = LshForest(),
        block_texts: int = TEXTS_PER_BLOCK,
    ):
        self._docs = docs
        self._forest = forest
        self._block_texts = block_texts
        texts = select_ids_and_texts(docs).select("doc_id", text_hash(), "text")
        self._sketches = materialize(_compute_sketches(texts, forest), "sketches")
        self._copies = SaltedGroups(
            self._sketches.dropna(subset="doc_id"), ["digest"], "doc_id"
        )
        representative = F.min(F.struct(*TEXT_KEY, "n_shingles", "subtries")).alias(
            "first"
        )
        distinct = self._copies.summarize(
            representative, F.count("*").alias("n_copies")
        )
        self._distinct = materialize(
            distinct.select("*", "first.*").drop("first"), "distinct"
        )
        members = _assign_blocks(
            materialize(_assign_home_groups(self._distinct), "homes"), block_texts
        )
        members = texts.dropDuplicates(TEXT_KEY).join(members, TEXT_KEY)
        self._members = materialize(members, "members")

    def classes(self) -> DataFrame:
        """Return one row per document: ``doc_id``, ``class_id``, ``n_links`` and ``copy_of``.

        A class is a connected component of linked documents, identified by its minimum id.
        ``n_links`` counts the other documents that meet the threshold, including duplicates.
        ``copy_of`` is the minimum id with the same shingles, which represents the document in
        ``pairs``.
        """
        return self._classes().drop("text_hash")

    def keep_one_per_class(self) -> DataFrame:
        """Return the document with the minimum id in each class, with all its columns."""
        return select_rows_by_key(
            self._docs, self._classes().where("doc_id <=> class_id")
        )

    def pairs(self) -> DataFrame:
        """Return all links between distinct shingle sets: ``left_id``, ``right_id``, ``similarity``."""

        def list_pairs(texts, pairs, similarities):
            return *np.sort(texts["doc_id"].to_numpy()[pairs], axis=0), similarities

        schema = "left_id long, right_id long, similarity double"
        return self._search(self._members.drop("text"), list_pairs, schema)

    def _classes(self) -> DataFrame:
        schema = "doc_id long, text_hash long, n_near long, least long"
        members = self._with_crowds_divided()
        cores = members.where(F.col("role") == CORE)
        core_links = cores.selectExpr(*TEXT_KEY, "n_at_home - n_copies", "least")
        linked = self._search(members, _summarize_links, schema).union(core_links)
        linked = materialize(linked, "linked")
        components = connected_components(linked.select("doc_id", "least")).toDF(
            "doc_id", "least"
        )
        link_counts = linked.groupBy(*TEXT_KEY).agg(F.sum("n_near").alias("n_near"))
        joined = self._distinct.join(link_counts, TEXT_KEY, "left").join(
            components, "doc_id", "left"
        )
        by_digest = joined.selectExpr(
            "digest",
            SALTS,
            "coalesce(least, doc_id) AS class_id",
            "n_copies - 1 + coalesce(n_near, 0) AS n_links",
            "doc_id AS copy_of",
        )
        rows_with_id = self._copies.attach(by_digest).select(
            *TEXT_KEY, "class_id", "n_links", "copy_of"
        )
        rows_without_id = self._sketches.where("doc_id IS NULL").selectExpr(
            *TEXT_KEY, "0L AS n_links"
        )
        return rows_with_id.unionByName(rows_without_id, allowMissingColumns=True)

    def _with_crowds_divided(self) -> DataFrame:
        """Return the members without their texts, regrouped so that each block has one role."""
        crowd_members = self._members.where("n_blocks > 1")
        other_members = self._members.where("n_blocks = 1").drop("text")
        if crowd_members.count() == 0:
            return other_members
        roles = materialize(assign_roles(crowd_members, self._forest), "roles")
        return materialize(
            other_members.unionByName(_assign_blocks(roles, self._block_texts)),
            "blocks",
        )

    def _search(self, members: DataFrame, result_fn, schema: str) -> DataFrame:
        """Search each candidate block pair and apply ``result_fn`` to the links found."""
        forest = self._forest

        def search_partition(batches):
            results, n_rows = [], 0
            for (low, high), pair_batches in iter_sorted_groups(batches, "low", "high"):
                texts = pa.concat_batches([*pair_batches])
                sides = (
                    np.flatnonzero(texts["block"].to_numpy() == block)
                    for block in (low, high)
                )
                results.append(
                    result_fn(
                        texts, *forest.links(forest.shingles(texts["text"]), *sides)
                    )
                )
                n_rows += len(results[-1][0]) + 1
                if n_rows >= 10_000:
                    yield [*map(np.concatenate, zip(*results))]
                    results, n_rows = [], 0
            if results:
                yield [*map(np.concatenate, zip(*results))]

        candidates = members.join(_meetings(members), "block").where(
            "arrays_overlap(subtries, at)"
        )
        candidates = candidates.join(self._members.select(*TEXT_KEY, "text"), TEXT_KEY)
        pair_key = ("least(block, other) AS low", "greatest(block, other) AS high")
        candidates = candidates.selectExpr(
            *pair_key, "block", *TEXT_KEY, "n_copies", "text"
        )
        candidates = candidates.repartition("low", "high").sortWithinPartitions(
            "low", "high", "block"
        )
        return map_batches(candidates, search_partition, schema)


def _compute_sketches(texts: DataFrame, forest: LshForest) -> DataFrame:
    def sketch_partition(batches):
        for batch in split_batches(batches):
            shingles = forest.shingles(batch["text"])
            digests = [xxhash.xxh3_128_digest(row) for row in shingles]
            offsets = np.arange(len(batch) + 1) * forest.n_trees
            subtries = Ragged(forest.subtries(shingles).ravel(), offsets).to_lists()
            yield batch["doc_id"], batch[
                "text_hash"
            ], digests, shingles.lengths, subtries

    schema = "doc_id long, text_hash long, digest binary, n_shingles long, subtries array<long>"
    return map_batches(texts, sketch_partition, schema)


def _assign_home_groups(distinct_texts: DataFrame) -> DataFrame:
    """Return texts that share a subtrie, with those ``subtries`` and their minimum id as ``home``."""
    leaves = distinct_texts.select("doc_id", F.explode("subtries").alias("subtrie"))
    by_subtrie = SaltedGroups(leaves, ["subtrie"], "doc_id")
    sizes = by_subtrie.summarize(
        F.min("doc_id").alias("head"), F.count("*").alias("n_texts")
    )
    return (
        by_subtrie.attach(sizes.where("n_texts > 1"))
        .groupBy("doc_id")
        .agg(F.min("head").alias("home"), F.collect_set("subtrie").alias("subtries"))
        .join(distinct_texts.select(*TEXT_KEY, "n_copies", "n_shingles"), "doc_id")
        .withColumn("role", F.lit(UNCROWDED))
    )


def _assign_blocks(home_groups: DataFrame, block_texts: int) -> DataFrame:
    """Add each text's ``block``, plus block count, document count and minimum id per home and role."""
    total_weight = F.sum(F.greatest("n_shingles", F.lit(_SHINGLES_PER_TEXT)))
    members = SaltedGroups(home_groups, ["home", "role"], "doc_id").with_totals(
        F.ceil(total_weight / (block_texts * _SHINGLES_PER_TEXT)).alias("n_blocks"),
        F.sum("n_copies").alias("n_at_home"),
        F.min("doc_id").alias("least"),
    )
    block_index = F.pmod(F.hash("doc_id"), F.col("n_blocks"))
    return members.withColumn("block", F.xxhash64("home", "role", block_index))


def _meetings(members: DataFrame) -> DataFrame:
    """Return the candidate block pairs (``block``, ``other``) and their shared subtries (``at``).

    The blocks of a core share one ``party`` key, as do all loner blocks, so they are never paired
    with each other. Every other block has its own key, and is also paired with itself in subtries
    where it has multiple texts.
    """
    party_expr = (
        f"CASE role WHEN {CORE} THEN home WHEN {LONER} THEN 0 ELSE block END AS party"
    )
    leaves = members.selectExpr(
        "explode(subtries) AS subtrie", party_expr, "role", "block"
    )
    subtrie_blocks = leaves.groupBy(*leaves.columns).count()
    other_blocks = subtrie_blocks.drop("count").toDF(
        "subtrie", "other_party", "other_role", "other"
    )
    is_candidate = f"""CASE
        WHEN {LONER} IN (role, other_role) THEN {UNCROWDED} IN (role, other_role)
        ELSE party != other_party OR count > 1 AND role != {CORE} END"""
    return (
        subtrie_blocks.join(other_blocks.drop("other").distinct(), "subtrie")
        .where(is_candidate)
        .join(other_blocks, ["subtrie", "other_party"])
        .groupBy("block", "other")
        .agg(F.collect_list("subtrie").alias("at"))
    )


def _summarize_links(texts: pa.RecordBatch, pairs: np.ndarray, _) -> list[np.ndarray]:
    """Return each linked text's number of linked documents and the minimum id in its component."""
    ids, hashes, n_copies = (texts[name].to_numpy() for name in (*TEXT_KEY, "n_copies"))
    link_counts = np.bincount(
        pairs.ravel(), n_copies[pairs[::-1].ravel()], len(ids)
    ).astype(np.int64)
    sorted_ids, ranks = np.unique(ids, return_inverse=True)
    component_ids = sorted_ids[
        local_connected_components(len(sorted_ids), ranks[pairs])
    ][ranks]
    return [
        column[link_counts > 0] for column in (ids, hashes, link_counts, component_ids)
    ]
