"""A persisted cuckoo filter index of the texts currently present in a changing corpus."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftime.llm.batches import split_batches, iter_sorted_groups
from shelftime.llm.cuckoo import ContentIndex, CuckooFilter, Entry
from shelftime.llm.documents import select_ids_and_texts, map_batches
from shelftime.llm.exact_dedup import normalize_contents, sha256
from shelftime.storage import materialize

SCHEMA = "shard long, slots binary, digest binary, content binary, n_copies long"


@dataclass(frozen=True)
class LiveIndex:
    """A sharded index whose ``table`` has one row per shard filter and one per distinct content.

    Choose ``n_shards`` so that a shard's contents fit in a task's memory. An update writes a new
    table and leaves this one valid, so it is safe to retry. To persist an index, save its table.
    Texts are compared as in ``exact_dedup``, and document ids are ignored.
    """

    table: DataFrame
    n_shards: int

    @classmethod
    def empty(cls, spark: SparkSession, n_shards: int) -> "LiveIndex":
        return cls(spark.createDataFrame([], SCHEMA), n_shards)

    def insert(self, docs: DataFrame) -> "LiveIndex":
        """Return a new index with the copy count incremented for each row's text."""
        return self._update(docs, 1)

    def delete(self, docs: DataFrame) -> "LiveIndex":
        """Return a new index with the copy count decremented for each row's text, if present."""
        return self._update(docs, -1)

    def look_up(self, docs: DataFrame) -> DataFrame:
        """Return ``digest`` and current ``n_copies`` for each distinct text found in the index."""

        def probe_filters(batches):
            for _, shard_batches in iter_sorted_groups(batches, "shard"):
                shard_filter = ()
                for batch in shard_batches:
                    if slots := batch["slots"][0].as_py():
                        shard_filter = CuckooFilter(slots)
                    is_hit = [
                        bool(key) and key in shard_filter
                        for key in batch["digest"].to_pylist()
                    ]
                    yield batch.filter(is_hit).select(["digest", "content"]).columns

        probe_input = self._by_shard(self.table.where("slots IS NOT NULL"), docs, 0)
        candidates = map_batches(
            probe_input, probe_filters, "digest binary, wanted binary"
        )
        verified = candidates.join(self.table, "digest").where("content = wanted")
        return verified.select("digest", "n_copies")

    def _update(self, docs: DataFrame, sign: int) -> "LiveIndex":
        def update_shards(batches):
            for (shard,), shard_batches in iter_sorted_groups(batches, "shard"):
                index = _apply_changes(
                    row for batch in shard_batches for row in batch.to_pylist()
                )
                yield [shard], [bytes(index.filter)], [None], [None], [None]
                for entries in batched(index, 1000):
                    yield [
                        *zip(
                            *(
                                (shard, None, e.digest, e.content, e.value)
                                for e in entries
                            )
                        )
                    ]

        updated = map_batches(
            self._by_shard(self.table, docs, sign), update_shards, SCHEMA
        )
        return LiveIndex(materialize(updated, "live-index"), self.n_shards)

    def _by_shard(self, stored: DataFrame, docs: DataFrame, sign: int) -> DataFrame:
        """Union the stored rows with one ``change`` per distinct text, partitioned by shard.

        Within a shard, the filter sorts first, then the stored entries, then the changes.
        """
        digests = map_batches(
            select_ids_and_texts(docs),
            _compute_digests,
            "digest binary, content binary",
        )
        changes = digests.groupBy("digest", "content").agg(
            (F.count("*") * sign).alias("change")
        )
        changes = changes.withColumn(
            "shard", F.pmod(F.xxhash64("digest"), F.lit(self.n_shards))
        )
        combined = stored.unionByName(changes, allowMissingColumns=True).repartition(
            "shard"
        )
        return combined.sortWithinPartitions(
            "shard", F.isnull("slots"), F.isnotnull("change")
        )


def _compute_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in split_batches(batches):
        contents = normalize_contents(batch["text"])
        yield [*map(sha256, contents)], contents


def _apply_changes(rows: Iterable[dict]) -> ContentIndex:
    slots, stored, changes = None, [], []
    for row in rows:
        if row["slots"]:
            slots = row["slots"]
        elif row["change"] is None:
            stored.append(Entry(row["digest"], row["content"], row["n_copies"]))
        else:
            changes.append(Entry(row["digest"], row["content"], row["change"]))
    index = ContentIndex(slots, stored)
    for change in changes:
        if existing := index.find(change.digest, change.content):
            existing.value += change.value
            if existing.value <= 0:
                index.delete(existing)
        elif change.value > 0:
            index.insert(change)
    return index
