"""Exact deduplication using cuckoo-filter digest indexes, with matches verified by content.

A text's *content* is its UTF-8 bytes without ASCII whitespace. Deduplication has two stages:

1. Each input task indexes recently seen contents and evicts the oldest to stay within its memory
   budget. Duplicates found here are shuffled without their content, so even a text that makes up a
   third of the corpus is shuffled only about once per task.
2. The remaining contents are sharded by digest, and each shard is indexed in full.
"""

import hashlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from math import inf

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftime.llm.batches import split_batches, iter_sorted_groups
from shelftime.llm.cuckoo import ContentIndex, Entry
from shelftime.llm.documents import (
    MAX_DOC_ID,
    doc_id_sort_key,
    sort_texts_within_partitions,
    select_rows_by_key,
    map_batches,
    text_hash,
    sanitized_text,
)
from shelftime.llm.salting import SaltedGroups
from shelftime.session import get_shuffle_partitions
from shelftime.storage import materialize

# Approximate memory budget per index.
INDEX_BYTES = 32 << 20

WHITE_SPACE = b" \t\n\v\f\r"

_BYTES_PER_ENTRY = 250
_ROW_SCHEMA = "doc_id long, text_hash long, n_code_points int, digest binary"


def sha256(content: bytes) -> bytes:
    """Return the SHA-256 digest of the content. This is the default digest function."""
    return hashlib.sha256(content).digest()


def normalize_contents(texts: pa.Array) -> list[bytes]:
    """Return each text's UTF-8 bytes without ASCII whitespace, for comparison."""
    return [
        text.translate(None, WHITE_SPACE)
        for text in texts.cast(pa.binary()).to_pylist()
    ]


def find_duplicates(
    docs: DataFrame,
    index_bytes: int = INDEX_BYTES,
    digest_of: Callable[[bytes], bytes] = sha256,
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and content ``digest``.

    Each duplicate group keeps the row with the most code points, breaking ties by lowest id with
    nulls last. Exactly one row is kept even if rows are identical. Null, empty and blank texts are
    all equal. Long texts are compared in full. Digests must be at least eight bytes long.
    """
    return _select_canonical_rows(docs, index_bytes, digest_of).drop("text_hash")


def drop_exact_duplicate_rows(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_duplicates`` keeps, with all their columns."""
    return select_rows_by_key(
        docs, _select_canonical_rows(docs, INDEX_BYTES, sha256).where("kept")
    )


def _select_canonical_rows(docs: DataFrame, index_bytes: int, digest_of) -> DataFrame:
    texts = sort_texts_within_partitions(docs).select("doc_id", text_hash(), "text")
    n_bytes = (
        docs.agg(F.sum(F.octet_length(sanitized_text()) + _BYTES_PER_ENTRY)).first()[0]
        or 0
    )
    matched = _match_in_shards(
        _match_in_tasks(texts, index_bytes, digest_of), n_bytes, index_bytes
    )
    rows = materialize(
        matched.withColumn("row", F.monotonically_increasing_id()), "matches"
    )
    join_key = ["digest", "first_in_task"]
    first_ids = (
        rows.dropna(subset="first")
        .groupBy(*join_key)
        .agg(F.min("first").alias("first"))
    )
    groups = SaltedGroups(
        rows.drop("first").join(first_ids, join_key), ["digest", "first"], "row"
    )
    sort_key = F.struct(
        -F.col("n_code_points"), doc_id_sort_key(), "text_hash", "row", "doc_id"
    )
    return groups.with_totals(
        F.min(sort_key).alias("best"), F.count("*").alias("group_size")
    ).select(
        "doc_id",
        "text_hash",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        "digest",
    )


class _FirstSeenIndex:
    """An index from content to its first-seen id, with FIFO eviction beyond ``max_bytes``."""

    def __init__(self, max_bytes: float = inf):
        self._index = ContentIndex()
        self._by_age = deque()
        self._room = max_bytes

    def match(
        self, ids: pa.Array, digests: Iterable[bytes], contents: Iterable[bytes | None]
    ) -> Iterator[tuple[int | None, bytes | None]]:
        """Yield the first-seen id of each row's content, and the content itself if it is new."""
        for doc_id, digest, content in zip(
            ids.fill_null(MAX_DOC_ID).to_pylist(), digests, contents
        ):
            if content is None:
                yield None, None
            elif existing := self._index.find(digest, content):
                yield existing.value, None
            else:
                self._admit(Entry(digest, content, doc_id))
                yield doc_id, content

    def _admit(self, entry: Entry) -> None:
        self._room -= len(entry.content) + _BYTES_PER_ENTRY
        while self._room < 0 and self._by_age:
            oldest = self._by_age.popleft()
            self._index.delete(oldest)
            self._room += len(oldest.content) + _BYTES_PER_ENTRY
        self._index.insert(entry)
        self._by_age.append(entry)


def _match_in_tasks(texts: DataFrame, index_bytes: int, digest_of) -> DataFrame:
    def match_partition(batches):
        seen = _FirstSeenIndex(index_bytes)
        for batch in split_batches(batches):
            ids, hashes, raw_texts = batch.columns
            contents = normalize_contents(raw_texts)
            digests = [*map(digest_of, contents)]
            first_ids, new_contents = zip(*seen.match(ids, digests, contents))
            yield ids, hashes, pc.utf8_length(
                raw_texts
            ), digests, first_ids, new_contents

    return map_batches(
        texts, match_partition, f"{_ROW_SCHEMA}, first_in_task long, content binary"
    )


def _match_in_shards(rows: DataFrame, n_bytes: int, index_bytes: int) -> DataFrame:
    """Add ``first``, a corpus-wide id for the content, to the rows that still have content."""

    def match_partition(batches):
        for _, shard_batches in iter_sorted_groups(batches, "shard"):
            seen = _FirstSeenIndex()
            for batch in shard_batches:
                digests, contents = (
                    batch[name].to_pylist() for name in ("digest", "content")
                )
                first_ids, _ = zip(*seen.match(batch["doc_id"], digests, contents))
                yield *batch.drop_columns(["content", "shard"]).columns, first_ids

    # Known duplicates need no index, so any partition works. Each task handles one shard at a time.
    partition_key = F.xxhash64("digest", F.when(F.isnull("content"), F.col("doc_id")))
    shards_per_task = (
        n_bytes // (get_shuffle_partitions(rows.sparkSession) * index_bytes) + 1
    )
    partitioned = rows.repartition(
        get_shuffle_partitions(rows.sparkSession), partition_key
    )
    partitioned = partitioned.withColumn(
        "shard", F.pmod(partition_key, F.lit(shards_per_task))
    )
    schema = f"{_ROW_SCHEMA}, first_in_task long, first long"
    return map_batches(
        partitioned.sortWithinPartitions("shard"), match_partition, schema
    )
