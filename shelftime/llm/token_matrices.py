"""Write and read a corpus as packed matrices of token ids.

Only documents longer than a row are split. Each task packs its segments with best-fit decreasing
bin packing, ``window_tokens`` at a time, so memory is bounded and no tokens are shuffled.

The output is a Parquet table with one row per matrix row:

============== =====================================================================================
sequence_id    unique, but not consecutive
input_ids      ``capacity`` little-endian unsigned ids of ``id_bytes`` each, padded with ``pad_id``
position_ids   same length and width as ``input_ids``; restarts at 0 for each segment; 0 in padding
id_bytes       2 if all ids and positions fit in 16 bits, else 4
cu_seqlens     cumulative segment lengths starting at 0, as expected by variable-length attention
doc_ids        the document id of each segment
doc_starts     the token offset of each segment within its document
============== =====================================================================================
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftime.llm.batches import Ragged
from shelftime.llm.best_fit import best_fit_decreasing
from shelftime.llm.documents import (
    sort_texts_within_partitions,
    map_batches,
    generate_unique_ids,
)
from shelftime.llm.pieces import Piece, tokenize_batches
from shelftime.llm.vocabularies import Vocabulary
from shelftime.storage import VersionedOutput

SCHEMA = (
    "sequence_id long, input_ids binary, position_ids binary, id_bytes int, "
    "cu_seqlens array<int>, doc_ids array<long>, doc_starts array<long>"
)

_TOKENS_PER_BATCH = 1 << 20
# Rows are unique, so skip dictionary encoding. Small row groups let a loader read a few at a time.
_FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
}


@dataclass(frozen=True)
class MatrixLayout:
    """Sequence packing settings. Documents end with ``end_id`` and rows hold ``capacity`` ids."""

    end_id: int
    pad_id: int = 0
    capacity: int = 4096
    window_tokens: int = 1 << 23

    def __post_init__(self):
        if self.capacity < 1 or self.window_tokens < 1:
            raise ValueError("capacity and window_tokens must be positive.")

    def pack(self, documents: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack documents into rows and yield the segments of each row."""
        for window in self._windows(documents):
            for indices in best_fit_decreasing([*map(len, window)], self.capacity):
                yield [window[index] for index in indices]

    def _windows(self, documents: Iterable[Piece]) -> Iterator[list[Piece]]:
        window, window_size = [], 0
        for document in documents:
            n_full_rows, remainder = divmod(len(document), self.capacity)
            window.extend(
                document.cut(
                    [self.capacity] * n_full_rows + [remainder] * (remainder > 0)
                )
            )
            # Even the shortest segment takes about as much memory as 128 tokens.
            window_size += max(len(document), 128)
            if window_size >= self.window_tokens:
                yield window
                window, window_size = [], 0
        yield window

    def row(self, segments: list[Piece]) -> tuple:
        """Build the column values for one row, excluding ``sequence_id``."""
        dtype = segments[0].ids.dtype if self.capacity <= 1 << 16 else np.dtype("<u4")
        ids = np.full(self.capacity, self.pad_id, dtype)
        positions = np.zeros(self.capacity, dtype)
        cu_seqlens = [*accumulate(map(len, segments), initial=0)]
        for segment, start in zip(segments, cu_seqlens):
            ids[start : start + len(segment)] = segment.ids
            positions[start : start + len(segment)] = np.arange(len(segment))
        doc_columns = [segment.doc_id for segment in segments], [
            segment.start for segment in segments
        ]
        return (
            ids.tobytes(),
            positions.tobytes(),
            dtype.itemsize,
            cu_seqlens,
            *doc_columns,
        )


def pack_matrices(
    docs: DataFrame, vocabulary: Vocabulary, layout: MatrixLayout
) -> DataFrame:
    """Tokenize documents and pack them into matrix rows. Each token is in exactly one segment.

    A null or empty text becomes a single-token segment. A long text fills whole rows, and its
    remainder is packed like any other document. Ties in length are broken by document id. Rows
    with null or duplicate ids are packed too.
    """

    def pack_partition(batches):
        sequences = zip(
            generate_unique_ids(),
            layout.pack(tokenize_batches(batches, vocabulary, layout.end_id)),
        )
        for chunk in batched(sequences, _TOKENS_PER_BATCH // layout.capacity + 1):
            yield [
                *zip(
                    *(
                        (sequence_id, *layout.row(segments))
                        for sequence_id, segments in chunk
                    )
                )
            ]

    return map_batches(sort_texts_within_partitions(docs), pack_partition, SCHEMA)


def write_matrices(df: DataFrame, base_path: str) -> str:
    """Write matrix rows as a new version under ``base_path`` and return that version's path."""
    with VersionedOutput(df.sparkSession, base_path).new() as path:
        df.write.options(**_FILE_OPTIONS).parquet(path)
    return path


def read_matrices(spark: SparkSession, base_path: str) -> DataFrame:
    """Read the latest version of the matrix rows under ``base_path``."""
    return spark.read.schema(SCHEMA).parquet(
        VersionedOutput(spark, base_path).current()
    )


def explode_segments(df: DataFrame) -> DataFrame:
    """Return one row per segment. A document's ``ids``, ordered by ``start``, are its tokens."""
    offset, end = (F.col("cu_seqlens")[F.col("place") + step] for step in (0, 1))
    width = F.col("id_bytes")
    return df.select("*", F.posexplode("doc_ids").alias("place", "doc_id")).select(
        "doc_id",
        F.col("doc_starts")[F.col("place")].alias("start"),
        (end - offset).cast("long").alias("length"),
        "sequence_id",
        offset.cast("long").alias("offset"),
        F.col("input_ids")
        .substr(offset * width + 1, (end - offset) * width)
        .alias("ids"),
    )


def as_matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """Return a zero-copy matrix view of ``input_ids`` or ``position_ids`` for data loaders."""
    dtype = np.dtype(f"<u{batch['id_bytes'][0].as_py()}")
    return Ragged.of_binary(batch[column], dtype).values.reshape(len(batch), -1)
