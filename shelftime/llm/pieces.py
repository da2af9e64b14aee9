"""Contiguous spans of a document's tokens, used for sequence packing."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelftime.llm.batches import split_batches
from shelftime.llm.vocabularies import Vocabulary


@dataclass(frozen=True, slots=True, eq=False)
class Piece:
    """A span of token ``ids`` at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def __len__(self) -> int:
        return len(self.ids)

    def cut(self, lengths: Iterable[int]) -> Iterator["Piece"]:
        """Split into consecutive pieces of ``lengths``, copying ids so the batch can be freed."""
        offset = 0
        for length in lengths:
            ids = self.ids[offset : offset + length].copy()
            yield Piece(self.doc_id, self.doc_tokens, self.start + offset, ids)
            offset += length


def tokenize_batches(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, eos_id: int
) -> Iterator[Piece]:
    """Tokenize each document into a single piece terminated by ``eos_id``."""
    encoder = vocabulary.encoder()
    for batch in split_batches(batches):
        rows = encoder.encode(batch["text"]).ending_in(eos_id)
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), rows):
            yield Piece(doc_id, len(ids), 0, ids)
