"""Pack documents into fixed-length sequences with Harmonic bin packing (Lee and Lee, 1985).

A piece longer than ``capacity / (k + 1)`` and at most ``capacity / k`` is in size class ``k``, and
a sequence of that class holds exactly ``k`` pieces. The last class takes all shorter pieces, as
many as fit. Only one sequence per class is open at a time, so each task packs its own documents as
it tokenizes them, without a shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame

from shelftime.llm.batches import Ragged
from shelftime.llm.documents import (
    sort_texts_within_partitions,
    map_batches,
    generate_unique_ids,
)
from shelftime.llm.pieces import Piece, tokenize_batches
from shelftime.llm.vocabularies import Vocabulary

SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "size_class int, ids binary"
)

_TOKENS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class HarmonicPacker:
    """A Harmonic bin packer. ``max_slack`` is the fraction of its slot a piece may leave empty.

    A piece that would leave more is split so that its first part exactly fills a slot of the next
    class. With ``max_slack=1``, only documents longer than the capacity are split, at the cost of
    far more padding.
    """

    capacity: int = 4096
    n_classes: int = 16
    max_slack: float = 0.05

    def __post_init__(self):
        if not 1 <= self.n_classes <= self.capacity or not 0 <= self.max_slack <= 1:
            raise ValueError("Need 1 <= n_classes <= capacity and 0 <= max_slack <= 1.")

    def size_class(self, length: int) -> int:
        """Return how many pieces of this length fit in a sequence, capped at ``n_classes``."""
        return min(self.capacity // length, self.n_classes)

    def piece_lengths(self, length: int) -> Iterator[int]:
        """Yield the lengths of the pieces that a document is split into."""
        while length:
            k = self.size_class(length)
            within_slack = k > 0 and length >= (1 - self.max_slack) * (
                self.capacity // k
            )
            piece_length = (
                length
                if within_slack or k == self.n_classes
                else self.capacity // (k + 1)
            )
            yield piece_length
            length -= piece_length

    def pack(self, documents: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Yield each sequence's pieces as soon as the sequence is complete."""
        open_sequences = {k: [] for k in range(1, self.n_classes + 1)}
        last_class_remaining = self.capacity
        for document in documents:
            for piece in document.cut(self.piece_lengths(len(document))):
                k = self.size_class(len(piece))
                if k == self.n_classes:
                    if len(piece) > last_class_remaining:
                        yield open_sequences[k]
                        open_sequences[k], last_class_remaining = [], self.capacity
                    last_class_remaining -= len(piece)
                open_sequences[k].append(piece)
                if len(open_sequences[k]) == k < self.n_classes:
                    yield open_sequences[k]
                    open_sequences[k] = []
        yield from self._share(
            [piece for pieces in open_sequences.values() for piece in pieces]
        )

    def _share(self, remaining_pieces: list[Piece]) -> list[list[Piece]]:
        """Repack the pieces of incomplete sequences using first-fit."""
        sequences = []
        for piece in remaining_pieces:
            candidates = (
                s for s in sequences if sum(map(len, s)) + len(piece) <= self.capacity
            )
            if sequence := next(candidates, None):
                sequence.append(piece)
            else:
                sequences.append([piece])
        return sequences


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    packer: HarmonicPacker = HarmonicPacker(),
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with the columns of ``SCHEMA``.

    Each document's tokens are followed by ``eos_id``, and each token is in exactly one piece. A
    piece holds ``length`` of the document's ``doc_tokens`` tokens, beginning at ``start``, as
    little-endian unsigned 32-bit ``ids``. It is placed at ``offset`` in its sequence. Sequence ids
    are unique but not consecutive.

    A null or empty text produces a single-token piece, and a long text produces many pieces. Pieces
    of the same class are packed in id order. Rows with null or duplicate ids are packed too.
    """

    def pack_partition(batches):
        sequences = zip(
            generate_unique_ids(),
            packer.pack(tokenize_batches(batches, vocabulary, eos_id)),
        )
        for sequence_batch in batched(
            sequences, _TOKENS_PER_BATCH // packer.capacity + 1
        ):
            rows, token_ids = [], []
            for sequence_id, pieces in sequence_batch:
                offset = 0
                for piece in pieces:
                    placement = (sequence_id, offset, packer.size_class(len(piece)))
                    rows.append(
                        (
                            piece.doc_id,
                            piece.start,
                            len(piece),
                            piece.doc_tokens,
                            *placement,
                        )
                    )
                    token_ids.append(piece.ids.astype(np.dtype("<u4")))
                    offset += len(piece)
            yield *zip(*rows), Ragged.of_arrays(token_ids).to_binary()

    return map_batches(sort_texts_within_partitions(docs), pack_partition, SCHEMA)
