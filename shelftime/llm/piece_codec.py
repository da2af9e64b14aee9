"""SentencePiece encoding and decoding for byte-pair encoding (BPE) vocabularies.

A word starts as one symbol per character. A priority queue (the agenda) holds every adjacent pair
that forms a piece, ordered by highest score and then leftmost position; the top pair is merged
until the queue is empty. Out-of-vocabulary symbols use byte fallback. Short words are merged in
vectorized batches.

Both operators map Arrow batches without a shuffle and validate each batch against the sentencepiece
library. By default every text is checked; with a higher ``check_every``, a sample of texts and
every newly merged word are. A mismatch fails the job, as will happen with a non-BPE model.
"""

import re
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftime.llm.agendas import AgendaMerger
from shelftime.llm.batches import Ragged, lengths_to_offsets, split_batches
from shelftime.llm.documents import doc_id, select_ids_and_texts, map_batches
from shelftime.llm.vocabularies import SentencePieceEncoder, Vocabulary

CHECK_EVERY = 1

# Words in a length bucket are merged as one batch, if there are enough to offset the overhead.
_LENGTH_BUCKET_BOUNDS = (0, 8, 16, 64)
_MIN_BATCH_SIZE = 100

_UNDECODED_BYTE = re.compile("[\udc80-\udcff]")


class AgendaCodec(SentencePieceEncoder):
    """Implements BPE merging and decoding using the library's pieces, scores and normalization."""

    def __init__(self, content: bytes):
        super().__init__(content)
        library = self.library
        ids = list(range(len(self.pieces)))
        self._is_control = np.array(library.is_control(ids))
        self._id_of = {}
        self._priority = {}
        self._byte_ids = {}
        surfaces = []
        for id_, piece in enumerate(self.pieces):
            if library.is_byte(id_):
                byte = int(piece[1:-1], 16)
                self._byte_ids[byte] = id_
                surfaces.append(bytes([byte]))
            elif library.is_control(id_) or library.is_unknown(id_):
                surfaces.append(library.decode([id_]).encode())
            else:
                self._id_of[piece], self._priority[piece] = id_, -library.get_score(id_)
                surfaces.append(piece.encode())
        self._surfaces = pa.array(surfaces, pa.binary())
        self._agendas = AgendaMerger(self._id_of, self._priority)
        self._checks_words = True

    def encode_words(self, words):
        ids = [None] * len(words)
        in_alphabet = np.fromiter(map(self._agendas.characters.issuperset, words), bool)
        lengths = np.fromiter(map(len, words), int)
        for lower, upper in pairwise(_LENGTH_BUCKET_BOUNDS):
            bucket = np.flatnonzero(
                in_alphabet & (lengths > lower) & (lengths <= upper)
            )
            if len(indices := bucket.tolist()) >= _MIN_BATCH_SIZE:
                merged = self._agendas.merge([words[i] for i in indices])
                values = merged.values.tolist()
                for i, (start, end) in zip(indices, pairwise(merged.offsets.tolist())):
                    ids[i] = values[start:end]
        ids = [
            row or self._ids_of_symbols(self.merge(word))
            for word, row in zip(words, ids)
        ]
        if not self._checks_words:
            return ids
        for word, actual, expected in zip(words, ids, super().encode_words(words)):
            if actual != expected:
                raise ValueError(
                    f"The sentencepiece library encodes {word[:80]!r} differently."
                )
        return ids

    def merge(self, word: str) -> list[str]:
        """Apply BPE merges until no adjacent pair forms a piece, and return the word's symbols."""
        get_priority, size = self._priority.get, len(word)
        # Each symbol is a span of the word. These lists map one boundary to the other, with -1
        # where no symbol starts.
        end_of = [*range(1, size + 1), -1]
        start_of = [*range(-1, size)]
        heap = [
            (priority, start, start + 2)
            for start in range(size - 1)
            if (priority := get_priority(word[start : start + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = end_of[start]
            if end_of[middle] != end:
                continue
            end_of[start], end_of[middle], start_of[end] = end, -1, start
            if (
                start
                and (priority := get_priority(word[start_of[start] : end])) is not None
            ):
                heappush(heap, (priority, start_of[start], end))
            if (
                end < size
                and (priority := get_priority(word[start : end_of[end]])) is not None
            ):
                heappush(heap, (priority, start, end_of[end]))
        return [word[start:end] for start, end in enumerate(end_of) if end > 0]

    def _ids_of_symbols(self, symbols: list[str]) -> list[int]:
        ids = []
        for symbol in symbols:
            if symbol in self._id_of:
                ids.append(self._id_of[symbol])
            elif self._byte_ids:
                ids.extend(self._byte_ids[byte] for byte in symbol.encode())
            elif ids[-1:] != [self.library.unk_id()]:
                ids.append(self.library.unk_id())
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, replacing each invalid UTF-8 byte with U+FFFD."""
        surfaces = self._surfaces.take(ids)
        is_control = self._is_control[ids]
        content = Ragged.of_binary(surfaces)
        # A multi-byte character cannot span a control token.
        runs = np.split(content.values, content.offsets[np.flatnonzero(is_control)])
        text = "".join(map(_decode_bytes, map(np.ndarray.tobytes, runs)))
        has_dummy_prefix = text and self.pieces[ids[is_control.argmin()]].startswith(
            " "
        )
        return text[1:] if has_dummy_prefix else text

    def encode_checked(self, texts: pa.Array, check_every: int) -> Ragged:
        """Encode texts, validating every ``check_every``-th one against the library."""
        # Per-word validation is redundant when every text is validated.
        self._checks_words = check_every > 1
        try:
            ids = self.encode(texts)
        finally:
            self._checks_words = True
        expected = map(self.library.encode, texts[::check_every].to_pylist())
        if any(
            row.tolist() != ref_ids
            for row, ref_ids in zip([*ids][::check_every], expected)
        ):
            raise ValueError("The sentencepiece library encodes a text differently.")
        return ids

    def decode_checked(self, ids: Ragged, check_every: int) -> list[str]:
        """Decode each row, validating every ``check_every``-th one against the library."""
        rows = [*ids]
        texts = [*map(self.decode, rows)]
        expected = [
            self.library.decode(row.tolist()) or "" for row in rows[::check_every]
        ]
        if texts[::check_every] != expected:
            raise ValueError("The sentencepiece library decodes some ids differently.")
        return texts


def _decode_bytes(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _UNDECODED_BYTE.sub("�", content.decode(errors="surrogateescape"))


def encode_documents(
    docs: DataFrame,
    model: Vocabulary,
    add_eos: bool = True,
    with_decoded: bool = False,
    check_every: int = CHECK_EVERY,
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``ids`` and optionally the ``decoded`` text.

    A null or empty text produces only the EOS token. Texts are never truncated. Score ties merge
    leftmost first. Null and duplicate document ids pass through, with one output row per input row.
    """

    def encode(batches):
        codec = model.encoder(AgendaCodec)
        for batch in split_batches(batches):
            ids = codec.encode_checked(batch["text"], check_every)
            ids = ids.ending_in(codec.library.eos_id()) if add_eos else ids
            decoded = [codec.decode_checked(ids, check_every)] if with_decoded else []
            yield batch["doc_id"], ids.to_lists(), *decoded

    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return map_batches(select_ids_and_texts(docs), encode, schema)


def decode_documents(
    encoded: DataFrame, model: Vocabulary, check_every: int = CHECK_EVERY
) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    Null arrays are treated as empty and null elements are skipped. An out-of-vocabulary token id
    raises an error.
    """

    def decode(batches):
        codec = model.encoder(AgendaCodec)
        for batch in batches:
            id_lists = batch["ids"]
            ids = Ragged(
                id_lists.flatten().to_numpy(),
                lengths_to_offsets(id_lists.value_lengths().to_numpy()),
            )
            yield batch["doc_id"], codec.decode_checked(ids, check_every)

    ids = F.coalesce(F.array_compact("ids"), F.array()).cast("array<int>").alias("ids")
    return map_batches(
        encoded.select(doc_id(), ids), decode, "doc_id long, text string"
    )
