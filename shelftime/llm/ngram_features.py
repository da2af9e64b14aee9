"""Hashed binary n-gram features over words and word shapes.

A word's shape encodes its character classes, how it begins and ends, and whether it repeats the
previous word. Shapes let a model detect all-caps text, tables or repetition even in unseen words.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelftime.llm.batches import (
    Ragged,
    Words,
    hash_strings,
    is_run_start,
    mix64,
    sorted_distinct,
    split_words,
    window_hashes,
)

_PUNCTUATION_CLASS = 1
_CHAR_CLASSES = {
    2: string.ascii_lowercase.encode(),
    4: string.ascii_uppercase.encode(),
    8: string.digits.encode(),
    16: bytes(range(128, 256)),
}
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (flag for flag in _CHAR_CLASSES if byte in _CHAR_CLASSES[flag]),
            _PUNCTUATION_CLASS,
        )
        for byte in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class NgramFeatures:
    """Hashes word n-grams into the first ``n_word_slots`` features, shape n-grams into the rest."""

    max_words: int = 2
    max_shapes: int = 3
    n_word_slots: int = 1 << 20
    n_shape_slots: int = 1 << 16

    def __len__(self) -> int:
        return self.n_word_slots + self.n_shape_slots

    def present(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct feature indices of each text."""
        words = split_words(texts)
        word_hashes = hash_strings(pc.utf8_lower(words.distinct))[words.codes.values]
        ngrams = [
            *_slots(word_hashes, self.max_words, 0, self.n_word_slots),
            *_slots(
                _word_shapes(words),
                self.max_shapes,
                self.n_word_slots,
                self.n_shape_slots,
            ),
        ]
        for start, end in pairwise(words.codes.offsets.tolist()):
            text_slots = [
                slots[start : max(end - width + 1, start)] for width, slots in ngrams
            ]
            yield sorted_distinct(np.concatenate(text_slots))


def _slots(symbols: np.ndarray, max_width: int, offset: int, n_slots: int):
    for width in range(1, max_width + 1):
        hashes = mix64(window_hashes(symbols, width)) >> 32
        yield width, (hashes * n_slots >> 32).astype(np.int32) + offset


def _word_shapes(words: Words) -> np.ndarray:
    word_bytes = Ragged.of_binary(words.distinct)
    classes = _BYTE_TO_CHAR_CLASS[word_bytes.values]
    first = word_bytes.offsets[:-1]
    last = word_bytes.offsets[1:] - 1
    end_punct = np.where(
        classes[last] == _PUNCTUATION_CLASS, word_bytes.values[last], 0
    )
    fields = np.column_stack(
        [np.bitwise_or.reduceat(classes, first), classes[first], end_punct]
    )
    starts_run = is_run_start(words.codes.values) | is_run_start(
        words.codes.row_numbers()
    )
    return (fields @ [1 << 24, 1 << 16, 1 << 8]).astype(np.uint64)[
        words.codes.values
    ] + starts_run
