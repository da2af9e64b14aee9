"""Word, symbol and repetition counts for the base quality checks that precede the other rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelftime.llm.batches import split_words, window_hashes

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 8


def count_repetition(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the following counts for each text:

    - ``n_words`` and ``word_chars``: words, and their total length in code points;
    - ``n_symbols``: characters in ``SYMBOLS``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by any repeated n-gram of ``WINDOW_WORDS`` words.
    """
    words = split_words(texts)
    text_bytes = texts.cast(pa.binary()).to_pylist()
    word_lengths = pc.utf8_length(words.distinct).to_numpy()[words.codes.values]
    counts = {
        "n_words": words.codes.lengths,
        "word_chars": words.codes.sums(word_lengths),
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in text_bytes
        ],
        "n_dup_lines": [*map(_count_duplicate_lines, text_bytes)],
        "n_repeat_words": [*map(_count_repeated_words, words.hashed())],
    }
    return {name: np.asarray(values, np.int64) for name, values in counts.items()}


def _count_duplicate_lines(text: bytes) -> int:
    lines = [*filter(bytes.strip, text.split(b"\n"))]
    return len(lines) - len(set(lines))


def _count_repeated_words(word_hashes: np.ndarray) -> int:
    ngram_hashes = window_hashes(word_hashes, WINDOW_WORDS)
    order = ngram_hashes.argsort()
    duplicate_idx = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    if not len(duplicate_idx):
        return 0
    starts = np.sort(np.concatenate([order[duplicate_idx], order[duplicate_idx + 1]]))
    return WINDOW_WORDS + np.minimum(np.diff(starts), WINDOW_WORDS).sum()
