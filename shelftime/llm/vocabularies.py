"""Load public tokenizer files and use them to encode Arrow batches of text.

Tokens in these vocabularies never cross word boundaries. Each worker therefore encodes a distinct
word once and caches the result, which is several times faster than encoding every text in full.
"""

import base64
import os
import re
import threading
from abc import ABC, abstractmethod
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

from shelftime.llm.batches import Ragged, Words, split_words

MEMO_BYTES = 24 << 20

# A worker evicts its cached encoders once no task has requested one for this many seconds.
IDLE_SECONDS = 20

SPACE_MARKER = "▁"

_SPACE = ord(" ")
_WORDS_PER_CALL = 20_000

_idle_timers: list[threading.Timer] = []


class Encoder(ABC):
    """Encodes texts as token ids, caching the most frequently used words up to ``MEMO_BYTES``."""

    def __init__(self, vocab_size: int):
        self.dtype = np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.uint32)

    @abstractmethod
    def split(self, texts: pa.Array) -> Words:
        """Split texts into words at boundaries that no token crosses."""

    @abstractmethod
    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Return the token ids for each word."""

    @abstractmethod
    def is_fallback(self) -> np.ndarray:
        """Return a mask of byte-fallback ids: single bytes of characters that have no token."""

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids for each text, without special tokens. Texts must be non-null."""
        words = self.split(texts)
        ids = self._ids_of(words.distinct.cast(pa.string())).take(words.codes.values)
        ids_by_word = Ragged.of_binary(ids, self.dtype)
        return Ragged(ids_by_word.values, ids_by_word.offsets[words.codes.offsets])

    def _ids_of(self, words: pa.Array) -> pa.Array:
        while self._words.nbytes + self._ids.nbytes > MEMO_BYTES:
            self._forget_least_used()
        # Use the cache as the probe side so the hash table is built on the smaller side.
        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(word_indices >= 0)
        self._uses[hits] += 1
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._remember(words.take(misses))
        return self._ids.take(cache_indices)

    def _remember(self, words: pa.Array) -> None:
        ids = [self._ids]
        for start in range(0, len(words), _WORDS_PER_CALL):
            chunk = (
                words.slice(start, _WORDS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            ids.append(
                Ragged.of_lists(self.encode_words(chunk), self.dtype).to_binary()
            )
        self._words, self._ids = pa.concat_arrays(
            [self._words, words]
        ), pa.concat_arrays(ids)
        self._uses = np.append(self._uses, np.ones(len(words), np.uint32))

    def _forget_least_used(self) -> None:
        keep_indices = np.sort(
            np.argsort(self._uses, kind="stable")[len(self._uses) // 4 + 1 :]
        )
        self._words, self._ids = self._words.take(keep_indices), self._ids.take(
            keep_indices
        )
        self._uses = self._uses[keep_indices]


def _split_into_words(texts: Ragged, is_word_start: np.ndarray) -> Words:
    """Split texts before each byte flagged in ``is_word_start``, preserving all bytes."""
    is_word_start[texts.offsets[:-1][texts.lengths > 0]] = True
    word_offsets = np.append(np.flatnonzero(is_word_start), len(texts.values))
    words = Ragged(texts.values, word_offsets).to_binary()
    return Words.of(words, np.searchsorted(word_offsets, texts.offsets))


class SentencePieceEncoder(Encoder):
    """Encoder for a SentencePiece ``.model``. Words are normalized and keep leading spaces."""

    def __init__(self, content: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = self.library.id_to_piece(list(range(self.library.vocab_size())))
        self.pieces = [piece.replace(SPACE_MARKER, " ") for piece in pieces]
        spans_words = any(" " in piece.lstrip(" ") for piece in self.pieces)
        if spans_words or self.library.normalize("a") != f"{SPACE_MARKER}a":
            raise ValueError(
                "The model must begin each word with a space, and end pieces there."
            )
        super().__init__(len(pieces))

    def split(self, texts):
        normalized = [
            self.library.normalize(text).replace(SPACE_MARKER, " ").encode()
            for text in texts.to_pylist()
        ]
        content = Ragged.of_binary(pa.array(normalized, pa.binary()))
        is_space = content.values == _SPACE
        return _split_into_words(content, is_space & ~np.roll(is_space, 1))

    def encode_words(self, words):
        # SentencePiece restores the leading space, except when the input is empty.
        ids = self.library.encode([word[1:] for word in words], num_threads=1)
        return [
            token_ids or [self.library.piece_to_id(SPACE_MARKER)] for token_ids in ids
        ]

    def is_fallback(self):
        mask = np.zeros(len(self.pieces), bool)
        mask[
            [self.library.piece_to_id(f"<0x{byte:02X}>") for byte in range(128, 256)]
        ] = True
        return mask


class TiktokenEncoder(Encoder):
    """Encoder for a byte-level ``.tiktoken`` rank file. Words keep one leading space, if any."""

    # Pre-tokenization pattern that byte-level vocabularies apply before BPE merges.
    PATTERN = (
        r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    )
    # Longer words are encoded in chunks, since they can cause a stack overflow in tiktoken.
    MAX_WORD_LENGTH = 100_000

    def __init__(self, content: bytes):
        entries = map(bytes.split, content.splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self.library = tiktoken.Encoding(
            "ranks",
            pat_str=self.PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )
        self._never_blank = np.ones(256, bool)
        whitespace = filter(str.isspace, map(chr, range(0x3001)))
        self._never_blank[[char.encode()[0] for char in whitespace]] = False
        super().__init__(self.library.n_vocab)

    def split(self, texts):
        content = Ragged.of_binary(texts)
        is_word_start = np.zeros(len(content.values), bool)
        space_indices = np.flatnonzero(content.values[:-1] == _SPACE)
        is_word_start[space_indices] = self._never_blank[
            content.values[space_indices + 1]
        ]
        return _split_into_words(content, is_word_start)

    def encode_words(self, words):
        encode = self.library.encode_ordinary
        max_len = self.MAX_WORD_LENGTH
        return [
            (
                encode(word)
                if len(word) <= max_len
                else [
                    id_
                    for i in range(0, len(word), max_len)
                    for id_ in encode(word[i : i + max_len])
                ]
            )
            for word in words
        ]

    def is_fallback(self):
        mask = np.zeros(self.library.n_vocab, bool)
        mask[[self._ranks[bytes([byte])] for byte in range(128, 256)]] = True
        return mask


def _build_byte_symbol_map() -> dict[int, int]:
    """Map space and non-printable Latin-1 bytes to U+0100 onwards, as byte-level BPE does."""
    unprintable = [
        byte for byte in range(256) if byte == _SPACE or not chr(byte).isprintable()
    ]
    return {byte: 256 + index for index, byte in enumerate(unprintable)}


class JsonEncoder(Encoder):
    """Encoder for a Hugging Face tokenizers ``.json`` file.

    Models with an end-of-word suffix discard whitespace, so texts are split on it. Other models
    receive whole texts.
    """

    # Fast path: most words are Latin-1 letters plus trailing punctuation. These go straight to the
    # model if probes show the much slower normalizer and pre-tokenizer would only lowercase them.
    _PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")
    _SYMBOLS = _build_byte_symbol_map()

    def __init__(self, content: bytes):
        self.library = tokenizers.Tokenizer.from_buffer(content)
        self.library.no_truncation()
        self.library.no_padding()
        self._model = self.library.model
        self._marks_word_ends = bool(getattr(self._model, "end_of_word_suffix", None))
        letters = "".join(filter(self._PLAIN.fullmatch, map(chr, range(256))))
        self._has_shortcut = all(
            self._by_shortcut(probe) == self._in_full(probe)
            for probe in (letters, "Word.,;:!?", "Été,", "a")
        )
        super().__init__(self.library.get_vocab_size())

    def split(self, texts):
        if self._marks_word_ends:
            return split_words(texts)
        return Words.of(texts, np.arange(len(texts) + 1))

    def encode_words(self, words):
        return [*map(self._by_shortcut if self._has_shortcut else self._in_full, words)]

    def _in_full(self, word: str) -> list[int]:
        return self.library.encode(word, add_special_tokens=False).ids

    def _by_shortcut(self, word: str) -> list[int]:
        match = self._PLAIN.fullmatch(word)
        if not match:
            return self._in_full(word)
        letters, punctuation = match[1].lower(), match[2]
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(self._SYMBOLS)
        tokens = self._model.tokenize(letters) + (
            self._model.tokenize(punctuation) if punctuation else []
        )
        return [token.id for token in tokens]

    def is_fallback(self):
        high_bytes = {chr(byte).translate(self._SYMBOLS) for byte in range(128, 256)}
        suffix = getattr(self._model, "end_of_word_suffix", None) or ""
        tokens = map(self.library.id_to_token, range(self.library.get_vocab_size()))
        return np.array([token.removesuffix(suffix) in high_bytes for token in tokens])


_ENCODERS = {
    ".model": SentencePieceEncoder,
    ".tiktoken": TiktokenEncoder,
    ".json": JsonEncoder,
}


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, serialized with tasks so workers need no local copy."""

    name: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Read a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        if path.suffix not in _ENCODERS:
            raise ValueError(
                f"A vocabulary file ends in one of {sorted(_ENCODERS)}: {name}"
            )
        return cls(path.name, path.read_bytes())

    def encoder(self, kind: type[Encoder] | None = None) -> Encoder:
        """Return the per-process encoder, whose word cache is reused across tasks."""
        _restart_idle_timer()
        return _encoder(kind or _ENCODERS[Path(self.name).suffix], self.content)


@lru_cache(maxsize=2)
def _encoder(kind: type[Encoder], content: bytes) -> Encoder:
    return kind(content)


def _restart_idle_timer() -> None:
    while _idle_timers:
        _idle_timers.pop().cancel()
    timer = threading.Timer(IDLE_SECONDS, _encoder.cache_clear)
    timer.daemon = True
    timer.start()
    _idle_timers.append(timer)
