"""Array helpers for the work that tasks do on Arrow batches of texts."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A task works on about this much text at a time, or on one text if that is longer.
SLICE_BYTES = 4 << 20

_BYTES_PER_ROW = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where consecutive runs of these lengths start, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and then where the last one ends."""
    return np.append(np.flatnonzero(is_run_start(values)), len(values))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """``np.unique`` by sorting, which for integers is much faster than its hash table."""
    values = np.sort(values)
    return values[is_run_start(values)]


@dataclass(frozen=True)
class Ragged:
    """Rows of different lengths in one array: row ``i`` is ``values[offsets[i]:offsets[i+1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, rows: Sequence[Sequence[int]], dtype) -> "Ragged":
        return cls(
            np.fromiter(chain.from_iterable(rows), dtype),
            lengths_to_offsets([*map(len, rows)]),
        )

    @classmethod
    def of_arrays(cls, rows: Sequence[np.ndarray]) -> "Ragged":
        return cls(np.concatenate(rows), lengths_to_offsets([*map(len, rows)]))

    @classmethod
    def of_binary(cls, array: pa.Array, dtype=np.uint8) -> "Ragged":
        """A view of the bytes of a string or binary array."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        """Each row's bytes."""
        offsets = self.offsets * self.values.itemsize
        data = np.ascontiguousarray(self.values)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self), dtype=np.int32), self.lengths)

    def ending_in(self, value: int) -> "Ragged":
        """Each row with one more value at its end."""
        values = np.insert(self.values, self.offsets[1:], self.values.dtype.type(value))
        return Ragged(values, self.offsets + np.arange(len(self.offsets)))

    def sums(self, values: np.ndarray, dtype=np.int64) -> np.ndarray:
        """The row sums of an array that is aligned with ``self.values``."""
        totals = np.zeros(len(self), dtype)
        filled = self.lengths > 0
        totals[filled] = np.add.reduceat(values, self.offsets[:-1][filled], dtype=dtype)
        return totals

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in non-empty batches that hold about ``n_bytes`` of one column at most."""
    for batch in batches:
        starts = lengths_to_offsets(
            pc.binary_length(batch[column]).to_numpy() + _BYTES_PER_ROW
        )
        n_slices = starts[-1] // n_bytes + 1
        for start, end in pairwise(
            run_offsets(starts[:-1] * n_slices // max(starts[-1], 1))
        ):
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()
    release_memory()


def release_memory() -> None:
    """Hand freed memory back. Workers are reused, and would each keep the most they ever needed."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Each group's key and its batches, from a stream that is sorted by integer keys."""

    def slices():
        for batch in batches:
            columns = [batch[key].to_numpy() for key in keys]
            borders = sorted_distinct(np.concatenate([*map(run_offsets, columns)]))
            for start, end in pairwise(borders):
                yield tuple(int(key[start]) for key in columns), batch.slice(
                    start, end - start
                )

    for key, group in groupby(slices(), key=lambda pair: pair[0]):
        yield key, (batch for _, batch in group)


@dataclass(frozen=True)
class Words:
    """The words of several texts, as each text's indexes into the distinct words."""

    distinct: pa.Array
    codes: Ragged

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, Ragged(encoded.indices.to_numpy(), offsets))

    def hashed(self) -> Ragged:
        """Each text's words as 64-bit hashes."""
        return Ragged(
            hash_strings(self.distinct)[self.codes.values], self.codes.offsets
        )


def split_words(texts: pa.Array) -> Words:
    """The runs of characters between ASCII white space (space, and tab to carriage return)."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    offsets = lengths_to_offsets(lists.value_lengths().to_numpy())
    filled = pc.binary_length(words).to_numpy() > 0
    if not filled.all():
        words = words.filter(filled)
        offsets = lengths_to_offsets(filled)[offsets]
    return Words.of(words, offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """The 64-bit hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """A permutation of 64-bit values that lets every bit depend on all others."""
    values = values ^ (values >> np.uint64(32))
    for shift in (29, 32):
        values *= _HASH_MULTIPLIER
        values ^= values >> np.uint64(shift)
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` consecutive hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    windows = np.full(n_windows, width, np.uint64)
    for place in range(width):
        windows *= _HASH_MULTIPLIER
        windows += hashes[place : place + n_windows]
    return windows


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Flat arrays as one compressed value, so that they cross a shuffle as a single row.

    Bytes of equal significance are stored together, which suits small or sorted numbers.
    """
    planes = [
        np.ascontiguousarray(a).view(np.uint8).reshape(-1, a.itemsize).T for a in arrays
    ]
    parts = [pa.compress(plane.ravel(), "zstd", asbytes=True) for plane in planes]
    layout = [(ord(a.dtype.char), len(a), len(part)) for a, part in zip(arrays, parts)]
    return b"".join([bytes([len(arrays)]), np.array(layout, "<u4").tobytes(), *parts])


def _interleave_byte_planes(planes: np.ndarray) -> np.ndarray:
    return planes[0] if len(planes) == 1 else np.stack(planes, axis=1).ravel()


def unpack_arrays(packed: bytes) -> list[np.ndarray]:
    """The inverse of ``pack_arrays``."""
    layout = np.frombuffer(packed, "<u4", 3 * packed[0], 1)
    arrays = []
    start = 1 + layout.nbytes
    packed = memoryview(packed)
    for kind, length, n_bytes in layout.reshape(-1, 3).tolist():
        dtype = np.dtype(chr(kind))
        raw = pa.decompress(
            packed[start : start + n_bytes], length * dtype.itemsize, "zstd"
        )
        planes = np.frombuffer(raw, np.uint8).reshape(dtype.itemsize, length)
        arrays.append(_interleave_byte_planes(planes).view(dtype))
        start += n_bytes
    return arrays
