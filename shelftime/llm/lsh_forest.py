"""An LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005).

In each tree, a text's label is a string of MinHash digits. Two texts with Jaccard similarity ``s``
share a prefix of ``d`` digits with probability ``s ** d``. A tree's sorted labels form an implicit
prefix trie: the texts under any node are contiguous. A search matches full labels first, then
shortens the prefix while a text's estimated recall is below the target.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelftime.llm.batches import (
    Ragged,
    mix64,
    sorted_distinct,
    split_words,
    window_hashes,
)

_SHINGLES_PER_STEP = 512
_WORDS_PER_STEP = 1 << 19


@dataclass(frozen=True)
class LshForest:
    """Links texts whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    ``target_recall`` is the minimum probability of finding a link, even exactly at the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    target_recall: float = 0.99999
    n_trees: int = 32
    max_depth: int = 8

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or self.recall(self.threshold, 1) < self.target_recall
        ):
            raise ValueError("This threshold and recall need more trees.")

    def recall(self, similarity, depth: int):
        """Return the probability that two texts share a ``depth``-digit prefix in any tree."""
        return 1 - (1 - similarity**depth) ** self.n_trees

    @cached_property
    def min_depth(self) -> int:
        """The longest prefix length at which every text is guaranteed the target recall."""
        depths = range(1, self.max_depth + 1)
        return max(
            d for d in depths if self.recall(self.threshold, d) >= self.target_recall
        )

    def shingles(self, texts: pa.Array) -> Ragged:
        """Return each text's distinct lowercase shingles as sorted 64-bit hashes.

        A text shorter than ``shingle_words`` produces a single shingle of all its words.
        """
        rows = split_words(pc.utf8_lower(texts)).hashed()
        hashes = (
            window_hashes(words, min(self.shingle_words, len(words))) for words in rows
        )
        return Ragged.of_arrays([*map(sorted_distinct, hashes)])

    def labels(self, shingles: Ragged, depth: int) -> np.ndarray:
        """Compute the first ``depth`` 16-bit MinHash digits, indexed by digit, tree and text."""
        seeds = np.arange(1, depth * self.n_trees + 1, dtype=np.uint64)
        permutations = mix64(seeds).astype(np.uint32) | 1
        signatures = np.full(
            (len(shingles), len(seeds)), np.iinfo(np.uint32).max, np.uint32
        )
        for row, values in zip(
            signatures, Ragged(mix64(shingles.values).astype("u4"), shingles.offsets)
        ):
            for start in range(0, len(values), _SHINGLES_PER_STEP):
                ranks = values[start : start + _SHINGLES_PER_STEP, None] * permutations
                np.minimum(row, ranks.min(axis=0), out=row)
        return signatures.astype(np.uint16).T.reshape(depth, self.n_trees, -1)

    def subtries(self, shingles: Ragged) -> np.ndarray:
        """Return, for each text and tree, a hash identifying its trie node at ``min_depth``."""
        node_hashes = mix64(np.arange(self.n_trees, dtype=np.uint64))[:, None]
        for digits in self.labels(shingles, self.min_depth):
            node_hashes = mix64(node_hashes + digits)
        return node_hashes.T.astype(np.int64)

    def core(self, shingles: Ragged) -> tuple[int, np.ndarray]:
        """Return a hash of the majority shingle set and a mask of the texts close to that set.

        Jaccard distance is a metric, so any two texts within half the threshold distance of the
        same set are guaranteed to be linked.
        """
        distinct, _, codes, counts = np.unique_all(shingles.values)
        is_majority = 2 * counts > len(shingles)
        overlaps = shingles.sums(is_majority[codes])
        similarities = overlaps / (shingles.lengths + is_majority.sum() - overlaps)
        core_hash = xxhash.xxh3_64_intdigest(distinct[is_majority]) - (1 << 63)
        return core_hash, similarities > (1 + self.threshold) / 2

    def links(
        self, shingles: Ragged, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the linked pairs of text indices with ``left < right``, and their similarities."""
        sizes, n_texts = shingles.lengths, len(shingles)
        smaller, larger = (
            op.outer(sizes[left], sizes[right]) for op in (np.minimum, np.maximum)
        )
        pending = (left[:, None] < right) & (smaller / larger >= self.threshold)
        pairs = np.empty((2, 0), int)
        similarities = np.empty(0)
        if not pending.any():
            return pairs, similarities
        tries = PrefixTries(self.labels(shingles, self.max_depth))
        sets = ShingleSets(shingles)
        for depth in range(self.max_depth, self.min_depth - 1, -1):
            nodes = tries.nodes(depth)
            matched = pending & (nodes[:, left, None] == nodes[:, None, right]).any(
                axis=0
            )
            rows, columns = matched.nonzero()
            candidates = np.stack([left[rows], right[columns]])
            jaccard = sets.similarities(*candidates)
            pairs = np.hstack([pairs, candidates[:, jaccard >= self.threshold]])
            similarities = np.append(similarities, jaccard[jaccard >= self.threshold])

            # Estimate recall by weighting a link found with probability p by 1 / p. Assume each
            # text also has one extra link exactly at the threshold.
            link_weights = np.tile(1 / self.recall(similarities, depth), 2)
            n_found = np.bincount(pairs.ravel(), None, n_texts) + self.recall(
                self.threshold, depth
            )
            n_expected = np.bincount(pairs.ravel(), link_weights, n_texts) + 1
            below_target = n_found / n_expected < self.target_recall
            pending &= ~matched & (below_target[left, None] | below_target[right])
            if not pending.any():
                break
        return pairs, similarities


class PrefixTries:
    """One implicit trie per tree, stored as label ranks and a longest common prefix (LCP) array."""

    def __init__(self, labels: np.ndarray):
        order = np.lexsort(labels[::-1])
        ordered = np.take_along_axis(labels, order[None], axis=2)
        self._shared = np.zeros(order.shape, np.int32)
        self._shared[:, 1:] = (
            (ordered[..., 1:] == ordered[..., :-1]).cumprod(axis=0).sum(axis=0)
        )
        self._places = order.argsort(axis=1)

    def nodes(self, depth: int) -> np.ndarray:
        """Return the node id at ``depth`` for each tree and text."""
        sorted_node_ids = (self._shared < depth).cumsum(axis=1, dtype=np.int32)
        return np.take_along_axis(sorted_node_ids, self._places, axis=1)


class ShingleSets:
    """Shingle sets stored as bitsets, with one bit per shingle that occurs in multiple sets."""

    def __init__(self, shingles: Ragged):
        _, codes, counts = np.unique(
            shingles.values, return_inverse=True, return_counts=True
        )
        is_shared = counts[codes] > 1
        code_to_bit = np.cumsum(counts > 1, dtype=np.uint64)
        rows = shingles.row_numbers()[is_shared]
        bits = code_to_bit[codes[is_shared]]
        self._sizes = shingles.lengths
        self._bits = np.zeros(
            (len(shingles), int(code_to_bit[-1]) // 64 + 1), np.uint64
        )
        np.add.at(self._bits, (rows, bits >> 6), np.uint64(1) << (bits & 63))

    def similarities(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the exact Jaccard similarity of each pair of sets."""
        overlaps = np.zeros(len(left), np.int64)
        step = _WORDS_PER_STEP // self._bits.shape[1] + 1
        for start in range(0, len(left), step):
            chunk = slice(start, start + step)
            intersection = self._bits[left[chunk]] & self._bits[right[chunk]]
            overlaps[chunk] = np.bitwise_count(intersection).sum(axis=1)
        return overlaps / (self._sizes[left] + self._sizes[right] - overlaps)
