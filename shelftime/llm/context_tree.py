"""Contexts of a probabilistic suffix tree, and lookup of each token's state in the tree.

A context is the sequence of tokens immediately before a position in a text. Its parent is its
suffix, the same context without its oldest token, and the root is the empty context. Tokens and
contexts are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from shelftime.llm.batches import Ragged, hash_strings, mix64, split_words

ROOT = 0

# End-of-text token. It also marks the start of a text when it is the oldest token of a context.
BOUNDARY = np.uint64(1)


@dataclass(frozen=True)
class Tokens:
    """A batch of texts split into ASCII-lowercased words, each text ending with ``BOUNDARY``."""

    distinct: np.ndarray
    codes: Ragged

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        words = split_words(pc.ascii_lower(texts))
        token_hashes = np.append(hash_strings(words.distinct), BOUNDARY)
        return cls(token_hashes, words.codes.ending_in(len(token_hashes) - 1))

    @cached_property
    def previous(self) -> np.ndarray:
        """The hash of the preceding token at each position."""
        return self.distinct[np.roll(self.codes.values, 1)]

    def lengthen(self, keys: np.ndarray, positions: np.ndarray, depth: int):
        """Extend the contexts before ``positions`` from ``depth - 1`` to ``depth`` tokens.

        Return the new keys and a mask of the contexts that have not reached the start of the text.
        """
        oldest_tokens = self.previous[positions - depth + 1]
        return mix64(keys) + oldest_tokens, oldest_tokens != BOUNDARY

    def frequent_contexts(self, min_support: float, max_depth: int) -> Iterator[tuple]:
        """Yield the keys, parent keys, depths and counts of the frequent contexts at each depth.

        ``min_support`` is the minimum fraction of all tokens that a context must precede.
        """
        positions = np.arange(len(self.previous))
        parents = np.zeros(len(positions), np.uint64)
        min_count = min_support * len(positions)
        for depth in range(1, max_depth + 1):
            keys, can_extend = self.lengthen(parents, positions, depth)
            codes, distinct = pd.factorize(keys)
            counts = np.bincount(codes)
            parent_keys = np.empty_like(distinct)
            parent_keys[codes] = parents
            frequent = counts >= min_count
            yield distinct[frequent], parent_keys[frequent], np.full(
                frequent.sum(), depth
            ), counts[frequent]
            active = frequent[codes] & can_extend
            positions = positions.compress(active)
            parents = keys.compress(active)


class ContextTree:
    """A tree of contexts, with nodes numbered from the root in order of depth."""

    def __init__(self, keys: np.ndarray, parent_keys: np.ndarray, depths: np.ndarray):
        """Build the tree from arrays sorted by depth, which include every parent but the root."""
        self._keys = pd.Index(np.append(np.uint64(0), keys))
        self.parents = np.append(ROOT, self._keys.get_indexer(parent_keys))
        self.depths = np.append(0, depths)
        # Each node's ancestor at depth 1, which is its most recent token.
        self.branches = np.arange(len(self))
        while (too_deep := self.depths[self.branches] > 1).any():
            self.branches[too_deep] = self.parents[self.branches[too_deep]]

    def __len__(self) -> int:
        return len(self._keys)

    def level(self, depth: int) -> range:
        """Return the range of nodes at the given depth."""
        return range(*self.depths.searchsorted([depth, depth + 1]))

    def nodes_of(self, tokens: np.ndarray) -> np.ndarray:
        """Return the node of each single-token context, or the root if it is not in the tree."""
        return np.maximum(self._keys.get_indexer(tokens), ROOT)

    def descend(self, tokens: Tokens, max_depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the node of the longest matching context for each token.

        Also return the key of the next longer context, or 0 if there is none up to ``max_depth``.
        """
        positions = np.arange(len(tokens.previous))
        unmatched_keys = np.zeros(len(tokens.previous), np.uint64)
        keys = np.zeros(len(positions), np.uint64)
        deepest_nodes = np.full(len(positions), ROOT, np.int32)
        for depth in range(1, max_depth + 1):
            keys, can_extend = tokens.lengthen(keys, positions, depth)
            nodes = self._keys.get_indexer(keys)
            matches = nodes > ROOT
            deepest_nodes[positions.compress(matches)] = nodes.compress(matches)
            unmatched_keys[positions] = keys * ~matches
            positions = positions.compress(matches & can_extend)
            keys = keys.compress(matches & can_extend)
        return deepest_nodes, unmatched_keys
