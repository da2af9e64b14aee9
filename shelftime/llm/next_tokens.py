"""Next-token counts per context, sharded by token, and their smoothing.

A token's counts for a context and all of its suffixes are colocated in one shard, so the token's
smoothed probability can be computed from that shard alone.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from shelftime.llm.batches import pack_arrays, run_offsets, unpack_arrays
from shelftime.llm.context_tree import ROOT, ContextTree


@dataclass(frozen=True, eq=False)
class ShardRouter:
    """Routes each (token, state) pair to a shard.

    To limit skew, a hot token is salted across several shards by the state's most recent token.
    ``n_parts`` holds the number of shards per token, indexed by the token's own node.
    """

    tree: ContextTree
    n_shards: int
    n_parts: np.ndarray

    def parcels(
        self, tokens: np.ndarray, codes: np.ndarray, states: np.ndarray
    ) -> Iterator[tuple]:
        """Yield each shard's id, its distinct (``tokens[codes]``, state) pairs and their counts.

        The pairs are encoded as three arrays: tokens, number of states per token, and states.
        """
        n_parts = self.n_parts[self.tree.nodes_of(tokens)]
        base_shards = (tokens % np.uint64(self.n_shards)).astype(np.int64)
        keys, counts = np.unique(
            codes.astype(np.int64) << 32 | states, return_counts=True
        )
        codes, states = keys >> 32, keys.astype(np.int32)
        shards = (
            base_shards[codes] + self.tree.branches[states] % n_parts[codes]
        ) % self.n_shards
        shards = shards.astype(np.min_scalar_type(self.n_shards))
        order = shards.argsort(kind="stable")
        for start, end in pairwise(run_offsets(shards[order])):
            indices = order[start:end]
            token_offsets = run_offsets(pair_codes := codes[indices])
            hashes = tokens[pair_codes[token_offsets[:-1]]]
            pairs = hashes, np.diff(token_offsets).astype(np.int32), states[indices]
            yield int(shards[indices[0]]), pairs, counts[indices].astype(np.int32)


class TokenCountShard:
    """Next-token counts for one shard's ``tokens``, keyed by token index and context node."""

    def __init__(self, packed: bytes, n_nodes: int):
        self.tokens, n_entries, self.nodes, self.counts = unpack_arrays(packed)
        self.places = np.repeat(np.arange(len(self.tokens)), n_entries)
        self._keys = self.places * n_nodes + self.nodes
        self._n_nodes = n_nodes

    @staticmethod
    def merge(partials: Iterable[bytes], tree: ContextTree) -> bytes:
        """Merge packed longest-suffix counts into a packed shard, rolling them up to ancestors."""
        hashes, n_states, states, counts = map(
            np.concatenate, zip(*map(unpack_arrays, partials))
        )
        tokens, token_indices = np.unique(hashes, return_inverse=True)
        levels = [
            _sum_by_key(np.repeat(token_indices, n_states) * len(tree) + states, counts)
        ]
        for _ in range(tree.depths[-1]):
            keys, counts = levels[-1]
            nodes = keys % len(tree)
            non_root = nodes != ROOT
            levels.append(
                _sum_by_key(
                    (keys - nodes + tree.parents[nodes])[non_root], counts[non_root]
                )
            )
        keys, counts = _sum_by_key(*map(np.concatenate, zip(*levels)))
        token_indices, nodes = np.divmod(keys, len(tree))
        return pack_arrays(
            tokens, np.bincount(token_indices), nodes.astype(np.int32), counts
        )

    def places_of(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's index in this shard, or -1 if it is missing."""
        indices = self.tokens.searchsorted(tokens)
        return np.where(self.tokens.take(indices, mode="clip") == tokens, indices, -1)

    def count(self, token_indices: np.ndarray, nodes) -> np.ndarray:
        """Look up the count for each (token index, context node) pair."""
        keys = token_indices * self._n_nodes + nodes
        positions = np.minimum(self._keys.searchsorted(keys), len(self._keys) - 1)
        return np.where(self._keys[positions] == keys, self.counts[positions], 0)


# Placeholder for a shard that received no training tokens: one dummy token with a zero count.
EMPTY_SHARD = pack_arrays(np.zeros(1, np.uint64), *np.array([[1], [ROOT], [0]]))


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = keys.argsort()
    starts = run_offsets(keys[order])[:-1]
    return keys[order[starts]], np.add.reduceat(counts[order], starts, dtype=np.int64)


def own_shares(totals, n_followers, counts, discount: float, n_held_out: int = 0):
    """Return a context's discounted probability mass for a token and in total, at ``trust`` 1."""
    totals = np.maximum(totals - n_held_out, 1)
    n_followers = n_followers - (counts == 1) * n_held_out
    token_mass = np.maximum(counts - n_held_out - discount, 0) / totals
    return token_mass, 1 - discount * n_followers / totals


@dataclass(frozen=True, eq=False)
class Smoothing:
    """Converts counts to probabilities using interpolated absolute discounting.

    The arrays have one value per node. The root adds 0.5 to every count, including that of a single
    unknown token. Every other node subtracts ``discount`` from each count, scales the result by its
    ``trust`` weight, and assigns the remaining probability mass to its parent's distribution.
    Pruned nodes have zero ``trust``.
    """

    tree: ContextTree
    totals: np.ndarray
    n_followers: np.ndarray
    trust: np.ndarray
    discount: float

    def token_counts(
        self,
        shard: TokenCountShard,
        tokens: np.ndarray,
        indices: np.ndarray | None = None,
    ):
        """Return each token's training corpus count, using its ``indices`` in the shard if given.

        A token salted across shards is also a node, whose context total equals the token's count.
        """
        nodes = self.tree.nodes_of(tokens)
        shard_counts = shard.count(
            shard.places_of(tokens) if indices is None else indices, ROOT
        )
        return np.where(nodes == ROOT, shard_counts, self.totals[nodes])

    def at_root(self, token_counts: np.ndarray, n_held_out: int = 0) -> np.ndarray:
        """Return the smoothed unigram probability of each token."""
        total = self.totals[ROOT] - n_held_out + 0.5 * (self.n_followers[ROOT] + 1)
        return (token_counts - n_held_out + 0.5) / total

    def own_shares(self, nodes: np.ndarray, counts: np.ndarray, n_held_out: int = 0):
        """Apply the module-level ``own_shares`` to the given nodes."""
        totals = self.totals[nodes]
        n_followers = self.n_followers[nodes]
        return own_shares(totals, n_followers, counts, self.discount, n_held_out)

    def probabilities(
        self,
        shard: TokenCountShard,
        indices: np.ndarray,
        token_counts: np.ndarray,
        states: np.ndarray,
        n_held_out: int = 0,
    ) -> np.ndarray:
        """Return the smoothed probability of each token given its state.

        Set ``n_held_out`` to 1 for leave-one-out estimates, which exclude the scored occurrence.
        """
        probs = np.zeros(len(states))
        weights = np.ones(len(states))
        active = np.flatnonzero(states != ROOT)
        nodes = states[active]
        while len(active):
            token_mass, total_mass = self.own_shares(
                nodes, shard.count(indices[active], nodes), n_held_out
            )
            probs[active] += weights[active] * self.trust[nodes] * token_mass
            weights[active] *= 1 - self.trust[nodes] * total_mass
            nodes = self.tree.parents[nodes]
            active = active[nodes != ROOT]
            nodes = nodes[nodes != ROOT]
        return probs + weights * self.at_root(token_counts, n_held_out)

    def states(self) -> np.ndarray:
        """Map each node to its longest unpruned suffix, which may be the node itself."""
        states = np.arange(len(self.tree))
        for _ in range(self.tree.depths[-1]):
            states = np.where(self.trust[states] > 0, states, self.tree.parents[states])
        return states
