"""Suffix tree contexts outside the trunk, sharded so that no subtree is split.

Each token is partitioned by its shortest context that is not in the trunk. A shard therefore holds
every occurrence of that context and its extensions, and can count and evaluate them locally.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from shelftime.llm.batches import mix64, pack_arrays, run_offsets, unpack_arrays
from shelftime.llm.context_tree import BOUNDARY, ContextTree, Tokens
from shelftime.llm.next_tokens import own_shares

# Ranks below this are encoded in one byte. For larger ranks, the prefix byte encodes the high byte.
_N_SINGLE_BYTE_RANKS = 128
# Prefix byte that marks a rank too large for the two-byte encoding.
_RANK_ESCAPE_BYTE = 255

# Minimum cells per context in a level's hash prefilter, to keep the false positive rate low.
_PREFILTER_CELLS = 16


def _encode_ranks(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode ranks as prefix bytes, low bytes (multi-byte ranks) and high bits (escaped ranks)."""
    prefixes = np.minimum(
        ranks, np.minimum((ranks >> 8) + _N_SINGLE_BYTE_RANKS, _RANK_ESCAPE_BYTE)
    ).astype(np.uint8)
    multibyte_ranks = ranks.compress(prefixes >= _N_SINGLE_BYTE_RANKS)
    high_bits = multibyte_ranks >> 8
    return (
        prefixes,
        multibyte_ranks.astype(np.uint8),
        high_bits.compress(high_bits >= _RANK_ESCAPE_BYTE - _N_SINGLE_BYTE_RANKS),
    )


def _decode_ranks(
    prefixes: np.ndarray, low_bytes: np.ndarray, overflow: np.ndarray
) -> np.ndarray:
    ranks = prefixes.astype(np.intp)
    multibyte_idx = np.flatnonzero(prefixes >= _N_SINGLE_BYTE_RANKS)
    high_bits = prefixes.take(multibyte_idx).astype(np.int32) - _N_SINGLE_BYTE_RANKS
    high_bits[np.flatnonzero(high_bits == _RANK_ESCAPE_BYTE - _N_SINGLE_BYTE_RANKS)] = (
        overflow
    )
    ranks[multibyte_idx] = ((high_bits << 8) + low_bytes).astype(np.intp)
    return ranks


def concat_packed(first: bytes, second: bytes) -> bytes:
    """Concatenate two packed values with a length prefix, so each can be unpacked separately."""
    return b"".join([len(first).to_bytes(4), first, second])


def _split_packed(joined: bytes) -> tuple[memoryview, memoryview]:
    split_offset = 4 + int.from_bytes(joined[:4])
    return memoryview(joined)[4:split_offset], memoryview(joined)[split_offset:]


@dataclass(frozen=True, eq=False)
class Windows:
    """Context windows for a set of token positions.

    Row ``d`` of ``tokens`` holds the token ``d`` steps before each position. ``nodes`` holds each
    context's longest suffix in the trunk, and ``texts`` the row index of its text in its batch.
    """

    tokens: np.ndarray
    nodes: np.ndarray
    texts: np.ndarray

    @classmethod
    def joined(cls, parts: Sequence["Windows"]) -> "Windows":
        """Concatenate the windows of all parts, preserving order."""
        return cls(
            *map(
                np.hstack,
                zip(*((part.tokens, part.nodes, part.texts) for part in parts)),
            )
        )


@dataclass(frozen=True, eq=False)
class WindowPartitioner:
    """Serialises windows by shard. ``common`` tokens are encoded as ranks, others as hashes."""

    trunk: ContextTree
    n_shards: int
    max_depth: int
    common: np.ndarray

    @cached_property
    def _ranks(self) -> pd.Index:
        return pd.Index(self.common)

    @cached_property
    def _hashes(self) -> np.ndarray:
        return np.append(np.uint64(0), self.common)

    def _ranks_of(self, tokens: np.ndarray) -> np.ndarray:
        return (self._ranks.get_indexer(tokens) + 1).astype(np.int32)

    def pack_tokens(self, tokens: np.ndarray, *extras: np.ndarray) -> bytes:
        """Serialise token hashes and any extra arrays with ``pack_arrays``."""
        ranks = self._ranks_of(tokens)
        return pack_arrays(*_encode_ranks(ranks), tokens[ranks == 0], *extras)

    def unpack_tokens(self, packed: bytes) -> tuple[np.ndarray, ...]:
        """Deserialise the token hashes and extra arrays written by ``pack_tokens``."""
        prefixes, low_bytes, overflow, rare_hashes, *extras = unpack_arrays(packed)
        tokens = self._hashes.take(_decode_ranks(prefixes, low_bytes, overflow))
        tokens[prefixes == 0] = rare_hashes
        return tokens, *extras

    def parcels(self, batch: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
        """Partition the batch's windows and yield a (shard id, payload) pair per shard."""
        tokens = Tokens.of(batch["text"])
        nodes, shard_keys = self.trunk.descend(tokens, self.max_depth)
        text_idx = tokens.codes.row_numbers()
        # Positions whose contexts are all in the trunk can use any shard; salt them to avoid skew.
        trunk_positions = np.flatnonzero(shard_keys == 0)
        salts = batch["doc_id"].fill_null(0).to_numpy() - tokens.codes.offsets[:-1]
        shard_keys[trunk_positions] = (
            salts[text_idx[trunk_positions]] + trunk_positions
        ).view(np.uint64)
        shards = (mix64(shard_keys) % np.uint64(self.n_shards)).astype(
            np.min_scalar_type(self.n_shards)
        )
        order = shards.argsort(kind="stable")
        offsets = np.arange(self.max_depth, -1, -1)[:, None]
        padding = tokens.codes.values.take(np.arange(-self.max_depth, 0), mode="wrap")
        codes = np.append(padding, tokens.codes.values)
        ranks = self._ranks_of(tokens.distinct).take(codes)

        def pack(indices, extra):
            selected_ranks = ranks.take(indices)
            rare_hashes = tokens.distinct.take(
                codes.take(indices.compress(selected_ranks == 0))
            )
            return pack_arrays(*_encode_ranks(selected_ranks), rare_hashes, extra)

        for start, end in pairwise(run_offsets(shards[order])):
            positions = order[start:end]
            packed_targets = pack(positions + offsets[0], nodes[positions])
            packed_contexts = pack(
                (positions + offsets[1:]).ravel(),
                np.diff(text_idx[positions], prepend=np.int32(0)),
            )
            yield int(shards[positions[0]]), concat_packed(
                packed_targets, packed_contexts
            )

    def heads(self, payload: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return a payload's target tokens and trunk nodes without deserialising the contexts."""
        return self.unpack_tokens(_split_packed(payload)[0])

    def unpack(self, payload: bytes) -> Windows:
        """Deserialise the windows in one payload."""
        tokens, nodes = self.heads(payload)
        context_tokens, text_idx_deltas = self.unpack_tokens(_split_packed(payload)[1])
        tokens = np.append(tokens, context_tokens).reshape(self.max_depth + 1, -1)
        return Windows(tokens, nodes, text_idx_deltas.cumsum(dtype=np.int32))


class TrunkProbabilities:
    """Lookup table of the trunk shards' responses for one shard's (token, state) pairs."""

    def __init__(
        self,
        responses: Sequence[bytes],
        partitioner: WindowPartitioner,
        state_by_node: np.ndarray,
    ):
        parts = (
            (*partitioner.unpack_tokens(request), *unpack_arrays(response))
            for request, response in map(_split_packed, responses)
        )
        hashes, n_states, states, counts, self._chances = map(
            np.concatenate, zip(*parts)
        )
        token_codes, tokens = pd.factorize(hashes)
        self._tokens = pd.Index(tokens)
        self._state_of = state_by_node
        self._pairs = pd.Index(
            np.repeat(token_codes, n_states) * len(state_by_node) + states
        )
        self._counts = np.repeat(counts, n_states)

    def of(self, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's count in the training corpus and its trunk-only probability."""
        token_codes = self._tokens.get_indexer(windows.tokens[0])
        pair_idx = self._pairs.get_indexer(
            token_codes * len(self._state_of) + self._state_of[windows.nodes]
        )
        return self._counts[pair_idx], self._chances[pair_idx]


def build_levels(
    tokens: np.ndarray,
    trunk_depths: np.ndarray,
    probs: np.ndarray,
    min_count: int,
    discount: float,
    weight_fn: Callable[..., np.ndarray],
) -> Iterator[bytes]:
    """Evaluate one shard's contexts and yield a serialised ``TreeLevel`` for each depth.

    Only contexts that occur at least ``min_count`` times are evaluated. ``probs`` initially holds
    the trunk's leave-one-out probabilities and is updated in place.
    """
    target_codes, vocabulary = pd.factorize(tokens[0], sort=True)

    def evaluate_contexts(indices, contexts, keys, totals):
        entries, entry_idx, counts = np.unique(
            contexts * len(vocabulary) + target_codes[indices],
            return_inverse=True,
            return_counts=True,
        )
        nodes = entries // len(vocabulary)
        backoff_probs = np.empty(len(entries))
        backoff_probs[entry_idx] = probs[indices]
        n_next_tokens = np.bincount(nodes, minlength=len(keys))
        token_mass, total_mass = own_shares(
            totals[nodes], n_next_tokens[nodes], counts, discount, 1
        )
        lift = token_mass / backoff_probs - total_mass
        weights = weight_fn(nodes, counts, lift, len(keys))
        probs[indices] *= (1 + weights[nodes] * lift)[entry_idx]
        is_retained = weights > 0
        codes, vocabulary_idx = pd.factorize(
            entries[is_retained[nodes]] % len(vocabulary), sort=True
        )
        context_arrays = (
            values[is_retained] for values in (keys, totals, n_next_tokens, weights)
        )
        entry_arrays = codes.astype(np.int32), counts[is_retained[nodes]]
        return pack_arrays(*context_arrays, vocabulary[vocabulary_idx], *entry_arrays)

    positions, keys = np.arange(len(probs)), np.zeros(len(probs), np.uint64)
    for depth in range(1, len(tokens)):
        context_tokens = tokens[depth].take(positions)
        keys = mix64(keys) + context_tokens
        subtree_idx = np.flatnonzero(trunk_depths.take(positions) < depth)
        contexts, distinct_keys = pd.factorize(keys.take(subtree_idx))
        totals = np.bincount(contexts)
        is_frequent = totals >= min_count
        has_frequent_context = is_frequent.take(contexts)
        # Pruning infrequent contexts is safe: no context occurs more often than its suffix.
        can_extend = context_tokens != BOUNDARY
        can_extend[subtree_idx] &= has_frequent_context
        contexts = (is_frequent.cumsum() - 1).take(
            contexts.compress(has_frequent_context)
        )
        subtree_idx = positions.take(subtree_idx.compress(has_frequent_context))
        yield evaluate_contexts(
            subtree_idx, contexts, distinct_keys[is_frequent], totals[is_frequent]
        )
        positions, keys = positions.compress(can_extend), keys.compress(can_extend)


class TreeLevel:
    """One shard's retained contexts at a single depth, with their next-token counts."""

    def __init__(self, packed: bytes):
        keys, self.totals, self.n_followers, self.trust, *entries = unpack_arrays(
            packed
        )
        tokens, codes, self._counts = entries
        self.keys = pd.Index(keys)
        self._tokens = pd.Index(tokens)
        self._sieve = np.zeros(1 << (_PREFILTER_CELLS * len(keys)).bit_length(), bool)
        self._sieve[self._cells(keys)] = True
        nodes = np.repeat(np.arange(len(keys)), self.n_followers)
        self._entries = pd.Index(nodes * len(tokens) + codes)

    def _cells(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.int64) & (len(self._sieve) - 1)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and nodes of the retained contexts among ``keys``.

        The prefilter rules out most keys without an index lookup.
        """
        candidate_idx = np.flatnonzero(self._sieve.take(self._cells(keys)))
        nodes = self.keys.get_indexer(keys.take(candidate_idx))
        return candidate_idx.compress(nodes >= 0), nodes.compress(nodes >= 0)

    def count(self, nodes: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the count of each (node, next token) pair, or 0 if unseen."""
        codes = self._tokens.get_indexer(tokens)
        entry_idx = self._entries.get_indexer(nodes * len(self._tokens) + codes)
        return np.where((codes >= 0) & (entry_idx >= 0), self._counts[entry_idx], 0)


def refine_probabilities(
    probs: np.ndarray, windows: Windows, levels: Sequence[TreeLevel], discount: float
) -> None:
    """Update the trunk probabilities in place to those of the longest retained suffixes."""
    keys = np.zeros(len(probs), np.uint64)
    in_text = np.ones(len(probs), bool)
    for level, context_tokens in zip(levels, windows.tokens[1:]):
        keys = mix64(keys) + context_tokens
        positions, nodes = level.find(keys)
        positions, nodes = positions[in_text[positions]], nodes[in_text[positions]]
        counts = level.count(nodes, windows.tokens[0].take(positions))
        totals = level.totals[nodes]
        token_mass, total_mass = own_shares(
            totals, level.n_followers[nodes], counts, discount
        )
        weights = level.trust[nodes]
        probs[positions] = (
            weights * token_mass + (1 - weights * total_mass) * probs[positions]
        )
        in_text &= context_tokens != BOUNDARY
