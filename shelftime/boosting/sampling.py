"""Random sampling for training: row and feature subsampling per tree, and dropout per round.

Each sample is seeded only by the seed, round and class, so retried tasks and resumed runs
draw the same samples as the first attempt.
"""

import math
from collections.abc import Sequence

import numpy as np

from shelftime.boosting.params import BoostParams

_ROWS, _FEATURES, _DROPOUT = range(3)

# The shifts and multipliers of the SplitMix64 finaliser.
_MIXING_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def _make_rng(params: BoostParams, *stream_ids: int) -> np.random.Generator:
    return np.random.default_rng([params.seed, *stream_ids])


def sample_rows(
    params: BoostParams, round_no: int, class_no: int, key_hashes: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the rows sampled for a tree, given their 64-bit key hashes."""
    if params.subsample == 1:
        return np.ones(len(key_hashes), bool)
    salt = _make_rng(params, _ROWS, round_no, class_no).integers(
        1 << 64, dtype=np.uint64
    )
    mixed = key_hashes.view(np.uint64) + salt
    for shift, multiplier in _MIXING_STEPS:
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed < np.uint64(params.subsample * 2**64)


def sample_features(
    params: BoostParams, round_no: int, class_no: int, n_features: int
) -> tuple[int, ...]:
    """Return the sorted indices of the features sampled for a tree (always at least one)."""
    n_sampled = max(1, math.floor(params.colsample_bytree * n_features + 1e-9))
    shuffled = _make_rng(params, _FEATURES, round_no, class_no).permutation(n_features)
    return tuple(sorted(shuffled[:n_sampled].tolist()))


def sample_dropped_trees(
    params: BoostParams, round_no: int, weights: Sequence[float]
) -> list[int]:
    """Return the indices of the trees DART drops in a round (Rashmi and Gilad-Bachrach, 2015)."""
    rng = _make_rng(params, _DROPOUT, round_no)
    if params.booster != "dart" or not weights or rng.random() < params.skip_drop:
        return []
    probs = (
        np.array(weights) if params.sample_type == "weighted" else np.ones(len(weights))
    )
    probs /= probs.sum()
    dropped = np.flatnonzero(
        rng.random(len(probs)) < params.rate_drop * len(probs) * probs
    )
    if params.one_drop and not dropped.size:
        return [int(rng.choice(len(probs), p=probs))]
    return dropped.tolist()


def dropout_weights(params: BoostParams, n_dropped: int) -> tuple[float, float]:
    """Return the weight multiplier for a round's dropped trees and the weight of its new trees."""
    if not n_dropped:
        return 1.0, 1.0
    rate = params.learning_rate / params.num_class
    if params.normalize_type == "forest":
        return 1 / (1 + rate), 1 / (1 + rate)
    return n_dropped / (n_dropped + rate), 1 / (n_dropped + rate)
