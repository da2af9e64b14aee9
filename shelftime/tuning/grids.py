"""Hyperparameter grids for the three tuning stages of the time-to-sale model."""

from collections.abc import Mapping, Sequence
from itertools import product
from typing import Any

from shelftime.boosting.params import BoostParams
from shelftime.schema import N_CLASSES

Grid = Mapping[str, Sequence[Any]]


def expand_grid(grid: Grid) -> list[dict[str, Any]]:
    """Return the Cartesian product of a grid's values, with the last parameter varying fastest."""
    return [dict(zip(grid, values)) for values in product(*grid.values())]


def _range_in_tenths(first: int, last: int) -> list[float]:
    return [i / 10 for i in range(first, last + 1)]


# Tuning uses this learning rate; the final fit uses one tenth of it.
BASE_PARAMS = BoostParams(
    num_class=N_CLASSES, learning_rate=0.1, reg_lambda=1.0, reg_alpha=1.0
)
FINAL_OVERRIDES = {"learning_rate": 0.01}

# Full search space, in stage order: tree structure, sampling, dropout.
FULL_STAGES: Sequence[Grid] = (
    {"max_depth": range(1, 15), "min_child_weight": range(1, 12)},
    {"subsample": _range_in_tenths(1, 10), "colsample_bytree": _range_in_tenths(1, 10)},
    {
        "booster": ["dart"],
        "sample_type": ["weighted", "uniform"],
        "normalize_type": ["forest", "tree"],
        "rate_drop": _range_in_tenths(0, 9),
        "one_drop": [0, 1],
        "skip_drop": _range_in_tenths(0, 10),
    },
)

# Best known parameters for each stage.
KNOWN_TREE_PARAMS = {"max_depth": 11, "min_child_weight": 4}
KNOWN_SAMPLING_PARAMS = {"subsample": 1.0, "colsample_bytree": 0.4}
KNOWN_DROPOUT_PARAMS = {
    "booster": "dart",
    "sample_type": "weighted",
    "normalize_type": "forest",
    "rate_drop": 0.05,
    "one_drop": 1,
    "skip_drop": 0.1,
}
KNOWN_STAGES: Sequence[Grid] = tuple(
    {name: [value] for name, value in params.items()}
    for params in (KNOWN_TREE_PARAMS, KNOWN_SAMPLING_PARAMS, KNOWN_DROPOUT_PARAMS)
)
FINAL_PARAMS = BASE_PARAMS.updated(
    KNOWN_TREE_PARAMS | KNOWN_SAMPLING_PARAMS | KNOWN_DROPOUT_PARAMS | FINAL_OVERRIDES
)
