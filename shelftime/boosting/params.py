"""Hyperparameters for gradient-boosted tree models."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from typing import Any

OBJECTIVE = "multi:softprob"
EVAL_METRIC = "mlogloss"

# Node numbers double with each level and must fit in 32 bits.
MAX_TREE_DEPTH = 30

_ALIASES = {"lambda": "reg_lambda", "alpha": "reg_alpha", "eta": "learning_rate"}
_FIXED_PARAMS = {"objective": OBJECTIVE, "eval_metric": EVAL_METRIC}
# Single-machine booster parameters that do not apply on a cluster.
_IGNORED_PARAMS = ("nthread", "silent")


@dataclass(frozen=True)
class BoostParams:
    """Softmax boosting parameters, named as in XGBoost (Chen and Guestrin, 2016).

    Attributes:
        num_class: Number of classes. Each round adds one tree per class.
        learning_rate: Shrinkage factor applied to each leaf value.
        reg_lambda: L2 penalty on leaf values.
        reg_alpha: L1 penalty on leaf values.
        max_depth: Maximum number of splits from the root to a leaf.
        min_child_weight: Minimum Hessian sum required in each child of a split.
        subsample: Probability that a row is sampled for a given tree.
        colsample_bytree: Fraction of features sampled for each tree.
        booster: 'gbtree', or 'dart' to randomly drop earlier trees while fitting a round.
        sample_type: Dropout sampling method: 'uniform', or 'weighted' by tree weight.
        normalize_type: How trees are reweighted after dropout: 'tree' or 'forest'.
        rate_drop: Probability of dropping a tree.
        one_drop: Set to 1 to drop at least one tree in each round that uses dropout.
        skip_drop: Probability of skipping dropout in a round.
        seed: Seed for all random sampling.
    """

    num_class: int = 3
    learning_rate: float = 0.1
    reg_lambda: float = 1.0
    reg_alpha: float = 1.0
    max_depth: int = 6
    min_child_weight: float = 1
    subsample: float = 1.0
    colsample_bytree: float = 1.0
    booster: str = "gbtree"
    sample_type: str = "uniform"
    normalize_type: str = "tree"
    rate_drop: float = 0.0
    one_drop: int = 0
    skip_drop: float = 0.0
    seed: int = 0

    def __post_init__(self):
        valid = {
            "num_class": self.num_class >= 2,
            "learning_rate": self.learning_rate > 0,
            "reg_lambda": self.reg_lambda >= 0,
            "reg_alpha": self.reg_alpha >= 0,
            "max_depth": 1 <= self.max_depth <= MAX_TREE_DEPTH,
            "min_child_weight": self.min_child_weight >= 0,
            "subsample": 0 < self.subsample <= 1,
            "colsample_bytree": 0 < self.colsample_bytree <= 1,
            "booster": self.booster in ("gbtree", "dart"),
            "sample_type": self.sample_type in ("uniform", "weighted"),
            "normalize_type": self.normalize_type in ("tree", "forest"),
            "rate_drop": 0 <= self.rate_drop <= 1,
            "one_drop": self.one_drop in (0, 1),
            "skip_drop": 0 <= self.skip_drop <= 1,
            "seed": self.seed >= 0,
        }
        if invalid := [
            f"{name}={getattr(self, name)!r}" for name in valid if not valid[name]
        ]:
            raise ValueError(f"Parameters out of range: {', '.join(invalid)}.")

    def updated(self, overrides: Mapping[str, Any]) -> "BoostParams":
        """Return a copy with overrides. Accepts ``as_dict`` output and aliases such as 'lambda'."""
        for name, fixed_value in _FIXED_PARAMS.items():
            if overrides.get(name, fixed_value) != fixed_value:
                raise ValueError(f"The only {name} is {fixed_value!r}.")
        names = [
            name for name in overrides if name not in (*_FIXED_PARAMS, *_IGNORED_PARAMS)
        ]
        return replace(
            self, **{_ALIASES.get(name, name): overrides[name] for name in names}
        )

    def as_dict(self) -> dict[str, Any]:
        """Return all parameters as a flat, JSON-serializable dict."""
        return _FIXED_PARAMS | asdict(self)
