"""A linear hinge-loss SVM for sparse rows, with Platt scaling to turn margins into probabilities."""

from collections.abc import Sequence

import numpy as np

# A row's feature indices, which must be unique, and their values.
SparseRow = tuple[np.ndarray, np.ndarray]


def dual_coordinate_descent(
    rows: Sequence[SparseRow],
    signs: Sequence[int],
    n_features: int,
    cost: float,
    tolerance: float = 0.05,
    max_epochs: int = 100,
) -> np.ndarray:
    """Return the ``w`` that minimizes ``|w|^2 / 2 + cost * sum(max(0, 1 - sign * w @ row))``.

    Each step solves for one row's dual variable within ``[0, cost]`` (Hsieh et al., 2008). Training
    stops once no projected gradient exceeds the tolerance. Every row must have a nonzero value.
    """
    weights = np.zeros(n_features)
    duals = [0.0] * len(rows)
    squared_norms = [float(values @ values) for _, values in rows]
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_gradient = 0.0
        for i in rng.permutation(len(rows)).tolist():
            indices, values = rows[i]
            gradient = signs[i] * float(weights.take(indices) @ values) - 1
            new_dual = min(max(duals[i] - gradient / squared_norms[i], 0.0), cost)
            if new_dual != duals[i]:
                weights[indices] += (new_dual - duals[i]) * signs[i] * values
                duals[i], max_gradient = new_dual, max(max_gradient, abs(gradient))
        if max_gradient <= tolerance:
            break
    return weights


def logistic(values: np.ndarray) -> np.ndarray:
    """Compute ``1 / (1 + exp(-values))`` without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to the probability of label 1 (Platt, 1999)."""
    n_pos = labels.sum()
    targets = np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (len(labels) - n_pos + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])

    def log_loss(params):
        return (np.logaddexp(0, inputs @ params) - targets * (inputs @ params)).sum()

    params = np.zeros(2)
    for _ in range(50):
        probs = logistic(inputs @ params)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (probs - targets))
        params = min(
            (params - step * step_size for step_size in (0, 1, 0.5, 0.1, 0.01)),
            key=log_loss,
        )
    return float(params[0]), float(params[1])
