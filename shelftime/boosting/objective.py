"""Softmax objective and regularized tree scores, computed on NumPy arrays within tasks.

Gradients and Hessians are quantized to fixed-point integers before aggregation. Integer sums are
order-independent, so training is deterministic regardless of partitioning and task retries.
"""

import numpy as np

from shelftime.boosting.params import BoostParams
from shelftime.functions.probability import PROBABILITY_FLOOR

# A split's gain must exceed this threshold.
MIN_GAIN = 1e-6

# Tolerance on min_child_weight, for sums that fall short only because of rounding error.
WEIGHT_TOLERANCE = 1e-9

# Maximum rows per float64 sum in NumPy. These partial sums are merged as int64.
MAX_ROWS_PER_SUM = 1 << 18

# Summing this many rows leaves one bit of headroom in the 53-bit float64 significand.
_ROWS_PER_FLOAT_SUM = MAX_ROWS_PER_SUM // 2 - 1


def fixed_point_scale(
    n_rows: int, n_classes: int, float_rows: int = _ROWS_PER_FLOAT_SUM
) -> float:
    """Return the largest fixed-point scale that keeps every sum exact, for any row count.

    The scale is a multiple of the squared class count, so the first round's derivatives have no
    rounding error.
    """
    denominator = n_classes**2
    headroom_bits = min(
        52 - min(n_rows, float_rows).bit_length(), 62 - n_rows.bit_length()
    )
    return float(denominator << min(headroom_bits - denominator.bit_length(), 44))


def softmax(margins: np.ndarray) -> np.ndarray:
    """Convert margins to probabilities. Both have shape (classes, rows)."""
    exp_margins = np.exp(margins - margins.max(axis=0))
    return exp_margins / exp_margins.sum(axis=0)


def log_losses(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the log loss of each row."""
    true_class_probability = softmax(margins)[labels, np.arange(len(labels))]
    return -np.log(np.maximum(true_class_probability, PROBABILITY_FLOOR))


def compute_derivatives(
    probability: np.ndarray, in_class: np.ndarray, scale: float
) -> np.ndarray:
    """Return the fixed-point gradient and Hessian of each row's loss for one class."""
    gradient = probability - in_class
    hessian = 2 * probability * (1 - probability)
    return np.rint([gradient * scale, np.maximum(hessian * scale, 1)])


def node_scores(
    sum_g: np.ndarray, sum_h: np.ndarray, params: BoostParams
) -> np.ndarray:
    """Return the loss reduction of leaves with these sums. Split gain is the change in score."""
    scores = sum_g - np.clip(sum_g, -params.reg_alpha, params.reg_alpha)
    scores *= scores
    return scores / _regularized_hessian(sum_h, params)


def leaf_values(
    sum_g: np.ndarray, sum_h: np.ndarray, params: BoostParams
) -> np.ndarray:
    """Return each leaf's contribution to its class margin, given its gradient and Hessian sums."""
    neg_thresholded_g = np.clip(sum_g, -params.reg_alpha, params.reg_alpha) - sum_g
    return (
        params.learning_rate * neg_thresholded_g / _regularized_hessian(sum_h, params)
    )


def _regularized_hessian(sum_h: np.ndarray, params: BoostParams) -> np.ndarray:
    return sum_h + (params.reg_lambda or np.finfo(float).tiny)
