"""Convert a model's class margins to probabilities, predictions and losses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Probabilities are clipped to this minimum so that log loss is finite for confident errors.
PROBABILITY_FLOOR = 1e-15

# Margins or losses within this tolerance are treated as equal.
TIE_TOLERANCE = 1e-9


def softmax(margins: list[Column]) -> list[Column]:
    """Return one probability per margin, using a numerically stable softmax."""
    max_margin = F.greatest(*margins)
    exp_margins = [F.exp(margin - max_margin) for margin in margins]
    total = sum(exp_margins[1:], exp_margins[0])
    return [value / total for value in exp_margins]


def array_to_columns(array: Column, length: int) -> list[Column]:
    """Return the first ``length`` elements of an array as separate columns."""
    return [F.get(array, i) for i in range(length)]


def probability_names(n_classes: int) -> list[str]:
    """Return the probability column names: ``p0``, ``p1`` and so on."""
    return [f"p{class_index}" for class_index in range(n_classes)]


def probability_columns(margins: list[Column]) -> list[Column]:
    """Return the softmax of the margins as columns named ``p0``, ``p1`` and so on."""
    names = probability_names(len(margins))
    return [value.alias(name) for value, name in zip(softmax(margins), names)]


def predict_class(margins: list[Column]) -> Column:
    """Return the class with the highest margin, breaking ties by lowest class index."""
    cutoff = F.greatest(*margins) - TIE_TOLERANCE
    return F.coalesce(
        *(F.when(margin >= cutoff, i) for i, margin in enumerate(margins))
    )


def label_probability(margins: list[Column], label: Column) -> Column:
    """Return the predicted probability of the true class."""
    return F.get(F.array(*softmax(margins)), label)


def log_loss(probability: Column) -> Column:
    """Return the per-row log loss, given the predicted probability of the true class."""
    return 0.0 - F.log(F.greatest(probability, F.lit(PROBABILITY_FLOOR)))
