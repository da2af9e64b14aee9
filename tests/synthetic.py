"""A small synthetic three-class dataset with zeros, NaNs, and duplicate and all-zero features."""

import numpy as np
import pyarrow as pa

N_EXAMPLES = 600


def _generate_dataset():
    rng = np.random.default_rng(0)
    price = rng.integers(-3, 25, N_EXAMPLES) / 2
    flag = rng.random(N_EXAMPLES) < 0.2
    size = rng.choice([np.nan, -999, -999, -999, 0, 36, 38, 40], N_EXAMPLES)
    noise = rng.integers(1, 6, N_EXAMPLES)
    values = np.column_stack([price, flag, flag, size, noise, np.zeros(N_EXAMPLES)])
    signal = (price > 4).astype(int) + (flag | (size == 38))
    labels = np.where(
        rng.random(N_EXAMPLES) < 0.3, rng.integers(0, 3, N_EXAMPLES), signal
    )
    return values, labels


VALUES, LABELS = _generate_dataset()


def create_examples_df(spark, labels=LABELS, values=VALUES):
    """Return the dataset as a DataFrame with ``id``, ``label`` and a ``features`` array."""
    columns = {
        "id": range(N_EXAMPLES),
        "label": labels.tolist(),
        "features": values.tolist(),
    }
    return spark.createDataFrame(pa.table(columns))
