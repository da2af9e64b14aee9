"""Tests for peak worker memory usage on a large batch of wide, sparse rows."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.linalg import VectorUDT
from pyspark.sql.pandas.types import to_arrow_type

from shelftime.boosting import examples
from shelftime.boosting.bins import FeatureBins
from shelftime.boosting.ensemble import Ensemble, WeightedTree
from shelftime.boosting.tree import Tree

N_ROWS, WIDTH = 20_000, 500


def pack(batch):
    bins = FeatureBins(np.tile([np.nan, 1], WIDTH), np.arange(WIDTH) * 2)
    blocks = examples.read_blocks(
        bins, examples._pack_blocks(bins, 0.0, examples.BLOCK_ROWS, [batch])
    )
    return sum(map(len, blocks))


def score(batch):
    model = Ensemble([WeightedTree(0, 0, 1.0, Tree.root_only())], ["f"] * WIDTH, 2)
    return model.batch_margins(batch["compact"]).shape[1]


@pytest.mark.parametrize("work", [pack, score])
def test_full_batch_is_not_materialized_as_dense_matrix(work):
    vector = {"type": 0, "size": WIDTH, "indices": [3], "values": [1.0]}
    zeros = np.zeros(N_ROWS, np.int16)
    columns = {"label": zeros, "fold": zeros, "draw": np.arange(N_ROWS)}
    vectors = pa.array([vector] * N_ROWS, to_arrow_type(VectorUDT.sqlType()))
    batch = pa.record_batch(columns | {"compact": vectors})
    tracemalloc.start()
    n_processed = work(batch)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_processed == N_ROWS and peak < N_ROWS * WIDTH * 8 / 3
