"""Test binned rows with mixed feature storage: dense byte columns and sparse lists."""

import numpy as np
import pyarrow as pa
import pytest

from shelftime.boosting import examples, objective
from shelftime.boosting.bins import FeatureBins
from shelftime.boosting.histograms import BinnedRows, grow_subtrees, pack_derivatives
from shelftime.boosting.params import BoostParams
from shelftime.boosting.tree import LEAF, DenseRows, Tree

N_ROWS = 3000
SCALE = objective.fixed_point_scale(N_ROWS, 2)

# Each storage format has features with more bins than fit in a byte, exactly 256 bins, and two bins.
N_VALUES = [300, 255, 1] * 2
LOWER_BOUNDS = np.concatenate([[np.nan, *range(1, n + 1)] for n in N_VALUES])
BINS = FeatureBins(
    LOWER_BOUNDS,
    np.flatnonzero(np.isnan(LOWER_BOUNDS)) + [7, 0, 1, 0, 9, 0],
    np.arange(6) < 3,
)
MATRIX = (
    np.random.default_rng(0).integers(0, np.add(N_VALUES, 1), (N_ROWS, 6)).astype(float)
)
DENSE_ROWS = DenseRows(MATRIX, missing=0)
DERIVATIVES = objective.compute_derivatives(
    np.random.default_rng(1).random(N_ROWS), (MATRIX / N_VALUES).sum(axis=1) > 3, SCALE
)


@pytest.fixture
def stored():
    zeros = np.zeros(N_ROWS, np.int16)
    metadata = {"label": zeros, "fold": zeros, "draw": np.arange(N_ROWS)}
    batch = pa.record_batch(metadata | {"compact": MATRIX.tolist()})
    packed = examples._pack_blocks(BINS, 0.0, N_ROWS, [batch[:1000], batch[1000:]])
    (block,) = examples.read_blocks(BINS, packed)
    return block.data


def grow_tree(data):
    root_ids = np.zeros(N_ROWS, int)
    params = BoostParams(max_depth=9)
    return Tree(grow_subtrees(root_ids[:1], data, root_ids, DERIVATIVES, params, SCALE))


def test_mixed_and_sparse_storage_grow_same_tree(stored):
    sparse_rows = BinnedRows.from_matrix(
        FeatureBins(LOWER_BOUNDS, BINS.common), DENSE_ROWS.matrix
    )
    assert grow_tree(stored).nodes.tolist() == grow_tree(sparse_rows).nodes.tolist()


def test_routes_stored_block_without_scanning_all_sparse_entries(stored):
    tree = grow_tree(BinnedRows.from_matrix(BINS, DENSE_ROWS.matrix))
    rows = np.arange(N_ROWS)
    expected = tree.route(DENSE_ROWS, rows)
    del stored.entries
    leaves = np.flatnonzero(tree.nodes["feature"] == LEAF)
    actual = stored.rows_by_node(
        tree, rows % 3 > 0, tree.nodes["node_no"][leaves].tolist()
    )
    np.testing.assert_equal(
        actual, [rows[(expected == leaf) & (rows % 3 > 0)] for leaf in leaves]
    )
    np.testing.assert_equal(stored.leaves(tree), expected)


def test_multi_node_histograms_include_only_sampled_features(stored):
    rows = np.arange(0, N_ROWS, 2)
    node_sizes = [900, 0, 600]
    feature_mask = np.arange(6) % 2 == 0
    actual = stored.histograms(
        rows, node_sizes, pack_derivatives(DERIVATIVES[:, rows]), 3, feature_mask
    )

    bin_indices = np.column_stack(
        [BINS.assign(DENSE_ROWS.matrix[rows]), np.full(len(rows), len(BINS))]
    )
    expected = np.zeros((3, len(node_sizes), len(BINS) + 1))
    for histogram, increments in zip(expected, [*DERIVATIVES[:, rows, None], 1]):
        np.add.at(
            histogram,
            (np.repeat(range(len(node_sizes)), node_sizes)[:, None], bin_indices),
            increments,
        )
    expected[:, :, BINS.common] = 0
    np.testing.assert_equal(
        actual, expected[:, :, np.append(feature_mask[BINS.feature_of], True)]
    )
