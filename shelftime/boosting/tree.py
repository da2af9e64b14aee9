"""An array-backed decision tree with vectorised traversal."""

from collections.abc import Callable, Iterable, Iterator
from typing import Protocol, TypeVar

import numpy as np

# The root is node 0, and node k has children 2k + 1 and 2k + 2. Values below the threshold go left.
# ``value`` applies only to leaves. The last three fields are totals over a node's training rows.
NODE_DTYPE = np.dtype(
    [
        ("node_no", np.int64),
        ("feature", np.int32),
        ("threshold", np.float64),
        ("missing_left", np.bool_),
        ("gain", np.float64),
        ("value", np.float64),
        ("n_rows", np.int64),
        ("sum_g", np.float64),
        ("sum_h", np.float64),
    ]
)
LEAF = -1

T = TypeVar("T")


class FeatureRows(Protocol):
    """Interface for reading feature values during tree traversal."""

    def values(
        self, row_indices: np.ndarray, feature_indices: np.ndarray
    ) -> np.ndarray:
        """Return the value at each (row, feature) index pair, or NaN if it is missing."""


class DenseRows:
    """A dense feature matrix that treats NaN and the ``missing`` sentinel as missing values."""

    def __init__(self, matrix: np.ndarray, missing: float):
        self.matrix = np.where(matrix == missing, np.nan, matrix)

    def __len__(self) -> int:
        return len(self.matrix)

    def values(
        self, row_indices: np.ndarray, feature_indices: np.ndarray
    ) -> np.ndarray:
        return self.matrix.take(row_indices * self.matrix.shape[1] + feature_indices)


class Tree:
    """``NODE_DTYPE`` records, sorted and deduplicated by node number, keeping the last record."""

    def __init__(self, nodes: np.ndarray):
        reversed_nodes = nodes[::-1]
        self.nodes = reversed_nodes[
            np.unique(reversed_nodes["node_no"], return_index=True)[1]
        ]

    @classmethod
    def root_only(cls) -> "Tree":
        """Create a tree with a single leaf as its root."""
        root = np.zeros(1, NODE_DTYPE)
        root["feature"] = LEAF
        return cls(root)

    def positions(self, node_numbers: np.ndarray) -> np.ndarray:
        """Return the index in ``nodes`` of each node number."""
        return np.searchsorted(self.nodes["node_no"], node_numbers)

    def split_features(self) -> np.ndarray:
        """Return the feature index of each split."""
        return self.nodes["feature"][self.nodes["feature"] != LEAF]

    def is_whole(self) -> bool:
        """Return whether the tree contains its root and both children of every split."""
        parents = self.nodes["node_no"][self.nodes["feature"] != LEAF]
        required_nodes = np.concatenate([[0], 2 * parents + 1, 2 * parents + 2])
        return bool(np.isin(required_nodes, self.nodes["node_no"]).all())

    def route(self, data: FeatureRows, row_indices: np.ndarray) -> np.ndarray:
        """Traverse the tree and return the index in ``nodes`` of each row's leaf."""
        nodes = self.nodes
        is_split = nodes["feature"] != LEAF
        # Leaves are their own left child and never branch right, so all rows advance together.
        left_child = np.where(
            is_split, self.positions(2 * nodes["node_no"] + 1), np.arange(len(nodes))
        )
        feature = np.where(is_split, nodes["feature"], 0).astype(np.intp)
        threshold = np.where(is_split, nodes["threshold"], np.nan)
        missing_right = is_split & ~nodes["missing_left"]

        node_idx = np.zeros(len(row_indices), np.intp)
        for _ in range((int(nodes["node_no"][-1]) + 1).bit_length() - 1):
            value = data.values(row_indices, feature.take(node_idx))
            go_right = (value >= threshold.take(node_idx)) | (
                np.isnan(value) & missing_right.take(node_idx)
            )
            node_idx = left_child.take(node_idx) + go_right
        return node_idx

    def predict(self, data: FeatureRows, row_indices: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        return self.nodes["value"].take(self.route(data, row_indices))


def get_split_features(trees: Iterable[Tree]) -> np.ndarray:
    """Return the distinct feature indices that the trees split on."""
    used_features = [np.empty(0, np.intp), *(tree.split_features() for tree in trees)]
    return np.flatnonzero(np.bincount(np.concatenate(used_features)))


def batch_by_node_count(
    items: Iterable[T], get_tree: Callable[[T], Tree], max_nodes: int
) -> Iterator[list[T]]:
    """Yield one or more batches of up to ``max_nodes`` nodes. A larger tree gets its own batch."""
    batch, n_nodes = [], 0
    for item in items:
        tree_size = len(get_tree(item).nodes)
        if batch and n_nodes + tree_size > max_nodes:
            yield batch
            batch, n_nodes = [], 0
        batch.append(item)
        n_nodes += tree_size
    yield batch
