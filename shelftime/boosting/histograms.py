"""Task-local histogram aggregation and split finding.

Histograms are integer arrays of shape (3, nodes, bins + 1). The layers hold the fixed-point
gradient sums, the fixed-point Hessian sums and the row counts. The extra last column holds the node
totals, and each feature's common bin is left at zero. Split finding only scans occupied bins, so
small nodes are cheap regardless of the total number of bins.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from shelftime.boosting import objective
from shelftime.boosting.bins import BINS_PER_BYTE, FeatureBins
from shelftime.boosting.params import BoostParams
from shelftime.boosting.tree import LEAF, NODE_DTYPE, Tree

G, H, COUNT = range(3)

# Bins per pack of sparse entries. Copying a pack costs about as much as copying a single bin.
PACK_SIZE = 4

# Process packs and splits in chunks of about this size so that they fit in the CPU cache.
_SLICE_LENGTH = 1 << 14

# Limits on the number of nodes, and their total bins, that are aggregated and split in one batch.
MAX_NODES_PER_BATCH = 32
MAX_BINS_PER_BATCH = 1 << 20

# Nodes with at least this fraction of a tree's rows are partitioned by mask instead of row indices.
_MIN_MASKED_SHARE = 1 / 16


class RowsByBin(NamedTuple):
    """Inverted index of the sparse entries: ``rows`` ordered by bin, and each bin's offset."""

    starts: np.ndarray
    rows: np.ndarray


class BinnedRows:
    """Binned rows: byte columns for dense features, and sparse entries for other uncommon bins.

    Attributes:
        columns: Each row's feature-local bin index, per columnar feature. A bin that does not fit
            in a byte is stored as a sparse entry, with the common bin as a placeholder here.
        lengths: The number of packs of sparse entries in each row.
        entries: The packs in row order. Each row's last pack is padded with ``len(bins)``.
    """

    def __init__(
        self,
        bins: FeatureBins,
        columns: np.ndarray,
        lengths: np.ndarray,
        entries: np.ndarray,
        by_bin: RowsByBin | None = None,
    ):
        self.bins = bins
        self.columns = columns.reshape(np.count_nonzero(bins.columnar), len(lengths))
        self.lengths = lengths.astype(np.int32, copy=False)
        self.entries = entries.astype(bins.dtype, copy=False).reshape(-1, PACK_SIZE)
        self._by_bin = by_bin
        self._places = {}
        self._dense = np.empty((0, len(lengths)), bins.dtype)
        self._dense_row = np.full(bins.n_features, -1)

    @classmethod
    def from_lists(
        cls,
        bins: FeatureBins,
        columns: np.ndarray,
        n_sparse: np.ndarray,
        sparse_bins: np.ndarray,
    ) -> "BinnedRows":
        """Build from dense columns, sparse entry counts per row, and sparse bins in row order."""
        padding = -n_sparse % PACK_SIZE
        positions = np.repeat(padding.cumsum() - padding, n_sparse)
        positions += np.arange(len(positions))
        entries = np.full(len(sparse_bins) + padding.sum(), len(bins), bins.dtype)
        entries[positions] = sparse_bins
        return cls(bins, columns, (n_sparse + padding) // PACK_SIZE, entries)

    @classmethod
    def from_matrix(cls, bins: FeatureBins, matrix: np.ndarray) -> "BinnedRows":
        bin_nos = bins.assign(matrix)
        starts = bins.starts[bins.columnar, None]
        local_bins = bin_nos.T[bins.columnar] - starts
        placeholders = bins.common[bins.columnar, None] - starts
        columns = np.where(local_bins < BINS_PER_BYTE, local_bins, placeholders).astype(
            np.uint8
        )
        bin_nos = np.ascontiguousarray(bin_nos)
        is_sparse = bins.is_listed[bin_nos]
        return cls.from_lists(
            bins, columns, is_sparse.sum(axis=1), bin_nos.compress(is_sparse.ravel())
        )

    @classmethod
    def joined(
        cls, bins: FeatureBins, parts: Iterable[Sequence[np.ndarray]]
    ) -> "BinnedRows":
        """Concatenate the rows of several ``arrays`` results."""
        return cls(bins, *map(np.hstack, zip(*parts)))

    def arrays(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the columns, lengths and entries in compact dtypes."""
        lengths = self.lengths.astype(np.min_scalar_type(self.bins.n_features))
        return self.columns, lengths, self.entries.ravel()

    def __len__(self) -> int:
        return len(self.lengths)

    @cached_property
    def _offsets(self) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(self.lengths)])

    @cached_property
    def _row_of_pack(self) -> np.ndarray:
        return np.bincount(self._offsets[1:])[:-1].cumsum()

    def by_bin(self) -> RowsByBin:
        """Return the inverted index, used to read one feature without scanning the others."""
        if self._by_bin is None:
            entries = self.entries.ravel()
            order = entries.argsort(kind="stable")
            bin_nos = np.arange(len(self.bins) + 1, dtype=entries.dtype)
            starts = entries.searchsorted(bin_nos, sorter=order).astype(np.int32)
            row_idx = self._row_of_pack.astype(np.min_scalar_type(len(self)))
            order //= PACK_SIZE
            self._by_bin = RowsByBin(starts, row_idx.take(order[: starts[-1]]))
        return self._by_bin

    def places(self, feature: int) -> np.ndarray:
        """Return each row's feature-local bin index. Index 0 is the missing-value bin."""
        if feature not in self._places:
            bins, (first, end) = self.bins, self.bins.span(feature)
            dtype = np.min_scalar_type(end - first - 1)
            by_bin = self.by_bin()
            starts = by_bin.starts[first : end + 1]
            rows = by_bin.rows[starts[0] : starts[-1]].astype(np.intp)
            if bins.columnar[feature]:
                column = self.columns[np.count_nonzero(bins.columnar[:feature])]
                local_bins = column.astype(dtype, copy=False)
            else:
                local_bins = np.full(len(self), bins.common[feature] - first, dtype)
            if len(rows):
                local_bins[rows] = np.arange(end - first, dtype=dtype).repeat(
                    starts[1:] - starts[:-1]
                )
            self._places[feature] = local_bins
        return self._places[feature]

    def spread_out(self, features: np.ndarray) -> np.ndarray:
        """Materialize the features' local bins in ``_dense`` and return their row indices in it.

        Adding a feature rebuilds the matrix, so request all required features in one call.
        """
        if (self._dense_row.take(features) < 0).any():
            required = np.union1d(features, np.flatnonzero(self._dense_row >= 0))
            self._dense_row[required] = np.arange(len(required))
            self._dense = np.stack(
                [*map(self.places, required.tolist())], dtype=self.bins.dtype
            )
        return self._dense_row.take(features)

    def _tests(self, splits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first local bin that each split routes left, and the number of such bins.

        Bin indices are unsigned, so subtracting the first from a lower one wraps to a large value.
        """
        features = splits["feature"]
        first = (~splits["missing_left"]).astype(np.intp)
        last = self.bins.last_left(
            features, splits["threshold"]
        ) - self.bins.starts.take(features)
        return first, last + 1 - first

    def _each_test(
        self, splits: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, int, int]]:
        """Iterate over each split's node number, local bin indices and ``_tests`` range."""
        local_bins = map(self.places, splits["feature"].tolist())
        left_ranges = (part.tolist() for part in self._tests(splits))
        return zip(splits["node_no"].tolist(), local_bins, *left_ranges)

    def divide(self, splits: np.ndarray, rows_by_node: dict[int, np.ndarray]) -> None:
        """Partition each split node's rows between its children, updating ``rows_by_node``."""
        for node_no, local_bins, first, n_left in self._each_test(splits):
            rows = rows_by_node.pop(node_no)
            left = _goes_left(local_bins.take(rows), first, n_left)
            rows_by_node[2 * node_no + 1] = rows.compress(left)
            rows_by_node[2 * node_no + 2] = rows.compress(~left)

    def rows_by_node(
        self, tree: Tree, mask: np.ndarray, node_nos: list[int]
    ) -> list[np.ndarray]:
        """Return the rows in ``mask`` that reach each given node, traversing only those paths."""
        ancestors, masks = set(), {0: mask}
        for node_no in node_nos:
            while node_no and (node_no := (node_no - 1) // 2) not in ancestors:
                ancestors.add(node_no)
        splits = tree.nodes[tree.positions(sorted(ancestors))]
        is_large = splits["n_rows"] >= _MIN_MASKED_SHARE * tree.nodes["n_rows"][0]
        for node_no, local_bins, first, n_left in self._each_test(splits[is_large]):
            mask = masks.pop(node_no)
            left = mask & _goes_left(local_bins, first, n_left)
            masks[2 * node_no + 1], masks[2 * node_no + 2] = left, mask ^ left
        rows_by_node = {
            no: masks[no].nonzero()[0] for no in masks.keys() & {*ancestors, *node_nos}
        }
        self.divide(splits[~is_large], rows_by_node)
        return [rows_by_node[node_no] for node_no in node_nos]

    def leaves(self, tree: Tree) -> np.ndarray:
        """Return each row's leaf, like ``tree.route`` but comparing bins instead of raw values."""
        nodes = tree.nodes
        is_split = tree.nodes["feature"] != LEAF
        # A leaf is its own right child and routes nothing left, so all rows advance in lockstep.
        right = np.where(
            is_split, tree.positions(2 * nodes["node_no"] + 2), np.arange(len(nodes))
        )
        starts, (first, n_left) = np.zeros_like(right), np.zeros(
            (2, len(nodes)), self.bins.dtype
        )
        starts[is_split] = self.spread_out(nodes["feature"][is_split]) * len(self)
        first[is_split], n_left[is_split] = self._tests(nodes[is_split])
        leaf_idx = np.zeros(len(self), np.intp)
        rows = np.arange(len(self))
        for chunk in _iter_slices(len(self)):
            idx = leaf_idx[chunk][:1]
            for _ in range((int(nodes["node_no"][-1]) + 1).bit_length() - 1):
                local_bins = self._dense.take(starts.take(idx) + rows[chunk])
                idx = right.take(idx) - (
                    local_bins - first.take(idx) < n_left.take(idx)
                )
            leaf_idx[chunk] = idx
        return leaf_idx

    def values(self, rows: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return each value's lower bin edge, which falls on the same side of every threshold."""
        cells = self.spread_out(features) * len(self) + rows
        return self.bins.lower.take(
            self.bins.starts.take(features) + self._dense.take(cells)
        )

    def take(self, rows: np.ndarray) -> "BinnedRows":
        """Return the rows at the given indices."""
        columns = self.columns.take(rows, axis=1)
        lengths = self.lengths.take(rows)
        return BinnedRows(self.bins, columns, lengths, self._packs_of(rows, lengths)[0])

    def _packs_of(
        self, rows: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the packs of the given rows, and each pack's index into ``rows``."""
        ends = lengths.cumsum()
        row_idx = np.bincount(ends)[:-1].cumsum()
        pack_idx = (self._offsets[1:].take(rows) - ends).take(row_idx)
        pack_idx += np.arange(len(pack_idx))
        return self.entries.take(pack_idx, axis=0), row_idx

    def select(self, features: Sequence[int]) -> "BinnedRows":
        """Select the given features, reindexed from 0."""
        if len(features) == self.bins.n_features:
            return self
        bins, bin_mapping = self.bins.select(features)
        columns = self.columns[np.isin(np.flatnonzero(self.bins.columnar), features)]
        entries = self.entries.ravel()
        bin_mask = np.append(bin_mapping >= 0, False)
        entry_idx = np.flatnonzero(bin_mask.take(entries))
        n_sparse = np.bincount(
            self._row_of_pack.take(entry_idx // PACK_SIZE), minlength=len(self)
        )
        sparse_bins = bin_mapping.astype(bins.dtype).take(entries.take(entry_idx))
        return BinnedRows.from_lists(bins, columns, n_sparse, sparse_bins)

    def add_to(
        self,
        sums: np.ndarray,
        rows: np.ndarray,
        grad_hess: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray | None = None,
        feature_mask: np.ndarray | None = None,
    ) -> None:
        """Accumulate the rows' packed derivatives into their bins, offset per row by ``starts``.

        Sums are exact for up to ``objective.MAX_ROWS_PER_SUM`` rows. They are undefined for common
        bins, the padding cell after the last bin, and features excluded by ``feature_mask``.
        """

        def scatter_add(offset: int, cells: np.ndarray, values: np.ndarray) -> None:
            np.add.at(sums[offset:], cells, values)
            if counts is not None:
                np.add.at(counts[offset:], cells, 1)

        columns = [
            (self.bins.starts[feature], column)
            for feature, column in zip(np.flatnonzero(self.bins.columnar), self.columns)
            if feature_mask is None or feature_mask[feature]
        ]
        for chunk in _iter_slices(len(rows)):
            for offset, column in columns:
                scatter_add(
                    offset, starts[chunk] + column.take(rows[chunk]), grad_hess[chunk]
                )
        for chunk in _iter_slices(
            len(rows), _SLICE_LENGTH * len(self) // max(len(self.entries), 1) + 1
        ):
            packs, row_idx = self._packs_of(rows[chunk], self.lengths.take(rows[chunk]))
            cells, values = packs.T.astype(np.intp, order="C"), grad_hess[chunk].take(
                row_idx
            )
            cells += starts[chunk].take(row_idx)
            for slot_cells in cells:
                scatter_add(0, slot_cells, values)

    def histograms(
        self,
        rows: np.ndarray,
        sizes: Sequence[int],
        grad_hess: np.ndarray,
        n_layers: int,
        feature_mask: np.ndarray | None = None,
    ) -> np.ndarray:
        """Build two- or three-layer histograms per node, limited to ``feature_mask`` if given.

        ``rows`` and ``grad_hess`` must be grouped by node, with the row counts given in ``sizes``.
        """
        bins, width = self.bins, len(self.bins) + 1
        starts = np.repeat(np.arange(len(sizes)) * width, sizes)
        sums = np.zeros((len(sizes), width), complex)
        counts = np.zeros(sums.size, np.int64) if n_layers > COUNT else None
        self.add_to(sums.ravel(), rows, grad_hess, starts, counts, feature_mask)
        sums[:, -1] = [
            grad_hess[start:end].sum()
            for start, end in pairwise([0, *accumulate(sizes)])
        ]

        bin_mask = (
            np.ones(len(bins), bool)
            if feature_mask is None
            else feature_mask.take(bins.feature_of)
        )
        cells = np.flatnonzero(np.append(bin_mask, True))
        layers = np.empty((n_layers, len(sizes), len(cells)), np.int64)
        sums = sums.take(cells, 1)
        layers[G], layers[H] = sums.real, sums.imag
        if counts is not None:
            layers[COUNT], layers[COUNT, :, -1] = (
                counts.reshape(-1, width).take(cells, 1),
                sizes,
            )
        layers[:, :, np.flatnonzero(bins.is_common[bin_mask])] = 0
        return layers


def nodes_per_batch(bins: FeatureBins) -> int:
    """Return the number of nodes that a task aggregates or splits in one batch."""
    return min(max(MAX_BINS_PER_BATCH // (len(bins) + 1), 1), MAX_NODES_PER_BATCH)


def _goes_left(local_bins: np.ndarray, first: int, n_left: int) -> np.ndarray:
    return (local_bins - first if first else local_bins) < n_left


def _iter_slices(size: int, step: int = _SLICE_LENGTH) -> Iterator[slice]:
    return (slice(start, start + step) for start in range(0, size, step))


def pack_derivatives(derivatives: np.ndarray) -> np.ndarray:
    """Pack each row's gradient and Hessian into a complex number so one addition sums both."""
    grad_hess = np.empty(derivatives.shape[1], complex)
    grad_hess.real, grad_hess.imag = derivatives
    return grad_hess


@dataclass(frozen=True, eq=False)
class OccupiedBins:
    """Sparse histograms holding only the occupied bins, sorted by node and then by bin.

    Attributes:
        node: The node index of each entry. ``bin_no`` holds its bin number.
        sums: Two or three layers of per-entry sums, including the common bins.
        totals: Per-node totals for the same layers.
    """

    bins: FeatureBins
    node: np.ndarray
    bin_no: np.ndarray
    sums: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(cls, histograms: np.ndarray, bins: FeatureBins) -> "OccupiedBins":
        totals = histograms[:, :, -1].copy()
        sums = histograms[:, :, :-1].copy()
        uncommon_sums = np.add.reduceat(sums, bins.starts, axis=2)
        sums[:, :, bins.common] = totals[:, :, None] - uncommon_sums
        sums = sums.reshape(len(sums), -1)
        # Every row has a fixed-point Hessian of at least 1.
        occupied = np.flatnonzero(sums[H] > 0)
        return cls(
            bins, *np.divmod(occupied, len(bins)), sums.take(occupied, axis=1), totals
        )

    @cached_property
    def firsts(self) -> np.ndarray:
        """Start offset of each (node, feature) segment."""
        feature = self.bins.feature_of.take(self.bin_no)
        is_start = np.ones(len(feature), bool)
        is_start[1:] = (feature[1:] != feature[:-1]) | (self.node[1:] != self.node[:-1])
        return np.flatnonzero(is_start)

    def sums_of(
        self,
        data: BinnedRows,
        node_rows: Sequence[np.ndarray],
        grad_hess: np.ndarray,
        totals: np.ndarray,
    ) -> np.ndarray:
        """Return gradient and Hessian ``sums`` for a row subset of each node, given its totals."""
        width = len(self.bins) + 1
        rows = np.concatenate(node_rows)
        cells = self.node * width + self.bin_no
        # Rows only fall in occupied and common bins, so the other bins need not be zeroed.
        dense_sums = np.empty(len(node_rows) * width, complex)
        dense_sums[cells] = dense_sums[width - 1 :: width] = 0
        dense_sums.reshape(-1, width)[:, self.bins.common[self.bins.columnar]] = 0
        starts = np.repeat(np.arange(0, len(dense_sums), width), [*map(len, node_rows)])
        data.add_to(dense_sums, rows, grad_hess.take(rows), starts)
        grad_hess = dense_sums.take(cells)
        sums = np.empty((2, len(cells)), np.int64)
        sums[G], sums[H] = grad_hess.real, grad_hess.imag
        common = np.flatnonzero(self.bins.is_common.take(self.bin_no))
        node_idx = self.node.take(common)
        segment = node_idx * self.bins.n_features + self.bins.feature_of.take(
            self.bin_no.take(common)
        )
        for layer, total in zip(sums, totals):
            layer[common] += total.take(node_idx) - np.add.reduceat(
                layer, self.firsts
            ).take(segment)
        return sums

    def narrowed(
        self, sums: np.ndarray, totals: np.ndarray, node_mask: np.ndarray
    ) -> "OccupiedBins":
        """Build one child's histogram per node in ``node_mask`` from its sums over these bins."""
        idx = np.flatnonzero((sums[H] > 0) & node_mask.take(self.node))
        node_idx = (node_mask.cumsum() - 1).take(self.node.take(idx))
        return OccupiedBins(
            self.bins,
            node_idx,
            self.bin_no.take(idx),
            sums.take(idx, axis=1),
            totals[:, node_mask],
        )

    def followed_by(self, other: "OccupiedBins") -> "OccupiedBins":
        """Concatenate these histograms with those of ``other``."""
        arrays = self.node, self.bin_no, self.sums, self.totals
        other_arrays = (
            other.node + self.totals.shape[1],
            other.bin_no,
            other.sums,
            other.totals,
        )
        return OccupiedBins(self.bins, *map(np.hstack, zip(arrays, other_arrays)))


def can_split(nodes: np.ndarray, params: BoostParams) -> np.ndarray:
    """Return a mask of the nodes whose depth, weight and row count allow a split."""
    has_min_weight = nodes["sum_h"] >= 2 * (
        params.min_child_weight - objective.WEIGHT_TOLERANCE
    )
    return (
        has_min_weight
        & (nodes["n_rows"] > 1)
        & (nodes["node_no"] < 2**params.max_depth - 1)
    )


def split_nodes(
    node_nos: np.ndarray, occupied: OccupiedBins, params: BoostParams, scale: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the best split, if any, for each node. Row counts require the third histogram layer.

    Returns:
        The nodes; their left and right children as leaves, with shape (nodes, 2); and the
        children's sums per layer. Nodes without a split have empty children.
    """
    bins = occupied.bins
    totals = occupied.totals
    n_nodes = len(node_nos)
    min_hessian = max((params.min_child_weight - objective.WEIGHT_TOLERANCE) * scale, 1)

    def compute_scores(sum_g: np.ndarray, sum_h: np.ndarray) -> np.ndarray:
        return objective.node_scores(sum_g / scale, sum_h / scale, params)

    best_score = np.zeros(n_nodes)
    last_bin = np.zeros(n_nodes, np.intp)
    best_left = np.zeros_like(totals)
    missing_left = np.zeros(n_nodes, bool)
    for default_left, node_idx, bin_no, left_sums in _candidates(occupied):
        scores = np.empty(len(node_idx))
        for chunk in _iter_slices(len(node_idx)):
            left_g = left_sums[G, chunk]
            left_h = left_sums[H, chunk]
            right_h = totals[H].take(node_idx[chunk]) - left_h
            right_scores = compute_scores(
                totals[G].take(node_idx[chunk]) - left_g, right_h
            )
            np.add(compute_scores(left_g, left_h), right_scores, out=scores[chunk])
            scores[chunk] *= np.minimum(left_h, right_h) >= min_hessian
        for i, (start, end) in enumerate(
            pairwise(node_idx.searchsorted(range(n_nodes + 1)).tolist())
        ):
            if (
                start < end
                and scores[best_idx := start + scores[start:end].argmax()]
                > best_score[i]
            ):
                best_score[i], missing_left[i] = scores[best_idx], default_left
                last_bin[i], best_left[:, i] = bin_no[best_idx], left_sums[:, best_idx]

    gain = best_score - compute_scores(totals[G], totals[H])
    is_split = gain > objective.MIN_GAIN
    nodes = _make_leaves(node_nos, totals, params, scale)
    nodes["feature"][is_split] = bins.feature_of[last_bin[is_split]]
    nodes["threshold"][is_split] = bins.lower[last_bin[is_split] + 1]
    nodes["missing_left"][is_split] = missing_left[is_split]
    nodes["gain"][is_split] = gain[is_split]
    child_sums = np.stack([best_left, totals - best_left], axis=2) * is_split[:, None]
    return (
        nodes,
        _make_leaves(2 * node_nos[:, None] + [1, 2], child_sums, params, scale),
        child_sums,
    )


def _candidates(occupied: OccupiedBins) -> Iterator[tuple]:
    """Yield candidate splits, first with missing values routed left and then right.

    Each tuple holds the missing-left flag and the splits' nodes, last left bins and left sums.
    """
    node_idx = occupied.node
    bin_no = occupied.bin_no
    starts = occupied.firsts
    # A feature's bins sum to the node totals, so subtracting those resets the cumulative sum.
    left_sums = occupied.sums.copy()
    prev_node_idx = node_idx.take(starts[:-1])
    for layer, total in zip(left_sums, occupied.totals):
        layer[starts[1:]] -= total.take(prev_node_idx)
    np.cumsum(left_sums, axis=1, out=left_sums)
    yield True, node_idx, bin_no, left_sums

    n_inner = np.diff(starts, append=len(node_idx)) - 2
    try_missing_right = (n_inner > 0) & np.isnan(
        occupied.bins.lower.take(bin_no.take(starts))
    )
    missing_idx = starts[try_missing_right]
    n_inner = n_inner[try_missing_right]
    idx = np.repeat(missing_idx + 1 + n_inner - n_inner.cumsum(), n_inner)
    idx += np.arange(len(idx))
    missing_sums = np.repeat(left_sums.take(missing_idx, axis=1), n_inner, axis=1)
    yield False, node_idx.take(idx), bin_no.take(idx), left_sums.take(
        idx, axis=1
    ) - missing_sums


def _make_leaves(
    node_nos: np.ndarray, sums: np.ndarray, params: BoostParams, scale: float
):
    nodes = np.zeros(node_nos.shape, NODE_DTYPE)
    nodes["node_no"], nodes["feature"] = node_nos, LEAF
    nodes["sum_g"], nodes["sum_h"] = sums[G] / scale, sums[H] / scale
    nodes["value"] = objective.leaf_values(nodes["sum_g"], nodes["sum_h"], params)
    if len(sums) > COUNT:
        nodes["n_rows"] = sums[COUNT]
    return nodes


class _Frontier(NamedTuple):
    """A batch of nodes pending a split, with their histograms."""

    node_nos: np.ndarray
    occupied: OccupiedBins

    def followed_by(self, other: "_Frontier") -> "_Frontier":
        node_nos = np.append(self.node_nos, other.node_nos)
        return _Frontier(node_nos, self.occupied.followed_by(other.occupied))


def grow_subtrees(
    node_nos: np.ndarray,
    data: BinnedRows,
    node_idx: np.ndarray,
    derivatives: np.ndarray,
    params: BoostParams,
    scale: float,
) -> np.ndarray:
    """Grow the given small nodes to full depth from their rows and return all resulting nodes.

    Nodes are split depth-first in small batches, so memory usage does not scale with tree width.
    """
    batch_size = nodes_per_batch(data.bins)
    all_nodes = []
    rows_by_node = {
        node_no: np.flatnonzero(node_idx == i)
        for i, node_no in enumerate(node_nos.tolist())
    }
    grad_hess = pack_derivatives(derivatives)
    for batch in _iter_slices(len(node_nos), batch_size):
        node_rows = [*map(rows_by_node.get, node_nos[batch].tolist())]
        rows = np.concatenate(node_rows)
        histograms = data.histograms(
            rows, [*map(len, node_rows)], grad_hess.take(rows), 2
        )
        stack = [_Frontier(node_nos[batch], OccupiedBins.of(histograms, data.bins))]
        while stack:
            nodes, frontiers = _split_frontier(
                stack.pop(), data, rows_by_node, grad_hess, params, scale
            )
            all_nodes += nodes
            if (
                len(frontiers) == 2
                and sum(len(part.node_nos) for part in frontiers) <= batch_size
            ):
                frontiers = [frontiers[0].followed_by(frontiers[1])]
            stack += frontiers
    return np.concatenate(all_nodes, dtype=NODE_DTYPE)


def _split_frontier(
    frontier: _Frontier,
    data: BinnedRows,
    rows_by_node: dict[int, np.ndarray],
    grad_hess: np.ndarray,
    params: BoostParams,
    scale: float,
) -> tuple[list[np.ndarray], list[_Frontier]]:
    """Split the nodes of a frontier.

    Only the smaller child of each split is aggregated; its sibling is derived by histogram
    subtraction. ``rows_by_node`` holds the rows of every current leaf and is updated in place.

    Returns:
        The nodes and their children, and the frontiers of splittable smaller and larger children.
    """
    node_nos, occupied = frontier
    parents, children, child_sums = split_nodes(node_nos, occupied, params, scale)
    parents["n_rows"] = [len(rows_by_node[node_no]) for node_no in node_nos.tolist()]
    is_split = parents["feature"] != LEAF
    no_rows = np.empty(0, np.intp)
    data.divide(parents[is_split], rows_by_node)
    child_rows = [
        rows_by_node.get(node_no, no_rows)
        for node_no in children["node_no"].ravel().tolist()
    ]
    children["n_rows"] = np.reshape([*map(len, child_rows)], (-1, 2))
    nodes = [parents, children[is_split].ravel()]
    splittable = can_split(children, params)
    if not splittable.any():
        return nodes, []

    smaller = 2 * np.arange(len(parents)) + children["n_rows"].argmin(axis=1)
    smaller_rows = [
        child_rows[i] if needed else no_rows
        for i, needed in zip(smaller, splittable.any(1))
    ]
    totals = child_sums.reshape(2, -1)
    smaller_sums = occupied.sums_of(data, smaller_rows, grad_hess, totals[:, smaller])
    frontiers = []
    for child_idx, sums in (
        (smaller, smaller_sums),
        (smaller ^ 1, occupied.sums - smaller_sums),
    ):
        if (node_mask := splittable.take(child_idx)).any():
            child_bins = occupied.narrowed(sums, totals[:, child_idx], node_mask)
            frontiers.append(
                _Frontier(children["node_no"].take(child_idx[node_mask]), child_bins)
            )
    return nodes, frontiers
