"""Distributed training of multiple trees at once, following PLANET (Panda et al., 2009).

All trees in a boosting round, across classes, folds and trials, share each pass over the data.

* Large nodes are split level by level. Each partition computes partial histograms, a shuffle
  merges them by node group, and only the best splits are collected. Shuffle volume depends on the
  number of nodes and bins, not on the row count. Children of the largest nodes use histogram
  subtraction: only the smaller child is aggregated, and its sibling is derived from the parent.
* A node is small if its rows take fewer bytes than its remaining histograms would. A final shuffle
  sends those rows to tasks that build the subtrees locally. Exact node sizes are known by then, so
  no such group exceeds ``MAX_BRANCH_ROWS`` or ``MAX_BRANCH_BYTES``.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import batched
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelftime.boosting import objective
from shelftime.boosting.bins import FeatureBins
from shelftime.boosting.examples import ExampleBlock, TrainingTable, read_blocks
from shelftime.boosting.exchange import Message, exchange
from shelftime.boosting.histograms import (
    BinnedRows,
    OccupiedBins,
    grow_subtrees,
    can_split,
    nodes_per_batch,
    pack_derivatives,
    split_nodes,
)
from shelftime.boosting.params import BoostParams
from shelftime.boosting.sampling import sample_rows
from shelftime.boosting.tree import LEAF, Tree

# A non-root node only qualifies as small if it is within these limits on row count and on the size
# of its rows in the task that builds its subtree.
MAX_BRANCH_ROWS = objective.MAX_ROWS_PER_SUM
MAX_BRANCH_BYTES = 64 << 20

# Maximum nodes per reduce group. Groups shrink if their partial histograms exceed the byte limit.
NODES_PER_GROUP = 32
GROUP_BYTES = 32 << 20

# Histogram memory budget per task. Tree levels that exceed it take multiple passes.
MAX_HISTOGRAM_BYTES = 96 << 20

# Collect histograms instead of shuffling if their total size across partitions is below this limit.
MAX_COLLECTED_BYTES = 8 << 20

# Only the histograms of a tree's largest nodes are cached, up to this many at a time. They are sent
# to every task, so their total size across all trees is also capped.
MAX_CACHED_HISTOGRAMS = 64
MAX_KEPT_BYTES = 48 << 20

# Per-row shuffle overhead on top of the bins: length, padding, probability and class.
_SHUFFLE_BYTES_PER_ROW = 13


@dataclass(frozen=True)
class TreeSpec:
    """Training specification for a single tree.

    Attributes:
        output: Index of the output in the examples' ``probabilities`` that the tree corrects.
        held_out: The fold excluded from training, or -1 for none.
        features: Candidate split features, in ascending order.
        scale: Fixed-point scale factor used to sum the derivatives.
    """

    params: BoostParams
    round_no: int
    class_no: int
    output: int
    held_out: int
    features: tuple[int, ...]
    scale: float

    def learns_from(self, block: ExampleBlock) -> np.ndarray:
        """Return a mask of the block's rows that are used to train this tree."""
        sampled = sample_rows(self.params, self.round_no, self.class_no, block.draw)
        return sampled & (block.fold != self.held_out)

    def outcomes(
        self, block: ExampleBlock, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows' predicted probabilities and binary labels for this tree's class."""
        probability = block.per_output("probabilities")[self.output].take(rows)
        return probability, block.label.take(rows) == self.class_no


@dataclass(frozen=True)
class _PartitionMapper:
    """Map-side operations applied to each partition during a pass.

    Attributes:
        groups: A (tree number, leaf node numbers) pair for each leaf group.
    """

    bins: FeatureBins
    specs: Sequence[TreeSpec]
    trees: Sequence[Tree]
    groups: Sequence[tuple[int, Sequence[int]]]

    def histograms(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Message]:
        """Yield the partition's histograms by group, and its losses under an extra group key."""
        sums = {}
        losses = 0
        batch_size = nodes_per_batch(self.bins)
        for block in read_blocks(self.bins, batches):
            losses = losses + np.frombuffer(block.buffers["losses"], np.int64)
            for group_no, spec, leaf_rows in self._routed(block):
                for start in range(0, len(leaf_rows), batch_size):
                    layers = self._summed(
                        block, spec, leaf_rows[start : start + batch_size]
                    )
                    if group_no not in sums:
                        sums[group_no] = np.zeros(
                            (3, len(leaf_rows), layers.shape[2]), np.int64
                        )
                    sums[group_no][:, start : start + batch_size] += layers
        yield len(self.groups), losses
        yield from sums.items()

    def rows(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Message]:
        """Yield each group's rows, projected to its tree's candidate features."""
        for block in read_blocks(self.bins, batches):
            for group_no, spec, leaf_rows in self._routed(block):
                rows = np.concatenate(leaf_rows)
                leaf_idx = np.repeat(
                    np.arange(len(leaf_rows), dtype=np.uint8), [*map(len, leaf_rows)]
                )
                data = block.selected(spec.features).take(rows)
                yield group_no, (data.arrays(), leaf_idx, *spec.outcomes(block, rows))

    def _summed(
        self, block: ExampleBlock, spec: TreeSpec, leaf_rows: list[np.ndarray]
    ) -> np.ndarray:
        rows = np.concatenate(leaf_rows)
        sizes = [*map(len, leaf_rows)]
        grad_hess = pack_derivatives(
            objective.compute_derivatives(*spec.outcomes(block, rows), spec.scale)
        )
        return block.data.histograms(
            rows, sizes, grad_hess, 3, self._offered[spec.features]
        )

    @cached_property
    def _offered(self) -> dict[tuple[int, ...], np.ndarray]:
        """Boolean masks over all features, keyed by each tree's candidate features."""
        return {
            features: np.bincount(features, minlength=self.bins.n_features) > 0
            for features in {spec.features for spec in self.specs}
        }

    def _routed(
        self, block: ExampleBlock
    ) -> Iterator[tuple[int, TreeSpec, list[np.ndarray]]]:
        """Yield each group's number, its tree spec, and the block's training rows per leaf."""
        groups_by_tree = defaultdict(dict)
        for group_no, (tree_no, node_nos) in enumerate(self.groups):
            groups_by_tree[tree_no][group_no] = node_nos
        for tree_no, groups in groups_by_tree.items():
            spec = self.specs[tree_no]
            leaves = [no for group in groups.values() for no in group]
            train_mask = spec.learns_from(block)
            leaf_rows = iter(
                block.data.rows_by_node(self.trees[tree_no], train_mask, leaves)
            )
            for group_no, node_nos in groups.items():
                yield group_no, spec, [next(leaf_rows) for _ in node_nos]


class _GrowthResult(NamedTuple):
    """New and updated nodes, and the histograms to cache for the next level."""

    nodes: np.ndarray
    histograms: dict[int, np.ndarray]


@dataclass(frozen=True)
class _LeafGroup:
    """Leaves of one tree that are reduced in the same task, and their reduce-side operations.

    Attributes:
        parents: Cached parent histograms, keyed by leaf. These leaves' siblings are also split.
    """

    tree_no: int
    spec: TreeSpec
    bins: FeatureBins
    node_nos: Sequence[int]
    parents: Mapping[int, np.ndarray]

    def siblings(self) -> list[int]:
        return [_sibling_node_no(node_no) for node_no in self.parents]

    def split_once(
        self, parts: Iterable[np.ndarray], keep_from_rows: int
    ) -> _GrowthResult:
        merged = reduce(np.add, parts)
        sibling_histograms = [
            parent[:, None] - merged[:, [self.node_nos.index(node_no)]]
            for node_no, parent in self.parents.items()
        ]
        histograms = np.concatenate([merged, *sibling_histograms], axis=1)
        node_nos = np.array([*self.node_nos, *self.siblings()])
        spec = self.spec
        occupied = OccupiedBins.of(histograms, self._bins())
        nodes, children, _ = split_nodes(node_nos, occupied, spec.params, spec.scale)
        is_split = nodes["feature"] != LEAF
        to_cache = np.flatnonzero(is_split & (nodes["n_rows"] >= keep_from_rows))
        return _GrowthResult(
            self._with_table_features(
                np.concatenate([nodes, children[is_split]], axis=None)
            ),
            {int(node_nos[i]): histograms[:, i].copy() for i in to_cache},
        )

    def finish(self, parts: Iterable[tuple]) -> _GrowthResult:
        arrays, *row_metadata = zip(*parts)
        node_idx, *outcomes = map(np.concatenate, row_metadata)
        data = BinnedRows.joined(self._bins(), arrays)
        spec = self.spec
        derivatives = objective.compute_derivatives(*outcomes, spec.scale)
        nodes = grow_subtrees(
            np.array(self.node_nos),
            data,
            node_idx,
            derivatives,
            spec.params,
            spec.scale,
        )
        return _GrowthResult(self._with_table_features(nodes), {})

    def _bins(self) -> FeatureBins:
        return self.bins.select(self.spec.features)[0]

    def _with_table_features(self, nodes: np.ndarray) -> np.ndarray:
        """Map tree-local feature indices back to the table's feature indices."""
        is_split = nodes["feature"] != LEAF
        nodes["feature"][is_split] = np.take(
            self.spec.features, nodes["feature"][is_split]
        )
        return nodes


def _sibling_node_no(node_no: int) -> int:
    return node_no + 1 if node_no % 2 else node_no - 1


class TreeGrower:
    """Grows one tree per spec. The constructor runs the first pass, which splits the roots.

    ``blocks`` holds the table's blocks with their current ``probabilities`` and ``losses``.

    Attributes:
        losses: Losses summed over all blocks, aggregated during the first pass.
    """

    def __init__(
        self, table: TrainingTable, blocks: DataFrame, specs: Sequence[TreeSpec]
    ):
        self._table = table
        self._blocks = blocks
        self._specs = specs
        row_bytes = (
            table.bins.n_features + table.mean_entries
        ) * table.bins.dtype.itemsize
        self._small = min(
            MAX_BRANCH_ROWS, int(MAX_BRANCH_BYTES / row_bytes), table.n_rows - 1
        )
        self._n_tasks = max(
            table.n_partitions, blocks.sparkSession.sparkContext.defaultParallelism
        )
        self.trees = [Tree.root_only() for _ in specs]
        self._open = [{0: table.n_rows} for _ in specs]
        self._histograms = [{} for _ in specs]
        n_bins = np.bincount(table.bins.feature_of)
        self._node_bytes = [
            3 * 8 * (1 + n_bins[list(spec.features)].sum()) for spec in specs
        ]
        self.losses = self._split_large_nodes()

    def finish(self) -> list[Tree]:
        """Run the remaining passes and return the completed trees."""
        while any(map(self._nodes_to_sum, range(len(self.trees)))):
            self._split_large_nodes()
        self._finish_small_nodes()
        return self.trees

    def _is_small(self, tree_no: int, node_no: int, n_rows: int) -> bool:
        table, spec = self._table, self._specs[tree_no]
        n_entries = table.mean_entries * len(spec.features) / table.bins.n_features
        row_bytes = _SHUFFLE_BYTES_PER_ROW + n_entries * table.bins.dtype.itemsize
        n_levels = spec.params.max_depth + 1 - (node_no + 1).bit_length()
        histogram_bytes = (
            (2**n_levels - 1) * int(self._node_bytes[tree_no]) * table.n_partitions
        )
        return n_rows <= min(self._small, histogram_bytes / row_bytes)

    def _split_large_nodes(self) -> np.ndarray:
        """Split as many large nodes as fit in one pass, and return the summed losses."""
        groups, n_bytes = [], 0
        for tree_no in range(len(self.trees)):
            to_sum = self._nodes_to_sum(tree_no)
            max_nodes = GROUP_BYTES // (
                self._node_bytes[tree_no] * self._table.n_partitions
            )
            for node_nos in batched(to_sum, min(max(max_nodes, 1), NODES_PER_GROUP)):
                if n_bytes < MAX_HISTOGRAM_BYTES:
                    parents = {
                        no: to_sum[no] for no in node_nos if to_sum[no] is not None
                    }
                    groups.append(self._group(tree_no, node_nos, parents))
                    n_bytes += len(node_nos) * self._node_bytes[tree_no]
        max_cached = min(
            MAX_CACHED_HISTOGRAMS, MAX_KEPT_BYTES // max(sum(self._node_bytes), 1)
        )
        keep_from_rows = max(self._small, self._table.n_rows // (max_cached + 1)) + 1
        shuffled = n_bytes * self._table.n_partitions > MAX_COLLECTED_BYTES
        split_fn = partial(_LeafGroup.split_once, keep_from_rows=keep_from_rows)
        return self._run_pass(groups, _PartitionMapper.histograms, split_fn, shuffled)[
            len(groups)
        ]

    def _nodes_to_sum(self, tree_no: int) -> dict[int, np.ndarray | None]:
        """Map each node to aggregate to its parent's cached histogram, or to None.

        Selects every large node, or the smaller of it and its sibling if the parent is cached.
        """
        tree, to_sum = self.trees[tree_no], {}
        for node_no, n_rows in self._open[tree_no].items():
            if not self._is_small(tree_no, node_no, n_rows):
                parent = self._histograms[tree_no].get((node_no - 1) // 2)
                candidates = (
                    [node_no]
                    if parent is None
                    else sorted([node_no, _sibling_node_no(node_no)])
                )
                to_sum[
                    candidates[
                        tree.nodes["n_rows"][tree.positions(candidates)].argmin()
                    ]
                ] = parent
        return to_sum

    def _finish_small_nodes(self) -> None:
        """Grow all remaining nodes to full depth, in groups of bounded row count."""
        n_pending_rows = sum(sum(sizes.values()) for sizes in self._open)
        max_rows = min(self._small, n_pending_rows // (2 * self._n_tasks))
        sized_groups = [
            (n_rows, self._group(tree_no, node_nos, {}))
            for tree_no, sizes in enumerate(self._open)
            for n_rows, node_nos in _bundle_nodes(sizes, max_rows)
        ]
        if sized_groups:
            groups = [
                group
                for _, group in sorted(sized_groups, key=itemgetter(0), reverse=True)
            ]
            self._run_pass(
                groups, _PartitionMapper.rows, _LeafGroup.finish, shuffled=True
            )

    def _group(
        self, tree_no: int, node_nos: Sequence[int], parents: Mapping
    ) -> _LeafGroup:
        return _LeafGroup(
            tree_no, self._specs[tree_no], self._table.bins, node_nos, parents
        )

    def _run_pass(
        self,
        groups: list[_LeafGroup],
        map_fn: Callable,
        reduce_fn: Callable,
        shuffled: bool,
    ):
        def reduce_group(group_no: int, parts: Iterable):
            return (
                reduce_fn(groups[group_no], parts)
                if group_no < len(groups)
                else sum(parts)
            )

        leaves = [(group.tree_no, group.node_nos) for group in groups]
        results = exchange(
            self._blocks,
            partial(
                map_fn,
                _PartitionMapper(self._table.bins, self._specs, self.trees, leaves),
            ),
            reduce_group,
            n_tasks=min(len(groups), self._n_tasks) if shuffled else 0,
        )
        nodes_by_tree = [[tree.nodes] for tree in self.trees]
        for group_no, group in enumerate(groups):
            sizes = self._open[group.tree_no]
            histograms = self._histograms[group.tree_no]
            nodes, new_histograms = results[group_no]
            nodes_by_tree[group.tree_no].append(nodes)
            histograms.update(new_histograms)
            sizes.update(
                nodes[can_split(nodes, group.spec.params)][
                    ["node_no", "n_rows"]
                ].tolist()
            )
            for node_no in (*group.node_nos, *group.siblings()):
                sizes.pop(node_no, None)
                histograms.pop((node_no - 1) // 2, None)
        self.trees = [Tree(np.concatenate(parts)) for parts in nodes_by_tree]
        return results


def _bundle_nodes(
    sizes: dict[int, int], max_rows: int
) -> Iterator[tuple[int, list[int]]]:
    """Yield (row count, nodes) batches. Only single-node batches may exceed ``max_rows``."""
    batch, n_rows = [], 0
    for node_no in sorted(sizes, key=sizes.get):
        if batch and (
            n_rows + sizes[node_no] > max_rows or len(batch) == NODES_PER_GROUP
        ):
            yield n_rows, batch
            batch, n_rows = [], 0
        batch.append(node_no)
        n_rows += sizes[node_no]
    if batch:
        yield n_rows, batch
