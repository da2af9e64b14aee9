"""The boosting loop, which trains any number of models on the same examples at once.

Margins are cached with the examples in a DataFrame and updated incrementally, so the cost of a
round does not grow with the number of earlier rounds. The DataFrame is checkpointed to shared
storage every few rounds to truncate its lineage and limit recomputation after executor loss.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field
from functools import partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql.types import BinaryType, StructField, StructType

from shelftime.boosting import objective, sampling
from shelftime.boosting.bins import FeatureBins
from shelftime.boosting.ensemble import Ensemble, WeightedTree
from shelftime.boosting.examples import (
    BLOCK_SCHEMA,
    ExampleBlock,
    TrainingTable,
    read_blocks,
)
from shelftime.boosting.growth import TreeGrower, TreeSpec
from shelftime.boosting.params import BoostParams
from shelftime.boosting.snapshots import Snapshots
from shelftime.boosting.tree import Tree, get_split_features, batch_by_node_count
from shelftime.storage import ScratchTable

NO_FOLD = -1
CHECKPOINT_INTERVAL = 12

# Approximate limit on tree nodes per broadcast (60 MB). Larger updates take multiple passes.
MAX_UPDATE_NODES = 1_000_000

# Bound on per-row loss. Derivatives are below 1, so losses divide the fixed-point scale by this.
_MAX_LOSS = 64

# Margin contributions are quantised to multiples of this, making their sums order-independent.
_MARGIN_STEP = 2.0**-40

_STATE_ARRAYS = ("margins", "probabilities", "losses")
_STATE_SCHEMA = StructType(
    [*BLOCK_SCHEMA, *(StructField(name, BinaryType()) for name in _STATE_ARRAYS)]
)


@dataclass(eq=False)
class TrainingRun:
    """Training state and history of a single model.

    Attributes:
        held_out: The validation fold, which is excluded from training.
        for_losses_only: If true, trees are discarded once applied to the margins, unless dropout
            may need them again. This keeps memory usage flat, but the run produces no model.
        trees: The trees, ordered by round and then class. ``weights`` holds their current weights.
        dropped: The indices of the trees dropped in each round.
        train_loss: The mean log loss after each trained round, keyed by round number.
        valid_loss: The same metric on the validation fold; NaN if the fold is empty.
    """

    params: BoostParams
    held_out: int = NO_FOLD
    for_losses_only: bool = False
    trees: list[Tree | None] = field(default_factory=list)
    weights: list[float] = field(default_factory=list)
    dropped: list[list[int]] = field(default_factory=list)
    train_loss: dict[int, float] = field(default_factory=dict)
    valid_loss: dict[int, float] = field(default_factory=dict)

    @property
    def n_rounds(self) -> int:
        return len(self.dropped)

    def next_dropped(self) -> list[int]:
        """Return the indices of the trees to drop in the next round."""
        return sampling.sample_dropped_trees(self.params, self.n_rounds, self.weights)

    def add_round(self, trees: Sequence[Tree]) -> None:
        """Append one tree per class and rescale the weights for this round's dropout."""
        dropped = self.next_dropped()
        factor, new_weight = sampling.dropout_weights(self.params, len(dropped))
        for tree_idx in dropped:
            self.weights[tree_idx] *= factor
        self.trees += trees
        self.weights += [new_weight] * len(trees)
        self.dropped.append(dropped)

    def ensemble(self, table: TrainingTable) -> Ensemble:
        """Build an ensemble from the trees trained so far. Dropout is not applied when scoring."""
        trees = [
            WeightedTree(*divmod(tree_idx, self.params.num_class), weight, tree)
            for tree_idx, (tree, weight) in enumerate(zip(self.trees, self.weights))
        ]
        return Ensemble(
            trees, table.feature_names, self.params.num_class, table.missing
        )


class _TreeWeightUpdate(NamedTuple):
    """An update for a tree whose weight has changed or that is dropped in the next round."""

    tree: Tree
    class_no: int
    old_weight: float
    new_weight: float
    dropped: bool


class _MarginUpdate(NamedTuple):
    """An incremental update to one run's margins. ``first_output`` is None for a new run.

    In a multi-pass update, every pass but the last stores the dropped trees' margins in the
    probabilities column so that the next pass can continue accumulating them.
    """

    first_output: int | None
    n_classes: int
    held_out: int
    scale: float
    reweightings: Sequence[_TreeWeightUpdate]
    is_first: bool
    is_last: bool

    def apply(self, block: ExampleBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the block's new margins, next-round probabilities, and loss sums and counts."""
        margins, dropped_margins = np.zeros((2, self.n_classes, len(block)))
        if self.first_output is not None:
            margins += block.per_output("margins")[self.first_output :][
                : self.n_classes
            ]
        if not self.is_first:
            dropped_margins += block.per_output("probabilities")[self.first_output :][
                : self.n_classes
            ]
        for tree, class_no, old_weight, new_weight, is_dropped in self.reweightings:
            contributions = np.outer([old_weight, new_weight], tree.nodes["value"])
            old_values, new_values = (
                np.rint(contributions / _MARGIN_STEP) * _MARGIN_STEP
            )
            leaves = block.data.leaves(tree)
            margins[class_no] += (new_values - old_values).take(leaves)
            if is_dropped:
                dropped_margins[class_no] += new_values.take(leaves)

        losses = np.rint(
            objective.log_losses(margins, block.label) * self.scale / _MAX_LOSS
        )
        is_held_out = block.fold == self.held_out
        totals = [
            np.bincount(is_held_out, losses, 2),
            np.bincount(is_held_out, minlength=2),
        ]
        prob_buffer = (
            objective.softmax(margins - dropped_margins)
            if self.is_last
            else dropped_margins
        )
        return margins, prob_buffer, np.ravel(totals).astype(np.int64)


def _update_blocks(
    bins: FeatureBins,
    updates: Broadcast[Sequence[_MarginUpdate]],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return map(partial(_update_block, updates.value), read_blocks(bins, batches))


def _update_block(
    updates: Sequence[_MarginUpdate], block: ExampleBlock
) -> pa.RecordBatch:
    """Return the block's next state as a zero-copy batch, since it is large with many runs."""
    offsets = [*accumulate((update.n_classes for update in updates), initial=0)]
    margins, prob_buffer = np.empty((2, offsets[-1], len(block)))
    losses = np.empty((len(updates), 4), np.int64)
    weight_changes = (change for update in updates for change in update.reweightings)
    block.data.spread_out(get_split_features(change.tree for change in weight_changes))
    for i, (start, end) in enumerate(pairwise(offsets)):
        margins[start:end], prob_buffer[start:end], losses[i] = updates[i].apply(block)
    buffers = [
        *map(block.buffers.get, BLOCK_SCHEMA.names),
        margins,
        prob_buffer,
        losses,
    ]
    return pa.record_batch(
        [*map(_to_single_binary_array, buffers)], _STATE_SCHEMA.names
    )


def _to_single_binary_array(content: pa.Buffer | np.ndarray) -> pa.Array:
    data = pa.py_buffer(content)
    offsets = pa.py_buffer(np.array([0, data.size], np.int32))
    return pa.Array.from_buffers(pa.binary(), 1, [None, offsets, data])


class Training:
    """Trains multiple runs one round at a time. Use as a context manager to release its storage.

    Attributes:
        runs: The active runs. Remove a run to stop training it.
    """

    def __init__(self, table: TrainingTable, runs: Sequence[TrainingRun]):
        if any(run.params.num_class <= table.highest_label for run in runs):
            raise ValueError(
                f"The label {table.highest_label} needs a greater num_class."
            )
        self.runs = list(runs)
        self._table = table
        self._state = table.blocks
        self._checkpoint = None
        self._n_updates = 0
        self._superseded = ExitStack()
        self._growing: tuple[list[TrainingRun], TreeGrower | None] = [], None
        self._first_outputs: dict[TrainingRun, int] = {}
        self._applied_weights: dict[TrainingRun, list[float]] = {}

    def __enter__(self) -> "Training":
        self._advance_state()
        return self

    def __exit__(self, *exc_info) -> None:
        self._superseded.close()
        self._state.unpersist()
        if self._checkpoint:
            self._checkpoint.discard()

    def boost(self) -> None:
        """Train one boosting round for every active run and record the losses."""
        if self._growing[0] != self.runs:
            self._start_round()
        trees = iter(self._growing[1].finish())
        for run in self.runs:
            run.add_round([next(trees) for _ in range(run.params.num_class)])
        self._advance_state()
        # One pass updates the margins, sums this round's losses and splits the next round's roots.
        self._record_losses(self._start_round().losses)
        self._superseded.close()

    def _start_round(self) -> TreeGrower:
        specs = [spec for run in self.runs for spec in self._next_trees(run)]
        self._growing = [*self.runs], TreeGrower(
            self._table, self._state.drop("margins"), specs
        )
        return self._growing[1]

    def _scale(self, run: TrainingRun) -> float:
        return objective.fixed_point_scale(self._table.n_rows, run.params.num_class)

    def _next_trees(self, run: TrainingRun) -> Iterator[TreeSpec]:
        params = run.params
        n_features = self._table.bins.n_features
        for class_no in range(params.num_class):
            yield TreeSpec(
                params,
                run.n_rounds,
                class_no,
                output=self._first_outputs[run] + class_no,
                held_out=run.held_out,
                features=sampling.sample_features(
                    params, run.n_rounds, class_no, n_features
                ),
                scale=self._scale(run),
            )

    def _take_reweightings(self, run: TrainingRun) -> list[_TreeWeightUpdate]:
        """Return a run's pending tree weight updates and mark them as applied."""
        applied_weights = self._applied_weights.get(run, [])
        applied_weights = applied_weights + [0.0] * (
            len(run.weights) - len(applied_weights)
        )
        n_classes = run.params.num_class
        dropped = set(run.next_dropped())
        weight_changes = [
            _TreeWeightUpdate(
                run.trees[i], i % n_classes, old_weight, new_weight, i in dropped
            )
            for i, (old_weight, new_weight) in enumerate(
                zip(applied_weights, run.weights)
            )
            if old_weight != new_weight or i in dropped
        ]
        self._applied_weights[run] = list(run.weights)
        if run.for_losses_only and run.params.booster != "dart":
            run.trees = [None] * len(run.trees)
        return weight_changes

    def _advance_state(self) -> None:
        """Apply new trees and weights. The state is evaluated lazily by the next job to read it."""
        pending = [
            (run, change)
            for run in self.runs
            for change in self._take_reweightings(run)
        ]
        batches = [
            *batch_by_node_count(pending, lambda pair: pair[1].tree, MAX_UPDATE_NODES)
        ]
        for batch_idx, batch in enumerate(batches):
            is_last = batch_idx == len(batches) - 1
            updates = [
                _MarginUpdate(
                    self._first_outputs.get(run),
                    run.params.num_class,
                    run.held_out,
                    self._scale(run),
                    reweightings=[change for owner, change in batch if owner is run],
                    is_first=batch_idx == 0,
                    is_last=is_last,
                )
                for run in self.runs
            ]
            self._n_updates += 1
            self._apply(
                updates, write=not is_last or self._n_updates % CHECKPOINT_INTERVAL == 0
            )

    def _apply(self, updates: Sequence[_MarginUpdate], write: bool) -> None:
        # Broadcast the trees so they are not serialised with the lineage of every later task.
        updates_bc = self._state.sparkSession.sparkContext.broadcast(updates)
        prev_df = (
            self._state.drop("probabilities") if updates[0].is_first else self._state
        )
        state_df = prev_df.mapInArrow(
            partial(_update_blocks, self._table.bins, updates_bc), _STATE_SCHEMA
        )
        self._superseded.callback(self._state.unpersist)
        if write:
            if self._checkpoint:
                self._superseded.callback(self._checkpoint.discard)
            self._checkpoint = ScratchTable(state_df, "margins")
            state_df = self._checkpoint.read()
            self._superseded.close()
        self._state = state_df.persist()
        output_offsets = accumulate((update.n_classes for update in updates), initial=0)
        self._first_outputs = dict(zip(self.runs, output_offsets))

    def _record_losses(self, totals: np.ndarray) -> None:
        for run, (sums, counts) in zip(self.runs, totals.reshape(-1, 2, 2)):
            means = (
                sums
                / (self._scale(run) / _MAX_LOSS)
                / np.where(counts > 0, counts, np.nan)
            )
            run.train_loss[run.n_rounds - 1], run.valid_loss[run.n_rounds - 1] = (
                means.tolist()
            )


def train_runs(
    table: TrainingTable, runs: Sequence[TrainingRun], n_rounds: int
) -> Sequence[TrainingRun]:
    """Train new runs together for a fixed number of rounds and return them."""
    with Training(table, runs) as training:
        for _ in range(n_rounds):
            training.boost()
    return runs


def train(
    table: TrainingTable,
    params: BoostParams,
    n_rounds: int,
    snapshot_dir: str | None = None,
) -> TrainingRun:
    """Train one model on all examples.

    If ``snapshot_dir`` is set, each completed round is saved there and training resumes after the
    last saved round. The final model is the same regardless of where a run was interrupted.
    """
    run = TrainingRun(params)
    if snapshot_dir is None:
        return train_runs(table, [run], n_rounds)[0]
    snapshots = Snapshots(table, params, snapshot_dir)
    for trees in snapshots.load()[:n_rounds]:
        run.add_round(trees)
    with Training(table, [run]) as training:
        while run.n_rounds < n_rounds:
            training.boost()
            snapshots.save(run.n_rounds - 1, run.trees[-params.num_class :])
    return run
