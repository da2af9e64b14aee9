"""Tests for the number of data passes and the memory usage of a training round."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from shelftime.boosting import growth, objective, training
from shelftime.boosting.bins import FeatureBins
from shelftime.boosting.examples import TrainingTable
from shelftime.boosting.histograms import BinnedRows, grow_subtrees
from shelftime.boosting.params import BoostParams
from shelftime.boosting.training import train
from shelftime.boosting.tree import LEAF, NODE_DTYPE, DenseRows, Tree


def generate_examples(spark, n_rows):
    features = "array(id % 2 + 1, id % 7 + 1, id % 11 + 1) AS features"
    label = "int(id % 2 + (id % 7 + id % 11) DIV 9) AS label"
    return spark.range(n_rows, numPartitions=2).selectExpr("id", label, features)


def test_small_nodes_grow_into_subtrees_without_extra_passes(spark, monkeypatch):
    table = TrainingTable.build(generate_examples(spark, 150_000))
    passes, exchange = [], growth.exchange
    monkeypatch.setattr(
        growth, "exchange", lambda *a, **k: passes.append(a) or exchange(*a, **k)
    )
    train(table, BoostParams(max_depth=14), 1)
    # One pass each for the roots, the subtrees and the losses.
    assert len(passes) == 3


def test_subtree_growth_bounds_memory_with_many_features_and_bins():
    n_rows = 2000
    n_features = 300
    rng = np.random.default_rng(0)
    bins = FeatureBins(
        np.tile([np.nan, *range(256)], n_features), np.arange(n_features) * 257
    )
    matrix = rng.integers(0, 256, (n_rows, n_features)).astype(float)
    matrix[:, 10:][rng.random((n_rows, n_features - 10)) > 0.02] = np.nan
    data = BinnedRows.from_matrix(bins, matrix)
    scale = objective.fixed_point_scale(n_rows, 2)
    derivatives = objective.compute_derivatives(
        matrix[:, :10].mean(axis=1) / 256, np.zeros(n_rows), scale
    )
    params = BoostParams(max_depth=8, min_child_weight=0, reg_alpha=0, reg_lambda=0)

    tracemalloc.start()
    root = np.zeros(n_rows, int)
    tree = Tree(grow_subtrees(root[:1], data, root, derivatives, params, scale))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    leaf_row_counts = np.bincount(
        tree.route(data, np.arange(n_rows)), minlength=len(tree.nodes)
    )
    assert (
        leaf_row_counts.tolist()
        == (tree.nodes["n_rows"] * (tree.nodes["feature"] == LEAF)).tolist()
    )
    assert len(tree.nodes) > 300 and peak < 40 << 20


def test_multi_run_state_is_updated_without_copies(spark):
    table = TrainingTable.build(generate_examples(spark, 20_000))
    update = training._MarginUpdate(
        None, 3, 0, 2.0**30, [], is_first=True, is_last=True
    )
    batches = table.blocks.limit(1).toArrow().to_batches()
    tracemalloc.start()
    (state,) = training._update_blocks(
        table.bins, SimpleNamespace(value=[update] * 20), batches
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 1.3 * state.nbytes


def test_cached_histograms_respect_shared_limit_without_changing_trees(
    spark, monkeypatch
):
    table = TrainingTable.build(generate_examples(spark, 2000))
    params = BoostParams(max_depth=4)
    expected = train(table, params, 1)
    cache_sizes = []
    run_pass = growth.TreeGrower._run_pass

    def run_pass_spy(self, *args, **kwargs):
        cache_sizes.append(
            sum(hist.nbytes for cache in self._histograms for hist in cache.values())
        )
        return run_pass(self, *args, **kwargs)

    monkeypatch.setattr(growth.TreeGrower, "_run_pass", run_pass_spy)
    monkeypatch.setattr(growth, "MAX_BRANCH_ROWS", 0)
    monkeypatch.setattr(growth, "MAX_KEPT_BYTES", 2000)
    trees = train(table, params, 1).trees
    assert [t.nodes.tolist() for t in trees] == [
        t.nodes.tolist() for t in expected.trees
    ]
    assert 0 < max(cache_sizes) <= 2000


def test_worker_receives_one_block_per_batch(spark, monkeypatch):
    def count_blocks(batches):
        return (pa.record_batch({"n_blocks": [len(batch)]}) for batch in batches)

    monkeypatch.setattr("shelftime.boosting.examples.MIN_PARTITION_ROWS", 180_000)
    blocks = TrainingTable.build(generate_examples(spark, 360_000)).blocks
    assert [
        row.n_blocks
        for row in blocks.mapInArrow(count_blocks, "n_blocks long").collect()
    ] == [1] * 6


def test_feature_subset_histograms_do_not_copy_rows(spark, monkeypatch):
    table = TrainingTable.build(generate_examples(spark, 2000))
    update = training._MarginUpdate(
        None, 3, -1, 2.0**30, [], is_first=True, is_last=True
    )
    batches = table.blocks.toArrow().to_batches()
    state = training._update_blocks(
        table.bins, SimpleNamespace(value=[update]), batches
    )
    spec = growth.TreeSpec(
        BoostParams(), 0, 0, 0, held_out=-1, features=(0,), scale=2.0**30
    )
    monkeypatch.delattr(BinnedRows, "select")
    mapper = growth._PartitionMapper(table.bins, [spec], [Tree.root_only()], [(0, [0])])
    histograms = dict(mapper.histograms(state))
    # Order: missing-value bin, most common bin, the other value's bin, total.
    assert histograms[0][-1].tolist() == [[0, 0, 1000, 2000]]


def test_binned_and_dense_rows_route_to_same_leaves():
    rng = np.random.default_rng(0)
    bins = FeatureBins(
        np.tile([np.nan, -np.inf, 1, 2, np.inf], 40), np.arange(40) * 5 + 2
    )
    matrix = rng.choice([np.nan, -np.inf, 1, 1, 1, 2, np.inf], (500, 40))
    matrix[::7] = 1
    for n_splits in (0, 3, 255):
        nodes = np.zeros(2 * n_splits + 1, NODE_DTYPE)
        nodes["node_no"] = np.arange(len(nodes))
        nodes["feature"] = [*rng.integers(0, 40, n_splits), *[LEAF] * (n_splits + 1)]
        nodes["threshold"] = rng.choice([-np.inf, 1, 1.5, 2, np.inf], len(nodes))
        nodes["missing_left"] = rng.random(len(nodes)) < 0.5
        expected = Tree(nodes).route(DenseRows(matrix, np.nan), np.arange(500))
        np.testing.assert_equal(
            BinnedRows.from_matrix(bins, matrix).leaves(Tree(nodes)), expected
        )
