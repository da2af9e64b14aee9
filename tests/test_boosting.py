"""Test distributed training for reproducibility and against a brute-force check of every node."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelftime.boosting import ensemble, growth, objective, sampling, training
from shelftime.boosting.exact import ExactSplitFinder
from shelftime.boosting.examples import TrainingTable
from shelftime.boosting.params import BoostParams
from shelftime.boosting.training import TrainingRun, Training, train, train_runs
from shelftime.features import FillWith
from tests.helpers import column
from tests.synthetic import LABELS, VALUES, create_examples_df

GBTREE_PARAMS = BoostParams(max_depth=5, min_child_weight=4)
DART_PARAMS = GBTREE_PARAMS.updated(
    {
        "booster": "dart",
        "rate_drop": 0.3,
        "one_drop": 1,
        "subsample": 0.7,
        "colsample_bytree": 0.6,
    }
)
VALUES_WITH_NAN = np.where(VALUES == 0, np.nan, VALUES)


@pytest.fixture(scope="module")
def table(spark):
    return TrainingTable.build(create_examples_df(spark))


def softmax(margins):
    return np.exp(margins) / np.exp(margins).sum(axis=1, keepdims=True)


def check_tree(tree, g, h, sample_mask, sampled_features, params):
    """Assert that every node matches the exhaustive-search optimum; return each row's leaf value."""
    nodes = {int(node["node_no"]): node for node in tree.nodes}
    outputs = np.zeros(len(g))

    def soft_threshold_gradient(rows):
        return np.sign(g[rows].sum()) * max(abs(g[rows].sum()) - params.reg_alpha, 0)

    def score(rows):
        return soft_threshold_gradient(rows) ** 2 / (h[rows].sum() + params.reg_lambda)

    def compute_gain(rows, left_mask):
        children = rows & left_mask, rows & ~left_mask
        if min(h[child].sum() for child in children) < max(
            params.min_child_weight - 1e-9, 1e-12
        ):
            return 0
        return sum(map(score, children)) - score(rows)

    def goes_left(feature, threshold, missing_left):
        values = VALUES_WITH_NAN[:, feature]
        return np.where(np.isnan(values), missing_left, values < threshold)

    def visit(node_id, node_mask):
        node = nodes.pop(node_id)
        rows = node_mask & sample_mask
        sums = rows.sum(), g[rows].sum(), h[rows].sum()
        assert (node["n_rows"], node["sum_g"], node["sum_h"]) == pytest.approx(
            sums, abs=1e-8
        )
        best_gain = max(
            compute_gain(rows, goes_left(feature, threshold, missing_left))
            for feature in sampled_features
            for threshold in np.unique(VALUES_WITH_NAN[:, feature])
            for missing_left in (False, True)
        )
        if node["feature"] < 0:
            assert (
                best_gain <= 1e-6
                or math.floor(math.log2(node_id + 1)) == params.max_depth
            )
            value = (
                -params.learning_rate
                * soft_threshold_gradient(rows)
                / (h[rows].sum() + params.reg_lambda)
            )
            assert node["value"] == pytest.approx(value, abs=1e-9)
            outputs[node_mask] = value
            return
        left_mask = goes_left(node["feature"], node["threshold"], node["missing_left"])
        assert node["feature"] in sampled_features and node_id < 2**params.max_depth - 1
        assert node["gain"] == pytest.approx(best_gain) == compute_gain(rows, left_mask)
        visit(2 * node_id + 1, node_mask & left_mask)
        visit(2 * node_id + 2, node_mask & ~left_mask)

    visit(0, np.ones(len(g), bool))
    assert not nodes
    return outputs


def check_run(run, hashes):
    """Check each tree and loss of a run against the reference formulas; return class probabilities."""
    params, outputs, weights = run.params, [], []

    def predict_proba(exclude=()):
        contributions = (
            w * out
            for i, (w, out) in enumerate(zip(weights, outputs))
            if i not in exclude
        )
        return softmax(sum(contributions, np.zeros((len(LABELS), 3))))

    for round_no, dropped in enumerate(run.dropped):
        for class_no, p in enumerate(predict_proba(exclude=dropped).T):
            sample_mask = sampling.sample_rows(params, round_no, class_no, hashes)
            sampled_features = sampling.sample_features(
                params, round_no, class_no, VALUES.shape[1]
            )
            tree = run.trees[len(outputs)]
            g = p - (LABELS == class_no)
            h = 2 * p * (1 - p)
            leaf_values = check_tree(tree, g, h, sample_mask, sampled_features, params)
            outputs.append(np.outer(leaf_values, np.eye(3)[class_no]))
        k, r = len(dropped), params.learning_rate / 3
        normalization = {
            "tree": (k / (k + r), 1 / (k + r)),
            "forest": (1 / (1 + r), 1 / (1 + r)),
        }
        dropped_scale, new_weight = normalization[params.normalize_type]
        weights = [
            w * dropped_scale if i in dropped else w for i, w in enumerate(weights)
        ]
        weights += [new_weight if k else 1.0] * 3
        loss = -np.log(predict_proba()[np.arange(len(LABELS)), LABELS]).mean()
        assert run.train_loss[round_no] == pytest.approx(loss)
    assert run.weights == pytest.approx(weights)
    return predict_proba()


def assert_same_model(actual, expected):
    assert [t.nodes.tolist() for t in actual.trees] == [
        t.nodes.tolist() for t in expected.trees
    ]
    assert actual.weights == expected.weights


def test_every_node_weight_loss_and_prediction_matches_brute_force(spark, table):
    variants = [
        GBTREE_PARAMS,
        GBTREE_PARAMS.updated(
            {"alpha": 0, "lambda": 0, "min_child_weight": 0, "max_depth": 3}
        ),
        GBTREE_PARAMS.updated({"subsample": 1e-9}),
        DART_PARAMS,
        DART_PARAMS.updated(
            {"sample_type": "weighted", "normalize_type": "forest", "seed": 4}
        ),
    ]
    examples_df = create_examples_df(spark)
    hashes = np.array(column(examples_df.withColumn("draw", F.xxhash64("id")), "draw"))
    for run in train_runs(table, [TrainingRun(params) for params in variants], 4):
        scored_df = (
            run.ensemble(table).score(examples_df, F.col("features")).orderBy("id")
        )
        predicted = scored_df.select("p0", "p1", "p2").collect()
        np.testing.assert_allclose(predicted, check_run(run, hashes))
        assert all(run.dropped[1:]) == (run.params.booster == "dart")


@pytest.mark.parametrize(
    "limits",
    [
        {"MAX_BRANCH_ROWS": 0, "MAX_COLLECTED_BYTES": 0, "NODES_PER_GROUP": 2},
        {"MAX_BRANCH_ROWS": 90, "MAX_HISTOGRAM_BYTES": 3000},
    ],
    ids=["histograms at every level", "several passes per level"],
)
def test_model_is_independent_of_partitioning_and_batching(
    spark, table, monkeypatch, setting, limits
):
    expected = train(table, DART_PARAMS, 2)
    for name, value in limits.items():
        monkeypatch.setattr(growth, name, value)
    monkeypatch.setattr("shelftime.boosting.examples.MAX_PARTITION_BYTES", 100_000)
    monkeypatch.setattr("shelftime.boosting.examples.BLOCK_ROWS", 40)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "15")
    repartitioned = TrainingTable.build(
        create_examples_df(spark).orderBy(F.desc("id")).coalesce(1)
    )
    assert (
        repartitioned.blocks.count()
        > 2 * repartitioned.blocks.rdd.getNumPartitions()
        > 8
    )
    assert_same_model(train(repartitioned, DART_PARAMS, 2), expected)


def test_training_recovers_from_cleared_cache(spark, table, monkeypatch):
    expected = train(table, DART_PARAMS, 5)
    monkeypatch.setattr(training, "CHECKPOINT_INTERVAL", 2)
    run = TrainingRun(DART_PARAMS)
    with Training(table, [run]) as session:
        for _ in range(5):
            session.boost()
            spark.catalog.clearCache()
    assert_same_model(run, expected)


def test_loss_only_run_retains_trees_only_for_dart(table):
    runs = [
        TrainingRun(params, for_losses_only=loss_only)
        for params in (GBTREE_PARAMS, DART_PARAMS)
        for loss_only in (False, True)
    ]
    gbtree, gbtree_loss_only, dart, dart_loss_only = train_runs(table, runs, 3)
    assert (gbtree_loss_only.train_loss, dart_loss_only.train_loss) == (
        gbtree.train_loss,
        dart.train_loss,
    )
    assert not any(gbtree_loss_only.trees) and all(dart_loss_only.trees)


@pytest.mark.parametrize("n_rows", [1, 600, 10**6, 10**10, 10**12])
def test_fixed_point_scale_keeps_derivative_sums_exact(n_rows):
    scale = objective.fixed_point_scale(n_rows, 3)
    assert (
        scale > 2**20
        and n_rows * scale < 2**63
        and min(n_rows, 120_000) * scale < 2**53
    )


def test_heavy_hitter_uses_one_bin_and_leaves_the_rest_for_split_finding(spark):
    values = [-999.0] * 5700 + [*map(float, range(1, 301))]
    rows = [(i, int(value > 150), [value]) for i, value in enumerate(values)]
    examples_df = spark.createDataFrame(
        rows, "id long, label int, features array<double>"
    )
    for options, n_bins in (({}, 256), ({"max_bins": 16}, 16)):
        binned = TrainingTable.build(examples_df, **options)
        _, heavy_hitter_count, *other_counts = np.bincount(
            binned.bins.assign(np.c_[values]).ravel()
        )
        assert (heavy_hitter_count, len(other_counts)) == (5700, n_bins - 1) and max(
            other_counts
        ) <= 600 / (n_bins - 1)
        root = train(binned, BoostParams(num_class=2, max_depth=1), 1).trees[0].nodes[0]
        assert root["threshold"] == 150.5


def test_bins_follow_quantiles_and_extreme_values_are_routed_as_trained(spark):
    values = [-math.inf, -1e-300, 0.0, 5e-324, math.inf, *map(float, range(1, 996))]
    rows = [(i, i % 2 if i < 5 else 1, [value]) for i, value in enumerate(values)]
    examples_df = spark.createDataFrame(
        rows, "id long, label int, features array<double>"
    )
    coarse_table = TrainingTable.build(examples_df, max_bins=4, missing=math.nan)
    assert (
        np.bincount(coarse_table.bins.assign(np.c_[values]).ravel()).tolist()
        == [0] + [250] * 4
    )

    extremes_df = examples_df.where("id < 5")
    extremes_table = TrainingTable.build(extremes_df, missing=math.nan)
    params = BoostParams(num_class=2, reg_alpha=0, reg_lambda=0, min_child_weight=0)
    scored_df = (
        train(extremes_table, params, 1)
        .ensemble(extremes_table)
        .score(extremes_df, F.col("features"))
    )
    assert [round(p) for p in column(scored_df, "p1")] == [0, 1, 0, 1, 0]


def test_tree_is_single_leaf_when_no_split_has_gain(spark):
    rows = [(i, 0 if i < 6 else 1, [7.0]) for i in range(9)]
    examples_df = spark.createDataFrame(
        rows, "id long, label int, values array<double>"
    )
    binned = TrainingTable.build(examples_df, features="values")
    stumps = ExactSplitFinder(examples_df, ["x"], GBTREE_PARAMS).boost_stumps(1)
    for model in (train(binned, GBTREE_PARAMS, 1).ensemble(binned), stumps):
        leaf_values = [member.tree.nodes["value"].tolist() for member in model.trees]
        assert leaf_values == [[pytest.approx(0.04)], [0], [pytest.approx(-0.04)]]


def test_stump_splits_at_midpoint_of_non_missing_values_ignoring_zeros(spark):
    rows = [(label, [value]) for label, value in [(0, -999.0), (1, 0.0), (1, 5.0)] * 10]
    examples_df = spark.createDataFrame(rows, "label int, values array<double>")
    root = (
        ExactSplitFinder(examples_df, ["x"], GBTREE_PARAMS)
        .boost_stumps(1)
        .trees[0]
        .tree.nodes[0]
    )
    assert (root["threshold"], root["missing_left"]) == (-497, False)


def test_rejects_invalid_examples_and_parameters(spark, table):
    examples_df = create_examples_df(spark)
    with pytest.raises(ValueError, match="at least one example"):
        TrainingTable.build(examples_df.limit(0))
    with pytest.raises(ValueError, match="null or negative label"):
        TrainingTable.build(
            examples_df.withColumn("label", F.nullif("label", F.lit(1)))
        )
    with pytest.raises(ValueError, match="greater num_class"):
        train(table, BoostParams(num_class=2), 1)
    with pytest.raises(ValueError, match="subsample=0, booster='linear'"):
        BoostParams(subsample=0, booster="linear")
    with pytest.raises(ValueError, match="only objective"):
        GBTREE_PARAMS.updated({"objective": "reg:linear"})


def test_sampling_matches_configured_rates():
    hashes = np.arange(20_000)
    first_mask, second_mask = (
        sampling.sample_rows(DART_PARAMS, 0, class_no, hashes) for class_no in (0, 1)
    )
    assert (first_mask.mean(), (first_mask & second_mask).mean()) == pytest.approx(
        (0.7, 0.49), abs=0.015
    )
    assert (
        len(
            sampling.sample_features(
                GBTREE_PARAMS.updated({"colsample_bytree": 0.4}), 0, 0, 179
            )
        )
        == 71
    )

    weighted_params = DART_PARAMS.updated(
        {"sample_type": "weighted", "one_drop": 0, "skip_drop": 0.5}
    )
    dropped_by_round = [
        sampling.sample_dropped_trees(weighted_params, round_no, [1.0, 3.0])
        for round_no in range(4000)
    ]
    rates = [sum(i in dropped for dropped in dropped_by_round) / 4000 for i in (0, 1)]
    assert rates == pytest.approx([0.5 * 0.3 * 0.5, 0.5 * 0.3 * 1.5], abs=0.02)
    assert (
        sampling.sample_dropped_trees(
            DART_PARAMS.updated({"skip_drop": 1}), 3, [1.0] * 9
        )
        == []
    )
