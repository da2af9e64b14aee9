"""Exact split search over every distinct value, and boosted stumps built with it.

Features are not binned. Gradients and Hessians are aggregated per distinct value, and distributed
running sums give the left and right totals of every candidate split.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from shelftime.boosting import objective
from shelftime.boosting.bins import midpoint_threshold
from shelftime.boosting.ensemble import Ensemble, WeightedTree
from shelftime.boosting.examples import MIN_PARTITION_ROWS
from shelftime.boosting.params import BoostParams
from shelftime.boosting.tree import LEAF, NODE_DTYPE, Tree
from shelftime.functions.probability import TIE_TOLERANCE, probability_names
from shelftime.operators.ordered import CHUNK, RangeChunker, add_running_sums
from shelftime.session import create_iterative_session, get_shuffle_partitions
from shelftime.storage import ScratchTable

_EXPLODE_FEATURES_SQL = "posexplode(values) AS (feature, value)"


class ExactSplitFinder:
    """Exact split search on examples with a ``label`` and a ``values`` array without null or NaN.

    Zero is treated as missing. Gains within a relative tolerance of 1e-9 are tied. Ties prefer the
    lower feature index, then the lower value, then sending missing values right.
    """

    def __init__(
        self, examples: DataFrame, feature_names: Sequence[str], params: BoostParams
    ):
        table = ScratchTable(examples.select("label", "values"), "examples")
        spark = examples.sparkSession
        n_rows = table.read().count()
        n_partitions = min(
            get_shuffle_partitions(spark), 2 + n_rows // MIN_PARTITION_ROWS
        )
        self._examples = table.read(create_iterative_session(spark, n_partitions))
        self._names = tuple(feature_names)
        self._params = params
        self._classes = range(params.num_class)
        self._scale = objective.fixed_point_scale(
            n_rows, params.num_class, float_rows=0
        )
        self._chunks = RangeChunker(
            self._examples.selectExpr(_EXPLODE_FEATURES_SQL).distinct(), "value"
        )

    def first_splits(self) -> DataFrame:
        """Return the best split with positive gain per class and feature, before any boosting."""
        uniform_prob = F.lit(1 / self._params.num_class)
        df = self._examples.withColumns(
            dict.fromkeys(self._probability_names(), uniform_prob)
        )
        feature_name = F.get(F.lit(list(self._names)), "feature")
        return self._best(self._derivatives(df), ["class_no", "feature"]).select(
            "class_no",
            feature_name.alias("feature"),
            "left_max",
            "missing_left",
            "gain",
            "n_left",
            F.expr("n_all - n_left AS n_right"),
        )

    def boost_stumps(self, n_rounds: int) -> Ensemble:
        """Train an ensemble of stumps. A class with no qualifying split gets a single leaf."""
        trees = []
        for round_no in range(n_rounds):
            scored_df = self._ensemble(trees).score(self._examples, F.col("values"))
            grad_df = self._derivatives(scored_df)
            best = {
                split.class_no: split
                for split in self._best(grad_df, ["class_no"]).collect()
            }
            for k in self._classes:
                tree = (
                    self._stump(best[k]) if k in best else self._single_leaf(grad_df, k)
                )
                trees.append(WeightedTree(round_no, k, 1.0, tree))
        self._centre_thresholds(
            [member.tree for member in trees if len(member.tree.nodes) > 1]
        )
        return self._ensemble(trees)

    def _probability_names(self) -> list[str]:
        return probability_names(self._params.num_class)

    def _ensemble(self, trees: Sequence[WeightedTree]) -> Ensemble:
        return Ensemble(tuple(trees), self._names, self._params.num_class)

    def _derivatives(self, scored_df: DataFrame) -> DataFrame:
        """Return ``values`` with gradients ``g<class>`` and Hessians ``h<class>``.

        Both are fixed-point integers so that their sums are exact.
        """
        scale = f"{self._scale!r}D"
        classes = self._classes
        gradients = (
            f"bigint(rint((p{k} - int(label = {k})) * {scale})) AS g{k}"
            for k in classes
        )
        hessians = (
            f"bigint(rint(2 * p{k} * (1 - p{k}) * {scale})) AS h{k}" for k in classes
        )
        return scored_df.selectExpr("values", *gradients, *hessians)

    def _candidates(self, grad_df: DataFrame) -> DataFrame:
        """Compute left and total sums per feature, value, class and missing-value direction."""
        sum_cols = ["n", *(f"{stat}{k}" for stat in "gh" for k in self._classes)]
        per_value_df = (
            grad_df.selectExpr(_EXPLODE_FEATURES_SQL, "1L AS n", *sum_cols[1:])
            .groupBy("feature", "value")
            .agg(*(F.expr(f"sum({name}) AS {name}") for name in sum_cols))
            .selectExpr(
                "feature",
                "value",
                *(f"IF(value = 0, 0, {name}) AS {name}" for name in sum_cols),
                *(f"IF(value = 0, {name}, 0) AS missing_{name}" for name in sum_cols),
            )
        )
        running_sums_df = add_running_sums(
            self._chunks.assign(per_value_df),
            ["feature"],
            "value",
            per_value_df.columns[2:],
        )

        def split_sql(k: int, missing_left: bool) -> str:
            fields = (
                f"{name}_upto + {int(missing_left)} * missing_{name}_total AS {stat}_left, "
                f"{name}_total + missing_{name}_total AS {stat}_all"
                for stat, name in (("n", "n"), ("g", f"g{k}"), ("h", f"h{k}"))
            )
            return f"struct({k} AS class_no, {missing_left} AS missing_left, {', '.join(fields)})"

        structs = ", ".join(
            split_sql(k, side) for k in self._classes for side in (False, True)
        )
        return running_sums_df.where("n > 0 AND n_upto < n_total").selectExpr(
            "feature", CHUNK, "value AS left_max", f"inline(array({structs}))"
        )

    def _best(self, grad_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        params, scale = self._params, self._scale

        def score(g: str, h: str) -> str:
            thresholded = f"greatest(abs({g}) / {scale!r}D - {params.reg_alpha}D, 0D)"
            return f"try_divide(pow({thresholded}, 2), ({h}) / {scale!r}D + {params.reg_lambda}D)"

        min_hessian = math.ceil(
            (params.min_child_weight - objective.WEIGHT_TOLERANCE) * scale
        )
        child_scores = (
            f"{score('g_left', 'h_left')} + {score('g_all - g_left', 'h_all - h_left')}"
        )
        best_df = (
            self._candidates(grad_df)
            .withColumn("gain", F.expr(f"{child_scores} - {score('g_all', 'h_all')}"))
            .where(
                f"least(h_left, h_all - h_left) >= {min_hessian} AND gain > {objective.MIN_GAIN}"
            )
        )
        # Prune within each chunk first, so only a few candidates reach the final shuffle.
        for partition_cols in (["feature", CHUNK, "class_no"], group_cols):
            max_gain = F.max("gain").over(Window.partitionBy(*partition_cols))
            best_df = best_df.withColumn("top", max_gain).where(
                f"gain >= top * (1 - {TIE_TOLERANCE})"
            )
        window = Window.partitionBy(*group_cols).orderBy(
            "feature", "left_max", "missing_left"
        )
        return best_df.withColumn("place", F.row_number().over(window)).where(
            "place = 1"
        )

    def _nodes(self, sum_g: Sequence[int], sum_h: Sequence[int]) -> np.ndarray:
        nodes = np.zeros(len(sum_g), NODE_DTYPE)
        nodes["node_no"], nodes["feature"] = range(len(nodes)), LEAF
        nodes["sum_g"], nodes["sum_h"] = np.array([sum_g, sum_h]) / self._scale
        nodes["value"] = objective.leaf_values(
            nodes["sum_g"], nodes["sum_h"], self._params
        )
        return nodes

    def _single_leaf(self, grad_df: DataFrame, class_no: int) -> Tree:
        sum_g, sum_h = grad_df.agg(F.sum(f"g{class_no}"), F.sum(f"h{class_no}")).first()
        return Tree(self._nodes([sum_g or 0], [sum_h or 0]))

    def _stump(self, split: Row) -> Tree:
        nodes = self._nodes(
            [split.g_all, split.g_left, split.g_all - split.g_left],
            [split.h_all, split.h_left, split.h_all - split.h_left],
        )
        nodes["n_rows"] = split.n_all, split.n_left, split.n_all - split.n_left
        root = nodes[0]
        root["feature"], root["missing_left"] = split.feature, split.missing_left
        root["threshold"], root["gain"] = (
            math.nextafter(split.left_max, math.inf),
            split.gain,
        )
        return Tree(nodes)

    def _centre_thresholds(self, stumps: Sequence[Tree]) -> None:
        """Move each threshold halfway to the next non-missing value, using a single scan."""
        roots = [stump.nodes[0] for stump in stumps]
        if not roots:
            return
        value_exprs = (f"nullif(values[{root['feature']}], 0)" for root in roots)
        next_value_exprs = (
            f"min({value}) FILTER (WHERE {value} >= double('{root['threshold']}'))"
            for value, root in zip(value_exprs, roots)
        )
        for root, next_value in zip(
            roots, self._examples.selectExpr(*next_value_exprs).first()
        ):
            left_max = math.nextafter(root["threshold"], -math.inf)
            root["threshold"] = midpoint_threshold(left_max, next_value)
