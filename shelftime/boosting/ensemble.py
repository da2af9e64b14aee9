"""Scoring with a trained tree ensemble, and conversion to and from a node table."""

import hashlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from shelftime.boosting.examples import as_matrix, rows_per_matrix
from shelftime.boosting.tree import (
    LEAF,
    NODE_DTYPE,
    DenseRows,
    Tree,
    batch_by_node_count,
)
from shelftime.functions.probability import array_to_columns, probability_columns
from shelftime.session import ship_package
from shelftime.storage import materialize

# Models are broadcast, saved and loaded in parts of at most this many nodes (60 bytes per node).
MAX_NODES = 4_000_000

_TREE_FIELDS = (
    ("round_no", np.int32),
    ("class_no", np.int32),
    ("tree_weight", np.float64),
)


class WeightedTree(NamedTuple):
    """A tree whose weighted leaf values contribute to the margin of one class."""

    round_no: int
    class_no: int
    tree_weight: float
    tree: Tree


@dataclass(frozen=True, eq=False)
class Ensemble:
    """Trees ordered by boosting round. Scoring is a narrow transformation with no shuffle.

    Attributes:
        missing: The feature value treated as missing, in addition to null and NaN.
    """

    trees: Sequence[WeightedTree]
    feature_names: Sequence[str]
    n_classes: int
    missing: float = 0.0

    def parts(self) -> list["Ensemble"]:
        """Split into size-limited ensembles with additive margins. Most models fit in one part."""
        tree_batches = batch_by_node_count(
            self.trees, lambda member: member.tree, MAX_NODES
        )
        return [replace(self, trees=trees) for trees in tree_batches]

    def fingerprint(self) -> str:
        """Return a hash of all model state that affects scores."""
        digest = hashlib.sha256(
            f"{[*self.feature_names]} {self.n_classes} {self.missing}".encode()
        )
        for _, class_no, weight, tree in self.trees:
            digest.update(
                f"{class_no} {weight} {len(tree.nodes)}".encode() + tree.nodes.tobytes()
            )
        return digest.hexdigest()

    def first_rounds(self, n_rounds: int) -> "Ensemble":
        """Return the ensemble truncated to its first ``n_rounds`` boosting rounds."""
        return replace(
            self, trees=[member for member in self.trees if member.round_no < n_rounds]
        )

    def margins_by_round(self, matrix: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each round number and its cumulative (classes, rows) margins, reusing one array."""
        data = DenseRows(matrix, self.missing)
        rows = np.arange(len(matrix))
        margins = np.zeros((self.n_classes, len(matrix)))
        for round_no, round_trees in groupby(
            self.trees, key=lambda member: member.round_no
        ):
            for _, class_no, weight, tree in round_trees:
                margins[class_no] += weight * tree.predict(data, rows)
            yield round_no, margins

    def final_margins(self, matrix: np.ndarray) -> np.ndarray:
        """Return the (classes, rows) margins after all rounds."""
        margins = np.zeros((self.n_classes, len(matrix)))
        for _, margins in self.margins_by_round(matrix):
            continue
        return margins

    def batch_margins(self, feature_batch: pa.Array) -> np.ndarray:
        """Compute ``final_margins`` for an Arrow column, densifying one slice at a time."""
        n_features = len(self.feature_names)
        step = rows_per_matrix(n_features)
        slices = (
            feature_batch.slice(i, step)
            for i in range(0, len(feature_batch) or 1, step)
        )
        return np.hstack(
            [self.final_margins(as_matrix(chunk, n_features)) for chunk in slices]
        )

    def margins(self, features: Column) -> Column:
        """Return an array column of class margins for array or ``to_compact_values`` features."""
        return reduce(
            _add_margins, (part._margins_at_once(features) for part in self.parts())
        )

    def with_margins(
        self, df: DataFrame, features: Column, output_col: str
    ) -> DataFrame:
        """Add the class margins as ``output_col``.

        Non-streaming DataFrames are materialised between the parts of a large model, so each task
        holds only one part in memory.
        """
        first_part, *remaining_parts = self.parts()
        df = df.withColumn(output_col, first_part.margins(features))
        for part in remaining_parts:
            df = df if df.isStreaming else materialize(df, "margins")
            df = df.withColumn(
                output_col, _add_margins(F.col(output_col), part.margins(features))
            )
        return df

    def _margins_at_once(self, features: Column) -> Column:
        spark = SparkSession.active()
        ship_package(spark)
        broadcast_ensemble = spark.sparkContext.broadcast(self)

        def tree_margins(feature_batch: pa.Array) -> pa.Array:
            ensemble = broadcast_ensemble.value
            margins = ensemble.batch_margins(feature_batch)
            offsets = np.arange(0, margins.size + 1, ensemble.n_classes, dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, margins.T.ravel())

        return F.arrow_udf(tree_margins, ArrayType(DoubleType()))(features)

    def score(self, df: DataFrame, features: Column) -> DataFrame:
        """Add the class probability columns ``p0``, ``p1`` and so on."""
        probabilities = probability_columns(
            array_to_columns(F.col("_margins"), self.n_classes)
        )
        scored_df = self.with_margins(df, features, "_margins")
        return scored_df.select("*", *probabilities).drop("_margins")

    def split_counts(self) -> list[tuple[int, int]]:
        """Return (feature, split count) for used features, by descending count, then by feature."""
        features_per_tree = (
            member.tree.split_features().tolist() for member in self.trees
        )
        counts = Counter(
            feature for features in features_per_tree for feature in features
        )
        return sorted(counts.items(), key=lambda pair: (-pair[1], pair[0]))

    def node_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per node. Split columns are null for leaves, ``leaf_value`` for splits."""
        nodes = np.concatenate(
            [np.empty(0, NODE_DTYPE), *(member.tree.nodes for member in self.trees)]
        )
        sizes = np.array([len(member.tree.nodes) for member in self.trees], np.intp)
        is_leaf = nodes["feature"] == LEAF
        columns = {
            name: np.repeat(
                np.array([getattr(member, name) for member in self.trees], dtype), sizes
            )
            for name, dtype in _TREE_FIELDS
        }
        columns |= {
            "node_no": nodes["node_no"].astype(np.int32),
            "feature_index": pa.array(nodes["feature"].copy(), mask=is_leaf),
            "threshold": pa.array(nodes["threshold"].copy(), mask=is_leaf),
            "missing_left": pa.array(nodes["missing_left"].copy(), mask=is_leaf),
            "gain": pa.array(nodes["gain"].copy(), mask=is_leaf),
            "leaf_value": pa.array(nodes["value"].copy(), mask=~is_leaf),
            **{name: nodes[name].copy() for name in ("n_rows", "sum_g", "sum_h")},
        }
        return spark.createDataFrame(pa.table(columns))

    @classmethod
    def from_nodes(
        cls,
        table: pa.Table,
        feature_names: Sequence[str],
        n_classes: int,
        missing: float = 0.0,
    ) -> "Ensemble":
        """Build an ensemble from a collected ``node_table``. Training statistics are optional."""
        table = table.sort_by([("round_no", "ascending"), ("class_no", "ascending")])
        nodes = np.zeros(table.num_rows, NODE_DTYPE)
        sources = {
            name: name for name in NODE_DTYPE.names if name in table.column_names
        }
        for name, source in (
            sources | {"feature": "feature_index", "value": "leaf_value"}
        ).items():
            fill_value = NODE_DTYPE[name].type(LEAF if name == "feature" else 0).item()
            nodes[name] = table[source].fill_null(fill_value).to_numpy()

        tree_keys = zip(*(table[name].to_pylist() for name, _ in _TREE_FIELDS))
        trees, start = [], 0
        for tree_key, group in groupby(tree_keys):
            end = start + sum(1 for _ in group)
            trees.append(WeightedTree(*tree_key, Tree(nodes[start:end])))
            if not trees[-1].tree.is_whole():
                raise ValueError(
                    "The tree of round {} and class {} lacks nodes.".format(*tree_key)
                )
            start = end
        return cls(trees, tuple(feature_names), n_classes, missing)


def _add_margins(margins: Column, other_margins: Column) -> Column:
    return F.zip_with(margins, other_margins, lambda x, y: x + y)


def collect_nodes(node_table: DataFrame) -> pa.Table:
    """Collect a node table to the driver in batches of about ``MAX_NODES`` rows."""
    table = node_table.limit(MAX_NODES + 1).toArrow()
    if table.num_rows <= MAX_NODES:
        return table
    n_parts = node_table.count() // MAX_NODES + 1
    parts = (
        node_table.where(f"pmod(round_no, {n_parts}) = {part}")
        for part in range(n_parts)
    )
    return pa.concat_tables([part.toArrow() for part in parts])
