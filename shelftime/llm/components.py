"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftime.llm.salting import SaltedGroups
from shelftime.storage import ScratchTable


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``least``, its component's minimum node, omitting that node itself.

    ``input_edges`` has two node columns. The iteration count is logarithmic in component size.
    Each iteration is materialised to truncate the lineage, and high-degree nodes are salted.
    """
    table = ScratchTable(_orient_edges(input_edges.toDF("node", "other")), "links")
    while not _is_star_forest(edges := table.read()):
        previous = table
        table = ScratchTable(_apply_small_star(_apply_large_star(edges)), "links")
        previous.discard()
    return edges.toDF("node", "least")


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoint_exprs = ("greatest(node, other) AS node", "least(node, other) AS other")
    return edges.where("node != other").selectExpr(*endpoint_exprs).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("least"), F.count("*"))
    )
    return (
        nodes.toDF("node", "least", "degree")
        .where("least < node AND degree > 1")
        .count()
        == 0
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return SaltedGroups(edges, ["node"], "other").with_totals(
        F.min("other").alias("least")
    )


def _apply_large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).where(
        "other > node"
    )
    return larger_neighbours.select("other", F.least("node", "least")).toDF(
        "node", "other"
    )


def _apply_small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = F.expr("IF(other = least, node, other)")
    return (
        _with_min_neighbour(edges)
        .select(source_node, "least")
        .toDF("node", "other")
        .distinct()
    )


def local_connected_components(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Label each node with its component's minimum node, within a task. Node ids start at 0."""
    labels = np.arange(n_nodes)
    while (labels_differ := np.not_equal(*labels[edges])).any():
        edges = labels[edges[:, labels_differ]]
        np.minimum.at(labels, edges.max(axis=0), edges.min(axis=0))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels
