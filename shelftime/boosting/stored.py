"""Load models from a ``tree_nodes`` table. Their features are a listing's ten numeric columns."""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftime.boosting.ensemble import Ensemble, collect_nodes
from shelftime.schema import MISSING_NUMBER, N_CLASSES, NUMBER_COLUMNS


def assemble_numeric_features(columns: Sequence[str] = NUMBER_COLUMNS) -> Column:
    """Assemble the numeric columns into one array, replacing null and NaN with -999."""
    filled = (f"coalesce(nanvl({name}, NULL), {MISSING_NUMBER}D)" for name in columns)
    return F.expr(f"array({', '.join(filled)})")


def load_models(tree_nodes: DataFrame) -> dict[str, Ensemble]:
    """Load all models, keyed by name. Build their input with ``assemble_numeric_features``."""
    nodes = collect_nodes(tree_nodes.withColumnRenamed("node_value", "leaf_value"))
    feature_indices = pc.index_in(nodes["feature"], pa.array(NUMBER_COLUMNS))
    if feature_indices.null_count != nodes["feature"].null_count:
        raise ValueError(
            "A stored tree splits on something other than a number column."
        )
    nodes = nodes.drop_columns("feature").append_column(
        "feature_index", feature_indices
    )
    return {
        name: Ensemble.from_nodes(
            nodes.filter(pc.equal(nodes["model_name"], name)), NUMBER_COLUMNS, N_CLASSES
        )
        for name in sorted(nodes["model_name"].unique().to_pylist())
    }


def load_model(tree_nodes: DataFrame, name: str) -> Ensemble:
    """Load a single model by name."""
    models = load_models(tree_nodes.where(F.col("model_name") == name))
    if name not in models:
        raise ValueError(f"There is no stored model named {name!r}.")
    return models[name]
