"""Feature matrices stored as a vector column with feature names in ``pyspark.ml`` metadata."""

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftime.functions.sql_text import quote_identifier

FEATURES = "features"


def with_feature_names(
    df: DataFrame, names: Sequence[str], column: str = FEATURES
) -> DataFrame:
    """Store feature names in a vector column's metadata, which survives a Parquet round trip."""
    attributes = [{"idx": i, "name": name} for i, name in enumerate(names)]
    ml_attr = {"attrs": {"numeric": attributes}, "num_attrs": len(names)}
    return df.withMetadata(column, {"ml_attr": ml_attr})


def feature_names(df: DataFrame, column: str = FEATURES) -> list[str]:
    """Return the feature names of a vector or array column, defaulting to ``f<index>``."""
    ml_attr = df.schema[column].metadata.get("ml_attr", {})
    n_features = ml_attr.get("num_attrs")
    if n_features is None:
        n_features = (
            df.agg(F.max(F.array_size(to_dense_array(df, column)))).first()[0] or 0
        )
    groups = ml_attr.get("attrs", {}).values()
    names = {
        attribute["idx"]: attribute.get("name")
        for group in groups
        for attribute in group
    }
    return [names.get(i) or f"f{i}" for i in range(n_features)]


def to_dense_array(df: DataFrame, column: str = FEATURES) -> Column:
    """Convert a vector or numeric array column to an array of doubles."""
    if isinstance(df.schema[column].dataType, VectorUDT):
        return vector_to_array(F.col(quote_identifier(column)))
    return F.col(quote_identifier(column)).cast("array<double>")


def to_compact_values(df: DataFrame, column: str = FEATURES) -> Column:
    """Convert a feature column to a compact form for transfer to Python workers.

    Vectors are unwrapped to structs to preserve sparsity. Arrays use ``to_dense_array``.
    """
    if isinstance(df.schema[column].dataType, VectorUDT):
        return F.unwrap_udt(F.col(quote_identifier(column)))
    return to_dense_array(df, column)


def explode_nonzero_entries(df: DataFrame, column: str = FEATURES) -> DataFrame:
    """Explode non-zero elements to ``feature_index`` and ``feature_value``, keeping other columns."""
    other_cols = [quote_identifier(name) for name in df.columns if name != column]
    unwrapped_df = df.select(
        *other_cols, F.unwrap_udt(F.col(quote_identifier(column))).alias("parts")
    )
    return (
        unwrapped_df.selectExpr(
            *other_cols, "parts.indices", "posexplode(parts.values) AS (place, stored)"
        )
        .where("stored != 0")
        .selectExpr(
            *other_cols,
            "coalesce(indices[place], place) AS feature_index",
            "stored AS feature_value",
        )
    )
