"""Validate, select and reshape columns."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from shelftime.functions.sql_text import quote_identifier


def require_columns(columns: Iterable[str], required: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing."""
    available = set(columns)
    missing = [name for name in dict.fromkeys(required) if name not in available]
    if missing:
        raise ValueError(f"Needed columns are absent: {', '.join(missing)}.")


def project(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename columns using a mapping of source name to target name."""
    require_columns(df.columns, column_mapping)
    return df.select(*map(quote_identifier, column_mapping)).toDF(
        *column_mapping.values()
    )


def melt(
    df: DataFrame,
    keys: Sequence[str] = (),
    name_column: str = "column_name",
    value_column: str = "value",
) -> DataFrame:
    """Unpivot the non-key columns to long format, so a single aggregation can cover them all."""
    unpivot_columns = [
        quote_identifier(name) for name in df.columns if name not in keys
    ]
    return df.unpivot(list(keys), unpivot_columns, name_column, value_column)
