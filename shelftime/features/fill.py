"""Impute null and NaN values with a constant or a column statistic."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from shelftime.features.step import Block, Step
from shelftime.functions.values import nan_to_null
from shelftime.operators import statistics

STATISTICS = {
    "mean": statistics.means,
    "max": statistics.compute_maxima,
    "median": statistics.compute_medians,
    "approximate_median": statistics.approximate_medians,
    "mode": statistics.compute_modes,
}


@dataclass(frozen=True)
class FillWith(Step):
    """Fill missing values using a single constant or a mapping from column name to value."""

    value: Any = "unknown"

    def apply(self, block: Block) -> Block:
        filled = {}
        for name, data_type in block.types().items():
            value = self.value[name] if isinstance(self.value, Mapping) else self.value
            column = block.columns[name]
            if isinstance(data_type, (DoubleType, FloatType)):
                column = nan_to_null(column)
            if isinstance(data_type, StringType) and value is not None:
                value = str(value)
            elif isinstance(value, str):
                column = column.cast("string")
            filled[name] = F.coalesce(column, F.lit(value))
        return block.derive(filled)


@dataclass(frozen=True)
class FillMissing(Step):
    """Impute missing values with one of ``STATISTICS`` per column. All-null columns stay null."""

    statistic: str

    def __post_init__(self):
        if self.statistic not in STATISTICS:
            raise ValueError(
                f"Unknown statistic {self.statistic!r}; use one of {[*STATISTICS]}."
            )

    def fit(self, block: Block) -> FillWith:
        return FillWith(STATISTICS[self.statistic](block.values()))
