"""The base class for feature steps, and the block of columns passed between steps."""

import itertools
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from enum import IntEnum
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DataType

_temp_column_counter = itertools.count()


def temp_column_name() -> str:
    """Return a unique name for a temporary column."""
    return f"_working_{next(_temp_column_counter)}"


@dataclass(frozen=True, eq=False)
class Block:
    """Named column expressions over a DataFrame.

    Most steps only rewrite the expressions, so a whole mapper compiles to a few projections. A step
    that needs a join adds temporary columns to the DataFrame and preserves its rows.

    Attributes:
        frame: The underlying DataFrame.
        keys: The columns that uniquely identify a row.
        columns: The column expressions, keyed by feature name.
        slots: The element names of each vector or array feature column.
    """

    frame: DataFrame
    keys: Sequence[str]
    columns: Mapping[str, Column]
    slots: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def values(self) -> DataFrame:
        """Select only the block's columns, aliased to their feature names."""
        return self.frame.select(*self.columns.values()).toDF(*self.columns)

    def types(self) -> dict[str, DataType]:
        """Return the data type of each column."""
        return {column.name: column.dataType for column in self.values().schema}

    def only(self) -> tuple[str, Column]:
        """Return the single column's name and expression. Raise unless there is exactly one."""
        if len(self.columns) != 1:
            raise ValueError(f"This step takes one column, not {list(self.columns)}.")
        return next(iter(self.columns.items()))

    def derive(
        self,
        columns: Mapping[str, Column],
        df: DataFrame | None = None,
        slots: Mapping[str, Sequence[str]] | None = None,
    ) -> "Block":
        """Return a new block with the given columns over the same rows."""
        df = self.frame if df is None else df
        return replace(self, frame=df, columns=columns, slots=slots or {})

    def map(self, func: Callable[[Column], Column]) -> "Block":
        """Return a new block with ``func`` applied to each column."""
        return self.derive(
            {name: func(column) for name, column in self.columns.items()}
        )


class Phase(IntEnum):
    """The order in which a mapper applies chains. This affects performance only, not results.

    Chains without joins run first, so that long text is reduced before any shuffle. Chains that
    rescan the input run next, so that they do not recompute another chain's join.
    """

    ROW_BY_ROW = 0
    REREADS_ROWS = 1
    JOINS = 2


class Step:
    """A single transformation in a chain.

    A stateless step implements ``apply``. A stateful step implements ``fit`` and returns another
    step holding the fitted state. To be saved with its mapper, that step must be a dataclass
    whose fields are plain values, DataFrames, module-level functions or other such dataclasses.
    """

    phase: ClassVar[Phase] = Phase.ROW_BY_ROW

    def fit(self, block: Block) -> "Step":
        """Fit on the block and return the step to apply."""
        return self

    def preparation(self) -> "Step | None":
        """Return the expensive preprocessing shared by ``fit`` and ``apply``, if any.

        Both methods must also accept the preprocessed block as input.
        """
        return None

    def apply(self, block: Block) -> Block:
        """Transform the block and return the result."""
        raise TypeError(f"{type(self).__name__} must be fitted before it is applied.")
