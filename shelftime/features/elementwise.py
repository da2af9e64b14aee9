"""Stateless, row-wise steps that require no fitting."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelftime.features.step import Block, Step
from shelftime.functions.values import as_text


@dataclass(frozen=True)
class ElementwiseStep(Step):
    """Apply a column function or UDF to each column. Chains wrap plain functions in this step."""

    function: Callable[[Column], Column]

    def apply(self, block: Block) -> Block:
        return block.map(self.function)


@dataclass(frozen=True)
class Combine(Step):
    """Combine all columns into one by passing them as arguments to a function."""

    function: Callable[..., Column]

    def apply(self, block: Block) -> Block:
        return block.derive(
            {"_".join(block.columns): self.function(*block.columns.values())}
        )


@dataclass(frozen=True)
class AsText(Step):
    """Convert columns of any type to non-null strings. Missing values become 'nan'."""

    def apply(self, block: Block) -> Block:
        types = block.types()
        return block.derive(
            {name: as_text(block.columns[name], types[name]) for name in types}
        )


@dataclass(frozen=True)
class Length(Step):
    """Compute array sizes, and string lengths in characters or UTF-8 bytes."""

    in_bytes: bool = False

    def apply(self, block: Block) -> Block:
        string_length_fn = F.octet_length if self.in_bytes else F.length
        lengths = {}
        for name, data_type in block.types().items():
            length_fn = (
                F.array_size if isinstance(data_type, ArrayType) else string_length_fn
            )
            lengths[name] = length_fn(block.columns[name])
        return block.derive(lengths)
