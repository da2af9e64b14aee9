"""Steps backed by lookup tables: group counts and value replacement."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftime.features.step import Block, Phase, Step, temp_column_name
from shelftime.operators.groups import count_by_group
from shelftime.operators.lookup import look_up, estimate_table_bytes
from shelftime.storage import materialize


@dataclass(frozen=True, eq=False)
class Lookup(Step):
    """Replace a block with lookup values joined on its first column. Unmatched keys yield null.

    Attributes:
        table: The lookup table: the join key followed by one column per output.
        names: The output column names.
        n_bytes: The table's estimated size, which determines the join strategy.
    """

    table: DataFrame
    names: Sequence[str]
    n_bytes: int
    phase: ClassVar[Phase] = Phase.JOINS

    @classmethod
    def of(cls, lookup_df: DataFrame, names: Sequence[str]) -> "Lookup":
        """Create a lookup by materialising the DataFrame and estimating its size."""
        columns = ["key", *(f"value_{i}" for i in range(len(names)))]
        snapshot_df = materialize(lookup_df.toDF(*columns), "lookup")
        return cls(
            snapshot_df,
            tuple(names),
            snapshot_df.agg(estimate_table_bytes(snapshot_df)).first()[0],
        )

    def apply(self, block: Block) -> Block:
        join_key = next(iter(block.columns.values()))
        lookup_df = self.table.toDF(*(temp_column_name() for _ in self.table.columns))
        joined_df = look_up(block.frame, join_key, lookup_df, self.n_bytes, block.keys)
        return block.derive(
            dict(zip(self.names, map(F.col, lookup_df.columns[1:]))), joined_df
        )


@dataclass(frozen=True)
class CountByGroup(Step):
    """Count-encode each row with its group's size at fit time. Null keys are not grouped.

    With one input column, the output is ``count_by_<group>``. With two (group and field), the
    outputs are ``count_<field>_by_<group>`` and ``distinct_count_<field>_by_<group>``. The distinct
    count is exact and treats null as a value. Both outputs share one scan and one join.
    """

    def fit(self, block: Block) -> Lookup:
        match list(block.columns):
            case [group]:
                return Lookup.of(
                    count_by_group(block.values(), group), [f"count_by_{group}"]
                )
            case [group, field]:
                names = [
                    f"count_{field}_by_{group}",
                    f"distinct_count_{field}_by_{group}",
                ]
                return Lookup.of(count_by_group(block.values(), group, field), names)
            case names:
                raise ValueError(
                    f"Counting takes a group column and at most a field, not {names}."
                )


@dataclass(frozen=True, eq=False)
class MapValues(Step):
    """Replace exact matches once using a table of (old, new) pairs. Other values are unchanged.

    For a hard-coded mapping, use ``functions.values.replace_values`` to avoid the join.
    """

    replacements: DataFrame

    def fit(self, block: Block) -> "MappedValues":
        pairs_df = self.replacements.toDF("old", "new").distinct()
        message = F.format_string("The value '%s' has several replacements.", "old")
        uniqueness_check = F.when(F.count("*") == 1, True).otherwise(
            F.raise_error(message)
        )
        lookup_df = pairs_df.groupBy("old").agg(F.first("new"), uniqueness_check)
        return MappedValues(Lookup.of(lookup_df, ["new", "found"]))


@dataclass(frozen=True, eq=False)
class MappedValues(Step):
    """A fitted ``MapValues``."""

    lookup: Lookup
    phase: ClassVar[Phase] = Phase.JOINS

    def apply(self, block: Block) -> Block:
        name, value = block.only()
        joined = self.lookup.apply(block)
        replaced = F.when(joined.columns["found"], joined.columns["new"]).otherwise(
            value
        )
        return joined.derive({name: replaced})
