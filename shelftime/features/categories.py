"""Ordinal encoding for categorical columns of any cardinality.

Spark's ``StringIndexer`` keeps every label in driver memory, which rules it out for
high-cardinality columns such as URLs. This module keeps the dictionaries in a DataFrame instead.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftime.features.elementwise import AsText
from shelftime.features.step import Block, Phase, Step, temp_column_name
from shelftime.functions.sql_text import string_literal
from shelftime.operators import lookup
from shelftime.operators.columns import melt
from shelftime.operators.ordered import number_rows


@dataclass(frozen=True)
class EncodeCategories(Step):
    """Encode each column's distinct strings as zero-based codes, in code point order.

    Columns are converted with ``AsText``, so missing values become the category 'nan'. Values
    unseen during fitting map to null, or fail the job if ``strict`` is set. All columns share one
    scan, one aggregation and one sort.
    """

    strict: bool = False

    def fit(self, block: Block) -> Step:
        if not block.columns:
            return AsText()
        melted_df = melt(AsText().apply(block).values(), value_column="category")
        counts_df = melted_df.groupBy("column_name", "category").agg(
            F.count("*").alias("n_rows")
        )
        entries_df = number_rows(counts_df, ["column_name", "category"], "entry_no")
        size_expr = lookup.estimate_table_bytes(
            entries_df.select("category", "column_name")
        )
        summary = (
            entries_df.groupBy("column_name")
            .agg(F.min("entry_no"), size_expr)
            .collect()
        )
        defaults = dict.fromkeys(block.columns, 0)
        return CategoryCodes(
            entries_df,
            first_entries=defaults | {name: offset for name, offset, _ in summary},
            sizes=defaults | {name: n_bytes for name, _, n_bytes in summary},
            strict=self.strict,
        )


@dataclass(frozen=True, eq=False)
class CategoryCodes(Step):
    """A fitted ``EncodeCategories``, with one dictionary per column.

    The smallest dictionaries share one broadcast, up to the broadcast limit. The rest share one
    shuffle join, in which hot keys such as 'nan' are salted.

    Attributes:
        entries: A DataFrame of ``column_name``, ``category``, ``n_rows`` and ``entry_no``, a
            global row number across all dictionaries.
        first_entries: Each column's minimum ``entry_no``.
        sizes: The estimated size in bytes of each column's dictionary.
    """

    entries: DataFrame
    first_entries: Mapping[str, int]
    sizes: Mapping[str, int]
    strict: bool = False
    phase: ClassVar[Phase] = Phase.REREADS_ROWS

    def dictionary(self) -> DataFrame:
        """Return the ``code`` and frequency (``n_rows``) per ``column_name`` and ``category``."""
        offsets_sql = ", ".join(
            f"{string_literal(name)}, {offset}L"
            for name, offset in self.first_entries.items()
        )
        code_expr = f"entry_no - map({offsets_sql})[column_name] AS code"
        return self.entries.selectExpr("column_name", "category", code_expr, "n_rows")

    def apply(self, block: Block) -> Block:
        text_cols = AsText().apply(block).columns
        output_names = {name: temp_column_name() for name in text_cols}
        dictionary_df = self.dictionary()
        join_key = "concat(column_name, chr(0), category)"

        def build_lookup_args(names: list[str]) -> tuple[dict[str, Column], DataFrame]:
            keys = {
                output_names[name]: F.concat(F.lit(f"{name}\0"), text_cols[name])
                for name in names
            }
            entries_df = dictionary_df.where(F.col("column_name").isin(names))
            return keys, entries_df.selectExpr(join_key, "code")

        broadcast_cols = self._small_columns(
            lookup.get_broadcast_limit(block.frame.sparkSession)
        )
        shuffle_cols = [name for name in text_cols if name not in broadcast_cols]
        df = lookup.broadcast_lookup(block.frame, *build_lookup_args(broadcast_cols))
        counts_df = dictionary_df.where(
            F.col("column_name").isin(shuffle_cols)
        ).selectExpr(join_key, "n_rows")
        df = lookup.shuffle_lookup(
            df, *build_lookup_args(shuffle_cols), block.keys, block.frame, counts_df
        )
        codes = {
            name: self._checked(name, text_cols[name], F.expr(output_names[name]))
            for name in text_cols
        }
        return block.derive(codes, df)

    def _small_columns(self, max_bytes: int) -> list[str]:
        names = sorted(self.sizes, key=self.sizes.get)
        cumulative_sizes = accumulate(self.sizes[name] for name in names)
        return [
            name for name, total in zip(names, cumulative_sizes) if total <= max_bytes
        ]

    def _checked(self, name: str, category: Column, code: Column) -> Column:
        if not self.strict:
            return code
        message = F.format_string(
            "The fit never saw '%s' in column %s.", category, F.lit(name)
        )
        return F.coalesce(code, F.raise_error(message))
