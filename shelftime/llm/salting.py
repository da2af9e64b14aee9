"""Group aggregation with a salted join back to the input rows, to handle data skew.

Each row gets a salt, and each group's summary lists the salts it uses. Joining on key and salt
spreads a hot key across all tasks, while summaries are replicated only for the salts in use.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftime.session import get_shuffle_partitions

SALTS = "salts"
MAX_SALTS = 4096


class SaltedGroups:
    """A salted DataFrame grouped by ``keys``, which must be non-null.

    The DataFrame is read twice. ``salt_source_col`` must be deterministic and vary within a group.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], salt_source_col: str):
        n_salts = min(MAX_SALTS, 2 * get_shuffle_partitions(df.sparkSession))
        self._rows = df.withColumn(
            "salt", F.pmod(F.xxhash64(salt_source_col), F.lit(n_salts))
        )
        self._keys = list(keys)

    def summarize(self, *aggregates: Column) -> DataFrame:
        """Return one row per group with its keys, aggregates and ``salts``."""
        return self._rows.groupBy(*self._keys).agg(
            *aggregates, F.collect_set("salt").alias(SALTS)
        )

    def attach(self, summary_df: DataFrame) -> DataFrame:
        """Inner join ``summary_df`` to the input rows on the group keys and salt."""
        exploded_df = summary_df.withColumn("salt", F.explode(SALTS)).drop(SALTS)
        return self._rows.join(exploded_df, [*self._keys, "salt"]).drop("salt")

    def with_totals(self, *aggregates: Column) -> DataFrame:
        """Add group aggregates to every row, equivalent to a window partitioned by the keys."""
        return self.attach(self.summarize(*aggregates))
