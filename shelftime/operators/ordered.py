"""Ranks and running aggregates over ordered groups of any size.

A standard window sorts an entire group in one task. This module range-partitions each group into
*chunks*, applies a window within each chunk, and combines the result with the aggregate of the
preceding chunks, taken from a summary with one row per chunk.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelftime.session import get_shuffle_partitions
from shelftime.storage import materialize

CHUNK = "chunk"
CHUNKS_PER_PARTITION = 4
SAMPLES_PER_CHUNK = 20

# monotonically_increasing_id stores the row position in these low bits and the partition id above.
_POSITION_BITS = 33


class RangeChunker:
    """Split a numeric column into ordered ranges with roughly equal row counts.

    As in Spark's range partitioning, boundaries are estimated from a few samples per range. They
    affect only load balancing, never the result.
    """

    def __init__(self, frame: DataFrame, column: str):
        n_chunks = CHUNKS_PER_PARTITION * get_shuffle_partitions(frame.sparkSession)
        fraction = min(1.0, SAMPLES_PER_CHUNK * n_chunks / max(frame.count(), 1))
        samples = sorted(
            value
            for (value,) in frame.select(column).sample(fraction, seed=0).collect()
        )
        bounds = map(float, samples[SAMPLES_PER_CHUNK::SAMPLES_PER_CHUNK])
        inner_bounds = sorted({bound for bound in bounds if math.isfinite(bound)}) or [
            0.0
        ]
        self._count = len(inner_bounds) + 1
        self._bucketizer = Bucketizer(
            splits=[-math.inf, *inner_bounds, math.inf],
            inputCol=column,
            outputCol=CHUNK,
        )

    def __len__(self) -> int:
        return self._count

    def assign(self, frame: DataFrame) -> DataFrame:
        """Add a zero-based ``chunk`` index to each row."""
        # Joins on a nullable column add null filters that prevent scan reuse across branches.
        non_null_chunk = F.expr(f"coalesce(int({CHUNK}), 0)")
        return self._bucketizer.transform(frame).withColumn(CHUNK, non_null_chunk)


def _windows(group_cols: Sequence[str], order_by: str) -> tuple[str, str, str]:
    """Return SQL window specs: cumulative within a chunk, preceding chunks, and the whole group."""
    partition_by = f"PARTITION BY {', '.join(group_cols)}"
    frame_start = "ROWS BETWEEN UNBOUNDED PRECEDING"
    return (
        f"({partition_by}, {CHUNK} ORDER BY {order_by} {frame_start} AND CURRENT ROW)",
        f"({partition_by} ORDER BY {CHUNK} {frame_start} AND 1 PRECEDING)",
        f"({partition_by} ORDER BY {CHUNK} {frame_start} AND UNBOUNDED FOLLOWING)",
    )


def add_running_sums(
    chunked_df: DataFrame,
    group_cols: Sequence[str],
    order_by: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add the inclusive running sum ``<column>_upto`` and the group total ``<column>_total``.

    ``chunked_df`` must have a ``chunk`` column that is non-decreasing in ``order_by`` order. None
    of the columns involved may contain nulls.
    """
    running_window, preceding_window, group_window = _windows(group_cols, order_by)
    summary_df = (
        chunked_df.groupBy(*group_cols, CHUNK)
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in columns))
        .selectExpr(
            *group_cols,
            CHUNK,
            *(
                f"coalesce(sum({name}) OVER {preceding_window}, 0) AS {name}_carried"
                for name in columns
            ),
            *(f"sum({name}) OVER {group_window} AS {name}_total" for name in columns),
        )
    )
    return chunked_df.join(summary_df, [*group_cols, CHUNK]).selectExpr(
        *chunked_df.columns,
        *(
            f"{name}_carried + sum({name}) OVER {running_window} AS {name}_upto"
            for name in columns
        ),
        *(f"{name}_total" for name in columns),
    )


def add_running_minimum(
    chunked_df: DataFrame, group_cols: Sequence[str], order_by: str, column: str
) -> DataFrame:
    """Add the inclusive running minimum ``<column>_lowest``. See ``add_running_sums``."""
    running_window, preceding_window, _ = _windows(group_cols, order_by)
    summary_df = (
        chunked_df.groupBy(*group_cols, CHUNK)
        .agg(F.min(column).alias(column))
        .selectExpr(
            *group_cols, CHUNK, f"min({column}) OVER {preceding_window} AS carried"
        )
    )
    running_min = (
        f"least(carried, min({column}) OVER {running_window}) AS {column}_lowest"
    )
    return chunked_df.join(summary_df, [*group_cols, CHUNK]).selectExpr(
        *chunked_df.columns, running_min
    )


def _compute_partition_offset(frame: DataFrame, partition_id: Column) -> Column:
    """Return the number of rows in preceding partitions. Only partition sizes are collected."""
    partition_id = partition_id.cast("int")
    sizes = dict(frame.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    return F.get(
        F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), partition_id
    )


def number_chunked_rows(
    chunked_df: DataFrame, order_by: str, output_col: str = "row_no"
) -> DataFrame:
    """Add consecutive zero-based row numbers by ``chunk`` and then ``order_by``, in one shuffle."""
    position = F.row_number().over(Window.partitionBy(CHUNK).orderBy(order_by)) - 1
    return chunked_df.withColumn(
        output_col, _compute_partition_offset(chunked_df, F.col(CHUNK)) + position
    ).drop(CHUNK)


def number_rows(
    frame: DataFrame, order_by: Sequence[str], output_col: str = "row_no"
) -> DataFrame:
    """Add consecutive zero-based row numbers, ordered by columns of any type forming a unique key.

    The sorted rows are materialized with their position within each partition, because Spark
    resamples the range boundaries on every sort.
    """
    sorted_df = frame.orderBy(*order_by).withColumn(
        output_col, F.monotonically_increasing_id()
    )
    sorted_df = materialize(sorted_df, "numbered")
    position = F.col(output_col) % (1 << _POSITION_BITS)
    return sorted_df.withColumn(
        output_col,
        _compute_partition_offset(sorted_df, F.shiftright(output_col, _POSITION_BITS))
        + position,
    )
