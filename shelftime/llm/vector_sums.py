"""Element-wise summation of large count vectors across tasks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelftime.llm.batches import pack_arrays, iter_sorted_groups, unpack_arrays
from shelftime.llm.documents import map_batches
from shelftime.session import get_shuffle_partitions

_MIN_SLICE_SIZE = 1024


def sum_vectors(
    df: DataFrame,
    compute_vectors: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    size: int,
) -> np.ndarray:
    """Sum the integer vectors that ``compute_vectors`` produces from the batches of ``df``.

    Each slice of the vector is reduced on an executor, so the driver only collects the final sum.
    """
    n_slices = min(get_shuffle_partitions(df.sparkSession), size // _MIN_SLICE_SIZE + 1)
    schema = "slice int, counts binary"

    def sum_partition(batches):
        total = np.zeros(size, np.int64)
        for vector in compute_vectors(batches):
            total += vector
        if total.any():
            yield range(n_slices), [*map(pack_arrays, np.array_split(total, n_slices))]

    def merge_partial_sums(batches):
        for (slice_id,), parts in iter_sorted_groups(batches, "slice"):
            packed = (value for part in parts for value in part["counts"].to_pylist())
            yield [slice_id], [
                pack_arrays(sum(unpack_arrays(value)[0] for value in packed))
            ]

    partials = map_batches(df, sum_partition, schema).repartition("slice")
    sums = map_batches(
        partials.sortWithinPartitions("slice"), merge_partial_sums, schema
    )
    total = np.zeros(size, np.int64)
    views = np.array_split(total, n_slices)
    for row in sums.collect():
        views[row.slice][:] = unpack_arrays(bytes(row.counts))[0]
    return total
