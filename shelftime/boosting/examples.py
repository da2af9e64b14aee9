"""The training table: labelled rows, binned once and packed into blocks for repeated passes.

Each row of the table is a block of tens of thousands of examples, with one binary column per
array. Passing a block to a Python worker therefore takes a memory copy, not per-value conversion.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched, pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from shelftime.boosting.bins import (
    FeatureBins,
    compute_bin_ranges,
    bins_from_ranges,
    mean_entries,
)
from shelftime.boosting.histograms import BinnedRows, RowsByBin
from shelftime.boosting.tree import DenseRows
from shelftime.operators.datasets import FOLD
from shelftime.operators.labels import LABEL
from shelftime.operators.matrices import (
    FEATURES,
    to_compact_values,
    to_dense_array,
    feature_names,
)
from shelftime.session import run_concurrently, create_iterative_session, ship_package
from shelftime.storage import ScratchTable

DEFAULT_MAX_BINS = 256

# Target rows per block. A block always has fewer than twice this many.
BLOCK_ROWS = 60_000

# Examples are staged in chunks of at most this many rows, then distributed across partitions.
CHUNK_ROWS = 2500

# Maximum number of feature values that a task densifies at a time, including zeros.
MAX_MATRIX_CELLS = 1 << 19

# Each model stores margins for every example, so limit how many are trained in the same pass.
MAX_CONCURRENT_MODELS = 20

# Each partition emits its own histograms, so partitions are as large as their state size allows.
MIN_PARTITION_ROWS = 10_000
MAX_PARTITION_BYTES = 512 << 20

# Pre-aggregate value counts over this many matrices before Spark merges them.
_MATRICES_PER_COUNT = 4

# Rows can be megabytes each, so the Parquet writer must not buffer hundreds between size checks.
_LARGE_ROW_WRITE_OPTIONS = {"parquet.page.size.row.check.min": "1"}

_CHUNK_SCHEMA = (
    "examples binary, n_rows long, n_unusable long, highest_label long, highest_fold long, "
    "checksum long"
)
_ROW_METADATA_DTYPES = {"label": np.int16, "fold": np.int16, "draw": np.int64}
_FEATURE_ARRAYS = ("columns", "lengths", "entries", "bin_starts", "bin_rows")
BLOCK_SCHEMA = StructType(
    [
        StructField(name, BinaryType())
        for name in (*_ROW_METADATA_DTYPES, *_FEATURE_ARRAYS)
    ]
)


class ExampleBlock:
    """Zero-copy array views over one row of the training table."""

    def __init__(self, bins: FeatureBins, buffers: Mapping[str, pa.Buffer]):
        self._bins = bins
        self._selections = {}
        self.buffers = buffers
        self.label, self.fold, self.draw = starmap(
            self._array, _ROW_METADATA_DTYPES.items()
        )

    def __len__(self) -> int:
        return len(self.label)

    def _array(self, name: str, dtype: np.dtype) -> np.ndarray:
        return np.frombuffer(self.buffers[name], dtype)

    @cached_property
    def data(self) -> BinnedRows:
        """The binned features of the examples in this block."""
        bin_rows = self._array("bin_rows", np.min_scalar_type(len(self)))
        return BinnedRows(
            self._bins,
            self._array("columns", np.uint8),
            self._array("lengths", np.min_scalar_type(self._bins.n_features)),
            self._array("entries", self._bins.dtype),
            RowsByBin(self._array("bin_starts", np.int32), bin_rows),
        )

    def selected(self, features: tuple[int, ...]) -> BinnedRows:
        """Return a feature subset, cached for reuse by trees that sample the same features."""
        if features not in self._selections:
            self._selections[features] = self.data.select(features)
        return self._selections[features]

    def per_output(self, name: str) -> np.ndarray:
        """Return a column of doubles added during training, shaped (outputs, examples)."""
        return np.frombuffer(self.buffers[name]).reshape(-1, len(self))


def read_blocks(
    bins: FeatureBins, batches: Iterable[pa.RecordBatch]
) -> Iterator[ExampleBlock]:
    """Yield one block per row from Arrow batches of binary columns."""
    for batch in batches:
        for row in zip(*map(_cells, batch.columns)):
            yield ExampleBlock(bins, dict(zip(batch.column_names, row)))


def _cells(column: pa.Array) -> list[pa.Buffer]:
    """Return zero-copy views of a binary column's values. Arrow scalars would copy them."""
    _, offsets_buffer, data = column.buffers()
    dtype = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    offsets = np.frombuffer(offsets_buffer, dtype, column.offset + len(column) + 1)[
        column.offset :
    ]
    return [data[start:end] for start, end in pairwise(offsets.tolist())]


def as_matrix(arrays: pa.Array, n_features: int) -> np.ndarray:
    """Convert an Arrow column of ``to_compact_values`` output to a matrix, with NaN for nulls."""
    if pa.types.is_struct(arrays.type):
        return _vectors_as_matrix(arrays, n_features)
    if pc.equal(pc.list_value_length(arrays), n_features).true_count != len(arrays):
        raise ValueError(f"Every row must have {n_features} features.")
    return (
        arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), n_features)
    )


def _vectors_as_matrix(vectors: pa.StructArray, n_features: int) -> np.ndarray:
    vector_types, sizes, indices, values = vectors.flatten()
    is_sparse = vector_types.fill_null(1).to_numpy() == 0
    if (sizes.filter(is_sparse).to_numpy() != n_features).any():
        raise ValueError(f"Every row must have {n_features} features.")
    matrix = np.zeros((len(vectors), n_features))
    indices = indices.filter(is_sparse)
    matrix[~is_sparse] = as_matrix(values.filter(~is_sparse), n_features)
    rows = np.repeat(np.flatnonzero(is_sparse), indices.value_lengths().to_numpy())
    matrix[rows, indices.flatten().to_numpy()] = (
        values.filter(is_sparse).flatten().to_numpy()
    )
    return matrix


def rows_per_matrix(n_features: int) -> int:
    """Return the number of rows that a task converts to a dense matrix at a time."""
    return max(MAX_MATRIX_CELLS // max(n_features, 1), 1)


def _slice_batches(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(i, n_rows)
        for batch in batches
        for i in range(0, len(batch), n_rows)
    )


def _serialize_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per chunk, with its examples as an Arrow IPC stream and summary statistics."""
    for chunk in _slice_batches(batches, CHUNK_ROWS):
        examples = chunk.select([*_ROW_METADATA_DTYPES, "compact"])
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, examples.schema) as writer:
            writer.write(examples)
        stats = {
            "n_rows": len(chunk),
            "n_unusable": len(chunk) - pc.greater_equal(chunk["label"], 0).true_count,
            "highest_label": pc.max(chunk["label"]).as_py(),
            "highest_fold": pc.max(chunk["fold"]).as_py(),
            "checksum": pc.sum(chunk["checksum"]).as_py(),
        }
        columns = {name: pa.array([value], pa.int64()) for name, value in stats.items()}
        yield pa.record_batch({"examples": [sink.getvalue().to_pybytes()], **columns})


def _map_chunks(
    work: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deserialize stored chunks and apply ``work`` to their example batches."""
    buffers = (buffer for batch in batches for buffer in _cells(batch["examples"]))
    return work(
        examples for buffer in buffers for examples in pa.ipc.open_stream(buffer)
    )


def _count_feature_values(
    n_features: int, missing: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of each feature's non-missing values."""

    def unpivot(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = as_matrix(batch["compact"], n_features).ravel()
        non_missing = np.flatnonzero((values != missing) & ~np.isnan(values))
        features = (non_missing % n_features).astype(np.int32)
        return pa.record_batch({"feature": features, "value": values.take(non_missing)})

    for parts in batched(
        map(unpivot, _slice_batches(batches, rows_per_matrix(n_features))),
        _MATRICES_PER_COUNT,
    ):
        groups = pa.Table.from_batches(parts).group_by(
            ["feature", "value"], use_threads=False
        )
        counts = groups.aggregate([([], "count_all")]).select(
            ["feature", "value", "count_all"]
        )
        yield from counts.rename_columns(["feature", "value", "n"]).to_batches()


def _pack_blocks(
    bins: FeatureBins,
    missing: float,
    block_rows: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def build_block(parts: list[tuple]) -> pa.RecordBatch:
        arrays, *metadata = zip(*parts)
        data = BinnedRows.joined(bins, arrays)
        columns = *map(np.concatenate, metadata), *data.arrays(), *data.by_bin()
        return pa.record_batch(
            [[array.tobytes()] for array in columns], BLOCK_SCHEMA.names
        )

    pending = []
    n_pending = 0
    step = min(block_rows, rows_per_matrix(bins.n_features))
    for batch in _slice_batches(batches, step):
        matrix = DenseRows(as_matrix(batch["compact"], bins.n_features), missing).matrix
        data = BinnedRows.from_matrix(bins, matrix)
        pending.append(
            (
                data.arrays(),
                *(batch[name].to_numpy().copy() for name in _ROW_METADATA_DTYPES),
            )
        )
        n_pending += batch.num_rows
        if n_pending >= block_rows:
            yield build_block(pending)
            pending, n_pending = [], 0
    if n_pending:
        yield build_block(pending)


@dataclass(frozen=True, eq=False)
class TrainingTable:
    """Binned and packed training examples, reusable across fits and tuning trials.

    Attributes:
        blocks: The packed examples, written to shared storage.
        missing: The feature value treated as missing, in addition to null and NaN.
        mean_entries: The mean number of bin entries per example.
        highest_label: The maximum class label.
        highest_fold: The maximum fold index, or None if the examples have no folds.
        fingerprint: A hash of the examples, used to avoid resuming a run on different data.
    """

    blocks: DataFrame
    bins: FeatureBins
    feature_names: Sequence[str]
    missing: float
    n_rows: int
    n_partitions: int
    mean_entries: float
    highest_label: int
    highest_fold: int | None
    fingerprint: str

    @classmethod
    def build(
        cls,
        examples: DataFrame,
        keys: Sequence[str] = ("id",),
        features: str = FEATURES,
        label: str = LABEL,
        max_bins: int = DEFAULT_MAX_BINS,
        missing: float = 0.0,
    ) -> "TrainingTable":
        """Bin and pack labelled rows. The input is scanned once, so it need not be persisted.

        Args:
            examples: The labelled rows, with a ``fold`` column if used for cross-validation.
            keys: The columns hashed to seed each row's random sampling.
            features: A vector or numeric array column.
            label: The column of zero-based class labels.
            max_bins: The maximum number of bins per feature.
            missing: The value treated as missing, like the implicit zeros of a sparse vector.
                Pass NaN to treat zeros as ordinary values.
        """
        if max_bins < 1:
            raise ValueError("max_bins must be at least 1.")
        spark = examples.sparkSession
        names = feature_names(examples, features)
        df = examples.select(
            F.col(label).cast("short").alias("label"),
            (F.col(FOLD) if FOLD in examples.columns else F.lit(0))
            .cast("short")
            .alias("fold"),
            F.xxhash64(*keys).alias("draw"),
            to_dense_array(examples, features).alias("values"),
            to_compact_values(examples, features).alias("compact"),
        )
        checksum = F.expr("xxhash64(draw, label, values) % 16777213")
        df = df.withColumn("checksum", checksum).drop("values")
        ship_package(spark)
        staging = ScratchTable(
            df.mapInArrow(_serialize_chunks, _CHUNK_SCHEMA),
            "pieces",
            _LARGE_ROW_WRITE_OPTIONS,
        )
        n_cores = spark.sparkContext.defaultParallelism
        session = _create_training_session(spark, n_cores)
        stats_df = staging.read(session).selectExpr(
            *(
                f"sum({name}) AS {name}"
                for name in ("n_rows", "n_unusable", "checksum")
            ),
            *(f"max({name}) AS {name}" for name in ("highest_label", "highest_fold")),
        )
        chunks_df = staging.read(session).select("examples")
        count_values = partial(
            _map_chunks, partial(_count_feature_values, len(names), missing)
        )
        counts_df = chunks_df.mapInArrow(
            count_values, "feature int, value double, n long"
        )
        summary, bin_ranges = run_concurrently(
            spark, [stats_df.first, partial(compute_bin_ranges, counts_df, max_bins)]
        )
        n_rows = summary.n_rows
        if not n_rows or not names:
            raise ValueError("Training needs at least one example and one feature.")
        if summary.n_unusable:
            raise ValueError(
                f"{summary.n_unusable} examples have a null or negative label."
            )

        bins = bins_from_ranges(bin_ranges, n_rows, len(names))
        # In addition to its bins, each row stores a margin and a probability per class and model.
        row_bytes = (
            2 * len(names) + 16 * (summary.highest_label + 1) * MAX_CONCURRENT_MODELS
        )
        n_partitions = _choose_partition_count(n_cores, n_rows, row_bytes)
        # Repartition evenly to avoid skew, since every pass waits for the largest partition.
        pack = partial(_map_chunks, partial(_pack_blocks, bins, missing, BLOCK_ROWS))
        packed_df = chunks_df.repartition(n_partitions).mapInArrow(pack, BLOCK_SCHEMA)
        blocks = ScratchTable(packed_df, "examples").read()
        staging.discard()
        hash_input = (
            f"{n_rows} {summary.checksum} {names}".encode() + bins.lower.tobytes()
        )
        return cls(
            blocks=blocks,
            bins=bins,
            feature_names=names,
            missing=missing,
            n_rows=n_rows,
            n_partitions=n_partitions,
            mean_entries=mean_entries(bin_ranges, n_rows),
            highest_label=summary.highest_label,
            highest_fold=summary.highest_fold if FOLD in examples.columns else None,
            fingerprint=hashlib.sha256(hash_input).hexdigest(),
        )


def _choose_partition_count(n_cores: int, n_rows: int, row_bytes: int) -> int:
    """Choose up to one partition per core, or a multiple of the core count if memory requires."""
    min_partitions = n_rows * row_bytes // MAX_PARTITION_BYTES + 1
    if min_partitions > n_cores:
        return min_partitions + -min_partitions % n_cores
    return max(min(n_cores, n_rows // MIN_PARTITION_ROWS), min_partitions, 2)


def _create_training_session(spark: SparkSession, n_partitions: int) -> SparkSession:
    """Create a session that reads each block file as one partition, preserving the partitioning."""
    session = create_iterative_session(spark, n_partitions)
    whole_file_bytes = str(1 << 40)
    session.conf.set("spark.sql.files.maxPartitionBytes", whole_file_bytes)
    session.conf.set("spark.sql.files.openCostInBytes", whole_file_bytes)
    # Each pass reads its shuffle once, so remove the files without waiting for garbage collection.
    session.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    for name, value in _LARGE_ROW_WRITE_OPTIONS.items():
        session.conf.set(name, value)
    # Rows are megabytes each, so use small batches to avoid buffering thousands of them.
    session.conf.set("spark.sql.parquet.columnarReaderBatchSize", "1")
    session.conf.set("spark.sql.inMemoryColumnarStorage.batchSize", "1")
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "512k")
    return session
