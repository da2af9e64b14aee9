"""Scratch storage and versioned outputs on the cluster's shared file system.

Paths go through Hadoop's ``FileSystem``, so they may be local, HDFS or an object store.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
POINTER_FILE = "_CURRENT"

_scratch_roots: dict[str, str] = {}
_scratch_lock = threading.Lock()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, sorted by name."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def write_bytes(
    spark: SparkSession, path: str, content: bytes, rewrite: bool = False
) -> None:
    """Write a small file. Fails if the file already exists, unless ``rewrite`` is set."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, rewrite)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file, such as a manifest."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir``, deleted when the application exits."""
    app_id = spark.sparkContext.applicationId
    with _scratch_lock:
        if app_id not in _scratch_roots:
            root = f"{_get_checkpoint_dir(spark)}/shelftime-{uuid.uuid4().hex}"
            fs, hadoop_path = _get_filesystem_and_path(spark, root)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _scratch_roots[app_id] = fs.makeQualified(hadoop_path).toString()
    return f"{_scratch_roots[app_id]}/{prefix}-{uuid.uuid4().hex[:12]}"


class ScratchTable:
    """A DataFrame materialized to scratch storage so that it survives executor loss."""

    def __init__(
        self, frame: DataFrame, prefix: str, options: Mapping[str, str] | None = None
    ):
        self._spark = frame.sparkSession
        self._schema = frame.schema
        self._path = new_scratch_path(self._spark, prefix)
        frame.write.options(**(options or {})).parquet(self._path)

    def read(self, spark: SparkSession | None = None) -> DataFrame:
        """Read the table using ``spark``, defaulting to the session that wrote it."""
        return (spark or self._spark).read.schema(self._schema).parquet(self._path)

    def discard(self) -> None:
        """Delete the table's files now, invalidating any DataFrames read from it."""
        fs, hadoop_path = _get_filesystem_and_path(self._spark, self._path)
        fs.delete(hadoop_path, True)


def materialize(frame: DataFrame, prefix: str) -> DataFrame:
    """Write ``frame`` to scratch storage and read it back to truncate its lineage."""
    return ScratchTable(frame, prefix).read()


class VersionedOutput:
    """An output directory in which each write creates a new version and retains earlier ones.

    Each write goes to the next numbered subdirectory and is then marked complete. Readers only
    see complete versions, so the previous version stays current if a job fails mid-write.
    The directory's ``_CURRENT`` file names the current version for external consumers.
    The directory's owner must clean up old versions. Concurrent writers are not supported.
    """

    _DIGITS = 8
    _MARKER = "_COMPLETE"

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._pattern = f"{self._folder}/{'[0-9]' * self._DIGITS}*"

    @contextmanager
    def new(self, suffix: str = "") -> Iterator[str]:
        """Yield the path of the next version, and mark it complete if the block succeeds."""
        path = self.next_path(suffix)
        yield path
        self.finish(path)

    def next_path(self, suffix: str = "") -> str:
        """Return the next version's path, numbered after all existing ones, complete or not."""
        versions = glob_paths(self._spark, self._pattern)
        last_version = (
            int(versions[-1].rpartition("/")[2][: self._DIGITS]) if versions else 0
        )
        return f"{self._folder}/{last_version + 1:0{self._DIGITS}d}{suffix}"

    def finish(self, path: str) -> None:
        """Mark a version complete and make it the current version."""
        write_bytes(self._spark, f"{path}/{self._MARKER}", b"")
        name = path.rpartition("/")[2]
        write_bytes(
            self._spark, f"{self._folder}/{POINTER_FILE}", name.encode(), rewrite=True
        )

    def unfinished(self) -> str | None:
        """Return the path of the latest version if it is incomplete, otherwise None."""
        latest = glob_paths(self._spark, self._pattern)[-1:]
        return next((path for path in latest if not self._is_complete(path)), None)

    def complete(self) -> list[str]:
        """Return the paths of all complete versions, oldest first."""
        markers = glob_paths(self._spark, f"{self._pattern}/{self._MARKER}")
        return [marker.rpartition("/")[0] for marker in markers]

    def newest_first(self) -> Iterator[str]:
        """Iterate over complete versions, newest first, checking each marker lazily."""
        return filter(
            self._is_complete, reversed(glob_paths(self._spark, self._pattern))
        )

    def current(self) -> str:
        """Return the path of the latest complete version."""
        if path := next(self.newest_first(), None):
            return path
        raise FileNotFoundError(
            f"Nothing has been completely written to {self._folder}."
        )

    def _is_complete(self, path: str) -> bool:
        fs, marker = _get_filesystem_and_path(self._spark, f"{path}/{self._MARKER}")
        return fs.exists(marker)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if provided, otherwise a new scratch path."""
    return output_dir or new_scratch_path(spark, "output")


def publish_table(
    frame: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table as the next version under ``folder`` and read it back.

    Spark places partition columns last when reading.
    """
    with VersionedOutput(frame.sparkSession, folder).new() as path:
        frame.write.partitionBy(*partition_by).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
