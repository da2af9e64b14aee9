"""A Parquet table that supports upserts by key without a full rewrite each time."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftime.operators.groups import latest_per_key
from shelftime.operators.lookup import get_broadcast_limit, estimate_table_bytes
from shelftime.storage import VersionedOutput

# Compact after this many upserts to keep reads cheap.
MAX_PENDING_UPSERTS = 32

_SNAPSHOT = "snapshot"
_UPSERT = "upsert"
_FOLDED = "folded"


class KeyedTable:
    """A merge-on-read table of a base snapshot and deltas, each written as a separate version.

    An upsert writes only its own rows and commits atomically, so a retried or failed job never
    leaves a partially written table. The ``keys`` must uniquely identify a row and be non-null.
    Files are sorted by key to enable data skipping on key lookups.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str]):
        self._spark = spark
        self._folder = folder
        self._editions = VersionedOutput(spark, folder)
        self.keys = list(keys)

    def exists(self) -> bool:
        """Return whether any version of the table has been written."""
        return any(self._editions.newest_first())

    def n_upserts(self) -> int:
        """Return the number of upserts since the table was created or last replaced."""
        return int(self._editions.current().rsplit("-", 2)[1])

    def last_upsert(self) -> DataFrame:
        """Return the rows written by the latest upsert."""
        paths = self._editions.newest_first()
        return self._spark.read.parquet(
            next(path for path in paths if path.endswith(_UPSERT))
        )

    def read(self) -> DataFrame:
        """Read the current table state. Later upserts do not affect the returned DataFrame."""
        return self._merged(*self._snapshot_and_changes())

    def rows_of(self, batch: DataFrame) -> DataFrame:
        """Return the stored rows whose keys appear in ``batch``.

        Only the batch's key range is scanned. If the batch keys are small enough to broadcast,
        non-matching rows are not shuffled.
        """
        keys = batch.select(*self.keys)
        bound_exprs = (
            agg_func(name) for name in self.keys for agg_func in (F.min, F.max)
        )
        n_bytes, *bounds = keys.agg(estimate_table_bytes(keys), *bound_exprs).first()
        lookup_keys = (
            F.broadcast(keys) if n_bytes <= get_broadcast_limit(self._spark) else keys
        )

        def filter_by_batch_keys(df: DataFrame) -> DataFrame:
            for name, lower_bound, upper_bound in zip(
                self.keys, bounds[::2], bounds[1::2]
            ):
                df = df.where(F.col(name).between(lower_bound, upper_bound))
            return df.join(lookup_keys, self.keys, "left_semi")

        return self._merged(*self._snapshot_and_changes(filter_by_batch_keys))

    def replace(self, df: DataFrame) -> None:
        """Replace the table with a new snapshot of ``df``, which must have one row per key."""
        self._write(df, 0, _SNAPSHOT)

    def newer(self, df: DataFrame, version_columns: Sequence[str]) -> DataFrame:
        """Return the latest row per key by ``version_columns``, if newer than the stored row.

        Null versions sort lowest. Upserting only these rows ignores stale and duplicate records.
        The stored row is attached as the ``stored`` struct, which is null for new keys.
        """
        stored = self.rows_of(df).select(*self.keys, F.struct("*").alias("stored"))
        joined = latest_per_key(df, self.keys, version_columns).join(
            stored, self.keys, "left"
        )
        stored_version = (F.col("stored")[name].alias(name) for name in version_columns)
        return joined.where(F.struct(*version_columns) > F.struct(*stored_version))

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows. ``df`` must have one row per key and match the table schema."""
        if not self.exists():
            self.replace(df)
            return
        n_upserts = self.n_upserts() + 1
        self._write(df, n_upserts, _UPSERT)
        if len(self._live_paths()) > MAX_PENDING_UPSERTS:
            # Rewrite the snapshot only when that costs little more than compacting the deltas.
            snapshot, changes = self._snapshot_and_changes()
            if 2 * changes.count() < snapshot.count():
                self._write(changes, n_upserts, _FOLDED)
            else:
                self._write(
                    self.read().repartitionByRange(*self.keys), n_upserts, _SNAPSHOT
                )

    def _write(self, df: DataFrame, n_upserts: int, kind: str) -> None:
        with self._editions.new(f"-{n_upserts}-{kind}") as path:
            df.sortWithinPartitions(*self.keys).write.parquet(path)

    def _merged(self, snapshot: DataFrame, changes: DataFrame | None) -> DataFrame:
        if changes is None:
            return snapshot
        unchanged = snapshot.join(changes.select(*self.keys), self.keys, "left_anti")
        return changes.unionByName(unchanged)

    def _snapshot_and_changes(
        self, filter_rows: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the latest snapshot and the latest row for each key upserted since."""
        *upsert_paths, snapshot_path = self._live_paths()
        snapshot = self._spark.read.parquet(snapshot_path)
        if not upsert_paths:
            return filter_rows(snapshot), None
        changes = self._spark.read.schema(snapshot.schema).parquet(*upsert_paths)
        changes = filter_rows(
            changes.withColumn("_written_to", F.col("_metadata.file_path"))
        )
        if len(upsert_paths) > 1:
            changes = latest_per_key(changes, self.keys, ["_written_to"])
        return filter_rows(snapshot), changes.drop("_written_to")

    def _live_paths(self) -> list[str]:
        """List active paths, newest first: recent upserts, any compacted delta, latest snapshot."""
        paths = []
        for path in self._editions.newest_first():
            if path.endswith(_SNAPSHOT):
                return [*paths, path]
            if not (paths and paths[-1].endswith(_FOLDED)):
                paths.append(path)
        raise FileNotFoundError(f"There is no table in {self._folder}.")
