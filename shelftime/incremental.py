"""Incrementally update listings, shop counts and predictions from a listing change feed.

Each event has ``event_id``, ``id``, ``changed_at`` and the full listing after the change. Events
may be late, duplicated or arbitrarily batched: only those newer than the stored version apply.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftime.boosting.ensemble import Ensemble
from shelftime.boosting.stored import assemble_numeric_features
from shelftime.functions.probability import probability_names
from shelftime.operators.groups import count_by_group, count_pairs
from shelftime.schema import EVENT_VERSION, FEED_SCHEMA, PRODUCT, SHOP
from shelftime.session import run_concurrently
from shelftime.sources.upserts import KeyedTable
from shelftime.storage import materialize


def _with_null_version(listings: DataFrame) -> DataFrame:
    """Add null version columns so that any event counts as newer."""
    return listings.withColumns(
        {name: F.lit(None).cast(FEED_SCHEMA[name].dataType) for name in EVENT_VERSION}
    )


class CurrentListings:
    """The latest version of each listing, with its change status in ``outcome``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, folder, ["id"])

    def start(self, listings: DataFrame) -> None:
        """Write the initial snapshot with outcome 'kept', unless the table already exists."""
        if not self.table.exists():
            self.table.replace(
                _with_null_version(listings).withColumn("outcome", F.lit("kept"))
            )

    def apply(self, events: DataFrame) -> None:
        """Upsert events as 'updated' for listings in the initial snapshot, else as 'inserted'."""
        outcome = F.expr("IF(stored.outcome != 'inserted', 'updated', 'inserted')")
        updates = self.table.newer(events, EVENT_VERSION)
        self.table.upsert(updates.withColumn("outcome", outcome).drop("stored"))


class CurrentShopCounts:
    """Initial and current counts of listings and distinct products per shop.

    An event moves its listing from one (shop, product) pair to another. Only the affected pairs
    and shops are updated, so the cost does not grow with shop size.
    """

    _PAIR = [SHOP, "product"]

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._members = KeyedTable(spark, f"{folder}/members", ["id"])
        self._pairs = KeyedTable(spark, f"{folder}/pairs", self._PAIR)
        self._counts = KeyedTable(spark, f"{folder}/counts", [SHOP])

    def start(self, listings: DataFrame) -> None:
        """Initialise any missing tables from the union of train and test listings."""
        listings = self._with_product(_with_null_version(listings))
        members = listings.where("split = 'test'").select(
            "id", *EVENT_VERSION, *self._PAIR
        )
        counts = count_by_group(listings, *self._PAIR).toDF(
            SHOP, "old_listings", "old_products"
        )
        new_count_exprs = (
            "old_listings AS new_listings",
            "old_products AS new_products",
        )
        snapshots = {
            self._members: members.withColumn("was", F.struct(*self._PAIR)),
            self._pairs: count_pairs(listings, *self._PAIR),
            self._counts: counts.selectExpr("*", *new_count_exprs),
        }
        missing_tables = (table for table in snapshots if not table.exists())
        run_concurrently(
            self._spark,
            [partial(table.replace, snapshots[table]) for table in missing_tables],
        )

    def apply(self, events: DataFrame) -> None:
        """Apply change events for test listings.

        Changed listings are written first, with their previous (shop, product) pair. If a run
        fails after that, the next run detects that the counts are one batch behind and catches up.
        """
        self._count_last_moves()
        events = self._with_product(events).select("id", *EVENT_VERSION, *self._PAIR)
        previous_pair = F.struct(
            *(F.col("stored")[name].alias(name) for name in self._PAIR)
        )
        updates = self._members.newer(events, EVENT_VERSION).withColumn(
            "was", previous_pair
        )
        self._members.upsert(updates.drop("stored"))
        self._count_last_moves()

    def read(self) -> DataFrame:
        """Return the counts for shops that had listings initially or have some now."""
        counts = self._counts.read().where("old_listings > 0 OR new_listings > 0")
        return counts.select(
            SHOP, "old_listings", "new_listings", "old_products", "new_products"
        )

    @staticmethod
    def _with_product(listings: DataFrame) -> DataFrame:
        """Add the product key. Keys cannot be null, so names are prefixed and null maps to ''."""
        return listings.withColumn(
            "product", F.expr(f"coalesce(concat('=', {PRODUCT}), '')")
        )

    def _count_last_moves(self) -> None:
        n_batches = self._members.n_upserts()
        if self._pairs.n_upserts() == n_batches:
            return
        deltas_sql = f"stack(2, was.{SHOP}, was.product, -1, {SHOP}, product, 1)"
        deltas = self._members.last_upsert().selectExpr(
            f"{deltas_sql} AS ({SHOP}, product, step)"
        )
        changes = (
            deltas.dropna().groupBy(*self._PAIR).agg(F.sum("step").alias("change"))
        )
        changes = materialize(changes.where("change != 0"), "changes")
        pairs = changes.join(self._pairs.rows_of(changes), self._PAIR, "left").fillna(0)
        if self._counts.n_upserts() < n_batches:
            shop_deltas = pairs.groupBy(SHOP).agg(
                F.expr("sum(change) AS listings"),
                F.expr("sum(int(n_rows + change > 0) - int(n_rows > 0)) AS products"),
            )
            shops = shop_deltas.join(
                self._counts.rows_of(changes), SHOP, "left"
            ).fillna(0)
            delta_columns = shop_deltas.columns[1:]
            new_counts = {
                f"new_{name}": F.col(f"new_{name}") + F.col(name)
                for name in delta_columns
            }
            self._counts.upsert(shops.withColumns(new_counts).drop(*delta_columns))
        self._pairs.upsert(pairs.selectExpr(*self._PAIR, "n_rows + change AS n_rows"))


class CurrentPredictions:
    """Class probabilities for each listing, predicted from its numeric features.

    Each row also stores the listing's initial inputs and the model fingerprint.
    """

    def __init__(self, spark: SparkSession, folder: str, model: Ensemble):
        self._table = KeyedTable(spark, folder, ["id"])
        self._model = model
        self._fingerprint = model.fingerprint()
        self._results = [*probability_names(model.n_classes), "model"]

    def start(self, listings: DataFrame) -> None:
        """Score all listings on the first run, or rescore all stored rows if the model changed."""
        if not self._table.exists():
            inputs = self._inputs(_with_null_version(listings))
            self._table.replace(
                self._scored(inputs.withColumn("first_inputs", F.col("inputs")))
            )
            return
        stored = self._table.read()
        if not stored.where(F.col("model") != self._fingerprint).isEmpty():
            self._table.replace(self._scored(stored.drop(*self._results)))

    def apply(self, events: DataFrame) -> None:
        """Score listings that are new or have changed inputs; otherwise update only the version."""
        updates = materialize(
            self._table.newer(self._inputs(events), EVENT_VERSION), "events"
        )
        updates = updates.select("*", "stored.first_inputs")
        inputs_match = F.expr("inputs <=> stored.inputs")
        unchanged = updates.where(inputs_match).select(
            "*", *(f"stored.{name}" for name in self._results)
        )
        self._table.upsert(
            self._scored(updates.where(~inputs_match))
            .unionByName(unchanged)
            .drop("stored")
        )

    def read(self) -> DataFrame:
        """Return the probabilities, with ``rescored`` flagging new listings or changed inputs."""
        probabilities = probability_names(self._model.n_classes)
        rescored_sql = "inputs IS DISTINCT FROM first_inputs AS rescored"
        return self._table.read().selectExpr("id", *probabilities, rescored_sql)

    @staticmethod
    def _inputs(listings: DataFrame) -> DataFrame:
        return listings.select(
            "id", *EVENT_VERSION, assemble_numeric_features().alias("inputs")
        )

    def _scored(self, inputs: DataFrame) -> DataFrame:
        scored = self._model.score(inputs, F.col("inputs"))
        return scored.withColumn("model", F.lit(self._fingerprint))
