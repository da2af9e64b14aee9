"""Exact running counts over the listing stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelftime.features import FeatureMapperModel
from shelftime.operators.columns import melt
from shelftime.schema import PRODUCT, SHOP
from shelftime.sources.upserts import KeyedTable
from shelftime.storage import ScratchTable
from shelftime.streaming.repeats import deduplicate_stream
from shelftime.streaming.runner import StreamingJob


class ShopCounts(StreamingJob):
    """Maintains all-time counts of distinct listings and products per shop.

    State is keyed by (shop, listing) or (shop, product) rather than stored as one set per shop,
    which spreads large shops across all partitions to avoid skew. Each pair is counted only once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = KeyedTable(spark, self._output, [SHOP])

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        # A non-null id distinguishes a listing pair from a product pair whose product is null.
        pairs = stream.where(F.col(SHOP).isNotNull()).selectExpr(
            SHOP, f"stack(2, id, NULL, NULL, {PRODUCT}) AS (listing, product)"
        )
        totals = (
            deduplicate_stream(pairs, pairs.columns)
            .groupBy(SHOP)
            .agg(
                F.expr("count(listing) AS n_listings"),
                F.expr("count_if(listing IS NULL) AS n_products"),
            )
        )
        writer = totals.writeStream.outputMode("update")
        return writer.foreachBatch(lambda updates, _: self._table.upsert(updates))

    def read(self) -> DataFrame:
        return self._table.read()


class UnseenValues(StreamingJob):
    """Counts events with values unseen by a fitted encoder, per day and column.

    Each row stores the ID of the last batch that updated it, which makes batch replays
    idempotent. Late events update the row for their event date.

    Args:
        encoder: A mapper whose outputs are null if and only if the value is unseen.
    """

    _KEYS = ["event_day", "column_name"]

    def __init__(self, spark: SparkSession, folder: str, encoder: FeatureMapperModel):
        super().__init__(spark, folder)
        self._encoder = encoder.keyed_by("event_id", "event_day")
        self._table = KeyedTable(spark, self._output, self._KEYS)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        events = stream.withColumn("event_day", F.col("changed_at").cast("date"))
        events = deduplicate_stream(
            events.select(*self._encoder.input_columns()), ["event_id"]
        )
        return events.writeStream.foreachBatch(self._add)

    def _add(self, events: DataFrame, batch_id: int) -> None:
        counts = (
            melt(self._encoder.transform(events).drop("event_id"), ["event_day"])
            .groupBy(*self._KEYS)
            .agg(
                F.expr("count(*) AS n_events"),
                F.expr("count_if(value IS NULL) AS n_unseen"),
            )
            .withColumn("batch_no", F.lit(batch_id).cast("long"))
        )
        if not self._table.exists():
            self._table.upsert(counts)
            return
        count_cols = ("n_events", "n_unseen")
        totals = {
            name: F.expr(f"{name} + coalesce(stored.{name}, 0)") for name in count_cols
        }
        staged_batch = ScratchTable(counts, "counts")
        updates = self._table.newer(staged_batch.read(), ["batch_no"])
        self._table.upsert(updates.withColumns(totals).drop("stored"))
        staged_batch.discard()

    def read(self) -> DataFrame:
        return self._table.read().drop("batch_no")
