"""Streaming feature computation and scoring for listing events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelftime.boosting.ensemble import Ensemble
from shelftime.boosting.stored import assemble_numeric_features
from shelftime.features import FeatureMapperModel
from shelftime.functions.probability import probability_names
from shelftime.operators.groups import latest_per_key
from shelftime.schema import EVENT_VERSION
from shelftime.sources.upserts import KeyedTable
from shelftime.storage import ScratchTable
from shelftime.streaming.repeats import deduplicate_stream
from shelftime.streaming.runner import StreamingJob


class EventScoring(StreamingJob):
    """Appends one row of class probabilities per event, ignoring duplicate deliveries."""

    def __init__(self, spark: SparkSession, folder: str, model: Ensemble):
        super().__init__(spark, folder)
        self._model = model

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        inputs = stream.select(
            "event_id", "id", assemble_numeric_features().alias("inputs")
        )
        scored = self._model.score(
            deduplicate_stream(inputs, ["event_id"]), F.col("inputs")
        )
        return (
            scored.drop("inputs")
            .writeStream.format("parquet")
            .option("path", self._output)
        )

    def read(self) -> DataFrame:
        prob_fields = (
            f"{name} double" for name in probability_names(self._model.n_classes)
        )
        schema = ", ".join(["event_id long", "id long", *prob_fields])
        return self._spark.read.schema(schema).parquet(self._output)


class FeatureUpserts(StreamingJob):
    """Upserts features for each listing's latest event using a pre-fitted mapper.

    Features are computed only for events newer than the stored row. The target table serves as
    the state, so replaying a batch is idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str, mapper: FeatureMapperModel):
        super().__init__(spark, folder)
        self._mapper = mapper.keyed_by("id", *EVENT_VERSION)
        self._table = KeyedTable(spark, self._output, ["id"])

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(lambda events, _: self._upsert(events))

    def _upsert(self, events: DataFrame) -> None:
        if self._table.exists():
            latest_events = self._table.newer(events, EVENT_VERSION)
        else:
            latest_events = latest_per_key(events, ["id"], EVENT_VERSION)
        # Materialize the batch because large dictionary lookups scan their input more than once.
        staged_batch = ScratchTable(
            latest_events.select(*self._mapper.input_columns()), "events"
        )
        self._table.upsert(self._mapper.blocks(staged_batch.read()))
        staged_batch.discard()

    def read(self) -> DataFrame:
        return self._table.read()
