"""Streaming ingestion of raw listing records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelftime.schema import LISTING_FIELDS, RECORD_SCHEMA
from shelftime.sources.csv_records import LOADED, classify, with_typed_fields
from shelftime.sources.exports import LISTING_DATASETS, STANDARD_HEADERS
from shelftime.streaming.runner import StreamingJob

LISTINGS, QUARANTINE = "listings", "quarantine"


def _routed(records: DataFrame) -> DataFrame:
    header = STANDARD_HEADERS["train"]
    listings = records.where(F.col("dataset").isin(*LISTING_DATASETS))
    classified = classify(
        listings.where("record_no != 0 AND raw_text != ''"), len(header)
    )
    is_loaded = f"outcome = '{LOADED}'"
    routed = classified.selectExpr(
        *records.drop("dataset", "raw_text").columns,
        "dataset AS split",
        "outcome",
        f"IF({is_loaded}, '{LISTINGS}', '{QUARANTINE}') AS destination",
        f"IF({is_loaded}, NULL, raw_text) AS rejected_text",
        f"IF({is_loaded}, raw_text, NULL) AS raw_text",
        f"IF({is_loaded}, id, NULL) AS id",
    )
    typed = with_typed_fields(routed, header, LISTING_FIELDS)
    return typed.drop("raw_text").withColumnRenamed("rejected_text", "raw_text")


class ListingIngest(StreamingJob):
    """Appends valid records to a typed table and quarantines invalid ones with their raw text.

    Both outputs are partitions of one file sink, so each batch commits atomically, exactly once.
    Records must match the standard header. The job is stateless and does not shuffle.
    """

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = _routed(stream).writeStream.format("parquet")
        return writer.partitionBy("destination").option("path", self._output)

    def read(self) -> DataFrame:
        schema = _routed(self._spark.createDataFrame([], RECORD_SCHEMA)).schema
        return self._spark.read.schema(schema).parquet(self._output)

    def listings(self) -> DataFrame:
        """Return the successfully loaded records."""
        return (
            self.read()
            .where(f"destination = '{LISTINGS}'")
            .drop("destination", "raw_text")
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected records, with the rejection reason in ``outcome``."""
        rejected = self.read().where(f"destination = '{QUARANTINE}'")
        return rejected.drop("destination", "id", *LISTING_FIELDS.names)
