"""Reading document tables, running batch functions over them, and keeping some of their rows."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelftime.session import ship_package

MAX_DOC_ID = 2**63 - 1
TEXT_KEY = ["doc_id", "text_hash"]

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]]


def sanitized_text(name: str = "text") -> Column:
    """A text column in which null is empty and broken UTF-8 is U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def doc_id() -> Column:
    """The ``doc_id`` column as a long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def doc_id_sort_key() -> Column:
    """``doc_id`` as a key that is never null: a missing id comes last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID))


def text_hash() -> Column:
    """Tells apart the rows of one ``doc_id``, should an id be repeated or missing."""
    return F.xxhash64(sanitized_text()).alias("text_hash")


def select_ids_and_texts(docs: DataFrame) -> DataFrame:
    """The two columns that operators read."""
    return docs.select(doc_id(), sanitized_text().alias("text"))


def sort_texts_within_partitions(docs: DataFrame) -> DataFrame:
    """Ids and texts, sorted within each partition so that a retried task groups them alike."""
    return select_ids_and_texts(docs).sortWithinPartitions("doc_id", "text")


def generate_unique_ids() -> Iterator[int]:
    """Within a task: rising numbers that no other task of its stage uses."""
    return count(TaskContext.get().partitionId() << 32)


def select_rows_by_key(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """One row of ``docs``, unchanged, for each ``doc_id`` and ``text_hash`` in ``chosen``.

    Repeated rows are merged before the join, so each task sends at most one of them.
    """
    key = ["id", "text_hash"]
    rows = docs.select(
        doc_id_sort_key().alias("id"), text_hash(), F.struct("*").alias("row")
    )
    wanted = chosen.select(doc_id_sort_key().alias("id"), "text_hash")
    return rows.dropDuplicates(key).join(wanted, key, "left_semi").select("row.*")


def map_batches(frame: DataFrame, function: BatchFunction, schema: str) -> DataFrame:
    """``mapInArrow`` for a function that yields plain lists of columns, in the schema's order."""
    struct = StructType.fromDDL(schema)
    fields = to_arrow_schema(struct)

    def record_batches(batches):
        for columns in function(batches):
            arrays = [
                (
                    values.cast(kind)
                    if isinstance(values, pa.Array)
                    else pa.array(values, kind)
                )
                for values, kind in zip(columns, fields.types, strict=True)
            ]
            yield pa.record_batch(arrays, schema=fields)

    ship_package(frame.sparkSession)
    return frame.mapInArrow(record_batches, struct)
