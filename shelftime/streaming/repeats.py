"""Stream deduplication that handles arbitrarily late and heavily duplicated records."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per distinct key, in the micro-batch where that key first appears.

    Streaming ``dropDuplicates`` shuffles every row, so all duplicates of a hot key would go to one
    task. To limit this skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_rows = indexed.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )
