"""A single map-shuffle-reduce step over Arrow, for partial results that are arrays, not rows."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, IntegerType, StructField, StructType

# A group key and a payload, which is either partial data or the group's reduced result.
Message = tuple[int, Any]

_SCHEMA = StructType(
    [StructField("group", IntegerType()), StructField("body", BinaryType())]
)
_BATCH_BYTES = 4 << 20

# Binned rows are already compact, so stronger compression costs more time than it saves.
_CODEC = "lz4_raw"


def exchange(
    frame: DataFrame,
    mapper: Callable[[Iterable[pa.RecordBatch]], Iterable[Message]],
    answer: Callable[[int, Iterable[Any]], Any],
    n_tasks: int,
) -> dict[int, Any]:
    """Run ``mapper`` on each partition, reduce by key with ``answer``, and collect the results.

    Groups are assigned round-robin to ``n_tasks`` reduce tasks, which read payloads one at a time.
    If ``n_tasks`` is 0, payloads are collected and reduced on the driver, so they must be small.
    """

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_messages(mapper(batches))

    def reduce_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        return _encode_messages(_reduce_groups(answer, rows))

    mapped_df = frame.mapInArrow(map_partition, _SCHEMA)
    if not n_tasks:
        return dict(
            _reduce_groups(answer, sorted(mapped_df.collect(), key=itemgetter(0)))
        )
    shuffled_df = mapped_df.repartitionById(n_tasks, "group").sortWithinPartitions(
        "group"
    )
    results = shuffled_df.mapInArrow(reduce_partition, _SCHEMA).collect()
    return {key: _deserialize(body) for key, body in results}


def _serialize(payload: Any) -> bytes:
    raw = pickle.dumps(payload, pickle.HIGHEST_PROTOCOL)
    return len(raw).to_bytes(8) + pa.compress(raw, _CODEC, asbytes=True)


def _deserialize(body: bytes) -> Any:
    return pickle.loads(
        pa.decompress(memoryview(body)[8:], int.from_bytes(body[:8]), _CODEC)
    )


def _encode_messages(messages: Iterable[Message]) -> Iterator[pa.RecordBatch]:
    keys, bodies, n_bytes = [], [], 0
    for key, payload in messages:
        if n_bytes > _BATCH_BYTES:
            yield pa.record_batch([pa.array(keys, pa.int32()), bodies], _SCHEMA.names)
            keys, bodies, n_bytes = [], [], 0
        keys.append(key)
        bodies.append(_serialize(payload))
        n_bytes += len(bodies[-1])
    if keys:
        yield pa.record_batch([pa.array(keys, pa.int32()), bodies], _SCHEMA.names)


def _reduce_groups(
    answer: Callable, sorted_rows: Iterable[tuple[int, bytes]]
) -> Iterator[Message]:
    for key, rows in groupby(sorted_rows, key=itemgetter(0)):
        yield key, answer(key, (_deserialize(body) for _, body in rows))
