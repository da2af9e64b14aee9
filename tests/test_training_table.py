"""Tests for how TrainingTable reads and partitions its examples."""

import pyarrow as pa
from pyspark.sql import functions as F

from shelftime.boosting import examples
from shelftime.boosting.examples import TrainingTable
from tests.synthetic import N_EXAMPLES, create_examples_df


def test_partitions_are_balanced_for_skewed_input(spark):
    skewed_df = spark.range(320_000, numPartitions=8).where("id < 40000")
    examples_df = skewed_df.selectExpr(
        "id", "id % 2 AS label", "array(id % 5) AS features"
    )
    blocks = TrainingTable.build(examples_df).blocks.groupBy(F.spark_partition_id())
    sizes = [
        size for _, size in blocks.agg(F.expr("sum(length(draw)) DIV 8")).collect()
    ]
    assert len(sizes) > 1 and sum(sizes) == 40_000
    assert max(sizes) - min(sizes) <= examples.CHUNK_ROWS


def test_large_table_partition_count_is_multiple_of_core_count():
    row_bytes = examples.MAX_PARTITION_BYTES // 1_000_000
    counts = [
        examples._choose_partition_count(12, n * 1_000_000, row_bytes)
        for n in (1, 12, 13, 25)
    ]
    assert counts == [12, 12, 24, 36]


def test_examples_are_computed_once(spark):
    n_read = spark.sparkContext.accumulator(0)

    @F.arrow_udf("array<double>")
    def count_reads(features: pa.Array) -> pa.Array:
        n_read.add(len(features))
        return features

    features = count_reads("features").alias(
        "features", metadata={"ml_attr": {"num_attrs": 6}}
    )
    table = TrainingTable.build(
        create_examples_df(spark).select("id", "label", features)
    )
    assert n_read.value == table.n_rows == N_EXAMPLES
