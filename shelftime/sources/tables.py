"""Readers for the marketplace's Parquet tables, each a file or folder named ``<table>.parquet``."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelftime.features.recipe import StopWords
from shelftime.operators.datasets import union_splits

MAX_STOP_WORDS = 100_000

# Name of the stop word list that is also excluded from stemming.
UNSTEMMED_LIST = "core"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a batch DataFrame."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType,
    batch_bytes: int = 64 << 30,
) -> DataFrame:
    """Read a table's existing and newly arriving files as a streaming DataFrame."""
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    # Use a glob to support single-file tables; a plain path would have to be a directory.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def repartition_if_few_splits(df: DataFrame, key: str = "id") -> DataFrame:
    """Repartition a scan with too few partitions so expensive per-row work uses every core.

    Input with at least one partition per core, such as any large table, is not shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores, key) if df.rdd.getNumPartitions() < n_cores else df


def read_all_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the train and test listings, identifying each row's source in ``split``."""
    splits = ("train", "test")
    return union_splits(
        {split: read_table(spark, data_dir, f"listings_{split}") for split in splits}
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising instead of truncating if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"There are more than {max_rows:,} {description}.")
    return rows


def load_stop_words(df: DataFrame) -> StopWords:
    """Load stop words from a DataFrame with ``list_name`` and ``word`` columns."""
    rows = collect_bounded(df.select("list_name", "word"), MAX_STOP_WORDS, "stop words")
    return StopWords(
        removed=tuple(sorted({word for _, word in rows})),
        unstemmed=tuple(
            sorted({word for list_name, word in rows if list_name == UNSTEMMED_LIST})
        ),
    )


def read_stop_words(spark: SparkSession, data_dir: str) -> StopWords:
    """Read stop words from the ``stop_words`` table."""
    return load_stop_words(read_table(spark, data_dir, "stop_words"))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from small driver-side data, such as a vocabulary or a learning curve."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
