"""Tests that each corpus pipeline stage correctly processes the previous stage's output."""

import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelftime import llm
from shelftime.llm.documents import select_rows_by_key, text_hash
from shelftime.llm.salting import SaltedGroups
from shelftime.llm.token_matrices import read_matrices
from shelftime.storage import materialize
from tests.helpers import get_physical_plan
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_text

CLEAN_ROWS = [(1000 + n, generate_text(n, 150)) for n in range(60)]
# Synthetic title-case text with exclamation marks, which only the quality classifier rejects.
LOW_QUALITY_ROWS = [
    (2000 + n, f"{generate_text(-n - 1, 150).title()}!".replace(" P", "! P"))
    for n in range(30)
]
DROPPED_ROWS_BY_STAGE = {
    "quality_rules": [
        (3000, None),
        (3001, "too short"),
        (3002, "again and again " * 50),
    ],
    "quality_classifier": LOW_QUALITY_ROWS,
    "exact_dedup": [
        (3003, CLEAN_ROWS[0][1]),
        (3004, CLEAN_ROWS[1][1].replace(" ", "\t", 1)),
    ],
    "near_dedup": [
        (3005, CLEAN_ROWS[2][1] + " and more"),
        (3006, "before " + CLEAN_ROWS[2][1]),
    ],
}
ROWS = [*CLEAN_ROWS, *(row for rows in DROPPED_ROWS_BY_STAGE.values() for row in rows)]


def write_tables(data_dir: Path, rows):
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), data_dir / "documents.parquet"
    )
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id < 2000)}
        for doc_id, _ in CLEAN_ROWS[10:] + LOW_QUALITY_ROWS[5:]
    ]
    pq.write_table(pa.Table.from_pylist(labels), data_dir / "labels.parquet")
    return str(data_dir)


def test_each_stage_drops_exactly_the_expected_rows(spark, tmp_path):
    data_dir, docs_df = write_tables(tmp_path, ROWS), create_documents_df(spark, ROWS)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs_df, data_dir), name)
        expected = [
            row
            for row in docs_df.collect()
            if row.doc_id not in dict(DROPPED_ROWS_BY_STAGE[name])
        ]
        assert filtered_df.dtypes == docs_df.dtypes and sorted(
            filtered_df.collect()
        ) == sorted(expected), name
        docs_df = filtered_df


@pytest.mark.parametrize("rows", [ROWS + EDGE_CASE_ROWS, []], ids=["odd rows", "empty"])
def test_pipeline_packs_clean_documents(spark, tmp_path, rows):
    pieces_df = corpus_pipeline.run(spark, write_tables(tmp_path, rows))
    packed_ids = {piece.doc_id for piece in pieces_df.collect()}
    assert packed_ids & dict(ROWS).keys() == dict(CLEAN_ROWS).keys() & dict(rows).keys()


def test_readme_example_writes_deduplicated_documents(spark, tmp_path):
    rows = [row for row in ROWS if row not in LOW_QUALITY_ROWS]
    namespace = {"docs": create_documents_df(spark, rows), "folder": str(tmp_path)}
    readme = Path(llm.__file__).with_name("README.md").read_text()
    exec(re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1], namespace)
    written_ids = [
        doc_id
        for row in read_matrices(spark, str(tmp_path)).collect()
        for doc_id in row.doc_ids
    ]
    assert sorted(written_ids) == [*dict(CLEAN_ROWS)] and namespace[
        "scores"
    ].count() == len(rows)


@pytest.mark.usefixtures("nothing_broadcast")
def test_salted_totals_join_spreads_skewed_key_across_partitions(spark, setting):
    setting("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(3000).selectExpr("id", "IF(id % 3 = 0, -1, id) AS key")
    with_totals_df = SaltedGroups(skewed_df, ["key"], "id").with_totals(
        F.count("*").alias("size")
    )
    actual = with_totals_df.select("key", "size", F.spark_partition_id()).collect()
    assert sorted(size for _, size, _ in actual) == [1] * 2000 + [1000] * 1000
    assert len({partition_id for key, _, partition_id in actual if key == -1}) >= 6


@pytest.mark.usefixtures("nothing_broadcast")
def test_skewed_duplicates_are_partially_aggregated_before_shuffle(spark):
    ids_df = spark.range(3000).selectExpr("IF(id % 3 = 0, NULL, id) AS doc_id")
    docs_df = ids_df.selectExpr("doc_id", "string(doc_id) AS text")
    keys_df = materialize(docs_df.select("doc_id", text_hash()).distinct(), "chosen")
    selected_df = select_rows_by_key(docs_df, keys_df)
    assert (
        "partial_first"
        in get_physical_plan(selected_df)
        .partition("Range")[0]
        .rpartition("Exchange")[2]
    )
    assert (
        get_physical_plan(selected_df).count("Exchange") == 2
        and len(selected_df.collect()) == 2001
    )
