"""Test that shards balance bytes, tokens and rows, co-locate duplicates and have contiguous slots."""

import zlib
from collections import defaultdict

import numpy as np
import pytest

from shelftime.llm import plans, sharding
from shelftime.llm.vocabularies import Vocabulary
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_table_rows,
)


def shard(spark, rows, n_shards, n_partitions=3, **options):
    docs_df = create_documents_df(spark, rows, n_partitions)
    vocabulary = Vocabulary.read(plans.PIECE_MODEL)
    return sharding.shard_documents(docs_df, vocabulary, n_shards, **options).collect()


def check_and_get_shard_loads(assignments, size_col="n_bytes"):
    """Assert contiguous slots and co-located duplicates; return byte, token and row counts per shard."""
    shards = defaultdict(list)
    for row in assignments:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in rows) == [*range(len(rows))]
        for rows in shards.values()
    )
    assert len({(r.text_crc32, r.shard) for r in assignments}) == len(
        {r.text_crc32 for r in assignments}
    )
    demands = (
        [(row[size_col], row.n_tokens, 1) for row in rows] for rows in shards.values()
    )
    return np.array([np.sum(rows, axis=0) for rows in demands])


def test_assigns_group_to_bin_with_capacity_in_its_dominant_dimension():
    demands = np.array([[4.0, 0], [0, 4], [0, 3], [3, 0]])
    assert sharding.assign_groups_to_bins(
        demands, np.array([[7.0, 6], [6, 7]])
    ).tolist() == [0, 1, 0, 1]


def test_parallel_packing_balances_competing_dimensions_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(sharding, "GROUPS_PER_BIN", 100)
    templates = ("international " * 30, "7" * 200, "")
    rows = [(n, f"{templates[n % 3] * (1 + n % 5)}{n // 6}") for n in range(3000)]
    assignments = shard(spark, rows, 4, n_large_groups=10)
    loads = check_and_get_shard_loads(assignments)
    assert len(loads) == 4 and (np.ptp(loads, axis=0) < 0.03 * loads.mean(axis=0)).all()
    assert_same_rows(
        shard(spark, rows[::-1], 4, n_partitions=5, n_large_groups=10), assignments
    )


def test_skewed_group_leaves_other_shards_balanced(spark):
    rows = [(n, generate_text(n if n % 3 else "copied", 30)) for n in range(900)]
    *other_loads, hot_load = sorted(
        check_and_get_shard_loads(shard(spark, rows, 7, n_large_groups=5)).tolist()
    )
    assert (
        hot_load[2] == 300
        and (np.ptp(other_loads, axis=0) < 0.04 * np.mean(other_loads, axis=0)).all()
    )


def test_assigns_slot_to_every_edge_case_row(spark):
    assignments = shard(spark, EDGE_CASE_ROWS, 40)
    check_and_get_shard_loads(assignments)
    contents = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS]
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content)) for doc_id, content in contents
    ]
    assert_same_rows(
        [(row.doc_id, row.n_bytes, row.text_crc32) for row in assignments], expected
    )
    assert shard(spark, [], 3) == []


@pytest.mark.market
def test_job_produces_sixteen_balanced_shards(spark, market_dir):
    assignments = plans.vector_sharding(spark, market_dir).collect()
    loads = check_and_get_shard_loads(assignments, "size")
    assert sorted(row.doc_id for row in assignments) == sorted(
        doc_id for doc_id, _ in read_table_rows(market_dir)
    )
    assert len(loads) == 16 and (loads.max(axis=0) < 1.05 * loads.mean(axis=0)).all()
