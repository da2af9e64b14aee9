"""Tests for scratch paths, versioned outputs, result files and table upserts."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest

from shelftime import storage
from shelftime.sources import upserts
from shelftime.sources.tables import collect_bounded
from tests.helpers import get_physical_plan


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    configured_dir = spark.conf.get(storage.CHECKPOINT_SETTING, None)
    checkpoint_dir = configured_dir or spark.sparkContext.getCheckpointDir()
    assert (
        checkpoint_dir
        in storage.new_scratch_path(spark, "test")
        != storage.new_scratch_path(spark, "test")
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="none", getCheckpointDir=lambda: None
    )
    fake_spark = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.new_scratch_path(fake_spark, "test")


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    output = storage.VersionedOutput(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        output.current()
    storage.publish_table(spark.range(3), str(tmp_path))
    with pytest.raises(KeyboardInterrupt), output.new() as path:
        spark.range(5).write.parquet(path)
        raise KeyboardInterrupt
    assert spark.read.parquet(output.current()).count() == 3
    assert (tmp_path / storage.POINTER_FILE).read_text() == "00000001"
    storage.publish_table(spark.range(7), str(tmp_path))
    assert spark.read.parquet(output.current()).count() == 7


def test_upserts_match_dict_updates_across_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upserts, "MAX_PENDING_UPSERTS", 3)
    table = upserts.KeyedTable(spark, str(tmp_path), ["id"])
    expected = {}
    for batch_no, id_range in enumerate(
        [(0, 6), (4, 8), (5, 6), (0, 0), (7, 9), (1, 8)]
    ):
        table.upsert(
            spark.range(*id_range, numPartitions=1).selectExpr(
                "id", f"{batch_no} AS batch"
            )
        )
        expected |= dict.fromkeys(range(*id_range), batch_no)
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert len(list(tmp_path.glob("*-snapshot"))) == 2 and table.n_upserts() == 5

    matched_df = table.rows_of(spark.range(0, 20, 4))
    assert sorted(matched_df.collect()) == [(0, 0), (4, 5), (8, 4)]
    assert "GreaterThanOrEqual(id,0), LessThanOrEqual(id,16)" in get_physical_plan(
        matched_df
    )


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upserts, "MAX_PENDING_UPSERTS", 2)
    table = upserts.KeyedTable(spark, str(tmp_path), ["id"])
    expected = {}
    for batch_no, id_range in enumerate([(0, 100), (3, 6), (5, 7), (99, 102), (4, 6)]):
        table.upsert(
            spark.range(*id_range, numPartitions=1).selectExpr(
                "id", f"{batch_no} AS batch"
            )
        )
        expected |= dict.fromkeys(range(*id_range), batch_no)
    assert sorted(table.read().collect()) == sorted(expected.items())
    assert (
        sorted(table.last_upsert().collect()) == [(4, 4), (5, 4)]
        and table.n_upserts() == 4
    )
    assert len(list(tmp_path.glob("*-snapshot"))) == 1


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "words")) == 3
    with pytest.raises(ValueError, match="more than 3 words"):
        collect_bounded(spark.range(4), 3, "words")
