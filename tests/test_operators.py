"""Test DataFrame operators against brute force on skewed data (one key has a third of the rows)."""

import random
import statistics as exact
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from shelftime.operators import datasets, labels, lookup, ordered, statistics
from shelftime.operators.columns import project
from shelftime.plans.datasets import sample_rows
from shelftime.sources.tables import read_table
from tests.helpers import assert_same_rows, column, get_physical_plan


@pytest.fixture(scope="module")
def skewed(spark):
    key = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 = 1 THEN NULL ELSE string(id % 4001) END"
    return spark.range(0, 30_000, numPartitions=5).selectExpr("id", f"{key} AS shop")


def test_running_sums_carry_across_chunk_boundaries(spark):
    rng = random.Random(1)
    positions = [float("-inf"), *range(-200, 200), float("inf")]
    weights = {group: [rng.randint(-5, 9) for _ in positions] for group in "ab"}
    rows = [(g, float(x), n) for g in weights for x, n in zip(positions, weights[g])]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "g string, x double, n long"
    )
    chunker = ordered.RangeChunker(df, "x")
    result_df = ordered.add_running_sums(chunker.assign(df), ["g"], "x", ["n"])
    expected = [
        (g, float(x), running_sum, sum(weights[g]))
        for g in weights
        for x, running_sum in zip(positions, accumulate(weights[g]))
    ]
    assert len(chunker) > 10
    assert_same_rows(
        result_df.select("g", "x", "n_upto", "n_total").collect(), expected
    )


def test_rows_are_numbered_in_code_point_order_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = ["", "Z", "é", "ﬁ", "🌿", *map(str, range(500))]
    df = spark.createDataFrame([(value,) for value in texts], "value string")
    numbered_df = ordered.number_rows(df, ["value"])
    assert len(numbered_df.inputFiles()) > 1
    assert sorted(numbered_df.collect()) == list(zip(sorted(texts), range(len(texts))))


@pytest.mark.parametrize("n_values", [1, 2, 301, 302])
def test_medians_are_exact(spark, n_values):
    rng = random.Random(n_values)
    rows = [(rng.random(), float(rng.randrange(4)), None) for _ in range(n_values)]
    missing = [(None, float("nan"), float("nan"))]
    df = spark.createDataFrame(rows + missing, "`a.b` double, few double, empty double")
    continuous, discrete, _ = zip(*rows)
    expected = {
        "a.b": exact.median(continuous),
        "few": exact.median(discrete),
        "empty": None,
    }
    assert statistics.compute_medians(df) == expected


def test_mode_breaks_ties_by_lowest_value(spark):
    rows = [("b", 10.0, True), ("a", 9.0, False), (None, float("nan"), None)] * 2
    df = spark.createDataFrame(
        rows + rows[2:3], "word string, number double, flag boolean"
    )
    assert statistics.compute_modes(df) == {"word": "a", "number": 9.0, "flag": False}


@pytest.mark.usefixtures("nothing_broadcast")
def test_large_lookup_balances_hot_and_null_keys_and_preserves_rows(
    spark, skewed, setting
):
    setting("spark.sql.adaptive.enabled", "false")
    sizes = {"hot": 1, **{str(n): n for n in range(0, 4001, 2)}}
    lookup_df = spark.createDataFrame(list(sizes.items()), "name string, size long")
    joined_df = lookup.look_up(
        skewed, F.col("shop"), lookup_df, n_bytes=1, row_keys=["id"]
    )
    rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert sorted(row.id for row in rows) == list(range(30_000))
    assert all(row.size == sizes.get(row.shop) for row in rows)
    assert max(Counter(row.task for row in rows).values()) < 0.22 * len(rows)


@pytest.mark.usefixtures("nothing_broadcast")
@pytest.mark.parametrize("n_keys", [1, 3])
def test_shuffle_lookup_preserves_rows_with_duplicate_keys(spark, n_keys):
    rows = [
        (None, "a", "b", "a"),
        (None, "b", "a", "?"),
        (1, "a", "a", "a"),
        (1, "a", "a", "a"),
    ]
    df = spark.createDataFrame(rows, "id long, x string, y string, z string")
    codes = {"a": 1, "b": 2}
    lookup_df = spark.createDataFrame(list(codes.items()), "name string, code long")
    join_keys = {f"{name}_code": F.col(name) for name in "xyz"[:n_keys]}
    joined_df = lookup.shuffle_lookup(df, join_keys, lookup_df, ["id"], source=df)
    assert_same_rows(
        joined_df.collect(), [(*r, *map(codes.get, r[1 : n_keys + 1])) for r in rows]
    )


@pytest.mark.parametrize("key", ["id", "id % 2"])
def test_hot_key_detection_does_not_recompute_upstream_joins(spark, key):
    source_df = spark.range(6)
    lookup_df = spark.range(3).selectExpr("id AS name", "id + 10 AS code")
    n_read = spark.sparkContext.accumulator(0)
    count_reads = F.udf(lambda value: n_read.add(1) or value, "long")
    df = source_df.join(source_df.select(count_reads("id").alias("id")), "id", "left")
    joined_df = lookup.shuffle_lookup(
        df, {"code": F.expr(key)}, lookup_df, ["id"], source_df
    )
    assert n_read.value == 0
    expected_df = source_df.selectExpr("id", f"IF({key} < 3, {key} + 10, NULL)")
    assert sorted(joined_df.collect()) == expected_df.collect()


def test_lookup_table_is_broadcast_only_within_size_limit(spark, skewed, setting):
    lookup_df = spark.createDataFrame([("hot", "x" * 1000)], "name string, note string")
    n_bytes = lookup_df.agg(lookup.estimate_table_bytes(lookup_df)).first()[0]
    assert n_bytes > 1000
    for limit, should_broadcast in ((n_bytes, True), (n_bytes - 1, False)):
        setting(lookup.BROADCAST_LIMIT_KEY, str(limit))
        joined_df = lookup.look_up(skewed, F.col("shop"), lookup_df, n_bytes, ["id"])
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == should_broadcast


@pytest.mark.parametrize(
    ("asked", "given"), [(0, 0), (1, 1), (1000, 1000), (40_000, 30_000)]
)
def test_sample_has_requested_size_capped_at_row_count(skewed, asked, given):
    assert len(set(column(datasets.sample_exactly(skewed, asked), "id"))) == given


def test_sample_is_uniform_and_depends_only_on_seed(skewed):
    sample = datasets.sample_exactly(skewed, 1000).collect()
    assert_same_rows(
        sample, datasets.sample_exactly(skewed.repartition(7), 1000).collect()
    )
    assert (
        len(set(sample) & set(datasets.sample_exactly(skewed, 1000, seed=1).collect()))
        < 100
    )
    assert sum(row.shop == "hot" for row in sample) / 1000 == pytest.approx(
        1 / 3, abs=0.07
    )
    assert sum(row.id < 7500 for row in sample) / 1000 == pytest.approx(1 / 4, abs=0.07)


def test_sample_rows_returns_complete_listing_records(spark, awkward_dir):
    sample = sample_rows(spark, awkward_dir, n_rows=40)
    listings = read_table(spark, awkward_dir, "listings_train").drop("ref_stock")
    assert len(ids := set(column(sample, "id"))) == 40
    assert_same_rows(sample.collect(), listings.where(F.col("id").isin(ids)).collect())
    assert_same_rows(sample_rows(spark, awkward_dir).collect(), listings.collect())


def test_folds_are_balanced_randomised_and_independent_of_row_order(skewed):
    folds = column(datasets.assign_folds(skewed), "fold")
    assert folds == column(datasets.assign_folds(skewed.repartition(7)), "fold")
    assert folds != column(datasets.assign_folds(skewed, seed=1), "fold")
    for subset in (folds, folds[::3], folds[:400]):
        sizes = [subset.count(fold) for fold in range(5)]
        assert sizes == pytest.approx([len(subset) / 5] * 5, abs=2 * len(subset) ** 0.5)
    assert 0.18 < sum(a == b for a, b in zip(folds, folds[1:])) / len(folds) < 0.22


def test_labels_are_joined_by_id_to_training_rows_only(spark):
    rows = [(0, 2), (0, 2), (0, None), (0, 7), (1, 0), (1, 1), (2, -1), (9, 1)]
    labels_df = spark.createDataFrame(rows, "id long, delai_vente int")
    combined_df = datasets.union_splits(
        {"train": spark.range(4), "test": spark.range(1)}
    )
    labelled_df = labels.label_training_rows(combined_df, labels_df).where(
        "label IS NOT NULL"
    )
    assert labelled_df.collect() == [("train", 0, 2)]
    assert labels.find_conflicting_labels(labels_df).collect() == [(1, 2, 2)]


@pytest.mark.usefixtures("nothing_broadcast")
def test_label_join_distributes_skewed_id_across_partitions(spark, setting):
    setting("spark.sql.adaptive.enabled", "false")
    records = spark.range(9000).selectExpr(
        "id AS record_id",
        "IF(id % 10 = 1, 'test', 'train') AS split",
        "IF(id % 3 = 0, 7, id) AS id",
    )
    labels_df = spark.range(5000).selectExpr("id", "int(id % 3) AS delai_vente")
    labelled_df = labels.label_training_records(records, labels_df, ["record_id"])
    rows = labelled_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row.record_id for row in rows) == list(range(9000))
    assert all(
        r.label == (r.id % 3 if r.split == "train" and r.id < 5000 else None)
        for r in rows
    )
    assert len({row.task for row in rows if row.id == 7 and row.split == "train"}) >= 7


def test_project_error_lists_all_missing_columns(skewed):
    with pytest.raises(ValueError, match="absent: prix, poids"):
        project(skewed, {"id": "id", "prix": "price", "poids": "weight"})
