"""Tests for physical plan properties that affect job scalability."""

import re

import pytest

from shelftime.plans import categories, features, scoring, text, values
from shelftime.sources.tables import read_all_listings, repartition_if_few_splits
from tests.helpers import get_physical_plan


@pytest.fixture
def many_splits(setting):
    """Simulate a large table by reading small files as more input splits than there are cores."""
    setting("spark.sql.files.maxPartitionBytes", "2000")
    setting("spark.sql.files.openCostInBytes", "1")


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (values.keep_if_numeric, {"id", "taille"}),
        (values.column_to_vector, {"id", "prix"}),
        (values.fill_text, {"id", "matiere", "marque", "garantie"}),
        (text.normalize_text, {"id", "description_produit"}),
        (text.word_tokens, {"id", "sous_categorie_2"}),
        (text.stem_descriptions, {"id", "description_produit"}),
    ],
)
@pytest.mark.market
@pytest.mark.usefixtures("many_splits")
def test_row_wise_jobs_prune_columns_and_do_not_shuffle(
    spark, market_dir, job, columns
):
    plan = get_physical_plan(job(spark, market_dir))
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert {
        field.split(":")[0] for schema in schemas for field in schema.split(",")
    } == columns
    assert "Exchange" not in plan and "BatchEvalPython" not in plan
    assert plan.count("ArrowEvalPython") <= len(schemas)


@pytest.mark.market
@pytest.mark.usefixtures("many_splits")
def test_all_models_score_in_single_arrow_udf_pass(spark, market_dir):
    plan = get_physical_plan(scoring.predict_with_round_limit(spark, market_dir))
    assert (plan.count("FileScan"), plan.count("ArrowEvalPython")) == (1, 1)
    assert "Exchange" not in plan


def test_small_dictionaries_reuse_one_broadcast_exchange(spark, awkward_dir, setting):
    setting("spark.sql.adaptive.enabled", "false")
    plan = get_physical_plan(categories.encode_with_unseen(spark, awkward_dir))
    assert (plan.count("BroadcastHashJoin"), plan.count("ReusedExchange")) == (17, 16)


@pytest.mark.usefixtures("nothing_broadcast")
def test_large_dictionaries_share_joins_without_shuffling_text(spark, awkward_dir):
    mapper = features.fit_recipe(spark, awkward_dir)
    plan = get_physical_plan(
        mapper.blocks(repartition_if_few_splits(read_all_listings(spark, awkward_dir)))
    )
    assert plan.count("SortMergeJoin") == 3 and "Broadcast" not in plan
    assert plan.count("ArrowEvalPython") == 1
    assert plan[: plan.index("ArrowEvalPython")].count("SortMergeJoin") == 2
