"""Physical plan tests for features whose dictionaries are too large to broadcast."""

import re

import pytest

from shelftime.features import Chain, EncodeCategories, FeatureMapper
from tests.helpers import column


@pytest.fixture
def matrix(spark, setting, nothing_broadcast):
    setting("spark.sql.adaptive.enabled", "false")
    # Synthetic URLs with a common prefix.
    urls = spark.range(40).selectExpr(
        "id", "concat('https://example.org/', id % 10) AS url"
    )
    return FeatureMapper([Chain("url", [EncodeCategories()])]).fit(urls).assemble(urls)


def get_plan_operators(df, capsys):
    df.explain()
    return [line.lstrip(" :+-") for line in capsys.readouterr().out.splitlines()]


def test_join_keys_with_common_prefix_are_sorted_by_hash(matrix, capsys):
    sorts = [
        line
        for line in get_plan_operators(matrix, capsys)
        if re.search(r"\bSort \[", line)
    ]
    assert len(sorts) == 2 and all("Sort [_key_hash" in line for line in sorts)
    assert [vector[0] for vector in column(matrix, "features")] == [*range(10)] * 4


def test_vector_assembly_is_excluded_from_whole_stage_codegen(matrix, capsys):
    (assembly_operator,) = (
        line for line in get_plan_operators(matrix, capsys) if "UDF(" in line
    )
    assert assembly_operator.startswith("Project")
