"""Test that approximate results stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from shelftime.plans import categories_sql, estimates, terms_sql, values_sql
from shelftime.plans.common_sql import LISTINGS, NAN_TO_NULL, shop_totals
from shelftime.schema import CATEGORY_COLUMNS, NUMBER_COLUMNS
from tests.helpers import query_tables


@pytest.fixture(
    params=["awkward_dir", pytest.param("market_dir", marks=pytest.mark.market)]
)
def folder(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(data_dir, sql):
    return query_tables(data_dir, f"WITH {LISTINGS} {sql}")[1]


def test_approx_shop_products_within_tolerance(spark, folder):
    expected = {
        shop: counts
        for shop, *counts in query_exact_rows(folder, f"FROM {shop_totals('listings')}")
    }
    rows = estimates.approx_shop_products(spark, folder).collect()
    assert sorted(row.nom_magasin for row in rows) == sorted(expected)
    for shop, n_listings, estimate in rows:
        assert n_listings == expected[shop][0] >= estimate >= 1
        assert estimate == pytest.approx(expected[shop][1], rel=0.05, abs=1)


def test_approx_category_sizes_within_tolerance(spark, folder):
    sql = f"SELECT column_name, count(*) FROM ({categories_sql.CATEGORY_DICTIONARY}) GROUP BY 1"
    exact_sizes = dict(query_exact_rows(folder, sql))
    rows = estimates.approx_category_sizes(spark, folder).collect()
    assert sorted(row.column_name for row in rows) == sorted(CATEGORY_COLUMNS)
    for name, *counts, estimate in rows:
        (expected,) = query_exact_rows(
            folder, f"SELECT count(*), count(*) - count({name}) FROM listings"
        )
        assert tuple(counts) == expected
        assert estimate == pytest.approx(exact_sizes[name], rel=0.05, abs=2)


def test_approx_fill_median_within_tolerance(spark, folder):
    rows = estimates.approx_fill_median(spark, folder).collect()
    for name in ("prix", "poids", "hauteur_produit"):
        source_rows = query_exact_rows(
            folder, f"SELECT {NAN_TO_NULL.format(name)} FROM listings"
        )
        non_null = sorted(value for (value,) in source_rows if value is not None)
        assert (
            sorted(row[f"{name}_filled"] for row in rows if row[name] is not None)
            == non_null
        )
        (fill_value,) = {row[f"{name}_filled"] for row in rows if row[name] is None}
        tail_counts = bisect_left(non_null, fill_value), len(non_null) - bisect_right(
            non_null, fill_value
        )
        assert max(tail_counts) <= 0.501 * len(non_null) + 1


def test_approx_top_terms_within_tolerance(spark, folder):
    expected = dict(
        query_exact_rows(
            folder, f"SELECT term, n_listings FROM ({terms_sql.NGRAM_COUNTS})"
        )
    )
    ((n_listings,),) = query_exact_rows(folder, "SELECT count(*) FROM listings")
    actual = dict(estimates.approx_top_terms(spark, folder).collect())
    assert len(actual) == min(50, len(expected))
    assert all(
        0 <= expected[term] - actual[term] <= 0.002 * n_listings for term in actual
    )
    max_omitted_count = max(
        (expected[term] for term in expected.keys() - actual.keys()), default=0
    )
    assert (
        max_omitted_count - min(expected[term] for term in actual) <= 0.002 * n_listings
    )


def test_approx_quantile_edges_within_tolerance(spark, folder):
    rows = sorted(estimates.approx_feature_bins(spark, folder).collect())
    for name in NUMBER_COLUMNS:
        source = f"({values_sql.FILL_NUMBER}) WHERE split = 'train' AND {name} != 0"
        nonzero = [
            value
            for (value,) in query_exact_rows(
                folder, f"SELECT {name} FROM {source} ORDER BY 1"
            )
        ]
        edges = [row for row in rows if row.feature == name]
        assert [row.edge_no for row in edges] == (
            list(range(1, 256)) if nonzero else []
        )
        for _, edge_no, edge, n in edges:
            lower_rank = bisect_left(nonzero, edge)
            upper_rank = bisect_right(nonzero, edge)
            assert n == len(nonzero) and lower_rank < upper_rank
            assert (
                lower_rank - 1 - 0.001 * n
                <= edge_no / 256 * n
                <= upper_rank + 1 + 0.001 * n
            )
