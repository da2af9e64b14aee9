"""Test helpers for evaluating expressions, comparing results and inspecting query plans."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import functions as F


def evaluate_column_function(spark, column_fn, values, data_type="string"):
    """Apply a column function to each value and return the results in input order."""
    df = spark.createDataFrame(list(enumerate(values)), f"place int, value {data_type}")
    results = df.coalesce(1).select("place", column_fn(F.col("value"))).collect()
    return [result for _, result in sorted(results)]


def column(df, name, order_by="id"):
    """Collect the values of one column, sorted by the ``order_by`` column."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def _sort_key(value):
    if isinstance(value, float):
        return (1, 0.0) if math.isnan(value) else (2, float(f"{value:.6g}"))
    return (0, 0) if value is None else (2, value)


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, with a relative tolerance of 1e-9 for floats."""
    actual, expected = (
        sorted(map(tuple, rows), key=lambda row: [*map(_sort_key, row)])
        for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def query_tables(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in a directory and return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df, data_dir, sql):
    """Assert that a DataFrame has the same columns and rows as a DuckDB query result."""
    expected_columns, expected_rows = query_tables(data_dir, sql)
    assert df.columns == expected_columns
    # Unlike collect(), the Arrow transfer has an end marker, so it cannot be silently truncated.
    assert_same_rows(zip(*df.toArrow().to_pydict().values()), expected_rows)


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
