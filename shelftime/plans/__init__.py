"""Predefined jobs that run on a directory of marketplace tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also
accept an ``output_dir``. It defaults to the application's scratch directory, which exists
until the application exits.

Each ``<topic>_sql`` module holds DuckDB reference queries for the jobs in ``<topic>``. The tests
compare the two, and the SQL also serves as a precise specification of each result.
"""
