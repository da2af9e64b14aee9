"""Readers and writers: Parquet tables, raw CSV exports, submissions and upserted tables."""
