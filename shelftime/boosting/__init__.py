"""Multiclass boosted trees, trained and scored as Spark jobs."""
