"""Feature engineering and boosted trees on Spark, to predict how fast listings sell."""

__version__ = "0.1.0"
