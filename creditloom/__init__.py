"""Credit-risk analytics on Spark: from raw loan histories to explainable decisions."""

__version__ = "0.1.0"
