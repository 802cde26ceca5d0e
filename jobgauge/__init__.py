"""Job-market analytics on Spark: from dirty posting exports to explainable rankings."""

__version__ = "0.1.0"
