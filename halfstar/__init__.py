"""Analytics for user-item star ratings on Spark: load, explore, split, model and monitor."""

__version__ = "0.1.0"
