"""Flight on-time performance data on Spark: from raw feeds to clean, enriched and queryable datasets."""

__version__ = "0.1.0"
