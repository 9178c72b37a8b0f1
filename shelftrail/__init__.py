"""Shelftrail: ingest scraped product feeds, maintain SCD Type 2 history and validate it on Spark."""

__version__ = "0.1.0"
