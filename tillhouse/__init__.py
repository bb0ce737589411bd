"""Tillhouse: a retail sales warehouse on Spark, from CSV ingestion to reporting."""

__version__ = "0.1.0"
