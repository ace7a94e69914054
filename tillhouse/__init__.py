"""Tillhouse: a retail sales warehouse on vanilla Apache Spark, from raw CSV feeds to reports."""

__version__ = "0.1.0"
