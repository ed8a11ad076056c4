"""Incremental loading of relational tables into a Parquet lake, on Apache Spark."""

__version__ = "0.1.0"
