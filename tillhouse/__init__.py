"""Tillhouse: a retail warehouse with a medallion architecture (bronze, silver, gold) on plain PySpark and Parquet."""

__version__ = "0.1.0"
