"""Listening-history ingest, fact tables and reports on Apache Spark."""

__version__ = "0.1.0"
