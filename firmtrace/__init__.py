"""Business-register ingestion, version history and ownership analysis on Apache Spark."""

__version__ = "0.1.0"
