"""Multi-channel sales ingestion, reporting and revenue forecasting on Apache Spark."""

__version__ = "0.1.0"
