"""Ingestion, validation, fraud rules and alert analytics for bank transactions, on Spark."""

__version__ = "0.1.0"
