"""Reconcile a source extract with a migrated target and score the data quality of both on Spark."""

__version__ = "0.1.0"
