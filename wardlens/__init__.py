"""Spark jobs that ingest, clean, validate and analyse hospital quality and cost data."""

__version__ = "0.1.0"
