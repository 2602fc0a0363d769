"""Ingest downloaded files and paginated API responses into the raw zone."""
