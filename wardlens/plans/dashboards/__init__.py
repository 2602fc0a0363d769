"""Metrics for the quality, readmission and cost dashboards."""
