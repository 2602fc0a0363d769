"""Data quality checks for raw datasets and the quality gate for published tables."""
