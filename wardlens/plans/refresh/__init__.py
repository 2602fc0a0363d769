"""Refresh the published tables, either in full or incrementally with one year's results."""
