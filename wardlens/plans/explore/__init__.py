"""Exploratory reports for profiling a delivery. Each is named after the operator it applies."""
