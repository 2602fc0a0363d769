"""Domain-independent DataFrame operators.

Each stays distributed under data skew, when one key or value accounts for a large share of rows.
"""
