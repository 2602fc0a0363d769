"""Spark runtime utilities: sessions, the shared workspace, file system access and small tables."""
