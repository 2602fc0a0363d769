"""Data readers and writers. Locations can be any path or URI accessible to Spark."""
