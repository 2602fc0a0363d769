"""Structured Streaming jobs over the download and release feeds.

Records can arrive months late and must not be dropped, so no watermarks are used. Deduplication
state is kept on disk in Spark's state store. Per-hospital state is kept in Parquet tables so each
micro-batch can be pre-aggregated by key before it is merged, whereas a stateful function would
process all rows for a hot key in one task. Every write is tied to its batch ID, so a batch that
Spark replays after a failure takes effect exactly once.
"""
