"""Helpers for exercising large-table code paths with small test tables."""

from contextlib import contextmanager

import pytest

from wardlens.operators import distribution, joins

SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "8k",
    "spark.sql.shuffle.partitions": "3",
}


@contextmanager
def planned_as_if_large(spark):
    """Temporarily force salted joins and range-partitioned ranking, and disable auto-broadcast."""
    original_conf = {name: spark.conf.get(name) for name in SPARK_CONF}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "ROWS_PER_SLICE", 5)
        patch.setattr(joins, "MAX_BROADCAST_ROWS", 3)
        patch.setattr(distribution, "MAX_VALUES_PER_TASK", 3)
        for name, value in SPARK_CONF.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_conf.items():
                spark.conf.set(name, value)
