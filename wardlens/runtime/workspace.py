"""Checkpointing and caching of intermediate results, tolerant of executor loss."""

import atexit
import shutil
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from wardlens.errors import ConfigurationError
from wardlens.runtime.files import unique_child_path
from wardlens.runtime.session import is_local

SHARED_DIR_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, setting it on the SparkContext if needed.

    Only local sessions may leave it unset. They use a temporary directory that is removed on exit.
    """
    configured_dir = spark.conf.get(SHARED_DIR_SETTING, None)
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not is_local(spark):
                raise ConfigurationError(
                    f"Set {SHARED_DIR_SETTING} to a folder that every executor can reach"
                )
            sc.setCheckpointDir(configured_dir or _get_process_temp_dir())
    return configured_dir or sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return unique_child_path(get_shared_dir(spark), label)


def materialize(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, truncating its lineage."""
    get_shared_dir(table.sparkSession)
    return table.checkpoint()


def materialize_and_count(table: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a DataFrame with :func:`materialize` and count its rows in the same pass."""
    observation = Observation()
    return (
        materialize(table.observe(observation, count("*").alias("rows"))),
        observation.get["rows"],
    )


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the block. Lineage is kept, so lost partitions are recomputed."""
    try:
        yield table.persist()
    finally:
        table.unpersist()


def _get_process_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="wardlens-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
