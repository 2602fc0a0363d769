"""Base class for streaming jobs, covering table storage, checkpointing and input sources."""

import logging
import time
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wardlens.errors import ConfigurationError
from wardlens.operators.rows import split_by_arrival_time
from wardlens.runtime import files
from wardlens.runtime.session import default_settings, is_local
from wardlens.sources.stored import BatchLog

log = logging.getLogger(__name__)

MAX_BYTES_PER_BATCH = 256 * 2**30

MIN_STATE_BUCKETS = 1024
STATE_BUCKETS_PER_PARTITION = 32
_BUCKETS_MARKER = "state-buckets="

# Use RocksDB because state outgrows the heap. Changelog checkpointing persists only the changes
# made by each batch.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class FeedJob(ABC):
    """A job that consumes one feed and stores its tables and checkpoint under one path."""

    schema: StructType
    arrived_at = "received_at"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def plan(self, feed_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run in update mode before :meth:`process`."""
        return feed_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent when the last batch is replayed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result for the batches processed so far."""

    def feed(
        self, input_dir: str, max_bytes_per_batch: int = MAX_BYTES_PER_BATCH
    ) -> DataFrame:
        """Read the Parquet files arriving in ``input_dir`` as a stream."""
        reader = self.spark.readStream.schema(self.schema)
        return reader.option("maxBytesPerTrigger", max_bytes_per_batch).parquet(
            input_dir
        )

    def start(
        self, feed_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on any stream with the job's schema, resuming from the checkpoint.

        With a ``trigger_interval`` such as ``"10 minutes"``, the job polls for new rows at that
        interval. Otherwise it processes all available data and stops.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.plan(feed_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._process_and_report)
            .option("checkpointLocation", self.location("checkpoint"))
            .trigger(**trigger)
        )
        with default_settings(self.spark, self._state_settings()):
            return writer.start()

    def catch_up(self, input_dir: str) -> None:
        """Process all new files in ``input_dir``, then stop."""
        self.start(self.feed(input_dir)).awaitTermination()

    def backfill(self, historical_df: DataFrame, num_splits: int = 3) -> DataFrame:
        """Backfill a new job from historical feed data and return its result.

        Rows are split by arrival time and written to the job's input directory in order. The job
        restarts from its checkpoint after each split is written.
        """
        input_dir = self.location("inbox")
        if files.exists(self.spark, input_dir):
            raise ConfigurationError(
                f"The job in {self.path} has already been backfilled"
            )
        for split_df in split_by_arrival_time(
            historical_df, self.arrived_at, num_splits
        ):
            split_df.write.mode("append").parquet(input_dir)
            self.catch_up(input_dir)
        return self.result()

    def location(self, name: str) -> str:
        """Return the path of ``name`` under the job's base path."""
        return files.child_path(self.path, name)

    def batch_log(self, name: str) -> BatchLog:
        """Return the job's append-only table with the given name."""
        return BatchLog(self.spark, self.location(name))

    def state_buckets(self) -> int:
        """Return the number of hash buckets used for the job's state.

        The count scales with the shuffle partitions, so each bucket is a small fraction of a task's
        data. Like the partition count, it is fixed on the first run, because it determines which
        bucket holds a key's records.
        """
        if markers := files.list_names(self.spark, self.path, f"{_BUCKETS_MARKER}*"):
            return int(markers[0].removeprefix(_BUCKETS_MARKER))
        with default_settings(self.spark, self._state_settings()):
            num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        num_buckets = max(
            MIN_STATE_BUCKETS, STATE_BUCKETS_PER_PARTITION * num_partitions
        )
        files.write_text(
            self.spark, self.location(f"{_BUCKETS_MARKER}{num_buckets}"), ""
        )
        return num_buckets

    def _process_and_report(self, batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        self.process(batch_df, batch_id)
        log.info(
            "Batch %d of %s took %.1f s",
            batch_id,
            self.path,
            time.monotonic() - start_time,
        )

    def _state_settings(self) -> dict[str, str]:
        """Return the state store config, with one shuffle partition per core in local mode.

        Each shuffle partition opens a state store, and the default 200 is too many for one machine.
        """
        local_conf = {
            "spark.sql.shuffle.partitions": str(
                self.spark.sparkContext.defaultParallelism
            )
        }
        return (
            {**STATE_STORE_CONF, **local_conf}
            if is_local(self.spark)
            else STATE_STORE_CONF
        )
