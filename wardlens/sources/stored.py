"""Parquet-backed tables that stay consistent across job failures and retries.

Each table supports a single writer at a time. None relies on directory renames, which are not
atomic on object stores.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from wardlens.errors import MissingInputError
from wardlens.operators.rows import keep_last
from wardlens.runtime import files
from wardlens.runtime.small import empty_table
from wardlens.schemas import BIGINT, extend_schema

_VERSION_MARKER_PREFIX = "_VERSION_"


@dataclass(frozen=True)
class VersionedTable:
    """A table that is fully replaced by each write.

    New versions are written to the inactive directory, so a job can read the table it is replacing
    and a failed write leaves the previous version readable. At most two versions are retained.
    """

    spark: SparkSession
    path: str

    def version(self) -> int:
        """Return the current version number, or 0 if no version has been committed."""
        return self._versions.latest()

    def exists(self) -> bool:
        """Return whether a committed version exists."""
        return self.version() > 0

    def read(self) -> DataFrame:
        """Read the current version."""
        version = self.version()
        if not version:
            raise MissingInputError(f"No table has been stored at {self.path}")
        return self.spark.read.parquet(self._versions.folder(version))

    def read_or_empty(self, schema: StructType) -> DataFrame:
        """Read the current version, or return an empty DataFrame if there is none."""
        return self._read(self.version(), schema)

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version and return it as read back from storage."""
        return self._versions.write(df, self.version() + 1)

    def apply_batch(
        self,
        batch_id: int,
        schema: StructType,
        update: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply ``update`` to the previous batch's version and write the result idempotently."""
        self._versions.write(update(self._read(batch_id, schema)), batch_id + 1)

    def _read(self, version: int, schema: StructType) -> DataFrame:
        return self._versions.read([version] if version else [], schema)

    @property
    def _versions(self) -> "_Versions":
        return _Versions(self.spark, self.path, slots=2)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, where micro-batches write only changed rows.

    Reads keep the row with the highest ``order`` value per key. The table is compacted into a full
    snapshot every ``compact_every`` batches, and reads start from the latest snapshot.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    order: str = "batch_id"
    compact_every: int = 16

    def upsert(self, changes_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch with one row per key and return the written rows. Retries overwrite it."""
        df = changes_df.select(
            *self.schema.names, lit(batch_id).cast("long").alias("batch_id")
        )
        if batch_id and batch_id % self.compact_every == 0:
            snapshot_df = keep_last(
                self.written_before(batch_id).union(df), self.key, self.order
            )
            df = snapshot_df.sortWithinPartitions(*self.key)
        return self._versions.write(df, batch_id + 1)

    def written_before(self, batch_id: int) -> DataFrame:
        """Read rows from earlier batches with their ``batch_id``. May include superseded rows."""
        snapshot_batch_id = (
            max(batch_id - 1, 0) // self.compact_every * self.compact_every
        )
        versions = [batch + 1 for batch in range(snapshot_batch_id, batch_id)]
        return self._versions.read(
            versions, extend_schema(self.schema, batch_id=BIGINT)
        )

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        committed_df = self.written_before(self._versions.latest())
        return keep_last(committed_df, self.key, self.order).drop("batch_id")

    @property
    def _versions(self) -> "_Versions":
        return _Versions(self.spark, self.path, slots=2 * self.compact_every)


@dataclass(frozen=True)
class BatchLog:
    """An append-only table partitioned by batch ID, so rewriting a batch is idempotent."""

    spark: SparkSession
    path: str

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the batch's partition with ``df``."""
        df.write.mode("overwrite").parquet(
            files.child_path(self.path, f"batch_id={batch_id}")
        )

    def read(self, schema: StructType, before: int | None = None) -> DataFrame:
        """Read rows with their ``batch_id``, optionally filtered to ``batch_id < before``."""
        schema = extend_schema(schema, batch_id=BIGINT)
        if not files.exists(self.spark, self.path):
            return empty_table(self.spark, schema)
        df = self.spark.read.schema(schema).parquet(self.path)
        return df if before is None else df.filter(col("batch_id") < before)


@dataclass(frozen=True)
class _Versions:
    """Stores versions, numbered from 1, in rotating directories. A marker file commits each one."""

    spark: SparkSession
    path: str
    slots: int

    def latest(self) -> int:
        markers = [
            marker
            for slot in files.list_names(self.spark, self.path, "slot-*")
            for marker in files.list_names(
                self.spark,
                files.child_path(self.path, slot),
                f"{_VERSION_MARKER_PREFIX}*",
            )
        ]
        return max(
            (int(marker.removeprefix(_VERSION_MARKER_PREFIX)) for marker in markers),
            default=0,
        )

    def write(self, df: DataFrame, version: int) -> DataFrame:
        version_dir = self.folder(version)
        df.write.mode("overwrite").parquet(version_dir)
        files.write_text(
            self.spark,
            files.child_path(version_dir, f"{_VERSION_MARKER_PREFIX}{version}"),
            "",
        )
        return self.read([version], df.schema)

    def read(self, versions: Sequence[int], schema: StructType) -> DataFrame:
        if not versions:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*map(self.folder, versions))

    def folder(self, version: int) -> str:
        return files.child_path(self.path, f"slot-{version % self.slots}")
