"""Document keys, key-based lookups and resampling, and related Spark settings."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    lit,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from wardlens.functions import ColumnOrName
from wardlens.operators.joins import choose_join_strategy, salted_join
from wardlens.runtime.session import default_settings
from wardlens.runtime.workspace import materialize

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at ``BATCH_BYTES``, unless the session already has a limit."""
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which Spark deletes each step's shuffle files once it is materialized."""
    return default_settings(spark, {SHUFFLE_CLEANUP_CONF: "true"})


def digest(text: ColumnOrName) -> Column:
    """Return a collision-resistant 16-byte hash (truncated SHA-256), or null for null text."""
    return unhex(substring(sha2(text, 256), 1, 32))


def document_key(*extra_cols: str) -> Column:
    """Build a null-safe join key from the document ID, text hash and ``extra_cols``."""
    return struct("doc_id", xxhash64("text").alias("text_hash"), *extra_cols)


def look_up(
    df: DataFrame, lookup: DataFrame, *join_keys: str, how: str = "left"
) -> DataFrame:
    """Join a narrow, materialized ``df`` to a lookup that grows with the corpus, salting hot keys."""
    return salted_join(df, materialize(lookup), on=join_keys, how=how)


def resample_rows(df: DataFrame, key: Column, counts: DataFrame) -> DataFrame:
    """Drop or duplicate rows so that each key reaches its target row count.

    ``counts`` has one row per ``key``, with the current count in ``rows`` and the target in
    ``wanted``. Other keys are unchanged. ``df`` itself is not shuffled as long as the changed keys
    are few enough to broadcast.
    """
    changes = materialize(
        counts.filter("wanted != rows").selectExpr(
            "key", "int(wanted div rows) AS each", "int(wanted % rows) AS extra"
        )
    )
    keyed = df.select(struct("*").alias("row"), key.alias("key"))
    joined = choose_join_strategy(changes)(keyed, changes, on=["key"])
    repeat_counts = joined.select("row", coalesce("each", lit(1)).alias("times"))
    if not changes.filter("extra > 0").isEmpty():
        remainders = joined.filter("extra > 0").dropDuplicates(["key"])
        repeat_counts = repeat_counts.union(remainders.select("row", "extra"))
    copies = explode(array_repeat(lit(True), col("times")))
    return repeat_counts.select("row", copies).select("row.*")
