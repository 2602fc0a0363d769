"""Split an ordered corpus into contiguous shards of roughly equal byte size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    struct,
)

from wardlens.llm.prefix_sums import with_running_totals
from wardlens.runtime.workspace import materialize

# Bytes that each record needs in a shard besides its text: an ID and a length.
RECORD_OVERHEAD = 16


def record_bytes(text_col: str = "text") -> Column:
    """Return the UTF-8 byte length of the text (0 for null) plus the per-record overhead."""
    return coalesce(octet_length(text_col), lit(0)).cast("long") + RECORD_OVERHEAD


def assign_shards(
    df: DataFrame,
    num_shards: int,
    *,
    size: Column | None = None,
    order: Sequence[str] = ("doc_id",),
    group: Column | None = None,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's consecutive position within its shard.

    Rows are sorted by ``order`` and split at evenly spaced byte offsets. Each row is assigned to
    the shard containing its midpoint, so a shard deviates from the target size by at most the size
    of the largest row. ``size`` defaults to :func:`record_bytes`.

    If ``group`` is given, rows are sorted by it first so that each group is contiguous. A group is
    split across shards only if it is larger than the largest row, which preserves that bound.

    Nulls sort last, and a null or zero size counts as one byte. Duplicate rows get separate slots.
    Some shards are empty if there are too few rows. Input columns named ``shard`` or ``slot`` are
    replaced. The result is ordered by shard and slot.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    sized = df.select(
        struct("*").alias("row"),
        greatest(record_bytes() if size is None else size, lit(1))
        .cast("long")
        .alias("size"),
        (lit(0) if group is None else group).alias("group"),
    )
    sort_keys = ["group", *[f"row.{name}" for name in order], "size"]
    ranked = with_running_totals(sized, sort_keys, offset="size")
    ranges = _shard_rank_ranges(
        materialize(ranked.drop("row")), num_shards, keep_groups=group is not None
    )
    joined = ranked.select("row", "part", "rank").join(broadcast(ranges), "part")
    data_cols = [name for name in df.columns if name.lower() not in ("shard", "slot")]
    return joined.filter(col("rank").between(col("first"), col("last"))).select(
        *[col("row")[name].alias(name) for name in data_cols],
        "shard",
        (col("rank") - col("shard_start")).alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet files partitioned into ``shard=N`` directories. ``path`` must not exist."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _shard_rank_ranges(
    ranked: DataFrame, num_shards: int, keep_groups: bool
) -> DataFrame:
    """Return each shard's rank range per partition, in fewer rows than shards plus partitions."""
    total_size, max_size = ranked.agg(F.sum("size"), F.max("size")).first()

    def shard_at(offset: Column) -> Column:
        return least(
            floor(offset / (total_size or 1) * num_shards), lit(num_shards - 1)
        ).cast("int")

    start, size = col("offset"), col("size")
    shard = shard_at(start + size / 2)
    if keep_groups:
        groups = ranked.groupBy("group").agg(
            F.min(start).alias("offset"), F.sum(size).alias("size")
        )
        spans_shards = shard_at(start) != shard_at(start + size)
        boundary_groups = groups.filter(spans_shards & (size <= lit(max_size)))
        group_shards = boundary_groups.select("group", shard.alias("group_shard"))
        ranked = ranked.join(broadcast(group_shards), "group", "left")
        shard = coalesce("group_shard", shard)
    ranges = ranked.groupBy("part", shard.alias("shard")).agg(
        F.min("rank").alias("first"), F.max("rank").alias("last")
    )
    return ranges.withColumn(
        "shard_start", F.min("first").over(Window.partitionBy("shard"))
    )
