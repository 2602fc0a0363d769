"""Global ranks and running totals, computed from per-partition totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from wardlens.operators.rows import parse_sort_keys
from wardlens.runtime.workspace import materialize


def with_running_totals(
    df: DataFrame, order: Sequence[str], **totals: str
) -> DataFrame:
    """Sort ``df`` and add a zero-based ``rank``, the range partition id ``part``, and running totals.

    For example, ``offset="size"`` adds an ``offset`` column with the sum of ``size`` over all
    preceding rows. The summed columns must not contain nulls. Nulls in ``order`` sort last.

    Ties on ``order`` are broken by input partition id, so a skewed key can spread over many range
    partitions. The checkpoint pins the sampled range bounds. If the caller selects none of the
    totals, the rows are returned in order with no further shuffle.
    """
    sort_keys = parse_sort_keys(*order, "_origin")
    sorted_df = materialize(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"part": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    window = (
        Window.partitionBy("part")
        .orderBy("_serial")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sums = [
        (col(f"_{name}") + F.sum(value_col).over(window) - col(value_col)).alias(name)
        for name, value_col in totals.items()
    ]
    rank = (col("_serial") + col("_shift")).alias("rank")
    with_offsets = sorted_df.join(
        broadcast(_partition_offsets(sorted_df, totals)), "part"
    )
    return with_offsets.select(*df.columns, "part", rank, *prefix_sums)


def _partition_offsets(sorted_df: DataFrame, totals: dict[str, str]) -> DataFrame:
    """Return each partition's offset from ``_serial`` to rank, and totals of earlier partitions."""
    partition_stats = sorted_df.groupBy("part").agg(
        F.min("_serial").alias("_first"),
        count("*").alias("_rows"),
        *[F.sum(value_col).alias(name) for name, value_col in totals.items()],
    )
    window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    prefix_sums = {
        name: F.sum(name).over(window) - col(name) for name in ["_rows", *totals]
    }
    return materialize(
        partition_stats.select(
            "part",
            (prefix_sums["_rows"] - col("_first")).alias("_shift"),
            *[prefix_sums[name].alias(f"_{name}") for name in totals],
        )
    )
