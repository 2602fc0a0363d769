"""Filtering, deduplicating and ordering rows."""

import operator
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    count_if,
    desc_nulls_last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    timestamp_micros,
    unix_micros,
)

from wardlens.functions import ColumnOrName
from wardlens.runtime.small import create_small_dataframe
from wardlens.runtime.workspace import materialize
from wardlens.schemas import BIGINT, INT, columns


def all_not_null(*cols: str) -> Column:
    """Return a predicate that all columns are non-null, in a form that supports pushdown."""
    return reduce(operator.and_, [col(name).isNotNull() for name in cols])


def filter_not_null(df: DataFrame, *cols: str) -> DataFrame:
    """Keep rows where all the given columns are non-null."""
    return df.filter(all_not_null(*cols))


def keep_first(df: DataFrame, keys: Sequence[str], order: ColumnOrName) -> DataFrame:
    """Deduplicate by key, keeping the entire row with the lowest ``order``, including its nulls.

    Uses an aggregate instead of a window, so a hot key is reduced to one row per input partition
    before the shuffle. Rows that tie on ``order`` must be exact duplicates.
    """
    return _deduplicate_by_key(df, keys, order, min_by)


def keep_last(df: DataFrame, keys: Sequence[str], order: ColumnOrName) -> DataFrame:
    """Like :func:`keep_first`, but keep the row with the highest ``order``."""
    return _deduplicate_by_key(df, keys, order, max_by)


def having_all(
    df: DataFrame,
    keys: Sequence[str],
    predicate: Column,
    min_rows: int,
    *agg_exprs: Column
) -> DataFrame:
    """Aggregate groups of at least ``min_rows`` rows that all match, adding ``row_count``."""
    groups = df.groupBy(*keys).agg(
        count("*").alias("row_count"), count_if(predicate).alias("_matches"), *agg_exprs
    )
    row_count = col("row_count")
    return groups.filter((row_count >= min_rows) & (row_count == col("_matches"))).drop(
        "_matches"
    )


def parse_sort_keys(*keys: str) -> list[Column]:
    """Convert names to sort expressions, with ``-name`` for descending. Nulls always sort last."""
    return [
        desc_nulls_last(k[1:]) if k.startswith("-") else asc_nulls_last(k) for k in keys
    ]


def sort_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Sort rows by ``keys``, using the syntax of :func:`parse_sort_keys`."""
    return df.orderBy(*parse_sort_keys(*keys))


def top_k(df: DataFrame, k: int, *keys: str) -> DataFrame:
    """Return the first ``k`` rows of :func:`sort_rows`. Each partition emits only its top ``k``."""
    return sort_rows(df, *keys).limit(k)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], k: int, order: Sequence[str], rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit to every input partition before the shuffle, so no single task receives
    all rows of a skewed group.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*parse_sort_keys(*order))
    )
    top_rows = df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)
    return top_rows.withColumn(rank_col, col(rank_col).cast("long"))


def global_row_number(
    df: DataFrame, order: Sequence[str], output_col: str
) -> DataFrame:
    """Number rows from 1 by ``order`` (see :func:`parse_sort_keys`) without a single-task sort."""
    return _add_row_numbers(df, order, output_col)[0]


def global_ntile(
    df: DataFrame, num_tiles: int, order: Sequence[str], output_col: str
) -> DataFrame:
    """Compute SQL ``NTILE`` over all rows: near-equal numbered tiles, larger ones first."""
    numbered, row_count = _add_row_numbers(df, order, output_col)
    tile_size, remainder = divmod(row_count, num_tiles)
    offsets = [tile * tile_size + min(tile, remainder) for tile in range(num_tiles)]
    return numbered.withColumn(
        output_col, sum((col(output_col) > offset).cast("long") for offset in offsets)
    )


def split_by_arrival_time(
    df: DataFrame, timestamp_col: str, num_batches: int
) -> list[DataFrame]:
    """Split rows into ``num_batches`` similarly sized batches, ordered by a non-null timestamp.

    Each batch is a filter on that column, so a table stored in arrival order is read only once.
    """
    micros = df.select(unix_micros(timestamp_col).alias("micros"))
    cutoffs = micros.approxQuantile(
        "micros", [i / num_batches for i in range(1, num_batches)], 0.01
    )
    cutoff_filters = [
        col(timestamp_col) <= timestamp_micros(lit(int(cutoff))) for cutoff in cutoffs
    ]
    bounds = [lit(False), *cutoff_filters, lit(True)]
    return [
        df.filter(~up_to_start & up_to_end)
        for up_to_start, up_to_end in pairwise(bounds)
    ]


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: ColumnOrName,
    agg_func: Callable[..., Column],
) -> DataFrame:
    agg_exprs = [
        agg_func(name, order).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs).select(*df.columns)


def _add_row_numbers(
    df: DataFrame, order: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Return the DataFrame with global row numbers, and its row count.

    Rows are numbered within each range partition, then offset by the preceding partitions' counts.
    The checkpoint pins the sampled range bounds, so that both passes see the same partitions.
    """
    sort_keys = parse_sort_keys(*order)
    partitioned = materialize(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = (
        partitioned.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    offsets, row_count = [], 0
    for partition_id, min_serial, partition_size in sorted(partition_stats):
        offsets.append((partition_id, row_count + 1 - min_serial))
        row_count += partition_size
    offsets_df = create_small_dataframe(
        df.sparkSession, offsets, columns(_range=INT, _shift=BIGINT)
    )
    numbered = partitioned.join(broadcast(offsets_df), "_range").select(
        *df.columns, (col("_serial") + col("_shift")).alias(output_col)
    )
    return numbered, row_count
