"""Exact ranks and percentiles that never collect a large group into a single task.

Spark's ``percentile`` and ``percent_rank`` both process each group in one task. Here, rows are
first aggregated to one count per distinct value, which removes ties and usually leaves few rows.
If many remain, cumulative counts are computed at two levels: within range partitions, and across
the partition totals.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    grouping,
    lit,
    spark_partition_id,
    struct,
    when,
)

from wardlens.functions.aggregates import exact_mean, mean_from_terms, mean_terms
from wardlens.operators.joins import choose_join_strategy
from wardlens.runtime.workspace import materialize, materialize_and_count

# Maximum number of distinct values, across all groups, to rank with a plain window function.
MAX_VALUES_PER_TASK = 250_000


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct non-null value, with its row count in ``ties``."""
    counts = df.groupBy(*keys, value_col).agg(count(value_col).alias("ties"))
    return counts.filter(col("ties") > 0)


def rank_values(counts: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add per-group ``below`` (rows with a lower value) and ``total`` to :func:`value_counts`.

    Null keys form their own group. ``counts`` is materialized eagerly, so it is computed only once.
    """
    materialized, num_values = materialize_and_count(counts)
    if num_values > MAX_VALUES_PER_TASK:
        return _rank_by_range_partition(materialized, keys, value_col)
    return _add_cumulative_counts(materialized, keys, value_col)


def attach_ranks(
    df: DataFrame, keys: Sequence[str], rank_cols: Mapping[str, str]
) -> DataFrame:
    """Add each row's percentile rank within its group, for several columns at once.

    ``rank_cols`` maps each value column to an output column holding the fraction of the group's
    values that are lower, with ties counting half. Null values get a null rank. ``df`` is scanned
    twice.
    """
    unpivoted = df.unpivot(list(keys), list(rank_cols), "_column", "_value")
    group_cols = [*keys, "_column"]
    ranked = materialize(
        rank_values(value_counts(unpivoted, group_cols, "_value"), group_cols, "_value")
    )
    percentile_rank = (col("below") + col("ties") / 2) / col("total")
    join = choose_join_strategy(ranked)
    for value_col, rank_col in rank_cols.items():
        lookup = ranked.filter(col("_column") == value_col).select(
            *keys, col("_value").alias(value_col), percentile_rank.alias(rank_col)
        )
        df = join(df, lookup, on=[*keys, value_col])
    return df


def percentile(value_col: str, fraction: float) -> Column:
    """Aggregate :func:`rank_values` output to the interpolated value at ``fraction * (n - 1)``."""
    position = (col("total") - 1) * fraction
    lower = F.max(when(col("below") <= floor(position), col(value_col)))
    upper = F.max(when(col("below") <= ceil(position), col(value_col)))
    return lower + F.max(position - floor(position)) * (upper - lower)


def group_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Return one row per group that has non-null values, with a column per named percentile."""
    ranked = rank_values(value_counts(df, keys, value_col), keys, value_col)
    return ranked.groupBy(*keys).agg(*_build_percentile_columns(value_col, fractions))


def describe_groups(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    sums: Mapping[str, Column] | None = None,
    means: Mapping[str, Column] | None = None,
    distinct: str | None = None,
) -> DataFrame:
    """Compute percentiles of ``value_col`` and other summary statistics per group, in one scan.

    Each group has its ``row_count``, the ``mean`` and the named percentiles of its values, the
    named ``sums`` and ``means``, and the ``distinct_count`` of the column ``distinct`` if given.
    Null values are ignored throughout.
    """
    terms = {}
    mean_exprs = [exact_mean(value_col, "ties").alias("mean")]
    for name, metric in (means or {}).items():
        metric_terms = {
            f"_{name}_{index}": term for index, term in enumerate(mean_terms(metric))
        }
        terms |= metric_terms
        mean_exprs.append(mean_from_terms(*metric_terms).alias(name))

    sums = {"row_count": lit(1), **(sums or {})}
    partial_sums = _cells(df, keys, value_col, {**sums, **terms}, distinct)
    sum_cols = [*sums, "distinct_count"] if distinct else sums
    sum_exprs = [F.sum(name).alias(name) for name in sum_cols]
    grouped = rank_values(partial_sums, keys, value_col).groupBy(*keys)
    return grouped.agg(
        *sum_exprs, *mean_exprs, *_build_percentile_columns(value_col, fractions)
    )


def share_of_partition(
    df: DataFrame, partition_cols: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Return each group's ``row_count`` and its partition's total as ``partition_count``."""
    counts = materialize(
        df.groupBy(*partition_cols, *keys).agg(count("*").alias("row_count"))
    )
    counts = counts.withColumn("_partition", struct(*partition_cols))
    totals = counts.groupBy("_partition").agg(
        F.sum("row_count").alias("partition_count")
    )
    return choose_join_strategy(counts)(counts, totals, on=["_partition"]).drop(
        "_partition"
    )


def _cells(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    metrics: Mapping[str, Column],
    distinct: str | None,
) -> DataFrame:
    """Sum metrics per group and value. A group's distinct count is stored on its null-value row."""
    metrics = {"ties": col(value_col).isNotNull().cast("int"), **metrics}
    sum_exprs = [F.sum(metric).alias(name) for name, metric in metrics.items()]
    if distinct is None:
        return df.groupBy(*keys, value_col).agg(*sum_exprs)
    subtotals = df.groupingSets(
        [[*keys, value_col], [*keys, distinct]], *keys, value_col, distinct
    ).agg(*sum_exprs, (grouping(value_col) == 0).alias("_by_value"))
    return subtotals.groupBy(*keys, value_col).agg(
        *[F.sum(when(col("_by_value"), col(name))).alias(name) for name in metrics],
        count(distinct).alias("distinct_count"),
    )


def _build_percentile_columns(
    value_col: str, fractions: Mapping[str, float]
) -> list[Column]:
    return [
        percentile(value_col, fraction).alias(name)
        for name, fraction in fractions.items()
    ]


def _add_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    window = Window.partitionBy(*keys)
    running_window = window.orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    below = F.sum("ties").over(running_window) - col("ties")
    return counts.withColumns({"below": below, "total": F.sum("ties").over(window)})


def _rank_by_range_partition(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    # The checkpoint pins the sampled range bounds, so that both levels see the same ranges.
    range_keys = {"_group": struct(*keys), "_range": spark_partition_id()}
    partitioned = materialize(
        counts.repartitionByRange(*keys, value_col).withColumns(range_keys)
    )
    range_sizes = partitioned.groupBy(*range_keys).agg(F.sum("ties").alias("ties"))
    range_offsets = _add_cumulative_counts(range_sizes, ["_group"], "_range").select(
        *range_keys, col("below").alias("_below_range"), "total"
    )
    local_ranks = _add_cumulative_counts(partitioned, list(range_keys), value_col).drop(
        "total"
    )
    return local_ranks.join(range_offsets, list(range_keys), "left").select(
        *counts.columns, (col("_below_range") + col("below")).alias("below"), "total"
    )
