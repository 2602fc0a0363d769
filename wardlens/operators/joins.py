"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import BooleanType, NumericType

from wardlens.functions.aggregates import group_any, sum_or_zero
from wardlens.operators.rows import all_not_null, filter_not_null, top_k
from wardlens.runtime.workspace import materialize

ROWS_PER_SLICE = 50_000
MAX_SLICES = 65_536
MAX_HOT_KEYS = 10_000
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 32 * 2**20

# Key counts are estimated from a sample containing about this many rows per full slice.
_SAMPLES_PER_SLICE = 500


class Join(Protocol):
    """A left or inner join that appends the lookup's non-key columns to ``rows``."""

    def __call__(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        /,
        *,
        on: Sequence[str],
        how: str = "left",
    ) -> DataFrame: ...


@dataclass(frozen=True)
class HotKeys:
    """Join keys with too many rows for one task, and the number of slices (salts) for each."""

    on: list[str]
    slices: DataFrame | None

    @classmethod
    def of(cls, rows: DataFrame, on: Sequence[str]) -> "HotKeys":
        """Eagerly detect hot keys by sampling the key columns in a single scan.

        Sampling and the cap on hot keys only affect load balancing. Every row is joined, whether
        or not its key is detected as hot.
        """
        fraction = min(1.0, _SAMPLES_PER_SLICE / ROWS_PER_SLICE)
        sample_counts = rows.select(*on).sample(fraction, seed=0).groupBy(*on).count()
        return cls.from_counts(sample_counts, on, col("count") / fraction)

    @classmethod
    def from_counts(
        cls, counts: DataFrame, on: Sequence[str], rows: Column
    ) -> "HotKeys":
        """Detect hot keys from precomputed counts, where ``rows`` is the row count per key."""
        num_slices = least(ceil(rows / ROWS_PER_SLICE), lit(MAX_SLICES))
        keys = counts.select(*on, num_slices.cast("int").alias("_slices"))
        hot_keys = top_k(
            keys.filter(col("_slices") > 1), MAX_HOT_KEYS, "-_slices"
        ).toArrow()
        if not hot_keys.num_rows:
            return cls(list(on), None)
        return cls(
            list(on),
            broadcast(counts.sparkSession.createDataFrame(hot_keys, keys.schema)),
        )

    def join(
        self, rows: DataFrame, *lookups: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Left- or inner-join lookups to the profiled table, or to one derived from it.

        Rows with a hot key are salted across its slices, and the matching lookup row is replicated
        to each slice. Null keys never match and are also salted. Without hot keys this is a plain
        join, which reuses the lookups' existing partitioning.
        """
        if how not in ("left", "inner"):
            raise ValueError(f"A salted join is 'left' or 'inner', not {how!r}")
        lookup_cols = [
            name for lookup in lookups for name in lookup.columns if name not in self.on
        ]
        joined, on = rows, self.on
        if self.slices is not None:
            num_slices = coalesce("_slices", lit(1))
            # Salt by partition ID: it spreads identical rows and is stable across task retries.
            partition_id = spark_partition_id()
            row_salt = when(
                all_not_null(*on), pmod(partition_id, num_slices)
            ).otherwise(partition_id)
            lookup_salts = explode(sequence(lit(0), num_slices - 1))
            lookups = [self._sliced(lookup, lookup_salts) for lookup in lookups]
            joined = self._sliced(rows, row_salt)
            on = [*on, "_slice"]
        for lookup in lookups:
            joined = joined.join(lookup, on, how)
        return joined.select(*rows.columns, *lookup_cols)

    def _sliced(self, table: DataFrame, number: Column) -> DataFrame:
        return (
            table.join(self.slices, self.on, "left")
            .withColumn("_slice", number)
            .drop("_slices")
        )


def salted_join(
    rows: DataFrame, *lookups: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join lookups to ``rows``, salting its :class:`HotKeys` to spread them across tasks.

    Adaptive query execution is not enough: it does not split a skewed join that is fed directly by
    an aggregate, and most lookups are aggregates.
    """
    return HotKeys.of(rows, on).join(rows, *lookups, how=how)


def choose_join_strategy(stored: DataFrame) -> Join:
    """Measure a materialized lookup and return a join suited to lookups up to that size.

    Small lookups are broadcast to avoid a shuffle. Larger ones use :func:`salted_join`.
    """
    fixed_width_types = (NumericType, BooleanType)
    variable_width_cols = [
        field.name
        for field in stored.schema
        if not isinstance(field.dataType, fixed_width_types)
    ]
    widths = [
        coalesce(octet_length(col(name).cast("string")), lit(0))
        for name in variable_width_cols
    ]
    row_bytes = sum(widths, lit(8 * len(stored.columns)))
    row_count, total_bytes = stored.agg(count("*"), sum_or_zero(row_bytes)).first()
    can_broadcast = (
        row_count <= MAX_BROADCAST_ROWS and total_bytes <= MAX_BROADCAST_BYTES
    )
    return _broadcast_join if can_broadcast else salted_join


def join_group_aggregates(
    rows: DataFrame, aggregates: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a typically small table of group aggregates (e.g. per state or measure) to ``rows``.

    The aggregates are materialized so that :func:`choose_join_strategy` can use their actual size.
    """
    materialized = materialize(aggregates)
    return choose_join_strategy(materialized)(rows, materialized, on=on, how=how)


def attach_group_flag(
    table: DataFrame, key: str, flag_col: str, name: str
) -> DataFrame:
    """Add column ``name``: true if any row with the same key is flagged, null for a null key.

    A window would sort all rows of a hot key in one task, so the flag is aggregated and joined.
    """
    group_flags = table.groupBy(key).agg(group_any(flag_col).alias(name))
    return salted_join(table, group_flags, on=[key])


def orphan_keys(
    child: DataFrame, parent: DataFrame, key: str, *group_cols: str
) -> DataFrame:
    """Return non-null child keys missing from the parent, with their ``row_count`` per group."""
    key_counts = (
        filter_not_null(child, key)
        .groupBy(*group_cols, key)
        .agg(count("*").alias("row_count"))
    )
    orphans = key_counts.join(parent.select(key).distinct(), key, "left_anti")
    return orphans.select(*group_cols, key, "row_count")


def _broadcast_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    lookup_cols = [name for name in lookup.columns if name not in on]
    return rows.join(broadcast(lookup), list(on), how).select(
        *rows.columns, *lookup_cols
    )
